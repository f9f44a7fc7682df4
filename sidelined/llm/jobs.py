"""Jobs that apply the corpus operators to the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.functions.sql import is_in, literal
from sidelined.llm.fingerprints import with_fingerprints
from sidelined.llm.frames import LookupTable, unique_column_name
from sidelined.llm.jaccard_join import JaccardJoin
from sidelined.llm.language import fit_language_model, with_language
from sidelined.llm.mixing import mix_corpus, with_copy_counts, word_count
from sidelined.llm.neighbours import nearest_neighbours
from sidelined.llm.pieces import with_piece_ids
from sidelined.llm.pii import REGEX_PII_TYPES, fit_span_model, mask_pii, with_pii_spans
from sidelined.llm.quality import (
    fit_quality_model,
    with_quality_score,
    with_text_statistics,
)
from sidelined.llm.token_files import read_token_files, write_token_files
from sidelined.llm.warc import read_archives, write_archives
from sidelined.operators.shaping import aggregate, ensure_min_partitions
from sidelined.runtime.folders import resolve_output_dir
from sidelined.runtime.intermediates import materialize_as_parquet
from sidelined.sources.tables import get_table_path

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)

# Minimum quality score (inclusive) for keeping a document.
MIN_QUALITY = 0.3

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without transforming it."""
    return spark.read.parquet(get_table_path(data_dir, table))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source-weighted mix 1.5 times the size of the corpus."""
    sizes = read_corpus_table(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    mixed = with_copy_counts(
        materialize_as_parquet(sizes, "sizes"), SOURCE_WEIGHTS, size=F.col("size")
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = f"{resolve_output_dir(spark, output_dir, data_dir)}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Lempel-Ziv fingerprint."""
    return with_fingerprints(
        ensure_min_partitions(read_corpus_table(spark, data_dir))
    ).select("doc_id", "fingerprint")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return JaccardJoin(
        ensure_min_partitions(read_corpus_table(spark, data_dir))
    ).classes()


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's offset, length and checksum."""
    tokens_dir = f"{resolve_output_dir(spark, output_dir, data_dir)}/tokens"
    write_token_files(
        read_corpus_table(spark, data_dir),
        tokens_dir,
        _tokenizer_path(tokenizer_dir, TOKENIZER_FILE),
    )
    stored = read_token_files(spark, tokens_dir, packed=True)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a digest of the regex-detected spans."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    regex_spans = f"filter(spans, span -> {is_in('span.kind', REGEX_PII_TYPES)})"
    return with_pii_spans(ensure_min_partitions(docs), fit_span_model(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = {literal(kind)}))) AS n_{kind}"
            for kind in REGEX_PII_TYPES
        ),
        f"sha2({serialize_spans(regex_spans)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the 80% of labels not ``held_out``."""
    features = with_text_statistics(
        ensure_min_partitions(
            read_corpus_table(spark, data_dir).select("doc_id", "text")
        )
    )
    features = materialize_as_parquet(features.drop("text"), "statistics")
    model = fit_quality_model(_training_labels(spark, data_dir).join(features))
    predicted = F.expr(f"int(score >= {literal(MIN_QUALITY)}) AS predicted")
    return with_quality_score(features, model, statistics="statistics").select(
        "doc_id", _is_held_out(5, 0), "score", predicted
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_documents(
        spark, read_corpus_table(spark, data_dir), data_dir, tokenizer_dir
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds of documents that are not ``held_out``."""
    docs = ensure_min_partitions(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "text", "lang", _is_held_out(3, 1)
        )
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the ``k`` nearest other embeddings for each embedding whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(f"vec_id % {query_step} = 0"), k)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the documents with training labels, and keep the documents it accepts."""
    labelled = (
        _training_labels(spark, data_dir)
        .join(docs.select("doc_id", "text"))
        .filter("label IS NOT NULL")
    )
    model = fit_quality_model(with_text_statistics(labelled))
    row_col = unique_column_name(docs, "row")
    scored = with_quality_score(
        ensure_min_partitions(docs).select(F.struct("*").alias(row_col)),
        model,
        f"{row_col}.text",
    )
    return scored.filter(f"score >= {literal(MIN_QUALITY)}").select(f"{row_col}.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return JaccardJoin(ensure_min_partitions(docs)).survivors()


def mask_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask the PII in each document and recompute ``n_chars``."""
    masked = mask_pii(ensure_min_partitions(docs), fit_span_model(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source gets its target share of the words."""
    return mix_corpus(docs, SOURCE_WEIGHTS)


def encode_documents(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode each document as SentencePiece ids."""
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    return with_piece_ids(texts, _tokenizer_path(tokenizer_dir, PIECE_MODEL_FILE)).drop(
        "text"
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag rows in the holdout fold. A null id yields null, so the row is in neither the training nor holdout set."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} = {fold}").alias("held_out")


def _training_labels(spark: SparkSession, data_dir: str) -> LookupTable:
    """Return the mean quality ``label`` of each labelled document in the training split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))
    return LookupTable(aggregate(labels, ["doc_id"], "avg(quality) AS label"))


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
