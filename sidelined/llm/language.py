"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are normalized to lowercase words with a single space on either side. Each batch of texts is represented as a
compressed sparse row (CSR) matrix with one entry per n-gram, and multiplied by the broadcast log-probability matrix.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.llm.characters import code_points, small_letters
from sidelined.llm.frames import iter_batch_slices, to_valid_text, with_arrow_columns
from sidelined.operators.shaping import aggregate, collect_bounded
from sidelined.runtime.shipping import ship_package

UNDETERMINED = "und"

# Limit on languages * buckets, capping the broadcast matrix at 128 MB. More languages require fewer buckets.
MAX_MODEL_ENTRIES = 1 << 25

# A task flushes its partial counts once it has buffered this many.
_MAX_BUFFERED_COUNTS = 1 << 23

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramSettings:
    """Settings for hashing n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets with additive smoothing."""

    longest: int = 4
    bits: int = 17
    smoothing: float = 0.1

    def sparse_rows(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of all n-grams, one row per n-gram length, and each text's starting column offset.

        Each column holds the n-grams ending at one character. A text with no letters has a single column.
        """
        chars = small_letters().take(code_points("".join(f"{text} " for text in texts)))
        ends = np.cumsum([len(text) + 1 for text in texts])
        is_letter = chars != ord(" ")
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[ends[~np.logical_or.reduceat(is_letter, np.r_[0, ends[:-1]])] - 1] = (
            True
        )
        starts = np.r_[0, np.cumsum(keep_mask)[ends[:-1] - 1]]
        chars = chars[keep_mask]

        buckets = np.empty((self.longest, len(chars)), np.uint32)
        prefix_hashes = np.zeros(len(chars), np.uint32)
        for prefix_length in range(self.longest):
            hashes = ((prefix_hashes ^ prefix_hashes >> 15) + chars) * _HASH_MULTIPLIER
            buckets[prefix_length] = hashes >> 32 - self.bits
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[starts] = (
                np.array([ord(" ") + prefix_length], np.uint32) * _HASH_MULTIPLIER
            )
        return buckets, starts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding each language's log prior and per-bucket log-probabilities."""

    settings: NgramSettings
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        buckets, starts = self.settings.sparse_rows(texts)
        buckets = buckets.astype(np.intp)
        log_likelihoods = [
            np.add.reduceat(row.take(buckets).sum(axis=0), starts, dtype=float)
            for row in self.log_probabilities
        ]
        log_joint = np.transpose(log_likelihoods) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letters = np.diff(starts, append=buckets.shape[1]) > 1
        predictions = np.where(
            has_letters,
            np.array(self.languages, object)[log_joint.argmax(axis=1)],
            UNDETERMINED,
        )
        return predictions.tolist(), posterior * has_letters


def fit_language_model(
    docs: DataFrame,
    settings: NgramSettings = NgramSettings(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit the model from per-language n-gram counts over the full texts.

    Rows with a null label or no letters are skipped, and duplicate rows are counted each time. Tasks pre-aggregate
    their counts before shuffling by language and bucket, so a dominant language does not cause skew.
    """
    labelled = docs.select(
        F.col(label_col).cast("string").alias("lang"),
        to_valid_text(text_col).alias("text"),
    ).na.drop()
    num_buckets = 1 << settings.bits
    language_rows = collect_bounded(
        labelled.select("lang").distinct(),
        MAX_MODEL_ENTRIES // num_buckets,
        "languages",
    )
    languages = sorted(name for (name,) in language_rows)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial n-gram counts. Index ``num_buckets`` of each language's array holds its document count."""
        counts = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], pa.array(languages, pa.string()))
            for lang_id in lang_ids.unique().to_pylist():
                for (texts,) in iter_batch_slices(
                    [batch["text"].filter(pc.equal(lang_ids, lang_id))]
                ):
                    buckets, starts = settings.sparse_rows(texts.to_pylist())
                    blank_starts = starts[np.diff(starts, append=buckets.shape[1]) == 1]
                    counts[lang_id][:num_buckets] += np.bincount(
                        np.delete(buckets, blank_starts, axis=1).ravel(),
                        minlength=num_buckets,
                    )
                    counts[lang_id][num_buckets] += len(starts) - len(blank_starts)
                if len(counts) * num_buckets >= _MAX_BUFFERED_COUNTS:
                    yield from _flush_counts(counts)
        yield from _flush_counts(counts)

    ship_package(docs.sparkSession)
    totals = aggregate(
        labelled.mapInArrow(count_ngrams, "cell bigint, n bigint"),
        ["cell"],
        "sum(n) AS n",
    ).toArrow()
    counts = np.zeros((len(languages), num_buckets + 1))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    observed_ids = np.flatnonzero(counts[:, num_buckets])
    doc_counts = counts[observed_ids, num_buckets]
    smoothed = counts[observed_ids, :num_buckets] + settings.smoothing
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    observed_languages = tuple(languages[lang_id] for lang_id in observed_ids)
    return LanguageModel(
        settings,
        observed_languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
    )


def with_language(
    df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred``, and its posterior probability as ``score``.

    Null texts and texts with no letters get ``und`` with score 0, as does every text if the model has no languages.
    Ties go to the language that sorts first. All rows are preserved, including duplicates, and the output columns
    overwrite existing columns of the same name.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Sequence:
        return broadcast_model.value.predict(texts.to_pylist())

    return with_arrow_columns(
        df, [to_valid_text(text_col)], "lang_pred string, score double", lambda: predict
    )


def _flush_counts(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts:
        lang_id, lang_counts = counts.popitem()
        nonzero = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {"cell": lang_id * len(lang_counts) + nonzero, "n": lang_counts[nonzero]}
        )
