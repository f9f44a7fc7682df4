"""Small test corpora. All texts, including any PII in them, are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.sources.tables import create_small_df

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Output and intermediate column names used by the operators, plus some that need special handling in SQL.
CONFLICTING_COLUMNS = [
    "size",
    "score",
    "copies",
    "spans",
    "fingerprint",
    "statistics",
    "label",
    "content",
    "component",
    "piece_ids",
    "source_key",
    "refers_to",
    "_row",
    "_key",
    "_found",
    "_Computed",
    "col",
    "a.b c",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a reproducible text of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiounrstl", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 60), "en", "a"),
    (1, generate_text(1, 60), "en", "a"),
    (2, generate_text(1, 60), "de", "b"),
    (3, generate_text(3, 40), None, None),
    (3, generate_text(4, 30), "en", "a"),
    (None, generate_text(5, 20), "de", "b"),
    (None, None, None, None),
    (4, None, "en", "a"),
    (5, "", "de", "empty"),
    (6, " \t\r\n ", "en", "b"),
    (7, "1234 ?!", "en", "é"),
    (-(2**63), "足球 😀 Größe x\0y  z\n\n<|endoftext|> it's", "de", "Z"),
    (2**63 - 1, generate_text(6, 60_000) + " to jo@example.org", "en", "a"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``, coalesced to two partitions."""
    records = [
        (*(*row, "en", "web")[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return create_small_df(spark, records, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` with the sentinel value ``mine``."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(rows: Sequence, *replaced_columns: str) -> None:
    """Assert that all conflicting columns except ``replaced_columns`` are unchanged in the collected rows."""
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    } == {"mine"}


def with_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(fail_once, df.schema)
