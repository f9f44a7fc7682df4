"""Tests for adding columns computed by Arrow UDFs."""

import pyarrow as pa
from pyspark.sql import functions as F

from sidelined.llm.frames import iter_batch_slices, with_arrow_columns
from tests.support import get_physical_plan

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_length(df):
    def compute_lengths(texts):
        return [list(map(len, texts.to_pylist()))]

    return with_arrow_columns(
        df, [F.col("text")], "length int", lambda: compute_lengths
    )


def test_slices_preserve_rows_and_stay_near_target_size():
    texts = ["a" * 700, None, "b" * 5_000, "", "c" * 700, "d" * 700]
    chunks = [
        chunk.to_pylist() for (chunk,) in iter_batch_slices([pa.array(texts)], 1_000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) < 1_000 for chunk in chunks)


def test_filter_on_result_does_not_evaluate_udf_twice(spark):
    df = spark.range(0, 40, 1, 1).selectExpr("id", "repeat('x', 20000 * id) AS text")
    filtered_df = with_length(df).filter("length > 700000").drop("text")
    assert (
        get_physical_plan(filtered_df).partition("\n\n")[0].count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.collect() == [(i, 20_000 * i) for i in range(36, 40)]


def test_sets_arrow_batch_limit_only_when_unset(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(ARROW_BATCH_BYTES_KEY, "1234567")
    for session in (default_session, configured_session):
        with_length(session.sql("SELECT 'a' AS text"))
    assert [
        session.conf.get(ARROW_BATCH_BYTES_KEY)
        for session in (default_session, configured_session)
    ] == ["4194304", "1234567"]
