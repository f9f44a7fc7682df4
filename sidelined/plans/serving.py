"""Jobs that process the scoring service's request logs.

Redelivered requests are counted once. Deduplication runs after parsing, when the rows are narrower.
Model bundles are loaded from ``model_dir``, which defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from sidelined.models.bundles import list_releases, load_bundle, load_releases
from sidelined.operators.answers import (
    RESPONSE_COLUMNS,
    JSON_RESPONSE_EXPR,
    answer_posts,
    answer_records,
    answer_requests,
)
from sidelined.operators.monitoring import (
    count_risk_band_transitions,
    compute_feature_drift,
)
from sidelined.operators.prepared import read_panel
from sidelined.operators.shaping import ensure_min_partitions
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.runtime.folders import resolve_output_dir, replacing
from sidelined.sources.requests import with_form_inputs, with_json_inputs
from sidelined.sources.schemas import FORM_POSTS, REQUESTS
from sidelined.sources.tables import overwrite_table, read_table, create_small_df


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, REQUESTS).selectExpr("request_id", "body")
    )


def _read_form_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, FORM_POSTS).selectExpr("post_id", "body")
    )


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON request bodies into typed records that match the model's input schema."""
    return with_json_inputs(_read_requests(spark, data_dir)).distinct()


def form_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw form submissions into typed records to inspect the inputs the model actually received."""
    return with_form_inputs(_read_form_posts(spark, data_dir)).distinct()


def score_json_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict days missed and a risk band for logged JSON requests, and write the responses as JSON Lines."""
    path = f"{resolve_output_dir(spark, output_dir, data_dir)}/replies.jsonl"
    scored_df = answer_requests(
        _read_requests(spark, data_dir), load_bundle(spark, model_dir or data_dir)
    )
    responses_df = scored_df.selectExpr(
        "request_id", "status", *RESPONSE_COLUMNS
    ).dropDuplicates(["request_id"])
    with replacing(spark, path) as write_path:
        responses_df.write.json(write_path, ignoreNullFields=False)
    return (
        spark.read.schema(responses_df.schema)
        .json(path)
        .selectExpr("*", f"{JSON_RESPONSE_EXPR} AS reply")
    )


def score_form_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score logged form submissions and write the predicted days missed, risk band and display message."""
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    scored_df = answer_posts(
        _read_form_posts(spark, data_dir), load_bundle(spark, model_dir or data_dir)
    )
    responses_df = scored_df.selectExpr(
        "post_id", "position_group", *RESPONSE_COLUMNS, "message"
    ).dropDuplicates(["post_id"])
    return overwrite_table(responses_df, output_dir, "form_answers")


def score_records(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each row of a Parquet table containing some or all of the model's input columns."""
    scored_df = answer_records(
        spark.read.parquet(input_dir), load_bundle(spark, model_dir)
    )
    return overwrite_table(
        scored_df, resolve_output_dir(spark, output_dir, input_dir), "record_answers"
    )


def bundle_band_shift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Replay logged requests against the two latest model releases and count risk band transitions."""
    model_dir = model_dir or data_dir
    bundles = load_releases(spark, model_dir, list_releases(spark, model_dir)[-2:])
    if len(bundles) < 2:
        return create_small_df(
            spark,
            [],
            "old_band string, new_band string, requests bigint, mean_abs_change double",
        )
    return count_risk_band_transitions(
        json_records(spark, data_dir).filter("status = 'ok'"), *bundles
    )


def request_drift(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compare request inputs with the training split to detect feature drift and unknown position groups."""
    records_by_route = {
        "json": json_records(spark, data_dir).filter("status = 'ok'"),
        "form": form_records(spark, data_dir),
    }
    return compute_feature_drift(
        read_panel(spark, data_dir, rules).split("train"), records_by_route
    )
