"""Streaming jobs that score JSON requests and monitor the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sidelined.functions.categories import risk_band
from sidelined.models.bundles import load_bundle
from sidelined.models.releases import ReleaseCache
from sidelined.operators.answers import (
    RESPONSE_COLUMNS,
    answer_requests,
    score_json_requests_point_in_time,
)
from sidelined.operators.joins import broadcast_if_small
from sidelined.operators.shaping import aggregate, get_latest_per_key, union_all
from sidelined.runtime.folders import glob_paths
from sidelined.runtime.intermediates import materialize, materialize_and_count
from sidelined.sources.batch_tables import BatchTable, KeyedTable
from sidelined.sources.schemas import REQUESTS
from sidelined.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    start,
    start_foreach_batch,
)

_DAILY_RISK_KEYS = ("request_date", "risk_level")
_REQUEST_ORDER_COLUMNS = ("received_at", "request_id")


def _score_request_stream(
    spark: SparkSession, input_dir: str, model_dir: str, pace: TriggerConfig
) -> DataFrame:
    return answer_requests(
        read_file_stream(spark, input_dir, REQUESTS, pace),
        load_bundle(spark, model_dir),
    )


def answer_arrivals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a response for each incoming request, using the latest model at query startup."""
    responses = _score_request_stream(spark, input_dir, model_dir, pace).selectExpr(
        "request_id", "received_at", "status", *RESPONSE_COLUMNS
    )
    writer = responses.writeStream.format("parquet").option(
        "path", f"{output_dir}/replies"
    )
    return start(writer, output_dir, "replies", pace)


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses committed by ``answer_arrivals``."""
    return spark.read.parquet(f"{output_dir}/replies")


def score_across_releases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a response for each incoming request, using the model that was current when it was received.

    The release list is reloaded for each micro-batch, so a new release takes effect without a restart.
    """
    table = release_replies(spark, output_dir)
    release_cache = ReleaseCache(spark, model_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        response_dfs = []
        for period_requests, bundles in release_cache.deal(batch_df):
            # Materialize the previous period's responses so its model weights can be freed.
            response_dfs[-1:] = map(materialize, response_dfs[-1:])
            scored_df = score_json_requests_point_in_time(period_requests, bundles)
            response_dfs.append(
                scored_df.selectExpr(
                    "request_id", "model_id", "status", *RESPONSE_COLUMNS
                )
            )
        table.write(union_all(response_dfs), batch_id)

    return start_foreach_batch(
        read_file_stream(spark, input_dir, REQUESTS, pace),
        score_batch,
        output_dir,
        "release_replies",
        pace,
    )


def release_replies(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table written by ``score_across_releases``."""
    return BatchTable(spark, f"{output_dir}/release_replies")


def track_daily_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the request count and mean prediction per day and risk band, including unscored requests.

    There is no watermark: each request is counted exactly once, however late it arrives. Duplicates share a request
    date, so the seen IDs are partitioned by date and each micro-batch reads only the partitions for its own dates.
    """
    table = _get_daily_sums_table(spark, output_dir)
    predictions = _score_request_stream(spark, input_dir, model_dir, pace).selectExpr(
        "request_id", "received_at", "predicted_days"
    )

    def update_daily_sums(batch_df: DataFrame, batch_id: int) -> None:
        keys = ["request_id", "date(received_at) AS request_date"]
        requests = aggregate(batch_df, keys, "min(predicted_days) AS days")
        risk_level_expr = f"coalesce({risk_band('days')}, 'Unscored') AS risk_level"
        new_requests = _deduplicate_across_batches(
            requests, f"{output_dir}/seen_requests", batch_id
        )
        partial_sums = new_requests.selectExpr(
            "request_date", risk_level_expr, "1L AS requests", "days"
        )
        if batch_id > 0:
            partial_sums = partial_sums.unionByName(
                table.read([batch_id - 1]).drop("batch")
            )
        table.write(
            aggregate(
                partial_sums,
                _DAILY_RISK_KEYS,
                "sum(requests) AS requests",
                "sum(days) AS days",
            ),
            batch_id,
        )

    return start_foreach_batch(
        predictions, update_daily_sums, output_dir, "daily_risk", pace
    )


def _deduplicate_across_batches(
    requests: DataFrame, state_dir: str, batch_id: int
) -> DataFrame:
    """Return the requests not seen in an earlier batch and record their IDs in ``state_dir``.

    A retried batch appends the same IDs again, which is harmless.
    """
    spark = requests.sparkSession
    day_expr = "coalesce(string(request_date), 'unknown') AS day"
    requests, request_count = materialize_and_count(requests)
    days = ",".join(
        row.day for row in requests.selectExpr(day_expr).distinct().collect()
    )
    if partition_paths := glob_paths(spark, f"{state_dir}/day={{{days}}}"):
        seen_ids = (
            spark.read.schema("request_id bigint, batch bigint")
            .parquet(*partition_paths)
            .filter(f"batch < {batch_id}")
        )
        duplicate_ids = seen_ids.join(
            broadcast_if_small(requests.select("request_id"), request_count),
            "request_id",
            "semi",
        )
        requests = materialize(
            requests.join(
                broadcast_if_small(duplicate_ids, request_count),
                "request_id",
                "left_anti",
            )
        )
    new_ids = requests.selectExpr("request_id", f"{batch_id}L AS batch", day_expr)
    new_ids.hint("rebalance", "day").write.parquet(
        state_dir, mode="append", partitionBy="day"
    )
    return requests


def read_daily_risk(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest metrics maintained by ``track_daily_risk``."""
    table = _get_daily_sums_table(spark, output_dir)
    sums = table.read(table.batches()[-1:])
    return sums.selectExpr(
        *_DAILY_RISK_KEYS, "requests", "days / requests AS mean_predicted_days"
    )


def _get_daily_sums_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the running sums table. At six rows per day, it is small enough to snapshot in full every batch."""
    return BatchTable(spark, f"{output_dir}/daily_risk")


def track_latest_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each player's latest risk assessment. A late-arriving older request never overwrites a newer one."""
    table = latest_risk(spark, output_dir)
    assessments = (
        _score_request_stream(spark, input_dir, model_dir, pace)
        .filter("player_id IS NOT NULL AND predicted_days IS NOT NULL")
        .selectExpr("player_id", "request_id", "received_at", *RESPONSE_COLUMNS)
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            get_latest_per_key(batch_df, "player_id", _REQUEST_ORDER_COLUMNS), batch_id
        )

    return start_foreach_batch(assessments, upsert, output_dir, "latest_risk", pace)


def latest_risk(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``track_latest_risk``."""
    return KeyedTable(
        spark, f"{output_dir}/latest_risk", ["player_id"], _REQUEST_ORDER_COLUMNS
    )
