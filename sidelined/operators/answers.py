"""Score requests and build responses, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.functions.categories import risk_band
from sidelined.functions.targets import (
    finite_or_null,
    prediction_message,
    round_days_for_display,
)
from sidelined.models.bundles import Bundle
from sidelined.models.inference import model_id_expr, score, score_with_selected_model
from sidelined.models.releases import release_index_expr
from sidelined.sources.requests import (
    with_aligned_inputs,
    with_form_inputs,
    with_json_inputs,
)

RESPONSE_COLUMNS = ("predicted_days_missed", "risk_level")

# The JSON response always includes both keys, even when their values are null.
JSON_RESPONSE_EXPR = (
    f"to_json(struct({', '.join(RESPONSE_COLUMNS)}), map('ignoreNullFields', 'false'))"
)


def answer_records(records_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add prediction and response columns to a DataFrame containing some or all of the model's input columns."""
    return _with_response_columns(score(with_aligned_inputs(records_df), bundle))


def answer_requests(requests_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Parse each JSON ``body`` and add the ``status``, prediction and response columns."""
    return _with_response_columns(score(with_json_inputs(requests_df), bundle))


def score_json_requests_point_in_time(
    requests_df: DataFrame, bundles: Sequence[Bundle]
) -> DataFrame:
    """Score like ``answer_requests``, using the model current at ``received_at`` and adding its ``model_id``.

    ``bundles`` must be sorted oldest first.
    """
    model_index_expr = release_index_expr([bundle.released_at for bundle in bundles])
    scored_df = score_with_selected_model(
        with_json_inputs(requests_df), bundles, model_index_expr
    )
    return _with_response_columns(
        scored_df.selectExpr("*", f"{model_id_expr(bundles)} AS model_id")
    )


def answer_posts(posts_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Parse each form ``body`` and add the prediction and response columns, plus a display ``message``."""
    responses_df = _with_response_columns(score(with_form_inputs(posts_df), bundle))
    return responses_df.selectExpr(
        "*", f"{prediction_message(*RESPONSE_COLUMNS)} AS message"
    )


def _with_response_columns(scored_df: DataFrame) -> DataFrame:
    """Set non-finite predictions to null and add the response columns.

    The risk band uses the unrounded days, so 1.04 is still ``Low``.
    """
    return scored_df.withColumn(
        "predicted_days", F.expr(finite_or_null("predicted_days"))
    ).selectExpr(
        "*",
        f"{round_days_for_display('predicted_days')} AS predicted_days_missed",
        f"{risk_band('predicted_days')} AS risk_level",
    )
