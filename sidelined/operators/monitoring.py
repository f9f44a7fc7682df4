"""Model monitoring: feature ablation, risk band transitions and feature drift in live traffic."""

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from sidelined.columns import CATEGORICAL_FEATURE, FEATURE_COLUMNS, NUMERIC_FEATURES
from sidelined.functions.categories import risk_band
from sidelined.functions.sql import is_in, literal, stack
from sidelined.models.bundles import Bundle
from sidelined.models.inference import (
    lookup_by_model_index,
    score,
    score_with_all_models,
)
from sidelined.models.network import fuse_input_scaling
from sidelined.operators.shaping import aggregate, union_all
from sidelined.sources.tables import create_small_df


def compute_feature_ablation(
    train_df: DataFrame, holdout_df: DataFrame, bundle: Bundle
) -> DataFrame:
    """Measure how holdout predictions and their error change when each feature is ablated in turn.

    Numeric features are set to their training mean, and position to an all-zero one-hot vector. Holding a feature
    constant only changes the first layer, so one modified network per feature avoids copying and modifying the rows.
    """
    means = (
        train_df.selectExpr(*(f"avg({name}) AS {name}" for name in NUMERIC_FEATURES))
        .first()
        .asDict()
    )
    if None in means.values() or holdout_df.isEmpty():
        row_count = holdout_df.count()
        schema = "feature string, n bigint, mean_abs_change double, mae_days double, blanked_mae_days double"
        return create_small_df(
            train_df.sparkSession,
            [(name, row_count, None, None, None) for name in FEATURE_COLUMNS],
            schema,
        )

    ablated_bundles = [
        _with_constant_feature(bundle, name, means.get(name, 0.0))
        for name in FEATURE_COLUMNS
    ]
    scored_df = score(holdout_df, bundle, floor=True)
    baseline_df = scored_df.selectExpr(
        *FEATURE_COLUMNS, "next_season_days", "predicted_days AS intact"
    )
    return aggregate(
        score_with_all_models(baseline_df, ablated_bundles, floor=True),
        [f"{lookup_by_model_index(FEATURE_COLUMNS, 'string')} AS feature"],
        "count(*) AS n",
        "avg(IF(predicted_days = intact, 0D, abs(predicted_days - intact))) AS mean_abs_change",
        "avg(abs(next_season_days - intact)) AS mae_days",
        "avg(abs(next_season_days - predicted_days)) AS blanked_mae_days",
    )


def _with_constant_feature(bundle: Bundle, name: str, value: float) -> Bundle:
    mask = np.array(bundle.encoding.inputs) == name
    return replace(
        bundle,
        layers=fuse_input_scaling(bundle.layers, factor=~mask, offset=mask * value),
    )


def count_risk_band_transitions(
    records: DataFrame, old_bundle: Bundle, new_bundle: Bundle
) -> DataFrame:
    """Count records for each pair of old and new risk bands when one model replaces another."""
    old_predictions = score(records, old_bundle).selectExpr(
        *FEATURE_COLUMNS, "predicted_days AS old_days"
    )
    return aggregate(
        score(old_predictions, new_bundle).filter(
            "old_days < double('inf') AND predicted_days < double('inf')"
        ),
        [
            f"{risk_band('old_days')} AS old_band",
            f"{risk_band('predicted_days')} AS new_band",
        ],
        "count(*) AS requests",
        "avg(abs(predicted_days - old_days)) AS mean_abs_change",
    )


def compute_feature_drift(
    train_df: DataFrame, requests_by_route: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare training and request means per route and feature, and count out-of-range or unseen values."""
    stat_exprs = [
        f"CAST(array(avg({name}), min({name}), max({name})) AS ARRAY<DOUBLE>)"
        for name in NUMERIC_FEATURES
    ]
    categories, *train_stats = train_df.selectExpr(
        f"collect_set({CATEGORICAL_FEATURE})", *stat_exprs
    ).first()

    unseen_expr = f"count_if(NOT {is_in(CATEGORICAL_FEATURE, categories)})"
    comparisons = [
        (
            literal(CATEGORICAL_FEATURE),
            "count(*)",
            "double(NULL)",
            "double(NULL)",
            unseen_expr,
        )
    ]
    for name, (mean, min_value, max_value) in zip(NUMERIC_FEATURES, train_stats):
        out_of_range_expr = f"count(*) - count_if({name} BETWEEN {literal(min_value)} AND {literal(max_value)})"
        comparisons.append(
            (
                literal(name),
                "count(*)",
                f"double({literal(mean)})",
                f"avg({name})",
                out_of_range_expr,
            )
        )
    report_expr = stack(
        comparisons, ["feature", "n", "train_mean", "request_mean", "outside"]
    )
    return union_all(
        df.selectExpr(f"{literal(route)} AS route", report_expr)
        for route, df in requests_by_route.items()
    )
