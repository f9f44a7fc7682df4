"""Tests for reports and estimates that have no reference SQL query."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from sidelined.columns import FEATURE_COLUMNS, NUMERIC_FEATURES
from sidelined.models.bundles import load_bundle
from sidelined.operators.monitoring import (
    compute_feature_drift,
    compute_feature_ablation,
)
from sidelined.plans import evaluation, exploration
from sidelined.plans.sql import build_query
from sidelined.sources.schemas import BUNDLES
from tests import plain
from tests.support import read_rows, to_sorted_tuples


def test_approx_quartiles_have_rank_error_within_one_percent(
    spark, learning_dir, learning_panel
):
    groups = plain.to_sorted_pandas(learning_panel.rows).groupby("position_group")
    estimates = to_sorted_tuples(
        exploration.approx_feature_quartiles(spark, learning_dir)
    )

    assert len(estimates) == len(groups) * len(NUMERIC_FEATURES) * 3
    for group, feature, percentile, n, estimate in estimates:
        values = groups.get_group(group)[feature]
        assert n == len(values)
        assert (
            (values < estimate).mean() - 0.01
            <= percentile / 100
            <= (values <= estimate).mean() + 0.01
        )


def test_feature_reliance_matches_rescoring_with_ablated_features(
    spark, odd_dir, odd_panel
):
    release = plain.get_latest_release(read_rows(odd_dir, BUNDLES))
    train_pdf = plain.to_sorted_pandas(odd_panel.split("train"))
    val_pdf = plain.to_sorted_pandas(odd_panel.split("val"))
    baseline = plain.predict_network_days(release, val_pdf).clip(0)
    actual = val_pdf.next_season_days
    expected = []
    for feature in sorted(FEATURE_COLUMNS):
        fill_value = (
            train_pdf[feature].mean() if feature in NUMERIC_FEATURES else "none"
        )
        ablated = plain.predict_network_days(
            release, val_pdf.assign(**{feature: fill_value})
        ).clip(0)
        diffs = (ablated - baseline, baseline - actual, ablated - actual)
        expected.append(
            pytest.approx(
                (feature, len(val_pdf), *(np.abs(diff).mean() for diff in diffs))
            )
        )
    assert to_sorted_tuples(evaluation.feature_reliance(spark, odd_dir)) == expected


def test_empty_train_split_yields_null_means_and_all_values_out_of_range(
    spark, odd_dir, odd_panel
):
    empty_df = odd_panel.split()
    val_df = odd_panel.split("val")
    n = val_df.count()

    ablation_df = compute_feature_ablation(
        empty_df, val_df, load_bundle(spark, odd_dir)
    )
    assert to_sorted_tuples(ablation_df.drop("feature")) == [(n, None, None, None)] * 22
    drift_df = compute_feature_drift(
        empty_df, {"busy": val_df, "idle": empty_df}
    ).selectExpr("route", "n", "train_mean", "outside")
    assert (
        to_sorted_tuples(drift_df)
        == [("busy", n, None, n)] * 22 + [("idle", 0, None, 0)] * 22
    )
