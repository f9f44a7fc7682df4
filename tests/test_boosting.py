"""Tests for the large-data boosting path, run on small tables with the row threshold set to zero."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import GBTRegressionModel

from sidelined.columns import TARGET_COLUMN
from sidelined.models.encoding import Encoding
from sidelined.models.trees import (
    TreeModel,
    TreeRows,
    TreeSettings,
    fit_trees,
    fit_until_no_gain,
)
from sidelined.plans import training
from tests import plain
from tests.test_trees import SETTINGS, compute_ridge_scores

ENCODING = Encoding(("age", "assists", "goals", "height"))
NO_SUBSAMPLING_SETTINGS = TreeSettings(
    max_trees=6, max_leaves=8, learning_rate=0.3, row_fraction=1, column_fraction=1
)


def force_large_data_path(monkeypatch) -> None:
    monkeypatch.setattr("sidelined.models.trees.MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr("sidelined.models.trees.GBTRegressor", None)


@pytest.fixture
def large(monkeypatch):
    force_large_data_path(monkeypatch)


@pytest.fixture(scope="module")
def labelled(learning_panel):
    return plain.to_sorted_pandas(learning_panel.labelled)


def make_seasons_df(spark, num_rows: int):
    """Build synthetic rows with uniform, sparse, low-cardinality and constant features, and a noisy target."""
    df = spark.range(num_rows).selectExpr(
        "id AS player_id",
        "1 AS season_id",
        "pmod(hash(id, 1), 200) / 10 + 17 AS age",
        "IF(id % 4 = 0, pmod(hash(id, 2), 60) - 9, 0) AS assists",
        "pmod(hash(id, 3), 7) AS goals",
        "180 AS height",
    )
    days_expr = "abs(assists / 20 + sin(goals)) + pmod(hash(player_id, 4), 1000) / 700"
    target_expr = f"IF(pmod(hash(player_id, 5), 40) < age, {days_expr}, 0)"
    return df.selectExpr("*", f"{target_expr} AS {TARGET_COLUMN}")


def collect_predictions(model: TreeModel, df) -> list[float]:
    return [
        row.predicted_log for row in model.predict(df).orderBy("player_id").collect()
    ]


def test_large_data_final_model_spearman_is_comparable_to_ridge(
    spark, large, learning_dir, labelled
):
    tree_metrics = (
        training.final_comparison(spark, learning_dir, settings=SETTINGS)
        .where("model = 'trees'")
        .first()
    )
    test_count, _, baseline, _ = compute_ridge_scores(labelled, "test")
    assert (tree_metrics.fitted_rows, tree_metrics.n) == (
        len(labelled) - test_count,
        test_count,
    ) and tree_metrics.spearman > 0.8 * baseline


def test_large_data_tuned_model_validation_spearman_is_comparable_to_ridge(
    spark, large, learning_dir, labelled
):
    tree_metrics = (
        training.model_selection(spark, learning_dir, settings=SETTINGS)
        .where("model = 'trees'")
        .first()
    )
    val_count, _, baseline, _ = compute_ridge_scores(labelled, "val")
    assert tree_metrics.n == val_count and tree_metrics.spearman > 0.8 * baseline


def test_large_data_tuning_saves_best_model(spark, large, data_dir, panel, tmp_path):
    report = training.tune_trees(
        spark, data_dir, str(tmp_path), settings=SETTINGS
    ).collect()
    [best_row], saved_model = [row for row in report if row.is_best], TreeModel.load(
        spark, f"{tmp_path}/trees"
    )
    predictions = plain.to_sorted_pandas(saved_model.predict(panel.split("val")))

    assert (best_row.mae_days, best_row.trees_kept) == (
        min(row.mae_days for row in report),
        saved_model.tree_count,
    )
    assert best_row[5:9] == pytest.approx(
        plain.scores(predictions.next_season_days, predictions.predicted_days)
    )


def test_large_data_refit_predicts_every_test_row(spark, large, learning_dir, labelled):
    predictions = plain.to_sorted_pandas(
        training.refit_trees(spark, learning_dir, settings=SETTINGS)
    )
    assert (
        predictions.actual_days.tolist()
        == labelled[labelled.split == "test"].next_season_days.tolist()
    )
    assert (
        plain.scores(predictions.actual_days, predictions.predicted_days)[2]
        > 0.8 * compute_ridge_scores(labelled, "test")[2]
    )


def test_large_data_validation_errors_match_mllib_without_calling_it(
    spark, large, monkeypatch
):
    train, val = (
        TreeRows.of(make_seasons_df(spark, num_rows), ENCODING, shard_rows=700)
        for num_rows in (1_000, 3_000)
    )
    settings = replace(NO_SUBSAMPLING_SETTINGS, max_trees=3)
    expected = fit_trees(train, settings).ensemble.evaluateEachIteration(
        val.rows, "absolute"
    )

    monkeypatch.setattr(GBTRegressionModel, "evaluateEachIteration", None)
    assert fit_until_no_gain(train, val, settings)[1] == pytest.approx(
        expected, abs=1e-12
    )

    non_finite_val = TreeRows.of(
        make_seasons_df(spark, 10).replace({0.0: float("inf")}, subset=TARGET_COLUMN),
        ENCODING,
    )
    with pytest.raises(PythonException, match="finite"):
        fit_until_no_gain(train, non_finite_val, replace(settings, max_trees=1))


def test_large_data_predictions_match_mllib_without_calling_it(
    spark, large, monkeypatch
):
    full_model = fit_trees(
        TreeRows.of(make_seasons_df(spark, 1_000), ENCODING),
        replace(NO_SUBSAMPLING_SETTINGS, max_trees=3),
    )
    scoring_df = (
        make_seasons_df(spark, 70_000)
        .replace({20.0: float("inf"), 21.0: float("nan")}, subset="age")
        .coalesce(1)
    )
    models = [full_model, full_model.first_trees(spark, 2)]
    expected = [
        collect_predictions(TreeModel(ENCODING, model.ensemble), scoring_df)
        for model in models
    ]

    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    np.testing.assert_allclose(
        [collect_predictions(model, scoring_df) for model in models],
        expected,
        rtol=0,
        atol=1e-12,
    )
    assert collect_predictions(full_model, scoring_df.where("player_id < 0")) == []
