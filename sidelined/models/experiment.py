"""Fit, tune and compare the model families on one panel.

Hyperparameters are selected on the validation seasons only. Test rows are scored, but never used for training, early
stopping or tuning.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame

from sidelined.columns import KEY_COLUMNS
from sidelined.models.bundles import Bundle
from sidelined.models.encoding import Encoding
from sidelined.models.inference import score
from sidelined.models.network_training import (
    NetworkSettings,
    Shards,
    TrainingState,
    fit_network,
)
from sidelined.models.ridge import DEFAULT_L2_PENALTY, RidgeModel, fit_ridge
from sidelined.models.trees import (
    EARLY_STOPPING_PATIENCE,
    SHARD_ROWS,
    TreeModel,
    TreeRows,
    TreeSettings,
    fit_trees,
    fit_until_no_gain,
)
from sidelined.operators.metrics import prediction_metrics
from sidelined.operators.panel import Panel
from sidelined.operators.shaping import union_all
from sidelined.runtime.concurrency import parallel_map, run_concurrently
from sidelined.sources.tables import create_small_df

Settings = TypeVar("Settings")
Model = TypeVar("Model")
Predictor = Callable[[DataFrame], DataFrame]

FULL_TRAIN_SPLITS = ("train", "val")

METRICS_SCHEMA = "n bigint, mae_days double, spearman double, top_decile_capture double"


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for each model, and the search grids for the trees and the network.

    Tree training uses about ``tree_shard_rows`` rows per task, or up to 64 times as many for a large table.
    """

    ridge_penalty: float = DEFAULT_L2_PENALTY
    patience: int = EARLY_STOPPING_PATIENCE
    tree_shard_rows: int = SHARD_ROWS
    trees: TreeSettings = TreeSettings()
    tree_grid: tuple[TreeSettings, ...] = (
        TreeSettings(
            max_leaves=31,
            learning_rate=0.1,
            max_trees=100,
            row_fraction=1.0,
            column_fraction=1.0,
        ),
        TreeSettings(
            max_leaves=50,
            learning_rate=0.05,
            max_trees=200,
            row_fraction=1.0,
            column_fraction=1.0,
        ),
        TreeSettings(
            max_leaves=20,
            learning_rate=0.2,
            max_trees=150,
            row_fraction=1.0,
            column_fraction=1.0,
        ),
    )
    final_trees: TreeSettings = TreeSettings(
        max_leaves=50, learning_rate=0.05, max_trees=200
    )
    network: NetworkSettings = NetworkSettings()
    network_grid: tuple[NetworkSettings, ...] = tuple(
        NetworkSettings(learning_rate=rate, reg_weight=weight)
        for rate in (0.001, 0.0005)
        for weight in (1.0, 2.0)
    )


DEFAULT_SETTINGS = ModelSettings()


class SplitMetrics(NamedTuple):
    """One model's ``prediction_metrics`` on one split."""

    n: int = 0
    mae_days: float | None = None
    spearman: float | None = None
    top_decile_capture: float | None = None


@dataclass(frozen=True)
class SearchResult(Generic[Settings, Model]):
    """The best settings and model from a grid search, and a ``report`` with one row per candidate."""

    settings: Settings
    model: Model
    report: DataFrame


def argmin_mae(scores: Sequence[SplitMetrics]) -> int:
    """Return the index of the lowest ``mae_days``. Ties resolve to the first index, and missing values rank last."""
    errors = [
        math.inf if metrics.mae_days is None else metrics.mae_days for metrics in scores
    ]
    return errors.index(min(errors))


def argmax_spearman(scores: Sequence[SplitMetrics]) -> int:
    """Return the index of the highest ``spearman``. Ties resolve to the first index, and missing values rank last."""
    correlations = [
        -math.inf if metrics.spearman is None else metrics.spearman
        for metrics in scores
    ]
    return correlations.index(max(correlations))


def make_clipped_predictor(bundle: Bundle) -> Predictor:
    """Return a network predictor for evaluation that clips negative predicted days to 0."""
    return partial(score, bundle=bundle, floor=True)


class Experiment:
    """Trains and evaluates models on one panel, using a shared encoding fitted on the training seasons."""

    def __init__(self, panel: Panel, settings: ModelSettings = DEFAULT_SETTINGS):
        self.panel = panel
        self.settings = settings
        self.encoding = Encoding.fit(panel.split("train"))
        self._spark = panel.rows.sparkSession

    def ridge(self) -> RidgeModel:
        """Fit the ridge baseline on the training seasons."""
        return fit_ridge(
            self.panel.split("train"), self.encoding, self.settings.ridge_penalty
        )

    def network(
        self, *splits: str, settings: NetworkSettings | None = None
    ) -> TrainingState:
        """Train a network from scratch on the given splits."""
        settings = settings or self.settings.network
        return fit_network(
            Shards.of(self.panel.split(*splits), self.encoding, settings.shard_rows),
            settings,
        )

    def stopped_trees(
        self, candidates: Sequence[TreeSettings]
    ) -> list[tuple[TreeModel, list[float]]]:
        """Fit each candidate with early stopping; return its best-iteration model and validation error curve."""
        train_data, val_data = run_concurrently(
            self._spark,
            lambda: TreeRows.of(
                self.panel.split("train"), self.encoding, self.settings.tree_shard_rows
            ),
            lambda: TreeRows.of(
                self.panel.split("val"),
                self.encoding,
                self.settings.tree_shard_rows,
                weighted=False,
            ),
        )
        fit_candidate = partial(
            fit_until_no_gain, train_data, val_data, patience=self.settings.patience
        )
        return parallel_map(self._spark, fit_candidate, candidates)

    def final_trees(self, settings: TreeSettings | None = None) -> TreeModel:
        """Fit a fixed number of boosted trees on the training and validation seasons."""
        train_data = TreeRows.of(
            self.panel.split(*FULL_TRAIN_SPLITS),
            self.encoding,
            self.settings.tree_shard_rows,
        )
        return fit_trees(train_data, settings or self.settings.final_trees)

    def evaluate(
        self, predictors: Sequence[Predictor], split: str
    ) -> list[SplitMetrics]:
        """Evaluate several models on the same split, with one shared sort."""
        df = self.panel.split(split)
        scored_df = union_all(
            predict(df).selectExpr(
                f"{index} AS model",
                *KEY_COLUMNS,
                "next_season_days AS actual_days",
                "predicted_days",
            )
            for index, predict in enumerate(predictors)
        )
        scores = {
            model: SplitMetrics(*metrics)
            for model, *metrics in prediction_metrics(scored_df, ["model"]).collect()
        }
        return [scores.get(index, SplitMetrics()) for index in range(len(predictors))]

    def tune_trees(self) -> SearchResult[TreeSettings, TreeModel]:
        """Run the tree grid search in parallel and select the candidate with the lowest validation MAE in days."""
        grid = self.settings.tree_grid
        models = [model for model, _ in self.stopped_trees(grid)]
        scores = self.evaluate([model.predict for model in models], "val")
        best_index = argmin_mae(scores)
        params = [
            (
                candidate.max_leaves,
                candidate.learning_rate,
                candidate.max_trees,
                model.tree_count,
            )
            for candidate, model in zip(grid, models)
        ]
        schema = "max_leaves int, learning_rate double, max_trees int, trees_kept int"
        return SearchResult(
            grid[best_index],
            models[best_index],
            self._search_report(params, schema, scores, best_index),
        )

    def tune_network(self) -> SearchResult[NetworkSettings, Bundle]:
        """Train the grid's networks from scratch in parallel and select by highest validation Spearman correlation."""
        grid = self.settings.network_grid
        train_df = self.panel.split("train")
        shards = {
            size: Shards.of(train_df, self.encoding, size)
            for size in {candidate.shard_rows for candidate in grid}
        }
        bundles = parallel_map(
            self._spark,
            lambda candidate: fit_network(
                shards[candidate.shard_rows], candidate
            ).bundle(),
            grid,
        )
        scores = self.evaluate(
            [make_clipped_predictor(bundle) for bundle in bundles], "val"
        )
        best_index = argmax_spearman(scores)
        params = [(candidate.learning_rate, candidate.reg_weight) for candidate in grid]
        schema = "learning_rate double, reg_weight double"
        return SearchResult(
            grid[best_index],
            bundles[best_index],
            self._search_report(params, schema, scores, best_index),
        )

    def compare_families(
        self, ridge: RidgeModel, trees: TreeModel, network: Bundle
    ) -> DataFrame:
        """Compare the three model families on the validation seasons, marking the lowest MAE as ``selected``."""
        predictors = {
            "network": make_clipped_predictor(network),
            "ridge": ridge.predict,
            "trees": trees.predict,
        }
        scores = self.evaluate(list(predictors.values()), "val")
        rows = [
            (name, *scores[index], index == argmin_mae(scores))
            for index, name in enumerate(predictors)
        ]
        return create_small_df(
            self._spark, rows, f"model string, {METRICS_SCHEMA}, selected boolean"
        )

    def compare_finalists(self, trees: TreeModel, network: Bundle) -> DataFrame:
        """Compare the test metrics of two models fitted on the training and validation seasons."""
        predictors = {
            "network": make_clipped_predictor(network),
            "trees": trees.predict,
        }
        train_row_count = self.panel.split(*FULL_TRAIN_SPLITS).count()
        scores = self.evaluate(list(predictors.values()), "test")
        rows = [
            (name, train_row_count, *metrics)
            for name, metrics in zip(predictors, scores)
        ]
        return create_small_df(
            self._spark, rows, f"model string, fitted_rows bigint, {METRICS_SCHEMA}"
        )

    def _search_report(
        self,
        params: Sequence[tuple],
        param_schema: str,
        scores: Sequence[SplitMetrics],
        best_index: int,
    ) -> DataFrame:
        rows = [
            (index + 1, *params[index], *metrics, index == best_index)
            for index, metrics in enumerate(scores)
        ]
        return create_small_df(
            self._spark,
            rows,
            f"candidate int, {param_schema}, {METRICS_SCHEMA}, is_best boolean",
        )
