"""Reproducibility tests: fitted models depend only on the training data and settings."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark.sql import functions as F

from sidelined.models import network
from sidelined.models.experiment import FULL_TRAIN_SPLITS, Experiment, ModelSettings
from sidelined.models.network_training import NetworkSettings
from sidelined.models.trees import TreeSettings
from sidelined.operators.panel import Panel
from sidelined.operators.prepared import read_panel
from sidelined.session import build_session

FAST_TREE_SETTINGS = TreeSettings(max_trees=3, max_leaves=4)
SETTINGS = ModelSettings(
    tree_shard_rows=300,
    final_trees=FAST_TREE_SETTINGS,
    network=NetworkSettings(epochs=1, batch_size=64, steps_per_average=4),
)


def fit_models(panel: Panel) -> tuple:
    """Fit the models and return the network weights, two tree ensemble dumps, and the validation curve."""
    experiment = Experiment(panel, SETTINGS)
    [(early_stopped_model, val_errors)] = experiment.stopped_trees([FAST_TREE_SETTINGS])
    tree_dumps = [
        model.ensemble.toDebugString.partition("\n")[2]
        for model in (early_stopped_model, experiment.final_trees())
    ]
    weights = network.flatten(experiment.network(*FULL_TRAIN_SPLITS).bundle().layers)
    return weights.tobytes(), tree_dumps, [round(error, 12) for error in val_errors]


def fitted_on_one_core(data_dir: str) -> tuple:
    settings = {
        "spark.master": "local[1]",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.enabled": "false",
    }
    with build_session("one core", settings) as spark:
        return fit_models(read_panel(spark, data_dir))


def test_fit_is_independent_of_parallelism_and_test_data(data_dir, panel):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        single_core_future = pool.submit(fitted_on_one_core, data_dir)
        expected = fit_models(panel)

        overrides = {
            "next_season_days": "300D",
            "age": "-age",
            "position_group": "'Coach'",
        }
        perturbed_columns = {
            name: F.expr(f"IF(season_id > 2021, {value}, {name})")
            for name, value in overrides.items()
        }
        assert (
            fit_models(
                Panel(
                    panel.rows.withColumns(perturbed_columns)
                    .filter("season_id <> 2023")
                    .repartition(5)
                )
            )
            == expected
        )
        assert single_core_future.result() == expected
