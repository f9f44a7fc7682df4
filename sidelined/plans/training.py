"""Jobs that fit, tune and compare ridge regression, boosted trees and the two-head network."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sidelined.columns import KEY_COLUMNS
from sidelined.functions.categories import risk_band
from sidelined.functions.sql import literal
from sidelined.models.bundles import load_bundle, release_bundle, init_model_dir
from sidelined.models.encoding import Encoding
from sidelined.models.experiment import (
    DEFAULT_SETTINGS,
    FULL_TRAIN_SPLITS,
    METRICS_SCHEMA,
    Experiment,
    ModelSettings,
    make_clipped_predictor,
)
from sidelined.models.inference import score, score_with_all_models
from sidelined.models.journal import TrainingJournal
from sidelined.models.network_training import (
    EPOCH_REPORT_SCHEMA,
    Shards,
    TrainingState,
    run_epoch,
)
from sidelined.models.ridge import predict_walk_forward
from sidelined.operators.metrics import prediction_metrics, two_part_loss
from sidelined.operators.prepared import read_panel
from sidelined.rules import DEFAULT_RULES, POSITION_ROLES, StudyRules
from sidelined.runtime.concurrency import run_concurrently
from sidelined.runtime.folders import resolve_output_dir
from sidelined.sources.tables import overwrite_table, create_small_df

_ACTUAL_DAYS_EXPR = "next_season_days AS actual_days"


def ridge_coefficients(
    spark: SparkSession,
    data_dir: str,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the ridge baseline on the train seasons and return its coefficients."""
    model = Experiment(read_panel(spark, data_dir, rules), settings).ridge()
    return create_small_df(spark, model.terms(), "term string, coefficient double")


def ridge_predictions(
    spark: SparkSession,
    data_dir: str,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the validation and test seasons with the ridge baseline."""
    panel = read_panel(spark, data_dir, rules)
    predictions_df = (
        Experiment(panel, settings).ridge().predict(panel.split("val", "test"))
    )
    return predictions_df.selectExpr(
        *KEY_COLUMNS, "split", _ACTUAL_DAYS_EXPR, "predicted_log", "predicted_days"
    )


def ridge_backtest(
    spark: SparkSession,
    data_dir: str,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a walk-forward backtest: evaluate each held-out season with a ridge model fitted on all earlier seasons."""
    predictions_df = predict_walk_forward(
        read_panel(spark, data_dir, rules).labelled,
        Encoding.for_levels(POSITION_ROLES),
        rules.last_train_season + 1,
        settings.ridge_penalty,
    )
    return prediction_metrics(
        predictions_df.selectExpr("*", _ACTUAL_DAYS_EXPR), ["season_id", "fitted_rows"]
    )


def boosted_trees(
    spark: SparkSession,
    data_dir: str,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit weighted boosted trees on the train seasons and score the validation seasons."""
    panel = read_panel(spark, data_dir, rules)
    [(model, _)] = Experiment(panel, settings).stopped_trees([settings.trees])
    return model.predict(panel.split("val")).selectExpr(
        *KEY_COLUMNS, _ACTUAL_DAYS_EXPR, "predicted_log", "predicted_days"
    )


def early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit boosted trees with early stopping, save the best iteration, and return the validation error per round."""
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    panel = read_panel(spark, data_dir, rules)
    [(model, val_errors)] = Experiment(panel, settings).stopped_trees([settings.trees])
    model.save(spark, f"{output_dir}/trees")
    val_count = panel.split("val").count()
    best_round = model.tree_count
    rows = [
        (round_no, val_count, error, round_no == best_round)
        for round_no, error in enumerate(val_errors, start=1)
    ]
    return create_small_df(
        spark, rows, "round_no int, val_rows bigint, val_error double, is_best boolean"
    )


def tune_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune boosted-tree hyperparameters; save the report and the model with the lowest validation error in days."""
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    search_result = Experiment(
        read_panel(spark, data_dir, rules), settings
    ).tune_trees()
    search_result.model.save(spark, f"{output_dir}/trees")
    return overwrite_table(search_result.report, output_dir, "tree_search")


def refit_trees(
    spark: SparkSession,
    data_dir: str,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit boosted trees with the selected hyperparameters on train plus validation and score the test seasons."""
    panel = read_panel(spark, data_dir, rules)
    predictions_df = (
        Experiment(panel, settings).final_trees().predict(panel.split("test"))
    )
    return predictions_df.selectExpr(
        *KEY_COLUMNS, _ACTUAL_DAYS_EXPR, "predicted_log", "predicted_days"
    )


def two_head_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the two-head network on the train seasons and score the validation seasons."""
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    panel = read_panel(spark, data_dir, rules)
    state = Experiment(panel, settings).network("train")
    write_epoch_losses(spark, state, output_dir)
    predictions_df = score(panel.split("val"), state.bundle(), floor=True)
    return predictions_df.selectExpr(
        *KEY_COLUMNS, _ACTUAL_DAYS_EXPR, "probability", "log_days", "predicted_days"
    )


def write_epoch_losses(
    spark: SparkSession, trained: TrainingState, output_dir: str
) -> None:
    """Write each epoch's mean loss to the ``epoch_losses`` table."""
    overwrite_table(
        create_small_df(spark, trained.history, EPOCH_REPORT_SCHEMA),
        output_dir,
        "epoch_losses",
    )


def train_resumably(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    stop_after: int | None = None,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the network, checkpointing after each epoch. Rerun with the same ``output_dir`` to resume."""
    train_df = read_panel(spark, data_dir, rules).split("train")
    return _continue_training(
        train_df, resolve_output_dir(spark, output_dir, data_dir), settings, stop_after
    )


def two_head_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the network for half the epochs, resume from the checkpoint, and return the loss per epoch."""
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    train_df = read_panel(spark, data_dir, rules).split("train")
    _continue_training(
        train_df, output_dir, settings, stop_after=settings.network.epochs // 2
    )
    return _continue_training(train_df, output_dir, settings, stop_after=None)


def _continue_training(
    train: DataFrame, output_dir: str, settings: ModelSettings, stop_after: int | None
) -> DataFrame:
    journal = TrainingJournal(train.sparkSession, f"{output_dir}/epochs")
    state = journal.train(train, settings.network, stop_after)
    if state.epoch == settings.network.epochs:
        release_bundle(train.sparkSession, state.bundle(), output_dir)
    return journal.history()


def two_head_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fine-tune the latest release on train plus validation, release the result, and return the loss per epoch."""
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    base_bundle = load_bundle(spark, model_dir or data_dir)
    train_df = read_panel(spark, data_dir, rules).split(*FULL_TRAIN_SPLITS)

    shards = Shards.of(train_df, base_bundle.encoding, settings.network.shard_rows)
    state = TrainingState.from_bundle(base_bundle, shards, settings.network)
    snapshots = [base_bundle]
    while state.epoch < settings.network.epochs:
        state = run_epoch(shards, state)
        snapshots.append(replace(base_bundle, layers=state.bundle().layers))
    release_bundle(spark, snapshots[-1], output_dir)

    losses_df = two_part_loss(
        score_with_all_models(train_df, snapshots),
        ["model_index"],
        literal(base_bundle.reg_weight),
    )
    return losses_df.selectExpr("model_index AS epoch", "n AS fitted_rows", "loss")


def tune_two_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune the learning rate and loss weight; save the report and the network that ranks validation rows best."""
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    search_result = Experiment(
        read_panel(spark, data_dir, rules), settings
    ).tune_network()
    release_bundle(spark, search_result.model, output_dir)
    return overwrite_table(search_result.report, output_dir, "network_search")


def model_selection(
    spark: SparkSession,
    data_dir: str,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train ridge, tuned trees and the network on the same seasons and select the best on the validation split."""
    experiment = Experiment(read_panel(spark, data_dir, rules), settings)
    ridge, tree_search, network = run_concurrently(
        spark,
        experiment.ridge,
        experiment.tune_trees,
        lambda: experiment.network("train"),
    )
    return experiment.compare_families(ridge, tree_search.model, network.bundle())


def final_comparison(
    spark: SparkSession,
    data_dir: str,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit the trees and network on train plus validation and compare them once on the held-out test seasons."""
    experiment = Experiment(read_panel(spark, data_dir, rules), settings)
    trees, network = run_concurrently(
        spark, experiment.final_trees, lambda: experiment.network(*FULL_TRAIN_SPLITS)
    )
    return experiment.compare_finalists(trees, network.bundle())


def train_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the network on train plus validation, release it, and score the test seasons with the reloaded bundle.

    ``output_dir`` can then be used as the model directory for the scoring jobs.
    """
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    panel = read_panel(spark, data_dir, rules)
    state = Experiment(panel, settings).network(*FULL_TRAIN_SPLITS)
    write_epoch_losses(spark, state, output_dir)
    reloaded_bundle = release_bundle(spark, state.bundle(), output_dir)
    predictions_df = score(panel.split("test"), reloaded_bundle)
    return predictions_df.selectExpr(
        *KEY_COLUMNS,
        _ACTUAL_DAYS_EXPR,
        "predicted_days",
        f"{risk_band('predicted_days')} AS risk_level",
    )


def retrain_and_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain the network and release it only if its validation MAE is lower than the serving model's.

    ``output_dir`` is the serving model directory. If it has no bundles yet, it is initialized from ``model_dir``,
    falling back to ``data_dir``. A better candidate is refitted on train plus validation before release. Test
    metrics are reported for the resulting serving bundle only and do not affect the release decision.
    """
    serving_dir = resolve_output_dir(spark, output_dir, data_dir)
    init_model_dir(spark, serving_dir, model_dir or data_dir)
    panel, incumbent_bundle = run_concurrently(
        spark,
        lambda: read_panel(spark, data_dir, rules),
        lambda: load_bundle(spark, serving_dir),
    )
    experiment = Experiment(panel, settings)

    incumbent_metrics, candidate_metrics = experiment.evaluate(
        [
            make_clipped_predictor(incumbent_bundle),
            make_clipped_predictor(experiment.network("train").bundle()),
        ],
        "val",
    )
    should_release = (
        None not in (incumbent_metrics.mae_days, candidate_metrics.mae_days)
        and candidate_metrics.mae_days < incumbent_metrics.mae_days
    )
    if should_release:
        release_bundle(
            spark, experiment.network(*FULL_TRAIN_SPLITS).bundle(), serving_dir
        )

    serving_bundle = load_bundle(spark, serving_dir)
    [test_metrics] = experiment.evaluate(
        [make_clipped_predictor(serving_bundle)], "test"
    )
    rows = [
        (
            "incumbent",
            incumbent_bundle.model_id,
            "val",
            *incumbent_metrics,
            should_release,
        ),
        ("candidate", None, "val", *candidate_metrics, should_release),
        ("serving", serving_bundle.model_id, "test", *test_metrics, should_release),
    ]
    return create_small_df(
        spark,
        rows,
        f"role string, model_id bigint, split string, {METRICS_SCHEMA}, released boolean",
    )
