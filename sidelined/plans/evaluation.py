"""Jobs that evaluate released models on the panel.

Bundles are loaded from ``model_dir``, which defaults to ``data_dir``. Single-model jobs use the latest release.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from sidelined.columns import KEY_COLUMNS
from sidelined.functions.categories import risk_band
from sidelined.functions.sql import map_lookup, over_clause
from sidelined.models.bundles import (
    Bundle,
    iter_bundle_batches,
    export_bundle,
    list_releases,
    load_bundle,
    load_releases,
)
from sidelined.models.inference import (
    model_id_expr,
    lookup_by_model_index,
    score,
    score_with_all_models,
)
from sidelined.operators import metrics
from sidelined.operators.monitoring import compute_feature_ablation
from sidelined.operators.panel import Panel
from sidelined.operators.prepared import read_panel
from sidelined.operators.ranking import with_ranks, with_ranks_by_count
from sidelined.operators.resampling import (
    METRICS,
    DEFAULT_RESAMPLES,
    compute_bootstrap_metrics,
    compute_gap_standard_error,
)
from sidelined.operators.shaping import aggregate, union_all
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.runtime.concurrency import parallel_map, run_concurrently
from sidelined.runtime.folders import resolve_output_dir
from sidelined.runtime.intermediates import materialize
from sidelined.sources.tables import create_small_df

CALIBRATION_BINS = 10

HELD_OUT_SPLITS = ("val", "test")


def load_panel_and_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, rules: StudyRules
) -> tuple[Panel, Bundle]:
    """Build the panel and load the latest bundle concurrently."""
    panel, bundle = run_concurrently(
        spark,
        lambda: read_panel(spark, data_dir, rules),
        lambda: load_bundle(spark, model_dir or data_dir),
    )
    return panel, bundle


def _summarize_all_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    rules: StudyRules,
    summarize: Callable[[Panel, list[Bundle]], DataFrame],
) -> DataFrame:
    """Summarize the panel for each batch of releases. Materializing a summary frees that batch's model weights."""
    batches = iter_bundle_batches(spark, model_dir or data_dir)
    panel, first_batch = run_concurrently(
        spark, lambda: read_panel(spark, data_dir, rules), lambda: next(batches)
    )
    summaries = [summarize(panel, first_batch)]
    for bundles in batches:
        summaries[-1] = materialize(summaries[-1])
        summaries.append(summarize(panel, bundles))
    return union_all(summaries)


def _predict_with_actuals(
    panel: Panel, bundle: Bundle, floor: bool = False
) -> DataFrame:
    """Score the labelled rows, returning predictions alongside ``actual_days``."""
    return score(
        panel.labelled.withColumnRenamed("next_season_days", "actual_days"),
        bundle,
        floor,
    )


def _predict_with_actuals_per_model(panel: Panel, bundles: list[Bundle]) -> DataFrame:
    """Score the labelled rows once per model, returning floored predictions alongside ``actual_days``."""
    scored_df = score_with_all_models(panel.labelled, bundles, floor=True)
    return scored_df.selectExpr(
        "*", f"{model_id_expr(bundles)} AS model_id", "next_season_days AS actual_days"
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare all releases on each split by error in days, rank correlation and top-decile hit rate."""

    def compute_metrics(panel: Panel, bundles: list[Bundle]) -> DataFrame:
        return metrics.prediction_metrics(
            _predict_with_actuals_per_model(panel, bundles), ["model_id", "split"]
        )

    return _summarize_all_models(spark, data_dir, model_dir, rules, compute_metrics)


def model_gap_uncertainty(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    resamples: int = DEFAULT_RESAMPLES,
    seed: int = 0,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each metric's gap between the latest and previous releases, with its bootstrap standard error.

    The gap is exact, and null if the metric is undefined for either release. Each held-out split is resampled by player
    because a player's seasons are not independent. The result is empty if there are fewer than two releases.
    """
    model_dir = model_dir or data_dir
    bundles = load_releases(spark, model_dir, list_releases(spark, model_dir)[-2:])
    gaps = (
        _iter_metric_gaps(read_panel(spark, data_dir, rules), bundles, resamples, seed)
        if len(bundles) == 2
        else []
    )
    return create_small_df(
        spark,
        gaps,
        "split string, metric string, players bigint, gap double, std_error double",
    )


def _iter_metric_gaps(
    panel: Panel, bundles: list[Bundle], resamples: int, seed: int
) -> Iterator[tuple]:
    """Yield ``model_gap_uncertainty`` rows for an old and a new bundle. A ``trial`` is a (bundle, split) pair."""
    spark = panel.rows.sparkSession
    old_trial_by_split = {
        split: 2 * index for index, split in enumerate(HELD_OUT_SPLITS)
    }
    split_dfs = parallel_map(
        spark,
        lambda split: with_ranks_by_count(panel.split(split), "next_season_days"),
        HELD_OUT_SPLITS,
    )
    scored_df = score_with_all_models(
        union_all(split_dfs), bundles, floor=True
    ).selectExpr(
        *KEY_COLUMNS,
        f"{map_lookup('split', old_trial_by_split)} + model_index AS trial",
        "predicted_days",
        "next_season_days AS actual_days",
        "average_rank AS actual_rank",
    )
    ranked_df = materialize(
        metrics.rank_by_risk(scored_df, ["trial"], keep=["actual_rank"])
    )
    point_estimates, bootstrap_metrics, player_counts = run_concurrently(
        spark,
        lambda: {
            row["trial"]: row
            for row in metrics.metrics_from_ranked(ranked_df, ["trial"]).collect()
        },
        lambda: compute_bootstrap_metrics(ranked_df, "trial", resamples, seed),
        aggregate(
            panel.split(*HELD_OUT_SPLITS), ["split"], "count(DISTINCT player_id)"
        ).collect,
    )
    for (split, num_players), metric in product(sorted(player_counts), METRICS):
        old_trial = old_trial_by_split[split]
        new_trial = old_trial_by_split[split] + 1
        if None in (
            point_estimates[old_trial][metric],
            point_estimates[new_trial][metric],
        ):
            yield split, metric, num_players, None, None
        else:
            gap = (
                point_estimates[new_trial][metric] - point_estimates[old_trial][metric]
            )
            yield split, metric, num_players, gap, compute_gap_standard_error(
                bootstrap_metrics[new_trial][metric],
                bootstrap_metrics[old_trial][metric],
            )


def approx_spearman(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate Spearman correlation per release and split. Use when exact ranking is too expensive."""

    def estimate_spearman(panel: Panel, bundles: list[Bundle]) -> DataFrame:
        return metrics.sketched_spearman(
            _predict_with_actuals_per_model(panel, bundles), ["model_id", "split"]
        )

    return _summarize_all_models(spark, data_dir, model_dir, rules, estimate_spearman)


def two_head_loss(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the two-part training loss of each release on each split."""

    def compute_loss(panel: Panel, bundles: list[Bundle]) -> DataFrame:
        reg_weight = lookup_by_model_index(
            [bundle.reg_weight for bundle in bundles], "double"
        )
        losses_df = metrics.two_part_loss(
            score_with_all_models(panel.labelled, bundles),
            ["model_index", "split"],
            reg_weight,
        )
        return losses_df.selectExpr(
            f"{model_id_expr(bundles)} AS model_id", "* EXCEPT (model_index)"
        )

    return _summarize_all_models(spark, data_dir, model_dir, rules, compute_loss)


def metrics_by_segment(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute prediction metrics by season and position group."""
    scored_df = _predict_with_actuals(
        *load_panel_and_model(spark, data_dir, model_dir, rules), floor=True
    )
    return metrics.prediction_metrics(scored_df, ["season_id", "position_group"])


def average_rank(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank all labelled rows by actual and by predicted days, assigning ties their average rank."""
    scored_df = _predict_with_actuals(
        *load_panel_and_model(spark, data_dir, model_dir, rules)
    )
    days_df = materialize(
        scored_df.selectExpr(*KEY_COLUMNS, "actual_days", "predicted_days")
    )
    predicted_ranks_df = with_ranks(days_df, "predicted_days", KEY_COLUMNS).selectExpr(
        *days_df.columns, "average_rank AS predicted_rank"
    )
    ranked_df = with_ranks_by_count(predicted_ranks_df, "actual_days", counted=days_df)
    return ranked_df.selectExpr(
        *days_df.columns, "average_rank AS actual_rank", "predicted_rank"
    )


def capture_curve(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute how many next-season absences a watch list captures at each size from 1 to 100 percent of a split."""
    scored_df = _predict_with_actuals(
        *load_panel_and_model(spark, data_dir, model_dir, rules), floor=True
    )
    return metrics.capture_by_percent(scored_df, ["split"])


def risk_band_outcomes(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a confusion matrix of predicted versus actual risk bands for each split."""
    confusion_df = aggregate(
        _predict_with_actuals(*load_panel_and_model(spark, data_dir, model_dir, rules)),
        [
            "split",
            f"{risk_band('predicted_days')} AS predicted_band",
            f"{risk_band('actual_days')} AS actual_band",
        ],
        "count(*) AS row_count",
        "avg(actual_days) AS mean_actual_days",
    )
    share_expr = f"row_count / sum(row_count) {over_clause(['split', 'predicted_band'])} AS share"
    return confusion_df.selectExpr(
        "split",
        "predicted_band",
        "actual_band",
        "row_count",
        share_expr,
        "mean_actual_days",
    )


def probability_calibration(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the predicted absence probability with the observed absence rate per split and probability bin."""
    return aggregate(
        _predict_with_actuals(*load_panel_and_model(spark, data_dir, model_dir, rules)),
        [
            "split",
            f"int(least(floor({CALIBRATION_BINS} * probability), {CALIBRATION_BINS - 1})) AS bin",
        ],
        "count(*) AS n",
        "avg(probability) AS mean_probability",
        "count_if(actual_days > 0) / count(*) AS injured_share",
    )


def feature_reliance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Measure feature importance on the validation split by ablating one feature at a time."""
    panel, bundle = load_panel_and_model(spark, data_dir, model_dir, rules)
    return compute_feature_ablation(panel.split("train"), panel.split("val"), bundle)


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Export each release to its own directory, reload it, and summarize its metadata and predictions."""
    output_dir = resolve_output_dir(spark, output_dir, data_dir)
    return _summarize_all_models(
        spark,
        data_dir,
        model_dir,
        rules,
        partial(_summarize_reloaded_models, output_dir=output_dir),
    )


def _summarize_reloaded_models(
    panel: Panel, bundles: list[Bundle], output_dir: str
) -> DataFrame:
    spark = panel.rows.sparkSession

    def export_and_reload(bundle: Bundle) -> Bundle:
        export_dir = f"{output_dir}/model-{bundle.model_id}"
        export_bundle(spark, bundle, export_dir)
        return load_bundle(spark, export_dir)

    reloaded_bundles = parallel_map(spark, export_and_reload, bundles)
    stats_df = aggregate(
        score_with_all_models(panel.rows, reloaded_bundles),
        ["model_index"],
        "count(*)",
        "avg(predicted_days)",
    )
    stats_by_model = {index: stats for index, *stats in stats_df.collect()}
    rows = [
        (
            bundle.model_id,
            bundle.input_dim,
            bundle.hidden_dim,
            bundle.reg_weight,
            ",".join(bundle.feature_order),
            bundle.parameter_count,
            *stats_by_model.get(index, (0, None)),
        )
        for index, bundle in enumerate(reloaded_bundles)
    ]
    return create_small_df(
        spark,
        rows,
        "model_id bigint, input_dim int, hidden_dim int, reg_weight double, feature_order string, "
        "parameter_count bigint, rows_scored bigint, mean_predicted_days double",
    )
