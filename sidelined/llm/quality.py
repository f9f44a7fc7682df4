"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with an inner product, so fitting reduces
to one set of normal equations, accumulated independently per partition. Isotonic regression then maps ridge scores to
the fraction of good documents. It is fitted on leave-one-out scores, which ridge regression provides in closed form, so
both steps can use all labels.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.llm.characters import CHARACTER_CLASSES, character_classes, code_points
from sidelined.llm.frames import (
    matrix_to_list_array,
    iter_batch_slices,
    to_valid_text,
    with_arrow_columns,
)
from sidelined.operators.folding import as_matrix, fold_partitions
from sidelined.operators.shaping import aggregate
from sidelined.runtime.intermediates import materialize, materialize_with_metrics

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_word_share",
    "top_word_share",
    "repeated_line_share",
    "compressed_share",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
)

# Each task's partial sums are about the size of 4,000 rows, so give each task many more rows than that where possible.
_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters: the number of random features, kernel bandwidth in standard deviations, and ridge penalty.

    Calibration bins ridge scores by rounding them to ``resolution``.
    """

    features: int = 256
    bandwidth: float = 5.0
    penalty: float = 0.3
    resolution: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Random feature parameters, ridge ``weights`` (intercept last), and the points of the calibration curve."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: Sequence[float] = (0.0,)
    chances: Sequence[float] = (0.5,)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return random Fourier features that approximate the kernel, followed by an intercept column of ones."""
        fourier_features = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * math.sqrt(2 / len(self.phases))
        return np.column_stack([fourier_features, np.ones(len(fourier_features))])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good. Rounding masks floating-point noise in matrix products."""
        return np.interp(
            (self.features(statistics) @ self.weights).round(7),
            self.knots,
            self.chances,
        )


def with_text_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``statistics`` array for each full text, in ``STATISTIC_NAMES`` order. Null text is treated as empty."""
    return with_arrow_columns(
        df,
        [to_valid_text(text_col)],
        "statistics array<double>",
        lambda: lambda texts: [matrix_to_list_array(_compute_statistics_matrix(texts))],
    )


def fit_quality_model(
    training_df: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the model on all rows of ``statistics`` and ``label`` (1 for good, 0 for bad, or a soft label in between).

    Rows with a null in either column are dropped, and duplicates count each time. With no rows, every score is 0.5.
    """
    labelled_df = training_df.selectExpr(
        "statistics", "double(label) AS label"
    ).na.drop()
    moment_exprs = {
        f"{agg_func}_{statistic}": f"{agg_func}(statistics[{index}])"
        for agg_func in ("avg", "stddev_pop")
        for index, statistic in enumerate(STATISTIC_NAMES)
    }
    metric_exprs = [
        "count(*) AS row_count",
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in moment_exprs.items()),
    ]
    labelled_df, metrics = materialize_with_metrics(
        labelled_df, materialize, metric_exprs
    )

    mean, stddev = np.reshape([metrics[name] for name in moment_exprs], (2, -1)).round(
        9
    )
    rng = np.random.default_rng(settings.seed)
    frequencies = (
        rng.normal(size=(len(STATISTIC_NAMES), settings.features)) / settings.bandwidth
    )
    phases = rng.uniform(0, 2 * math.pi, settings.features)
    # Clamp the standard deviation so that a statistic that is nearly constant in training cannot dominate at inference.
    model = QualityModel(
        mean,
        frequencies / np.maximum(stddev, 0.05)[:, None],
        phases,
        np.zeros(len(phases) + 1),
    )
    if not metrics["row_count"]:
        return model

    labelled_df = labelled_df.coalesce(math.ceil(metrics["row_count"] / _ROWS_PER_TASK))
    sums = fold_partitions(
        labelled_df, lambda batches, _: _normal_equations(model, batches), sum
    )
    gram_inverse = np.linalg.pinv(
        sums[:, :-1] + np.diag([*[settings.penalty] * settings.features, 0]),
        hermitian=True,
    )
    fitted_model = replace(model, weights=gram_inverse @ sums[:, -1])
    return _calibrate_model(
        fitted_model, gram_inverse, labelled_df, settings.resolution
    )


def with_quality_score(
    df: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    statistics: str | None = None,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text. Pass a ``statistics`` column name to avoid recomputing them.

    Null text is scored as empty, and identical texts get the same score. All rows are kept, including duplicates, and
    any existing ``score`` column is replaced.
    """

    def score_batch(column: pa.Array) -> list:
        return [
            model.scores(
                as_matrix(column, len(STATISTIC_NAMES))
                if statistics
                else _compute_statistics_matrix(column)
            )
        ]

    return with_arrow_columns(
        df,
        [F.col(statistics) if statistics else to_valid_text(text_col)],
        "score double",
        lambda: score_batch,
    )


def text_statistics(text: str) -> list[float]:
    """Compute the statistics in ``STATISTIC_NAMES``. Ratios are smoothed because they are noisy for short texts."""
    word_counts = Counter(text.split())
    lines = [line for line in text.split("\n") if line]
    encoded = text.encode()
    num_words = word_counts.total()
    class_counts = np.bincount(
        character_classes().take(code_points(text)), minlength=len(CHARACTER_CLASSES)
    )
    return [
        math.log1p(num_words),
        math.log((len(text) + 30) / (num_words + 5)),
        math.log1p(num_words / max(len(lines), 1)),
        (len(word_counts) + 1) / (num_words + 1),
        (max(word_counts.values(), default=1) - 1) / (num_words + 1),
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        len(zstandard.compress(encoded, 1)) / (len(encoded) + 30),
        *(class_counts / (len(text) + 10)),
    ]


def fit_isotonic_regression(
    points: Sequence[Sequence[float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on ``(x, sum of y, count)`` in ascending x. Return each pool's mean x and mean y."""
    pools = []
    for x, y_sum, count in points:
        pool = np.array([x * count, y_sum, count], float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    x, y_sum, count = np.transpose(pools)
    return x / count, y_sum / count


def _compute_statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(text) for text in texts.to_pylist()])


def _normal_equations(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Accumulate the Gram matrix of the features, with the feature-label products as an extra column."""
    sums = np.zeros((len(model.weights), len(model.weights) + 1))
    for batch in batches:
        for statistics, labels in iter_batch_slices(batch.columns):
            features = model.features(as_matrix(statistics, len(STATISTIC_NAMES)))
            sums += features.T @ np.column_stack([features, labels.to_numpy()])
    return sums


def _calibrate_model(
    model: QualityModel,
    gram_inverse: np.ndarray,
    labelled_df: DataFrame,
    resolution: float,
) -> QualityModel:
    def bin_leave_one_out_scores(statistics: pa.Array, labels: pa.Array) -> list:
        features = model.features(as_matrix(statistics, len(STATISTIC_NAMES)))
        leverage = np.minimum((features @ gram_inverse * features).sum(axis=1), 0.999)
        scores = (features @ model.weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return [np.rint(scores.clip(0, 1) / resolution).astype(np.int64)]

    binned_df = with_arrow_columns(
        labelled_df,
        [F.col("statistics"), F.col("label")],
        "step bigint",
        lambda: bin_leave_one_out_scores,
    )
    bins = sorted(aggregate(binned_df, ["step"], "sum(label)", "count(*)").collect())
    knots, probabilities = fit_isotonic_regression(
        [
            (bin_index * resolution, label_sum, count)
            for bin_index, label_sum, count in bins
        ]
    )
    return replace(model, knots=knots, chances=probabilities.clip(0, 1))
