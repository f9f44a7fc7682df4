"""Ridge regression baseline, solved in closed form from moments that Spark aggregates in a single pass."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.columns import TARGET_COLUMN
from sidelined.functions.sql import literal
from sidelined.functions.targets import days_from_log
from sidelined.models.encoding import Encoding
from sidelined.operators.moments import (
    Moments,
    compute_moments,
    compute_moments_by_group,
    merge_moments,
)
from sidelined.sources.tables import create_small_df

DEFAULT_L2_PENALTY = 1.0


@dataclass(frozen=True)
class RidgeModel:
    """A linear model of the log target on unscaled features."""

    encoding: Encoding
    coefficients: tuple[float, ...]
    intercept: float

    def terms(self) -> list[tuple[str, float]]:
        """Return a (name, coefficient) pair for each encoded feature, followed by the intercept."""
        return [
            *zip(self.encoding.names, self.coefficients),
            ("intercept", self.intercept),
        ]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_log`` and ``predicted_days``, which can be negative."""
        return _predict(
            df, self.encoding, [literal(value) for _, value in self.terms()]
        )


def fit_ridge(
    train_df: DataFrame, encoding: Encoding, l2_penalty: float = DEFAULT_L2_PENALTY
) -> RidgeModel:
    """Minimize the sum of squared errors plus an L2 penalty on the coefficients. The intercept is not penalized."""
    moments = compute_moments(train_df, [*encoding.expressions, TARGET_COLUMN])
    if moments is None:
        raise ValueError("there are no rows to fit on")
    return _solve_normal_equations(moments, encoding, l2_penalty)


def predict_walk_forward(
    labelled_df: DataFrame,
    encoding: Encoding,
    first_season: int,
    l2_penalty: float = DEFAULT_L2_PENALTY,
) -> DataFrame:
    """Predict each season from ``first_season`` onward with a model fitted on all earlier seasons.

    ``fitted_rows`` holds the training row count. Per-season moments are computed in one pass and reused for every fit.
    A category absent from the training seasons is constant there and gets a zero coefficient, so sharing the encoding
    causes no data leakage.
    """
    moments_by_season = compute_moments_by_group(
        labelled_df, [*encoding.expressions, TARGET_COLUMN], "season_id"
    )
    seasons = sorted(moments_by_season)
    model_rows = []
    for season_index, season in enumerate(seasons):
        if season_index and season >= first_season:
            moments = merge_moments(
                moments_by_season[prior_season]
                for prior_season in seasons[:season_index]
            )
            model_rows.append(
                (
                    season,
                    moments.rows,
                    [
                        value
                        for _, value in _solve_normal_equations(
                            moments, encoding, l2_penalty
                        ).terms()
                    ],
                )
            )

    models_df = create_small_df(
        labelled_df.sparkSession,
        model_rows,
        "season_id int, fitted_rows bigint, terms array<double>",
    )
    terms = [f"terms[{index}]" for index in range(len(encoding.names) + 1)]
    return _predict(
        labelled_df.join(F.broadcast(models_df), "season_id"), encoding, terms
    ).drop("terms")


def _solve_normal_equations(
    moments: Moments, encoding: Encoding, l2_penalty: float
) -> RidgeModel:
    """Solve the normal equations for the non-constant features. The last column of ``moments`` is the target."""
    non_constant = np.flatnonzero(moments.varies[:-1])
    regularized_scatter = moments.scatter[
        np.ix_(non_constant, non_constant)
    ] + l2_penalty * np.eye(len(non_constant))
    coefficients = np.zeros(len(encoding.names))
    coefficients[non_constant] = np.linalg.solve(
        regularized_scatter, moments.scatter[non_constant, -1]
    )
    intercept = moments.mean[-1] - coefficients @ moments.mean[:-1]
    return RidgeModel(encoding, tuple(coefficients.tolist()), float(intercept))


def _predict(df: DataFrame, encoding: Encoding, terms: list[str]) -> DataFrame:
    dot_product = " + ".join(
        f"{term} * {value}"
        for term, value in zip(terms, [*encoding.expressions, "1"], strict=True)
    )
    scored_df = df.selectExpr("*", f"{dot_product} AS predicted_log")
    return scored_df.selectExpr(
        "*", f"{days_from_log('predicted_log')} AS predicted_days"
    )
