"""Impute missing heights and ages with exact medians over player-seasons."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.functions.sql import is_in, literal, map_lookup
from sidelined.operators.quantiles import medians
from sidelined.rules import POSITION_ROLES
from sidelined.runtime.intermediates import (
    materialize_as_parquet,
    materialize_with_metrics,
)

# Matches heights in whole millimetres up to three metres, which limits cardinality to 3,001 values.
_LOW_CARDINALITY_HEIGHT_FILTER = (
    "(height BETWEEN 0 AND 300 AND rint(height * 10) / 10 = height)"
)


@dataclass(frozen=True)
class Medians:
    """The median height of each position group with height data, and the median age across those groups."""

    heights: dict[str, float]
    age: float | None

    @classmethod
    def fit(cls, seasons: DataFrame, weight: str = "1") -> "Medians":
        """Compute medians from ``position_group``, ``height`` and ``age``, counting each row ``weight`` times."""
        heights_df = seasons.filter(is_in("position_group", POSITION_ROLES)).selectExpr(
            "*", "height AS value"
        )
        heights = dict(medians(heights_df, ["position_group"], weight).collect())
        ages_df = seasons.filter(is_in("position_group", heights)).selectExpr(
            "*", "'age' AS measure", "age AS value"
        )
        return cls(
            heights, dict(medians(ages_df, ["measure"], weight).collect()).get("age")
        )

    @property
    def fillable(self) -> str:
        """SQL predicate matching rows whose position group has a median height."""
        return is_in("position_group", self.heights)

    def filled_differently_by(self, other: "Medians") -> str:
        """Return a SQL predicate for valid profiles whose seasons ``other`` would impute or filter differently."""
        changed_groups = [
            group
            for group in POSITION_ROLES
            if self.heights.get(group) != other.heights.get(group)
        ]
        conditions = [
            is_in("position_group", sorted(self.heights.keys() ^ other.heights.keys())),
            f"height IS NULL AND {is_in('position_group', changed_groups)}",
            "false" if self.age == other.age else "date_of_birth IS NULL",
        ]
        return " OR ".join(conditions)

    def fill(self, seasons: DataFrame) -> DataFrame:
        """Filter to ``fillable`` rows, impute nulls, and add the ``height_imputed`` and ``age_imputed`` flags."""
        expressions = {
            "height": f"coalesce(height, {map_lookup('position_group', self.heights)})",
            "age": f"coalesce(age, {literal(self.age)})",
            "height_imputed": "height IS NULL",
            "age_imputed": f"age IS NULL AND {literal(self.age)} IS NOT NULL",
        }
        return seasons.filter(self.fillable).withColumns(
            {name: F.expr(expr) for name, expr in expressions.items()}
        )


def materialize_with_medians(seasons: DataFrame) -> tuple[DataFrame, Medians]:
    """Materialize player-seasons and compute their medians, during the write where possible.

    Spark's ``median`` keeps a counter per distinct value, which is safe for low-cardinality heights and for ages
    (birth years have four digits). Fall back to rescanning with ``Medians.fit`` if any other height occurs, or if a
    group has no heights and must therefore be excluded from the median age.
    """
    metric_exprs = {
        **{
            group: f"median(IF(position_group = {literal(group)} AND {_LOW_CARDINALITY_HEIGHT_FILTER}, height, NULL))"
            for group in POSITION_ROLES
        },
        "age": "median(IF(position_group IS NULL, NULL, age))",
        "other_heights": f"count_if(position_group IS NOT NULL AND NOT {_LOW_CARDINALITY_HEIGHT_FILTER})",
    }
    aliased_exprs = [f"{expr} AS `{name}`" for name, expr in metric_exprs.items()]
    materialized_df, metrics = materialize_with_metrics(
        seasons, lambda df: materialize_as_parquet(df, "seasons"), aliased_exprs
    )
    heights = {group: metrics[group] for group in POSITION_ROLES}
    if metrics["other_heights"] or None in heights.values():
        return materialized_df, Medians.fit(materialized_df)
    return materialized_df, Medians(heights, metrics["age"])
