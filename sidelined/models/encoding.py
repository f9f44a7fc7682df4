"""Encode the model features as a single numeric vector."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sidelined.columns import CATEGORICAL_FEATURE, NUMERIC_FEATURES
from sidelined.functions.sql import literal
from sidelined.operators.shaping import collect_bounded

MAX_CATEGORY_LEVELS = 1000


@dataclass(frozen=True)
class Encoding:
    """The layout of a model's feature vector.

    Each name is either a numeric feature, passed through unscaled, or a one-hot indicator ``position_group=<level>``.
    A null or unseen position group is encoded as all zeros.
    """

    names: tuple[str, ...]

    def __post_init__(self) -> None:
        prefix = f"{CATEGORICAL_FEATURE}="
        if unknown := [
            name
            for name in self.names
            if name not in NUMERIC_FEATURES and not name.startswith(prefix)
        ]:
            raise ValueError(f"not model inputs: {unknown}")

    @classmethod
    def for_levels(cls, levels: Iterable[str]) -> "Encoding":
        """Build an encoding with all numeric features and one indicator per category level, sorted by name."""
        return cls(
            tuple(
                sorted(
                    [
                        *NUMERIC_FEATURES,
                        *(f"{CATEGORICAL_FEATURE}={level}" for level in levels),
                    ]
                )
            )
        )

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Encoding":
        """Learn the category levels from the training data, so that later seasons cannot change the layout."""
        levels_df = (
            train_df.selectExpr(CATEGORICAL_FEATURE)
            .filter(f"{CATEGORICAL_FEATURE} IS NOT NULL")
            .distinct()
        )
        return cls.for_levels(
            level
            for (level,) in collect_bounded(
                levels_df, MAX_CATEGORY_LEVELS, "position groups"
            )
        )

    @property
    def inputs(self) -> list[str]:
        """The source column for each element of the vector."""
        return [name.partition("=")[0] for name in self.names]

    @property
    def expressions(self) -> list[str]:
        """One SQL expression per element of the vector."""
        parts = (name.partition("=") for name in self.names)
        return [
            f"double({column} <=> {literal(level)})" if separator else column
            for column, separator, level in parts
        ]

    @property
    def vector(self) -> str:
        """A SQL expression for the feature vector as an array of doubles."""
        return f"CAST(array({', '.join(self.expressions)}) AS ARRAY<DOUBLE>)"
