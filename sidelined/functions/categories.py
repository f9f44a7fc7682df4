"""Expressions that map values to categories."""

from collections.abc import Mapping, Sequence

from sidelined.functions.sql import case_when, is_in, literal
from sidelined.rules import (
    DEFAULT_RULES,
    INJURY_KEYWORDS,
    POSITION_ROLES,
    RISK_BANDS,
    HIGHEST_RISK_BAND,
    UNKNOWN_GROUP,
    StudyRules,
)


def injury_group(
    reason: str, keywords: Mapping[str, Sequence[str]] = INJURY_KEYWORDS
) -> str:
    """Return the first group with a keyword that is a substring of the normalized reason, even within a word."""
    branches = [
        (
            " OR ".join(f"contains({reason}, {literal(word)})" for word in words),
            literal(group),
        )
        for group, words in keywords.items()
        if words
    ]
    return case_when(branches, otherwise=literal(UNKNOWN_GROUP))


def position_group(position: str) -> str:
    """Map a position to its group by exact match. Unknown roles, other spellings and padded values return null."""
    return case_when(
        (
            is_in(position, [prefix, *(f"{prefix} - {role}" for role in roles)]),
            literal(group),
        )
        for group, (prefix, roles) in POSITION_ROLES.items()
    )


def risk_band(days: str) -> str:
    """Map an unrounded number of days to its risk band. Null and NaN return null."""
    bounded_branches = [
        (f"{days} <= {upper_bound}", literal(band))
        for band, upper_bound in RISK_BANDS.items()
    ]
    return case_when(
        [*bounded_branches, (f"{days} <= double('inf')", literal(HIGHEST_RISK_BAND))]
    )


def temporal_split(season_id: str, rules: StudyRules = DEFAULT_RULES) -> str:
    """Assign ``train``, ``val`` or ``test`` by season to prevent leakage from future seasons."""
    cutoffs = {"train": rules.last_train_season, "val": rules.last_val_season}
    return case_when(
        [
            (f"{season_id} <= {cutoff}", literal(split))
            for split, cutoff in cutoffs.items()
        ],
        "'test'",
    )
