"""Merge duplicate, overlapping and adjacent injury spells into continuous absence episodes."""

from pyspark.sql import DataFrame

from sidelined.functions.sql import over_clause
from sidelined.operators.shaping import aggregate


def merge_spells(spells_df: DataFrame) -> DataFrame:
    """Merge cleaned spells into one row per player and contiguous date range (gaps and islands).

    A spell covers ``ceil(days_missed)`` days from its start date. Spells with no player ID or no days missed are
    excluded. Spells are pre-aggregated by player and start date, so each window partition has at most one row per day
    of the study, even for a heavily skewed key such as a placeholder player ID.
    """
    daily_df = aggregate(
        spells_df.filter("player_id IS NOT NULL AND days_missed > 0"),
        ["player_id", "date(from_date) AS first_day"],
        "int(max(ceil(days_missed))) AS longest",
        "count(*) AS spells",
        "sum(days_missed) AS reported_days",
        "sum(ceil(days_missed)) AS covered_days",
    ).selectExpr("*", "date_add(first_day, longest - 1) AS last_day")

    preceding_window = over_clause(
        ["player_id"], "first_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    flagged_df = daily_df.selectExpr(
        "*",
        f"datediff(first_day, max(last_day) {preceding_window}) > 1 AS after_free_day",
    )
    numbered_df = flagged_df.selectExpr(
        "*",
        f"count_if(after_free_day) {over_clause(['player_id'], 'first_day')} AS episode",
    )

    calendar_days_expr = "(datediff(max(last_day), min(first_day)) + 1)"
    return aggregate(
        numbered_df,
        ["player_id", "episode"],
        "min(first_day) AS first_day",
        "max(last_day) AS last_day",
        f"{calendar_days_expr} AS calendar_days",
        "sum(spells) AS spells",
        "sum(reported_days) AS reported_days",
        f"sum(covered_days) - {calendar_days_expr} AS double_counted_days",
    ).drop("episode")
