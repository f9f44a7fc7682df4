"""Classify text using a table of keyword rules."""

from pyspark.sql import DataFrame

from sidelined.functions.sql import literal
from sidelined.operators.shaping import aggregate
from sidelined.rules import UNKNOWN_GROUP

# Up to this many rules are inlined in the query and evaluated sequentially; larger rule sets use a join.
MAX_INLINE_RULES = 1000

# Length of the keyword prefix (the anchor) used as the join key to find candidate matches.
ANCHOR_LENGTH = 4


def with_rule_group(df: DataFrame, text_column: str, rules: DataFrame) -> DataFrame:
    """Add the ``rule_group`` of the first rule whose keyword is a substring of a lowercase text column.

    Rules are ordered by ``priority``, then ``rule_id``. Null and empty keywords never match. Matching runs per row,
    so aggregate the input by text first.
    """
    valid_rules = rules.filter("keyword <> ''").selectExpr(
        "priority", "rule_id", "lower(keyword) AS keyword", "rule_group"
    )
    collected_rules = valid_rules.take(MAX_INLINE_RULES + 1)
    if len(collected_rules) > MAX_INLINE_RULES:
        matched_df = df.join(
            _first_matches(df, text_column, valid_rules), text_column, "left"
        )
        group_expr = "_rule.rule_group"
    else:
        rule_literals = ", ".join(
            f"({literal(rule.keyword)}, {literal(rule.rule_group)})"
            for rule in sorted(collected_rules)
        )
        rules_expr = f"CAST(array({rule_literals}) AS ARRAY<STRUCT<keyword: STRING, rule_group: STRING>>)"
        matched_df = df
        group_expr = f"get(filter({rules_expr}, rule -> contains({text_column}, rule.keyword)), 0).rule_group"
    return matched_df.selectExpr(
        *df.columns, f"coalesce({group_expr}, {literal(UNKNOWN_GROUP)}) AS rule_group"
    )


def _first_matches(df: DataFrame, text_column: str, rules: DataFrame) -> DataFrame:
    """Return the first matching rule per text. A keyword match implies a prefix match, so the join misses none."""
    ngrams_expr = f"transform(sequence(1, {ANCHOR_LENGTH}), size -> array_join(slice(letters, start + 1, size), ''))"
    anchors_expr = (
        f"array_distinct(flatten(transform(letters, (letter, start) -> {ngrams_expr})))"
    )
    texts = (
        df.selectExpr(text_column)
        .distinct()
        .selectExpr(text_column, f"split({text_column}, '') AS letters")
    )
    candidates = texts.selectExpr(
        text_column, f"explode({anchors_expr}) AS anchor"
    ).join(rules.selectExpr("*", f"left(keyword, {ANCHOR_LENGTH}) AS anchor"), "anchor")
    matches = candidates.filter(f"contains({text_column}, keyword)")
    return aggregate(
        matches, [text_column], "min(struct(priority, rule_id, rule_group)) AS _rule"
    )
