"""Helpers for building Spark SQL expressions."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime


def literal(value: str | float | datetime | None) -> str:
    """Format a Python value as a SQL literal that preserves it exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Also escape a brace after a dollar sign to prevent Spark's variable substitution.
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_literal(values: Iterable[str | float | None]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, options: Iterable[str | float]) -> str:
    """Build a null-safe ``IN`` predicate: true if the value is one of the options, otherwise false."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ``(condition, result)`` branches, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def map_lookup(key: str, mapping: Mapping[str, str | float]) -> str:
    """Look up a key expression in a Python mapping. Missing keys return null."""
    return case_when(
        (f"{key} = {literal(name)}", literal(value)) for name, value in mapping.items()
    )


def stack(rows: Iterable[Sequence[str]], column_names: Sequence[str]) -> str:
    """Build a ``stack`` generator that unpivots each input row into one row per tuple of expressions."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(column_names)})"


def over_clause(partition_cols: Sequence[str], order_expr: str = "") -> str:
    """Build the ``OVER`` clause for a window function."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {order_expr}" if order_expr else ""
    return f"OVER ({partition_by} {order_by})"
