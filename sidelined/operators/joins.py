"""Join helpers with size-aware broadcasting and data skew handling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.functions.sql import is_in
from sidelined.runtime.intermediates import materialize_and_count

# Tables with a few short columns stay below about 100 MB at this row count.
MAX_BROADCAST_ROWS = 1_000_000

# A key is hot if it exceeds this fraction of the rows, so there are at most 1 / HOT_KEY_SHARE hot keys.
HOT_KEY_SHARE = 0.0005


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow table with this row count is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count allows; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if is_broadcastable(row_count) else df


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a fact table to a narrow dimension table that is unique on the join key.

    A small dimension is broadcast in full. For a large one, only the hot-key rows are broadcast, so facts with a hot
    or null key avoid the shuffle and the remaining, evenly distributed facts use a shuffle join. Hot keys are detected
    in ``key_source`` if given, which may be cheaper to scan than the facts; this affects only performance.
    """
    return lookup_join_with_size(
        facts, *materialize_and_count(dimension), join_key, key_source
    )


def lookup_join_with_size(
    facts: DataFrame,
    dimension: DataFrame,
    row_count: int,
    join_key: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``lookup_join`` with an already materialized dimension of at most ``row_count`` rows."""
    if is_broadcastable(row_count):
        return facts.join(F.broadcast(dimension), join_key, "left")

    keys_df = (facts if key_source is None else key_source).filter(
        f"{join_key} IS NOT NULL"
    )
    is_hot_key = f"({join_key} IS NULL OR {is_in(join_key, keys_df.freqItems([join_key], HOT_KEY_SHARE).first()[0])})"
    skewed_df = facts.filter(is_hot_key).join(
        F.broadcast(dimension.filter(is_hot_key)), join_key, "left"
    )
    return skewed_df.unionByName(
        facts.filter(f"NOT {is_hot_key}").join(dimension, join_key, "left")
    )
