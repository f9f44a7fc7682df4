"""Connected components of a graph stored as an edge list."""

from itertools import count

from pyspark.sql import DataFrame

from sidelined.llm.frames import LookupTable
from sidelined.operators.shaping import aggregate
from sidelined.runtime.intermediates import materialize_and_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected edges (``vertex``, ``other``) with its ``component``.

    A component is identified by one of its vertices. Each iteration contracts every vertex into the first vertex of
    its closed neighbourhood and drops the resulting self-loops. Even iterations order by ID, which collapses a star
    centred on its smallest vertex in one pass. Odd iterations order pseudo-randomly, which shrinks any graph by a
    constant factor, so the iteration count is logarithmic even for long chains. Only aggregations group the edges of
    a high-degree vertex, which limits skew.
    """
    merge_lookups = []
    for iteration in count():
        symmetric_df = edges_df.selectExpr(
            "stack(2, vertex, other, other, vertex) AS (vertex, other)"
        )
        neighbours_df = symmetric_df.selectExpr(
            "vertex", "explode(array(vertex, other)) AS other"
        )
        sort_key = f"xxhash64({iteration}, other)" if iteration % 2 else "other"
        merge_lookup = LookupTable(
            aggregate(neighbours_df, ["vertex"], f"min_by(other, {sort_key}) AS merged")
        )
        merge_lookups.append(merge_lookup)
        for _ in range(2):
            edges_df = merge_lookup.join(edges_df).selectExpr(
                "other AS vertex", "merged AS other"
            )
        canonical_df = edges_df.selectExpr(
            "greatest(vertex, other) AS vertex", "least(vertex, other) AS other"
        )
        edges_df, edge_count = materialize_and_count(
            canonical_df.filter("vertex <> other").distinct()
        )
        if not edge_count:
            break

    members_df = merge_lookups[0].table.selectExpr(
        "vertex AS member", "merged AS vertex"
    )
    for merge_lookup in merge_lookups[1:]:
        members_df = merge_lookup.join(members_df).selectExpr(
            "member", "coalesce(merged, vertex) AS vertex"
        )
    return members_df.selectExpr("member AS vertex", "vertex AS component")
