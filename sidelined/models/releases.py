"""Point-in-time lookup of the release that was current when each request was received, for any number of releases."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sidelined.functions.sql import literal
from sidelined.models.bundles import (
    BUNDLE_BATCH_SIZE,
    Bundle,
    Release,
    list_releases,
    load_releases,
)


class ReleaseCache:
    """A stream's LRU cache of bundles from a model directory. Weights are loaded only when a request needs them."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self._spark, self._model_dir = spark, model_dir
        self._held: dict[Release, Bundle] = {}

    def deal(self, requests_df: DataFrame) -> Iterator[tuple[DataFrame, list[Bundle]]]:
        """Split requests into time ranges and yield each with the bounded batch of bundles it needs, oldest first."""
        releases = self._needed(requests_df)
        for start in range(0, max(len(releases), 1), BUNDLE_BATCH_SIZE):
            end = start + BUNDLE_BATCH_SIZE
            period_df = requests_df
            if start:
                period_df = period_df.filter(
                    f"received_at >= {literal(releases[start].released_at)}"
                )
            if end < len(releases):
                period_df = period_df.filter(
                    f"received_at IS NULL OR received_at < {literal(releases[end].released_at)}"
                )
            yield period_df, self._bundles(releases[start:end])

    def _needed(self, requests_df: DataFrame) -> list[Release]:
        earliest, latest = requests_df.selectExpr(
            "min(received_at)", "max(received_at)"
        ).first()
        if earliest is None:
            return []
        releases = list_releases(self._spark, self._model_dir)
        release_times = [release.released_at for release in releases]
        span = slice(
            max(bisect_right(release_times, earliest) - 1, 0),
            bisect_right(release_times, latest),
        )
        if len(releases[span]) < 2:
            return releases[span]
        used_indices = (
            requests_df.selectExpr(release_index_expr(release_times[span]))
            .distinct()
            .collect()
        )
        return [
            releases[span][index] for (index,) in sorted(used_indices) if index >= 0
        ]

    def _bundles(self, releases: Sequence[Release]) -> list[Bundle]:
        cache_misses = [release for release in releases if release not in self._held]
        self._held.update(
            zip(cache_misses, load_releases(self._spark, self._model_dir, cache_misses))
        )
        for release in releases:
            self._held[release] = self._held.pop(release)
        self._held = dict(list(self._held.items())[-BUNDLE_BATCH_SIZE:])
        return [self._held[release] for release in releases]


def release_index_expr(release_times: Sequence[datetime], offset: int = 0) -> str:
    """Build a SQL binary search for the index of the latest release at or before ``received_at``, or -1 if none.

    ``release_times`` must be sorted in ascending order.
    """
    if not release_times:
        return str(offset - 1)
    mid = len(release_times) // 2
    left_expr = release_index_expr(release_times[:mid], offset)
    right_expr = release_index_expr(release_times[mid + 1 :], offset + mid + 1)
    return (
        f"IF(received_at >= {literal(release_times[mid])}, {right_expr}, {left_expr})"
    )
