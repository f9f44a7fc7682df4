"""Point-in-time snapshots of the panel at the end of past seasons, excluding late-arriving data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sidelined.columns import KEY_COLUMNS, SEASON_COLUMNS
from sidelined.functions.calendar import season_id_from_timestamp
from sidelined.functions.sql import is_in
from sidelined.operators import cleaning
from sidelined.operators.imputation import Medians
from sidelined.operators.panel import (
    SEASON_PROFILE_COLUMNS,
    Candidates,
    build_candidate_seasons,
)
from sidelined.operators.shaping import aggregate, union_all
from sidelined.operators.totals import (
    aggregate_injury_group_days,
    aggregate_season_absence,
    aggregate_season_workload,
)
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.runtime.concurrency import parallel_map, run_concurrently
from sidelined.runtime.intermediates import materialize, materialize_as_parquet
from sidelined.sources.tables import Sources


@dataclass(frozen=True)
class LoadHistory:
    """The two fact tables aggregated by player, season and ingestion season (``load_season``).

    The sums can be re-aggregated, so one scan of each source supports any number of snapshots.
    """

    workload: DataFrame
    days: DataFrame
    profiles: DataFrame
    rules: StudyRules = DEFAULT_RULES

    @classmethod
    def build(
        cls, sources: Sources, rules: StudyRules = DEFAULT_RULES
    ) -> "LoadHistory":
        """Clean, aggregate and materialize the sources. Only ``hindsight`` includes rows with a null ``loaded_at``."""
        load_keys = [f"{season_id_from_timestamp('loaded_at')} AS load_season"]
        tables = {
            "workload": aggregate_season_workload(
                cleaning.appearances(sources.performances, rules, ["loaded_at"]),
                load_keys,
            ),
            "days": aggregate_injury_group_days(
                cleaning.clean_spells(sources.injuries, rules, ["loaded_at"]), load_keys
            ),
            "profiles": cleaning.get_valid_profiles(sources.profiles, rules),
        }
        spark = sources.profiles.sparkSession
        return cls(
            *parallel_map(
                spark, lambda name: materialize_as_parquet(tables[name], name), tables
            ),
            rules,
        )

    def hindsight(self) -> DataFrame:
        """Return the panel rows built from all loads, including late-arriving data."""
        workload = aggregate_season_workload(self.workload)
        absence = aggregate_season_absence(self.days)
        return Candidates.build(
            workload, absence, self.profiles, self.rules
        ).panel_rows()

    def as_first_known(self, seasons: Sequence[int]) -> DataFrame:
        """Return each season's panel rows as of the end of that season, imputed with point-in-time medians."""
        if not seasons:
            raise ValueError("there is no season to replay")
        is_on_time = f"{is_in('season_id', seasons)} AND load_season <= season_id"
        workload = aggregate_season_workload(self.workload.filter(is_on_time))
        absence = aggregate_season_absence(self.days.filter(is_on_time))
        snapshot_df = build_candidate_seasons(
            workload, absence, self.profiles, self.rules
        ).filter("within_limit")
        materialized_df, season_medians = run_concurrently(
            self.profiles.sparkSession,
            lambda: materialize_as_parquet(
                snapshot_df.selectExpr(*SEASON_COLUMNS),
                "known",
                partition_by="season_id",
            ),
            lambda: self._medians_after(seasons),
        )
        imputed_dfs = (
            medians.fill(materialized_df.filter(f"season_id = {season}"))
            for season, medians in zip(seasons, season_medians)
        )
        return union_all(imputed_dfs).selectExpr(*SEASON_COLUMNS)

    def _medians_after(self, seasons: Sequence[int]) -> list[Medians]:
        """Compute medians as of each season's end, over the player-seasons of any year first loaded by then."""
        first_loads = aggregate(
            self.workload, KEY_COLUMNS, "min(load_season) AS load_season"
        ).join(self.profiles, "player_id")
        counts = materialize(
            aggregate(
                first_loads,
                ["load_season", *SEASON_PROFILE_COLUMNS],
                "count(*) AS seasons",
            )
        )
        snapshot_dfs = (counts.filter(f"load_season <= {season}") for season in seasons)
        return parallel_map(
            counts.sparkSession,
            lambda df: Medians.fit(df, weight="seasons"),
            snapshot_dfs,
        )
