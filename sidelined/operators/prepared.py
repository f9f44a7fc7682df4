"""Cleaned inputs shared across jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sidelined.columns import PANEL_COLUMNS
from sidelined.operators import cleaning
from sidelined.operators.panel import Candidates, Panel
from sidelined.operators.totals import (
    aggregate_season_absence,
    aggregate_season_workload,
)
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.runtime.concurrency import run_concurrently
from sidelined.runtime.intermediates import materialize_as_parquet
from sidelined.sources.schemas import PANEL, PERFORMANCES
from sidelined.sources.tables import Sources, table_exists, get_table_path


@dataclass(frozen=True)
class Prepared:
    """The raw tables and their derived datasets, each built on first access and then reused.

    ``store_spells`` also materializes the cleaned spells, to avoid reparsing their text when several reports use them.
    """

    sources: Sources
    rules: StudyRules = DEFAULT_RULES
    store_spells: bool = False

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
    ) -> "Prepared":
        """Read the source Parquet tables from ``data_dir``."""
        return cls(Sources.read(spark, data_dir), rules)

    @cached_property
    def spells(self) -> DataFrame:
        """The cleaned injury spells."""
        spells = cleaning.clean_spells(self.sources.injuries, self.rules)
        return materialize_as_parquet(spells, "spells") if self.store_spells else spells

    @cached_property
    def appearances(self) -> DataFrame:
        """The cleaned performance rows."""
        return cleaning.appearances(self.sources.performances, self.rules)

    @cached_property
    def candidates(self) -> Candidates:
        """All played seasons, before the final panel filters are applied."""
        workload, absence, profiles = run_concurrently(
            self.sources.profiles.sparkSession,
            lambda: aggregate_season_workload(self.appearances),
            lambda: aggregate_season_absence(self.spells),
            lambda: cleaning.get_valid_profiles(self.sources.profiles, self.rules),
        )
        return Candidates.build(workload, absence, profiles, self.rules)

    @cached_property
    def panel(self) -> Panel:
        """The player-season panel."""
        return Panel(self.candidates.panel_rows(), self.rules)


def read_panel(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> Panel:
    """Build the panel from the raw tables in ``data_dir``.

    If the directory contains a published panel instead of raw tables, read it directly so that multiple jobs can
    share one preparation run. In that case, only the split years in ``rules`` apply.
    """
    if table_exists(spark, data_dir, PANEL) and not table_exists(
        spark, data_dir, PERFORMANCES
    ):
        return Panel(
            spark.read.parquet(get_table_path(data_dir, PANEL)).selectExpr(
                *PANEL_COLUMNS
            ),
            rules,
        )
    return Prepared.read(spark, data_dir, rules).panel
