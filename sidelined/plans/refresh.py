"""Incremental refresh of a stored panel from new and late-arriving rows."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, Row, SparkSession

from sidelined.columns import DAYS_MISSED_COLUMNS, KEY_COLUMNS, PANEL_COLUMNS
from sidelined.functions.sql import case_when, literal
from sidelined.operators import cleaning
from sidelined.operators.imputation import Medians
from sidelined.operators.joins import broadcast_if_small
from sidelined.operators.panel import (
    SEASON_PROFILE_COLUMNS,
    Candidates,
    build_candidate_seasons,
)
from sidelined.operators.shaping import aggregate, union_all
from sidelined.operators.totals import (
    aggregate_season_absence,
    aggregate_season_workload,
)
from sidelined.rules import DEFAULT_RULES, StudyRules
from sidelined.runtime.concurrency import parallel_map
from sidelined.runtime.folders import resolve_output_dir
from sidelined.runtime.intermediates import materialize, materialize_and_count
from sidelined.sources.batch_tables import BatchTable, KeyedTable, KeyFilter
from sidelined.sources.tables import Sources, create_small_df

Table = TypeVar("Table")

# Profiles have no load timestamp, so changes are detected by comparing one checksum per hash bucket of players.
NUM_PROFILE_BUCKETS = 1 << 18

_BUCKET_EXPR = f"pmod(xxhash64(player_id), {NUM_PROFILE_BUCKETS}) AS bucket"
_CHECKSUM_EXPR = "sum(CAST(xxhash64(to_json(struct(player_id, date_of_birth, position, height))) AS DECIMAL(28, 0))) AS checksum"
_PROFILE_ATTRIBUTES = ("position_group", "height", "age")
_WATERMARK_SCHEMA = (
    "loaded_before timestamp_ntz, heights map<string, double>, age double"
)
_CHANGE_REPORT_COLUMNS = (
    *KEY_COLUMNS,
    "change_type",
    "old_total_days",
    "total_days_missed AS new_total_days",
    "old_next_days",
    "next_season_days AS new_next_days",
)


class _PanelInputs(NamedTuple, Generic[Table]):
    workload: Table
    absence: Table
    profiles: Table


def refresh_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    loaded_before: datetime | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the rows loaded since the last refresh into a stored panel, and report the player-seasons that changed."""
    sources = Sources.read(spark, data_dir, also_needed=["loaded_at"])
    return PanelStore(
        spark, resolve_output_dir(spark, output_dir, data_dir), rules
    ).refresh(sources, loaded_before)


class PanelStore:
    """An incrementally maintained panel, stored with the uncapped season totals and profiles it is derived from.

    A refresh cleans and aggregates only newly loaded fact rows, and detects profile changes with per-bucket checksums.
    Medians are computed from height and age frequency counts, which are adjusted for the affected players. All seasons
    are then rebuilt for those players and for any player imputed with a median that changed. Stored tables are scanned
    for these players without a shuffle, and only changed rows are written.

    The watermark is written last and commits the refresh; if a run fails before then, the next run reprocesses the
    batch. The fact tables must be append-only in ``loaded_at`` order, and the rules must not change between runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: StudyRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._rules = rules
        self._inputs = _PanelInputs(
            KeyedTable(spark, f"{folder}/workload", KEY_COLUMNS),
            KeyedTable(spark, f"{folder}/absence", KEY_COLUMNS),
            KeyedTable(spark, f"{folder}/trusted_profiles", ["player_id"]),
        )
        self._checksums = BatchTable(spark, f"{folder}/profile_checksums")
        self._body_counts = BatchTable(spark, f"{folder}/body_counts")
        self._panel = KeyedTable(spark, f"{folder}/panel", KEY_COLUMNS)
        self._load_marks = BatchTable(spark, f"{folder}/load_marks")

    def read(self) -> DataFrame:
        """Return the panel as of the last committed refresh."""
        return self._panel.read(before=len(self._load_marks.batches())).selectExpr(
            *PANEL_COLUMNS
        )

    def refresh(
        self, sources: Sources, loaded_before: datetime | None = None
    ) -> DataFrame:
        """Merge new fact rows, up to ``loaded_before`` if set, and return one row per insert, update or delete."""
        batch_id = len(self._load_marks.batches())
        watermark = self._load_marks.read([batch_id - 1]).first() if batch_id else None
        since = watermark["loaded_before"] if watermark else datetime.min
        until = max(since, loaded_before or _get_next_watermark(sources, since))

        is_new = f"loaded_at >= {literal(since)} AND loaded_at < {literal(until)}"
        batch_inputs = _PanelInputs(
            aggregate_season_workload(
                cleaning.appearances(sources.performances.filter(is_new), self._rules)
            ),
            aggregate_season_absence(
                cleaning.clean_spells(sources.injuries.filter(is_new), self._rules)
            ),
            sources.profiles,
        )
        self._checksums.write(
            aggregate(sources.profiles, [_BUCKET_EXPR], _CHECKSUM_EXPR), batch_id
        )
        stored_df, candidates = (
            self._stale_careers(batch_inputs, batch_id, watermark)
            if watermark
            else self._all_careers(batch_inputs, batch_id)
        )

        self._panel.merge(_diff_panels(stored_df, candidates.panel_rows()), batch_id)
        new_watermark = (until, candidates.medians.heights, candidates.medians.age)
        self._load_marks.write(
            create_small_df(self._spark, [new_watermark], _WATERMARK_SCHEMA), batch_id
        )
        return self._panel.changes(batch_id).selectExpr(*_CHANGE_REPORT_COLUMNS)

    def _all_careers(
        self, batch_inputs: _PanelInputs[DataFrame], batch_id: int
    ) -> tuple[DataFrame, Candidates]:
        """Run the initial load and return an empty stored panel and the candidate seasons of all players."""
        self._merge(
            batch_inputs._replace(
                profiles=cleaning.get_valid_profiles(batch_inputs.profiles, self._rules)
            ),
            batch_id,
        )
        inputs = _PanelInputs(
            *(table.read(before=batch_id + 1) for table in self._inputs)
        )
        candidates = Candidates.build(*inputs, self._rules)
        self._store_body_counts(
            candidates.rows.selectExpr(*_PROFILE_ATTRIBUTES, "1L AS seasons"), batch_id
        )
        return candidates.panel_rows().limit(0), candidates

    def _stale_careers(
        self, batch_inputs: _PanelInputs[DataFrame], batch_id: int, watermark: Row
    ) -> tuple[DataFrame, Candidates]:
        """Merge the batch and return the stored rows and rebuilt seasons of players affected since the watermark."""
        changes = batch_inputs._replace(
            profiles=self._profile_edits(batch_inputs.profiles, batch_id)
        )
        changes = _PanelInputs(*parallel_map(self._spark, materialize, changes))
        changed_player_filter = _build_player_filter(changes)
        old_inputs = self._inputs_of(changed_player_filter, before=batch_id)
        workload_df, absence_df = (
            new_df.unionByName(stored_df.join(new_df, list(KEY_COLUMNS), "semi"))
            for stored_df, new_df in zip(old_inputs[:2], changes[:2])
        )
        absence_totals_df = aggregate(
            absence_df,
            KEY_COLUMNS,
            *(f"sum({column}) AS {column}" for column in DAYS_MISSED_COLUMNS),
        )
        self._merge(
            _PanelInputs(
                aggregate_season_workload(workload_df),
                absence_totals_df,
                changes.profiles,
            ),
            batch_id,
        )

        count_deltas = [
            _get_season_profile_attributes(old_inputs, -1),
            _get_season_profile_attributes(
                self._inputs_of(changed_player_filter, before=batch_id + 1), 1
            ),
        ]
        self._store_body_counts(
            union_all([self._body_counts.read([batch_id - 1]), *count_deltas]), batch_id
        )
        medians = Medians.fit(self._body_counts.read([batch_id]), weight="seasons")

        uses_changed_median = medians.filled_differently_by(
            Medians(watermark["heights"], watermark["age"])
        )
        stale_player_filter = _build_player_filter(
            [
                *changes,
                self._inputs.profiles.versions(before=batch_id + 1).filter(
                    uses_changed_median
                ),
            ]
        )
        seasons_df = build_candidate_seasons(
            *self._inputs_of(stale_player_filter, before=batch_id + 1), self._rules
        )
        return self._panel.read(before=batch_id, only=stale_player_filter), Candidates(
            materialize(seasons_df), medians
        )

    def _profile_edits(self, profiles: DataFrame, batch_id: int) -> DataFrame:
        """Return inserted, updated and ``deleted`` valid profiles, comparing only buckets whose checksum changed."""
        checksum_counts_df = aggregate(
            self._checksums.read([batch_id - 1, batch_id]),
            ["bucket", "checksum"],
            "count(*) AS editions",
        )
        changed_buckets_df = broadcast_if_small(
            checksum_counts_df.filter("editions = 1").select("bucket"),
            2 * NUM_PROFILE_BUCKETS,
        )

        def filter_to_changed_buckets(df: DataFrame) -> DataFrame:
            return (
                df.selectExpr("*", _BUCKET_EXPR)
                .join(changed_buckets_df, "bucket", "semi")
                .drop("bucket")
            )

        old_df = self._inputs.profiles.read(
            before=batch_id, only=filter_to_changed_buckets
        )
        new_df = cleaning.get_valid_profiles(
            filter_to_changed_buckets(profiles), self._rules
        )
        return _diff_by_key(old_df, new_df, ["player_id"]).selectExpr(
            "player_id", "new.*", "new IS NULL AS deleted"
        )

    def _merge(self, changes: _PanelInputs[DataFrame], batch_id: int) -> None:
        parallel_map(
            self._spark,
            lambda pair: pair[0].merge(pair[1], batch_id),
            zip(self._inputs, changes),
        )

    def _inputs_of(
        self, player_filter: KeyFilter, before: int
    ) -> _PanelInputs[DataFrame]:
        return _PanelInputs(
            *(table.read(before, player_filter) for table in self._inputs)
        )

    def _store_body_counts(self, partial_counts_df: DataFrame, batch_id: int) -> None:
        counts_df = aggregate(
            partial_counts_df.filter("position_group IS NOT NULL"),
            _PROFILE_ATTRIBUTES,
            "sum(seasons) AS seasons",
        )
        self._body_counts.write(counts_df.filter("seasons > 0"), batch_id)


def _build_player_filter(tables: Iterable[DataFrame]) -> KeyFilter:
    """Build a semi-join filter on the distinct player IDs in ``tables``."""
    player_ids_df, player_count = materialize_and_count(
        union_all(df.select("player_id") for df in tables).distinct()
    )
    return lambda df: df.join(
        broadcast_if_small(player_ids_df, player_count), "player_id", "semi"
    )


def _get_season_profile_attributes(
    inputs: _PanelInputs[DataFrame], weight: int
) -> DataFrame:
    """Return the position group, height and age for each season played, with ``weight`` as the ``seasons`` column."""
    return inputs.workload.join(inputs.profiles, "player_id").selectExpr(
        *SEASON_PROFILE_COLUMNS, f"{weight}L AS seasons"
    )


def _get_next_watermark(sources: Sources, since: datetime) -> datetime:
    load_times_df = union_all(
        df.selectExpr("loaded_at") for df in (sources.injuries, sources.performances)
    )
    watermark_df = load_times_df.filter(f"loaded_at >= {literal(since)}").selectExpr(
        "max(loaded_at) + INTERVAL 1 MICROSECOND"
    )
    return watermark_df.first()[0] or since


def _diff_by_key(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changed keys with their non-key columns as ``old`` and ``new`` structs, null for a missing row."""
    value_columns_sql = ", ".join(
        column for column in incoming_df.columns if column not in keys
    )
    old_df = stored_df.selectExpr(*keys, f"struct({value_columns_sql}) AS old")
    new_df = incoming_df.selectExpr(*keys, f"struct({value_columns_sql}) AS new")
    return old_df.join(new_df, list(keys), "full").filter("NOT old <=> new")


def _diff_panels(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the new version of each changed panel row, with its ``change_type`` and previous days-missed values."""
    change_type = case_when(
        [("old IS NULL", "'insert'"), ("new IS NULL", "'delete'")], otherwise="'update'"
    )
    return _diff_by_key(stored_df, incoming_df, KEY_COLUMNS).selectExpr(
        *KEY_COLUMNS,
        "new.*",
        "new IS NULL AS deleted",
        f"{change_type} AS change_type",
        "old.total_days_missed AS old_total_days",
        "old.next_season_days AS old_next_days",
    )
