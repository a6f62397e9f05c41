"""Football tables that are updated incrementally as the feed adds matches, late events and corrections.

Every change set (the archive, a batch of feed lines or a micro-batch) has a version number and is applied
to the tables in dependency order. Each step reads the tables as of that version and writes one upsert, so
an interrupted change set can be completed by reapplying it. The tables always match a full recomputation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from triptych.functions.arrays import coalesce_empty_array
from triptych.functions.numbers import EXACT_DECIMAL_TYPE, coalesce_zero
from triptych.jobs.season_tables import (
    PROFILE_SCHEMA,
    SCHEMAS,
    SEASON_STATS_SCHEMA,
    columns_ddl,
)
from triptych.operators import chemistry, feed, incremental, metrics, ratings, sheets
from triptych.operators.chemistry import PAIR_KEY
from triptych.operators.counters import (
    APPEARANCE_KEY,
    COUNTER_COLUMNS,
    aggregate_player_match_counters,
)
from triptych.operators.incremental import IdFilter
from triptych.session import run_concurrently
from triptych.sources.keyed_table import KeyedTable
from triptych.sources.storage import (
    exists,
    list_names,
    create_directory,
    materialize,
    write_atomically,
    claim_table_root,
)
from triptych.sources.tables import load

ARCHIVE_VERSION = 0

_MINUTES_ENTRY_FIELDS = ["player_id", "team_id", "minutes"]


@dataclass(frozen=True)
class ChangeSet:
    """The new data in one version: aggregated counters for new events, and at most one new record per match.

    A record's ``seq`` is its position in the feed, or null for archive records. Both DataFrames are built
    lazily, since some tables need only one of them.
    """

    version: int
    counters: Callable[[], DataFrame]
    records: Callable[[], DataFrame]


def build_archive_change_set(spark: SparkSession, archive_dir: str) -> ChangeSet:
    """Build a store's initial change set from the archive."""
    null_seq = lit(None).cast("bigint")
    return ChangeSet(
        ARCHIVE_VERSION,
        lambda: aggregate_player_match_counters(
            load(spark, archive_dir, "match_events")
        ),
        lambda: sheets.deduplicate_records(
            load(spark, archive_dir, "match_records")
        ).withColumn("seq", null_seq),
    )


def build_feed_change_set(
    counters: Callable[[], DataFrame], records_df: DataFrame, version: int
) -> ChangeSet:
    """Build a change set from a feed batch. Records are materialized so that a step parses them only once."""
    return ChangeSet(
        version, counters, lambda: materialize(feed.get_latest_records(records_df))
    )


class SeasonStore:
    """An existing season store under ``root``. Use `SeasonStore.create` to initialize a new one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        existing_tables = list_names(spark, f"{root}/tables", "*")
        if not existing_tables:
            raise FileNotFoundError(f"there is no season store in {root}")
        self.spark, self.root = spark, root
        self.tables = {
            name: KeyedTable(spark, f"{root}/tables/{name}", spec.schema, spec.key)
            for name, spec in _TABLE_SPECS.items()
            if name in existing_tables
        }

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, table_names: Sequence[str]
    ) -> SeasonStore:
        """Create a store with ``table_names`` and their upstream dependencies, or open the existing one.

        Tables cannot be added later, since they would be missing the earlier change sets.
        """
        if not table_names or not set(table_names) <= set(_TABLE_SPECS):
            raise ValueError(f"choose tables from {', '.join(_TABLE_SPECS)}")
        required_tables = set(table_names)
        for name in reversed(_TABLE_SPECS):
            if name in required_tables:
                required_tables.update(_TABLE_SPECS[name].inputs)

        def create_table_dirs(base_dir: str) -> None:
            for name in required_tables:
                create_directory(spark, f"{base_dir}/{name}")

        if not exists(spark, f"{root}/tables"):
            write_atomically(spark, f"{root}/tables", create_table_dirs)
        store = cls(spark, root)
        if missing := required_tables - set(store.tables):
            raise ValueError(
                f"the store {root} was started without {', '.join(sorted(missing))}"
            )
        return store

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.tables[name].read()

    def minutes(self) -> DataFrame:
        """Return the current minutes played, with one row per match, player and team."""
        return _explode_minutes(self.read("minutes"))

    def has_archive(self) -> bool:
        """Return whether the archive has been loaded into every table."""
        return all(
            table.latest_version(ARCHIVE_VERSION) is not None
            for table in self.tables.values()
        )

    def reserve_for(self, job: str) -> None:
        """Register ``job`` as this store's only feed writer. Fails if the archive is partially loaded."""
        if (
            len(
                {
                    table.latest_version(ARCHIVE_VERSION)
                    for table in self.tables.values()
                }
            )
            > 1
        ):
            raise ValueError(f"finish storing the archive in {self.root} first")
        claim_table_root(self.spark, self.root, job)

    def version(self) -> int:
        """Return the latest version committed to every table, or `ARCHIVE_VERSION` before the first feed change."""
        return min(
            table.latest_version() or ARCHIVE_VERSION for table in self.tables.values()
        )

    def apply(self, change: ChangeSet) -> None:
        """Apply a change set stage by stage, updating independent tables concurrently."""
        for stage in _STAGES:
            run_concurrently(
                self.spark,
                [
                    partial(self._revise, name, change)
                    for name in stage
                    if name in self.tables
                ],
            )

    def _revise(self, name: str, change: ChangeSet) -> None:
        self.tables[name].upsert(
            change.version, lambda: _TABLE_SPECS[name].revise(self.tables, change)
        )


_TablesByName = dict[str, KeyedTable]


def read_before_version(
    table: KeyedTable, version: int, ids_df: DataFrame, id_column: str
) -> DataFrame:
    """Read a table as it was before ``version``, filtered to the IDs in ``ids_df``."""
    if table.latest_version(version - 1) is None:
        return table.read(version - 1)
    return IdFilter(ids_df, id_column).read(table, version - 1)


def get_changed_matches(version: int, *tables: KeyedTable) -> IdFilter:
    """Return a filter for the matches that ``version`` changed in any of the tables."""
    changed_dfs = [table.changes(version).select("match_id") for table in tables]
    return IdFilter(reduce(DataFrame.union, changed_dfs), "match_id")


def _select_if_archive(
    change: ChangeSet, if_archive: Column, otherwise: Column
) -> Column:
    return if_archive if change.version == ARCHIVE_VERSION else otherwise


def _explode_minutes(minutes_df: DataFrame) -> DataFrame:
    return minutes_df.select("match_id", inline("players"), "source_seq")


def _update_counters(tables: _TablesByName, change: ChangeSet) -> DataFrame:
    added_df = change.counters()
    stored_df = read_before_version(
        tables["counters"], change.version, added_df, "match_id"
    )
    outcome = _select_if_archive(change, lit("kept"), incremental.outcome("updated"))
    return incremental.add_stored_sums(
        added_df, stored_df, APPEARANCE_KEY, COUNTER_COLUMNS
    ).withColumn("outcome", outcome)


def _update_profiles(tables: _TablesByName, change: ChangeSet) -> DataFrame:
    records_df = change.records()
    stored_df = read_before_version(
        tables["match_profiles"], change.version, records_df, "match_id"
    )
    profiles_df = sheets.match_profiles(records_df).withColumnRenamed(
        "seq", "source_seq"
    )
    outcome = _select_if_archive(change, lit("kept"), incremental.outcome("replaced"))
    return incremental.filter_newer_than_stored(profiles_df, stored_df).withColumn(
        "outcome", outcome
    )


def _update_minutes(tables: _TablesByName, change: ChangeSet) -> DataFrame:
    """Collect each record's minutes into one row, so a newer record overwrites them all even if it has none."""
    records_df = change.records()
    stored_df = read_before_version(
        tables["minutes"], change.version, records_df, "match_id"
    )
    players = collect_list(struct(*_MINUTES_ENTRY_FIELDS)).alias("players")
    minutes_df = sheets.minutes_played(records_df).groupBy("match_id").agg(players)
    newer_df = incremental.filter_newer_than_stored(
        records_df.select("match_id", col("seq").alias("source_seq")), stored_df
    )
    return newer_df.join(minutes_df, "match_id", "left").withColumn(
        "players", coalesce_empty_array("players")
    )


def _update_metrics(tables: _TablesByName, change: ChangeSet) -> DataFrame:
    """Recompute player metrics for every match that has new events or a new record."""
    inputs = tables["counters"], tables["minutes"]
    is_initial_load = tables["player_metrics"].latest_version() is None
    read = (
        KeyedTable.read
        if is_initial_load
        else get_changed_matches(change.version, *inputs).read
    )
    counters_df, minutes_df = (read(table, change.version) for table in inputs)
    return ratings.compute_rated_metrics(
        metrics.compute_player_match_metrics(counters_df, _explode_minutes(minutes_df))
    )


def _update_totals(tables: _TablesByName, change: ChangeSet) -> DataFrame:
    added_df = tables["player_metrics"].changes(change.version)
    retracted_df = read_before_version(
        tables["player_metrics"], change.version, added_df, "match_id"
    )
    stored_df = read_before_version(
        tables["player_totals"], change.version, added_df, "player_id"
    )
    return incremental.update_player_totals(stored_df, added_df, retracted_df)


def _update_histories(tables: _TablesByName, change: ChangeSet) -> DataFrame:
    """Store a copy of the performances keyed by player, so looking up a player's matches avoids a full scan."""
    return tables["player_metrics"].changes(change.version)


def _update_ratings(tables: _TablesByName, change: ChangeSet) -> DataFrame:
    """Recompute ratings for players in the changed matches, since a change propagates to all their later matches."""
    is_initial_load = tables["ratings"].latest_version() is None
    read = (
        KeyedTable.read
        if is_initial_load
        else IdFilter(tables["histories"].changes(change.version), "player_id").read
    )
    history_df = read(tables["histories"], change.version)
    stored_df = read(tables["ratings"], change.version - 1)
    running_df = ratings.compute_final_ratings(history_df).withColumnRenamed(
        "rating", "running_rating"
    )
    ratings_df = incremental.join_stored(
        running_df.join(ratings.final_ratings(history_df), "player_id"),
        stored_df,
        ["player_id"],
    )
    return ratings_df.withColumn(
        "old_rating",
        _select_if_archive(change, col("rating"), col("stored.old_rating")),
    )


def _update_match_chemistry(tables: _TablesByName, change: ChangeSet) -> DataFrame:
    return chemistry.match_chemistry(tables["player_metrics"].changes(change.version))


def _update_pairs(tables: _TablesByName, change: ChangeSet) -> DataFrame:
    added_df = tables["match_chemistry"].changes(change.version)
    retracted_df = read_before_version(
        tables["match_chemistry"], change.version, added_df, "match_id"
    )
    stored_df = read_before_version(
        tables["pair_chemistry"], change.version, added_df, "player1"
    )
    return incremental.update_pair_chemistry(
        stored_df, added_df, retracted_df
    ).withColumns(
        {
            "old_matches": _select_if_archive(
                change, col("matches"), coalesce_zero("stored.old_matches")
            ),
            "old_coef": _select_if_archive(change, col("coef"), col("stored.old_coef")),
        }
    )


@dataclass(frozen=True)
class _TableSpec:
    schema: str
    key: Sequence[str]
    revise: Callable[[_TablesByName, ChangeSet], DataFrame]
    inputs: Sequence[str] = ()


_MINUTES_SCHEMA = f"match_id bigint, source_seq bigint, players array<struct<{columns_ddl(_MINUTES_ENTRY_FIELDS, 'bigint')}>>"
_METRICS_SCHEMA = (
    f"{columns_ddl(APPEARANCE_KEY, 'bigint')}, fouls bigint, own_goal bigint, pass_accuracy double, shot_effectiveness double, "
    "performance double, rating double, rating_change double"
)
_HISTORIES_SCHEMA = (
    f"{columns_ddl(APPEARANCE_KEY, 'bigint')}, performance double, rating double"
)
_TOTALS_SCHEMA = (
    f"player_id bigint, {SEASON_STATS_SCHEMA}, rating double, pass_accuracy_sum {EXACT_DECIMAL_TYPE}, "
    f"shot_effectiveness_sum {EXACT_DECIMAL_TYPE}, last struct<match_id: bigint, team_id: bigint, rating: double>"
)
# "outcome" and the "old_" columns track how a row differs from the archive baseline.
_COUNTERS_SCHEMA = f"{SCHEMAS['counters']}, outcome string"
_PROFILES_SCHEMA = f"{PROFILE_SCHEMA}, source_seq bigint, outcome string"
_RATINGS_SCHEMA = "player_id bigint, matches bigint, old_rating double, rating double, running_rating double"
_PAIRS_SCHEMA = f"{columns_ddl(PAIR_KEY, 'bigint')}, old_matches bigint, old_coef double, matches bigint, coef double, coef_parts bigint"

# Tables in a stage depend only on tables in earlier stages.
_STAGES = [
    {
        "counters": _TableSpec(_COUNTERS_SCHEMA, APPEARANCE_KEY, _update_counters),
        "match_profiles": _TableSpec(_PROFILES_SCHEMA, ["match_id"], _update_profiles),
        "minutes": _TableSpec(_MINUTES_SCHEMA, ["match_id"], _update_minutes),
    },
    {
        "player_metrics": _TableSpec(
            _METRICS_SCHEMA, APPEARANCE_KEY, _update_metrics, ["counters", "minutes"]
        )
    },
    {
        "player_totals": _TableSpec(
            _TOTALS_SCHEMA, ["player_id"], _update_totals, ["player_metrics"]
        ),
        "histories": _TableSpec(
            _HISTORIES_SCHEMA,
            ["player_id", "match_id", "team_id"],
            _update_histories,
            ["player_metrics"],
        ),
        "match_chemistry": _TableSpec(
            SCHEMAS["match_chemistry"],
            ["match_id", *PAIR_KEY],
            _update_match_chemistry,
            ["player_metrics"],
        ),
    },
    {
        "ratings": _TableSpec(
            _RATINGS_SCHEMA, ["player_id"], _update_ratings, ["histories"]
        ),
        "pair_chemistry": _TableSpec(
            _PAIRS_SCHEMA, PAIR_KEY, _update_pairs, ["match_chemistry"]
        ),
    },
]
_TABLE_SPECS = {name: spec for stage in _STAGES for name, spec in stage.items()}
STORE_TABLES = tuple(_TABLE_SPECS)
