"""Intermediate tables shared by the football jobs, stored under one root directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, to_json

from triptych.operators.clustering import STANDARD_FEATURES
from triptych.operators.counters import APPEARANCE_KEY, COUNTER_COLUMNS
from triptych.operators.feed import get_latest_records
from triptych.operators.metrics import RATIO_COLUMNS
from triptych.sources import storage
from triptych.sources.csv_files import csv_writer, read_csv, read_input
from triptych.sources.tables import conform_to_schema


def columns_ddl(names: Iterable[str], sql_type: str) -> str:
    """Build a DDL schema string for columns that share one type."""
    return ", ".join(f"{name} {sql_type}" for name in names)


_APPEARANCE_SCHEMA = columns_ddl(APPEARANCE_KEY, "bigint")
_COUNTERS_SCHEMA = f"{_APPEARANCE_SCHEMA}, {columns_ddl(COUNTER_COLUMNS, 'bigint')}"
PROFILE_SCHEMA = (
    "match_id bigint, date_utc string, duration string, winner bigint, venue string, gameweek bigint, "
    "goals string, own_goals string, yellow_cards string, red_cards string"
)
SEASON_STATS_SCHEMA = "matches bigint, fouls bigint, own_goals bigint, pass_accuracy double, shot_effectiveness double"

_SCORERS_TYPE = "array<struct<player_id: bigint, team_id: bigint, figure: string>>"

# The ingest job appends one directory per batch to these tables. "seq" identifies the version of a match record.
_INGEST_SCHEMAS = {
    "counters": _COUNTERS_SCHEMA,
    "match_profiles": f"seq bigint, {PROFILE_SCHEMA}, scorers {_SCORERS_TYPE}",
    "player_goals": f"seq bigint, {_APPEARANCE_SCHEMA}, date_utc string, goals bigint",
    "minutes": f"seq bigint, {_APPEARANCE_SCHEMA}, minutes bigint",
}
SCHEMAS = {
    **_INGEST_SCHEMAS,
    # Written by the metrics job.
    "player_metrics": f"{_COUNTERS_SCHEMA}, minutes bigint, {columns_ddl([*RATIO_COLUMNS, 'contribution', 'performance'], 'double')}",
    "rating_changes": f"{_APPEARANCE_SCHEMA}, rating double, rating_change double",
    "final_ratings": "player_id bigint, match_id bigint, team_id bigint, rating double",
    "match_chemistry": "match_id bigint, player1 bigint, player2 bigint, same_team boolean, coef double",
    # Written by the clustering job.
    "predictions": (
        f"player_id bigint, {SEASON_STATS_SCHEMA}, own_rating double, cold_start boolean, cluster int, "
        "rating double, chemistry double"
    ),
    "cluster_centres": (
        "cluster int, players bigint, squared_error double, "
        + columns_ddl([f"centre_{name}" for name in STANDARD_FEATURES], "double")
    ),
}


class _BatchListing(NamedTuple):
    """An ingest table's active directories, those superseded by compaction, last batch ID and compaction count."""

    current: list[str]
    replaced: list[str]
    last: int | None
    compactions: int


@dataclass(frozen=True)
class SeasonTables:
    """Reads and writes the tables in `SCHEMAS` under ``root``.

    Tables default to Parquet. ``csv_ingest`` selects CSV with a header for ingest tables, and ``csv`` for downstream ones.
    """

    spark: SparkSession
    root: str
    csv: bool = False
    single_file: bool = False
    csv_ingest: bool = False

    def path(self, name: str) -> str:
        """Return a table's directory, resolving to the latest revision if there is one."""
        revisions = (
            []
            if name in _INGEST_SCHEMAS
            else storage.list_names(self.spark, self._revisions(name), "[0-9]*")
        )
        return (
            f"{self._revisions(name)}/{max(map(int, revisions))}"
            if revisions
            else f"{self.root}/{name}"
        )

    def has(self, *names: str) -> bool:
        """Return whether all the given tables exist."""
        return all(storage.exists(self.spark, self.path(name)) for name in names)

    def require_absent(self, *names: str) -> None:
        """Raise `FileExistsError` if any of the given tables exists."""
        storage.require_absent(self.spark, *map(self.path, names))

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._scan(
            name,
            (
                self._batches(name).current
                if name in _INGEST_SCHEMAS
                else [self.path(name)]
            ),
        )

    def read_dimension(
        self, name: str, path: str | None = None, multi_line: bool = False
    ) -> DataFrame:
        """Read the ``players`` or ``teams`` dimension from ``path``, defaulting to CSV with a header under the root."""
        return read_input(self.spark, path or self.path(name), name, multi_line)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a full table and read it back. The write is skipped if an earlier attempt completed it."""
        if not self.has(name):
            storage.write_atomically(
                self.spark, self.path(name), self._writer(name, df)
            )
        return self.read(name)

    def revise(self, name: str, df: DataFrame, revision: int) -> DataFrame:
        """Write ``df`` as a new full revision of a table, unless that revision exists, and read the table back."""
        revision_dir = f"{self._revisions(name)}/{revision}"
        if not storage.exists(self.spark, revision_dir):
            storage.write_atomically(self.spark, revision_dir, self._writer(name, df))
        return self.read(name)

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to a table idempotently, skipping it if it was already written or compacted."""
        batch_dir = f"{self.path(name)}/batch={batch_id}"
        compactions = self._compactions(name)
        if not (compactions and batch_id <= compactions[-1][1]) and not storage.exists(
            self.spark, batch_dir
        ):
            storage.write_replaceable_atomically(
                self.spark, batch_dir, self._writer(name, df)
            )

    def compact(
        self, name: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Compact all batches of an ingest table using ``merge_fn`` and return the superseded directories."""
        batches = self._batches(name)
        if batches.last is None:
            return []
        compacted_df = merge_fn(self._scan(name, batches.current)).hint("rebalance")
        compacted_dir = (
            f"{self.path(name)}/compacted={batches.compactions + 1}_{batches.last}"
        )
        storage.write_replaceable_atomically(
            self.spark, compacted_dir, self._writer(name, compacted_df)
        )
        return batches.replaced + batches.current

    def is_compacted(self, name: str) -> bool:
        """Return whether an ingest table has ever been compacted."""
        return bool(self._compactions(name))

    def next_batch(self) -> int:
        """Return one more than the highest batch ID in any ingest table, or 0 if there are no batches."""
        return (
            max(
                (
                    last
                    for name in _INGEST_SCHEMAS
                    if (last := self._batches(name).last) is not None
                ),
                default=-1,
            )
            + 1
        )

    def current_profiles(self) -> DataFrame:
        """Return the profile from each match's latest record."""
        return get_latest_records(self.read("match_profiles"))

    def current_minutes(self) -> DataFrame:
        """Return the minutes played from each match's latest record, which may have none."""
        latest_seq_df = (
            self.read("match_profiles")
            .groupBy("match_id")
            .agg(F.max("seq").alias("seq"))
        )
        return self.read("minutes").join(
            latest_seq_df, ["match_id", "seq"], "left_semi"
        )

    def _revisions(self, name: str) -> str:
        return f"{self.root}/revisions/{name}"

    def _compactions(self, name: str) -> list[tuple[int, ...]]:
        """List a table's compactions as (compaction ID, last batch ID covered), oldest first."""
        dir_names = storage.list_names(self.spark, self.path(name), "compacted=*")
        return sorted(
            tuple(map(int, dir_name.removeprefix("compacted=").split("_")))
            for dir_name in dir_names
        )

    def _batches(self, name: str) -> _BatchListing:
        table_dir = self.path(name)
        compactions = self._compactions(name)
        batch_ids = [
            int(dir_name.removeprefix("batch="))
            for dir_name in storage.list_names(self.spark, table_dir, "batch=*")
        ]
        num_compactions, last_compacted_id = (
            compactions[-1] if compactions else (0, None)
        )
        compacted_dirs = [
            f"{table_dir}/compacted={compaction_id}_{last_id}"
            for compaction_id, last_id in compactions
        ]
        uncompacted_ids = {
            batch_id
            for batch_id in batch_ids
            if last_compacted_id is None or batch_id > last_compacted_id
        }
        current = compacted_dirs[-1:] + [
            f"{table_dir}/batch={batch_id}" for batch_id in sorted(uncompacted_ids)
        ]
        replaced = compacted_dirs[:-1] + [
            f"{table_dir}/batch={batch_id}"
            for batch_id in batch_ids
            if batch_id not in uncompacted_ids
        ]
        return _BatchListing(
            current,
            replaced,
            max(uncompacted_ids, default=last_compacted_id),
            num_compactions,
        )

    def _is_csv(self, name: str) -> bool:
        return self.csv_ingest if name in _INGEST_SCHEMAS else self.csv

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        paths = paths or [self.path(name)]
        if not self._is_csv(name):
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                *paths, recursiveFileLookup=True
            )
        # Only string columns can contain line breaks, so numeric tables skip multi-line mode and stay splittable.
        schema = SCHEMAS[name].replace(_SCORERS_TYPE, "string")
        df = read_csv(self.spark, paths, schema, multi_line="string" in schema)
        return (
            df.withColumn("scorers", from_json("scorers", _SCORERS_TYPE))
            if "scorers" in df.columns
            else df
        )

    def _writer(self, name: str, df: DataFrame) -> Callable[[str], None]:
        conformed_df = conform_to_schema(df, SCHEMAS[name])
        if not self._is_csv(name):
            return conformed_df.write.parquet
        if "scorers" in conformed_df.columns:
            conformed_df = conformed_df.withColumn("scorers", to_json("scorers"))
        return csv_writer(
            conformed_df.repartition(1) if self.single_file else conformed_df
        ).csv
