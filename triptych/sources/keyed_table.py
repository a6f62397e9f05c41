"""Versioned upserts on plain Parquet, for tables that are updated incrementally from a feed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from triptych.sources.storage import (
    discard,
    create_empty_df,
    list_names,
    list_paths,
    write_replaceable_atomically,
)
from triptych.sources.tables import conform_to_schema

# Range partition width by first key column. Tables with other keys are small and use a single partition.
RANGE_WIDTHS = {
    "match_id": 1 << 12,
    "player_id": 1 << 15,
    "player1": 1 << 15,
    "seq": 1 << 22,
}
# Partition ids wrap at this limit, which bounds the number of directories regardless of key distribution.
MAX_PARTITIONS = 4096

_CHANGES, _SNAPSHOTS = "changes", "snapshots"


class _Layer(NamedTuple):
    """A directory holding either one version's changes to a partition or a full snapshot of it at that version."""

    version: int
    kind: str
    partition: int


def _find_snapshot_indices(layers: Sequence[_Layer]) -> list[int]:
    return [index for index, layer in enumerate(layers) if layer.kind == _SNAPSHOTS]


def _get_layers_since_snapshot(
    layers: Sequence[_Layer], nth_latest: int = 1
) -> Sequence[_Layer]:
    """Return a partition's layers starting at its ``nth_latest`` snapshot, or all layers if it has fewer snapshots."""
    indices = _find_snapshot_indices(layers)
    return layers[indices[-nth_latest] :] if len(indices) >= nth_latest else layers


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as numbered versions that contain only changed rows.

    Versions are committed atomically and are immutable, so upserts are idempotent and a retried step
    can read the table as of an earlier version. Only one writer at a time is supported.

    Rows are range-partitioned by the first key column. Each partition is compacted into a snapshot after
    ``snapshot_every`` changes, and layers older than its previous snapshot expire. A run deletes only the
    expired directories that it wrote. Those from earlier runs are ignored and can be listed with `expired`.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    snapshot_every: int = 16

    def latest_version(self, as_of: int | None = None) -> int | None:
        """Return the latest retained version, optionally at or before ``as_of``, or None if there is none."""
        return max(
            (
                version
                for version in self._versions()
                if as_of is None or version <= as_of
            ),
            default=None,
        )

    def upsert(self, version: int, build_changes: Callable[[], DataFrame]) -> None:
        """Upsert rows by key as ``version``. Does nothing if that version or a later one is already committed."""
        if any(committed_version >= version for committed_version in self._versions()):
            return
        self._write(_CHANGES, version, build_changes())
        layers_by_partition = self._layers()
        if to_compact := {
            partition
            for partition, layers in layers_by_partition.items()
            if len(_get_layers_since_snapshot(layers)) > self.snapshot_every
        }:
            self._write(_SNAPSHOTS, version, self.read(partitions=to_compact))
            for expired_path in self.expired():
                discard(self.spark, expired_path)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``, which must not have expired."""
        histories = self._layers(version).values()
        return self._scan(
            layer
            for layers in histories
            for layer in layers
            if layer[:2] == (version, _CHANGES)
        ).drop("_version")

    def partitions_of(self, ids: Collection[int] | DataFrame) -> set[int]:
        """Return the partition ids for the given values of the first key column."""
        if isinstance(ids, DataFrame):
            return {
                partition
                for (partition,) in ids.selectExpr(self._partition())
                .distinct()
                .collect()
            }
        width = RANGE_WIDTHS.get(self.key[0])
        return {value // width % MAX_PARTITIONS if width else 0 for value in ids}

    def read(
        self, as_of: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table at its latest version or an unexpired ``as_of`` version, optionally pruned to ``partitions``.

        Only the changes since each partition's latest snapshot are aggregated. The base rows are just anti-joined.
        """
        histories = [
            layers
            for partition, layers in self._layers(as_of).items()
            if partitions is None or partition in partitions
        ]
        active_histories = [
            _get_layers_since_snapshot(layers) for layers in histories if layers
        ]
        base_df = self._scan(layers[0] for layers in active_histories).drop("_version")
        change_layers = [layer for layers in active_histories for layer in layers[1:]]
        if not change_layers:
            return base_df
        changes_df = self._scan(change_layers)
        changes_df = (
            self._newest_per_key(changes_df)
            if any(len(layers) > 2 for layers in active_histories)
            else changes_df.drop("_version")
        )
        return (
            base_df.join(changes_df, list(self.key), "left_anti")
            .select(base_df.columns)
            .unionByName(changes_df)
        )

    def expired(self) -> list[str]:
        """List the directories no longer needed for reads. The first and last versions are retained as markers."""
        histories = self._layers().values()
        versions = self._versions()
        required_layers = {
            layer
            for layers in histories
            for layer in _get_layers_since_snapshot(layers, 2)
        }
        retained_versions = {layer[:2] for layer in required_layers} | {
            (version, _CHANGES) for version in versions[:1] + versions[-1:]
        }
        stored_versions = {
            (version, kind)
            for kind in (_CHANGES, _SNAPSHOTS)
            for version in self._versions(kind)
        }
        expired_layer_paths = [
            self._folder(layer)
            for layers in histories
            for layer in layers
            if layer not in required_layers and layer[:2] in retained_versions
        ]
        return expired_layer_paths + [
            f"{self.path}/{kind}/{version}"
            for version, kind in sorted(stored_versions - retained_versions)
        ]

    def _partition(self) -> str:
        width = RANGE_WIDTHS.get(self.key[0])
        return (
            f"pmod(`{self.key[0]}`, {width * MAX_PARTITIONS}L) div {width}"
            if width
            else "0L"
        )

    def _folder(self, layer: _Layer) -> str:
        return f"{self.path}/{layer.kind}/{layer.version}/range={layer.partition}"

    def _versions(self, kind: str = _CHANGES) -> list[int]:
        return sorted(map(int, list_names(self.spark, f"{self.path}/{kind}", "[0-9]*")))

    def _layers(self, as_of: int | None = None) -> dict[int, list[_Layer]]:
        """Return each partition's layers up to version ``as_of``, oldest first."""
        path_parts = [
            path.split("/")[-3:]
            for path in list_paths(self.spark, f"{self.path}/*/[0-9]*/range=*")
        ]
        layers_by_partition = defaultdict(list)
        for layer in sorted(
            _Layer(int(version), kind, int(name.split("=")[1]))
            for kind, version, name in path_parts
        ):
            layers_by_partition[layer.partition].append(layer)
        if as_of is None:
            return layers_by_partition
        retained_histories = [
            _get_layers_since_snapshot(layers, 2)
            for layers in layers_by_partition.values()
            if len(_find_snapshot_indices(layers)) > 1
        ]
        if any(layers[0].version > as_of for layers in retained_histories):
            raise ValueError(f"version {as_of} of {self.path} has expired")
        return {
            partition: [layer for layer in layers if layer.version <= as_of]
            for partition, layers in layers_by_partition.items()
        }

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        values = struct(
            *[name for name in df.columns if name not in (*self.key, "_version")]
        )
        return (
            df.groupBy(*self.key)
            .agg(max_by(values, "_version").alias("row"))
            .select(*self.key, "row.*")
        )

    def _scan(self, layers: Iterable[_Layer]) -> DataFrame:
        paths = list(map(self._folder, layers))
        schema = f"{self.schema}, _version bigint"
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        versioned_df = conform_to_schema(df, self.schema).selectExpr(
            "*", f"{version}L AS _version", f"{self._partition()} AS range"
        )
        # Rebalancing avoids small files while still splitting skewed partitions. Sorting by key enables data skipping.
        sorted_df = versioned_df.hint("rebalance", "range").sortWithinPartitions(
            "range", *self.key
        )
        write_replaceable_atomically(
            self.spark,
            f"{self.path}/{kind}/{version}",
            sorted_df.write.partitionBy("range").parquet,
        )
