"""Shuffle word-level rows of a corpus as compressed blocks (*parcels*).

As individual Spark rows, this data would be several times the size of the corpus. Instead, the rows
of one batch that go to the same bucket are packed into a single value. When there are so many buckets
that each parcel would hold only a few rows, the shuffle runs in multiple rounds (*hops*), as in a radix
sort: each hop partitions on more leading bits of the bucket id. The shuffle files of all hops coexist,
so the buckets are processed in as many passes (*waves*) as there are hops. This keeps peak disk usage
at that of a single shuffle, regardless of data size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from triptych.llm.arrays import (
    strings_to_buffers,
    columns_to_numpy,
    sizes_to_offsets,
    run_offsets,
    buffers_to_strings,
)
from triptych.llm.batches import total_text_bytes
from triptych.sources.storage import materialize

PARCEL_SCHEMA = "address long, numbers binary, strings binary"
HOP_BITS = 10

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def choose_bucket_bits(docs: DataFrame, bucket_bytes: int) -> int:
    """Return log2 of a bucket count that gives at least one bucket per core and per ``bucket_bytes`` of text."""
    num_buckets = max(
        -(-total_text_bytes(docs) // bucket_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    return (num_buckets - 1).bit_length()


def materialize_and_free(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark delete the shuffle files immediately rather than on garbage collection."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF_KEY, None) is not None:
        return materialize(rows)
    conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF_KEY)


def _encode_byte_planes(matrix: np.ndarray) -> bytes:
    """XOR-delta encode columns and split them into byte planes, so small or sorted values produce runs of zeros."""
    deltas = matrix.copy()
    deltas[:, 1:] ^= matrix[:, :-1]
    return (
        deltas.view(np.uint8)
        .reshape(len(matrix), -1, 8)
        .transpose(0, 2, 1)
        .copy()
        .tobytes()
    )


def _decode_byte_planes(planes: bytes, num_columns: int) -> np.ndarray:
    deltas = np.frombuffer(planes, np.uint8).reshape(num_columns, 8, -1)
    interleaved = np.stack([deltas[:, plane] for plane in range(8)], axis=2)
    return np.bitwise_xor.accumulate(interleaved.view(np.int64)[:, :, 0], axis=1)


@dataclass(frozen=True)
class BucketShuffle:
    """Shuffles rows into ``2 ** bits`` buckets.

    Each row has an int64 ``bucket`` column, the int64 columns named in ``numbers``, and optionally the
    binary column named by ``string``.
    """

    bits: int
    numbers: tuple[str, ...]
    string: str | None = None
    hop_bits: int = HOP_BITS

    @property
    def hops(self) -> int:
        """The number of shuffles each row goes through, which is also the number of waves."""
        return -(-self.bits // self.hop_bits)

    def wave_of(self, buckets: np.ndarray) -> np.ndarray:
        """Assign buckets to waves in equal ranges, so that each wave has fewer parcels rather than smaller ones."""
        return buckets * self.hops >> self.bits

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to buckets by their leading bits."""
        return (hashes.view(np.uint64) >> (64 - self.bits)).view(np.int64)

    def pack(self, rows: pa.Table, sender_id: int, hop: int = 1) -> pa.Table:
        """Serialize rows to `PARCEL_SCHEMA`. Sender ids should be evenly distributed over the bucket id range."""
        low_bits_mask = (1 << self.bits * (self.hops - hop) // self.hops) - 1
        addresses = (
            rows["bucket"].to_numpy() & ~low_bits_mask | sender_id & low_bits_mask
        )
        order = np.argsort(addresses, kind="stable")
        rows = rows.take(order)
        addresses = addresses[order]
        bounds = run_offsets(addresses)
        int_columns = columns_to_numpy(rows, "bucket", *self.numbers)
        compress = zstandard.ZstdCompressor(level=1).compress

        strings = [None] * (len(bounds) - 1)
        if self.string:
            data, offsets = strings_to_buffers(rows[self.string].combine_chunks())
            int_columns.append(np.diff(offsets))
            strings = [
                compress(data[start:end]) for start, end in pairwise(offsets[bounds])
            ]
        matrix = np.stack(int_columns, dtype=np.int64)
        planes = [
            compress(_encode_byte_planes(matrix[:, start:end]))
            for start, end in pairwise(bounds)
        ]
        packed = {
            "numbers": pa.array(planes, pa.binary()),
            "strings": pa.array(strings, pa.binary()),
        }
        return pa.table({"address": addresses[bounds[:-1]], **packed})

    def unpack(self, parcels: pa.Table) -> pa.Table:
        """Deserialize a `PARCEL_SCHEMA` table back into rows."""
        column_names = ("bucket", *self.numbers)
        num_columns = len(column_names) + bool(self.string)
        decompress = zstandard.ZstdDecompressor().decompress
        chunks = [
            _decode_byte_planes(decompress(planes), num_columns)
            for planes in parcels["numbers"].to_pylist()
        ]
        matrix = np.concatenate([np.zeros((num_columns, 0), np.int64), *chunks], axis=1)
        columns = dict(zip(column_names, matrix))
        if self.string:
            data = b"".join(map(decompress, parcels["strings"].to_pylist()))
            columns[self.string] = buffers_to_strings(
                data, sizes_to_offsets(matrix[-1])
            )
        return pa.table(columns)

    def deliver(
        self,
        parcels: DataFrame,
        combine: Callable[[pa.Table, int], pa.Table] | None = None,
    ) -> GroupedData:
        """Group parcels by bucket. If given, ``combine`` pre-aggregates the rows at each address between hops."""
        for hop in range(2, self.hops + 1):
            parcels = parcels.groupBy("address").applyInArrow(
                self._forwarder(hop, combine), PARCEL_SCHEMA
            )
        return parcels.groupBy("address")

    def _forwarder(
        self, hop: int, combine: Callable[[pa.Table, int], pa.Table] | None
    ) -> Callable:
        def repack(parcels: pa.Table) -> pa.Table:
            address = parcels["address"][0].as_py()
            rows = self.unpack(parcels)
            return self.pack(combine(rows, address) if combine else rows, address, hop)

        return repack
