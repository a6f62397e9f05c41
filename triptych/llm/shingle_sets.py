"""Build the shingle set of each distinct text, ordered by ascending document frequency.

Most shingles occur in only one text. They count toward the size of its set but never toward an
intersection, so each set is stored as its size and its *shared* shingles. Texts are hash-partitioned
into blocks. Each block emits one partial count per shingle and receives the global counts of the
shingles that occur in more than one text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from triptych.llm.arrays import (
    columns_to_numpy,
    search_sorted,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from triptych.llm.parcels import PARCEL_SCHEMA, BucketShuffle, materialize_and_free
from triptych.llm.words import LOWERCASE_TABLE, gram_hashes, split_words

SHINGLE_SET_SCHEMA = (
    "digest binary, set_id long, copies long, size long, shared array<long>"
)


def _join_distinct_texts(block: pa.Table) -> pa.Table:
    """Join a block's representative rows (those with ``copies``) to its text rows on ``doc_id`` and ``digest``."""
    join_keys = list(zip(block["doc_id"].to_pylist(), block["digest"].to_pylist()))
    is_text = block["copies"].is_null().to_numpy()
    text_row_by_key = {join_keys[row]: row for row in np.flatnonzero(is_text)}
    representative_rows = np.flatnonzero(~is_text)
    texts = block["text"].take(
        pa.array(
            [text_row_by_key[join_keys[row]] for row in representative_rows], pa.int64()
        )
    )
    return (
        block.select(["digest", "doc_id", "copies"])
        .take(representative_rows)
        .append_column("text", texts)
    )


@dataclass(frozen=True)
class _ShingleTasks:
    """Executor-side functions for shingles of ``width`` words and a similarity threshold of ``percent``."""

    width: int
    percent: int
    outward: BucketShuffle
    homeward: BucketShuffle

    def postings(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
        words = split_words(texts.combine_chunks(), LOWERCASE_TABLE)
        word_hashes = words.hashes()
        shingles = gram_hashes(word_hashes, self.width).view(np.int64)
        per_text = [shingles[:0]]
        for start, count in zip(words.first.tolist(), words.counts().tolist()):
            if count >= self.width:
                per_text.append(
                    np.sort(shingles[start : start + count - self.width + 1])
                )
            else:
                per_text.append(
                    gram_hashes(word_hashes[start : start + count], max(count, 1)).view(
                        np.int64
                    )
                )
        text_indices = offsets_to_row_indices(
            sizes_to_offsets([len(hashes) for hashes in per_text[1:]])
        )
        flattened = np.concatenate(per_text)
        distinct_indices = run_offsets(text_indices, flattened)[:-1]
        return flattened[distinct_indices], np.searchsorted(
            text_indices[distinct_indices], np.arange(len(per_text))
        )

    def report(self, block: pa.Table, wave: int) -> pa.Table:
        block_id = block["address"][0].as_py()
        shingles, counts = np.unique(
            self.postings(_join_distinct_texts(block)["text"])[0], return_counts=True
        )
        buckets = self.outward.bucket_of(shingles)
        columns = {
            "bucket": buckets,
            "shingle": shingles,
            "count": counts,
            "block": np.full(len(shingles), block_id),
        }
        return self.outward.pack(
            pa.table(columns).filter(self.outward.wave_of(buckets) == wave), block_id
        )

    def add_up(self, parcels: pa.Table) -> pa.Table:
        shingles, counts, block_ids = columns_to_numpy(
            self.outward.unpack(parcels), "shingle", "count", "block"
        )
        order = np.argsort(shingles)
        group_offsets = run_offsets(shingles[order])
        totals = np.repeat(
            np.add.reduceat(counts[order], group_offsets[:-1]), np.diff(group_offsets)
        )
        shared_rows = order[totals > 1]
        global_counts = pa.table(
            {
                "bucket": block_ids[shared_rows],
                "shingle": shingles[shared_rows],
                "total": totals[totals > 1],
            }
        )
        return self.homeward.pack(global_counts, parcels["address"][0].as_py())

    def order_sets(self, block: pa.Table, parcels: pa.Table) -> pa.Table:
        texts = _join_distinct_texts(block)
        shingles, offsets = self.postings(texts["text"])
        global_counts = self.homeward.unpack(parcels).sort_by("shingle")
        shared_shingles, totals = columns_to_numpy(global_counts, "shingle", "total")
        is_shared, lookup_indices = search_sorted(shingles, shared_shingles)

        text_indices = offsets_to_row_indices(offsets)
        sizes = np.diff(offsets)
        n_shared = np.bincount(text_indices[is_shared], minlength=len(sizes))
        is_candidate = 100 * n_shared >= self.percent * sizes
        selected = np.flatnonzero(is_shared & is_candidate[text_indices])
        selected = selected[
            np.lexsort((totals[lookup_indices[selected]], text_indices[selected]))
        ]
        shared = pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(n_shared * is_candidate), pa.int32()),
            shingles[selected],
        )
        metadata = {
            "digest": texts["digest"],
            "set_id": texts["doc_id"],
            "copies": texts["copies"],
        }
        return pa.table({**metadata, "size": sizes, "shared": shared})


def build_shingle_sets(
    texts: DataFrame,
    members: DataFrame,
    width: int,
    percent: int,
    bits: int,
    hop_bits: int,
) -> DataFrame:
    """Return one `SHINGLE_SET_SCHEMA` row per ``digest`` in ``members``, reading ``texts`` in ``2 ** bits`` blocks.

    ``set_id`` is the smallest document id among the ``copies``. ``shared`` is empty if it would hold less
    than ``percent`` of the set, since such a set cannot reach the similarity threshold with any other.
    Shingles are compared by their 64-bit hashes.
    """
    count_shuffle = BucketShuffle(
        bits, ("shingle", "count", "block"), hop_bits=hop_bits
    )
    tasks = _ShingleTasks(
        width,
        percent,
        count_shuffle,
        BucketShuffle(bits, ("shingle", "total"), hop_bits=hop_bits),
    )
    representatives = members.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    block_id = pmod(xxhash64("doc_id"), lit(1 << bits))
    blocks = (
        texts.unionByName(representatives, allowMissingColumns=True)
        .withColumn("address", block_id)
        .groupBy("address")
    )

    def count_shingles(wave: int) -> DataFrame:
        partial_counts = blocks.applyInArrow(
            lambda block: tasks.report(block, wave), PARCEL_SCHEMA
        )
        return count_shuffle.deliver(partial_counts).applyInArrow(
            lambda parcels: tasks.add_up(parcels), PARCEL_SCHEMA
        )

    # Leave the last wave unmaterialized so that it shares the shuffle of the texts with the order_sets step.
    *earlier_waves, last_wave = map(count_shingles, range(count_shuffle.hops))
    global_counts = reduce(
        DataFrame.union, map(materialize_and_free, earlier_waves), last_wave
    )
    cogrouped = blocks.cogroup(tasks.homeward.deliver(global_counts))
    return cogrouped.applyInArrow(
        lambda block, parcels: tasks.order_sets(block, parcels), SHINGLE_SET_SCHEMA
    )
