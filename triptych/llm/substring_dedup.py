"""Remove passages that also occur in an earlier document, using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash of its word
bigrams. Identical windows have the same minimiser, so it serves as the partition key. Adjacent
windows usually share a minimiser and are shuffled as one string, a *run*, so each word is shuffled
about three times instead of once per window. Each bucket sorts its windows to find duplicates and
then compares their words, so hash collisions cannot affect the result.

Two optimizations keep buckets small. Identical runs are deduplicated at every stage, starting with
the map-side batch, and only the earliest is forwarded. Windows in a bucket skewed by a frequent
bigram are partitioned by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, crc32, flatten, struct

from triptych.llm.arrays import (
    columns_to_numpy,
    sizes_to_indices,
    min_by_group,
    splitmix64,
    sizes_to_offsets,
    run_offsets,
    buffers_to_strings,
)
from triptych.llm.batches import (
    BATCH_BYTES,
    balanced_slices,
    limit_arrow_batch_size,
    sanitize_text,
)
from triptych.llm.parcels import (
    HOP_BITS,
    PARCEL_SCHEMA,
    BucketShuffle,
    choose_bucket_bits,
    materialize_and_free,
)
from triptych.llm.words import WordBuffer, gram_hashes, split_words
from triptych.sources.storage import materialize

WINDOW_WORDS = 13
MINIMISER_WORDS = 2
OVERFULL = 3

_DOCUMENT = ["doc_id", "version"]
_RUN_NUMBERS = (*_DOCUMENT, "position", "windows")
_SPANS = "doc_id long, version long, start long, end long"
_RESULT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _resolve_duplicate_runs(runs: pa.Table, here: int) -> pa.Table:
    """Clear the words of each run that also occurs in an earlier document within ``runs``.

    All windows of such a run are duplicates, so it needs no further routing and stays at the
    current address, ``here``.
    """
    codes = runs["words"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_ids, buckets = columns_to_numpy(runs, "doc_id", "bucket")
    is_duplicate = doc_ids > min_by_group(codes, doc_ids)[codes]
    words = pc.if_else(is_duplicate, pa.scalar(b"", pa.large_binary()), runs["words"])
    metadata = {name: runs[name] for name in _RUN_NUMBERS}
    return pa.table(
        {"bucket": np.where(is_duplicate, here, buckets), **metadata, "words": words}
    )


@dataclass(frozen=True)
class _WindowTasks:
    """Executor-side functions for windows of ``width`` words."""

    width: int
    route: BucketShuffle

    def minimisers(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        ngram_size = min(MINIMISER_WORDS, self.width)
        return splitmix64(
            _sliding_minimum(
                gram_hashes(word_hashes, ngram_size), self.width - ngram_size + 1
            )[starts]
        )

    def measure_loads(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the windows per bucket when partitioned by minimiser."""
        for batch in batches:
            for row_slice in balanced_slices(batch["text"]):
                words = split_words(batch["text"][row_slice])
                buckets = self.route.bucket_of(
                    self.minimisers(words.hashes(), words.windows(self.width)[1])
                )
                yield pa.record_batch(
                    list(np.unique(buckets, return_counts=True)), ["bucket", "windows"]
                )

    def pack_runs(
        self, docs: pa.RecordBatch, skewed_buckets: np.ndarray, wave: int
    ) -> pa.Table:
        """Pack one wave's runs from sorted documents into parcels. Duplicate rows emit their runs only once."""
        docs = docs.take(run_offsets(*columns_to_numpy(docs, *_DOCUMENT))[:-1])
        words = split_words(docs["text"])
        hashes, (text_indices, starts) = words.hashes(), words.windows(self.width)
        partition_keys = self.minimisers(hashes, starts)
        skewed_windows = np.flatnonzero(
            np.isin(self.route.bucket_of(partition_keys), skewed_buckets)
        )
        if len(skewed_windows):
            partition_keys[skewed_windows] = gram_hashes(hashes, self.width)[
                starts[skewed_windows]
            ]

        bounds = run_offsets(text_indices, partition_keys)
        buckets = self.route.bucket_of(partition_keys[bounds[:-1]])
        wave_runs = np.flatnonzero(self.route.wave_of(buckets) == wave)
        doc_indices = text_indices[bounds[wave_runs]]
        run_starts = starts[bounds[wave_runs]]
        n_windows = np.diff(bounds)[wave_runs]
        doc_ids, versions = columns_to_numpy(docs, *_DOCUMENT)
        runs = {
            "bucket": buckets[wave_runs],
            "doc_id": doc_ids[doc_indices],
            "version": versions[doc_indices],
            "position": run_starts - words.first[doc_indices],
            "windows": n_windows,
            "words": words.phrases(run_starts, run_starts + n_windows + self.width - 1),
        }
        source_address = int(
            self.route.bucket_of(splitmix64(doc_ids[:1].view(np.uint64)))[0]
        )
        return self.route.pack(
            _resolve_duplicate_runs(pa.table(runs), source_address), source_address
        )

    def earliest_holders(self, words: WordBuffer, doc_ids: np.ndarray) -> np.ndarray:
        """Return, for each window, the smallest document id among the texts that contain the same words."""
        text_indices, starts = words.windows(self.width)
        hashes = gram_hashes(words.hashes(), self.width)[starts]
        order = np.argsort(hashes)
        counts = np.diff(run_offsets(hashes[order]))
        candidates = order[np.repeat(counts > 1, counts)]
        phrases = words.phrases(starts[candidates], starts[candidates] + self.width)
        codes = pc.rank(phrases, tiebreaker="dense").to_numpy().astype(np.int64)
        min_doc_ids = doc_ids[text_indices]
        min_doc_ids[candidates] = min_by_group(codes, min_doc_ids[candidates])[codes]
        return min_doc_ids

    def find_repeats(self, parcels: pa.Table) -> pa.Table:
        """Return the word spans covered by the duplicate windows in one bucket."""
        runs = self.route.unpack(parcels)
        doc_ids, versions, positions, n_windows = columns_to_numpy(runs, *_RUN_NUMBERS)
        encoded = runs["words"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_runs = split_words(encoded.dictionary)
        min_doc_ids = self.earliest_holders(distinct_runs, min_by_group(codes, doc_ids))
        windows_per_distinct_run = np.maximum(
            distinct_runs.counts() - self.width + 1, 0
        )

        run_indices, index_in_run = sizes_to_indices(n_windows)
        is_duplicate = np.repeat(windows_per_distinct_run[codes] == 0, n_windows)
        unresolved = np.flatnonzero(~is_duplicate)
        window_indices = (
            sizes_to_offsets(windows_per_distinct_run)[codes][run_indices[unresolved]]
            + index_in_run[unresolved]
        )
        is_duplicate[unresolved] = (
            min_doc_ids[window_indices] < doc_ids[run_indices[unresolved]]
        )

        run_indices = run_indices[is_duplicate]
        index_in_run = index_in_run[is_duplicate]
        bounds = run_offsets(run_indices, index_in_run - np.arange(len(index_in_run)))
        run_indices, span_starts = (
            run_indices[bounds[:-1]],
            (positions[run_indices] + index_in_run)[bounds[:-1]],
        )
        span_ends = span_starts + np.diff(bounds) + self.width - 1
        return pa.table(
            {
                "doc_id": doc_ids[run_indices],
                "version": versions[run_indices],
                "start": span_starts,
                "end": span_ends,
            }
        )


def _find_skewed_buckets(texts: DataFrame, windows: _WindowTasks) -> np.ndarray:
    """Return the buckets with over `OVERFULL` times the mean load. Fewer than one in `OVERFULL` can qualify."""
    partial_counts = texts.select("text").mapInArrow(
        windows.measure_loads, "bucket long, windows long"
    )
    bucket_loads = materialize(
        partial_counts.groupBy("bucket").agg(F.sum("windows").alias("windows"))
    )
    mean_load = (
        bucket_loads.agg(F.sum("windows")).first()[0] or 0
    ) / 2**windows.route.bits
    return (
        bucket_loads.filter(col("windows") > OVERFULL * mean_load)
        .select("bucket")
        .toArrow()["bucket"]
        .to_numpy()
    )


def _merge_spans(spans: DataFrame, more: DataFrame) -> DataFrame:
    return (
        spans.union(more)
        .groupBy(_DOCUMENT)
        .agg(flatten(collect_list("spans")).alias("spans"))
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Remove the words covered by each document's ``spans`` from its text. Spans may overlap."""
    words = split_words(docs["text"])
    spans = docs["spans"].flatten()
    doc_offsets = np.repeat(
        words.first[:-1], pc.list_value_length(docs["spans"]).fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(len(words.bounds), np.int32)
    np.add.at(coverage_deltas, spans.field("start").to_numpy() + doc_offsets, 1)
    np.add.at(coverage_deltas, spans.field("end").to_numpy() + doc_offsets, -1)
    is_kept = np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0

    sizes = np.diff(words.bounds)
    deduped_texts = buffers_to_strings(
        words.data[np.repeat(is_kept, sizes)],
        sizes_to_offsets(sizes * is_kept)[words.first],
    )
    removed_words = np.flatnonzero(~is_kept)
    doc_indices = np.searchsorted(words.first, removed_words, side="right") - 1
    bounds = run_offsets(doc_indices, removed_words - np.arange(len(removed_words)))
    span_starts = (removed_words - words.first[doc_indices])[bounds[:-1]]
    removed_spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + np.diff(bounds)], ["start", "end"]
    )
    list_offsets = np.searchsorted(doc_indices[bounds[:-1]], np.arange(len(docs) + 1))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "text": pc.ascii_rtrim(deduped_texts.cast(pa.string()), " "),
            "n_words": words.counts(),
            "n_removed": np.bincount(doc_indices, minlength=len(docs)),
            "removed": pa.ListArray.from_arrays(
                pa.array(list_offsets, pa.int32()), removed_spans
            ),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    bucket_bytes: int = BATCH_BYTES,
    hop_bits: int = HOP_BITS,
) -> DataFrame:
    """Remove every window of ``width`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original
    input, and repeats within a single document are kept. The result has ``doc_id``, ``text`` (the remaining
    words joined by spaces), ``n_words``, ``n_removed`` and ``removed`` (zero-based, end-exclusive word spans).

    A null text is treated as empty. Rows with a null id cannot be ordered and are dropped. Every other
    row produces one output row; rows with the same id are not deduplicated against each other. Other
    columns are ignored. ``bucket_bytes`` and ``hop_bits`` tune the shuffle and do not affect the result.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter(col("doc_id").isNotNull())
    tasks = _WindowTasks(
        width,
        BucketShuffle(
            choose_bucket_bits(docs, bucket_bytes), _RUN_NUMBERS, "words", hop_bits
        ),
    )
    skewed_buckets = spark.sparkContext.broadcast(_find_skewed_buckets(texts, tasks))
    # A checksum distinguishes different texts that share an id.
    versioned_texts = texts.withColumn("version", crc32("text"))

    def find_duplicate_spans(wave: int) -> DataFrame:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in balanced_slices(batch["text"]):
                    yield from tasks.pack_runs(
                        batch[row_slice], skewed_buckets.value, wave
                    ).to_batches()

        # Sort so that a retried task produces the same batches.
        parcels = versioned_texts.sortWithinPartitions(_DOCUMENT).mapInArrow(
            pack_batches, PARCEL_SCHEMA
        )
        buckets = tasks.route.deliver(parcels, _resolve_duplicate_runs)
        spans_by_doc = buckets.applyInArrow(
            lambda bucket: tasks.find_repeats(bucket), _SPANS
        ).groupBy(_DOCUMENT)
        return materialize_and_free(
            spans_by_doc.agg(collect_set(struct("start", "end")).alias("spans"))
        )

    def remove_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _remove_spans(batch[row_slice])
                for row_slice in balanced_slices(batch["text"])
            )

    spans = reduce(_merge_spans, map(find_duplicate_spans, range(tasks.route.hops)))
    return versioned_texts.join(spans, _DOCUMENT, "left").mapInArrow(
        remove_duplicate_spans, _RESULT
    )
