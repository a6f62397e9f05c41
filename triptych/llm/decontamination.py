"""Detect and drop documents that contain evaluation benchmark items.

The corpus is scanned against a broadcast `BenchmarkIndex` and is never shuffled. A benchmark too
large for one index is sharded, and every document is checked against each shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from triptych.llm.batches import broadcast, make_text_udf, sanitize_text
from triptych.llm.benchmark_index import BenchmarkIndex
from triptych.llm.expressions import text_digest
from triptych.operators.skew import join_dimension
from triptych.sources.storage import materialize

EDIT_PERCENT = 20
TARGET_RECALL = 0.99
SHARD_BYTES = 2 << 20

_MATCHES_TYPE = "array<struct<item_id: long, edits: long, start: long, end: long>>"


def _shard_benchmark(
    benchmark: DataFrame, shard_bytes: int
) -> tuple[int, Iterator[pa.Table]]:
    """Hash-partition distinct items into shards of about ``shard_bytes``. Return the count and a lazy shard iterator."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_shards = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // shard_bytes + 1
    shard_col = pmod(xxhash64("item_id", "text"), lit(num_shards))
    return num_shards, (
        items.filter(shard_col == shard_id).toArrow() for shard_id in range(num_shards)
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int,
    recall: float,
    shard_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``matches``."""
    if not 0 <= edit_percent <= 30 or not 0 < recall < 1:
        raise ValueError(
            "up to 30 percent of the words may be edited, and recall must lie between 0 and 1"
        )
    spark = docs.sparkSession

    def search_shard(items: pa.Table) -> Column:
        index = broadcast(spark, BenchmarkIndex(items, edit_percent, recall))
        return make_text_udf(spark, lambda: index.value.search, _MATCHES_TYPE)(
            sanitize_text("row.text")
        )

    keyed_docs = docs.select(struct("*").alias("row"), text_digest().alias("digest"))
    num_shards, shards = _shard_benchmark(benchmark, shard_bytes)
    if num_shards == 1:
        return keyed_docs.select(
            "row", sort_array(search_shard(next(shards))).alias("matches")
        )
    shard_matches = [
        materialize(
            keyed_docs.select("digest", explode(search_shard(items)).alias("match"))
        )
        for items in shards
    ]
    matches_by_digest = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("digest")
        .agg(sort_array(collect_set("match")).alias("matches"))
    )
    return join_dimension(keyed_docs, matches_by_digest, "digest", "left").select(
        "row", coalesce("matches", array()).alias("matches")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = EDIT_PERCENT,
    recall: float = TARGET_RECALL,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``matches`` of benchmark items anywhere in its ``text``.

    An item matches if its word-level edit distance to a span of the document is at most ``edit_percent`` of its
    word count, ignoring case and ASCII punctuation. Each match has the ``item_id``, the number of ``edits``, and
    the ``start`` and exclusive ``end`` word offsets of the best span, the earliest on ties. Every match is verified.
    Exact matches are always found; items with the maximum allowed edits are found with probability about ``recall``.

    In either table, a text that is null or has no words matches nothing. Duplicate documents and null ids are
    preserved, and benchmark items are deduplicated. Other columns are ignored.
    """
    return _with_matches(docs, benchmark, edit_percent, recall, shard_bytes).select(
        "row.doc_id", "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = EDIT_PERCENT,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no matches, with all their columns."""
    docs_with_matches = _with_matches(
        docs, benchmark, edit_percent, recall, SHARD_BYTES
    )
    return docs_with_matches.filter(size("matches") == 0).select("row.*")
