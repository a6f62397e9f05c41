"""Streaming updates to a season store, so ratings are available without waiting for the batch metrics job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triptych.jobs.season_store import (
    ARCHIVE_VERSION,
    SeasonStore,
    build_feed_change_set,
)
from triptych.operators.feed import prefilter_record_lines
from triptych.sources.streams import FILES_PER_BATCH, stream_lines
from triptych.streaming.runner import (
    get_checkpoint_dir,
    extract_counters_and_records,
    start,
)


def apply_batch(store: SeasonStore, lines_df: DataFrame, batch_id: int) -> None:
    """Apply a micro-batch of feed lines as a change set. Versions start after the one reserved for the archive."""
    counters_df, records_df = extract_counters_and_records(
        lines_df if "counters" in store.tables else prefilter_record_lines(lines_df),
        batch_id,
    )
    store.apply(
        build_feed_change_set(
            lambda: counters_df, records_df, ARCHIVE_VERSION + 1 + batch_id
        )
    )


def follow_feed(
    spark: SparkSession,
    feed_path: str,
    store_root: str,
    *,
    tables: Sequence[str] = ("player_totals",),
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Incrementally update season store tables from the feed, by default each player's totals and rating.

    The store may start empty or be initialized from the archive, in which case all its tables are updated.
    It is then reserved for this stream and rejects batch merges.
    """
    SeasonStore.create(spark, store_root, tables).reserve_for("follow_feed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(SeasonStore(batch_df.sparkSession, store_root), batch_df, batch_id)

    lines_df = stream_lines(spark, feed_path, "feed_lines", files_per_batch)
    return start(
        lines_df, get_checkpoint_dir(store_root, "store"), process_batch, every_seconds
    )
