"""Streaming job that maintains recognition counts over incoming sketch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triptych.operators.sketches import recognition_counts, parse_valid_sketches
from triptych.sources.keyed_table import KeyedTable
from triptych.sources.storage import materialize
from triptych.sources.streams import FILES_PER_BATCH, stream_lines
from triptych.streaming.runner import get_checkpoint_dir, start

_GROUP_COLUMNS = ["word", "countrycode"]


def open_recognition_counts_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table maintained by `follow_sketches`."""
    schema = "word string, countrycode string, sketches bigint, recognized_count bigint, weekend_misses bigint"
    return KeyedTable(spark, f"{root}/recognition_counts", schema, _GROUP_COLUMNS)


def follow_sketches(
    spark: SparkSession,
    sketch_path: str,
    root: str,
    *,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Maintain recognition and weekend-miss counts per word and country as sketch files arrive.

    Running counts are held in streaming state, which is bounded by the number of (word, country) pairs.
    """

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        # A replayed batch must be consumed even if it is already stored, or its state is never committed.
        updates_df = materialize(batch_df)
        open_recognition_counts_table(batch_df.sparkSession, root).upsert(
            version, lambda: updates_df
        )

    valid_df = parse_valid_sketches(
        stream_lines(spark, sketch_path, "sketch_lines", files_per_batch)
    )
    counts_df = recognition_counts(valid_df, _GROUP_COLUMNS)
    return start(
        counts_df,
        get_checkpoint_dir(root, "recognition_counts"),
        upsert_batch,
        every_seconds,
        mode="update",
    )
