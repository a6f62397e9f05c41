"""Streaming job that tracks hourly feed volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from triptych.functions.dates import start_of_hour
from triptych.jobs.season_store import read_before_version
from triptych.jobs.season_tables import columns_ddl
from triptych.operators import feed
from triptych.operators.incremental import add_stored_sums
from triptych.sources.keyed_table import KeyedTable
from triptych.sources.storage import materialize
from triptych.sources.streams import FILES_PER_BATCH, stream_lines
from triptych.sources.tables import is_parquet, repartition_if_needed
from triptych.streaming.runner import get_checkpoint_dir, start

_LINE_KINDS = {"events": feed.EVENT, "records": feed.RECORD, "rejected": feed.REJECTED}
_SUM_COLUMNS = ["line_count", *_LINE_KINDS, "active_matches"]
_MATCH_HOUR_KEY = ["match_id", "hour_start"]


def feed_activity(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table maintained by `follow_feed_activity`."""
    schema = f"hour_start timestamp_ntz, {columns_ddl(_SUM_COLUMNS, 'bigint')}"
    return KeyedTable(spark, f"{root}/feed_activity", schema, ["hour_start"])


def follow_feed_activity(
    spark: SparkSession,
    feed_path: str,
    root: str,
    *,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Maintain hourly counts of the feed's events, records, rejected lines and distinct matches.

    The feed must be a Parquet table of lines, since only that format includes arrival timestamps.
    """
    if not is_parquet(feed_path):
        raise ValueError(
            f"{feed_path} is not a Parquet table, so its lines have no arrival times"
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        session = batch_df.sparkSession
        counts_df = materialize(_count_lines(repartition_if_needed(batch_df)))
        # Each match is stored once per hour, so only its first occurrence increments that hour's distinct count.
        active_table = KeyedTable(
            session,
            f"{root}/active_matches",
            "match_id bigint, hour_start timestamp_ntz",
            _MATCH_HOUR_KEY,
        )
        active_table.upsert(
            version,
            lambda: _find_newly_active_matches(counts_df, active_table, version),
        )
        delta_df = _sum_by_hour(counts_df, active_table.changes(version))
        hourly_table = feed_activity(session, root)
        hourly_table.upsert(
            version,
            lambda: add_stored_sums(
                delta_df, hourly_table.read(version - 1), hourly_table.key, _SUM_COLUMNS
            ),
        )

    lines_df = stream_lines(spark, feed_path, "feed_lines", files_per_batch)
    return start(
        lines_df,
        get_checkpoint_dir(root, "feed_activity"),
        process_batch,
        every_seconds,
    )


def _count_lines(lines_df: DataFrame) -> DataFrame:
    kind_counts = [
        count_if(col("kind") == kind).alias(name) for name, kind in _LINE_KINDS.items()
    ]
    classified_df = feed.classify_lines(lines_df).withColumn(
        "hour_start", start_of_hour("received_at")
    )
    return classified_df.groupBy(*_MATCH_HOUR_KEY).agg(
        count("*").alias("line_count"), *kind_counts
    )


def _find_newly_active_matches(
    counts_df: DataFrame, active_table: KeyedTable, version: int
) -> DataFrame:
    active_df = counts_df.filter(col("match_id").isNotNull())
    return active_df.join(
        read_before_version(active_table, version, active_df, "match_id"),
        _MATCH_HOUR_KEY,
        "left_anti",
    )


def _sum_by_hour(counts_df: DataFrame, newly_active_df: DataFrame) -> DataFrame:
    combined_df = counts_df.unionByName(
        newly_active_df.withColumn("active_matches", lit(1)), allowMissingColumns=True
    )
    return (
        combined_df.fillna(0, _SUM_COLUMNS)
        .groupBy("hour_start")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    )
