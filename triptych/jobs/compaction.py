"""Compaction for the four ingest tables, which get one new directory per batch."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from triptych.functions.numbers import coalesce_zero
from triptych.jobs.season import INGEST_TABLES
from triptych.jobs.season_tables import SeasonTables
from triptych.operators.counters import COUNTER_COLUMNS, sum_counters
from triptych.operators.skew import join_dimension
from triptych.session import run_concurrently
from triptych.sources.storage import discard

log = logging.getLogger(__name__)


def compact_ingest(
    spark: SparkSession, table_root: str, *, csv: bool = False
) -> list[str]:
    """Compact the ingest tables by merging partial counter sums and dropping rows from superseded match records.

    Each table gets one new directory that atomically replaces all of its batches. An interruption at any
    point therefore causes no data loss or duplicates, and ingestion can resume, even mid-batch.
    Replaced directories are deleted if this run wrote them. The rest are no longer read; their paths are
    logged and returned so the storage owner can delete them.
    """
    tables = SeasonTables(spark, table_root, csv_ingest=csv)

    def drop_superseded(df: DataFrame) -> DataFrame:
        if not tables.has("match_profiles"):
            return df
        latest_seq_df = (
            tables.read("match_profiles")
            .groupBy("match_id")
            .agg(F.max("seq").alias("latest"))
        )
        # Rows from a batch whose profiles are not yet written are newer than any profile and must be kept.
        return join_dimension(df, latest_seq_df, "match_id", "left").filter(
            col("seq") >= coalesce("latest", "seq")
        )

    compactors = {
        name: sum_counters if name == "counters" else drop_superseded
        for name in INGEST_TABLES
    }
    tasks = [
        partial(tables.compact, name, compactor)
        for name, compactor in compactors.items()
        if tables.has(name)
    ]
    if not tasks:
        raise FileNotFoundError(f"there are no ingest tables in {table_root}")
    # Defer deletion until all tables are compacted, because the tasks read the profiles table.
    replaced_paths = [
        path for paths in run_concurrently(spark, tasks) for path in paths
    ]
    remaining_paths = [path for path in replaced_paths if not discard(spark, path)]
    for path in remaining_paths:
        log.info("replaced, and safe to delete: %s", path)
    return remaining_paths


def describe_ingest(tables: SeasonTables) -> DataFrame:
    """Return each match's row counts and totals per ingest table, and the ``source_seq`` of its latest record."""
    table_dfs = [
        tables.read("counters").selectExpr(
            "match_id", "1 AS counter_rows", *COUNTER_COLUMNS
        ),
        tables.read("match_profiles").selectExpr(
            "match_id", "1 AS profile_rows", "seq"
        ),
        tables.read("player_goals").selectExpr(
            "match_id", "1 AS goal_rows", "goals AS goals_total"
        ),
        tables.read("minutes").selectExpr(
            "match_id", "1 AS minute_rows", "minutes AS minutes_total"
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    sum_columns = [
        "counter_rows",
        "profile_rows",
        "goal_rows",
        "minute_rows",
        *COUNTER_COLUMNS,
        "goals_total",
        "minutes_total",
    ]
    return combined_df.groupBy("match_id").agg(
        F.max("seq").alias("source_seq"),
        *[coalesce_zero(F.sum(c)).alias(c) for c in sum_columns],
    )
