"""Streaming job that maintains the match board: live totals per match and team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from triptych.jobs.season_store import get_changed_matches, read_before_version
from triptych.jobs.season_tables import columns_ddl
from triptych.operators import feed, incremental
from triptych.operators.counters import APPEARANCE_KEY
from triptych.operators.metrics import PLACEHOLDER_PLAYER_ID
from triptych.operators.skew import join_dimension
from triptych.session import run_concurrently
from triptych.sources.csv_files import read_input
from triptych.sources.keyed_table import KeyedTable
from triptych.sources.storage import materialize
from triptych.sources.streams import FILES_PER_BATCH, stream_lines
from triptych.streaming.runner import (
    get_checkpoint_dir,
    extract_counters_and_records,
    start,
)

_COUNTER_COLUMNS = ["total_shots", "goals", "fouls"]
_SUM_COLUMNS = ["events", *_COUNTER_COLUMNS]

# Totals are stored per player so that the board can count distinct players across batches.
_TOTALS_SCHEMA = columns_ddl([*APPEARANCE_KEY, *_SUM_COLUMNS], "bigint")
_HEADERS_SCHEMA = "match_id bigint, source_seq bigint, date_utc string, gameweek bigint"
_BOARD_SCHEMA = (
    "match_id bigint, team_id bigint, team_name string, has_record boolean, date_utc string, gameweek bigint, "
    f"events bigint, players bigint, {columns_ddl(_COUNTER_COLUMNS, 'bigint')}"
)


def match_board(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table maintained by `follow_match_board`."""
    return KeyedTable(
        spark, f"{root}/match_board", _BOARD_SCHEMA, ["match_id", "team_id"]
    )


def follow_match_board(
    spark: SparkSession,
    feed_path: str,
    teams_path: str,
    root: str,
    *,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Maintain live totals per match and team, joined to the match header, which may arrive before or after the events."""

    def process_batch(batch_df: DataFrame, version: int) -> None:
        session = batch_df.sparkSession
        counters_df, records_df = extract_counters_and_records(batch_df, version)
        totals_table = KeyedTable(
            session, f"{root}/board_tallies", _TOTALS_SCHEMA, APPEARANCE_KEY
        )
        headers_table = KeyedTable(
            session, f"{root}/board_headers", _HEADERS_SCHEMA, ["match_id"]
        )
        run_concurrently(
            session,
            [
                lambda: totals_table.upsert(
                    version,
                    lambda: _compute_total_updates(counters_df, totals_table, version),
                ),
                lambda: headers_table.upsert(
                    version,
                    lambda: _compute_header_updates(records_df, headers_table, version),
                ),
            ],
        )
        teams_df = read_input(session, teams_path, "teams")
        match_board(session, root).upsert(
            version,
            lambda: _compute_board_updates(
                totals_table, headers_table, teams_df, version
            ),
        )

    lines_df = stream_lines(spark, feed_path, "feed_lines", files_per_batch)
    return start(
        lines_df, get_checkpoint_dir(root, "match_board"), process_batch, every_seconds
    )


def _compute_total_updates(
    counters_df: DataFrame, totals_table: KeyedTable, version: int
) -> DataFrame:
    delta_df = counters_df.select(*APPEARANCE_KEY, *_SUM_COLUMNS)
    return incremental.add_stored_sums(
        delta_df,
        read_before_version(totals_table, version, delta_df, "match_id"),
        APPEARANCE_KEY,
        _SUM_COLUMNS,
    )


def _compute_header_updates(
    records_df: DataFrame, headers_table: KeyedTable, version: int
) -> DataFrame:
    latest_df = materialize(
        feed.get_latest_records(
            records_df.select("match_id", "seq", "date_utc", "gameweek")
        )
    )
    stored_df = read_before_version(headers_table, version, latest_df, "match_id")
    return incremental.filter_newer_than_stored(
        latest_df.withColumnRenamed("seq", "source_seq"), stored_df
    )


def _compute_board_updates(
    totals_table: KeyedTable,
    headers_table: KeyedTable,
    teams_df: DataFrame,
    version: int,
) -> DataFrame:
    changed_matches = get_changed_matches(version, totals_table, headers_table)
    player_count = count_if(col("player_id") != PLACEHOLDER_PLAYER_ID).alias("players")
    board_df = (
        changed_matches.read(totals_table, version)
        .groupBy("match_id", "team_id")
        .agg(player_count, *[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        .join(changed_matches.read(headers_table, version), "match_id", "left")
        .withColumn("has_record", col("source_seq").isNotNull())
    )
    return join_dimension(board_df, teams_df, "team_id", "left")
