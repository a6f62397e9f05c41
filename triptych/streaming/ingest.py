"""Feed ingestion: append each micro-batch's counter sums and match records to the season tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triptych.jobs.season import INGEST_TABLES, append_batch, create_ingest_tables
from triptych.jobs.season_tables import SeasonTables
from triptych.operators.feed import prefilter_record_lines
from triptych.sources.storage import claim_table_root
from triptych.sources.streams import FILES_PER_BATCH, stream_lines, stream_socket
from triptych.streaming.runner import (
    BatchHandler,
    get_checkpoint_dir,
    extract_counters_and_records,
    start,
)


def _make_ingest_handler(
    tables: SeasonTables, table_names: Sequence[str], batch_offset: int = 0
) -> BatchHandler:
    create_ingest_tables(tables, table_names)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_offset + batch_id
        counters_df, records_df = extract_counters_and_records(
            batch_df if "counters" in table_names else prefilter_record_lines(batch_df),
            batch_number,
        )
        append_batch(
            replace(tables, spark=batch_df.sparkSession),
            table_names,
            counters_df,
            records_df,
            batch_number,
        )

    return process_batch


def ingest_feed(
    spark: SparkSession,
    feed_path: str,
    table_root: str,
    *,
    tables: Sequence[str] = INGEST_TABLES,
    csv: bool = False,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest feed files into the counter, match profile, player goal and minutes tables.

    Counters are appended as partial sums and aggregated on read. Every match record is appended with its
    own ``seq``, including resent records. Malformed and unrecognized lines are skipped. ``csv`` writes CSV
    with a header instead of Parquet; the format of a table root cannot be changed later.
    """
    lines_df = stream_lines(spark, feed_path, "feed_lines", files_per_batch)
    claim_table_root(spark, table_root, "ingest_feed_as_csv" if csv else "ingest_feed")
    handler = _make_ingest_handler(
        SeasonTables(spark, table_root, csv_ingest=csv), tables
    )
    return start(
        lines_df, get_checkpoint_dir(table_root, "ingest"), handler, every_seconds
    )


def ingest_connection(
    lines_df: DataFrame, table_root: str, every_seconds: float = 1
) -> StreamingQuery:
    """Ingest a non-replayable stream of text lines, appending to the output of earlier connections."""
    tables = SeasonTables(lines_df.sparkSession, table_root)
    claim_table_root(tables.spark, table_root, "ingest_socket")
    handler = _make_ingest_handler(tables, INGEST_TABLES, tables.next_batch())
    return start(
        lines_df,
        get_checkpoint_dir(table_root, f"connection-{uuid4().hex}"),
        handler,
        every_seconds,
    )


def ingest_socket(
    spark: SparkSession,
    host: str,
    port: int,
    table_root: str,
    *,
    every_seconds: float = 1,
) -> StreamingQuery:
    """Ingest the feed from a text socket into the same tables as `ingest_feed`.

    Sockets are not replayable, so in-flight lines are lost if the job stops. If data loss is unacceptable,
    have the producer write files instead. A table root accepts either socket or file input, not both.
    """
    return ingest_connection(
        stream_socket(spark, host, port), table_root, every_seconds
    )
