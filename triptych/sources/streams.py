"""Streaming sources: watched directories and text sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamReader

from triptych.sources.request_files import as_requests
from triptych.sources.tables import SCHEMAS, is_parquet

FILES_PER_BATCH = 1000

# By default, Spark silently skips files over a week older than the newest one, which would drop backfills.
_NO_AGE_LIMIT = "36500d"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _NO_AGE_LIMIT)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def _stream_table(reader: DataStreamReader, path: str, table_name: str) -> DataFrame:
    # A plain path must be a directory, whereas a glob can also match a single-file table.
    glob_pattern = f"{path.rstrip('/').removesuffix('.parquet')}{{.parquet}}"
    return reader.schema(SCHEMAS[table_name]).parquet(glob_pattern)


def stream_lines(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream lines from a Parquet table or a directory of text files.

    If ``files_per_batch`` is None, each micro-batch reads all pending files. Text input has no line numbers,
    so each row includes a ``split`` column identifying the file split it was read from.
    """
    reader = _create_stream_reader(spark, files_per_batch)
    if is_parquet(path):
        return _stream_table(reader, path, table_name)
    split = struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return reader.text(path, lineSep="\n").select(
        split.alias("split"), col("value").alias("line_text")
    )


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a text socket, in order, as a single ``split``."""
    lines_df = (
        spark.readStream.format("socket")
        .options(host=host, port=port, numPartitions=1)
        .load()
    )
    return lines_df.select(lit(0).alias("split"), col("value").alias("line_text"))


def stream_requests(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream requests from a Parquet table or a directory with one file per request.

    Files must be written atomically. Empty and hidden files are treated as still being written.
    """
    reader = _create_stream_reader(spark, files_per_batch)
    if is_parquet(path):
        return _stream_table(reader, path, "request_files")
    return as_requests(reader.text(path, wholetext=True))
