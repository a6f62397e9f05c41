"""Readers and writers for plain text files, with one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from triptych.sources.storage import write_atomically
from triptych.sources.tables import LINES_SCHEMA, is_parquet

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, or a Parquet table of lines, as ``line_id`` and ``line_text``.

    For text input, ``line_id`` is a struct that sorts by file name and then by position in the file.
    Consecutive IDs would require a second pass, and the operators only need the ordering. Lines end in
    LF or CRLF; a standalone CR is kept as part of the line.
    """
    if is_parquet(path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    raw_line = col("value")
    line_id = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    line_text = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    return spark.read.text(path, lineSep="\n").select(
        line_id.alias("line_id"), line_text.alias("line_text")
    )


def write_lines(
    rows: DataFrame, line: Column | str, path: str, *, compress: bool = False
) -> None:
    """Write ``line`` for every row. Sort order is preserved when the part files are read in name order.

    ``compress`` writes gzip files, which Spark reads transparently but cannot split.
    """
    write_atomically(
        rows.sparkSession,
        path,
        rows.select(line)
        .write.options(**(_FAST_GZIP_OPTIONS if compress else {}))
        .text,
    )


def write_metrics(df: DataFrame, metric_cols: list[Column], path: str) -> None:
    """Write the metrics of a single-row DataFrame, one per line."""
    write_lines(df, explode(array(*metric_cols).cast("array<string>")), path)


def write_counts(
    counts_df: DataFrame, path: str, *, when_empty: str | None = None
) -> None:
    """Write a two-column DataFrame as ``key,count`` lines sorted by key, or ``when_empty`` if it has no rows."""
    key_col, count_col = counts_df.columns
    if when_empty is not None and counts_df.isEmpty():
        write_lines(
            counts_df.sparkSession.range(0, 1, numPartitions=1), lit(when_empty), path
        )
    else:
        write_lines(
            counts_df.orderBy(key_col), concat_ws(",", key_col, count_col), path
        )
