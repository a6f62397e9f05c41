"""Lossless CSV I/O with headers. Preserves nulls, empty strings, whitespace, quotes and, optionally, line breaks."""

from __future__ import annotations

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from triptych.sources.storage import write_atomically
from triptych.sources.tables import SCHEMAS, is_parquet, read_table

# Map source file headers to canonical column names. Canonical names are also accepted as headers.
_APPEARANCE_HEADERS = {
    "matchId": "match_id",
    "playerId": "player_id",
    "team": "team_id",
}
SOURCE_HEADER_MAPPINGS = {
    "shapes": {},
    "shape_stats": {"timestamp": "drawn_at", "Total_Strokes": "total_strokes"},
    "players": {
        "Id": "player_id",
        "name": "player_name",
        "birthArea": "birth_area",
        "birthDate": "birth_date",
        "role": "player_role",
        "passportArea": "passport_area",
    },
    "teams": {"Id": "team_id", "name": "team_name"},
    "counters": {
        **_APPEARANCE_HEADERS,
        "t_and_goal": "on_target_goal",
        "t_an_nogoal": "on_target_no_goal",
    },
    "minutes": {**_APPEARANCE_HEADERS, "Time": "minutes"},
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer configured with the CSV options that `read_csv` expects."""
    return rows.write.options(**_CSV_OPTIONS)


def write_csv(
    rows: DataFrame, path: str, *, single_file: bool = False, append: bool = False
) -> None:
    """Write a directory of CSV files with headers. Nulls are written as empty fields and empty strings as ``""``.

    Fails if the directory exists, unless ``append`` is set. ``single_file`` writes all rows in a
    single task, so use it only for small outputs meant for manual inspection.
    """
    writer = csv_writer(rows.repartition(1) if single_file else rows)
    if append:
        writer.mode("append").csv(path)
    else:
        write_atomically(rows.sparkSession, path, writer.csv)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files whose header must match ``schema``. Without a schema, all columns are read as strings.

    By default each line is one row, regardless of line ending, so files are splittable and a malformed line
    does not affect other rows. ``multi_line`` allows line breaks in quoted values. Each file is then read by a
    single task and must have balanced quotes and consistent line endings, as `write_csv` output does.
    """
    # Spark also reads a quoted empty string as null, unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, nullValue=uuid4().hex, enforceSchema=False
    )
    return reader.csv(path, schema=schema, recursiveFileLookup=True)


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    table: str,
    schema: str,
    optional: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, resolving columns in any order by canonical name or the table's `SOURCE_HEADER_MAPPINGS`.

    Values that cannot be cast to their type become null, as do missing ``optional`` columns.
    """
    raw_df = read_csv(spark, path, multi_line=multi_line).withColumnsRenamed(
        SOURCE_HEADER_MAPPINGS[table]
    )
    raw_df = raw_df.withColumns(
        {name: lit(None) for name in optional if name not in raw_df.columns}
    )
    fields = StructType.fromDDL(schema)
    return raw_df.select(
        *[
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in fields
        ]
    )


def read_input(
    spark: SparkSession, path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read shapes, shape stats, players or teams with the table's schema, from Parquet or via `read_csv_by_header`."""
    if is_parquet(path):
        return read_table(spark, path, table)
    return read_csv_by_header(spark, path, table, SCHEMAS[table], multi_line=multi_line)
