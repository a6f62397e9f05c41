"""Input table schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LINES_SCHEMA = "line_id bigint, line_text string"
_SQUAD_MEMBERS_TYPE = "array<struct<player_id: bigint, goals: string, own_goals: string, yellow_cards: string, red_cards: string>>"
_SUBSTITUTIONS_TYPE = (
    "array<struct<player_in: bigint, player_out: bigint, at_minute: bigint>>"
)
MATCH_SIDES_TYPE = f"array<struct<team_id: bigint, lineup: {_SQUAD_MEMBERS_TYPE}, bench: {_SQUAD_MEMBERS_TYPE}, substitutions: {_SUBSTITUTIONS_TYPE}>>"

SCHEMAS = {
    "sketch_lines": LINES_SCHEMA,
    "shapes": "word string, countrycode string, key_id string",
    "shape_stats": "word string, drawn_at string, recognized string, key_id string, total_strokes string",
    "edge_lines": LINES_SCHEMA,
    "rank_lines": LINES_SCHEMA,
    "players": (
        "player_id bigint, player_name string, birth_area string, birth_date date, foot string, "
        "player_role string, height bigint, passport_area string, weight bigint"
    ),
    "teams": "team_id bigint, team_name string",
    "match_records": (
        "match_id bigint, date_utc string, duration string, winner bigint, venue string, gameweek bigint, "
        f"teams_data {MATCH_SIDES_TYPE}"
    ),
    "match_events": (
        "seq bigint, event_code bigint, sub_event_code bigint, match_id bigint, team_id bigint, "
        "player_id bigint, tags array<struct<id: bigint>>"
    ),
    "feed_lines": "seq bigint, received_at timestamp_ntz, line_text string",
    "request_files": "request_id bigint, body string",
}


def get_column_names(table_name: str) -> list[str]:
    """Return the column names of an input table."""
    return StructType.fromDDL(SCHEMAS[table_name]).names


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, so the output can be read back with it."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *[f"CAST({field.name} AS {field.dataType.simpleString()})" for field in fields]
    )


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether the path ends in ``.parquet``. Multi-format readers use this to detect the format."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data using the schema of the given input table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_table(spark, get_table_path(data_dir, table_name), table_name)


def load_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the archived match events and match records from ``data_dir``."""
    return load(spark, data_dir, "match_events"), load(spark, data_dir, "match_records")


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions, so expensive parsing uses all cores.

    Large inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
