"""Queries on sketch records and the ``shapes`` and ``shape_stats`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.jobs import sketches as jobs
from triptych.operators import shapes, sketches
from triptych.sources.storage import create_scratch_dir
from triptych.sources.tables import load, repartition_if_needed, get_table_path
from triptych.streaming.sketches import follow_sketches, open_recognition_counts_table


def _load_valid_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.parse_valid_sketches(
        repartition_if_needed(load(spark, data_dir, "sketch_lines"))
    )


def _load_shape_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "shapes"), load(spark, data_dir, "shape_stats")


def valid_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sketch records that pass all five validation rules, with typed columns."""
    return _load_valid_sketches(spark, data_dir).drop(
        "timestamp_text", "start_distance"
    )


def sketch_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation rules that each quarantined sketch record fails."""
    quarantine_path = f"{create_scratch_dir(spark)}/quarantine"
    return jobs.quarantine_sketches(
        spark, get_table_path(data_dir, "sketch_lines"), quarantine_path
    ).drop("line_text")


def sketches_to_shape_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid sketches to the two CSV shape tables and return the rows read back from them."""
    root = create_scratch_dir(spark)
    return jobs.convert_sketches(
        spark,
        get_table_path(data_dir, "sketch_lines"),
        f"{root}/shapes",
        f"{root}/shape_stats",
    )


def recognition_counts_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recognized and unrecognized sketches per word to compare word difficulty."""
    return sketches.compute_recognition_rates(
        _load_valid_sketches(spark, data_dir), ["word"]
    )


def far_starts_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sketches that start beyond each of three distances from the origin, per word and country."""
    return sketches.count_far_starts_by_distance(_load_valid_sketches(spark, data_dir))


def approx_distinct_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of drawings and countries per word."""
    return sketches.estimate_distinct(_load_valid_sketches(spark, data_dir))


def stream_recognition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available sketches and return the recognition counts per word and country."""
    root = create_scratch_dir(spark)
    follow_sketches(
        spark, get_table_path(data_dir, "sketch_lines"), root
    ).awaitTermination()
    return open_recognition_counts_table(spark, root).read()


def shape_stat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``shape_stats`` to ``shapes`` on ``key_id`` to add the country code."""
    return shapes.join_shapes(*_load_shape_tables(spark, data_dir))


def shape_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join keys that drop or duplicate rows when the two shape tables are joined."""
    return shapes.audit_keys(*_load_shape_tables(spark, data_dir))


def stroke_report_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean stroke counts and the number of unrecognized low-stroke drawings per word and country."""
    return shapes.build_stroke_report(*_load_shape_tables(spark, data_dir))


def approx_stroke_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of stroke counts, which are more robust to outliers than the mean."""
    return shapes.estimate_stroke_quantiles(load(spark, data_dir, "shape_stats"))
