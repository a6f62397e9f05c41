"""Jobs that process sketch records and the two shape tables. Each returns its output as a DataFrame.

Set ``multi_line`` for CSV files with line breaks in quoted values; see `triptych.sources.csv_files.read_csv`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from triptych.functions.numbers import format_five_decimals
from triptych.operators import shapes, sketches
from triptych.session import run_concurrently
from triptych.sources.csv_files import read_input, write_csv
from triptych.sources.storage import materialize, require_absent, save_table
from triptych.sources.tables import get_column_names, repartition_if_needed
from triptych.sources.text_files import read_lines, write_counts, write_metrics


def _read_sketch_lines(spark: SparkSession, path: str) -> DataFrame:
    return repartition_if_needed(read_lines(spark, path))


def count_recognition(
    spark: SparkSession, word: str, sketch_path: str, output_path: str
) -> DataFrame:
    """Write two lines for a word: its count of recognized sketches, then of unrecognized weekend sketches."""
    require_absent(spark, output_path)
    counts_df = sketches.recognition_counts(
        sketches.parse_sketches_for_word(_read_sketch_lines(spark, sketch_path), word)
    )
    result_df = materialize(counts_df.select("recognized_count", "weekend_misses"))
    write_metrics(result_df, [col(name) for name in result_df.columns], output_path)
    return result_df


def count_far_starts(
    spark: SparkSession, word: str, distance: float, sketch_path: str, output_path: str
) -> DataFrame:
    """Write per-country counts of a word's sketches that start farther than a given distance from the origin."""
    require_absent(spark, output_path)
    sketches_df = sketches.parse_sketches_for_word(
        _read_sketch_lines(spark, sketch_path), word
    )
    counts_df = materialize(sketches.count_far_starts_by_country(sketches_df, distance))
    write_counts(counts_df, output_path)
    return counts_df


def average_strokes(
    spark: SparkSession,
    word: str,
    stats_path: str,
    output_path: str,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Write two lines for a word: the mean stroke count of its recognized sketches, then of unrecognized ones."""
    require_absent(spark, output_path)
    means_df = materialize(
        shapes.average_strokes(
            read_input(spark, stats_path, "shape_stats", multi_line), word
        )
    )
    write_metrics(
        means_df, [format_five_decimals(name) for name in means_df.columns], output_path
    )
    return means_df


def count_short_misses(
    spark: SparkSession,
    word: str,
    stroke_limit: int,
    shapes_path: str,
    stats_path: str,
    output_path: str,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Write per-country counts of a word's unrecognized sketches below a stroke limit, or 0 if there are none."""
    require_absent(spark, output_path)
    shapes_df = read_input(spark, shapes_path, "shapes", multi_line)
    stats_df = read_input(spark, stats_path, "shape_stats", multi_line)
    counts_df = materialize(
        shapes.count_short_misses_by_country(shapes_df, stats_df, word, stroke_limit)
    )
    write_counts(counts_df, output_path, when_empty="0")
    return counts_df


def quarantine_sketches(
    spark: SparkSession, sketch_path: str, output_path: str
) -> DataFrame:
    """Write the raw sketch lines that fail validation to a quarantine table, with their rejection reasons."""
    return save_table(
        sketches.get_rejected_sketches(_read_sketch_lines(spark, sketch_path)),
        output_path,
    )


def convert_sketches(
    spark: SparkSession, sketch_path: str, shapes_path: str, stats_path: str
) -> DataFrame:
    """Convert valid sketches to the two CSV tables that the stroke jobs read, deduplicated by key."""
    paths = {"shapes": shapes_path, "shape_stats": stats_path}
    require_absent(spark, *paths.values())
    df = materialize(
        sketches.shape_rows(
            sketches.parse_valid_sketches(_read_sketch_lines(spark, sketch_path))
        )
    )
    run_concurrently(
        spark,
        [
            partial(write_csv, df.select(get_column_names(table)), path)
            for table, path in paths.items()
        ],
    )
    # Read back in multi-line mode: a valid word may contain any whitespace, including line breaks.
    shapes_df, stats_df = (
        read_input(spark, path, table, multi_line=True) for table, path in paths.items()
    )
    return stats_df.join(shapes_df.drop("word"), "key_id").select(df.columns)


def type_stats(
    spark: SparkSession, stats_path: str, output_path: str, *, multi_line: bool = False
) -> DataFrame:
    """Cast the string columns of the shape statistics and write a typed table that flags the valid rows."""
    return save_table(
        shapes.cast_stats(read_input(spark, stats_path, "shape_stats", multi_line)),
        output_path,
    )
