"""Stroke statistics from two string-typed tables joined on a drawing key.

``shapes`` holds a drawing's country, and ``stats`` its word, outcome and stroke count. Neither table
guarantees unique keys: a key with m rows in one and n in the other produces m * n joined rows. The
counting operators multiply per-key counts instead of materializing the many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, weekday, when

from triptych.functions.dates import parse_drawing_time
from triptych.functions.numbers import (
    coalesce_zero,
    parse_signed_count,
    approx_quantiles,
    divide_or_zero,
    round5,
)
from triptych.operators.skew import find_hot_keys, join_dimension, repeat_rows

STROKE_LIMIT = 4
HOT_KEY_ROWS = 100


def cast_stats(stats: DataFrame) -> DataFrame:
    """Cast the ``stats`` columns to their types. Unparseable values become null, and ``usable`` flags complete rows."""
    recognized = col("recognized")
    typed_stats = stats.select(
        "word",
        "key_id",
        when(recognized.isin("True", "False"), recognized == "True").alias(
            "recognized"
        ),
        parse_signed_count(col("total_strokes")).alias("total_strokes"),
        parse_drawing_time(col("drawn_at")).alias("drawn_at"),
    )
    is_usable = (
        col("word").isNotNull()
        & recognized.isNotNull()
        & col("total_strokes").isNotNull()
    )
    return typed_stats.withColumns(
        {"day_of_week": weekday("drawn_at"), "usable": is_usable}
    )


def _get_usable_stats(stats: DataFrame) -> DataFrame:
    return cast_stats(stats).filter("usable")


def _is_short_miss(stroke_limit: int) -> Column:
    return ~col("recognized") & (col("total_strokes") < stroke_limit)


def _count_by_key_and_country(shapes: DataFrame) -> DataFrame:
    return shapes.groupBy("key_id", "countrycode").agg(count("*").alias("copies"))


def average_strokes(stats: DataFrame, word: str) -> DataFrame:
    """Return the mean stroke count of a word's recognized and unrecognized drawings, or 0 for an empty group."""
    recognized = col("recognized")
    strokes = col("total_strokes")
    return cast_stats(stats.filter(col("word") == word)).agg(
        round5(coalesce_zero(avg(when(recognized, strokes)))).alias("recognized_mean"),
        round5(coalesce_zero(avg(when(~recognized, strokes)))).alias(
            "unrecognized_mean"
        ),
    )


def estimate_stroke_quantiles(stats: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 stroke counts and the exact maximum per word and outcome."""
    return (
        _get_usable_stats(stats)
        .groupBy("word", "recognized")
        .agg(
            count("*").alias("drawings"),
            *approx_quantiles("total_strokes", (50, 90, 99)),
            F.max("total_strokes").alias("max_strokes"),
        )
    )


def short_misses(stats: DataFrame, stroke_limit: int = STROKE_LIMIT) -> DataFrame:
    """Return typed rows for unrecognized drawings with fewer than ``stroke_limit`` strokes."""
    return cast_stats(stats).filter(_is_short_miss(stroke_limit))


def count_short_misses_by_country(
    shapes: DataFrame, stats: DataFrame, word: str, stroke_limit: int = STROKE_LIMIT
) -> DataFrame:
    """Count a word's `short_misses` per country, omitting countries with none."""
    misses = short_misses(stats.filter(col("word") == word), stroke_limit)
    misses_by_key = misses.groupBy("key_id").agg(count("*").alias("misses"))
    shapes_with_country = shapes.select("key_id", "countrycode").filter(
        col("countrycode").isNotNull()
    )
    return (
        join_dimension(shapes_with_country, misses_by_key, "key_id")
        .groupBy("countrycode")
        .agg(F.sum("misses").alias("misses"))
    )


def build_stroke_report(
    shapes: DataFrame, stats: DataFrame, stroke_limit: int = STROKE_LIMIT
) -> DataFrame:
    """Return the drawing count, mean strokes by outcome and `short_misses` count per word and country."""
    recognized = col("recognized")
    strokes = col("total_strokes")
    stats_by_key = (
        _get_usable_stats(stats)
        .groupBy("key_id", "word")
        .agg(
            count_if(recognized).alias("hits"),
            count_if(~recognized).alias("misses"),
            F.sum(when(recognized, strokes)).alias("hit_strokes"),
            F.sum(when(~recognized, strokes)).alias("miss_strokes"),
            count_if(_is_short_miss(stroke_limit)).alias("short_misses"),
        )
    )

    def weighted_sum(column: str, sql_type: str = "bigint") -> Column:
        return F.sum(col(column).cast(sql_type) * col("copies"))

    country_counts = _count_by_key_and_country(
        shapes.filter(col("countrycode").isNotNull())
    )
    return (
        join_dimension(stats_by_key, country_counts, "key_id")
        .groupBy("word", "countrycode")
        .agg(
            (weighted_sum("hits") + weighted_sum("misses")).alias("drawings"),
            divide_or_zero(
                weighted_sum("hit_strokes", "double"), weighted_sum("hits")
            ).alias("recognized_mean"),
            divide_or_zero(
                weighted_sum("miss_strokes", "double"), weighted_sum("misses")
            ).alias("unrecognized_mean"),
            weighted_sum("short_misses").alias("short_misses"),
        )
    )


def join_shapes(
    shapes: DataFrame, stats: DataFrame, heavy_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Inner join ``stats`` to ``shapes`` on ``key_id`` to add the country code. Values are not cast.

    A hot key in ``shapes`` causes join fan-out, which Spark's skew handling cannot detect from input sizes.
    Hot keys are therefore aggregated to distinct rows with counts, joined, and then expanded across the cluster.
    """
    columns = ["key_id", "word", "countrycode", "recognized", "total_strokes"]
    shapes = shapes.select("key_id", "countrycode")
    stats = stats.select("key_id", "word", "recognized", "total_strokes")
    hot_keys = find_hot_keys(shapes, "key_id", heavy_key_rows)
    if hot_keys is None:
        return stats.join(shapes, "key_id").select(columns)

    regular_pairs = stats.join(
        join_dimension(shapes, hot_keys, "key_id", "left_anti"), "key_id"
    )
    hot_stats = (
        join_dimension(stats, hot_keys, "key_id", "left_semi")
        .groupBy(stats.columns)
        .count()
    )
    hot_shapes = _count_by_key_and_country(
        join_dimension(shapes, hot_keys, "key_id", "left_semi")
    )
    hot_pair_counts = hot_stats.join(hot_shapes, "key_id").withColumn(
        "copies", col("copies") * col("count")
    )
    return regular_pairs.select(columns).unionByName(
        repeat_rows(hot_pair_counts.select(*columns, "copies"), "copies")
    )


def audit_keys(shapes: DataFrame, stats: DataFrame) -> DataFrame:
    """Return join keys that are unmatched or duplicated in either table, or that have conflicting words."""
    # Unpivot words and countries into one column so that a single aggregation finds the distinct values of both.
    unpivoted = (
        shapes.selectExpr(
            "key_id",
            "true AS is_word",
            "word AS value",
            "1 AS shape_rows",
            "0 AS stat_rows",
        )
        .union(
            stats.selectExpr(
                "key_id",
                "true AS is_word",
                "word AS value",
                "0 AS shape_rows",
                "1 AS stat_rows",
            )
        )
        .union(
            shapes.selectExpr(
                "key_id",
                "false AS is_word",
                "countrycode",
                "0 AS shape_rows",
                "0 AS stat_rows",
            )
        )
    )
    row_counts = [F.sum(name).alias(name) for name in ("shape_rows", "stat_rows")]
    is_word = col("is_word")
    has_value = col("value").isNotNull()
    return (
        unpivoted.filter(col("key_id").isNotNull())
        .groupBy("key_id", "is_word", "value")
        .agg(*row_counts)
        .groupBy("key_id")
        .agg(
            *row_counts,
            (F.sum("shape_rows") * F.sum("stat_rows")).alias("pairs"),
            count_if(is_word & has_value).alias("words"),
            count_if(~is_word & has_value).alias("countries"),
        )
        .filter((col("pairs") != 1) | (col("words") > 1))
    )
