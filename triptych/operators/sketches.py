"""Validate JSON drawing records and aggregate them by word, outcome and country."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    forall,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    min_by,
    size,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType

from triptych.functions.arrays import once
from triptych.functions.dates import is_weekend, parse_drawing_time
from triptych.functions.strict_json import parse_object, cast_variant_strict

# A drawing is a list of strokes, and a stroke is [[x, ...], [y, ...]].
SKETCH_JSON_SCHEMA = (
    "word string, countrycode string, recognized variant, key_id string, timestamp string, "
    "drawing array<array<array<double>>>"
)
DISTANCE_THRESHOLDS = (50, 100, 200)

# 2^14 registers give a standard error of 0.8% on distinct counts.
_HLL_PRECISION_BITS = 14


def _parse_sketches(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "sketch", once(parse_object("line_text", SKETCH_JSON_SCHEMA))
    )


def _parse_recognized() -> Column:
    """Parse the ``recognized`` flag from a boolean or the number 1 or 0. Any other value becomes null."""
    as_boolean = cast_variant_strict("sketch.recognized", BooleanType())
    as_number = cast_variant_strict("sketch.recognized", DoubleType())
    return coalesce(as_boolean, when(as_number.isin(0, 1), as_number == 1))


def _build_validation_rules() -> dict[str, Column]:
    """Return the five validation rules by name. Each evaluates to true or false, never null."""
    country = col("sketch.countrycode")
    drawing = col("sketch.drawing")

    def has_two_axes(stroke: Column) -> Column:
        return (
            (size(stroke) == 2)
            & get(stroke, 0).isNotNull()
            & get(stroke, 1).isNotNull()
        )

    rules = {
        "word": col("sketch.word").rlike(r"\A[\p{L}\p{IsWhite_Space}]*+\z"),
        "country": country.rlike(r"\A\P{Ll}{2}\z") & country.rlike(r"\p{Lu}"),
        "recognized": _parse_recognized().isNotNull(),
        "key": col("sketch.key_id").rlike(r"\A\p{N}{16}\z"),
        "drawing": (size(drawing) > 0) & forall(drawing, has_two_axes),
    }
    return {name: coalesce(is_valid, lit(False)) for name, is_valid in rules.items()}


def parse_valid_sketches(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and return the records that pass every validation rule, as typed columns.

    The word must contain only letters and whitespace. The country code must be two characters, with at
    least one uppercase letter and no lowercase ones. ``recognized`` must be a boolean, 1 or 0. The key must be
    a string of 16 numeric characters. The drawing must have at least one stroke, each with two axes.

    ``drawn_at`` is null if the timestamp cannot be parsed. ``start_distance`` is the distance from the origin
    to the first point, or null if that point is missing. Other columns of ``lines`` are passed through.
    """
    first_stroke = get("sketch.drawing", 0)
    x, y = (get(get(first_stroke, axis), 0) for axis in (0, 1))
    valid = _parse_sketches(lines).filter(
        reduce(and_, _build_validation_rules().values())
    )
    return valid.select(
        *[name for name in lines.columns if name != "line_text"],
        "sketch.word",
        "sketch.countrycode",
        "sketch.key_id",
        _parse_recognized().alias("recognized"),
        size("sketch.drawing").cast("bigint").alias("strokes"),
        parse_drawing_time(col("sketch.timestamp")).alias("drawn_at"),
        col("sketch.timestamp").alias("timestamp_text"),
        sqrt(x * x + y * y).alias("start_distance"),
    )


def parse_sketches_for_word(lines: DataFrame, word: str) -> DataFrame:
    """Return the valid sketches that match ``word`` exactly, prefiltering the lines before parsing them."""
    line = col("line_text")
    # A matching line contains either the literal word or a JSON escape sequence for part of it.
    candidates = lines.filter(line.contains(f'"{word}"') | line.contains("\\"))
    return parse_valid_sketches(candidates).filter(col("word") == word)


def get_rejected_sketches(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_valid_sketches` drops, unchanged, with a failure flag for each rule.

    A line that is not a JSON object is flagged only as ``malformed``; the rules are not applied to it.
    """
    rules = _build_validation_rules()
    is_malformed = col("sketch").isNull()
    failure_flags = [
        (~is_malformed & ~is_valid).alias(f"bad_{name}")
        for name, is_valid in rules.items()
    ]
    rejected = _parse_sketches(lines).filter(~reduce(and_, rules.values()))
    return rejected.select(
        *lines.columns, is_malformed.alias("malformed"), *failure_flags
    )


def recognition_counts(
    sketches: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count total and recognized sketches, and split the unrecognized ones into weekend, weekday and undated."""
    unrecognized = ~col("recognized")
    weekend = col("weekend")
    return (
        sketches.withColumn("weekend", is_weekend("drawn_at"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("sketches"),
            count_if("recognized").alias("recognized_count"),
            count_if(unrecognized & weekend).alias("weekend_misses"),
            count_if(unrecognized & ~weekend).alias("weekday_misses"),
            count_if(unrecognized & weekend.isNull()).alias("undated_misses"),
        )
    )


def compute_recognition_rates(
    sketches: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return `recognition_counts` with the fraction of recognized sketches added."""
    rate = col("recognized_count") / col("sketches")
    return recognition_counts(sketches, group_cols).withColumn("recognition_rate", rate)


def far_starts(sketches: DataFrame, distance: float) -> DataFrame:
    """Filter to sketches that start strictly more than ``distance`` from the origin."""
    return sketches.filter(col("start_distance") > distance)


def count_far_starts_by_country(sketches: DataFrame, distance: float) -> DataFrame:
    """Count `far_starts` per country, omitting countries that have none."""
    return (
        far_starts(sketches, distance)
        .groupBy("countrycode")
        .agg(count("*").alias("sketches"))
    )


def count_far_starts_by_distance(
    sketches: DataFrame, distances: Sequence[int] = DISTANCE_THRESHOLDS
) -> DataFrame:
    """Count sketches with a start point, and those starting beyond the threshold, per word, country and distance."""
    start_distance = col("start_distance")
    counts = [
        struct(
            lit(d).alias("distance"), count_if(start_distance > d).alias("far_starts")
        )
        for d in distances
    ]
    return (
        sketches.filter(start_distance.isNotNull())
        .groupBy("word", "countrycode")
        .agg(count("*").alias("sketches"), array(*counts).alias("counts"))
        .select("*", inline("counts"))
        .select("word", "countrycode", "distance", "sketches", "far_starts")
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Count sketches per word and estimate their distinct keys and countries with HyperLogLog."""

    def estimate_cardinality(col_name: str) -> Column:
        hll = hll_sketch_agg(col_name, _HLL_PRECISION_BITS)
        # The self-union makes the estimate depend only on the registers, not on row order.
        return hll_sketch_estimate(hll_union(hll, hll))

    return sketches.groupBy("word").agg(
        count("*").alias("sketches"),
        estimate_cardinality("key_id").alias("distinct_keys"),
        estimate_cardinality("countrycode").alias("distinct_countries"),
    )


def shape_rows(sketches: DataFrame) -> DataFrame:
    """Return the first sketch per ``key_id``, formatted as the string columns of both shape tables."""
    string_fields = struct(
        "word",
        "countrycode",
        when(col("recognized"), "True").otherwise("False").alias("recognized"),
        col("strokes").cast("string").alias("total_strokes"),
        col("timestamp_text").alias("drawn_at"),
    )
    return (
        sketches.groupBy("key_id")
        .agg(min_by(string_fields, "line_id").alias("first"))
        .select("key_id", "first.*")
    )
