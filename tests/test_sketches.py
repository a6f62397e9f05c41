"""Tests for drawing records and the shapes and shape_stats tables. All records are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tests import by_hand, odd_tables
from tests.building import (
    create_df,
    with_line_numbers,
    make_sketch_line,
    write_tables,
    write_text,
    read_output_lines,
)
from tests.comparing import assert_rows_equal
from triptych.jobs import sketches as jobs
from triptych.operators import shapes, sketches
from triptych.plans import sketches as queries


def _create_lines_df(spark, lines):
    return create_df(spark, with_line_numbers(lines), "sketch_lines")


def test_valid_edge_case_sketches_pass_validation(spark):
    overrides = [
        {"word": ""},
        {"word": "café au lait"},
        {"countrycode": "A1"},
        {"recognized": 0},
        {"recognized": 1},
    ]
    overrides += [{"key_id": "٣" * 16}, {"drawing": [[[], []]]}, {"timestamp": "never"}]
    assert sketches.parse_valid_sketches(
        _create_lines_df(
            spark, [make_sketch_line(**override) for override in overrides]
        )
    ).count() == len(overrides)


def test_rejected_sketches_flag_only_the_violated_rule(spark):
    invalid_cases = {
        "bad_word": ("word", ["t-shirt", "r2", 5, None]),
        "bad_country": ("countrycode", ["us", "Us", "12", "USA", "U", None]),
        "bad_recognized": ("recognized", ["true", 2, None]),
        "bad_key": ("key_id", ["1" * 15, "1" * 16 + "\n", "x" * 16, 10**15, None]),
        "bad_drawing": (
            "drawing",
            [[], [[[1]]], [[[1], [2], [3]]], [[1, 2]], [[[1], [2]], None], "ab", None],
        ),
    }
    expected_flags = {
        make_sketch_line(**{field: value}): [flag]
        for flag, (field, values) in invalid_cases.items()
        for value in values
    }
    expected_flags[make_sketch_line(word="r2")[:-1]] = ["malformed"]
    rejected_rows = (
        sketches.get_rejected_sketches(_create_lines_df(spark, expected_flags))
        .drop("line_id")
        .collect()
    )
    assert {
        row.line_text: [flag for flag in row.asDict() if row[flag] is True]
        for row in rejected_rows
    } == expected_flags


def test_word_filter_handles_json_unicode_escapes(spark):
    unescaped_line = make_sketch_line(word="café")
    lines = [
        unescaped_line,
        unescaped_line.replace("é", "\\u00e9"),
        make_sketch_line(word="Café"),
        make_sketch_line(note="café"),
    ]
    assert_rows_equal(
        sketches.parse_sketches_for_word(_create_lines_df(spark, lines), "café").select(
            "line_id"
        ),
        [(1,), (2,)],
    )


@pytest.mark.parametrize(
    ("word", "counts"), [("kite", ["1", "2"]), ("eel", ["0", "0"])]
)
def test_recognition_job_writes_both_counts(spark, tmp_path, word, counts):
    monday = "2021-01-11 00:00:00.1 UTC"
    no_fraction = "2021-01-09 10:00:00 UTC"
    lines = [
        make_sketch_line(),
        make_sketch_line(),
        make_sketch_line(recognized=True, timestamp=None),
        make_sketch_line(countrycode="us"),
    ]
    lines += [
        make_sketch_line(timestamp=monday),
        make_sketch_line(timestamp=no_fraction),
    ]
    path = write_text(tmp_path / "in.jsonl", lines)
    jobs.count_recognition(spark, word, path, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == counts


def test_far_start_job_sorts_output_by_country(spark, tmp_path):
    start_points = [
        ("US", 60, 80),
        ("US", 60, 80.5),
        ("US", -101, 0),
        ("DE", 1e200, 0),
        ("BR", 0, 255),
        ("FR", "255", 255),
    ]
    path = write_text(
        tmp_path / "in",
        [
            make_sketch_line(countrycode=code, drawing=[[[x], [y]]])
            for code, x, y in start_points
        ],
    )
    jobs.count_far_starts(spark, "kite", 100, path, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ["BR,1", "DE,1", "US,2"]


@pytest.mark.parametrize(
    ("word", "means", "misses"),
    [
        ("kite", ["3.50000", "2.66667"], ["DE,1", "US,1"]),
        ("eel", ["0.00000"] * 2, ["0"]),
    ],
)
def test_stroke_jobs_read_converted_sketches(spark, tmp_path, word, means, misses):
    drawings = [
        ("US", True, 2),
        ("US", True, 5),
        ("DE", False, 3),
        ("US", False, 4),
        ("US", False, 1),
    ]
    lines = [
        make_sketch_line(
            key_id=f"{key:016d}",
            countrycode=code,
            recognized=recognized,
            drawing=[[[0], [0]]] * strokes,
        )
        for key, (code, recognized, strokes) in enumerate(drawings)
    ]
    shapes_path = f"{tmp_path}/shapes"
    stats_path = f"{tmp_path}/stats"
    jobs.convert_sketches(
        spark,
        write_text(tmp_path / "in", [*lines, make_sketch_line()]),
        shapes_path,
        stats_path,
    )
    jobs.average_strokes(spark, word, stats_path, f"{tmp_path}/means")
    jobs.count_short_misses(
        spark, word, 4, shapes_path, stats_path, f"{tmp_path}/misses"
    )
    assert (
        read_output_lines(tmp_path / "means"),
        read_output_lines(tmp_path / "misses"),
    ) == (means, misses)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    lines = [
        make_sketch_line(key_id=f"{key:016d}", countrycode=f"A{key % 10}")
        for key in range(5000)
    ]
    lines += [make_sketch_line(word=""), "not a sketch"]
    baseline_df, duplicated_df = (
        queries.approx_distinct_sketches(
            spark,
            write_tables(tmp_path / name, sketch_lines=with_line_numbers(input_lines)),
        )
        for name, input_lines in (("once", lines), ("repeated", lines[::-1] + lines))
    )
    empty_word_row, kite_row = sorted(baseline_df.collect())
    assert empty_word_row == ("", 1, 1, 1)
    assert kite_row == ("kite", 5000, pytest.approx(5000, rel=0.05), 10)
    assert_rows_equal(
        duplicated_df,
        [
            (word, 2 * count, *estimates)
            for word, count, *estimates in (empty_word_row, kite_row)
        ],
    )


def test_approx_stroke_quantiles_are_within_one_percent_rank_error(spark, tmp_path):
    rng = Random(1)
    stroke_counts = [int(rng.paretovariate(1) * 50) for _ in range(20_000)]
    rows = [
        ("kite", None, "True", None, text)
        for text in [*map(str, stroke_counts), "n/a", None]
    ]
    (row,) = queries.approx_stroke_quantiles(
        spark, write_tables(tmp_path, shape_stats=rows)
    ).collect()
    assert (row.drawings, row.max_strokes) == (len(stroke_counts), max(stroke_counts))
    assert all(
        by_hand.is_near_quantile(row[f"p{percentile}"], stroke_counts, percentile / 100)
        for percentile in (50, 90, 99)
    )


def test_skew_join_matches_plain_inner_join(spark):
    shape_rows = odd_tables.SHAPES + [("kite", None, "1")] * 5
    stat_rows = odd_tables.SHAPE_STATS
    expected = [
        (key, word, country, recognized, strokes)
        for word, _, recognized, key, strokes in stat_rows
        for _, country, shape_key in shape_rows
        if key is not None and key == shape_key
    ]
    input_dfs = create_df(spark, shape_rows, "shapes"), create_df(
        spark, stat_rows, "shape_stats"
    )
    assert_rows_equal(shapes.join_shapes(*input_dfs, heavy_key_rows=2), expected)


def test_aggregations_avoid_join_explosion_when_both_sides_are_skewed(spark):
    hot_key_df = spark.range(300_000).selectExpr("'kite' AS word", "'7' AS key_id")
    shapes_df = hot_key_df.selectExpr("*", "'US' AS countrycode")
    stats_df = hot_key_df.selectExpr(
        "*", "'' AS drawn_at", "'False' AS recognized", "'2' AS total_strokes"
    )
    pair_count = 300_000**2
    assert_rows_equal(
        shapes.count_short_misses_by_country(shapes_df, stats_df, "kite"),
        [("US", pair_count)],
    )
    assert_rows_equal(
        shapes.build_stroke_report(shapes_df, stats_df),
        [("kite", "US", pair_count, 0.0, 2.0, pair_count)],
    )
    assert_rows_equal(
        shapes.audit_keys(shapes_df, stats_df),
        [("7", 300_000, 300_000, pair_count, 1, 1)],
    )
