"""Tests for match events, team sheets and the match feed. All match data is synthetic."""

from __future__ import annotations

import gzip
import json

import pytest

from tests.building import (
    event,
    event_line,
    create_df,
    with_sequence_numbers,
    member,
    read_part_files,
    with_arrival_times,
    record,
    make_record_line,
    side,
    write_tables,
    write_text,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, settings
from triptych.jobs import exports
from triptych.jobs.season_tables import SeasonTables
from triptych.operators import counters, feed, sheets
from triptych.operators.timeline import build_match_timeline
from triptych.plans import matches_sql
from triptych.sources.tables import load_archive, get_table_path
from triptych.sources.text_files import read_lines
from triptych.streaming.ingest import ingest_feed


def test_event_types_and_tags_map_to_counters(spark):
    cases = [
        ((8, 1801, 1801), {"accurate_normal_pass": 1, "normal_pass": 1}),
        (
            (8, 1801, 1802, 302),
            {
                "accurate_normal_pass": 1,
                "normal_pass": 2,
                "key_pass": 1,
                "accurate_key_pass": 1,
            },
        ),
        ((8, 302, None), {"key_pass": 1}),
        (
            (1, 701, 702, 703, 1801),
            {"duels_won": 1, "neutral_duels": 1, "total_duels": 3},
        ),
        (
            (3, 1801, 101),
            {
                "effective_free_kicks": 1,
                "total_free_kicks": 1,
                "penalties_scored": 1,
                "goals": 1,
            },
        ),
        ((10, 1801, 1802, 101), {"on_target_goal": 1, "total_shots": 1, "goals": 1}),
        ((10, 1801), {"on_target_no_goal": 1, "total_shots": 1}),
        ((10,), {}),
        ((2,), {"fouls": 1}),
        ((7, 102, 1801), {"own_goal": 1}),
    ]
    events_df = create_df(
        spark,
        with_sequence_numbers(
            event(1, 1, 1, *code_and_tags, sub=35) for code_and_tags, _ in cases
        ),
        "match_events",
    )
    rows = counters.compute_event_counters(events_df).orderBy("seq").collect()
    assert [
        {name: row[name] for name in counters.COUNTER_COLUMNS if row[name]}
        for row in rows
    ] == [case[1] for case in cases]


@pytest.mark.parametrize(
    ("duration", "minutes"),
    [
        (
            "Regular",
            {1: 60, 11: 30, 2: 30, 12: 50, 13: 10, 3: 90, 14: 2, 15: -2, 16: 0},
        ),
        (None, {1: 60, 11: 60, 2: 30, 12: 50, 13: 40, 3: 90, 14: 2, 15: 28, 16: 0}),
    ],
)
def test_minutes_played_handles_unordered_substitutions(spark, duration, minutes):
    substitutions = [
        (15, 14, 92),
        (13, 12, 80),
        (11, 1, 60),
        (12, 2, 30),
        (14, 3, 90),
        (16, 4, None),
    ]
    team = side(7, lineup=range(1, 6), bench=range(11, 17), changes=substitutions)
    records_df = create_df(spark, [record(1, team, duration=duration)], "match_records")
    assert_rows_equal(
        sheets.minutes_played(records_df).select("player_id", "minutes"),
        minutes.items(),
    )


def test_profile_lists_preserve_source_order_with_bench_first(spark):
    first_team = side(
        9,
        [member(1, goals="2", yellow_cards="45"), member(2, goals="null")],
        [member(3, goals="1")],
    )
    line = make_record_line(
        record(5, first_team, side(10, [member(4, goals="1", yellow_cards="7")]))
    )
    # A type mismatch makes the second copy fall back to the untyped parser.
    lines_df = create_df(
        spark,
        with_arrival_times([line, line.replace('"gameweek": 1', '"gameweek": "1"')]),
        "feed_lines",
    )
    profiles_df = sheets.match_profiles(feed.parse_records(lines_df))
    assert_rows_equal(
        profiles_df.select("gameweek", "winner", "goals", "yellow_cards", "red_cards"),
        [
            (gameweek, None, "3+9+1*1+9+2*4+10+1", "1+4", "No players")
            for gameweek in (1, None)
        ],
    )


def test_split_feed_quarantines_lines_unchanged(spark, tmp_path):
    invalid_lines = ["", " {'eventId': 8} ", event_line(event(1, None, 7, 8))]
    lines = with_arrival_times(
        [
            make_record_line(record(1), eventId=8),
            event_line(event(1, 2, 7, 8, 1801), subEventId=""),
            *invalid_lines,
        ]
    )
    exports.split_feed(
        spark,
        get_table_path(write_tables(tmp_path, feed_lines=lines), "feed_lines"),
        f"{tmp_path}/out",
    )
    events_df, records_df, quarantine_df = (
        spark.read.parquet(get_table_path(f"{tmp_path}/out", name))
        for name in ("match_events", "match_records", "rejected_lines")
    )
    assert events_df.collect() == [(2, 8, None, 1, 7, 2, [(1801,)])]
    assert records_df.select("seq", "match_id").collect() == [(1, 1)]
    assert_rows_equal(quarantine_df, lines[2:])


def _export_and_read_files(spark, tmp_path, **options) -> list[list[tuple[int, int]]]:
    """Export three matches, with events skewed toward the first, and return each file's lines as (match ID, position)."""
    events = [
        event(1 if seq % 4 else seq % 8 + 2, seq, 7, 8) | {"seq": seq}
        for seq in range(60, 0, -1)
    ]
    archive_path = write_tables(
        tmp_path,
        match_events=events,
        match_records=[record(1), record(1), record(2), record(3)],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index_df = exports.export_timeline(
            spark, archive_path, f"{tmp_path}/out", **options
        )
        assert_matches_sql(index_df, matches_sql.MATCH_TIMELINE_EXPORT, archive_path)
    files = [map(json.loads, lines) for lines in read_part_files(tmp_path / "out")]
    return [
        [
            (line.get("wyId") or line["matchId"], line.get("playerId", 0))
            for line in lines
        ]
        for lines in files
    ]


@pytest.mark.parametrize("events_per_run", [1000, 10, 1])
def test_export_writes_each_match_in_order_to_one_file_regardless_of_size(
    spark, tmp_path, events_per_run
):
    files = _export_and_read_files(spark, tmp_path, events_per_run=events_per_run)
    assert all(lines == sorted(lines) for lines in files)
    assert sorted(match_id for lines in files for match_id in dict(lines)) == [1, 2, 6]
    assert sum(map(len, files)) == 62
    positions = [
        position for lines in files for match_id, position in lines if match_id == 1
    ]
    assert positions == [0, *[seq for seq in range(1, 61) if seq % 4]]


def test_export_and_index_partition_counts_scale_with_archive_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("triptych.operators.timeline.EVENTS_PER_PART", 20)
    events = with_sequence_numbers(
        event(match_id, 1, 7, 8) for match_id in range(200) for _ in range(2)
    )
    archive_path = write_tables(
        tmp_path, match_events=events, match_records=[record(1)]
    )
    index_df = exports.export_timeline(spark, archive_path, f"{tmp_path}/out")
    assert (
        len(read_part_files(tmp_path / "out")) == index_df.rdd.getNumPartitions() == 20
    )
    assert_matches_sql(index_df, matches_sql.MATCH_TIMELINE_EXPORT, archive_path)


def test_index_reflects_missing_and_out_of_order_lines(spark, tmp_path):
    events = [event(1, seq, 7, 8) | {"seq": seq} for seq in (1, 2, 3)]
    archive_path = write_tables(
        tmp_path, match_events=events, match_records=[record(1)]
    )
    timeline = build_match_timeline(*load_archive(spark, archive_path))
    header, first, _, third = (row.line_text for row in timeline.lines().collect())
    # Simulate a corrupted export by dropping one event and swapping the other two.
    corrupted_df = read_lines(
        spark, write_text(tmp_path / "damaged.txt", [header, third, first])
    )
    expected = [
        (1, 0, "match", None, None, None),
        (1, 1, "event", 1, 8, 3),
        (1, 2, "event", 2, 8, 1),
    ]
    assert_rows_equal(timeline.index(corrupted_df), expected)


def test_archive_round_trips_through_export_and_ingest(spark, tmp_path, odd_data):
    exports.export_timeline(spark, odd_data, f"{tmp_path}/feed")
    ingest_feed(spark, f"{tmp_path}/feed", f"{tmp_path}/tables").awaitTermination()
    tables = SeasonTables(spark, f"{tmp_path}/tables")
    assert_matches_sql(
        counters.sum_counters(tables.read("counters")),
        matches_sql.PLAYER_MATCH_COUNTERS,
        odd_data,
    )
    assert_matches_sql(
        tables.current_minutes().drop("seq"), matches_sql.MINUTES_PLAYED, odd_data
    )
    played_matches_sql = (
        "SELECT match_id FROM match_records INTERSECT SELECT match_id FROM match_events"
    )
    assert_matches_sql(
        tables.read("match_profiles").select("match_id"), played_matches_sql, odd_data
    )


def test_compressed_export_matches_uncompressed_and_can_be_ingested(
    spark, tmp_path, odd_data
):
    exports.export_timeline(spark, odd_data, f"{tmp_path}/plain")
    index_df = exports.export_timeline(
        spark, odd_data, f"{tmp_path}/feed", compress=True
    )
    texts = [
        gzip.decompress(part.read_bytes()).decode()
        for part in sorted((tmp_path / "feed").glob("part-*"))
    ]
    assert [text.split("\n")[:-1] for text in texts] == read_part_files(
        tmp_path / "plain"
    )
    assert_matches_sql(index_df, matches_sql.MATCH_TIMELINE_EXPORT, odd_data)
    ingest_feed(
        spark, f"{tmp_path}/feed", f"{tmp_path}/tables", tables=["counters"]
    ).awaitTermination()
    totals_df = counters.sum_counters(
        SeasonTables(spark, f"{tmp_path}/tables").read("counters")
    )
    assert_matches_sql(totals_df, matches_sql.PLAYER_MATCH_COUNTERS, odd_data)
