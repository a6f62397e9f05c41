"""Tests that streaming results match batch results regardless of micro-batch boundaries or mid-batch failures."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from tests import odd_tables
from tests.building import (
    create_df,
    record,
    make_record_line,
    side,
    write_parquet,
    write_text,
    read_output_json,
)
from tests.comparing import assert_matches_sql, assert_predictions, assert_rows_equal
from tests.failing import stop_before_writing
from triptych.jobs.season import RECORD_TABLES
from triptych.jobs.season_store import SeasonStore
from triptych.jobs.season_tables import SeasonTables
from triptych.operators.counters import sum_counters
from triptych.operators.feed import parse_records
from triptych.plans import archive, feed_sql, matches_sql, requests_sql, sketches_sql
from triptych.sources.storage import CHECKPOINT_SETTING
from triptych.sources.streams import stream_lines, stream_socket
from triptych.sources.tables import load, get_table_path
from triptych.streaming.activity import feed_activity, follow_feed_activity
from triptych.streaming.answers import (
    follow_lookups,
    follow_predictions,
    read_streamed_answers,
)
from triptych.streaming.ingest import ingest_connection, ingest_feed
from triptych.streaming.match_board import follow_match_board, match_board
from triptych.streaming.runner import extract_counters_and_records
from triptych.streaming.season import follow_feed
from triptych.streaming.sketches import follow_sketches, open_recognition_counts_table

_TOTALS_COLUMNS = [
    "player_id",
    "matches",
    "fouls",
    "own_goals",
    "pass_accuracy",
    "shot_effectiveness",
]
_LATEST_MINUTES_SQL = feed_sql.with_feed_source(matches_sql.MINUTES_PLAYED)


def _write_out_of_order_files(data_dir: Path, table: str) -> str:
    """Split an edge-case table into three files, with modification times ordered middle, last, first."""
    rows = odd_tables.TABLES[table]
    path = get_table_path(str(data_dir), table)
    chunk_size = len(rows) // 3
    for mtime, chunk in enumerate(
        [rows[chunk_size : 2 * chunk_size], rows[2 * chunk_size :], rows[:chunk_size]],
        start=1,
    ):
        os.utime(write_parquet(f"{path}/{mtime}.parquet", chunk, table), (mtime, mtime))
    return path


def _run_with_restart(
    start_query: Callable[[], StreamingQuery], failing_output: str
) -> None:
    with stop_before_writing(failing_output):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def feed_path(spark, tmp_path) -> str:
    return _write_out_of_order_files(tmp_path, "feed_lines")


@pytest.fixture
def root(tmp_path) -> str:
    return f"{tmp_path}/out"


def test_ingest_appends_to_each_table_exactly_once(spark, odd_data, feed_path, root):
    _run_with_restart(
        lambda: ingest_feed(spark, feed_path, root, files_per_batch=1),
        "player_goals/batch=1",
    )
    tables = SeasonTables(spark, root)
    records_df = parse_records(load(spark, odd_data, "feed_lines"))
    assert tables.next_batch() == 3
    assert_matches_sql(
        sum_counters(tables.read("counters")), feed_sql.FEED_INGEST, odd_data
    )
    for name, operator in RECORD_TABLES.items():
        assert_rows_equal(tables.read(name), operator(records_df))


def test_readers_see_previous_minutes_while_correction_is_partially_written(
    spark, tmp_path, root
):
    def ingest_substitution(minute: int) -> None:
        write_text(
            tmp_path / "feed" / str(minute),
            [make_record_line(record(1, side(7, changes=[(2, 1, minute)])))],
        )
        ingest_feed(spark, f"{tmp_path}/feed", root).awaitTermination()

    ingest_substitution(60)
    with stop_before_writing("minutes/batch=1"):
        ingest_substitution(70)
    assert_rows_equal(
        SeasonTables(spark, root).current_minutes().select("player_id", "minutes"),
        [(1, 60), (2, 30)],
    )


def test_text_records_are_ordered_by_file_arrival_then_line(
    spark, odd_data, tmp_path, root
):
    lines = odd_tables.FEED_LINES
    for mtime, (name, chunk) in enumerate(
        {"c": lines[:1], "b": lines[1:5] + lines[:1], "a": lines[5:]}.items(), 1
    ):
        os.utime(write_text(tmp_path / "feed" / name, chunk), (mtime, mtime))
        if name != "b":
            ingest_feed(spark, f"{tmp_path}/feed", root).awaitTermination()
    assert_matches_sql(
        SeasonTables(spark, root).current_minutes().drop("seq"),
        _LATEST_MINUTES_SQL,
        odd_data,
    )


def test_late_arriving_file_with_old_mtime_is_ingested(spark, odd_data, tmp_path, root):
    for mtime, chunk in {
        10**9: odd_tables.FEED_LINES[:50],
        1: odd_tables.FEED_LINES[50:],
    }.items():
        os.utime(write_text(tmp_path / "feed" / str(mtime), chunk), (mtime, mtime))
        ingest_feed(
            spark, f"{tmp_path}/feed", root, tables=["counters"]
        ).awaitTermination()
    assert_matches_sql(
        sum_counters(SeasonTables(spark, root).read("counters")),
        feed_sql.FEED_INGEST,
        odd_data,
    )


def test_new_connection_appends_to_existing_output(spark, odd_data, tmp_path, root):
    # Simulate the socket with text file streams to avoid opening a port.
    for name, lines in {
        "first": odd_tables.FEED_LINES[:80],
        "second": odd_tables.FEED_LINES[80:],
    }.items():
        write_text(tmp_path / name / "lines", lines)
        query = ingest_connection(
            stream_lines(spark, f"{tmp_path}/{name}", "feed_lines"),
            root,
            every_seconds=0.1,
        )
        query.processAllAvailable()
        query.stop()
    tables = SeasonTables(spark, root)
    assert_matches_sql(
        sum_counters(tables.read("counters")), feed_sql.FEED_INGEST, odd_data
    )
    assert_matches_sql(
        tables.current_minutes().drop("seq"), _LATEST_MINUTES_SQL, odd_data
    )
    with pytest.raises(ValueError, match="already fed by ingest_socket"):
        ingest_feed(spark, f"{tmp_path}/first", root)


def test_socket_records_are_ordered_by_batch_then_line(spark):
    unstarted_stream_df = stream_socket(spark, "feed.invalid", 1)
    lines = [(0, make_record_line(record(match_id))) for match_id in (3, 1, 2)]
    batch_df = create_df(
        spark, lines, unstarted_stream_df.schema.toDDL().replace(" NOT NULL", "")
    ).coalesce(1)
    records = [
        row
        for batch_id in (0, 1)
        for row in extract_counters_and_records(batch_df, batch_id)[1].collect()
    ]
    assert [row.match_id for row in sorted(records, key=lambda row: row.seq)] == [
        3,
        1,
        2,
        3,
        1,
        2,
    ]


def test_late_data_updates_player_totals_and_minutes(spark, odd_data, feed_path, root):
    scratch_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    scratch_before = set(scratch_dir.iterdir())
    _run_with_restart(
        lambda: follow_feed(spark, feed_path, root, files_per_batch=1),
        "player_totals/changes/2",
    )
    store = SeasonStore(spark, root)
    assert_matches_sql(store.minutes(), feed_sql.STREAM_LATEST_MINUTES, odd_data)
    assert_matches_sql(
        store.read("player_totals").select(*_TOTALS_COLUMNS, "rating"),
        feed_sql.STREAM_PLAYER_RATINGS,
        odd_data,
    )
    assert set(scratch_dir.iterdir()) == scratch_before


def test_match_board_joins_records_and_events_in_any_arrival_order(
    spark, odd_data, feed_path, root
):
    teams_path = get_table_path(odd_data, "teams")
    _run_with_restart(
        lambda: follow_match_board(
            spark, feed_path, teams_path, root, files_per_batch=1
        ),
        "board/changes/1",
    )
    assert_matches_sql(
        match_board(spark, root).read(), feed_sql.STREAM_MATCH_BOARD, odd_data
    )


def test_feed_activity_counts_each_match_once_per_hour_across_batches(
    spark, odd_data, feed_path, root
):
    _run_with_restart(
        lambda: follow_feed_activity(spark, feed_path, root, files_per_batch=1),
        "feed_activity/changes/1",
    )
    assert_matches_sql(
        feed_activity(spark, root).read(), feed_sql.STREAM_FEED_ACTIVITY, odd_data
    )
    with pytest.raises(ValueError, match="arrival times"):
        follow_feed_activity(spark, "plain-text-folder", root)


def test_recognition_counts_recover_state_after_restart(
    spark, odd_data, tmp_path, root
):
    sketch_path = _write_out_of_order_files(tmp_path, "sketch_lines")
    _run_with_restart(
        lambda: follow_sketches(spark, sketch_path, root, files_per_batch=1),
        "changes/1",
    )
    assert_matches_sql(
        open_recognition_counts_table(spark, root).read(),
        sketches_sql.STREAM_RECOGNITION_COUNTS,
        odd_data,
    )


def test_lookups_are_answered_exactly_once(spark, odd_data, tmp_path, root):
    request_path = _write_out_of_order_files(tmp_path, "request_files")
    tables = archive.run_ingest(spark, odd_data)
    options = {
        f"{name}_path": get_table_path(odd_data, name) for name in ("players", "teams")
    } | {"files_per_batch": 1}
    _run_with_restart(
        lambda: follow_lookups(spark, request_path, tables.root, root, **options),
        "batch-1",
    )

    answers_df = read_streamed_answers(spark, root)
    columns = [
        "request_id",
        "route",
        "status",
        "player_id",
        "fouls",
        "pass_accuracy",
        "match_id",
        "winner",
    ]
    assert_matches_sql(
        answers_df.select(columns), requests_sql.STREAM_LOOKUP_REQUESTS, odd_data
    )
    responded_ids = [
        line["request_id"]
        for response_dir in Path(root).glob("batch-*/responses")
        for line in read_output_json(response_dir)
    ]
    assert_rows_equal(
        answers_df.filter("status = 'ok'").select("request_id"), zip(responded_ids)
    )


def test_predictions_use_feed_state_as_of_request_arrival(
    spark, odd_data, tmp_path, root
):
    lines = odd_tables.TABLES["feed_lines"]
    requests = odd_tables.TABLES["request_files"]
    feed_path = f"{tmp_path}/feed.parquet"
    request_path = f"{tmp_path}/requests.parquet"
    input_batches = [
        (lines[:120], requests[:1]),
        (lines[120:], requests[1:3]),
        ([], requests[3:]),
    ]
    for index, (new_lines, new_requests) in enumerate(input_batches):
        write_parquet(f"{feed_path}/{index}.parquet", new_lines, "feed_lines")
        write_parquet(f"{request_path}/{index}.parquet", new_requests, "request_files")
        follow_predictions(
            spark, feed_path, request_path, get_table_path(odd_data, "players"), root
        ).awaitTermination()

    answers_df = read_streamed_answers(spark, root)
    predictions_v1_df, predictions_v2_df = (
        SeasonTables(spark, f"{root}/models/{version}").read("predictions")
        for version in (1, 2)
    )
    assert_predictions(answers_df.filter("model_version = 1"), predictions_v1_df, [1])
    assert_predictions(
        answers_df.filter("model_version = 2"), predictions_v2_df, range(2, 10)
    )
    assert_matches_sql(
        predictions_v2_df.selectExpr(*_TOTALS_COLUMNS, "own_rating AS rating"),
        feed_sql.STREAM_PLAYER_RATINGS,
        odd_data,
    )
    assert (
        answers_df.filter("request_id <= 2").select("strength1").distinct().count() == 2
    )


def test_pending_requests_see_full_feed_backlog_regardless_of_batch_size(
    spark, odd_data, feed_path, tmp_path
):
    input_paths = (
        feed_path,
        _write_out_of_order_files(tmp_path, "request_files"),
        get_table_path(odd_data, "players"),
    )
    small_batch_root = f"{tmp_path}/small"
    large_batch_root = f"{tmp_path}/large"
    _run_with_restart(
        lambda: follow_predictions(
            spark, *input_paths, small_batch_root, files_per_batch=1
        ),
        "pair_chemistry/changes/1",
    )
    follow_predictions(
        spark, *input_paths, large_batch_root, files_per_batch=1000
    ).awaitTermination()
    assert_rows_equal(
        read_streamed_answers(spark, small_batch_root),
        read_streamed_answers(spark, large_batch_root),
    )


def test_micro_batch_is_scanned_once(spark, tmp_path, root):
    write_text(tmp_path / "feed" / "lines", odd_tables.FEED_LINES)
    query = ingest_feed(spark, f"{tmp_path}/feed", root)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        odd_tables.FEED_LINES
    )
