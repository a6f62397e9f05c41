"""Tests for ingest table compaction and CSV storage."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests import odd_tables
from tests.building import (
    event,
    event_line,
    with_arrival_times,
    record,
    make_record_line,
    side,
    write_parquet,
    write_tables,
    write_text,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.failing import stop_before_writing
from triptych.jobs import season
from triptych.jobs.compaction import compact_ingest, describe_ingest
from triptych.jobs.season_tables import SeasonTables
from triptych.operators.feed import parse_records
from triptych.plans import feed, feed_sql, players_sql
from triptych.sources import storage
from triptych.sources.tables import load
from triptych.streaming.ingest import ingest_feed

_LINES = odd_tables.TABLES["feed_lines"]
_FEED_METRICS_SQL = feed_sql.with_feed_source(players_sql.PLAYER_METRICS_JOB)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes the given lines, if any, to a new feed file and then runs the ingest."""

    def run_ingest(lines=(), **options) -> None:
        if lines:
            write_parquet(
                tmp_path / "feed.parquet" / f"{lines[0][0]}.parquet",
                lines,
                "feed_lines",
            )
        ingest_feed(
            spark, f"{tmp_path}/feed.parquet", f"{tmp_path}/out", **options
        ).awaitTermination()

    return run_ingest


def _count_batch_dirs(tables: SeasonTables) -> list[int]:
    return [
        len(list(Path(tables.path(name)).glob("[!.]*")))
        for name in season.INGEST_TABLES
    ]


@pytest.mark.parametrize("csv", [False, True])
def test_interrupted_compactions_and_batches_do_not_lose_or_duplicate_rows(
    spark, odd_data, tmp_path, deliver, csv
):
    tables = SeasonTables(spark, f"{tmp_path}/out", csv_ingest=csv)
    deliver(_LINES[0::3], csv=csv)
    with stop_before_writing("match_profiles/batch=1"):
        deliver(_LINES[1::3], csv=csv)
    with stop_before_writing("minutes/compacted=1_1"):
        compact_ingest(spark, tables.root, csv=csv)
    deliver(_LINES[2::3], csv=csv)
    assert compact_ingest(spark, tables.root, csv=csv) == []

    assert _count_batch_dirs(tables) == [1, 1, 1, 1] and tables.next_batch() == 3
    assert len(list(Path(tables.path("counters")).glob("*/part-*"))) == 1
    assert_matches_sql(tables.read("counters"), feed_sql.FEED_INGEST, odd_data)
    latest_records_sql = f"SELECT match_id, seq AS source_seq, 1::BIGINT AS profile_rows FROM ({feed_sql.LATEST_FEED_RECORDS})"
    ingested_records_df = (
        describe_ingest(tables)
        .select("match_id", "source_seq", "profile_rows")
        .dropna()
    )
    assert_matches_sql(ingested_records_df, latest_records_sql, odd_data)
    season.compute_metrics(spark, tables.root, tables.root, csv_input=csv)
    assert_matches_sql(season.describe_metrics(tables), _FEED_METRICS_SQL, odd_data)


def test_compaction_supersedes_but_does_not_delete_batches_from_earlier_run(
    spark, odd_data, tmp_path, deliver, monkeypatch
):
    tables = SeasonTables(spark, f"{tmp_path}/out")
    substitution_record = record(1, side(7, changes=[(2, 1, 60)]))
    foul_line = event_line(event(1, 1, 7, 2))
    first, second, third, fourth = with_arrival_times(
        [
            make_record_line(substitution_record),
            foul_line,
            make_record_line(record(1)),
            foul_line,
        ]
    )
    deliver([first, second])
    monkeypatch.setattr(storage, "_replaceable", set())
    deliver([third, fourth])

    remaining_paths = compact_ingest(spark, tables.root)
    assert sorted(remaining_paths) == sorted(
        f"{tables.path(name)}/batch=0" for name in season.INGEST_TABLES
    )
    assert _count_batch_dirs(tables) == [2, 2, 2, 2]
    assert_rows_equal(
        describe_ingest(tables).select(
            "source_seq", "counter_rows", "fouls", "minute_rows"
        ),
        [(3, 1, 2, 0)],
    )
    with pytest.raises(ValueError, match="before .* is compacted"):
        season.ingest_archive(spark, odd_data, tables.root)


def test_csv_tables_match_parquet_rows_and_have_header_per_file(
    spark, odd_data, tmp_path, deliver
):
    tables = SeasonTables(spark, f"{tmp_path}/out", csv_ingest=True)
    deliver(_LINES, csv=True)
    for name, operator in season.RECORD_TABLES.items():
        assert_rows_equal(
            tables.read(name),
            operator(parse_records(load(spark, odd_data, "feed_lines"))),
        )
    assert all(
        "match_id," in part.read_text().split("\n")[0]
        for part in Path(tables.root).glob("*/batch=*/part-*")
    )
    with pytest.raises(ValueError, match="already fed by"):
        deliver()


def test_venues_round_trip_through_csv_tables(spark, tmp_path):
    venues = [None, "", " padded ", 'a "b", c', "two\nlines\r\nor\rthree", "Größe 🙂\\"]
    lines = [
        make_record_line(record(match_id, venue=venue))
        for match_id, venue in enumerate(venues)
    ]
    lines += [event_line(event(match_id, 1, 7, 2)) for match_id in range(len(venues))]
    metrics_df = feed.feed_csv_to_metrics(
        spark, write_tables(tmp_path, feed_lines=with_arrival_times(lines))
    )
    assert_rows_equal(metrics_df.select("match_id", "venue"), enumerate(venues))


def test_scores_supplier_csv_files_with_fourteen_counters(spark, tmp_path):
    header = (
        "matchId,playerId,team,t_and_goal,t_an_nogoal,total_shots,accurate_normal_pass,normal_pass,key_pass,fouls,"
        "own_goal,duels_won,neutral_duels,total_duels,effective_free_kicks,penalties_scored,total_free_kicks"
    )
    counter_line = "1,5,7,1,0,1,1,2,0,1,0,1,0,2,1,0,2"
    write_text(
        tmp_path / "counters" / "a.csv",
        [header, counter_line, counter_line.replace(",5,", ",,")],
    )
    write_text(
        tmp_path / "counters" / "b.csv",
        [header, counter_line, counter_line.replace(",5,", ",6,")],
    )
    minutes_path = write_text(
        tmp_path / "minutes.csv", ["Time,matchId,playerId,team", "45,1,5,7", "45,1,5,7"]
    )
    season.score_csv_files(
        spark, f"{tmp_path}/counters", minutes_path, f"{tmp_path}/out"
    )
    metrics_df = season.describe_metrics(
        SeasonTables(spark, f"{tmp_path}/out", csv=True)
    )
    expected = [(5, 45, 0.25, 0.15, 0.325, 1), (6, 90, 0.525, 0.475, 0.4875, 1)]
    assert_rows_equal(
        metrics_df.select(
            "player_id", "minutes", "contribution", "performance", "rating", "pairs"
        ),
        expected,
    )
