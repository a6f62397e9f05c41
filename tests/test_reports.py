"""Tests for reports against hand-computed results, including ties and boundary cases. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from tests.building import (
    event,
    event_line,
    create_df,
    with_sequence_numbers,
    member,
    with_line_numbers,
    player,
    make_prediction_request,
    record,
    make_record_line,
    side,
    write_tables,
    write_text,
)
from tests.comparing import assert_rows_equal
from triptych.jobs.exports import publish_directory
from triptych.jobs.sketches import type_stats
from triptych.operators import (
    age_model,
    chemistry,
    feed,
    formation,
    lookups,
    predictions,
    reports,
)
from triptych.operators.requests import route_requests
from triptych.plans import matches

_TEAMS = [(1, "North, United"), (2, "South")]


def test_best_lineups_fill_required_roles_first_and_select_only_one_goalkeeper(spark):
    roles = [
        "GK",
        "GK",
        "DF",
        "DF",
        "DF",
        "DF",
        "MD",
        "MD",
        "MD",
        "FW",
        "FW",
        "FW",
        "FW",
        "md",
    ]
    scores = [0.9, 0.9, 0.1, 0.1, 0.1, 0.1, 0.2, 0.3, 0.2, 0.8, 0.7, 0.6, 0.1, 1.0]
    players = [
        player(start_id + n, None, role)
        for start_id in (1, 101)
        for n, role in enumerate(roles)
    ]
    form_rows = [(1 + n, 1, score, 0.5) for n, score in enumerate(scores)] + [
        (101 + n, 2, 0.5, 0.5) for n in range(11)
    ]
    schema = "player_id bigint, team_id bigint, rating double, chemistry double"
    lineups_df = formation.select_best_lineups(
        create_df(spark, form_rows, schema), create_df(spark, players, "players")
    )
    expected = dict.fromkeys([1, 3, 4, 5, 7, 8, 10], True) | dict.fromkeys(
        [6, 9, 11, 12], False
    )
    assert_rows_equal(
        lineups_df,
        [
            (1, n, roles[n - 1], scores[n - 1] / 2, required)
            for n, required in expected.items()
        ],
    )


def test_best_partners_require_three_matches_as_teammates_and_rank_by_rounded_coefficient(
    spark,
):
    coefs_by_partner = {
        2: [0.6, 0.6, 0.6],
        3: [0.6, 0.6, 0.60001],
        4: [0.7] * 4,
        5: [0.5] * 3,
        6: [0.9] * 2,
    }
    rows = [
        (1, partner_id, True, coef)
        for partner_id, coefs in coefs_by_partner.items()
        for coef in coefs
    ] + [(1, 6, False, 0.9)]
    ranked_df = chemistry.rank_best_partners(
        create_df(
            spark,
            rows,
            "player1 bigint, player2 bigint, same_team boolean, coef double",
        )
    )
    player1_partners = [(1, 1, 4, 4, 0.7), (1, 2, 2, 3, 0.6), (1, 3, 3, 3, 0.6)]
    assert_rows_equal(
        ranked_df,
        [
            *player1_partners,
            (2, 1, 1, 3, 0.6),
            (3, 1, 1, 3, 0.6),
            (4, 1, 1, 4, 0.7),
            (5, 1, 1, 3, 0.5),
        ],
    )


def test_top_players_require_five_matches_and_case_sensitive_role(spark):
    rating_rows = [
        (1, 4, 0.9),
        (2, 5, 0.5),
        (3, 9, 0.5),
        (4, 5, 0.6),
        (5, 5, 0.9),
        (6, 5, 0.1),
        (7, 5, 0.9),
    ]
    players = [
        player(n, None, role)
        for n, role in enumerate(["MD", "MD", "MD", "MD", "md", "GK"], start=1)
    ]
    ratings_df = create_df(
        spark, rating_rows, "player_id bigint, matches bigint, rating double"
    )
    top_df = reports.rank_players_by_role(
        ratings_df, create_df(spark, players, "players"), places=2
    )
    assert_rows_equal(
        top_df,
        [
            ("MD", 1, 4, None, 5, 0.6),
            ("MD", 2, 2, None, 5, 0.5),
            ("GK", 1, 6, None, 5, 0.1),
        ],
    )


def test_match_with_null_winner_counts_only_as_played(spark):
    records = [
        record(n, side(1), side(2), winner=winner)
        for n, winner in enumerate([1, 0, None, 9])
    ]
    records.append(record(5, side(3), side(3), side(None), winner=3))
    rating_rows = [
        (7, 1, 0.25),
        (7, 1, 0.5),
        (8, 1, 0.75),
        (0, 1, 1.0),
        (0, 2, 1.0),
        (7, 4, 1.0),
    ]
    ratings_df = create_df(
        spark, rating_rows, "player_id bigint, team_id bigint, rating double"
    )
    assert_rows_equal(
        reports.summarise_team_seasons(
            create_df(spark, records, "match_records"),
            ratings_df,
            create_df(spark, _TEAMS, "teams"),
        ),
        [
            (1, "North, United", 4, 1, 1, 1, 2, 0.5),
            (2, "South", 4, 0, 1, 2, 0, None),
            (3, None, 1, 1, 0, 0, 0, None),
        ],
    )


def test_player_season_summary_sums_minutes_for_starters_and_substitutes(spark):
    records = [
        record(
            1,
            side(
                1,
                [member(1, goals="2", yellow_cards="30")],
                [2, member(3, goals="null")],
                [(2, 1, 60)],
            ),
        ),
        record(
            2,
            side(
                1,
                [member(1, goals="1", yellow_cards="null", red_cards="88"), 4],
                [5],
                [(5, 4, 93)],
            ),
        ),
    ]
    summary_df = reports.summarise_player_sheets(
        create_df(spark, records, "match_records")
    )
    rows_with_minutes = [
        (1, 2, 2, 150, 3, 1, 1, 1.8),
        (2, 1, 0, 30, 0, 0, 0, 0.0),
        (4, 1, 1, 93, 0, 0, 0, 0.0),
    ]
    assert_rows_equal(
        summary_df,
        [*rows_with_minutes, (3, 1, 0, 0, 0, 0, 0, None), (5, 1, 0, -3, 0, 0, 0, None)],
    )


@pytest.fixture
def disputed_archive(spark, tmp_path) -> str:
    match_record = record(
        1,
        side(1, [member(1, goals="1"), member(2, goals="2"), member(3, goals="null")]),
    )
    events = [
        event(1, scorer, 1, code, 101)
        for scorer, code in [(1, 10), (3, 3), (3, 3), (4, 10), (0, 10)]
    ]
    events += [event(1, None, 1, 8), event(1, 1, None, 8), event(2, 1, 1, 10, 101)]
    return write_tables(
        tmp_path,
        match_records=[match_record, match_record, record(3)],
        match_events=with_sequence_numbers(events),
    )


def test_goal_reconciliation_reports_only_mismatches(spark, disputed_archive):
    listed_rows = [(1, 2, 1, 2, 0, True, False), (1, 3, 1, 0, 2, True, True)]
    unlisted_rows = [
        (match_id, player_id, 1, 0, 1, False, True)
        for match_id, player_id in [(1, 4), (1, 0), (2, 1)]
    ]
    assert_rows_equal(
        matches.goal_reconciliation(spark, disputed_archive),
        listed_rows + unlisted_rows,
    )


def test_coverage_counts_unattributed_events_and_unlisted_players(
    spark, disputed_archive
):
    expected = [(1, True, 7, 3, 3, 1), (2, False, 1, 0, 1, 1), (3, True, 0, 0, 0, 0)]
    assert_rows_equal(matches.sheet_coverage(spark, disputed_archive), expected)


def test_label_lookup_splits_on_last_comma_and_matches_either_team_order(spark):
    labels = ["South - North, United, 0 - 9", "North, United - South,"]
    labels += ["North, United - South", "south - North, United,"]
    bodies = [json.dumps({"date": "2021-08-07", "label": label}) for label in labels]
    records = [record(n, side(1), side(2), winner=n) for n in (5, 4)]
    records += [
        record(2, side(1), side(2), side(3)),
        record(1, side(1), side(2), date_utc="2021-08-08 14:00:00"),
    ]
    routed_df = route_requests(
        create_df(spark, with_line_numbers(bodies), "request_files")
    )
    result = lookups.find_matches_by_label(
        routed_df,
        create_df(spark, records, "match_records"),
        create_df(spark, _TEAMS, "teams"),
    )
    unmatched_rows = [
        (request_id, "invalid_match", 0, None, None, None) for request_id in (3, 4)
    ]
    assert_rows_equal(
        result,
        [(1, "ok", 2, 4, 4, "Ground"), (2, "ok", 2, 4, 4, "Ground"), *unmatched_rows],
    )


def test_backtest_deduplicates_starters_and_predicts_draw_for_equal_strengths(spark):
    records = [
        record(1, side(9, [2]), side(4, [1, 1, 77], bench=[2]), winner=4),
        record(2, side(4, [3]), side(9), winner=0),
        record(3, side(4), side(9, [2]), winner=None),
        record(4, side(4, [1])),
    ]
    players = create_df(
        spark, [player(1, None), player(2, None), player(3, None, born=None)], "players"
    )
    form_df = create_df(
        spark, [(1, 0.66), (2, 0.22), (3, 0.9)], "player_id bigint, chemistry double"
    )
    constant_model = age_model.AgeModel(date(2022, 6, 1), slope=0.0, intercept=0.5)
    assert_rows_equal(
        predictions.backtest(
            create_df(spark, records, "match_records"), players, form_df, constant_model
        ),
        [
            (1, 4, 9, 51.0, 4, 4, True),
            (2, 4, 9, 50.0, 0, 0, True),
            (3, 4, 9, 49.5, 9, None, None),
        ],
    )


def test_cross_validation_selects_largest_penalty_on_ties_and_zero_for_perfect_fit(
    spark,
):
    schema = "player_id bigint, x double, y double"
    # IDs -1 and 4 share a fold. Each fold's prediction is the mean of the other fold, so every error is 0.25.
    tied_df = age_model.cross_validate(
        create_df(spark, [(-1, 1.0, 0.5), (4, 1.0, 0.5), (5, 2.0, 0.75)], schema)
    )
    assert_rows_equal(
        tied_df,
        [
            (name, 3, 0.25, 0.25, name == "0.3")
            for name in ("0", "0.003", "0.01", "0.03", "0.3")
        ],
    )
    perfect_fit_df = age_model.cross_validate(
        create_df(spark, [(n, float(n), n / 10) for n in range(10)], schema)
    )
    assert_rows_equal(perfect_fit_df.filter("chosen"), [("0", 10, 0.0, 0.0, True)])


def test_event_is_late_only_when_delay_exceeds_three_hours(spark):
    start = datetime(2022, 3, 13)
    max_delay = timedelta(hours=3)
    foul_line = event_line(event(1, 1, 7, 2))
    record_line = make_record_line(record(1))
    lines = [
        (1, start + max_delay, foul_line),
        (2, start, record_line),
        (3, start + max_delay + timedelta(microseconds=1), foul_line),
    ]
    lines += [
        (4, start + 2 * max_delay, record_line),
        (5, start, event_line(event(2, 1, 7, 2))),
        (6, start - max_delay, "{"),
    ]
    audit_df = feed.audit_order(create_df(spark, lines, "feed_lines"))
    assert_rows_equal(
        audit_df, [(1, 2, 2, 2, 1, start, 1), (2, 0, 1, None, 1, start, 0)]
    )


def test_name_audit_reports_unknown_and_ambiguous_names(spark):
    bodies = [
        make_prediction_request(["Twin", "Twin", "Only", None], ["Twin", "only"]),
        make_prediction_request(["Twin"], []),
    ]
    players = create_df(
        spark, [player(1, "Twin"), player(2, "Twin"), player(3, "Only")], "players"
    )
    audit_df = predictions.audit_names(
        route_requests(create_df(spark, with_line_numbers(bodies), "request_files")),
        players,
    )
    assert_rows_equal(audit_df, [("Twin", 4, 2, 2), ("only", 1, 1, 0)])


def test_player_directory_includes_only_known_players_with_appearances(spark, tmp_path):
    events = [event(1, 1, 2, 2), event(2, 1, 1, 8, 1801), event(2, 9, 1, 8, 1802)]
    archive_dir = write_tables(
        tmp_path, match_events=with_sequence_numbers(events), match_records=[]
    )
    header = "Id,name,role,birthDate,birthArea,passportArea,foot,height,weight"
    players_path = write_text(
        tmp_path / "players.csv",
        [header, "1,Played,GK,2020-06-01,,,,,", "2,Idle,GK,,,,,,"],
    )
    teams_path = write_text(
        tmp_path / "teams.csv", ["name,Id", '"North, United",1', "South,2"]
    )
    publish_directory(spark, archive_dir, players_path, teams_path, f"{tmp_path}/out")
    expected = (
        1,
        "Played",
        "GK",
        date(2020, 6, 1),
        2.0,
        1,
        "North, United",
        2,
        1,
        0,
        0.5,
        0.0,
        0.25,
        0.75,
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [expected])


def test_type_stats_casts_columns_and_keeps_duplicate_and_malformed_rows(
    spark, tmp_path
):
    valid_line = "kite,2021-1-9 10:00:00.5 UTC,False,01, +3 "
    malformed_line = "kite,2021-02-30 10:00:00.5 UTC,true,,3.0"
    path = write_text(
        tmp_path / "stats.csv",
        [
            "word,timestamp,recognized,key_id,Total_Strokes",
            valid_line,
            valid_line,
            malformed_line,
        ],
    )
    typed_row = (
        "kite",
        "01",
        False,
        3,
        datetime(2021, 1, 9, 10, 0, 0, 500_000),
        5,
        True,
    )
    assert_rows_equal(
        type_stats(spark, path, f"{tmp_path}/out"),
        [typed_row, typed_row, ("kite", *[None] * 5, False)],
    )
