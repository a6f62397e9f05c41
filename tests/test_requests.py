"""Tests for request routing and responses. All requests and players are synthetic."""

from __future__ import annotations

import json
from datetime import date

from tests.building import (
    create_df,
    member,
    with_line_numbers,
    player,
    make_prediction_request,
    record,
    side,
    write_tables,
)
from tests.comparing import assert_rows_equal, get_executed_plan
from triptych.operators import lookups, predictions, sheets
from triptych.operators.age_model import SEASON_END, AgeModel
from triptych.operators.requests import route_requests
from triptych.plans.requests import lineup_resolution

_MINIMAL_LINEUP = ["GK", "DF", "DF", "DF", "MD", "MD", "FW"]


def _route_bodies(spark, bodies):
    return route_requests(create_df(spark, with_line_numbers(bodies), "request_files"))


def _collect_responses(responses_df) -> list:
    """Return each request's parsed JSON response, or its status if it has no response."""
    return [
        json.loads(row.response) if row.response else row.status
        for row in sorted(responses_df.collect())
    ]


def test_routes_by_request_type_and_defaults_to_match_only_when_type_is_absent(spark):
    routes = {
        '{"req_type": 1}': "predict",
        '{\r\n\t"req_type": 2,\r\n}': "player",
        '{"req_type": 3, "notes": [1,]}': "match",
        "{}": "match",
        **dict.fromkeys(
            ['{"req_type": null}', '{"req_type": "2"}', '{"req_type": true}'],
            "invalid_input",
        ),
        **dict.fromkeys(
            ['{"req_type": 4}', '{"req_type": 2, }', "[]", ""], "invalid_input"
        ),
    }
    assert_rows_equal(
        _route_bodies(spark, routes).select("request_id", "route"),
        with_line_numbers(routes.values()),
    )


def test_json_repair_also_modifies_string_values(spark):
    routed_df = _route_bodies(
        spark,
        [
            '{"req_type": 2, "name": " A,}\tB\\t", "date": 5}',
            '{"req_type": 9, "name": "A"}',
        ],
    )
    assert_rows_equal(
        routed_df.select("request_id", "player_name", "request_date"),
        [(1, " A}B\t", None), (2, None, None)],
    )


def test_formation_validation_ignores_team_size(spark):
    players = create_df(
        spark,
        [
            player(n, role, role)
            for n, role in enumerate(["GK", "DF", "MD", "FW", "md"])
        ],
        "players",
    )
    cases = [
        (_MINIMAL_LINEUP, True),
        (_MINIMAL_LINEUP + ["FW"] * 5, True),
        ([*_MINIMAL_LINEUP, "GK"], False),
        (_MINIMAL_LINEUP[1:], False),
        (["GK", "DF", "DF", "DF", "MD", "md", "FW"], False),
    ]
    routed_df = _route_bodies(
        spark, [make_prediction_request(_MINIMAL_LINEUP, names) for names, _ in cases]
    )
    results = sorted(
        predictions.validate_lineups(routed_df, players).filter("side = 2").collect()
    )
    assert [(row.resolved, row.request_valid) for row in results] == [
        (len(names), is_valid) for names, is_valid in cases
    ]


def test_prediction_truncates_win_percentages_and_rejects_retired_players(spark):
    home_names, away_names = (
        [f"{club} {slot}" for slot in range(7)] for club in ("Host", "Guest")
    )
    squad_players = [
        player(n, name, role)
        for n, (name, role) in enumerate(
            zip(home_names + away_names, _MINIMAL_LINEUP * 2)
        )
    ]
    veterans = [
        player(20, "Still Playing", born=date(1900, 1, 1)),
        player(21, "Never Played", born=date(1900, 1, 1)),
    ]
    # Players born on the model's reference date are rated 0.5, giving team strengths of 0.375 and 0.25.
    players = create_df(
        spark,
        [*[fields | {"birth_date": SEASON_END} for fields in squad_players], *veterans],
        "players",
    )
    form_df = create_df(
        spark, [(0, 8.25), (7, 5.5), (20, 0.0)], "player_id bigint, chemistry double"
    )
    bodies = [
        make_prediction_request(home_names, away_names),
        make_prediction_request(home_names, [*away_names, "Never Played"]),
        make_prediction_request(home_names, [*away_names, "Still Playing"]),
        make_prediction_request(home_names[1:], away_names),
    ]
    model = AgeModel(SEASON_END, players=3, slope=-1e-4, intercept=0.5)
    win_chances = {
        "team1": {"name": "Hosts", "winning chance": 56},
        "team2": {"name": "Guests", "winning chance": 43},
    }
    responses_df = predictions.answer_prediction_requests(
        _route_bodies(spark, bodies), players, form_df, model
    )
    assert _collect_responses(responses_df) == [
        win_chances,
        win_chances,
        "retired_players",
        "invalid_team",
    ]


def test_profile_includes_season_stats_only_for_players_with_appearances(spark):
    players = create_df(
        spark,
        [player(2, "Twin", "GK"), player(1, "Twin"), player(3, "Reserve")],
        "players",
    )
    stats_schema = "player_id bigint, fouls bigint, own_goals bigint, pass_accuracy double, shot_effectiveness double"
    responses_by_name = lookups.build_responses_by_name(
        players,
        create_df(spark, [(1, 4, 0, 0.75, 0.5), (2, 9, 9, 0.0, 0.0)], stats_schema),
    )
    routed_df = _route_bodies(
        spark,
        [
            json.dumps({"req_type": 2, "name": name})
            for name in ("Twin", "Reserve", "twin")
        ],
    )
    null_fields = dict.fromkeys(["birthArea", "foot", "passportArea", "weight"])
    base_profile = {
        "birthDate": "1995-01-01",
        "role": "MD",
        "height": 180,
        **null_fields,
    }
    assert _collect_responses(
        lookups.answer_player_requests(routed_df, responses_by_name)
    ) == [
        {
            "name": "Twin",
            **base_profile,
            "fouls": 4,
            "own_goals": 0,
            "pass_accuracy": 0.75,
            "shots_on_target": 0.5,
        },
        {"name": "Reserve", **base_profile},
        "player_not_found",
    ]


def test_match_response_lists_goals_with_team_names_or_empty_list(spark):
    scoring_sides = [
        side(7, [member(1, goals="2", red_cards="80")]),
        side(8, [member(2, goals="1")]),
    ]
    records = [
        record(5, *scoring_sides, winner=7),
        record(6),
        record(7, date_utc="2021-08-08 12:00:00"),
    ]
    profiles = sheets.match_profiles(create_df(spark, records, "match_records"))
    responses_by_date = lookups.build_responses_by_date(
        profiles, create_df(spark, [(7, "North")], "teams")
    )
    routed_df = _route_bodies(
        spark, [json.dumps({"date": f"2021-08-{day:02d}"}) for day in (7, 8, 9)]
    )
    common_fields = {
        "duration": "Regular",
        "venue": "Ground",
        "gameweek": 1,
        "yellow_cards": "No players",
    }
    goals = [
        {"name": 1, "team": 7, "team_name": "North", "goals": "2"},
        {"name": 2, "team": 8, "team_name": None, "goals": "1"},
    ]
    assert _collect_responses(
        lookups.answer_match_requests(routed_df, responses_by_date)
    ) == [
        {
            "date": "2021-08-07",
            **common_fields,
            "winner": 7,
            "goals": goals,
            "red_cards": "1",
        },
        {
            "date": "2021-08-08",
            **common_fields,
            "winner": 0,
            "goals": [],
            "red_cards": "No players",
        },
        "invalid_match",
    ]


def test_lineup_resolution_avoids_broadcast_join_even_for_small_inputs(spark, tmp_path):
    body = json.dumps(
        {
            "req_type": 1,
            "team1": {"name": "Club", "player1": "Ada", "player2": "Nobody"},
        }
    )
    players = [player(1, "Ada", "GK"), player(2, "Ada", None), player(3, None)]
    resolved_df = lineup_resolution(
        spark, write_tables(tmp_path, request_files=[(7, body)], players=players)
    )
    assert "Broadcast" not in get_executed_plan(resolved_df)
    assert_rows_equal(
        resolved_df, [(7, 1, "player1", 1, "GK"), (7, 1, "player1", 2, None)]
    )
