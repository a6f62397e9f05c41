"""Small samples of every input table, covering the kinds of dirty data the jobs must handle.

All names, records and malformed lines are synthetic.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from itertools import permutations
from random import Random

from tests.building import (
    event,
    event_line,
    with_sequence_numbers,
    member,
    with_line_numbers,
    player,
    make_prediction_request,
    with_arrival_times,
    record,
    make_record_line,
    side,
    make_sketch_line,
)

SKETCH_LINES = [
    make_sketch_line(),
    make_sketch_line(),
    make_sketch_line(word="eel", recognized=True),
    make_sketch_line(
        key_id="0000000000000002", recognized=1, timestamp=None, drawing=[[[60], [80]]]
    ),
    make_sketch_line(
        key_id="0000000000000003",
        recognized=0,
        timestamp="2021-1-4 0:0:0.1 CET",
        countrycode="NA",
    ),
    make_sketch_line(
        key_id="0000000000000004",
        timestamp="2021-02-30 10:00:00.1 UTC",
        drawing=[[[-1e3], [0.5]]],
    ),
    make_sketch_line(
        key_id="0000000000000005", word="", timestamp="", drawing=[[[], []], [[1], [1]]]
    ),
    make_sketch_line(
        key_id="0000000000000006",
        word=" hot\nair é ",
        countrycode="Å1",
        timestamp='a,"b"\\',
    ),
    make_sketch_line(
        key_id="٠١٢٣٤٥٦٧٨٩½²0000", timestamp=7, drawing=[[["300"], [300]]]
    ),
    make_sketch_line(
        key_id="0000000000000007", drawing=[[[300, "x", None], [300, [1]]]]
    ),
    make_sketch_line(key_id="0000000000000008").replace("kite", "k\\u0069te"),
    make_sketch_line(word="t-shirt", countrycode="us"),
    make_sketch_line(
        word=None,
        countrycode=12,
        recognized="true",
        key_id=1234567890123456,
        drawing="none",
    ),
    make_sketch_line(drawing=[]),
    make_sketch_line(drawing=[[[1], [2], [3]]]),
    make_sketch_line(drawing=[[1, 2]], recognized=2),
    make_sketch_line()[:-1],
    make_sketch_line() + " trailing",
    make_sketch_line().replace('"', "'"),
    f"[{make_sketch_line()}]",
    "{}",
    "null",
    "",
]

SHAPES = [
    ("kite", "US", "1"),
    ("kite", "US", "1"),
    ("eel", "us", "1"),
    ("kite", "NA", "2"),
    ("kite", None, "3"),
    ("kite", "", "4"),
    ("kite", "DE", "05"),
    ('say "hi", you', "DE", "6"),
    (None, None, None),
]
SHAPE_STATS = [
    ("kite", "2021-01-09 10:00:00.12345 UTC", "False", "1", "3"),
    ("kite", "2021-01-09 10:00:00.12345 UTC", "False", "1", "3"),
    ("kite", "2021-03-14 02:30:00.5 UTC", "True", "1", " +7 "),
    ("kite", "2021-01-09 10:00:00 UTC", "False", "2", "-1"),
    ("kite", "2021-01-09 24:00:00.1 UTC", "False", "3", "1"),
    ("kite", None, "False", "4", "0"),
    ("kite", "", "False", "5", "4"),
    ("kite", "soon", "false", "2", "1"),
    ("kite ", None, "False", "2", "1"),
    ("kite", None, "False", "2", "3.0"),
    ("kite", None, "True", "2.0", "1234567890"),
    ('say "hi", you', None, "True", "6", "2"),
    ("kite", None, "False", None, "2"),
    (None, None, None, None, None),
]

EDGE_LINES = [
    "# from to",
    "1\t2",
    "1 2",
    "1 3",
    " 2  3 ",
    "3\t1",
    "3\t04",
    "3\t4",
    "5\t1",
    "6\t6",
    " #7 1",
    "",
]
EDGE_LINES += [
    "lonely",
    "1 2 3",
    "a\tA",
    "A\ta",
    "1\t10",
    "1\t\U0001f600",
    "1\tＡ",
    "it's\t['x']",
    "5\tit's",
]
RANK_LINES = [
    "1,0.5",
    " 2 , 2.5e-01 ",
    "1,3",
    "1,n/a",
    "3,NaN",
    "04,.5",
    "5,",
    "6,1,2",
    ",1",
    "a,-1",
    "A,1e999",
    "",
]
RANK_LINES += ["gone,9", "#7,+2."]

TEAMS = [
    (1, "North"),
    (2, "South - East"),
    (3, "West, United"),
    (4, None),
    (5, "North"),
]
_ROLES = ["GK", *["DF"] * 4, *["MD"] * 4, "FW", "FW", "DF", "MD"]


def squad_player_ids(team_id: int) -> list[int]:
    """Return a team's player IDs: eleven starters followed by two substitutes."""
    return [100 * team_id + slot for slot in range(len(_ROLES))]


def starter_names(team_id: int) -> list[str]:
    return [f"Player {player_id}" for player_id in squad_player_ids(team_id)[:11]]


PLAYERS = [
    player(
        player_id,
        f"Player {player_id}",
        role,
        date(1985, 1, 1) + timedelta(days=player_id * 433 % 6000),
    )
    for team_id in (1, 2, 3)
    for player_id, role in zip(squad_player_ids(team_id), _ROLES)
]
PLAYERS += [
    player(401, "Namesake", "DF"),
    player(402, "Namesake", "md"),
    player(403, "No Birthday", "DF", None),
    player(404, None, None),
    player(405, "Mistyped Year", "MD", date(1899, 1, 1)),
    player(900, "Never Played", "FW"),
    player(-7, "Négative O'Id", "FW"),
]


def _make_match(
    match_id: int, home_team_id: int, away_team_id: int
) -> tuple[dict, list[dict]]:
    """Generate a match record and its events, with one substitution per team."""
    rng, sides, events = Random(match_id), [], []
    for team_id in (home_team_id, away_team_id):
        starters, bench = squad_player_ids(team_id)[:11], squad_player_ids(team_id)[11:]
        player_in = rng.choice(bench)
        player_out = rng.choice(starters)
        lineup = [
            member(player_id, goals=rng.choice(["0"] * 8 + ["null", "1"]))
            for player_id in starters
        ]
        sides.append(
            side(team_id, lineup, bench, [(player_in, player_out, rng.randint(1, 95))])
        )
        for player_id in (0, player_in, *starters):
            for code in (1, 8, *rng.choices([2, 3, 3, 3, 7, 10], k=2)):
                tags = rng.sample(
                    [101, 302, 701, 702, 703, 1801, 1801, 1802] * 2 + [102], k=4
                )
                events.append(
                    event(
                        match_id,
                        player_id,
                        team_id,
                        code,
                        *tags,
                        sub=rng.choice([30, 35]),
                    )
                )
    match_fields = {
        "date_utc": f"2021-08-{7 + match_id % 5:02d} 14:00:00",
        "winner": rng.choice([0, home_team_id, away_team_id]),
    }
    return record(match_id, *sides, **match_fields), events


_ARCHIVED_MATCHES = [
    _make_match(match_id, *teams)
    for match_id, teams in enumerate(permutations((1, 2, 3, 4), 2), start=10)
]
_EDGE_CASE_RECORD = record(
    30,
    side(
        2,
        [
            member(200, goals="2", red_cards="88"),
            member(200, goals="1"),
            201,
            201,
            None,
        ],
        [member(211, goals="x")],
    ),
    side(None, [member(300, goals="1")]),
    side(
        1,
        [member(None, goals="1"), member(200, own_goals="1", yellow_cards=None)],
        [member(111, yellow_cards="9")],
    ),
    side(
        1,
        changes=[
            (112, 111, 92),
            (111, 100, 90),
            (0, 101, 10),
            (None, 102, 5),
            (103, 103, 50),
            (112, 104, None),
        ],
    ),
    {"team_id": 77},
    None,
    duration="regular",
    venue='The "Old"\nGround, North ',
    winner=None,
)
MATCH_RECORDS = [
    *[match_record for match_record, _ in _ARCHIVED_MATCHES],
    _ARCHIVED_MATCHES[0][0],
    _EDGE_CASE_RECORD,
    _EDGE_CASE_RECORD,
    record(31, side(5), side(2), date_utc="2021-08-07", venue="", duration="ExtraTime"),
    record(1, date_utc="2021-09-01 12:00:00", winner=None, gameweek=None),
    {"match_id": 32},
]
MATCH_EVENTS = with_sequence_numbers(
    [
        *[match_event for _, events in _ARCHIVED_MATCHES for match_event in events],
        *[event(30, 111, 1, code, 703, 1801, 1801, None) for code in (1, 3, 3, 8)],
        *[event(10, 100, 2, code, 701, 702, 703, 1801, 1802) for code in (1, 3, 10)],
        event(10, None, 1, 2),
        event(10, 100, None, 2),
        event(33, -7, 99, 2) | {"tags": None, "sub_event_code": None},
        event(33, 999, 99, 3) | {"tags": [None, {"id": 101}], "sub_event_code": None},
        event(34, 0, 1, 8),
    ]
)

(_FIRST, _FIRST_EVENTS), (_SECOND, _SECOND_EVENTS) = _make_match(41, 3, 1), _make_match(
    40, 2, 1
)
_PASS_EVENT = event(41, 100, 1, 8, 1801)
FEED_LINES = [
    make_record_line(_FIRST),
    *map(event_line, _FIRST_EVENTS[::2]),
    *map(event_line, _SECOND_EVENTS),
    make_record_line(_SECOND),
    make_record_line(_SECOND),
    *map(event_line, _FIRST_EVENTS[1::2]),
    make_record_line(
        record(
            41,
            side(3, squad_player_ids(3)),
            side(1, squad_player_ids(1)),
            winner=3,
            venue=None,
        ),
        eventId=8,
    ),
    make_record_line(
        record(
            11,
            side(3, changes=[(311, 300, 20)]),
            duration=None,
            date_utc="2021-12-24 18:00:00",
        )
    ),
    make_record_line(
        record(42),
        teamsData={"9": {"formation": {"substitutions": "null"}}, "10": {}},
        winner="9",
        venue=7,
    ),
    make_record_line(
        record(43),
        teamsData={
            "1": {"formation": {"bench": [5, {"playerId": 111, "goals": 2}]}},
            "x": 1,
        },
    ),
    make_record_line(record(44), teamsData=[]),
    event_line(event(10, 101, 1, 2)),
    event_line(event(10, 998, 1, 2)),
    event_line(event(45, 998, 98, 10, 101, 1801)),
    event_line(_PASS_EVENT),
    event_line(_PASS_EVENT),
    event_line(_PASS_EVENT, subEventId="", wyId=None),
    event_line(_PASS_EVENT, tags=[7, {"id": "302"}, {"id": 1802}], extra={"wyId": 5}),
    event_line(_PASS_EVENT, tags="none"),
    event_line(_PASS_EVENT, playerId="100"),
    event_line(_PASS_EVENT, matchId=41.5),
    event_line(_PASS_EVENT, teamId=None),
    event_line(_PASS_EVENT)[:-1],
    event_line(_PASS_EVENT) * 2,
    event_line(_PASS_EVENT).replace('"', "'"),
    make_record_line(_FIRST)[:-1],
    f"[{event_line(_PASS_EVENT)}]",
    '{"heartbeat": true}',
    "",
]

REQUESTS = [
    make_prediction_request(starter_names(1), starter_names(2)),
    make_prediction_request(starter_names(1), starter_names(2)),
    make_prediction_request(starter_names(3), starter_names(1)).replace(
        "\n\t}", ",\r\n\t}"
    ),
    make_prediction_request(starter_names(1), starter_names(1)),
    make_prediction_request(
        [*starter_names(1), "Player 101", "Namesake", "No Birthday"],
        [*starter_names(2), "Namesake"],
    ),
    make_prediction_request(
        [*starter_names(2), "Never Played", "Nobody", None, 7],
        [*starter_names(3), "Mistyped Year"],
    ),
    make_prediction_request([*starter_names(1), "Player 200"], starter_names(3)),
    make_prediction_request(["Nobody", "Nobody"], []),
    '{"req_type": 1, "team1": "North", "team2": ["Player 100"]}',
    *[
        json.dumps({"req_type": 2, "name": name})
        for name in ("Player 100", "Player 100", "player 100", "Namesake")
    ],
    *[
        json.dumps({"req_type": 2, "name": name})
        for name in ("Never Played", "Négative O'Id", None, 100)
    ],
    '{"req_type": 3, "date": "2021-08-07", "label": "South - East - North, 2 - 1"}',
    '{"date": "2021-08-08", "label": "North - West, United, 0 - 0",}',
    '{"date": "2021-09-01", "label": "North - West, United"}',
    '{"date": "2021-12-24"}',
    '{"date": 20210807, "label": "no comma"}',
    "{}",
    '{"req_type": "2", "name": "Player 100"}',
    '{"req_type": null, "date": "2021-08-07"}',
    '{"req_type": 9}',
    '{"req_type": 2, "name": "Player 100", }',
    '[{"req_type": 2}]',
    "",
]

TABLES = {
    "sketch_lines": with_line_numbers(SKETCH_LINES),
    "shapes": SHAPES,
    "shape_stats": SHAPE_STATS,
    "edge_lines": with_line_numbers(EDGE_LINES),
    "rank_lines": with_line_numbers(RANK_LINES),
    "players": PLAYERS,
    "teams": TEAMS,
    "match_records": MATCH_RECORDS,
    "match_events": MATCH_EVENTS,
    "feed_lines": with_arrival_times(FEED_LINES),
    "request_files": with_line_numbers(REQUESTS),
}
