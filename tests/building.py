"""Helpers for building small test inputs, as DataFrames or files, and reading job outputs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triptych.sources.tables import SCHEMAS, get_table_path

Rows = Iterable[Sequence | dict]


def _to_arrow_table(rows: Rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark: SparkSession, rows: Rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_parquet(path: Path | str, rows: Rows, schema: str) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write input tables to a data directory."""
    for name, rows in tables.items():
        write_parquet(get_table_path(str(data_dir), name), rows, name)
    return str(data_dir)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_part_files(output_dir: Path | str) -> list[list[str]]:
    """Return the lines of each part file in a Spark output directory, ordered by file name."""
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(Path(output_dir).glob("part-*"))
    ]


def read_output_lines(output_dir: Path | str) -> list[str]:
    return [line for part in read_part_files(output_dir) for line in part]


def read_output_json(output_dir: Path | str) -> list[dict]:
    return [json.loads(line) for line in read_output_lines(output_dir)]


def with_line_numbers(lines: Iterable[str]) -> list[tuple[int, str]]:
    return list(enumerate(lines, start=1))


def with_arrival_times(lines: Iterable[str]) -> list[tuple[int, datetime, str]]:
    """Add sequence numbers and arrival times one minute apart, on a night when DST starts in some time zones."""
    return [
        (seq, datetime(2022, 3, 13) + timedelta(minutes=seq), line)
        for seq, line in with_line_numbers(lines)
    ]


def make_sketch_line(**changes: object) -> str:
    """Build a valid sketch JSON line. By default it is unrecognized, from a Saturday, and starts 5 from the origin."""
    sketch = {
        "word": "kite",
        "countrycode": "US",
        "recognized": False,
        "key_id": "0000000000000001",
        "timestamp": "2021-01-09 10:00:00.12345 UTC",
        "drawing": [[[3, 9], [4, 9]]],
    }
    return json.dumps(sketch | changes, ensure_ascii=False)


def player(
    player_id: int,
    name: str | None,
    role: str | None = "MD",
    born: date | None = date(1995, 1, 1),
) -> dict:
    return {
        "player_id": player_id,
        "player_name": name,
        "player_role": role,
        "birth_date": born,
        "height": 180,
    }


def member(player_id: int | None, **stats: str | None) -> dict:
    return {
        "player_id": player_id,
        "goals": "0",
        "own_goals": "0",
        "yellow_cards": "0",
        "red_cards": "0",
    } | stats


def side(
    team_id: int | None,
    lineup: Sequence = (),
    bench: Sequence = (),
    changes: Sequence = (),
) -> dict:
    """Build a team entry from player ids or `member` dicts, with substitutions as (player_in, player_out, minute)."""

    def to_members(entries: Sequence) -> list[dict | None]:
        return [member(entry) if isinstance(entry, int) else entry for entry in entries]

    substitutions = [
        {"player_in": in_id, "player_out": out_id, "at_minute": minute}
        for in_id, out_id, minute in changes
    ]
    return {
        "team_id": team_id,
        "lineup": to_members(lineup),
        "bench": to_members(bench),
        "substitutions": substitutions,
    }


def record(match_id: int, *teams: dict | None, **changes: object) -> dict:
    defaults = {
        "date_utc": "2021-08-07 14:00:00",
        "duration": "Regular",
        "winner": 0,
        "venue": "Ground",
        "gameweek": 1,
    }
    return {"match_id": match_id, **defaults, "teams_data": list(teams)} | changes


def event(
    match_id: int,
    player_id: int | None,
    team_id: int | None,
    event_code: int,
    *tags: int | None,
    sub: int = 0,
) -> dict:
    ids = {"match_id": match_id, "team_id": team_id, "player_id": player_id}
    return {
        "event_code": event_code,
        "sub_event_code": sub,
        **ids,
        "tags": [{"id": tag} for tag in tags],
    }


def with_sequence_numbers(events: Iterable[dict]) -> list[dict]:
    return [{"seq": seq, **fields} for seq, fields in enumerate(events, start=1)]


def _to_camel_case_keys(value: object) -> object:
    """Recursively rename keys to the feed's camelCase field names."""
    key_overrides = {
        "event_code": "eventId",
        "sub_event_code": "subEventId",
        "at_minute": "minute",
        "date_utc": "dateutc",
    }
    if isinstance(value, list):
        return [_to_camel_case_keys(item) for item in value]
    if isinstance(value, dict):
        return {
            key_overrides.get(
                key, key[0] + key.title().replace("_", "")[1:]
            ): _to_camel_case_keys(item)
            for key, item in value.items()
        }
    return value


def event_line(fields: dict, **changes: object) -> str:
    """Serialize an `event` as a JSON feed line."""
    return json.dumps(_to_camel_case_keys(fields) | changes)


def make_record_line(fields: dict, **changes: object) -> str:
    """Serialize a match `record` as a JSON feed line."""
    payload = _to_camel_case_keys(fields)
    payload["wyId"] = payload.pop("matchId")
    payload["teamsData"] = {
        str(team.pop("teamId")): {"formation": team} for team in payload["teamsData"]
    }
    return json.dumps(payload | changes)


def make_prediction_request(
    team1_players: Iterable[object], team2_players: Iterable[object]
) -> str:
    """Build a win prediction request from two lists of player names, as multi-line JSON like a handwritten one."""

    def make_team(team_name: str, player_names: Iterable[object]) -> dict:
        return {
            "name": team_name,
            **{
                f"player{slot}": name for slot, name in enumerate(player_names, start=1)
            },
        }

    teams = {
        "team1": make_team("Hosts", team1_players),
        "team2": make_team("Guests", team2_players),
    }
    return json.dumps({"req_type": 1, "date": "2022-04-01", **teams}, indent="\t")
