"""Extract squads, minutes played, goals and cards from the team sheets in match records.

The operators expect one row per record. The archive may contain duplicates, so pass it through
`deduplicate_records` first. Feed records carry a ``seq`` that identifies the version of a match and is
preserved in the output. Null arrays are treated as empty, and sides and members without an id are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    posexplode,
    struct,
    transform,
)

from triptych.functions.numbers import parse_count
from triptych.functions.packed import (
    pack_goals,
    pack_players,
    unpack_goals,
    unpack_players,
)
from triptych.operators.skew import join_dimension

REGULAR_MINUTES = 90
EXTRA_TIME_MINUTES = 120
DRAW_WINNER_ID = 0

# The incident kind for each of a squad member's four stat fields, and the values that mean "no incident".
INCIDENT_KINDS = {
    "goals": "goal",
    "own_goals": "own_goal",
    "yellow_cards": "yellow_card",
    "red_cards": "red_card",
}
NO_INCIDENT_VALUES = ("0", "null")

# A side's player moves in array order: on (1) and off (-1) for each complete substitution, then 0 per bench player.
_PLAYER_MOVES_EXPR = """concat(
    flatten(transform(
        filter(substitutions, s -> s.player_in IS NOT NULL AND s.player_out IS NOT NULL AND s.at_minute IS NOT NULL),
        s -> array(
            struct(s.player_in AS player_id, s.at_minute AS minute, 1 AS direction),
            struct(s.player_out AS player_id, s.at_minute AS minute, -1 AS direction)
        )
    )),
    transform(bench, member -> struct(member.player_id AS player_id, bigint(NULL) AS minute, 0 AS direction))
)"""

# All squad members of a record with their team id, in match profile order: sides as recorded, bench before lineup.
_SQUAD_ENTRIES_EXPR = """flatten(transform(
    filter(coalesce(teams_data, array()), side -> side.team_id IS NOT NULL),
    side -> transform(
        filter(coalesce(side.bench, array()) || coalesce(side.lineup, array()), member -> member.player_id IS NOT NULL),
        member -> struct(side.team_id AS team_id, member AS member)
    )
))"""


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate archived records by ``match_id``. Duplicates are assumed to be identical."""
    return records.dropDuplicates(["match_id"])


def is_incident(stat: Column) -> Column:
    """Return whether a squad member's goal or card value represents an incident."""
    return coalesce(~stat.isin(*NO_INCIDENT_VALUES), lit(False))


def _get_record_key(records: DataFrame) -> list[str]:
    return ["seq", "match_id"] if "seq" in records.columns else ["match_id"]


def explode_match_sides(records: DataFrame) -> DataFrame:
    """Return one row per side, with the record's header, the side's fields and its array index ``side_no``."""
    array_exprs = [
        f"coalesce(side.{name}, array()) AS {name}"
        for name in ("lineup", "bench", "substitutions")
    ]
    return (
        records.selectExpr("*", "posexplode(teams_data) AS (side_no, side)")
        .selectExpr("* EXCEPT (teams_data, side)", "side.team_id", *array_exprs)
        .filter("team_id IS NOT NULL")
    )


def explode_match_squads(records: DataFrame) -> DataFrame:
    """Return one row per bench or lineup entry, with its stats and a ``starter`` flag."""
    base_cols = [*_get_record_key(records), "date_utc", "team_id"]
    return (
        explode_match_sides(records)
        .selectExpr(
            *base_cols,
            "size(bench) AS benched",
            "posexplode(bench || lineup) AS (position, member)",
        )
        .selectExpr(*base_cols, "member.*", "position >= benched AS starter")
        .filter("player_id IS NOT NULL")
    )


def player_match_goals(records: DataFrame) -> DataFrame:
    """Return each squad member's goals from the team sheet, or null if the value is not a plain number."""
    goals = parse_count(col("goals")).alias("goals")
    return (
        explode_match_squads(records)
        .select(*_get_record_key(records), "player_id", "team_id", "date_utc", goals)
        .distinct()
    )


def minutes_played(records: DataFrame) -> DataFrame:
    """Compute minutes played for every player who was on the bench or involved in a substitution.

    Coming on adds the remaining match time and going off subtracts it. A player whose first move is going
    off is treated as a starter. Values are not clamped, so coming on in added time yields negative minutes.
    """
    full_time_expr = f"if(duration = 'Regular', {REGULAR_MINUTES}, {EXTRA_TIME_MINUTES}) AS full_time"
    first_move_expr = "min_by(direction, struct(minute, side_no, move_no)) FILTER (WHERE direction <> 0)"
    minutes_expr = f"if({first_move_expr} < 0, max(full_time), 0) + coalesce(sum(direction * (full_time - minute)), 0)"
    return (
        explode_match_sides(records)
        .selectExpr(
            "*", full_time_expr, f"posexplode({_PLAYER_MOVES_EXPR}) AS (move_no, move)"
        )
        .selectExpr("*", "move.*")
        .filter("player_id IS NOT NULL")
        .groupBy(*_get_record_key(records), "player_id", "team_id")
        .agg(expr(f"{minutes_expr} AS minutes"))
    )


def _filter_incident_entries(field: str) -> Column:
    """Filter a record's ``entries`` to those with an incident in the given stat field."""
    incident_expr = f"struct(e.member.player_id AS player_id, e.team_id AS team_id, e.member.{field} AS figure)"
    return expr(
        f"transform(filter(entries, e -> e.member.{field} NOT IN {NO_INCIDENT_VALUES}), e -> {incident_expr})"
    )


def match_profiles(records: DataFrame) -> DataFrame:
    """Return each record's header and its packed goal and card lists. ``winner`` is null for a draw.

    ``scorers`` repeats the goals as an array, for output formats that support arrays.
    """
    with_entries = records.withColumn("entries", expr(_SQUAD_ENTRIES_EXPR))
    return with_entries.withColumns(
        {field: _filter_incident_entries(field) for field in INCIDENT_KINDS}
    ).select(
        *_get_record_key(records),
        "date_utc",
        "duration",
        nullif("winner", lit(DRAW_WINNER_ID)).alias("winner"),
        "venue",
        "gameweek",
        pack_goals(col("goals")).alias("goals"),
        pack_goals(col("own_goals")).alias("own_goals"),
        pack_players(col("yellow_cards.player_id")).alias("yellow_cards"),
        pack_players(col("red_cards.player_id")).alias("red_cards"),
        col("goals").alias("scorers"),
    )


def extract_match_incidents(
    records: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return every goal, own goal and card with its raw value and the player and team names."""
    key_cols = ["match_id", "player_id", "team_id"]
    members = explode_match_squads(records).withColumnsRenamed(INCIDENT_KINDS)
    unpivoted = members.unpivot(
        key_cols, list(INCIDENT_KINDS.values()), "kind", "figure"
    )
    incidents = unpivoted.filter(is_incident(col("figure")))
    with_player_names = join_dimension(
        incidents, players.select("player_id", "player_name"), "player_id", "left"
    )
    return join_dimension(with_player_names, teams, "team_id", "left").select(
        *key_cols, "kind", "figure", "player_name", "team_name"
    )


def explode_profile_incidents(profiles: DataFrame) -> DataFrame:
    """Explode the four packed lists of `match_profiles` into one row per entry, with its 1-based index ``place``.

    Card lists contain only player ids, so their rows have a null ``team_id`` and ``figure``.
    """

    def build_card_entry(player_id: Column) -> Column:
        return struct(
            player_id.alias("player_id"),
            lit(None).alias("team_id"),
            lit(None).alias("figure"),
        )

    def unpack_entries(field: str) -> Column:
        packed = col(field)
        return (
            transform(unpack_players(packed), build_card_entry)
            if field.endswith("cards")
            else unpack_goals(packed)
        )

    entry_arrays = [
        unpack_entries(field).alias(kind) for field, kind in INCIDENT_KINDS.items()
    ]
    return (
        profiles.unpivot("match_id", entry_arrays, "kind", "entries")
        .select("match_id", "kind", posexplode("entries").alias("position", "entry"))
        .select("match_id", "kind", (col("position") + 1).alias("place"), "entry.*")
    )
