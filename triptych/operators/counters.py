"""Aggregate match events into counts of passes, duels, free kicks, shots, fouls and goals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

APPEARANCE_KEY = ["match_id", "player_id", "team_id"]

# Codes for event types, the penalty sub-type and event tags.
EVENT_CODES = {"duel": 1, "foul": 2, "free_kick": 3, "pass": 8, "shot": 10}
PENALTY_SUB_CODE = 35
TAG_CODES = {
    "goal": 101,
    "own_goal": 102,
    "key": 302,
    "lost": 701,
    "neutral": 702,
    "won": 703,
    "accurate": 1801,
    "inaccurate": 1802,
}

# SQL expression for each counter, in terms of 0/1 flag columns named after the codes above.
_COUNTER_FORMULAS = {
    "accurate_normal_pass": "pass * accurate",
    "normal_pass": "pass * (accurate + inaccurate)",
    "key_pass": "pass * key",
    "accurate_key_pass": "pass * key * accurate",
    "duels_won": "duel * won",
    "neutral_duels": "duel * neutral",
    "total_duels": "duel * (lost + neutral + won)",
    "effective_free_kicks": "free_kick * accurate",
    "total_free_kicks": "free_kick * (accurate + inaccurate)",
    "penalties_scored": "free_kick * penalty * goal",
    "on_target_goal": "shot * accurate * goal",
    "on_target_no_goal": "shot * accurate * (1 - goal)",
    "total_shots": "shot * (accurate | inaccurate)",
    "fouls": "foul",
    "own_goal": "own_goal",
    "goals": "goal",
}
COUNTER_COLUMNS = list(_COUNTER_FORMULAS)


def compute_event_counters(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute the sixteen counters for each event. Duplicate tags on an event count once."""
    conditions = {
        **{name: f"event_code = {code}" for name, code in EVENT_CODES.items()},
        "penalty": f"sub_event_code = {PENALTY_SUB_CODE}",
        **{
            name: f"array_contains(tags.id, {code})" for name, code in TAG_CODES.items()
        },
    }
    flag_exprs = [
        f"if({condition}, 1L, 0L) AS {name}" for name, condition in conditions.items()
    ]
    counter_exprs = [
        f"{formula} AS {name}" for name, formula in _COUNTER_FORMULAS.items()
    ]
    passthrough_columns = [
        name
        for name in ("seq", *APPEARANCE_KEY, *extra_columns)
        if name in events.columns
    ]
    return events.selectExpr(*passthrough_columns, *flag_exprs).selectExpr(
        *passthrough_columns, *counter_exprs
    )


def sum_counters(counters: DataFrame) -> DataFrame:
    """Sum counters by match, player and team. Also accepts partially aggregated counters."""
    return counters.groupBy(*APPEARANCE_KEY).agg(
        *[expr(f"sum({name}) AS {name}") for name in COUNTER_COLUMNS]
    )


def aggregate_player_match_counters(events: DataFrame) -> DataFrame:
    """Aggregate event counters by match, player and team, excluding events with a null player or team."""
    return sum_counters(
        compute_event_counters(
            events.filter("player_id IS NOT NULL AND team_id IS NOT NULL")
        )
    )
