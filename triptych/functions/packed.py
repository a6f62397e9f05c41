"""Serialize arrays as delimited strings so a match profile fits in one CSV row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    get,
    size,
    split,
    struct,
    transform,
    when,
)

# Booked players are encoded as "7+9" and goals as "player+team+figure" joined by "*". Empty lists use a sentinel.
FIELD_SEPARATOR = "+"
ENTRY_SEPARATOR = "*"
EMPTY_LIST = "No players"


def _pack_list(items: Column, separator: str) -> Column:
    return when(size(items) > 0, array_join(items, separator)).otherwise(EMPTY_LIST)


def _unpack_list(packed: Column, separator: str) -> Column:
    return when(packed == EMPTY_LIST, array()).otherwise(
        split(packed, f"[{separator}]")
    )


def pack_players(player_ids: Column) -> Column:
    """Serialize an array of player IDs as a delimited string."""
    return _pack_list(player_ids.cast("array<string>"), FIELD_SEPARATOR)


def unpack_players(packed: Column) -> Column:
    """Parse the output of `pack_players` into an array of player IDs."""
    return _unpack_list(packed, FIELD_SEPARATOR).try_cast("array<bigint>")


def pack_goals(goals: Column) -> Column:
    """Serialize an array of (``player_id``, ``team_id``, ``figure``) structs as a delimited string."""

    def format_goal(goal: Column) -> Column:
        return concat_ws(
            FIELD_SEPARATOR, goal["player_id"], goal["team_id"], goal["figure"]
        )

    return _pack_list(transform(goals, format_goal), ENTRY_SEPARATOR)


def unpack_goals(packed: Column) -> Column:
    """Parse the output of `pack_goals`. There is no escaping, so ``figure`` must not contain the entry separator."""

    def parse_goal(entry: Column) -> Column:
        fields = split(entry, f"[{FIELD_SEPARATOR}]", 3)
        return struct(
            get(fields, 0).try_cast("bigint").alias("player_id"),
            get(fields, 1).try_cast("bigint").alias("team_id"),
            get(fields, 2).alias("figure"),
        )

    return transform(_unpack_list(packed, ENTRY_SEPARATOR), parse_goal)
