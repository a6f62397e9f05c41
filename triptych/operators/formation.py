"""Formation validation and best lineup selection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, count, count_if, desc, lit, map_from_arrays

from triptych.functions.numbers import round5
from triptych.operators.skew import top_n_per_group

# A lineup needs exactly one goalkeeper and at least this many players in each other role.
GOALKEEPER_ROLE = "GK"
MIN_PLAYERS_BY_ROLE = {"GK": 1, "DF": 3, "MD": 2, "FW": 1}
ROLES = list(MIN_PLAYERS_BY_ROLE)
TEAM_SIZE = 11


def is_valid_formation(role_counts: Mapping[str, Column]) -> Column:
    """Check whether the player counts per role form a valid formation. Team size is not checked."""
    is_valid = role_counts[GOALKEEPER_ROLE] == MIN_PLAYERS_BY_ROLE[GOALKEEPER_ROLE]
    for role, min_players in MIN_PLAYERS_BY_ROLE.items():
        is_valid &= role_counts[role] >= min_players
    return is_valid


def filter_known_roles(players: DataFrame) -> DataFrame:
    """Filter to players whose role exactly matches one of `ROLES`."""
    return players.filter(col("player_role").isin(*ROLES))


def select_best_lineups(player_form: DataFrame, players: DataFrame) -> DataFrame:
    """Select each team's best valid lineup from its players' ``team_id``, ``rating`` and ``chemistry``.

    The top players in each role fill the ``required`` slots, and the best remaining outfield players fill
    the rest. Teams that cannot fill all eleven slots are omitted.
    """
    required_slots = sum(MIN_PLAYERS_BY_ROLE.values())
    flex_slots = TEAM_SIZE - required_slots
    score_order = [desc("score"), asc("player_id")]
    candidates = player_form.join(filter_known_roles(players), "player_id").select(
        "team_id",
        "player_id",
        "player_role",
        round5(col("rating") * col("chemistry")).alias("score"),
    )
    # Players ranked lower than this within their role can never be selected.
    max_role_rank = max(MIN_PLAYERS_BY_ROLE.values()) + flex_slots
    role_quota = map_from_arrays(lit(ROLES), lit(list(MIN_PLAYERS_BY_ROLE.values())))[
        col("player_role")
    ]
    shortlist = (
        top_n_per_group(
            candidates, ["team_id", "player_role"], score_order, max_role_rank
        )
        .withColumn("required", col("place") <= role_quota)
        .filter(col("required") | (col("player_role") != GOALKEEPER_ROLE))
    )
    lineups = top_n_per_group(
        shortlist, ["team_id"], [desc("required"), *score_order], TEAM_SIZE
    )
    team_window = Window.partitionBy("team_id")
    is_complete = (count("*").over(team_window) == TEAM_SIZE) & (
        count_if("required").over(team_window) == required_slots
    )
    return (
        lineups.withColumn("complete", is_complete)
        .filter("complete")
        .drop("place", "complete")
    )
