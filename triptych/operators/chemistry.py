"""Player chemistry: whether two players' ratings move together when they play in the same match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, avg, col, count, count_if, desc, expr, lag

from triptych.functions.numbers import coalesce_zero, round5
from triptych.operators.metrics import PLACEHOLDER_PLAYER_ID, season_aggregates
from triptych.operators.ratings import last_appearance_aggregate
from triptych.operators.skew import top_n_per_group
from triptych.session import get_shuffle_partitions

NEUTRAL_CHEMISTRY = 0.5
PAIR_KEY = ["player1", "player2"]
PLAYERS_PER_TILE = 128


def _get_participants(ratings: DataFrame) -> DataFrame:
    """Deduplicate non-placeholder players per match, keeping the lowest team id, and add ``roster_size``.

    This is the only step that processes a whole roster, whose size grows with the square root of the
    match's pair count.
    """
    match_window = Window.partitionBy("match_id").orderBy("player_id", "team_id")
    full_match_window = match_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        ratings.filter(col("player_id") != PLACEHOLDER_PLAYER_ID)
        .withColumns(
            {
                "previous": lag("player_id").over(match_window),
                "roster_size": count("*").over(full_match_window),
            }
        )
        .filter("previous IS DISTINCT FROM player_id")
    )


def build_match_pairs(
    ratings: DataFrame, players_per_tile: int = PLAYERS_PER_TILE
) -> DataFrame:
    """Return each unordered pair of players in a match as the structs ``one`` and ``other``.

    Chemistry is defined per pair, so every pair is needed and none can be pruned. A real match has about
    thirty players and fits in one tile. A skewed match id with thousands is split into tiles, and each
    pair of tiles is processed as a separate group, so no single task generates all pairs of the match.
    """
    tiled_players = _get_participants(ratings).selectExpr(
        "match_id",
        "struct(player_id, team_id, rating_change) AS player",
        f"ceil(roster_size / {players_per_tile}) AS tiles",
        "pmod(xxhash64(player_id), tiles) AS tile",
    )
    tile_pair_key = ["match_id", "low", "high"]
    return (
        tiled_players.selectExpr("*", "explode(sequence(0, tiles - 1)) AS facing")
        .selectExpr("*", "least(tile, facing) AS low", "greatest(tile, facing) AS high")
        # An explicit partition count stops AQE from coalescing partitions before they are exploded into pairs.
        .repartition(get_shuffle_partitions(ratings.sparkSession), *tile_pair_key)
        .groupBy(*tile_pair_key)
        .agg(
            *[
                expr(
                    f"collect_list(player) FILTER (WHERE tile = {side}) AS {side}_players"
                )
                for side in ("low", "high")
            ]
        )
        .selectExpr("*", "explode(low_players) AS one")
        .selectExpr("*", "explode(high_players) AS other")
        .filter("low < high OR one.player_id < other.player_id")
        .select("match_id", "one", "other")
    )


def match_chemistry(
    ratings: DataFrame, players_per_tile: int = PLAYERS_PER_TILE
) -> DataFrame:
    """Score every pair of players in a match, with ``player1 < player2``.

    Two rating changes are aligned if both are positive or both are negative. ``coef`` is `NEUTRAL_CHEMISTRY`
    plus the mean absolute change for aligned teammates and unaligned opponents, and minus it otherwise.
    """
    pairs = build_match_pairs(ratings, players_per_tile).selectExpr(
        "match_id",
        "least(one.player_id, other.player_id) AS player1",
        "greatest(one.player_id, other.player_id) AS player2",
        "one.team_id = other.team_id AS same_team",
        "one.rating_change * other.rating_change > 0 AS aligned",
        "(abs(one.rating_change) + abs(other.rating_change)) / 2 AS size",
    )
    coef = round5(
        NEUTRAL_CHEMISTRY + expr("if(same_team = aligned, 1, -1)") * round5(col("size"))
    )
    return pairs.withColumn("coef", coef).drop("aligned", "size")


def pair_chemistry(chemistry: DataFrame) -> DataFrame:
    """Average each pair's `match_chemistry` over all their matches, as teammates or opponents."""
    return chemistry.groupBy(*PAIR_KEY).agg(
        count("*").alias("matches"),
        count_if("same_team").alias("matches_together"),
        avg("coef").alias("coef"),
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, as ``player_id`` and ``partner_id``."""
    stack_expr = (
        "stack(2, player1, player2, player2, player1) AS (player_id, partner_id)"
    )
    return pairs.selectExpr(stack_expr, "* EXCEPT (player1, player2)")


def with_chemistry(players: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``partners`` (pair count) and ``chemistry`` (mean ``coef``) to a per-player table. Both default to 0."""
    player_chemistry = (
        symmetrize_pairs(pairs)
        .groupBy("player_id")
        .agg(count("*").alias("partners"), avg("coef").alias("chemistry"))
    )
    joined = players.join(player_chemistry, "player_id", "left")
    return joined.withColumns(
        {"partners": coalesce_zero("partners"), "chemistry": coalesce_zero("chemistry")}
    )


def compute_player_form(rated_metrics: DataFrame) -> DataFrame:
    """Return each player's season aggregates, their latest match, team and rating, and their chemistry.

    ``rated_metrics`` is scanned more than once, so pass a materialized table.
    """
    totals = rated_metrics.groupBy("player_id").agg(
        *season_aggregates(), last_appearance_aggregate().alias("last")
    )
    return with_chemistry(
        totals.select("*", "last.*").drop("last"),
        pair_chemistry(match_chemistry(rated_metrics)),
    )


def rank_best_partners(
    chemistry: DataFrame, top_n: int = 3, min_matches: int = 3
) -> DataFrame:
    """Return each player's ``top_n`` teammates by chemistry, among those with at least ``min_matches`` matches together."""
    teammates = pair_chemistry(chemistry.filter("same_team")).filter(
        col("matches_together") >= min_matches
    )
    partners = symmetrize_pairs(teammates.withColumn("coef", round5(col("coef"))))
    top_partners = top_n_per_group(
        partners, ["player_id"], [desc("coef"), asc("partner_id")], top_n
    )
    return top_partners.select(
        "player_id", "place", "partner_id", "matches_together", "coef"
    )
