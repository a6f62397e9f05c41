"""Season reports on players and teams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    sum_distinct,
    when,
)

from triptych.functions.dates import age_in_years
from triptych.functions.numbers import coalesce_zero, parse_count, approx_quantiles
from triptych.operators.age_model import SEASON_END
from triptych.operators.clustering import MIN_ESTABLISHED_MATCHES
from triptych.operators.counters import APPEARANCE_KEY
from triptych.operators.formation import filter_known_roles
from triptych.operators.metrics import PLACEHOLDER_PLAYER_ID, with_minutes
from triptych.operators.sheets import (
    DRAW_WINNER_ID,
    REGULAR_MINUTES,
    is_incident,
    explode_match_squads,
    minutes_played,
)
from triptych.operators.skew import join_dimension, top_n_per_group


def build_player_directory(
    form: DataFrame, players: DataFrame, teams: DataFrame, as_of: date = SEASON_END
) -> DataFrame:
    """Join season form with player details and latest team, for every known player who has played."""
    return join_dimension(
        form.join(players, "player_id"), teams, "team_id", "left"
    ).select(
        "player_id",
        "player_name",
        "player_role",
        "birth_date",
        age_in_years("birth_date", as_of).alias("age"),
        "team_id",
        "team_name",
        "matches",
        "fouls",
        "own_goals",
        "pass_accuracy",
        "shot_effectiveness",
        "rating",
        "chemistry",
    )


def rank_players_by_role(
    final_ratings: DataFrame,
    players: DataFrame,
    places: int = 10,
    min_matches: int = MIN_ESTABLISHED_MATCHES,
) -> DataFrame:
    """Return the top players per role by final running rating, among those with at least ``min_matches`` matches."""
    eligible_players = final_ratings.filter(col("matches") >= min_matches).join(
        filter_known_roles(players), "player_id"
    )
    top_players = top_n_per_group(
        eligible_players, ["player_role"], [desc("rating"), asc("player_id")], places
    )
    return top_players.select(
        "player_role", "place", "player_id", "player_name", "matches", "rating"
    )


def estimate_rating_quantiles(ratings: DataFrame, players: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile match rating for each role."""
    roles = filter_known_roles(players).select("player_id", "player_role")
    return (
        join_dimension(ratings, roles, "player_id")
        .groupBy("player_role")
        .agg(count("*").alias("appearances"), *approx_quantiles("rating", (10, 50, 90)))
    )


def summarise_player_sheets(match_records: DataFrame) -> DataFrame:
    """Aggregate each player's squad selections, starts, minutes, goals and cards using only the team sheets."""
    flags = {
        "starts": col("starter"),
        "yellow_matches": is_incident(col("yellow_cards")),
        "red_matches": is_incident(col("red_cards")),
    }
    # A team sheet may list a player twice or under both teams, so deduplicate repeated values and matches.
    appearance_stats = (
        explode_match_squads(match_records)
        .groupBy(*APPEARANCE_KEY)
        .agg(
            sum_distinct(parse_count(col("goals"))).alias("goals"),
            *[bool_or(flag).alias(name) for name, flag in flags.items()],
        )
    )
    match_stats = (
        with_minutes(appearance_stats, minutes_played(match_records))
        .groupBy("match_id", "player_id")
        .agg(
            F.sum("minutes").alias("minutes"),
            F.sum("goals").alias("goals"),
            *[bool_or(name).alias(name) for name in flags],
        )
    )
    season_stats = match_stats.groupBy("player_id").agg(
        count("*").alias("squads"),
        count_if("starts").alias("starts"),
        F.sum("minutes").alias("minutes"),
        coalesce_zero(F.sum("goals")).alias("goals"),
        count_if("yellow_matches").alias("yellow_matches"),
        count_if("red_matches").alias("red_matches"),
    )
    minutes = col("minutes")
    return season_stats.withColumn(
        "goals_per_90", when(minutes > 0, REGULAR_MINUTES * col("goals") / minutes)
    )


def summarise_team_seasons(
    match_records: DataFrame, ratings: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each team's results, number of distinct players used and mean player match rating."""
    winner = col("winner")
    results = (
        match_records.select(
            "winner",
            explode(array_distinct(array_compact("teams_data.team_id"))).alias(
                "team_id"
            ),
        )
        .groupBy("team_id")
        .agg(
            count("*").alias("played"),
            count_if((winner != DRAW_WINNER_ID) & (winner == col("team_id"))).alias(
                "won"
            ),
            count_if(winner == DRAW_WINNER_ID).alias("drawn"),
            count_if((winner != DRAW_WINNER_ID) & (winner != col("team_id"))).alias(
                "lost"
            ),
        )
    )
    squad_stats = (
        ratings.filter(col("player_id") != PLACEHOLDER_PLAYER_ID)
        .groupBy("team_id")
        .agg(
            count_distinct("player_id").alias("players_used"),
            avg("rating").alias("mean_rating"),
        )
    )
    summary = (
        results.join(squad_stats, "team_id", "left")
        .join(teams, "team_id", "left")
        .fillna(0, "players_used")
    )
    return summary.select(
        "team_id",
        "team_name",
        "played",
        "won",
        "drawn",
        "lost",
        "players_used",
        "mean_rating",
    )


def reconcile_goals(sheet_goals: DataFrame, counters: DataFrame) -> DataFrame:
    """Return appearances whose goal counts differ between the team sheet and the tagged events."""
    from_sheet = col("from_sheet")
    combined_goals = sheet_goals.select(
        *APPEARANCE_KEY, "goals", lit(True).alias("from_sheet")
    ).unionByName(
        counters.select(*APPEARANCE_KEY, "goals", lit(False).alias("from_sheet"))
    )
    return (
        combined_goals.groupBy(*APPEARANCE_KEY)
        .agg(
            coalesce_zero(F.sum(when(from_sheet, col("goals")))).alias("sheet_goals"),
            coalesce_zero(F.sum(when(~from_sheet, col("goals")))).alias("event_goals"),
            bool_or(from_sheet).alias("on_sheet"),
            bool_or(~from_sheet).alias("has_events"),
        )
        .filter(col("sheet_goals") != col("event_goals"))
    )


def audit_sheet_coverage(events: DataFrame, match_records: DataFrame) -> DataFrame:
    """Report the consistency between each match's events and its team sheet.

    ``unattributed_events`` have no player or no team, so they do not affect any real player's rating.
    ``unlisted_players`` have events for a team whose sheet omits them, so their minutes are probably a default value.
    """
    is_attributed = (col("player_id") != PLACEHOLDER_PLAYER_ID) & col(
        "team_id"
    ).isNotNull()
    listed_players = (
        explode_match_squads(match_records)
        .select(*APPEARANCE_KEY, lit(True).alias("listed"))
        .distinct()
    )
    match_coverage = (
        events.groupBy(*APPEARANCE_KEY)
        .count()
        .join(listed_players, APPEARANCE_KEY, "left")
        .groupBy("match_id")
        .agg(
            F.sum("count").alias("events"),
            F.sum(when(is_attributed, 0).otherwise(col("count"))).alias(
                "unattributed_events"
            ),
            count_if(is_attributed).alias("players"),
            count_if(is_attributed & col("listed").isNull()).alias("unlisted_players"),
        )
    )
    recorded_matches = match_records.select("match_id", lit(True).alias("has_record"))
    return (
        recorded_matches.join(match_coverage, "match_id", "full")
        .fillna(False)
        .fillna(0)
    )
