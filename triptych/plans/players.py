"""Queries on player metrics, ratings and chemistry in the match archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.jobs import season
from triptych.operators import chemistry, formation, metrics, ratings, reports
from triptych.operators.counters import APPEARANCE_KEY
from triptych.plans import archive
from triptych.sources.tables import load

_METRICS = [
    *APPEARANCE_KEY,
    "minutes",
    "fouls",
    "own_goal",
    *metrics.RATIO_COLUMNS,
    "contribution",
    "performance",
]


def player_match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four ratio metrics, contribution and performance for each player in each match."""
    return archive.build_metrics(spark, data_dir).select(_METRICS)


def corrected_match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player match metrics with formulas corrected to measure what the metric names imply."""
    return archive.build_metrics(spark, data_dir, metrics.CORRECTED_FORMULAS).select(
        _METRICS
    )


def match_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each player in each match, using the neutral rating as the baseline."""
    return archive.build_rated_metrics(spark, data_dir).select(
        *APPEARANCE_KEY, "rating", "rating_change"
    )


def running_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running rating, updated after every match."""
    return ratings.compute_running_ratings(player_match_metrics(spark, data_dir))


def final_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's rating from their latest match."""
    return ratings.final_ratings(match_ratings(spark, data_dir))


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's season into the features used for clustering."""
    return ratings.player_totals(archive.build_rated_metrics(spark, data_dir))


def match_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair of players in a match by whether their ratings changed in the same direction."""
    return chemistry.match_chemistry(match_ratings(spark, data_dir))


def pair_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's mean chemistry over all their matches."""
    return chemistry.pair_chemistry(match_chemistry(spark, data_dir))


def carried_pair_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's mean chemistry from changes in the players' running ratings."""
    return chemistry.pair_chemistry(
        chemistry.match_chemistry(running_ratings(spark, data_dir))
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season stats, latest team, final rating and chemistry."""
    return archive.build_player_form(spark, data_dir)


def player_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mean chemistry across all teammates and opponents."""
    return player_form(spark, data_dir).select("player_id", "partners", "chemistry")


def best_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's top three regular teammates by chemistry."""
    return chemistry.rank_best_partners(match_chemistry(spark, data_dir))


def best_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each team's strongest 11-player lineup that satisfies the formation rule."""
    return formation.select_best_lineups(
        player_form(spark, data_dir), load(spark, data_dir, "players")
    )


def top_players_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 players per role by final running rating, excluding players with too few matches."""
    final_running_ratings = ratings.compute_final_ratings(
        player_match_metrics(spark, data_dir)
    )
    return reports.rank_players_by_role(
        final_running_ratings, load(spark, data_dir, "players")
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate match rating quantiles per role, as a benchmark for individual match ratings."""
    return reports.estimate_rating_quantiles(
        match_ratings(spark, data_dir), load(spark, data_dir, "players")
    )


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each team's results and its players' mean match rating."""
    teams = load(spark, data_dir, "teams")
    return reports.summarise_team_seasons(
        archive.records(spark, data_dir), match_ratings(spark, data_dir), teams
    )


def player_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job and combine its four output tables into one row per appearance."""
    return season.describe_metrics(archive.run_metrics_job(spark, data_dir))
