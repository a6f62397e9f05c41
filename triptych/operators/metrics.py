"""Per-match and per-season player performance metrics, derived from event counters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from triptych.functions.numbers import divide_or_zero
from triptych.operators.counters import APPEARANCE_KEY, aggregate_player_match_counters
from triptych.operators.sheets import (
    REGULAR_MINUTES,
    minutes_played,
    deduplicate_records,
)

PLACEHOLDER_PLAYER_ID = 0

# Weights used in the performance formula.
FULL_MATCH_BONUS = 1.05
FOUL_PENALTY = 0.05
OWN_GOAL_PENALTY = 0.005

RATIO_COLUMNS = [
    "pass_accuracy",
    "duel_effectiveness",
    "free_kick_effectiveness",
    "shot_effectiveness",
]
_ROUNDING_EPSILON = 1e-12


@dataclass(frozen=True)
class FormulaOptions:
    """Opt-in fixes for three quirks in the standard formulas, which were used to compute existing ratings.

    Attributes:
        accurate_key_only: count only accurate key passes as accurate, rather than all of them.
        per_shot: divide shots on target by shots, rather than by free kicks.
        zero_missing: score a match with no duels or no free kicks normally, rather than as 0.
    """

    accurate_key_only: bool = False
    per_shot: bool = False
    zero_missing: bool = False


STANDARD_FORMULAS = FormulaOptions()
CORRECTED_FORMULAS = FormulaOptions(
    accurate_key_only=True, per_shot=True, zero_missing=True
)


def _build_ratio_columns(options: FormulaOptions) -> dict[str, Column]:
    key_pass_column = "accurate_key_pass" if options.accurate_key_only else "key_pass"
    shot_denominator = "total_shots" if options.per_shot else "total_free_kicks"
    ratio_terms = {
        "pass_accuracy": (
            f"accurate_normal_pass + 2 * {key_pass_column}",
            "normal_pass + 2 * key_pass",
        ),
        "duel_effectiveness": ("duels_won + neutral_duels / 2", "total_duels"),
        "free_kick_effectiveness": (
            "effective_free_kicks + penalties_scored",
            "total_free_kicks",
        ),
        "shot_effectiveness": (
            "on_target_goal + on_target_no_goal / 2",
            shot_denominator,
        ),
    }
    return {
        name: divide_or_zero(expr(numerator), expr(denominator))
        for name, (numerator, denominator) in ratio_terms.items()
    }


def with_minutes(counters: DataFrame, minutes: DataFrame) -> DataFrame:
    """Add minutes played, defaulting to `REGULAR_MINUTES` for players with no substitution or bench entry."""
    known_minutes = minutes.select(*APPEARANCE_KEY, "minutes")
    return counters.join(known_minutes, APPEARANCE_KEY, "left").fillna(
        REGULAR_MINUTES, "minutes"
    )


def compute_player_match_metrics(
    counters: DataFrame, minutes: DataFrame, options: FormulaOptions = STANDARD_FORMULAS
) -> DataFrame:
    """Compute performance metrics for each row of aggregated counters.

    ``contribution`` is the mean of the four `RATIO_COLUMNS`, weighted by minutes played. ``performance`` is
    the contribution minus the penalties for fouls and own goals.
    """
    is_scored = (
        "true" if options.zero_missing else "total_duels > 0 AND total_free_kicks > 0"
    )
    weighted_mean = f"if(minutes = {REGULAR_MINUTES}, mean * {FULL_MATCH_BONUS}, mean * minutes / {REGULAR_MINUTES})"
    net_score = (
        f"contribution - {FOUL_PENALTY}D * fouls - {OWN_GOAL_PENALTY}D * own_goal"
    )
    return (
        with_minutes(counters, minutes)
        .withColumns(_build_ratio_columns(options))
        .selectExpr(
            "*", f"({' + '.join(RATIO_COLUMNS)}) / {len(RATIO_COLUMNS)} AS mean"
        )
        # The mean > 0 check prevents negative minutes from turning a contribution of 0 into -0.0.
        .selectExpr(
            "* EXCEPT (mean)",
            f"if({is_scored} AND mean > 0, {weighted_mean}, 0) AS contribution",
        )
        .selectExpr(
            "*",
            f"if({is_scored} AND abs({net_score}) > {_ROUNDING_EPSILON}, {net_score}, 0) AS performance",
        )
    )


def compute_archive_metrics(
    events: DataFrame, records: DataFrame, options: FormulaOptions = STANDARD_FORMULAS
) -> DataFrame:
    """Run `compute_player_match_metrics` directly on archived events and match records."""
    return compute_player_match_metrics(
        aggregate_player_match_counters(events),
        minutes_played(deduplicate_records(records)),
        options,
    )


def season_aggregates() -> list[Column]:
    """Return aggregate expressions for a player's season: counts, and means with all matches weighted equally."""
    return [
        count("*").alias("matches"),
        F.sum("fouls").alias("fouls"),
        F.sum("own_goal").alias("own_goals"),
        avg("pass_accuracy").alias("pass_accuracy"),
        avg("shot_effectiveness").alias("shot_effectiveness"),
    ]
