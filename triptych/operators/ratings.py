"""Player ratings: the mean of the previous rating and the new performance, rounded to five decimals.

A player's matches are ordered by match id and then team id, not by date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    last,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from triptych.functions.arrays import once
from triptych.functions.numbers import round5
from triptych.operators.counters import APPEARANCE_KEY
from triptych.operators.metrics import season_aggregates
from triptych.operators.skew import find_hot_keys, join_dimension, with_row_number
from triptych.sources.storage import materialize

NEUTRAL_RATING = 0.5
BLOCK_ROWS = 16_384

# _RATING_BOUND exceeds the magnitude of any performance computed from bigint counters. Each match halves
# the difference between two ratings, so _MIN_BLOCK_ROWS matches reduce a difference of that size below 1e-5.
_RATING_BOUND = 1e40
_MIN_BLOCK_ROWS = 160
_CHUNK_ROWS = 64


def _blend_rating(rating: Column, performance: Column) -> Column:
    return round5((rating + performance) / 2)


def compute_match_ratings(
    metrics: DataFrame, prior: float = NEUTRAL_RATING
) -> DataFrame:
    """Add ``rating`` and ``rating_change``, computed independently for each match from the same prior."""
    rated_metrics = metrics.withColumn(
        "rating", _blend_rating(lit(prior), col("performance"))
    )
    return rated_metrics.withColumn("rating_change", round5(col("rating") - prior))


def compute_rated_metrics(metrics: DataFrame) -> DataFrame:
    """Select the `compute_match_ratings` columns needed for season totals, running ratings and chemistry."""
    metric_columns = [
        "fouls",
        "own_goal",
        "pass_accuracy",
        "shot_effectiveness",
        "performance",
        "rating",
        "rating_change",
    ]
    return compute_match_ratings(metrics).select(*APPEARANCE_KEY, *metric_columns)


def last_appearance_aggregate() -> Column:
    """Return an aggregate expression for the ``match_id``, ``team_id`` and ``rating`` of a player's last match."""
    return F.max(struct("match_id", "team_id", "rating"))


def final_ratings(ratings: DataFrame) -> DataFrame:
    """Return the match id, team id and rating of each player's last rated match."""
    return (
        ratings.groupBy("player_id")
        .agg(last_appearance_aggregate().alias("last"))
        .select("player_id", "last.*")
    )


def player_totals(rated_metrics: DataFrame) -> DataFrame:
    """Compute each player's season metrics and final rating in one pass over the `compute_rated_metrics` output."""
    return rated_metrics.groupBy("player_id").agg(
        *season_aggregates(), last_appearance_aggregate()["rating"].alias("rating")
    )


def compute_running_ratings(
    metrics: DataFrame, prior: float = NEUTRAL_RATING, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute each player's running rating after every match, with ``appearance`` as the sequence number."""
    # Appending to an array copies it, so keep arrays short: scan each block by chunk, then each chunk by match.
    offsets = sequence(lit(1), size("matches"), lit(_CHUNK_ROWS))
    chunks = transform(offsets, lambda offset: F.slice("matches", offset, _CHUNK_ROWS))
    blocks = _split_history_into_blocks(metrics, prior, block_rows).withColumn(
        "matches", chunks
    )
    rating_updates = _explode_running_ratings(
        _explode_running_ratings(blocks, _fold_matches, "stretch"),
        _update_rating,
        "position",
    )
    appearance = (
        col("block") * block_rows + col("stretch") * _CHUNK_ROWS + col("position") + 1
    )
    return rating_updates.select(
        "matches.match_id",
        "player_id",
        "matches.team_id",
        appearance.alias("appearance"),
        col("end").alias("rating"),
        round5(col("end") - col("start")).alias("rating_change"),
    )


def compute_final_ratings(
    metrics: DataFrame, prior: float = NEUTRAL_RATING, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each player's number of ``matches`` and last running rating (see `compute_running_ratings`)."""
    block_end_ratings = _split_history_into_blocks(metrics, prior, block_rows).select(
        "player_id",
        "block",
        size("matches").alias("size"),
        _fold_matches(col("start")).alias("end"),
    )
    return block_end_ratings.groupBy("player_id").agg(
        F.sum("size").alias("matches"), max_by("end", "block").alias("rating")
    )


def _update_rating(rating: Column, match: Column) -> Column:
    return _blend_rating(rating, match["performance"])


def _fold_matches(rating: Column, matches: Column | str = "matches") -> Column:
    return aggregate(matches, rating, _update_rating)


def _explode_running_ratings(
    df: DataFrame, update_fn: Callable[[Column, Column], Column], position_col: str
) -> DataFrame:
    """Explode the ``matches`` array, adding the rating before (``start``) and after (``end``) each element."""

    def append_next_rating(ratings: Column, item: Column) -> Column:
        return concat(ratings, array(update_fn(element_at(ratings, -1), item)))

    start_ratings = col("ratings")
    end_ratings = F.slice("ratings", 2, size("matches"))
    items = arrays_zip(
        "matches", start_ratings.alias("start"), end_ratings.alias("end")
    )
    return (
        df.withColumn(
            "ratings", once(aggregate("matches", array("start"), append_next_rating))
        )
        .select("*", posexplode(items).alias(position_col, "item"))
        .drop("matches", "start", "end", "ratings")
        .filter(col("item.end").isNotNull())
        .select("*", "item.*")
        .drop("item")
    )


def _split_history_into_blocks(
    metrics: DataFrame, prior: float, block_rows: int
) -> DataFrame:
    """Split each player's history into blocks of at most ``block_rows`` ``matches``, each with its ``start`` rating.

    Most players fit in one block. The placeholder player appears in nearly every match and is a hot key.
    """
    if block_rows < _MIN_BLOCK_ROWS:
        raise ValueError(
            f"block_rows must be at least {_MIN_BLOCK_ROWS}, not {block_rows}"
        )
    history = materialize(metrics.select(*APPEARANCE_KEY, "performance"))
    matches = sort_array(
        collect_list(struct("match_id", "team_id", "performance"))
    ).alias("matches")
    single_block_exprs = [
        matches,
        lit(0).cast("bigint").alias("block"),
        lit(float(prior)).alias("start"),
    ]
    hot_keys = find_hot_keys(history, "player_id", block_rows)
    if hot_keys is None:
        return history.groupBy("player_id").agg(*single_block_exprs)

    single_blocks = (
        join_dimension(history, hot_keys, "player_id", "left_anti")
        .groupBy("player_id")
        .agg(*single_block_exprs)
    )
    hot_history = join_dimension(history, hot_keys, "player_id", "left_semi")
    numbered = with_row_number(
        hot_history, ["player_id"], ["match_id", "team_id"], "appearance"
    )
    hot_blocks = numbered.groupBy(
        "player_id", expr(f"(appearance - 1) div {block_rows}").alias("block")
    ).agg(matches)
    return single_blocks.unionByName(
        _with_start_ratings(materialize(hot_blocks), prior)
    )


def _with_start_ratings(blocks: DataFrame, prior: float) -> DataFrame:
    """Add the exact ``start`` rating of every block without a sequential scan of the history.

    The rating update is monotonic and halves the difference between two ratings. A full block therefore
    ends on one of at most two adjacent values, whatever its start: those computed from the lower and the
    upper bound. The next block is evaluated from both candidates. If the results are equal, its end rating
    is known. Otherwise low maps to low and high to high, so the last known choice is forward-filled, as
    in carry propagation. Only that flag, one per block, is processed by a window function.
    """
    join_keys = ["player_id", "block"]
    next_block = (col("block") + 1).alias("block")
    end_bounds = [
        _fold_matches(lit(bound)) for bound in (-_RATING_BOUND, _RATING_BOUND)
    ]
    candidates = blocks.select(
        "player_id", next_block, end_bounds[0].alias("low"), end_bounds[1].alias("high")
    )
    blocks_with_candidates = blocks.join(candidates, join_keys, "left").fillna(
        float(prior), ["low", "high"]
    )

    end_from_low = _fold_matches(col("low"))
    end_from_high = _fold_matches(col("high"))
    outcomes = blocks_with_candidates.select(
        *join_keys,
        "low",
        "high",
        when(end_from_low == end_from_high, end_from_low > end_bounds[0]).alias(
            "ends_high"
        ),
    )
    preceding_window = (
        Window.partitionBy("player_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_high = last("ends_high", ignorenulls=True).over(preceding_window)
    start_rating = when(starts_high, col("high")).otherwise(col("low"))
    return blocks.join(
        outcomes.select(*join_keys, start_rating.alias("start")), join_keys
    )
