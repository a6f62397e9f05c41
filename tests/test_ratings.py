"""Tests for match metrics, player ratings and chemistry."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from tests import by_hand
from tests.building import event, create_df, with_sequence_numbers, record, side
from tests.comparing import assert_rows_equal, settings, run_sql
from triptych.operators import chemistry, metrics, ratings
from triptych.plans import players as queries
from triptych.plans import players_sql

_PERFORMANCE_SCHEMA = (
    "match_id bigint, player_id bigint, team_id bigint, performance double"
)
_RATING_CHANGE_SCHEMA = (
    "match_id bigint, player_id bigint, team_id bigint, rating_change double"
)

# Three passes, three duels, a scored penalty and a missed one, three shots and a foul.
_BUSY_MATCH_EVENTS = [
    (8, 1801),
    (8, 1801, 302),
    (8, 1802, 302),
    (1, 703),
    (1, 702),
    (1, 701),
    (3, 1801, 101),
    (3, 1802),
]
_BUSY_MATCH_EVENTS += [(10, 1801, 101), (10, 1801), (10, 1802), (2,)]


def _score_sample_matches(spark, formulas=metrics.STANDARD_FORMULAS):
    """Compute metrics for three matches: all sample events, only a pass and a foul, and all events in 45 minutes."""
    events_by_match = {
        1: _BUSY_MATCH_EVENTS,
        2: [(8, 1801), (2,)],
        3: _BUSY_MATCH_EVENTS,
    }
    events = with_sequence_numbers(
        event(match_id, 5, 7, *spec, sub=35)
        for match_id, specs in events_by_match.items()
        for spec in specs
    )
    records = create_df(
        spark, [record(3, side(7, [5], [6], [(6, 5, 45)]))], "match_records"
    )
    return metrics.compute_archive_metrics(
        create_df(spark, events, "match_events"), records, formulas
    )


def test_standard_formulas(spark):
    assert_rows_equal(
        _score_sample_matches(spark).select(
            "match_id", "minutes", *metrics.RATIO_COLUMNS, "contribution", "performance"
        ),
        [
            (1, 90, 6 / 7, 0.5, 1.0, 0.75, 0.815625, 0.765625),
            (2, 90, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            (3, 45, 6 / 7, 0.5, 1.0, 0.75, 87 / 224, 87 / 224 - 0.05),
        ],
    )


def test_corrected_formulas(spark):
    assert_rows_equal(
        _score_sample_matches(spark, metrics.CORRECTED_FORMULAS).select(
            "match_id", "pass_accuracy", "shot_effectiveness", "performance"
        ),
        [(1, 4 / 7, 0.5, 0.625), (2, 1.0, 0.0, 0.2125), (3, 4 / 7, 0.5, 9 / 28 - 0.05)],
    )


def test_match_ratings_use_neutral_baseline_and_running_ratings_use_previous_rating(
    spark,
):
    performances = create_df(
        spark, [(2, 5, 7, 0.0), (1, 5, 7, 0.765625)], _PERFORMANCE_SCHEMA
    )
    per_match_df = ratings.compute_match_ratings(performances)
    running_df = ratings.compute_running_ratings(performances)
    assert_rows_equal(
        per_match_df.select("match_id", "rating", "rating_change"),
        [(1, 0.63281, 0.13281), (2, 0.25, -0.25)],
    )
    assert_rows_equal(
        running_df.select("match_id", "rating", "rating_change"),
        [(1, 0.63281, 0.13281), (2, 0.31641, -0.3164)],
    )
    assert_rows_equal(ratings.final_ratings(per_match_df), [(5, 2, 7, 0.25)])


def test_blockwise_ratings_match_sequential_reference_for_long_histories(spark):
    rng = Random(1)
    histories = {
        0: [rng.uniform(-1, 2) for _ in range(1000)],
        1: [rng.random() for _ in range(160)],
        2: [rng.random() for _ in range(161)],
        # With half-up rounding, a rating converging to 0.3 from above stays at 0.30001, while one converging
        # from below reaches 0.3. No fixed lookback window can distinguish these two histories.
        3: [1.0] + [0.3] * 800,
        4: [-1.0] + [0.3] * 800,
        5: [0.3] * 400 + [0.0] + [0.3] * 400 + [1e6] + [0.3] * 400,
    }
    rows, expected = [], []
    for player_id, performances in histories.items():
        for index, (performance, rating) in enumerate(
            zip(performances, by_hand.running_ratings(performances))
        ):
            rows.append((index // 2, player_id, index % 2, performance))
            expected.append((player_id, index + 1, rating))
    rng.shuffle(rows)
    history_df = create_df(spark, rows, _PERFORMANCE_SCHEMA)
    final_by_player = {row[0]: row for row in expected}
    assert (final_by_player[3][2], final_by_player[4][2]) == (0.30001, 0.3)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        running_df = ratings.compute_running_ratings(history_df, block_rows=160)
        assert_rows_equal(
            running_df.select("player_id", "appearance", "rating"), expected
        )
    assert_rows_equal(
        ratings.compute_final_ratings(history_df, block_rows=160),
        final_by_player.values(),
    )


def test_chemistry_rewards_same_sign_changes_for_teammates_and_opposite_for_opponents(
    spark,
):
    cases = [
        (0.1, 0.2, 0.65),
        (-0.1, -0.2, 0.65),
        (0.1, -0.2, 0.35),
        (0.0, 0.2, 0.4),
        (0.0, 0.0, 0.5),
    ]
    rows, expected = [], []
    for match_id, (change1, change2, teammate_coef) in enumerate(cases, start=1):
        rows += [
            (match_id, 1, 7, change1),
            (match_id, 2, 7, change2),
            (-match_id, 1, 7, change1),
            (-match_id, 2, 8, change2),
        ]
        expected += [
            (match_id, 1, 2, True, teammate_coef),
            (-match_id, 1, 2, False, 1 - teammate_coef),
        ]
    assert_rows_equal(
        chemistry.match_chemistry(create_df(spark, rows, _RATING_CHANGE_SCHEMA)),
        expected,
    )


@pytest.mark.parametrize("players_per_tile", [1, 7, chemistry.PLAYERS_PER_TILE])
def test_each_identified_player_pair_appears_once_per_match_for_any_tile_size(
    spark, players_per_tile
):
    rosters = {1: range(-3, 40), 2: [0, 1, 3, 12, 23], 3: [5], 4: [0]}
    rows = [
        (match_id, player_id, player_id % 2, 0.1)
        for match_id, roster in rosters.items()
        for player_id in roster
    ]
    duplicate_player_row = (1, 2, 9, -0.4)
    changes_df = create_df(spark, [*rows, duplicate_player_row], _RATING_CHANGE_SCHEMA)
    expected = [
        (
            match_id,
            player1,
            player2,
            player1 % 2 == player2 % 2,
            0.6 if player1 % 2 == player2 % 2 else 0.4,
        )
        for match_id, roster in rosters.items()
        for player1, player2 in combinations(sorted(set(roster) - {0}), 2)
    ]
    assert_rows_equal(chemistry.match_chemistry(changes_df, players_per_tile), expected)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_approx_rating_quantiles_are_within_one_percent_rank_error(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    statement = f"SELECT player_role, list(rating) FROM ({players_sql.MATCH_RATINGS}) NATURAL JOIN players GROUP BY ALL"
    ratings_by_role = dict(run_sql(statement, data_dir))
    estimates = queries.approx_rating_quantiles(spark, data_dir).collect()
    assert sorted(row.player_role for row in estimates) == ["DF", "FW", "GK", "MD"]
    for row in estimates:
        values = ratings_by_role[row.player_role]
        assert row.appearances == len(values)
        assert all(
            by_hand.is_near_quantile(row[f"p{percentile}"], values, percentile / 100)
            for percentile in (10, 50, 90)
        )
