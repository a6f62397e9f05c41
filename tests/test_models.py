"""Tests for player clustering, cold-start imputation and the age regression model."""

from __future__ import annotations

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tests import by_hand
from tests.building import create_df, player
from tests.comparing import assert_rows_equal, run_sql
from triptych.operators import age_model, clustering
from triptych.plans import models as queries
from triptych.plans import players_sql

parametrize_datasets = pytest.mark.parametrize("data", ["sample_data", "odd_data"])


def _query_totals(
    data_dir: str, columns: list[str], condition: str = "true"
) -> np.ndarray:
    statement = f"SELECT {', '.join(columns)} FROM ({players_sql.PLAYER_TOTALS}) WHERE {condition} ORDER BY player_id"
    return np.array(run_sql(statement, data_dir), dtype=float)


def _standardized_style_features(data_dir: str) -> np.ndarray:
    features = _query_totals(data_dir, clustering.STYLE_FEATURES, "player_id <> 0")
    return (features - features.mean(axis=0)) / features.std(axis=0)


@parametrize_datasets
def test_centroids_converge_and_report_cluster_size_and_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    centroids = sorted(queries.cluster_centres(spark, data_dir).collect())
    points = _query_totals(data_dir, clustering.STANDARD_FEATURES)
    distances = by_hand.squared_distances(
        points, np.array([row[3:] for row in centroids])
    )
    nearest = distances.argmin(axis=1)
    errors = distances.min(axis=1)
    assert [row[:3] for row in centroids] == [
        (
            cluster,
            (nearest == cluster).sum(),
            pytest.approx(errors[nearest == cluster].sum()),
        )
        for cluster in range(5)
    ]
    assert by_hand.squared_error(points, nearest) > 0.98 * errors.sum()


@parametrize_datasets
def test_style_cluster_inertia_is_close_to_best_of_ten_fits(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = sorted(queries.player_style_clusters(spark, data_dir).collect())
    points = _standardized_style_features(data_dir)
    clusters = np.array([row.cluster for row in rows])
    assert np.array([row[1:-1] for row in rows]) == pytest.approx(points)
    assert set(clusters) == set(range(5))
    assert by_hand.nearest_centroid_fraction(points, clusters) >= 0.9
    assert by_hand.squared_error(points, clusters) <= 1.5 * by_hand.best_kmeans_inertia(
        points, 5
    )


@parametrize_datasets
def test_cluster_count_scores_match_persisted_assignments(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    scores = sorted(
        queries.cluster_count_selection(
            spark, data_dir, f"{tmp_path}/assignments"
        ).collect()
    )
    assignments = (
        spark.read.parquet(f"{tmp_path}/assignments").orderBy("player_id").collect()
    )
    points = _standardized_style_features(data_dir)
    assert [(row.k, row.players) for row in scores] == [
        (k, len(points)) for k in range(2, 9)
    ]
    for score in scores:
        clusters = np.array([row.cluster for row in assignments if row.k == score.k])
        assert score.squared_error == pytest.approx(
            by_hand.squared_error(points, clusters)
        )
        assert score.squared_error <= 1.75 * by_hand.best_kmeans_inertia(
            points, score.k
        )
        assert score.silhouette == pytest.approx(by_hand.silhouette(points, clusters))
        assert by_hand.nearest_centroid_fraction(points, clusters) >= 0.9
    assert [row for row in scores if row.chosen] == [
        max(scores, key=lambda row: row.silhouette)
    ]


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    points = create_df(
        spark,
        [(player_id, float(player_id % 3)) for player_id in range(30)],
        "player_id bigint, x double",
    )
    assert sorted(clustering.fit_clustering(points, ["x"]).centres) == [
        [0.0],
        [1.0],
        [2.0],
    ]
    assert_rows_equal(
        clustering.assign_clusters_per_k(points, ["x"], [2, 3, 4])
        .select("k")
        .distinct(),
        [(2,), (3,)],
    )


def test_seeded_clustering_is_independent_of_row_order_and_partitioning(spark):
    rng = Random(1)
    rows = [(player_id, rng.random(), rng.random()) for player_id in range(300)]
    schema = "player_id bigint, x double, y double"
    ordered_df = create_df(spark, rows, schema)
    shuffled_df = create_df(spark, rows[::-1], schema).repartition(7)
    assert clustering.fit_clustering(
        ordered_df, ["x", "y"]
    ) == clustering.fit_clustering(shuffled_df, ["x", "y"])


@pytest.mark.parametrize(
    ("matches", "filled"), [(4, (True, 0.3, 0.7)), (5, (False, 0.9, 0.5))]
)
def test_cold_start_imputes_from_cluster_only_below_min_matches(spark, matches, filled):
    player_rows = [
        (player_id, matches, 0.9, cluster, 0.3)
        for player_id, cluster in {1: 0, 2: 0, 3: 0, 4: 1, 5: 1}.items()
    ]
    players = create_df(
        spark,
        player_rows,
        "player_id bigint, matches bigint, rating double, cluster int, group_rating double",
    )
    pairs = create_df(
        spark,
        [(1, 2, 0.6), (2, 3, 0.8), (2, 4, 0.1)],
        "player1 bigint, player2 bigint, coef double",
    )
    result = clustering.fill_cold_start(players, pairs, "cluster").filter(
        "player_id IN (2, 5)"
    )
    assert_rows_equal(
        result.select("player_id", "cold_start", "rating", "chemistry"),
        [(2, *filled), (5, *filled[:2], 0.0)],
    )


@pytest.mark.parametrize("penalty", [0.0, 0.03, 0.3, 3.0])
def test_closed_form_fit_matches_mllib_elastic_net(spark, penalty):
    rng = Random(1)
    rows = [
        (x := rng.uniform(300, 1500), 2 - x / 600 + rng.gauss(0, 0.3))
        for _ in range(200)
    ]
    training_df = create_df(spark, rows, "x double, y double")
    regression = LinearRegression(
        labelCol="y", maxIter=10, regParam=penalty, elasticNetParam=age_model.L1_RATIO
    )
    mllib_model = regression.fit(
        VectorAssembler(inputCols=["x"], outputCol="features").transform(training_df)
    )
    expected = (
        mllib_model.coefficients[0],
        mllib_model.intercept,
        mllib_model.summary.rootMeanSquaredError,
        mllib_model.summary.r2,
    )
    (actual,) = age_model.fit_linear_models(training_df, {"model": penalty}).collect()
    assert (actual.slope, actual.intercept, actual.rmse, actual.r2) == pytest.approx(
        expected, rel=1e-5, abs=1e-9
    )


def test_constant_age_or_rating_gives_zero_slope(spark):
    rows = [("age", 0.1, y) for y in (0.0, 0.0, 0.75)] + [
        ("rating", x, 0.1) for x in (1.0, 2.0, 4.0)
    ]
    training_df = create_df(spark, rows, "constant string, x double, y double")
    models_df = age_model.fit_linear_models(
        training_df, {"plain": 0}, by=["constant"]
    ).select("constant", "slope", "intercept", "r2")
    assert_rows_equal(models_df, [("age", 0.0, 0.25, 0.0), ("rating", 0.0, 0.1, None)])


def test_players_predicted_below_rating_threshold_are_flagged_retired(spark):
    model = age_model.AgeModel(date(2003, 1, 1), players=2, slope=-0.1, intercept=0.5)
    birth_dates = {1: date(2002, 1, 1), 2: date(2001, 1, 1), 3: None}
    players = create_df(
        spark,
        [
            player(player_id, None, born=birth_date)
            for player_id, birth_date in birth_dates.items()
        ],
        "players",
    )
    predictions_df = age_model.predict_ratings(players, {"steep": model})
    assert_rows_equal(
        predictions_df, [(1, "steep", 1.0, 0.4, False), (2, "steep", 4.0, 0.1, True)]
    )
