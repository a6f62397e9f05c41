"""Queries that fit or apply the player clustering and age models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.jobs.predictions import (
    STORE_TABLES,
    fit_predictions,
    load_model,
    refresh_predictions,
)
from triptych.jobs.refresh import merge_feed, store_archive
from triptych.operators import (
    age_model,
    chemistry,
    clustering,
    feed,
    predictions,
    ratings,
)
from triptych.plans import archive
from triptych.plans.players import final_ratings, player_totals
from triptych.sources.storage import materialize, save_table, create_scratch_dir
from triptych.sources.tables import load, get_table_path

CLUSTER_COUNTS = range(2, 9)


def player_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job and return its predictions table: each player's cluster, rating and chemistry."""
    return archive.run_clustering_job(spark, data_dir).read("predictions")


def predictions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters on the archive, merge the feed and refresh the predictions table without refitting."""
    store_root = create_scratch_dir(spark)
    model_root = create_scratch_dir(spark)
    store_archive(spark, data_dir, store_root, tables=STORE_TABLES)
    old_clusters = fit_predictions(spark, store_root, model_root).selectExpr(
        "player_id", "cluster AS old_cluster"
    )
    merge_feed(spark, get_table_path(data_dir, "feed_lines"), store_root)
    refreshed = refresh_predictions(spark, store_root, model_root)
    model = load_model(spark, model_root)
    *base_cols, cluster_col, rating_col, chemistry_col = refreshed.columns
    centre_cols = [
        model.centre(feature).alias(f"centre_{feature}") for feature in model.features
    ]
    joined = refreshed.join(old_clusters, "player_id", "left")
    return joined.select(
        *base_cols, "old_cluster", cluster_col, rating_col, chemistry_col, *centre_cols
    )


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre, size and dispersion of each of the five default player clusters."""
    totals = materialize(player_totals(spark, data_dir))
    return clustering.fit_clustering(totals).describe(totals)


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into five playing-style clusters, using standardised features that exclude the player id."""
    return clustering.cluster_by_style(player_totals(spark, data_dir))


def cluster_count_selection(
    spark: SparkSession, data_dir: str, assignments_path: str | None = None
) -> DataFrame:
    """Save the style cluster assignments for k = 2 to 8 and compare them by dispersion and silhouette score."""
    scores = clustering.compute_style_scores(player_totals(spark, data_dir))
    assignments = clustering.assign_clusters_per_k(
        scores, clustering.STYLE_SCORE_COLUMNS, CLUSTER_COUNTS
    )
    saved_assignments = save_table(
        assignments, assignments_path or f"{create_scratch_dir(spark)}/assignments"
    )
    return clustering.compare_cluster_counts(
        saved_assignments, clustering.STYLE_SCORE_COLUMNS
    )


def cold_start_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player ratings and chemistry, imputed from same-role peers for players with few matches."""
    rated_metrics = materialize(archive.build_rated_metrics(spark, data_dir))
    pairs = chemistry.pair_chemistry(chemistry.match_chemistry(rated_metrics))
    imputed = clustering.fill_cold_start_by_role(
        ratings.player_totals(rated_metrics), pairs, load(spark, data_dir, "players")
    )
    return imputed.select(
        "player_id", "peer_group", "matches", "cold_start", "rating", "chemistry"
    )


def _build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_model.build_training_set(
        final_ratings(spark, data_dir), load(spark, data_dir, "players")
    )


def rating_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress final rating on squared age, with and without the default regularisation penalty."""
    return age_model.fit_linear_models(_build_training_set(spark, data_dir))


def rating_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the age regression on the clustering job's ratings, giving the model used for win predictions."""
    form = archive.run_clustering_job(spark, data_dir).read("predictions")
    return age_model.fit_linear_models(
        age_model.build_training_set(form, load(spark, data_dir, "players"))
    )


def predicted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's rating from age and flag those below the retirement threshold."""
    players = load(spark, data_dir, "players")
    return age_model.predict_ratings(
        players, age_model.fit_age_models(final_ratings(spark, data_dir), players)
    )


def rating_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age model's cross-validation error for five regularisation penalties."""
    return age_model.cross_validate(_build_training_set(spark, data_dir))


def win_chance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest win predictions trained on the archive against the results of new matches in the feed."""
    players = load(spark, data_dir, "players")
    form = materialize(archive.build_player_form(spark, data_dir))
    model = age_model.fit_age_model(form, players, penalty=age_model.PENALTIES["plain"])
    feed_records = feed.get_latest_records(
        feed.parse_records(load(spark, data_dir, "feed_lines"))
    )
    holdout_records = feed_records.join(
        archive.records(spark, data_dir), "match_id", "left_anti"
    )
    return predictions.backtest(holdout_records, players, form, model)
