"""Queries that route and answer requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.jobs import answers
from triptych.jobs.run_book import run_book
from triptych.operators import age_model, lookups, predictions
from triptych.operators.requests import ROUTES, filter_by_route, route_requests
from triptych.plans import archive
from triptych.sources.request_files import read_requests
from triptych.sources.storage import materialize, create_scratch_dir
from triptych.sources.tables import load, get_table_path
from triptych.streaming.answers import (
    follow_lookups,
    follow_predictions,
    read_streamed_answers,
)

_OVERVIEW = [
    "request_id",
    "route",
    "accepted",
    "status",
    "player_id",
    "match_id",
    "pass_accuracy",
    "response",
]
_LOOKUP = [
    "request_id",
    "route",
    "status",
    "player_id",
    "fouls",
    "pass_accuracy",
    "match_id",
    "winner",
]
_SIDE_FIGURES = ["players1", "players2", "strength1", "strength2", "chance1", "chance2"]
_PREDICTION = [
    "request_id",
    "team1_name",
    "team2_name",
    "valid",
    "status",
    *_SIDE_FIGURES,
]


def _load_routed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_requests(
        read_requests(spark, get_table_path(data_dir, "request_files"))
    )


def _dimension_paths(data_dir: str) -> dict[str, str]:
    return {
        "players_path": get_table_path(data_dir, "players"),
        "teams_path": get_table_path(data_dir, "teams"),
    }


def request_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's route and query parameters."""
    return _load_routed_requests(spark, data_dir).drop("team1", "team2")


def lineup_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the names in each prediction request to player records."""
    return predictions.resolve_lineups(
        _load_routed_requests(spark, data_dir), load(spark, data_dir, "players")
    )


def lineup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested lineup against the formation rule."""
    return predictions.validate_lineups(
        _load_routed_requests(spark, data_dir), load(spark, data_dir, "players")
    )


def lineup_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched or ambiguous player names in requests, which silently change a lineup's size."""
    return predictions.audit_names(
        _load_routed_requests(spark, data_dir), load(spark, data_dir, "players")
    )


def _build_rated_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    players = load(spark, data_dir, "players")
    form = materialize(archive.build_player_form(spark, data_dir))
    return predictions.rate_lineups(
        _load_routed_requests(spark, data_dir),
        players,
        form,
        age_model.fit_age_models(form, players),
    )


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' strengths for each valid prediction request from individual player stats."""
    return predictions.get_team_strengths(_build_rated_lineups(spark, data_dir))


def win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win chances without clustering, under both the penalized and plain age models."""
    chances = predictions.with_win_chances(_build_rated_lineups(spark, data_dir))
    return chances.select("request_id", "model", "status", "chance1", "chance2")


def match_lookup_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the exact match for each match request by the team names in its label."""
    teams = load(spark, data_dir, "teams")
    return lookups.find_matches_by_label(
        _load_routed_requests(spark, data_dir), archive.records(spark, data_dir), teams
    )


def _answer_requests(spark: SparkSession, data_dir: str, *routes: str) -> DataFrame:
    tables = archive.run_clustering_job(spark, data_dir)
    requests_path = get_table_path(data_dir, "request_files")
    output_dir = tables.path("replies")
    return answers.answer_requests(
        spark,
        requests_path,
        tables.root,
        output_dir,
        routes=routes,
        **_dimension_paths(data_dir),
    )


def win_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each prediction request using the clustering job's predictions table."""
    return filter_by_route(
        _answer_requests(spark, data_dir, "predict"), "predict"
    ).select(_PREDICTION)


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's response or error status, using the match archive."""
    return _answer_requests(spark, data_dir, *ROUTES.values()).select(_OVERVIEW)


def feed_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's response or error status, using only match data from the live feed."""
    input_paths = [
        get_table_path(data_dir, name)
        for name in ("feed_lines", "request_files", "players", "teams")
    ]
    return run_book(spark, *input_paths, create_scratch_dir(spark)).select(_OVERVIEW)


def stream_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer streamed player and match requests using the match archive."""
    tables = archive.run_ingest(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    requests_path = get_table_path(data_dir, "request_files")
    follow_lookups(
        spark, requests_path, tables.root, output_dir, **_dimension_paths(data_dir)
    ).awaitTermination()
    return read_streamed_answers(spark, output_dir).select(_LOOKUP)


def stream_win_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each streamed prediction request using the feed data available when it is processed."""
    output_dir = create_scratch_dir(spark)
    input_paths = [
        get_table_path(data_dir, name)
        for name in ("feed_lines", "request_files", "players")
    ]
    follow_predictions(spark, *input_paths, output_dir).awaitTermination()
    return read_streamed_answers(spark, output_dir).select(
        *_PREDICTION, "model_version"
    )
