"""Batch job that answers a directory of requests using the stored tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from triptych.jobs.season import score_ingested_matches
from triptych.jobs.season_tables import SeasonTables
from triptych.operators import lookups, predictions
from triptych.operators.age_model import PENALTIES, SEASON_END, AgeModel, fit_age_model
from triptych.operators.metrics import season_aggregates
from triptych.operators.requests import ROUTES, route_requests
from triptych.session import run_concurrently
from triptych.sources.request_files import (
    read_requests,
    write_responses,
    write_unanswered,
)
from triptych.sources.storage import materialize, write_atomically, require_absent

log = logging.getLogger(__name__)


def build_player_answers(
    tables: SeasonTables, players_path: str | None, multi_line: bool = False
) -> DataFrame:
    """Build the response for each player name from the predictions table, falling back to the ingest tables."""
    if tables.has("predictions"):
        totals_df = tables.read("predictions")
    else:
        totals_df = (
            score_ingested_matches(tables)
            .groupBy("player_id")
            .agg(*season_aggregates())
        )
    return lookups.build_responses_by_name(
        tables.read_dimension("players", players_path, multi_line), totals_df
    )


def build_match_answers(
    tables: SeasonTables, teams_path: str | None, multi_line: bool = False
) -> DataFrame:
    """Build the response for each date from the latest profile of each match."""
    return lookups.build_responses_by_date(
        tables.current_profiles(),
        tables.read_dimension("teams", teams_path, multi_line),
    )


def publish_answers(
    answers_df: DataFrame, path: str, model: AgeModel | None = None
) -> None:
    """Write the response directory atomically.

    It contains ``responses`` (JSON), the statuses of ``unanswered`` requests (JSON), ``answers`` (both combined
    as a Parquet table), and the ``rating_model`` used for any predictions, with its RMSE and R squared.
    """
    spark = answers_df.sparkSession

    def write_outputs(output_dir: str) -> None:
        answers_df.write.parquet(f"{output_dir}/answers")
        written_df = spark.read.schema(answers_df.schema).parquet(
            f"{output_dir}/answers"
        )
        writers = [
            lambda: write_responses(written_df, f"{output_dir}/responses"),
            lambda: write_unanswered(written_df, f"{output_dir}/unanswered"),
        ]
        if model is not None:
            report_df = spark.range(0, 1, numPartitions=1).select(
                lit(json.dumps(asdict(model), default=str))
            )
            writers.append(lambda: report_df.write.text(f"{output_dir}/rating_model"))
        run_concurrently(spark, writers)

    write_atomically(spark, path, write_outputs)


def answer_requests(
    spark: SparkSession,
    request_path: str,
    table_root: str,
    response_path: str,
    *,
    players_path: str | None = None,
    teams_path: str | None = None,
    routes: Sequence[str] = tuple(ROUTES.values()),
    as_of: date = SEASON_END,
    penalty: float = PENALTIES["penalized"],
    csv: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Answer prediction, player and match requests, writing a response or a status for each.

    Players and teams are read from ``players`` and ``teams`` under the table root unless their paths are
    provided. ``routes`` restricts the job to the given request types and the tables they require. All
    predictions share one rating model, fitted with ages computed on ``as_of`` and the elastic-net
    ``penalty``. Set ``csv`` if the clustering job wrote its table as CSV with a header, and ``multi_line`` if
    quoted values in the player and team files may contain line breaks.
    """
    if unknown_routes := set(routes) - set(ROUTES.values()):
        raise ValueError(f"unknown routes: {sorted(unknown_routes)}")
    require_absent(spark, response_path)
    tables = SeasonTables(spark, table_root, csv)
    routed_df = materialize(route_requests(read_requests(spark, request_path)))
    responses_by_route, model = {}, None
    if "predict" in routes:
        players_df = tables.read_dimension("players", players_path, multi_line)
        form_df = tables.read("predictions")
        model = fit_age_model(form_df, players_df, as_of, penalty)
        log.info("rating model: RMSE %s, R squared %s", model.rmse, model.r2)
        responses_by_route["predict"] = predictions.answer_prediction_requests(
            routed_df, players_df, form_df, model
        )
    if "player" in routes:
        responses_by_route["player"] = lookups.answer_player_requests(
            routed_df, build_player_answers(tables, players_path, multi_line)
        )
    if "match" in routes:
        responses_by_route["match"] = lookups.answer_match_requests(
            routed_df, build_match_answers(tables, teams_path, multi_line)
        )
    publish_answers(
        lookups.union_responses(routed_df, **responses_by_route), response_path, model
    )
    return read_answers(spark, response_path)


def read_answers(spark: SparkSession, response_path: str) -> DataFrame:
    """Read the ``answers`` table from a response directory. Its schema depends on which routes were answered."""
    return spark.read.parquet(f"{response_path}/answers")
