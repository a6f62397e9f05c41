"""Streaming jobs that answer incoming requests. Each micro-batch writes its own response directory."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from triptych.jobs.answers import (
    build_match_answers,
    build_player_answers,
    publish_answers,
    read_answers,
)
from triptych.jobs.season_store import SeasonStore
from triptych.jobs.season_tables import SeasonTables
from triptych.operators import clustering, lookups, predictions
from triptych.operators.age_model import SEASON_END, fit_age_model
from triptych.operators.requests import filter_by_route, route_requests
from triptych.session import run_concurrently
from triptych.sources.csv_files import read_input
from triptych.sources.storage import exists, materialize
from triptych.sources.streams import FILES_PER_BATCH, stream_lines, stream_requests
from triptych.sources.tables import repartition_if_needed
from triptych.streaming.runner import get_checkpoint_dir, start
from triptych.streaming.season import apply_batch


def read_streamed_answers(spark: SparkSession, response_root: str) -> DataFrame:
    """Read the answers from all micro-batches written so far."""
    return read_answers(spark, f"{response_root}/batch-*")


def follow_lookups(
    spark: SparkSession,
    request_path: str,
    table_root: str,
    response_root: str,
    *,
    players_path: str | None = None,
    teams_path: str | None = None,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Answer player and match requests from a snapshot of the stored tables taken at job startup."""
    tables = SeasonTables(spark, table_root)
    lookup_dfs = [
        build_player_answers(tables, players_path),
        build_match_answers(tables, teams_path),
    ]
    player_lookup_df, match_lookup_df = run_concurrently(
        spark, [partial(materialize, df) for df in lookup_dfs]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_dir = f"{response_root}/batch-{batch_id}"
        if not exists(spark, output_dir):
            routed_df = materialize(
                route_requests(repartition_if_needed(batch_df)).drop("team1", "team2")
            )
            player_answers_df = lookups.answer_player_requests(
                routed_df, player_lookup_df
            )
            match_answers_df = lookups.answer_match_requests(routed_df, match_lookup_df)
            publish_answers(
                lookups.union_responses(
                    routed_df, player=player_answers_df, match=match_answers_df
                ),
                output_dir,
            )

    requests_df = stream_requests(spark, request_path, files_per_batch)
    return start(
        requests_df,
        get_checkpoint_dir(response_root, "lookups"),
        process_batch,
        every_seconds,
    )


def follow_predictions(
    spark: SparkSession,
    feed_path: str,
    request_path: str,
    players_path: str,
    root: str,
    *,
    as_of: date = SEASON_END,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Answer prediction requests using all data received from the live feed so far.

    Both inputs are unioned into one stream, so a replayed batch sees the same matches and produces the same
    answers. ``root`` is a season store, optionally initialized from the archive. Totals and pair chemistry are
    updated on every batch. Clusters are refitted only when a request arrives and they are stale, and each answer
    includes the ``model_version`` that produced it. ``files_per_batch`` applies only to requests: every batch
    reads all pending feed files, so answers are never based on a partially processed backlog.
    """
    SeasonStore.create(spark, root, ["player_totals", "pair_chemistry"]).reserve_for(
        "follow_predictions"
    )
    feed_df = stream_lines(spark, feed_path, "feed_lines", files_per_batch=None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        output_dir = f"{root}/batch-{batch_id}"
        store = SeasonStore(session, root)
        lines_df = batch_df.filter(col("line_text").isNotNull()).select(feed_df.columns)
        if not lines_df.isEmpty():
            apply_batch(store, lines_df, batch_id)
        if exists(session, output_dir):
            return
        routed_df = materialize(
            filter_by_route(
                route_requests(repartition_if_needed(batch_df.dropna(subset="body"))),
                "predict",
            )
        )
        # Write the first batch even if it has no requests, so that readers always find a table.
        if batch_id > 0 and routed_df.isEmpty():
            return
        version = store.version()
        form_df = _load_or_fit_predictions(store, f"{root}/models/{version}")
        players_df = read_input(session, players_path, "players")
        age_model = fit_age_model(form_df, players_df, as_of)
        answers_df = predictions.answer_prediction_requests(
            routed_df, players_df, form_df, age_model
        )
        metadata_cols = {
            "route": lit("predict"),
            "model_version": lit(version).cast("bigint"),
        }
        publish_answers(answers_df.withColumns(metadata_cols), output_dir, age_model)

    combined_df = feed_df.unionByName(
        stream_requests(spark, request_path, files_per_batch), allowMissingColumns=True
    )
    return start(
        combined_df,
        get_checkpoint_dir(root, "predictions"),
        process_batch,
        every_seconds,
    )


def _load_or_fit_predictions(store: SeasonStore, model_root: str) -> DataFrame:
    """Return the predictions table under ``model_root``. If it is missing, build it by clustering the store's players."""
    model_tables = SeasonTables(store.spark, model_root)
    if not model_tables.has("predictions"):
        totals_df = materialize(
            store.read("player_totals").select(clustering.STANDARD_FEATURES)
        )
        clusters = clustering.fit_clustering(totals_df)
        model_tables.write(
            "predictions",
            clustering.fill_cold_start_by_cluster(
                totals_df, store.read("pair_chemistry"), clusters
            ),
        )
    return model_tables.read("predictions")
