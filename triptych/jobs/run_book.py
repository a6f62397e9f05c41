"""End-to-end football pipeline, from feed ingestion to responses."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from triptych.jobs.answers import answer_requests
from triptych.jobs.season import cluster_players, compute_metrics
from triptych.jobs.season_tables import SeasonTables
from triptych.operators.age_model import SEASON_END
from triptych.sources.streams import FILES_PER_BATCH
from triptych.streaming.ingest import ingest_feed

log = logging.getLogger(__name__)


def run_book(
    spark: SparkSession,
    feed_path: str,
    request_path: str,
    players_path: str,
    teams_path: str,
    root: str,
    *,
    as_of: date = SEASON_END,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the feed, compute the metrics, cluster the players and answer the requests, in that order.

    Each stage reads the tables that upstream stages wrote under ``root``. An interrupted run resumes from
    its incomplete stage. Each root belongs to a single run: feed files that arrive after the metrics are
    written require a run with a new root, and reusing a completed root raises ``FileExistsError``.
    """
    tables = SeasonTables(spark, root)
    if tables.has("replies"):
        raise FileExistsError(
            f"the run in {root} is finished; new feed files and requests need a new root"
        )
    if tables.has("player_metrics"):
        log.warning(
            "continuing from the metrics in %s; feed files that arrived since are not read",
            root,
        )
    else:
        ingest_feed(
            spark, feed_path, root, files_per_batch=files_per_batch
        ).awaitTermination()
    compute_metrics(spark, root, root, resume=True)
    cluster_players(spark, root, root, resume=True)
    return answer_requests(
        spark,
        request_path,
        root,
        tables.path("replies"),
        players_path=players_path,
        teams_path=teams_path,
        as_of=as_of,
    )
