"""Shared upstream steps for queries on the match archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.jobs import season
from triptych.jobs.season_tables import SeasonTables
from triptych.operators import chemistry, metrics, ratings, sheets
from triptych.sources.storage import materialize, create_scratch_dir
from triptych.sources.tables import load, load_archive


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated match records."""
    return sheets.deduplicate_records(load(spark, data_dir, "match_records"))


def build_metrics(
    spark: SparkSession,
    data_dir: str,
    formulas: metrics.FormulaOptions = metrics.STANDARD_FORMULAS,
) -> DataFrame:
    """Compute the metrics for each appearance."""
    return metrics.compute_archive_metrics(*load_archive(spark, data_dir), formulas)


def build_rated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each appearance's rating along with the metrics that are aggregated into season totals."""
    return ratings.compute_rated_metrics(build_metrics(spark, data_dir))


def build_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season stats, final rating and chemistry in a single pass over the events."""
    return chemistry.compute_player_form(
        materialize(build_rated_metrics(spark, data_dir))
    )


def run_ingest(spark: SparkSession, data_dir: str) -> SeasonTables:
    """Ingest the tables that downstream jobs need into a scratch directory."""
    root = create_scratch_dir(spark)
    season.ingest_archive(
        spark, data_dir, root, tables=["counters", "match_profiles", "minutes"]
    )
    return SeasonTables(spark, root)


def run_metrics_job(spark: SparkSession, data_dir: str) -> SeasonTables:
    """Run the ingest and metrics jobs in a scratch directory."""
    tables = run_ingest(spark, data_dir)
    season.compute_metrics(spark, tables.root, tables.root)
    return tables


def run_clustering_job(spark: SparkSession, data_dir: str) -> SeasonTables:
    """Run the ingest, metrics and clustering jobs in a scratch directory."""
    tables = run_metrics_job(spark, data_dir)
    season.cluster_players(spark, tables.root, tables.root)
    return tables
