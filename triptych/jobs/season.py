"""Football batch jobs: load the archive, compute player metrics and ratings, and cluster players."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from triptych.jobs.season_tables import SCHEMAS, SeasonTables
from triptych.operators import chemistry, clustering, counters, metrics, ratings, sheets
from triptych.operators.skew import join_dimension
from triptych.session import run_concurrently
from triptych.sources.csv_files import read_csv_by_header
from triptych.sources.storage import cached, create_directory, materialize
from triptych.sources.tables import load_archive

RECORD_TABLES = {
    "match_profiles": sheets.match_profiles,
    "player_goals": sheets.player_match_goals,
    "minutes": sheets.minutes_played,
}
INGEST_TABLES = ("counters", *RECORD_TABLES)
METRICS_TABLES = (
    "player_metrics",
    "rating_changes",
    "final_ratings",
    "match_chemistry",
)
CLUSTERING_TABLES = ("predictions", "cluster_centres")

# Archive rows must sort before any feed rows appended to the same tables.
_ARCHIVE_BATCH_ID = -1
_ARCHIVE_SEQ = -(2**63)

log = logging.getLogger(__name__)


def append_batch(
    tables: SeasonTables,
    names: Sequence[str],
    counters_df: DataFrame,
    records: DataFrame,
    batch: int,
) -> None:
    """Append a batch's partial counter sums and the rows derived from ``records`` to the named ingest tables."""

    def append_counters() -> None:
        if "counters" in names:
            tables.append("counters", counters_df, batch)

    run_concurrently(
        tables.spark,
        [append_counters, partial(_append_records, tables, names, records, batch)],
    )


def _append_records(
    tables: SeasonTables, names: Sequence[str], records: DataFrame, batch: int
) -> None:
    def append_table(name: str) -> None:
        if name in names:
            tables.append(name, RECORD_TABLES[name](records), batch)

    with cached(records):
        # Most small batches contain no match records; skip them to avoid writing empty files.
        if RECORD_TABLES.keys().isdisjoint(names) or records.count() == 0:
            return
        run_concurrently(
            tables.spark,
            [partial(append_table, "player_goals"), partial(append_table, "minutes")],
        )
        # Write profiles last: readers use them to find a match's latest record, so its other rows must exist first.
        append_table("match_profiles")


def create_ingest_tables(tables: SeasonTables, names: Sequence[str]) -> None:
    """Create directories for the named ingest tables so they can be read as empty before the first append."""
    if unknown_tables := set(names) - set(INGEST_TABLES):
        raise ValueError(f"unknown tables: {sorted(unknown_tables)}")
    for name in names:
        create_directory(tables.spark, tables.path(name))


def ingest_archive(
    spark: SparkSession,
    archive_dir: str,
    table_root: str,
    *,
    tables: Sequence[str] = INGEST_TABLES,
) -> None:
    """Load archived events and match records into the same tables that feed ingestion appends to."""
    ingest_tables = SeasonTables(spark, table_root)
    create_ingest_tables(ingest_tables, tables)
    if any(map(ingest_tables.is_compacted, tables)):
        raise ValueError(
            f"the archive has to be loaded before {table_root} is compacted"
        )
    events_df, records_df = load_archive(spark, archive_dir)
    sequenced_df = sheets.deduplicate_records(records_df).withColumn(
        "seq", lit(_ARCHIVE_SEQ)
    )
    append_batch(
        ingest_tables,
        tables,
        counters.aggregate_player_match_counters(events_df),
        sequenced_df,
        _ARCHIVE_BATCH_ID,
    )


def score_ingested_matches(
    tables: SeasonTables, formulas: metrics.FormulaOptions = metrics.STANDARD_FORMULAS
) -> DataFrame:
    """Merge the ingested partial sums and compute player metrics using minutes from each match's latest record."""
    totals_df = counters.sum_counters(tables.read("counters"))
    return metrics.compute_player_match_metrics(
        totals_df, tables.current_minutes(), formulas
    )


def compute_metrics(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    *,
    corrected: bool = False,
    carry_over: bool = False,
    csv_input: bool = False,
    csv: bool = False,
    single_file: bool = False,
    resume: bool = False,
) -> None:
    """Write player metrics, rating changes, final ratings and chemistry from the ingested counters and minutes.

    ``corrected`` uses the corrected formulas, and ``carry_over`` rates each match against the player's
    previous rating instead of the neutral one. ``csv_input`` reads the ingest tables as CSV with a header.
    ``csv`` writes CSV with a header, one file per table if ``single_file`` is set. Existing output raises an
    error unless ``resume`` is set, in which case only the missing tables are written.
    """
    output_tables = SeasonTables(spark, output_root, csv, single_file)
    if not resume:
        output_tables.require_absent(*METRICS_TABLES)
    elif output_tables.has(*METRICS_TABLES):
        return
    formulas = metrics.CORRECTED_FORMULAS if corrected else metrics.STANDARD_FORMULAS
    _write_metrics(
        score_ingested_matches(
            SeasonTables(spark, input_root, csv_ingest=csv_input), formulas
        ),
        output_tables,
        carry_over,
    )


def score_csv_files(
    spark: SparkSession,
    counters_path: str,
    minutes_path: str,
    output_root: str,
    *,
    single_file: bool = False,
) -> None:
    """Compute the four metrics tables from counter and minutes CSV files and write them as CSV with a header.

    The files may use this project's headers or the suppliers'. The two counters that no formula uses are optional
    and default to 0. Rows missing a match, player or team are dropped. If the minutes have a ``seq`` column, only
    rows with each match's highest ``seq`` are used. Duplicate player rows are resolved to the maximum minutes.
    """
    output_tables = SeasonTables(spark, output_root, csv=True, single_file=single_file)
    output_tables.require_absent(*METRICS_TABLES)
    counters_df = read_csv_by_header(
        spark,
        counters_path,
        "counters",
        SCHEMAS["counters"],
        ["accurate_key_pass", "goals"],
    )
    raw_minutes_df = read_csv_by_header(
        spark, minutes_path, "minutes", SCHEMAS["minutes"], ["seq"]
    ).fillna(0, "seq")
    latest_minutes_df = raw_minutes_df.join(
        raw_minutes_df.groupBy("match_id").agg(F.max("seq").alias("seq")),
        ["match_id", "seq"],
        "left_semi",
    )
    minutes_df = latest_minutes_df.groupBy(*counters.APPEARANCE_KEY).agg(
        F.max("minutes").alias("minutes")
    )
    totals_df = counters.sum_counters(
        counters_df.dropna(subset=list(counters.APPEARANCE_KEY)).fillna(0)
    )
    _write_metrics(
        metrics.compute_player_match_metrics(totals_df, minutes_df),
        output_tables,
        carry_over=False,
    )


def _write_metrics(
    metrics_df: DataFrame, output_tables: SeasonTables, carry_over: bool
) -> None:
    metrics_df = output_tables.write("player_metrics", metrics_df)
    ratings_df = (
        materialize(ratings.compute_running_ratings(metrics_df))
        if carry_over
        else ratings.compute_match_ratings(metrics_df)
    )
    run_concurrently(
        output_tables.spark,
        [
            lambda: output_tables.write("rating_changes", ratings_df),
            lambda: output_tables.write(
                "final_ratings", ratings.final_ratings(ratings_df)
            ),
            lambda: output_tables.write(
                "match_chemistry", chemistry.match_chemistry(ratings_df)
            ),
        ],
    )


def describe_metrics(tables: SeasonTables) -> DataFrame:
    """Join the four metrics tables into one summary row per player appearance."""
    final_ratings_df = tables.read("final_ratings").select(
        "player_id", col("rating").alias("final_rating")
    )
    chemistry_stats_df = (
        chemistry.symmetrize_pairs(tables.read("match_chemistry"))
        .groupBy("match_id", "player_id")
        .agg(count("*").alias("pairs"), avg("coef").alias("mean_coef"))
    )
    rated_metrics_df = tables.read("player_metrics").join(
        tables.read("rating_changes"), counters.APPEARANCE_KEY
    )
    metric_columns = [
        "minutes",
        "contribution",
        "performance",
        "rating",
        "rating_change",
        "final_rating",
    ]
    joined_df = join_dimension(rated_metrics_df, final_ratings_df, "player_id").join(
        chemistry_stats_df, ["match_id", "player_id"], "left"
    )
    return joined_df.fillna(0, "pairs").select(
        *counters.APPEARANCE_KEY, *metric_columns, "pairs", "mean_coef"
    )


def cluster_players(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    *,
    clusters: int = clustering.NUM_CLUSTERS,
    seed: int = clustering.SEED,
    csv: bool = False,
    resume: bool = False,
) -> None:
    """Cluster all players, impute metrics for those with few matches, and write predictions and cluster centres.

    ``csv`` reads and writes CSV with a header. Existing output raises an error unless ``resume`` is set, in
    which case only the missing tables are written.
    """
    input_tables = SeasonTables(spark, input_root, csv)
    output_tables = SeasonTables(spark, output_root, csv)
    if not resume:
        output_tables.require_absent(*CLUSTERING_TABLES)
    elif output_tables.has(*CLUSTERING_TABLES):
        return
    season_stats_df = (
        input_tables.read("player_metrics")
        .groupBy("player_id")
        .agg(*metrics.season_aggregates())
    )
    totals_df = materialize(
        season_stats_df.join(
            input_tables.read("final_ratings").select("player_id", "rating"),
            "player_id",
        )
    )
    model = clustering.fit_clustering(totals_df, clusters=clusters, seed=seed)
    log.info("cluster centres over %s: %s", model.features, model.centres)
    pair_chemistry_df = chemistry.pair_chemistry(input_tables.read("match_chemistry"))
    run_concurrently(
        spark,
        [
            lambda: output_tables.write(
                "predictions",
                clustering.fill_cold_start_by_cluster(
                    totals_df, pair_chemistry_df, model
                ),
            ),
            lambda: output_tables.write("cluster_centres", model.describe(totals_df)),
        ],
    )
