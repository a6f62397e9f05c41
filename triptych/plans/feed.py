"""Queries on the live feed: batch reads, streaming reads and merges into the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from triptych.jobs import exports, refresh
from triptych.jobs.season import RECORD_TABLES, compute_metrics, describe_metrics
from triptych.jobs.season_store import SeasonStore
from triptych.jobs.season_tables import SeasonTables
from triptych.operators import feed
from triptych.operators.counters import APPEARANCE_KEY, sum_counters
from triptych.operators.skew import join_dimension
from triptych.sources.storage import create_scratch_dir
from triptych.sources.tables import load, repartition_if_needed, get_table_path
from triptych.streaming.activity import feed_activity, follow_feed_activity
from triptych.streaming.ingest import ingest_feed
from triptych.streaming.match_board import follow_match_board, match_board
from triptych.streaming.season import follow_feed


def _feed_path(data_dir: str) -> str:
    return get_table_path(data_dir, "feed_lines")


def feed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every feed line as a match record, a typed event or a rejected line."""
    return exports.split_feed(spark, _feed_path(data_dir), create_scratch_dir(spark))


def feed_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per match, whether the record arrived before the events and how many lines were resent or late."""
    return feed.audit_order(repartition_if_needed(load(spark, data_dir, "feed_lines")))


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed and return the counter table with its partial sums aggregated."""
    root = create_scratch_dir(spark)
    ingest_feed(spark, _feed_path(data_dir), root).awaitTermination()
    return sum_counters(SeasonTables(spark, root).read("counters"))


def feed_csv_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as CSV with headers and return metrics, ratings and chemistry joined to team sheet data."""
    tables = SeasonTables(spark, create_scratch_dir(spark), csv=True, csv_ingest=True)
    ingest_feed(spark, _feed_path(data_dir), tables.root, csv=True).awaitTermination()
    compute_metrics(spark, tables.root, tables.root, csv_input=True, csv=True)
    profiles = tables.current_profiles().select("match_id", "seq", "date_utc", "venue")
    goals = (
        tables.read("player_goals")
        .groupBy("seq", *APPEARANCE_KEY)
        .agg(F.sum("goals").alias("sheet_goals"))
    )
    metrics = describe_metrics(tables)
    joined = join_dimension(metrics, profiles, "match_id", "left").join(
        goals, ["seq", *APPEARANCE_KEY], "left"
    )
    return joined.select(*metrics.columns, "date_utc", "venue", "sheet_goals")


def timeline_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill by exporting the archive as a feed and ingesting it, then return the counter table."""
    root = create_scratch_dir(spark)
    exports.export_timeline(spark, data_dir, f"{root}/feed", compress=True)
    ingest_feed(spark, f"{root}/feed", root).awaitTermination()
    return sum_counters(SeasonTables(spark, root).read("counters"))


def stream_match_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed match record's profile with its row counts and totals in the goals and minutes tables."""
    tables = SeasonTables(spark, create_scratch_dir(spark))
    ingest_feed(
        spark, _feed_path(data_dir), tables.root, tables=list(RECORD_TABLES)
    ).awaitTermination()

    def aggregate_by_record(table: str, value_col: str, count_alias: str) -> DataFrame:
        return (
            tables.read(table)
            .groupBy("seq")
            .agg(
                count("*").alias(count_alias),
                F.sum(value_col).alias(f"{value_col}_total"),
            )
        )

    goals = aggregate_by_record("player_goals", "goals", "goal_rows")
    minutes = aggregate_by_record("minutes", "minutes", "minute_rows")
    joined = (
        tables.read("match_profiles")
        .drop("scorers")
        .join(goals, "seq", "left")
        .join(minutes, "seq", "left")
    )
    return joined.fillna(
        0, ["goal_rows", "goals_total", "minute_rows", "minutes_total"]
    )


def _run_feed_stream(spark: SparkSession, data_dir: str, table: str) -> SeasonStore:
    root = create_scratch_dir(spark)
    follow_feed(spark, _feed_path(data_dir), root, tables=[table]).awaitTermination()
    return SeasonStore(spark, root)


def stream_latest_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live minutes table, which holds only the rows from each match's latest record."""
    return _run_feed_stream(spark, data_dir, "minutes").minutes()


def stream_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live season totals and rating for every player in the feed."""
    totals = _run_feed_stream(spark, data_dir, "player_totals").read("player_totals")
    return totals.select(
        "player_id",
        "matches",
        "fouls",
        "own_goals",
        "pass_accuracy",
        "shot_effectiveness",
        "rating",
    )


def stream_pair_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live pair chemistry from a store that is bootstrapped from the archive and updated from the feed."""
    store = refresh.store_archive(
        spark, data_dir, create_scratch_dir(spark), tables=["pair_chemistry"]
    )
    follow_feed(
        spark, _feed_path(data_dir), store.root, tables=["pair_chemistry"]
    ).awaitTermination()
    return store.read("pair_chemistry").select("player1", "player2", "matches", "coef")


def stream_match_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live totals per match and team, with the match header and team name."""
    root = create_scratch_dir(spark)
    follow_match_board(
        spark, _feed_path(data_dir), get_table_path(data_dir, "teams"), root
    ).awaitTermination()
    return match_board(spark, root).read()


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed volume and rejected line counts."""
    root = create_scratch_dir(spark)
    follow_feed_activity(spark, _feed_path(data_dir), root).awaitTermination()
    return feed_activity(spark, root).read()


def _read_refreshed_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    root = create_scratch_dir(spark)
    refresh.store_archive(spark, data_dir, root, tables=[table])
    return refresh.merge_feed(spark, _feed_path(data_dir), root).read(table)


def counters_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's stored counter totals after merging in the feed's new and late events."""
    return _read_refreshed_table(spark, data_dir, "counters")


def match_profiles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's stored profiles after upserting the feed's new and corrected matches."""
    return _read_refreshed_table(spark, data_dir, "match_profiles")


def ratings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's stored ratings after applying the feed's matches, late events and corrections."""
    return _read_refreshed_table(spark, data_dir, "ratings")


def pair_chemistry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's stored pair chemistry after applying the feed's new and updated matches."""
    return _read_refreshed_table(spark, data_dir, "pair_chemistry").drop("coef_parts")
