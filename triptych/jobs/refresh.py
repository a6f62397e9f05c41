"""Batch refresh jobs for a season store: load the archive once, then merge feed deliveries incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triptych.jobs.season_store import (
    ARCHIVE_VERSION,
    STORE_TABLES,
    SeasonStore,
    build_archive_change_set,
    build_feed_change_set,
)
from triptych.operators import feed
from triptych.operators.counters import aggregate_player_match_counters
from triptych.sources.keyed_table import KeyedTable
from triptych.sources.storage import materialize
from triptych.sources.tables import SCHEMAS, read_table, repartition_if_needed

_JOURNAL_SCHEMA = f"{SCHEMAS['match_events']}, kind string, line_text string"


def store_archive(
    spark: SparkSession,
    archive_dir: str,
    store_root: str,
    *,
    tables: Sequence[str] = STORE_TABLES,
) -> SeasonStore:
    """Initialize a season store from the archive, or resume an interrupted initial load."""
    store = SeasonStore.create(spark, store_root, tables)
    if store.version() > ARCHIVE_VERSION and not store.has_archive():
        raise ValueError(
            f"the archive has to come first, but {store_root} already holds feed lines"
        )
    store.apply(build_archive_change_set(spark, archive_dir))
    return store


def merge_feed(spark: SparkSession, feed_path: str, store_root: str) -> SeasonStore:
    """Merge a Parquet table of feed lines into a season store.

    Lines whose ``seq`` was already merged are skipped, so deliveries may overlap or be repeated.
    New lines are first parsed into a write-ahead journal, which the next run replays after an interrupted merge.
    """
    store = SeasonStore(spark, store_root)
    store.reserve_for("merge_feed")
    journal = KeyedTable(spark, f"{store_root}/journal", _JOURNAL_SCHEMA, ["seq"])
    _replay_last_delivery(store, journal)
    feed_df = read_table(spark, feed_path, "feed_lines")
    # Events make up nearly all of the feed, so filter them out early if the store has no counters table.
    new_lines_df = _filter_new_lines(
        (
            repartition_if_needed(feed_df)
            if "counters" in store.tables
            else feed.prefilter_record_lines(feed_df)
        ),
        journal,
    )
    journal.upsert(
        store.version() + 1,
        lambda: feed.classify_lines(new_lines_df).dropDuplicates(["seq"]),
    )
    _replay_last_delivery(store, journal)
    return store


def _replay_last_delivery(store: SeasonStore, journal: KeyedTable) -> None:
    """Apply the journal's latest delivery unless it is already committed to every table."""
    version = journal.latest_version() or ARCHIVE_VERSION
    if version > store.version():
        lines_df = journal.changes(version)
        counters_df = aggregate_player_match_counters(
            feed.filter_by_kind(lines_df, feed.EVENT)
        )
        store.apply(
            build_feed_change_set(
                lambda: materialize(counters_df), feed.parse_records(lines_df), version
            )
        )


def _filter_new_lines(lines_df: DataFrame, journal: KeyedTable) -> DataFrame:
    """Drop lines already in the journal, reading only the partitions that could overlap the delivery."""
    if journal.latest_version() is None:
        return lines_df
    return lines_df.join(
        journal.read(partitions=journal.partitions_of(lines_df)), "seq", "left_anti"
    )
