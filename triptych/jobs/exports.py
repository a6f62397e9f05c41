"""Jobs that export football data for downstream systems. Each returns the rows it wrote."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from triptych.jobs.season_tables import PROFILE_SCHEMA
from triptych.operators import chemistry, feed, metrics, ratings, reports, sheets
from triptych.operators.age_model import SEASON_END
from triptych.operators.timeline import EVENTS_PER_RUN, build_match_timeline
from triptych.session import run_concurrently
from triptych.sources.csv_files import read_csv, read_input, write_csv
from triptych.sources.storage import materialize, require_absent, save_table
from triptych.sources.tables import (
    get_column_names,
    load,
    load_archive,
    read_table,
    repartition_if_needed,
    get_table_path,
)
from triptych.sources.text_files import read_lines, write_lines


def split_feed(spark: SparkSession, feed_path: str, output_root: str) -> DataFrame:
    """Split a recorded feed into typed event and match record tables and a quarantine table of rejected lines.

    The two typed tables use the archive's columns. Every version of a record is kept, identified by ``seq``.
    """
    paths = [
        get_table_path(output_root, name)
        for name in ("match_events", "match_records", "rejected_lines")
    ]
    require_absent(spark, *paths)
    lines_df = materialize(
        feed.classify_lines(
            repartition_if_needed(read_table(spark, feed_path, "feed_lines"))
        )
    )
    output_dfs = [
        feed.filter_by_kind(lines_df, feed.EVENT).select(
            get_column_names("match_events")
        ),
        feed.parse_records(lines_df),
        feed.filter_by_kind(lines_df, feed.REJECTED).select(
            get_column_names("feed_lines")
        ),
    ]
    written_dfs = run_concurrently(
        spark, [partial(save_table, df, path) for df, path in zip(output_dfs, paths)]
    )
    return feed.summarise_lines(*written_dfs)


def export_timeline(
    spark: SparkSession,
    archive_dir: str,
    output_path: str,
    *,
    events_per_run: int = EVENTS_PER_RUN,
    compress: bool = False,
) -> DataFrame:
    """Export the archive as feed lines for a backfill, with each match's record before its events.

    Each match is written in order to a single file. A match with more than ``events_per_run`` events is
    sorted and serialized across multiple tasks, and a single task only appends the resulting text. Returns
    the lines as read back from the output files. ``compress`` writes the same lines as gzip files, which
    the feed jobs can read directly.
    """
    require_absent(spark, output_path)
    timeline = build_match_timeline(*load_archive(spark, archive_dir), events_per_run)
    write_lines(timeline.lines(), "line_text", output_path, compress=compress)
    return timeline.index(read_lines(spark, output_path))


def export_profiles(
    spark: SparkSession,
    archive_dir: str,
    output_path: str,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Write one profile per archived match as CSV with a header, encoding goals and cards as delimited strings."""
    profiles_df = sheets.match_profiles(
        sheets.deduplicate_records(load(spark, archive_dir, "match_records"))
    )
    write_csv(profiles_df.drop("scorers"), output_path, single_file=single_file)
    return read_csv(spark, output_path, PROFILE_SCHEMA, multi_line=True)


def unpack_profiles(
    spark: SparkSession, profile_path: str, output_path: str
) -> DataFrame:
    """Explode the delimited lists in CSV match profiles into a table with one row per goal, own goal and card."""
    profiles_df = read_csv(spark, profile_path, PROFILE_SCHEMA, multi_line=True)
    return save_table(sheets.explode_profile_incidents(profiles_df), output_path)


def publish_directory(
    spark: SparkSession,
    archive_dir: str,
    players_path: str,
    teams_path: str,
    output_path: str,
    *,
    as_of: date = SEASON_END,
    multi_line: bool = False,
) -> DataFrame:
    """Write a table with the biography, latest club and season statistics of every known player who has played."""
    require_absent(spark, output_path)
    players_df = read_input(spark, players_path, "players", multi_line)
    teams_df = read_input(spark, teams_path, "teams", multi_line)
    metrics_df = metrics.compute_archive_metrics(*load_archive(spark, archive_dir))
    form_df = chemistry.compute_player_form(
        materialize(ratings.compute_rated_metrics(metrics_df))
    )
    return save_table(
        reports.build_player_directory(form_df, players_df, teams_df, as_of),
        output_path,
    )
