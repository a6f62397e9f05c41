"""Queries on the match archive's events and team sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.jobs import exports
from triptych.operators import counters, reports, sheets
from triptych.plans import archive
from triptych.sources.storage import create_scratch_dir
from triptych.sources.tables import load


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive pass, duel, free-kick, shot, foul and goal counters from each event's type and tags."""
    return counters.compute_event_counters(load(spark, data_dir, "match_events"))


def player_match_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the event counters by match, player and team."""
    return counters.aggregate_player_match_counters(
        load(spark, data_dir, "match_events")
    )


def match_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bench or lineup entry in each match, with its raw team sheet stats."""
    return sheets.explode_match_squads(archive.records(spark, data_dir))


def player_match_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team sheet goals for each squad member in each match."""
    return sheets.player_match_goals(archive.records(spark, data_dir))


def minutes_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes played by each substituted or benched player."""
    return sheets.minutes_played(archive.records(spark, data_dir))


def match_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's goals, own goals and cards, enriched with player and team names."""
    players = load(spark, data_dir, "players")
    teams = load(spark, data_dir, "teams")
    return sheets.extract_match_incidents(
        archive.records(spark, data_dir), players, teams
    )


def match_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each match's result, scorers and booked players to CSV and read them back."""
    return exports.export_profiles(
        spark, data_dir, f"{create_scratch_dir(spark)}/profiles"
    )


def profile_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse goals, own goals and cards from the delimited list columns of the exported CSV profiles."""
    scratch_dir = create_scratch_dir(spark)
    exports.export_profiles(spark, data_dir, f"{scratch_dir}/profiles")
    return exports.unpack_profiles(
        spark, f"{scratch_dir}/profiles", f"{scratch_dir}/incidents"
    )


def match_timeline_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive in feed format and return its lines, keyed by match and line number."""
    return exports.export_timeline(
        spark, data_dir, f"{create_scratch_dir(spark)}/timeline", compress=True
    )


def player_season_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's squad selections, starts, minutes, goals and cards from the team sheets."""
    return reports.summarise_player_sheets(archive.records(spark, data_dir))


def goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goal count mismatches between the events and the team sheets."""
    return reports.reconcile_goals(
        player_match_goals(spark, data_dir), player_match_counters(spark, data_dir)
    )


def sheet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each match's unattributed events (unused by ratings) and players missing from the team sheets."""
    return reports.audit_sheet_coverage(
        load(spark, data_dir, "match_events"), archive.records(spark, data_dir)
    )
