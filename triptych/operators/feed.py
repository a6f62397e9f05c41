"""Parse the live feed: JSON lines of interleaved match records and events, numbered by ``seq``.

A line with an integer ``wyId`` is a match record. Otherwise it is an event if its type, match, team and
player ids are all integers. Any other line is rejected. Parsed lines use the columns of the archive tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    get_json_object,
    json_object_keys,
    lit,
    make_dt_interval,
    max_by,
    size,
    struct,
    transform,
    when,
)

from triptych.functions.arrays import once, coalesce_empty_array
from triptych.functions.numbers import parse_id
from triptych.functions.strict_json import parse_object
from triptych.operators.skew import join_dimension
from triptych.sources.storage import materialize
from triptych.sources.tables import MATCH_SIDES_TYPE

EVENT = "event"
RECORD = "match"
REJECTED = "rejected"

# Column name to JSON key mappings for events and match headers, followed by the team sheet schemas.
EVENT_KEYS = {
    "event_code": "eventId",
    "sub_event_code": "subEventId",
    "match_id": "matchId",
    "team_id": "teamId",
    "player_id": "playerId",
    "tags": "tags",
}
HEADER_KEYS = {
    "match_id": "wyId",
    "date_utc": "dateutc",
    "duration": "duration",
    "winner": "winner",
    "venue": "venue",
    "gameweek": "gameweek",
}
_MEMBERS_SCHEMA = "array<struct<playerId: bigint, goals: string, ownGoals: string, yellowCards: string, redCards: string>>"
_SUBSTITUTIONS_SCHEMA = (
    "array<struct<playerIn: bigint, playerOut: bigint, minute: bigint>>"
)
FORMATION_SCHEMA = f"struct<lineup: {_MEMBERS_SCHEMA}, bench: {_MEMBERS_SCHEMA}, substitutions: {_SUBSTITUTIONS_SCHEMA}>"
FORMATION_LISTS = ("lineup", "bench", "substitutions")

EVENT_JSON_SCHEMA = (
    "wyId bigint, eventId bigint, subEventId bigint, matchId bigint, teamId bigint, playerId bigint, "
    "tags array<struct<id: bigint>>"
)
RECORD_JSON_SCHEMA = (
    "wyId bigint, dateutc string, duration string, winner bigint, venue string, gameweek bigint, "
    f"teamsData map<string, struct<formation: {FORMATION_SCHEMA}>>"
)
LATE_AFTER_HOURS = 3


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` and ``match_id`` to each line. For events, also add the parsed columns and null the raw text."""
    payload = col("parsed")
    is_event = payload["wyId"].isNull()
    for key in ("eventId", "matchId", "teamId", "playerId"):
        is_event &= payload[key].isNotNull()
    columns = {name: when(is_event, payload[key]) for name, key in EVENT_KEYS.items()}
    columns["match_id"] = coalesce(payload["wyId"], columns["match_id"])
    columns["kind"] = (
        when(is_event, EVENT)
        .when(payload["wyId"].isNotNull(), RECORD)
        .otherwise(REJECTED)
    )
    columns["line_text"] = when(~is_event, col("line_text"))
    parsed_lines = lines.withColumn(
        "parsed", once(parse_object("line_text", EVENT_JSON_SCHEMA))
    )
    return parsed_lines.withColumns(columns).drop("parsed")


def filter_by_kind(classified_lines: DataFrame, kind: str) -> DataFrame:
    """Filter classified lines to the given kind and drop the ``kind`` column."""
    return classified_lines.filter(col("kind") == kind).drop("kind")


def prefilter_record_lines(lines: DataFrame) -> DataFrame:
    """Filter to candidate match records without parsing JSON. The ``wyId`` key may be literal or Unicode-escaped."""
    text = col("line_text")
    return lines.filter(text.contains('"wyId"') | text.contains("\\u00"))


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the match records in the feed, keeping their ``seq``."""
    record = col("record")

    def build_side(team_key: Column) -> Column:
        formation = record["teamsData"][team_key]["formation"]
        return struct(
            parse_id(team_key), *[formation[name] for name in FORMATION_LISTS]
        )

    # Parsing may sort object keys, so read them from the raw JSON to preserve the order of the sides.
    team_keys = array_distinct(
        json_object_keys(get_json_object("line_text", "$.teamsData"))
    )
    sides = when(record["teamsData"].isNotNull(), transform(team_keys, build_side))
    return (
        prefilter_record_lines(lines)
        .withColumn("record", once(parse_object("line_text", RECORD_JSON_SCHEMA)))
        .filter(record["wyId"].isNotNull())
        .select(
            "seq",
            *[record[key].alias(name) for name, key in HEADER_KEYS.items()],
            sides.cast(MATCH_SIDES_TYPE).alias("teams_data"),
        )
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the record with the highest ``seq`` for each match. Assumes ``seq`` is unique."""
    value_columns = [name for name in records.columns if name != "match_id"]
    latest = records.groupBy("match_id").agg(
        max_by(struct(*value_columns), "seq").alias("latest")
    )
    return latest.select("match_id", "latest.*")


def summarise_lines(
    events: DataFrame, records: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Union events, records and rejected lines into one row per line with its kind, ids and tag count."""
    id_columns = ["match_id", "event_code", "sub_event_code", "team_id", "player_id"]
    tag_count = size(coalesce_empty_array("tags")).cast("bigint").alias("tag_count")
    return (
        events.select("seq", lit(EVENT).alias("kind"), *id_columns, tag_count)
        .unionByName(
            records.select("seq", lit(RECORD).alias("kind"), "match_id"),
            allowMissingColumns=True,
        )
        .unionByName(
            rejected.select("seq", lit(REJECTED).alias("kind")),
            allowMissingColumns=True,
        )
    )


def audit_order(
    lines: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count records, events, early events and late events per match.

    An event is early if no match record precedes it, and late if it arrived more than
    ``late_after_hours`` after the match's first line.
    """
    accepted = (
        classify_lines(lines)
        .filter(col("kind") != REJECTED)
        .withColumn("is_event", col("kind") == EVENT)
    )
    arrivals = materialize(
        accepted.select("match_id", "seq", "received_at", "is_event")
    )
    is_event = col("is_event")
    first_arrivals = arrivals.groupBy("match_id").agg(
        F.min(when(~is_event, col("seq"))).alias("first_record_seq"),
        F.min("received_at").alias("first_received"),
    )
    is_early = coalesce(col("seq") < col("first_record_seq"), lit(True))
    is_late = col("received_at") > col("first_received") + make_dt_interval(
        hours=lit(late_after_hours)
    )
    return (
        join_dimension(arrivals, first_arrivals, "match_id")
        .groupBy("match_id")
        .agg(
            count_if(~is_event).alias("records"),
            count_if(is_event).alias("events"),
            F.min("first_record_seq").alias("first_record_seq"),
            count_if(is_event & is_early).alias("early_events"),
            F.min("first_received").alias("first_received"),
            count_if(is_event & is_late).alias("late_events"),
        )
    )
