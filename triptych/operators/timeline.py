"""Convert the archive to feed format: each match's record, followed by its events in ``seq`` order."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    from_json,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from triptych.functions.arrays import once
from triptych.functions.strict_json import to_json_with_nulls
from triptych.operators.feed import (
    EVENT,
    EVENT_KEYS,
    FORMATION_SCHEMA,
    FORMATION_LISTS,
    HEADER_KEYS,
    RECORD,
)
from triptych.operators.sheets import deduplicate_records
from triptych.operators.skew import (
    join_dimension,
    with_row_number,
    with_row_number_from_runs,
)
from triptych.sources.storage import materialize

# About 100 times the event count of a real match, or roughly 10 MB of text.
EVENTS_PER_RUN = 100_000
# Average number of events per sort task and output file.
EVENTS_PER_PART = 500_000

_LINE_VALUE_COLUMNS = ("is_record", "event_code", "player_id")


@dataclass(frozen=True)
class Timeline:
    """Events of normal-sized matches, row-numbered events of oversized matches (if any), and the records of both.

    Matches are hashed into ``parts`` partitions, so task count grows with the archive rather than task size.
    """

    events: DataFrame
    long_matches: DataFrame
    long_events: DataFrame | None
    records: DataFrame
    events_per_run: int
    parts: int

    def lines(self) -> DataFrame:
        """Return ordered ``line_text`` rows, partitioned by match. Oversized matches have multiple lines per row."""
        record_json = _to_feed_json(
            HEADER_KEYS, _build_teams_object(col("teams_data")).alias("teamsData")
        )
        serialized = self.records.select("match_id", record_json.alias("rendered"))
        if self.long_events is not None:
            serialized = serialized.unionByName(
                self._rendered_runs(), allowMissingColumns=True
            )
        combined = self.events.unionByName(serialized, allowMissingColumns=True)
        ordered = combined.repartition(self.parts, "match_id").sortWithinPartitions(
            "match_id", asc_nulls_first("seq")
        )
        # Serialize the remaining events after the shuffle, because they are much smaller as columns than as JSON.
        return ordered.select(
            coalesce("rendered", _to_feed_json(EVENT_KEYS)).alias("line_text")
        )

    def index(self, exported_lines: DataFrame) -> DataFrame:
        """Index the lines read back from an export by ``line_no`` within each match, where the record is line 0.

        Only ``seq``, which the feed format lacks, comes from the archive, using the event expected at that
        position. Missing, extra and out-of-order lines are therefore visible in the result.
        """
        lines = _parse_exported_lines(exported_lines)
        if self.long_events is None:
            indexed = self._list_ordinary(lines)
        else:
            normal_lines, long_lines = _split_long_matches(
                materialize(lines), self.long_matches
            )
            indexed = self._list_ordinary(normal_lines).unionByName(
                self._list_long(long_lines)
            )
        kind = when(col("is_record"), RECORD).otherwise(EVENT).alias("kind")
        return indexed.select(
            "match_id", "line_no", kind, "seq", "event_code", "player_id"
        )

    def _list_ordinary(self, lines: DataFrame) -> DataFrame:
        """Number each match's exported lines and archived events, and align them by position in a single shuffle."""
        events = self.events.selectExpr("match_id", "seq AS row", "false AS is_record")
        archived = events.unionByName(
            self.records.selectExpr("match_id", "NULL AS row", "true AS is_record")
        )
        combined = lines.unionByName(archived, allowMissingColumns=True).repartition(
            self.parts, "match_id"
        )
        is_written = col("is_written")
        is_header = ~is_written & col("is_record")
        window = Window.partitionBy("match_id", is_written).orderBy(
            ~is_header, "file", "block", "row"
        )
        line_no = row_number().over(window) - count_if(is_header).over(
            Window.partitionBy("match_id")
        )
        numbered = combined.withColumn(
            "is_written", col("file").isNotNull()
        ).withColumn("line_no", line_no)
        exported_values = [
            F.max(when(is_written, col(name))).alias(name)
            for name in _LINE_VALUE_COLUMNS
        ]
        seq = F.max(when(~is_written, col("row"))).alias("seq")
        return (
            numbered.groupBy("match_id", "line_no")
            .agg(seq, *exported_values)
            .filter("is_record IS NOT NULL")
        )

    def _list_long(self, lines: DataFrame) -> DataFrame:
        """Align exported lines with archived events for oversized matches, without sending a whole match to one task."""
        lines = lines.withColumn("split", struct("file", "block")).drop("file", "block")
        with_positions = with_row_number_from_runs(
            lines, ["match_id"], "split", "row", "place"
        )
        with_header_counts = join_dimension(
            with_positions,
            self.records.selectExpr("match_id", "1 AS headers"),
            "match_id",
            "left",
        )
        numbered = with_header_counts.withColumn(
            "line_no", col("place") - coalesce("headers", lit(0))
        ).drop("place", "headers")
        return numbered.join(
            self.long_events.select("match_id", "line_no", "seq"),
            ["match_id", "line_no"],
            "left",
        )

    def _rendered_runs(self) -> DataFrame:
        lines = sort_array(
            collect_list(struct("seq", _to_feed_json(EVENT_KEYS).alias("line")))
        )["line"]
        runs = self.long_events.groupBy(
            "match_id", ceil(col("line_no") / self.events_per_run).alias("run")
        )
        return runs.agg(
            F.min("seq").alias("seq"), array_join(lines, "\n").alias("rendered")
        ).drop("run")


def build_match_timeline(
    events: DataFrame, records: DataFrame, events_per_run: int = EVENTS_PER_RUN
) -> Timeline:
    """Prepare the archive for export, deduplicating records and dropping those whose match has no events."""
    event_counts = materialize(events.groupBy("match_id").count())
    long_matches = event_counts.filter(col("count") > events_per_run)
    records_with_events = deduplicate_records(records).join(
        event_counts, "match_id", "left_semi"
    )
    total_events, max_events = (
        value or 0 for value in event_counts.agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = max(
        events.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_events / EVENTS_PER_PART),
    )
    long_events = None
    if max_events > events_per_run:
        events, unnumbered_long_events = _split_long_matches(events, long_matches)
        long_events = with_row_number(
            unnumbered_long_events, ["match_id"], ["seq"], "line_no"
        )
    return Timeline(
        events,
        long_matches,
        long_events,
        records_with_events,
        events_per_run,
        num_partitions,
    )


def _split_long_matches(df: DataFrame, long_matches: DataFrame) -> list[DataFrame]:
    """Split ``df`` into the rows of normal-sized matches and the rows of oversized matches."""
    return [
        join_dimension(df, long_matches, "match_id", how)
        for how in ("left_anti", "left_semi")
    ]


def _parse_exported_lines(exported_lines: DataFrame) -> DataFrame:
    """Parse exported lines, keeping their position. A match is in one file, so a hash can replace the long path."""
    parsed = from_json(
        "line_text", "wyId long, matchId long, eventId long, playerId long"
    )
    lines = exported_lines.select("line_id", once(parsed).alias("line")).select(
        xxhash64("line_id.file").alias("file"),
        col("line_id.block"),
        col("line_id.row"),
        coalesce("line.wyId", "line.matchId").alias("match_id"),
        col("line.wyId").isNotNull().alias("is_record"),
        col("line.eventId").alias("event_code"),
        col("line.playerId").alias("player_id"),
    )
    return lines.filter("match_id IS NOT NULL")


def _to_feed_json(json_keys: dict[str, str], *extra_cols: Column) -> Column:
    return to_json_with_nulls(
        *[col(name).alias(key) for name, key in json_keys.items()], *extra_cols
    )


def _build_teams_object(sides: Column) -> Column:
    """Build the feed's map of team id to side, concatenating the arrays of a team that appears more than once."""

    def build_map_entry(team_id: Column) -> Column:
        team_sides = F.filter(sides, lambda side: side["team_id"] == team_id)
        merged_arrays = [
            flatten(array_compact(team_sides[name])) for name in FORMATION_LISTS
        ]
        return struct(
            team_id.cast("string"),
            struct(struct(*merged_arrays).cast(FORMATION_SCHEMA).alias("formation")),
        )

    return map_from_entries(
        transform(array_distinct(array_compact(sides["team_id"])), build_map_entry)
    )
