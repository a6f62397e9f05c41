"""Helpers for running streaming queries with ``foreachBatch`` handlers.

Spark replays an unfinished batch from the checkpoint with the same batch ID and input. Handlers are
idempotent: they write each table under that ID and skip existing output, giving exactly-once semantics.
No job uses a watermark, because late data is always accepted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from triptych.operators import feed
from triptych.operators.counters import (
    APPEARANCE_KEY,
    COUNTER_COLUMNS,
    compute_event_counters,
)
from triptych.operators.skew import with_row_number_from_runs
from triptych.sources.storage import materialize, scratch_scope
from triptych.sources.tables import repartition_if_needed

BatchHandler = Callable[[DataFrame, int], None]

# A generated seq holds the record's position within its batch in this many low bits, and the batch number above them.
_POSITION_BITS = 36


def start(
    stream_df: DataFrame,
    checkpoint_dir: str,
    handler: BatchHandler,
    every_seconds: float | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch. If ``every_seconds`` is None, it stops once caught up."""

    def run_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    return writer.foreachBatch(run_in_scratch_scope).start()


def get_checkpoint_dir(root: str, job_name: str) -> str:
    """Return a job's checkpoint directory. It is stored with the job's tables, since neither is usable alone."""
    return f"{root}/checkpoints/{job_name}"


def extract_counters_and_records(
    batch_df: DataFrame, batch_number: int
) -> tuple[DataFrame, DataFrame]:
    """Return a batch's counter sums, each with an ``events`` count, and its match records.

    Lines are scanned and classified once: a single aggregation sums the events and passes the few match
    records through. Records from plain text input are assigned a ``seq`` in arrival order.
    """
    has_seq = "seq" in batch_df.columns
    lines_df = feed.classify_lines(
        repartition_if_needed(
            batch_df
            if has_seq
            else batch_df.withColumn("row", monotonically_increasing_id())
        )
    )
    record_col = when(
        col("kind") == feed.RECORD,
        struct(*(["seq"] if has_seq else ["split", "row"]), "line_text"),
    )
    counters_df = compute_event_counters(
        lines_df.filter(col("kind") != feed.REJECTED).withColumn("record", record_col),
        "record",
    )
    agg_exprs = [
        expr("count(*) AS events"),
        *[expr(f"sum({name}) AS {name}") for name in COUNTER_COLUMNS],
    ]
    aggregated_df = materialize(
        counters_df.groupBy(*APPEARANCE_KEY, "record").agg(*agg_exprs)
    )

    records_df = aggregated_df.filter("record IS NOT NULL").select("record.*")
    if not has_seq:
        split_numbered_df = records_df.withColumn(
            "row", row_number().over(Window.partitionBy("split").orderBy("row"))
        )
        batch_numbered_df = with_row_number_from_runs(
            split_numbered_df, [], "split", "row", "place"
        )
        records_df = batch_numbered_df.withColumn(
            "seq", col("place") + (batch_number << _POSITION_BITS)
        )
    return aggregated_df.filter("record IS NULL").drop("record"), feed.parse_records(
        records_df
    )
