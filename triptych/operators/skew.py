"""Utilities for skewed data, where a single hot key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from triptych.session import get_shuffle_partitions
from triptych.sources.storage import materialize

ROWS_PER_TASK = 1_000_000
COPIES_PER_CHUNK = 100_000

_NUM_KEY_BUCKETS = 4096


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in ``facts``, keeping the join eligible for AQE skew handling.

    Adaptive query execution (AQE) broadcasts ``dimension`` if it is small at runtime, and otherwise splits
    skewed partitions. It will not split a shuffle that the join shares with an upstream or downstream
    aggregation on the same key. Adding the key's hash to the join keys gives the join its own shuffle.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    # Equal numbers of different widths hash differently, so cast both sides to the same type first.
    key_hash = F.hash(
        *[col(name).try_cast(facts.schema[name].dataType) for name in join_keys]
    )
    joined = facts.withColumn("_hash", key_hash).join(
        dimension.withColumn("_hash", key_hash), [*join_keys, "_hash"], how
    )
    return joined.drop("_hash")


def find_hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows and their ``row_count``, or None if there are none."""
    counts = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("row_count"))
    )
    hot_keys = materialize(counts.filter(col("row_count") > threshold))
    return None if hot_keys.isEmpty() else hot_keys


def hot_key_condition(df: DataFrame, key: str, threshold: int) -> Column:
    """Build a predicate for keys that exceed both roughly ``threshold`` rows and a quarter of an average partition.

    Rows are counted in a fixed number of hash buckets to avoid shuffling or collecting per-key counts. The
    predicate is never null, and also matches keys that share a bucket with a hot key.
    """
    bucket = pmod(xxhash64(key), lit(_NUM_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    size_limit = total_rows / _NUM_KEY_BUCKETS + max(
        threshold, total_rows / get_shuffle_partitions(df.sparkSession) / 4
    )
    return bucket.isin(
        sorted(
            bucket_id for bucket_id, size in bucket_sizes.items() if size > size_limit
        )
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row by its value in ``count_col``, distributing large counts across tasks in chunks."""
    chunks = df.withColumn(
        "_done", explode(sequence(lit(0), col(count_col) - 1, lit(chunk)))
    )
    # An explicit partition count stops AQE from coalescing these few rows before they are exploded.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copies_in_chunk = least(col(count_col) - col("_done"), lit(chunk))
    return repartitioned.withColumn(
        "_copy", explode(sequence(lit(1), copies_in_chunk))
    ).drop(count_col, "_done", "_copy")


def with_row_number_from_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    run_col: str,
    position_col: str,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, given runs of rows with consecutive ``position_col`` values.

    Runs are ordered by ``run_col``. The window function processes only one summary row per run.
    """
    run_stats = df.groupBy(*group_cols, run_col).agg(
        count("*").alias("_rows"), F.max(position_col).alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(run_col)
    )
    offsets = run_stats.select(
        *group_cols, run_col, (cumulative_count - col("_last")).alias("_shift")
    )
    numbered = join_dimension(df, offsets, [*group_cols, run_col]).withColumn(
        output_col, col(position_col) + col("_shift")
    )
    return numbered.drop(run_col, position_col, "_shift")


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``row_number()`` per group without sending a whole group to one task.

    Range partitioning splits large groups into sorted runs, one per partition. ``order_cols`` must be
    unique within a group, and ``group_cols`` must not contain nulls.
    """
    ordered = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    with_positions = ordered.withColumns(
        {"_run": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize to ensure that both reads see the same partitioning.
    return with_row_number_from_runs(
        materialize(with_positions), group_cols, "_run", "_position", output_col
    )
