"""Readers and writers for the link graph text formats: edge lists, adjacency files and rank files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    get,
    length,
    lit,
    max_by,
    regexp_extract_all,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substring,
    trim,
)

from triptych.functions.arrays import once
from triptych.functions.numbers import format_five_decimals, parse_finite
from triptych.session import run_concurrently
from triptych.sources.text_files import read_lines, write_lines

log = logging.getLogger(__name__)

# Neighbor lists are serialized as ['a', 'b']. Node ids contain no whitespace, so the separator is unambiguous.
_LIST_START = "['"
_LIST_SEPARATOR = "', '"
_LIST_END = "']"


def parse_edges(lines_df: DataFrame) -> DataFrame:
    """Parse ``src`` and ``dst`` from lines with exactly two tokens, skipping lines that start with ``#``.

    Tokens are separated by any run of Unicode whitespace. Duplicate edges are preserved.
    """
    line = col("line_text")
    tokens = regexp_extract_all(line, lit(r"\P{IsWhite_Space}++"), 0)
    return (
        lines_df.filter(~line.startswith("#"))
        .select(once(tokens).alias("tokens"))
        .filter(size("tokens") == 2)
        .select(get("tokens", 0).alias("src"), get("tokens", 1).alias("dst"))
    )


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge list with `parse_edges`."""
    return parse_edges(read_lines(spark, path))


def parse_ranks(lines_df: DataFrame) -> DataFrame:
    """Return each node's rank from its last valid ``node,rank`` line, along with its count of valid lines."""
    fields = split("line_text", ",")
    entry = struct(
        trim(get(fields, 0)).alias("node"), parse_finite(get(fields, 1)).alias("rank")
    )
    return (
        lines_df.filter(size(fields) == 2)
        .select("line_id", once(entry).alias("entry"))
        .filter((col("entry.node") != "") & col("entry.rank").isNotNull())
        .groupBy("entry.node")
        .agg(
            max_by("entry.rank", "line_id").alias("stored_rank"),
            count("*").alias("line_count"),
        )
    )


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read a rank file with `parse_ranks`."""
    return parse_ranks(read_lines(spark, path))


def write_ranks(ranks_df: DataFrame, path: str) -> int:
    """Write materialized ranks as headerless ``node,rank`` lines with five decimal places.

    The format has no quoting, so lines for node ids that contain a comma cannot be parsed, and a job that
    reads the file reinitializes those nodes' ranks. The number of affected nodes is logged and returned.
    """
    write = partial(
        write_lines,
        ranks_df,
        concat_ws(",", "node", format_five_decimals("page_rank")),
        path,
    )
    _, unparseable_count = run_concurrently(
        ranks_df.sparkSession, [write, ranks_df.filter(col("node").contains(",")).count]
    )
    if unparseable_count:
        log.warning(
            "%d nodes in %s have a comma in their id; their ranks cannot be read back",
            unparseable_count,
            path,
        )
    return unparseable_count


def with_neighbor_list(adjacency_df: DataFrame) -> DataFrame:
    """Add a ``neighbors`` column with ``targets`` sorted ascending and formatted as a string, e.g. ``['10', '9']``."""
    joined_targets = array_join(sort_array("targets"), _LIST_SEPARATOR)
    return adjacency_df.withColumn(
        "neighbors", concat(lit(_LIST_START), joined_targets, lit(_LIST_END))
    )


def write_adjacency(adjacency_df: DataFrame, path: str) -> None:
    """Write the output of `with_neighbor_list` as tab-separated ``node`` and ``neighbors`` lines."""
    write_lines(adjacency_df, concat_ws("\t", "node", "neighbors"), path)


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read an adjacency file as ``node`` and ``targets``, allowing spaces around the tab."""
    node, neighbors = (
        trim(split_part("line_text", lit("\t"), lit(part))) for part in (1, 2)
    )
    joined_targets = substring(
        neighbors,
        len(_LIST_START) + 1,
        length(neighbors) - len(_LIST_START + _LIST_END),
    )
    return (
        read_lines(spark, path)
        .filter(neighbors.startswith(_LIST_START) & neighbors.endswith(_LIST_END))
        .select(
            node.alias("node"), split(joined_targets, _LIST_SEPARATOR).alias("targets")
        )
    )
