"""Degree statistics and adjacency lists for a directed link graph.

``edges`` is always a DataFrame of ``src`` and ``dst`` that may contain duplicates. Node ids are compared
as exact strings, and self-loops are treated like any other edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    inline,
    octet_length,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from triptych.operators.skew import find_hot_keys
from triptych.sources.storage import materialize

INITIAL_RANK = 1.0
POPULAR_EDGE_FRACTION = 0.002
TARGETS_PER_SLICE = 50_000
# A Spark row is limited to 2 GiB and must fit an adjacency list both as an array and as a string.
MAX_LIST_BYTES = 2**30
_BYTES_PER_ELEMENT = 16


def count_edges(edges: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct edge."""
    return edges.groupBy("src", "dst").agg(count("*").alias("line_count"))


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Compute each node's in-degree and out-degree over distinct edges."""
    endpoints = edges.distinct().select(
        posexplode(array("src", "dst")).alias("end", "node")
    )
    return endpoints.groupBy("node").agg(
        count_if(col("end") == 1).alias("in_degree"),
        count_if(col("end") == 0).alias("out_degree"),
    )


def sink_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have no outgoing edges, with their ``in_degree``."""
    return compute_node_degrees(edges).filter(col("out_degree") == 0).drop("out_degree")


def compute_degree_distribution(edges: DataFrame) -> DataFrame:
    """Count nodes by in-degree and by out-degree, including degree 0."""
    degrees = compute_node_degrees(edges).select(
        col("in_degree").alias("in"), col("out_degree").alias("out")
    )
    by_direction = degrees.unpivot([], ["in", "out"], "direction", "degree")
    return by_direction.groupBy("direction", "degree").agg(count("*").alias("nodes"))


def split_adjacency(
    edges: DataFrame, targets_per_slice: int
) -> tuple[DataFrame, DataFrame | None]:
    """Collect distinct ``targets`` per source ``node``, separately for regular nodes and hubs (None if no hubs).

    A hub has more than ``targets_per_slice`` edges. It is salted across several rows, numbered by ``slice``, to
    bound the list size. The salt is a hash of the target, so duplicates land in the same slice and are removed.

    Hubs are joined on a 64-bit hash of their id, because a broadcast with a string key allocates a full memory
    page regardless of its row count. A hash collision is harmless: the colliding node is just sliced too.
    """
    node_hash = when(col("node").isNotNull(), xxhash64("node"))
    edges = materialize(edges.withColumnRenamed("src", "node")).withColumn(
        "node_hash", node_hash
    )
    targets = collect_set("dst").alias("targets")
    hubs = find_hot_keys(edges, "node_hash", targets_per_slice)
    if hubs is None:
        return edges.groupBy("node").agg(targets), None
    salt = pmod(xxhash64("dst"), ceil(col("row_count") / targets_per_slice)).alias(
        "slice"
    )
    regular_lists = (
        edges.join(hubs, "node_hash", "left_anti").groupBy("node").agg(targets)
    )
    return regular_lists, edges.join(hubs, "node_hash").groupBy("node", salt).agg(
        targets
    )


def build_adjacency_lists(
    edges: DataFrame,
    targets_per_slice: int = TARGETS_PER_SLICE,
    max_list_bytes: int = MAX_LIST_BYTES,
) -> DataFrame:
    """Return one row per source ``node`` with all its distinct ``targets``.

    Hub targets are deduplicated per slice and then merged. Raises ValueError if a hub's list is too large for a row.
    """
    regular_lists, hub_slices = split_adjacency(edges, targets_per_slice)
    if hub_slices is None:
        return regular_lists
    by_hub = materialize(hub_slices).groupBy("node")
    list_bytes = F.sum(
        octet_length(array_join("targets", "")) + _BYTES_PER_ELEMENT * size("targets")
    )
    if (
        oversized := by_hub.agg(list_bytes.alias("bytes"))
        .filter(col("bytes") > max_list_bytes)
        .first()
    ):
        raise ValueError(
            f"the targets of node {oversized.node} take {oversized.bytes} bytes, too many for one line"
        )
    return regular_lists.unionByName(
        by_hub.agg(flatten(collect_list("targets")).alias("targets"))
    )


def explode_adjacency_lists(
    adjacency_lists: DataFrame, *extra_columns: str
) -> DataFrame:
    """Explode `build_adjacency_lists` output into one ``node`` row per source and target, flagged by ``is_target``.

    Grouping the result covers every node in a single pass, including nodes with no incoming edges.
    """
    exploded_nodes = posexplode(array_prepend("targets", col("node"))).alias(
        "position", "node"
    )
    return (
        adjacency_lists.select(*extra_columns, exploded_nodes)
        .withColumn("is_target", col("position") > 0)
        .drop("position")
    )


def initial_ranks(adjacency_lists: DataFrame) -> DataFrame:
    """Compute each node's degrees and initial PageRank: 1 if it has outgoing edges, otherwise 0."""
    out_degree = F.sum(when(col("is_target"), 0).otherwise(col("links")))
    return (
        explode_adjacency_lists(
            adjacency_lists.withColumn("links", size("targets")), "links"
        )
        .groupBy("node")
        .agg(count_if("is_target").alias("in_degree"), out_degree.alias("out_degree"))
        .withColumn(
            "page_rank", when(col("out_degree") > 0, INITIAL_RANK).otherwise(0.0)
        )
    )


def find_popular_nodes(
    edges: DataFrame, min_fraction: float = POPULAR_EDGE_FRACTION
) -> DataFrame:
    """Find the targets of at least ``min_fraction`` of all edges (with duplicates), without shuffling a row per node.

    The first pass builds a fixed-size frequent-items sketch, which may have false positives but no false
    negatives. The second pass counts the candidates exactly and puts all other edges in a single group.
    """
    (candidates,) = edges.freqItems(["dst"], min_fraction / 2).first()
    is_candidate = col("dst").isin(candidates)
    counts = edges.groupBy(when(is_candidate, col("dst")).alias("node")).agg(
        count("*").alias("links")
    )
    summary = counts.agg(
        collect_list(struct("node", "links")).alias("nodes"),
        F.sum("links").alias("total_links"),
    )
    return summary.select(inline("nodes"), "total_links").filter(
        col("node").isNotNull() & (col("links") / col("total_links") >= min_fraction)
    )
