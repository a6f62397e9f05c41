"""Unnormalised PageRank: ``rank = (1 - damping) + damping * sum(contributions)``.

Each distinct incoming edge contributes the source's rank divided by the source's out-degree.
The rank of dangling nodes (nodes with no outgoing edges) is not redistributed.

The iterative operators partition and cache the adjacency lists once. Each iteration then shuffles only
partial sums and, if the graph has hubs, one rank per node. Ranks are checkpointed to shared storage
every few iterations, which limits recomputation after an executor failure to those iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from triptych.functions.numbers import round5
from triptych.operators.graph import (
    INITIAL_RANK,
    TARGETS_PER_SLICE,
    initial_ranks,
    explode_adjacency_lists,
    split_adjacency,
)
from triptych.operators.skew import hot_key_condition, join_dimension
from triptych.sources.storage import (
    cached,
    discard,
    materialize,
    write_replaceable_atomically,
    create_scratch_dir,
)

DAMPING = 0.85
NUM_ITERATIONS = 10
CHECKPOINT_INTERVAL = 5
CONVERGENCE_THRESHOLD = 0.001
MAX_ITERATIONS = 30

# Iterations between convergence checks. Rank in a cycle of length 1, 2 or 3 returns to its origin in this many steps.
_CYCLE_LENGTH = 6
# Sentinel slice number for non-hub nodes.
_UNSLICED = -1


def _apply_damping(
    contribution_sum: Column, damping: float, rounded: bool = True
) -> Column:
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    rank = (1 - damping) + damping * contribution_sum
    return round5(rank) if rounded else rank


def _compute_source_shares(
    out_degrees: DataFrame, stored_ranks: DataFrame
) -> DataFrame:
    """Add each source's stored rank (the initial rank for new nodes) and its per-edge contribution."""
    rank = coalesce("stored_rank", lit(INITIAL_RANK))
    return out_degrees.join(stored_ranks, "node", "left").select(
        *out_degrees.columns,
        rank.alias("src_rank"),
        (rank / col("out_degree")).alias("share"),
    )


def _with_out_degree(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and add the ``out_degree`` of the source ``node``, using one shuffle and one sort."""
    source_window = Window.partitionBy("node")
    ordered_window = source_window.orderBy(*edges.drop("node").columns)
    is_first_occurrence = row_number().over(ordered_window) == F.rank().over(
        ordered_window
    )
    distinct_edges = edges.withColumn("_is_first_copy", is_first_occurrence).filter(
        "_is_first_copy"
    )
    return distinct_edges.select(
        *edges.columns, count("*").over(source_window).alias("out_degree")
    )


def compute_rank_contributions(
    edges: DataFrame, stored_ranks: DataFrame, hub_edges: int = TARGETS_PER_SLICE
) -> DataFrame:
    """Compute the undamped rank contribution of each distinct edge. Edges with a null source are dropped.

    Edges are shuffled once, by source. Hubs (sources with more than ``hub_edges`` edges) would skew that shuffle,
    so they use a distributed deduplication and count instead, followed by a join that Spark can split.
    """
    edges = edges.filter(col("src").isNotNull()).withColumnRenamed("src", "node")
    is_hub = hot_key_condition(edges, "node", hub_edges)
    non_hub_shares = _compute_source_shares(
        _with_out_degree(edges.filter(~is_hub)), stored_ranks
    )
    hub_links = edges.filter(is_hub).distinct()
    hub_shares = _compute_source_shares(
        hub_links.groupBy("node").agg(count("*").alias("out_degree")), stored_ranks
    )
    contributions = join_dimension(hub_links, hub_shares, "node").unionByName(
        non_hub_shares
    )
    return contributions.withColumnsRenamed({"node": "src", "share": "contribution"})


def update_ranks(
    adjacency_lists: DataFrame, stored_ranks: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Run one iteration over the adjacency lists, starting from the stored ranks and rounding to five decimals."""
    out_degrees = adjacency_lists.groupBy("node").agg(
        F.sum(size("targets")).alias("out_degree")
    )
    sources = join_dimension(
        adjacency_lists, _compute_source_shares(out_degrees, stored_ranks), "node"
    )
    contribution_sum = F.sum(when(col("is_target"), col("share")).otherwise(0.0))
    return (
        explode_adjacency_lists(sources, "share")
        .groupBy("node")
        .agg(_apply_damping(contribution_sum, damping).alias("page_rank"))
    )


@dataclass(frozen=True)
class LinkGraph:
    """Cached adjacency lists for iterative PageRank. Create one with the `link_graph` context manager.

    ``lists`` is partitioned by node, and also by slice if the graph has hubs. In that case, ``hub_lists`` has one
    row per hub node and slice, with the hub's total out-degree.
    """

    lists: DataFrame
    hub_lists: DataFrame | None
    damping: float

    @property
    def links(self) -> DataFrame:
        """All adjacency rows, as ``node`` and ``targets``."""
        return self.lists.drop("slice")

    def initial_ranks(self) -> DataFrame:
        """Return the degrees and initial ``page_rank`` of every node."""
        return materialize(initial_ranks(self.links))

    def iterate(
        self, ranks: DataFrame, rounds: int, *, rounded: bool = True
    ) -> DataFrame:
        """Run ``rounds`` iterations, saving the input ``page_rank`` as ``previous_rank`` and keeping other columns."""
        min_rank = _apply_damping(lit(0.0), self.damping, rounded)
        share = (coalesce("page_rank", min_rank) / col("out_degree")).alias("share")
        new_rank = _apply_damping(F.sum("share"), self.damping, rounded).alias(
            "page_rank"
        )

        # Spark would infer this filter for only one of the two uses of the ranks, which would prevent shuffle reuse.
        input_ranks = ranks.drop("previous_rank").filter("node IS NOT NULL")
        # Nodes with no incoming edges all have the same rank, so only the other nodes are tracked between iterations.
        current_ranks = input_ranks.select("node", "page_rank")
        for _ in range(rounds):
            contributions = self._with_source_ranks(current_ranks).select(
                "targets", share
            )
            current_ranks = (
                contributions.select(explode("targets").alias("node"), "share")
                .groupBy("node")
                .agg(new_rank)
            )
        return (
            input_ranks.join(
                current_ranks.withColumnRenamed("page_rank", "new_rank").hint("merge"),
                "node",
                "left",
            )
            .withColumns(
                {
                    "previous_rank": col("page_rank"),
                    "page_rank": coalesce("new_rank", min_rank),
                }
            )
            .drop("new_rank")
        )

    def _with_source_ranks(self, ranks: DataFrame) -> DataFrame:
        """Join ranks to the adjacency lists without shuffling the lists. A hub's rank is replicated to each slice.

        ``ranks`` must appear in the plan only once. Adaptive query execution does not reuse a shuffle that reads
        from a cache, so a second reference would double the work of all earlier iterations.
        """
        if self.hub_lists is None:
            return self.lists.join(ranks.hint("merge"), "node", "left").withColumn(
                "out_degree", size("targets")
            )
        # Use a full outer join: a hub with no incoming edges has no rank row but still needs its out-degree.
        slice_ranks = ranks.join(
            self.hub_lists.hint("shuffle_hash"), "node", "full"
        ).fillna(_UNSLICED, "slice")
        sources = self.lists.join(slice_ranks.hint("merge"), ["node", "slice"], "left")
        return sources.withColumn("out_degree", coalesce("out_degree", size("targets")))

    def fingerprint(self) -> str:
        """Hash the adjacency lists and damping factor so that saved ranks are never applied to a different graph."""
        row_hash = xxhash64("node", sort_array("targets"), lit(self.damping))
        return self.links.agg(F.hex(coalesce(bit_xor(row_hash), lit(0)))).first()[0]


@contextmanager
def link_graph(
    edges: DataFrame,
    damping: float = DAMPING,
    targets_per_slice: int = TARGETS_PER_SLICE,
) -> Iterator[LinkGraph]:
    """Yield a `LinkGraph` with cached adjacency lists, partitioned and sorted by the per-iteration join keys."""
    adjacency_lists, hub_slices = split_adjacency(edges, targets_per_slice)
    join_keys = ["node"] if hub_slices is None else ["node", "slice"]
    if hub_slices is not None:
        adjacency_lists = (
            adjacency_lists.withColumn("slice", lit(_UNSLICED))
            .unionByName(hub_slices)
            .repartition(*join_keys)
        )
    with cached(adjacency_lists.sortWithinPartitions(*join_keys)) as adjacency_lists:
        hub_lists = None
        if hub_slices is not None:
            out_degree = (
                F.sum("links").over(Window.partitionBy("node")).alias("out_degree")
            )
            slice_sizes = adjacency_lists.filter(col("slice") != _UNSLICED).select(
                *join_keys, size("targets").alias("links")
            )
            hub_lists = materialize(slice_sizes.select(*join_keys, out_degree))
        yield LinkGraph(adjacency_lists, hub_lists, damping)


def compute_pagerank(graph: LinkGraph, rounds: int = NUM_ITERATIONS) -> DataFrame:
    """Return each node's rank and degrees after a fixed number of iterations, each rounded to five decimals."""
    ranks = graph.initial_ranks()
    for completed_rounds in range(0, rounds, CHECKPOINT_INTERVAL):
        ranks = materialize(
            graph.iterate(ranks, min(CHECKPOINT_INTERVAL, rounds - completed_rounds))
        )
    return ranks.select("node", "page_rank", "in_degree", "out_degree")


def get_top_ranked(ranks: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` highest-ranked nodes with their ``place``, breaking ties by ascending node id."""
    sort_order = [desc("page_rank"), asc("node")]
    return (
        ranks.orderBy(*sort_order)
        .limit(top_n)
        .withColumn("place", row_number().over(Window.orderBy(*sort_order)))
    )


def compute_iteration_stats(
    graph: LinkGraph, rounds: int = NUM_ITERATIONS
) -> DataFrame:
    """Return the node count, total, sink and maximum rank, and rank change for each `compute_pagerank` iteration."""
    if rounds < 1:
        raise ValueError(f"rounds must be at least 1, not {rounds}")
    ranks = graph.initial_ranks().drop("in_degree")
    history = []
    for round_no in range(1, rounds + 1):
        ranks = materialize(graph.iterate(ranks, 1))
        history.append(ranks.withColumn("round_no", lit(round_no)))
    change = F.abs(col("page_rank") - col("previous_rank"))
    return (
        reduce(DataFrame.unionByName, history)
        .groupBy("round_no")
        .agg(
            count("*").alias("nodes"),
            F.sum("page_rank").alias("total_rank"),
            F.sum(when(col("out_degree") == 0, col("page_rank")).otherwise(0.0)).alias(
                "sink_rank"
            ),
            F.max("page_rank").alias("top_rank"),
            F.sum(change).alias("total_change"),
            F.max(change).alias("max_change"),
        )
    )


def warm_start_pagerank(
    graph: LinkGraph,
    stored_ranks: DataFrame,
    threshold: float = CONVERGENCE_THRESHOLD,
    max_rounds: int = MAX_ITERATIONS,
) -> DataFrame:
    """Iterate from stored ranks until the mean absolute change is below ``threshold``, up to ``max_rounds`` times.

    The first iteration skips the convergence check because it would compare ranks from two different
    graphs. New nodes start at the initial rank, and nodes no longer in the graph are dropped.
    """
    old_ranks = stored_ranks.select("node", col("stored_rank").alias("old_rank"))
    start_ranks = materialize(
        initial_ranks(graph.links).join(old_ranks, "node", "left")
    )
    ranks = start_ranks.select(
        "node", coalesce("old_rank", "page_rank").alias("page_rank")
    )
    mean_change = coalesce(
        avg(F.abs(col("page_rank") - col("previous_rank"))), lit(0.0)
    )
    spark = ranks.sparkSession
    rounds = 0
    converged = False
    checkpoint_dir = create_scratch_dir(spark)
    while rounds < max_rounds and not converged:
        next_ranks = graph.iterate(ranks, 1)
        rounds += 1
        write_replaceable_atomically(
            spark, f"{checkpoint_dir}/{rounds}", next_ranks.write.parquet
        )
        discard(spark, f"{checkpoint_dir}/{rounds - 1}")
        ranks = spark.read.schema(next_ranks.schema).parquet(
            f"{checkpoint_dir}/{rounds}"
        )
        converged = rounds > 1 and ranks.agg(mean_change).first()[0] < threshold
    rank_comparison = start_ranks.select("node", "old_rank").join(
        ranks.select("node", "page_rank"), "node"
    )
    return rank_comparison.withColumns(
        {"rounds": lit(rounds), "settled": lit(converged)}
    )


def run_until_converged(graph: LinkGraph, tolerance: float = 0.001) -> DataFrame:
    """Compute each node's ``page_rank`` and ``rank_share`` to within a relative ``tolerance`` of the fixed point.

    Let ``base`` be the ranks after m iterations from zero. The fixed point is the sum of ``base`` propagated
    over 0, m, 2m, ... hops, and the error of any rank vector is the same series applied to its change over m
    iterations. So once no node changes by more than a given fraction of its ``base``, no node's relative
    error exceeds that fraction, regardless of the size of the graph or its hubs.
    """
    if tolerance < 1e-10:
        raise ValueError(
            f"a tolerance of {tolerance} is finer than sums of doubles can meet"
        )
    # Tighten the tolerance because rank_share is a ratio of two values whose errors may have opposite signs.
    max_error = tolerance / (2 + tolerance)
    slowest_decay = graph.damping**_CYCLE_LENGTH
    rank = col("page_rank")
    delta = col("page_rank") - col("previous_rank")

    first_iteration_ranks = graph.initial_ranks().select(
        "node", lit(1 - graph.damping).alias("page_rank")
    )
    ranks = materialize(
        graph.iterate(first_iteration_ranks, _CYCLE_LENGTH - 1, rounded=False)
    ).withColumn("base", rank)
    previous_error, extrapolated = math.inf, False
    while True:
        ranks = materialize(graph.iterate(ranks, _CYCLE_LENGTH, rounded=False))
        error, total_rank = ranks.agg(
            F.max(F.abs(delta) / col("base")), F.sum(rank)
        ).first()
        if error is None or error <= max_error:
            return ranks.select(
                "node", rank, (rank / lit(total_rank)).alias("rank_share")
            )
        if not extrapolated and error > previous_error * slowest_decay / 2:
            # The residual comes from rank trapped in closed cycles. It decays at a known rate, so the rest
            # of its geometric series can be added in one step (power extrapolation, Haveliwala et al. 2003).
            ranks = ranks.withColumn(
                "page_rank", rank + delta * slowest_decay / (1 - slowest_decay)
            )
            extrapolated = True
        previous_error = error
