"""Jobs that build adjacency files and rank files from edge lists. Each returns the rows it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from triptych.operators import graph, pagerank
from triptych.session import run_concurrently
from triptych.sources.graph_files import (
    read_adjacency,
    read_edges,
    read_ranks,
    with_neighbor_list,
    write_adjacency,
    write_ranks,
)
from triptych.sources.storage import list_names, materialize, require_absent, save_table


def write_adjacency_file(
    spark: SparkSession, edge_path: str, adjacency_path: str
) -> None:
    """Write one line per source node in an edge list, containing its distinct targets."""
    write_adjacency(
        with_neighbor_list(graph.build_adjacency_lists(read_edges(spark, edge_path))),
        adjacency_path,
    )


def build_adjacency(
    spark: SparkSession,
    edge_path: str,
    adjacency_path: str,
    rank_path: str,
    *,
    targets_per_slice: int = graph.TARGETS_PER_SLICE,
) -> DataFrame:
    """Write the adjacency file (one line per source node) and the initial rank file for an edge list."""
    require_absent(spark, adjacency_path, rank_path)
    adjacency_df = materialize(
        with_neighbor_list(
            graph.build_adjacency_lists(read_edges(spark, edge_path), targets_per_slice)
        )
    )

    def write_initial_ranks() -> DataFrame:
        initial_ranks_df = materialize(graph.initial_ranks(adjacency_df))
        write_ranks(initial_ranks_df, rank_path)
        return initial_ranks_df

    ranks_df, _ = run_concurrently(
        spark,
        [write_initial_ranks, lambda: write_adjacency(adjacency_df, adjacency_path)],
    )
    sources_df = adjacency_df.selectExpr(
        "node", "size(targets) AS out_degree", "neighbors"
    )
    sinks_df = ranks_df.filter("out_degree = 0").selectExpr(
        "node", "out_degree", "page_rank AS initial_rank"
    )
    return sources_df.withColumn("initial_rank", lit(graph.INITIAL_RANK)).unionByName(
        sinks_df, allowMissingColumns=True
    )


def update_ranks(
    spark: SparkSession,
    adjacency_path: str,
    old_rank_path: str,
    new_rank_path: str,
    *,
    damping: float = pagerank.DAMPING,
) -> DataFrame:
    """Apply one PageRank iteration to a rank file and write the result to a new rank file."""
    require_absent(spark, new_rank_path)
    adjacency_df = read_adjacency(spark, adjacency_path)
    old_ranks_df = read_ranks(spark, old_rank_path)
    ranks_df = materialize(pagerank.update_ranks(adjacency_df, old_ranks_df, damping))
    write_ranks(ranks_df, new_rank_path)
    return ranks_df


def rank_nodes(
    spark: SparkSession,
    edge_path: str,
    rank_path: str,
    *,
    rounds: int = pagerank.NUM_ITERATIONS,
    damping: float = pagerank.DAMPING,
) -> DataFrame:
    """Run a fixed number of PageRank iterations on an edge list and write a rank file.

    Ranks are checkpointed every few iterations under ``<rank_path>.progress``. An interrupted job resumes
    from the latest checkpoint when rerun with the same edges and damping factor.
    """
    if rounds < 1:
        raise ValueError(f"rounds must be at least 1, not {rounds}")
    require_absent(spark, rank_path)
    with pagerank.link_graph(read_edges(spark, edge_path), damping) as link_graph:
        checkpoint_dir = f"{rank_path.rstrip('/')}.progress/{link_graph.fingerprint()}"
        checkpointed_rounds = [
            int(name) for name in list_names(spark, checkpoint_dir, "[0-9]*")
        ]
        completed_rounds = max(
            (n for n in checkpointed_rounds if n <= rounds), default=0
        )
        ranks_df = (
            spark.read.parquet(f"{checkpoint_dir}/{completed_rounds}")
            if completed_rounds
            else link_graph.initial_ranks()
        )
        while completed_rounds < rounds:
            num_iterations = min(
                pagerank.CHECKPOINT_INTERVAL, rounds - completed_rounds
            )
            completed_rounds += num_iterations
            ranks_df = save_table(
                link_graph.iterate(
                    ranks_df.select("node", "page_rank"), num_iterations
                ),
                f"{checkpoint_dir}/{completed_rounds}",
            )
    write_ranks(ranks_df, rank_path)
    return ranks_df.select("node", "page_rank")


def refresh_ranks(
    spark: SparkSession,
    edge_path: str,
    old_rank_path: str,
    new_rank_path: str,
    *,
    threshold: float = pagerank.CONVERGENCE_THRESHOLD,
    max_rounds: int = pagerank.MAX_ITERATIONS,
) -> DataFrame:
    """Run PageRank on a new crawl until convergence, warm-starting from a previous rank file."""
    require_absent(spark, new_rank_path)
    with pagerank.link_graph(read_edges(spark, edge_path)) as link_graph:
        ranks_df = pagerank.warm_start_pagerank(
            link_graph, read_ranks(spark, old_rank_path), threshold, max_rounds
        )
    write_ranks(ranks_df, new_rank_path)
    return ranks_df
