"""Queries on the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.operators import graph, pagerank
from triptych.sources.graph_files import parse_edges, parse_ranks
from triptych.sources.tables import load


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edges(load(spark, data_dir, "edge_lines"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw edge list and count the occurrences of each edge."""
    return graph.count_edges(_load_edges(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's in-degree and out-degree, counting distinct edges."""
    return graph.compute_node_degrees(_load_edges(spark, data_dir))


def sink_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes with no outgoing edges, which leak rank from the graph."""
    return graph.sink_nodes(_load_edges(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes with each in-degree and each out-degree."""
    return graph.compute_degree_distribution(_load_edges(spark, data_dir))


def approx_popular_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes with the most incoming links, as a cheap approximation of the ranking."""
    return graph.find_popular_nodes(_load_edges(spark, data_dir))


def stored_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rank per node from the rank file of an earlier crawl."""
    return parse_ranks(load(spark, data_dir, "rank_lines"))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's contribution from the stored ranks, to show where a node's rank comes from."""
    return pagerank.compute_rank_contributions(
        _load_edges(spark, data_dir), stored_ranks(spark, data_dir)
    )


def top_ranked_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 nodes after 10 PageRank iterations, with their in-degree and out-degree."""
    with pagerank.link_graph(_load_edges(spark, data_dir)) as links:
        ranks = pagerank.compute_pagerank(links)
    return pagerank.get_top_ranked(ranks).select(
        "node", "place", "page_rank", "in_degree", "out_degree"
    )


def pagerank_round_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return convergence statistics for each of 10 PageRank iterations, to help tune the iteration count."""
    with pagerank.link_graph(_load_edges(spark, data_dir)) as links:
        return pagerank.compute_iteration_stats(links)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's rank and share of the total, converged to within 0.1% of the fixed point."""
    with pagerank.link_graph(_load_edges(spark, data_dir)) as links:
        return pagerank.run_until_converged(links)
