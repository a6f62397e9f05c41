"""Distributed connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from triptych.operators.skew import join_dimension
from triptych.sources.storage import create_empty_df, materialize


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-priority node among itself and its neighbours. Seed 0 uses ids as priorities."""

    def priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    preferred = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), preferred.alias("preferred")
    )
    return endpoints.groupBy("node").agg(
        min_by("preferred", priority("preferred")).alias("parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            join_dimension(edges, parents.toDF(endpoint, "parent"), endpoint)
            .withColumn(endpoint, col("parent"))
            .drop("parent")
        )
    return edges.filter(col("a") != col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with the smallest node id in its ``component``.

    Each iteration contracts nodes that share a parent, and fully contracted components drop out.
    The first iteration prefers small ids, which resolves every star and clique. Later ones use hashed priorities,
    so long chains converge in logarithmically many iterations. Each iteration is materialized to shared storage.
    """
    parent_maps: list[DataFrame] = []
    while not edges.isEmpty():
        parent_maps.append(materialize(_choose_parents(edges, len(parent_maps))))
        edges = materialize(_contract_edges(edges, parent_maps[-1]))
    if not parent_maps:
        return create_empty_df(edges.sparkSession, "node long, component long")

    initial_parents, *remaining_maps = parent_maps
    if not remaining_maps:
        return initial_parents.toDF("node", "component")
    roots = remaining_maps.pop().toDF("node", "root")
    for parents in reversed(remaining_maps):
        joined = join_dimension(parents, roots.toDF("parent", "root"), "parent", "left")
        roots = joined.select("node", coalesce("root", "parent").alias("root"))
    # A component's smallest node is its own parent in the first iteration, so it appears in `roots`.
    component_ids = join_dimension(
        roots, roots.groupBy("root").agg(F.min("node").alias("component")), "root"
    )
    labelled = join_dimension(
        initial_parents,
        component_ids.select(col("node").alias("parent"), "component"),
        "parent",
        "left",
    )
    return labelled.select("node", coalesce("component", "parent").alias("component"))
