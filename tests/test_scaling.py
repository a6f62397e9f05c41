"""Tests for physical plan properties and data skew handling that matter on a large cluster."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.comparing import assert_rows_equal, get_executed_plan, settings
from triptych.operators import chemistry, incremental, pagerank, shapes, skew
from triptych.plans import graph, matches, players, requests, sketches
from triptych.sources.graph_files import parse_edges
from triptych.sources.storage import materialize
from triptych.sources.tables import load

# Simulate large inputs: disable auto-broadcast and partition coalescing, and lower the AQE skew thresholds.
_LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture(autouse=True)
def large_data(spark):
    with settings(spark, _LARGE_DATA_CONF):
        yield


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 30_000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


def _count_shuffles(df) -> int:
    """Count shuffles by distinct plan ID, since a cached plan's shuffle is printed at every scan of the cache."""
    return len(
        set(
            re.findall(
                r"Exchange .*plan_id=(\d+)",
                df._jdf.queryExecution().executedPlan().toString(),
            )
        )
    )


def _max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition, with AQE partition coalescing enabled."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (graph.link_edges, 1),
        (graph.sink_nodes, 2),
        (graph.rank_contributions, 2),
        (sketches.shape_key_audit, 2),
        (matches.event_counters, 0),
        (matches.player_match_counters, 1),
        (matches.minutes_played, 1),
        (players.player_match_metrics, 3),
        (players.player_totals, 4),
        (players.pair_chemistry, 6),
        (requests.lineup_validation, 5),
    ],
)
def test_query_plans_avoid_unscalable_operators_and_stay_within_shuffle_budget(
    spark, odd_data, query, shuffles
):
    plan = get_executed_plan(query(spark, odd_data))
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|SinglePartition|BroadcastExchange", plan
    )
    assert plan.count("Exchange ") <= shuffles


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            shapes.average_strokes(load(spark, odd_data, "shape_stats"), "kite")
        )
    assert "EqualTo(word,kite)" in plan
    assert (
        "ReadSchema: struct<word:string,recognized:string,total_strokes:string>" in plan
    )


def test_validation_parses_json_once(spark, odd_data):
    plan = get_executed_plan(sketches.recognition_counts_all_words(spark, odd_data))
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1


def test_pagerank_iteration_adds_one_shuffle(spark, odd_data):
    with pagerank.link_graph(
        parse_edges(load(spark, odd_data, "edge_lines"))
    ) as link_graph:
        ranks = link_graph.initial_ranks()
        assert (
            _count_shuffles(link_graph.iterate(ranks, 3))
            == _count_shuffles(link_graph.iterate(ranks, 2)) + 1
        )


def test_pagerank_with_hub_shuffles_ranks_once_per_iteration(spark):
    edges = spark.range(300).selectExpr(
        "string(if(id < 100, 0, id - 100)) AS src", "string(id % 150) AS dst"
    )

    def count_node_shuffles(iterations: int) -> int:
        plan = get_executed_plan(link_graph.iterate(ranks, iterations))
        return len(
            set(
                re.findall(
                    r"Exchange hashpartitioning\(node#\d+, \d+\).*plan_id=(\d+)", plan
                )
            )
        )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), pagerank.link_graph(
        edges, 0.85, 20
    ) as link_graph:
        ranks = link_graph.initial_ranks().select("node", "page_rank")
        assert link_graph.hub_lists is not None
        assert count_node_shuffles(3) == count_node_shuffles(2) + 1


def test_pagerank_with_hub_does_not_recompute_iterations(spark):
    edges = spark.range(300).selectExpr(
        "string(if(id < 100, 0, id - 100)) AS src", "string(id % 150) AS dst"
    )
    with pagerank.link_graph(edges, 0.85, 20) as link_graph:
        updated_ranks = link_graph.iterate(link_graph.initial_ranks(), 4)
        assert link_graph.hub_lists is not None
        assert (
            updated_ranks._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("Generate explode(targets")
            == 4
        )


def test_pagerank_iteration_reuses_exchange_for_stored_ranks(spark, odd_data):
    with pagerank.link_graph(
        parse_edges(load(spark, odd_data, "edge_lines"))
    ) as link_graph:
        updated_ranks = link_graph.iterate(
            link_graph.initial_ranks().select("node", "page_rank"), 1
        )
        updated_ranks.collect()
        assert (
            "ReusedExchange"
            in updated_ranks._jdf.queryExecution().executedPlan().toString()
        )


def test_hub_contributions_are_distributed_across_partitions(spark, hot_rows):
    edges = hot_rows.selectExpr("string(key) AS src", "text AS dst")
    ranks = spark.range(100).selectExpr("string(id) AS node", "2D AS stored_rank")
    contributions = pagerank.compute_rank_contributions(edges, ranks, hub_edges=1000)
    src_partitions = contributions.select("src", spark_partition_id()).collect()
    hub_row_counts = Counter(
        partition for src, partition in src_partitions if src == "0"
    )
    assert (
        hub_row_counts.total() == 10_000
        and max(hub_row_counts.values()) < hub_row_counts.total() / 2
    )


def test_hot_key_condition_detects_hot_key_with_few_false_positives(hot_rows):
    flagged_keys = [
        row.key
        for row in hot_rows.filter(
            skew.hot_key_condition(hot_rows, "key", 1000)
        ).collect()
    ]
    assert flagged_keys.count(0) == 10_000 and len(flagged_keys) < 10_050
    assert hot_rows.filter(skew.hot_key_condition(hot_rows, "key", 11_000)).isEmpty()
    assert hot_rows.filter(skew.hot_key_condition(hot_rows, "id", 0)).isEmpty()


def test_join_dimension_uses_skew_join_between_aggregations_on_join_key(hot_rows):
    key_counts = hot_rows.groupBy("key").count()
    skew_join_df = (
        skew.join_dimension(hot_rows, key_counts, "key")
        .groupBy("key")
        .agg(F.max("text"), F.sum("count"))
    )
    plain_join_df = (
        hot_rows.join(key_counts, "key")
        .groupBy("key")
        .agg(F.max("text"), F.sum("count"))
    )
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert_rows_equal(skew_join_df, plain_join_df)


def test_join_dimension_matches_int_and_bigint_keys(spark):
    bigint_df = spark.range(3).union(spark.range(2**40, 2**40 + 1))
    int_df = spark.range(2).selectExpr("int(id) AS id")
    assert (
        skew.join_dimension(bigint_df, int_df, "id").count()
        == skew.join_dimension(int_df, bigint_df, "id").count()
        == 2
    )


def test_row_numbers_for_hot_key_are_consecutive_across_partitions(hot_rows):
    numbered_df = skew.with_row_number(hot_rows, ["key"], ["id"], "number")
    assert_rows_equal(
        numbered_df.select("id", "number"),
        [
            (row_id, row_id // 3 + 1 if row_id % 3 == 0 else 1)
            for row_id in range(30_000)
        ],
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(hot_rows):
    top_df = skew.top_n_per_group(hot_rows, ["key"], [desc("id")], 2)
    assert re.search(
        r"(?s)Exchange .*WindowGroupLimit[^\n]*Partial", get_executed_plan(top_df)
    )
    assert_rows_equal(
        top_df.filter("key = 0").select("place", "id"), [(1, 29_997), (2, 29_994)]
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = spark.range(2).selectExpr("id", "if(id = 0, 10001, 1) AS copies")
    repeated_df = skew.repeat_rows(counts_df, "copies", chunk=100)
    assert_rows_equal(repeated_df.groupBy("id").count(), [(0, 10_001), (1, 1)])
    assert _max_partition_fraction(repeated_df) < 0.2


def test_player_pairs_of_large_match_are_distributed_across_partitions(spark):
    roster = spark.range(1, 1501).selectExpr(
        "1 AS match_id", "id AS player_id", "1 AS team_id", "0D AS rating_change"
    )
    assert _max_partition_fraction(chemistry.match_chemistry(materialize(roster))) < 0.2


@pytest.mark.parametrize(("max_listed", "is_join"), [(3, False), (2, True)])
def test_id_filter_falls_back_to_join_above_in_list_limit(
    spark, hot_rows, max_listed, is_join
):
    filtered_df = incremental.IdFilter(
        spark.range(1, 4).toDF("key"), "key", max_listed
    ).narrow(hot_rows)
    assert ("Join" in get_executed_plan(filtered_df)) == is_join
    assert_rows_equal(filtered_df.select("id"), [(1,), (2,)])
