"""Tests for adjacency list files and PageRank."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests import by_hand
from tests.building import (
    create_df,
    with_line_numbers,
    write_tables,
    write_text,
    read_output_lines,
)
from tests.comparing import assert_rows_equal, get_executed_plan
from triptych.jobs import graph as jobs
from triptych.operators import pagerank
from triptych.operators.graph import build_adjacency_lists as gather_targets
from triptych.operators.graph import split_adjacency
from triptych.plans import graph as queries

LINES = [
    "# from to",
    "1\t2",
    "1 2",
    "1\t3",
    "2\t3",
    "3\t1",
    "3\t4",
    "5\t1",
    "",
    "1 2 3",
]
EDGES = {("1", "2"), ("1", "3"), ("2", "3"), ("3", "1"), ("3", "4"), ("5", "1")}
RANK_SCHEMA = "node string, stored_rank double"


def _make_web_graph() -> set[tuple[str, str]]:
    """Generate a graph with high in-degree and out-degree hubs, sinks, and closed cycles of several lengths."""
    rng = Random(1)
    edges = {(str(rng.randrange(80)), str(rng.randrange(100))) for _ in range(250)}
    edges |= {("hub", str(node)) for node in range(60)} | {
        (str(node), "0") for node in range(50)
    }
    for length in (1, 2, 5):
        edges |= {
            (f"loop{length}.{step}", f"loop{length}.{(step + 1) % length}")
            for step in range(length)
        }
        edges.add(("0", f"loop{length}.0"))
    return edges | {("0", str(node)) for node in range(20)}


def _reference_pagerank(edges: set, iterations: int) -> dict[str, float]:
    ranks = {}
    for _ in range(iterations):
        ranks = by_hand.run_pagerank_iteration(edges, ranks)
    return ranks


@pytest.fixture
def edge_path(tmp_path) -> str:
    return write_text(tmp_path / "edges.txt", LINES)


def test_update_ranks_reads_previous_iteration_output(spark, tmp_path, edge_path):
    adjacency_path = f"{tmp_path}/adjacency"
    rank_paths = [f"{tmp_path}/ranks{step}" for step in range(3)]
    jobs.build_adjacency(spark, edge_path, adjacency_path, rank_paths[0])
    jobs.update_ranks(spark, adjacency_path, rank_paths[0], rank_paths[1])
    jobs.update_ranks(spark, adjacency_path, rank_paths[1], rank_paths[2])
    assert sorted(read_output_lines(adjacency_path)) == [
        "1\t['2', '3']",
        "2\t['3']",
        "3\t['1', '4']",
        "5\t['1']",
    ]
    assert [sorted(read_output_lines(path)) for path in rank_paths] == [
        ["1,1.00000", "2,1.00000", "3,1.00000", "4,0.00000", "5,1.00000"],
        ["1,1.42500", "2,0.57500", "3,1.42500", "4,0.57500", "5,0.15000"],
        ["1,0.88313", "2,0.75563", "3,1.24438", "4,0.75563", "5,0.15000"],
    ]


@pytest.mark.parametrize("hub_edges", [0, 4, 100])
def test_contributions_with_nulls_and_duplicates_are_independent_of_hub_threshold(
    spark, hub_edges
):
    edge_rows = [
        ("a", "b"),
        ("a", "b"),
        ("a", "a"),
        ("a", ""),
        ("a", None),
        ("a", None),
        (None, "a"),
        (None, None),
    ]
    edge_rows += [
        ("b", None),
        ("b", None),
        ("", "a"),
        ("new", "a"),
        ("new", "A"),
        ("twice", "a"),
    ]
    rank_rows = [
        ("a", 2.0),
        ("b", None),
        ("", 0.0),
        (None, 7.0),
        ("gone", 9.0),
        ("twice", 3.0),
        ("twice", 4.0),
    ]
    edges_df = create_df(spark, edge_rows, "src string, dst string")
    ranks_df = create_df(spark, rank_rows, RANK_SCHEMA)
    contributions_df = pagerank.compute_rank_contributions(
        edges_df, ranks_df, hub_edges
    )
    assert contributions_df.columns == [
        "src",
        "dst",
        "out_degree",
        "src_rank",
        "contribution",
    ]
    expected = [("a", dst, 4, 2.0, 0.5) for dst in ("b", "a", "", None)] + [
        ("new", dst, 2, 1.0, 0.5) for dst in "aA"
    ]
    expected += [("b", None, 1, 1.0, 1.0), ("", "a", 1, 0.0, 0.0)]
    expected += [("twice", "a", 1, rank, rank) for rank in (3.0, 4.0)]
    assert_rows_equal(contributions_df, expected)
    assert (
        pagerank.compute_rank_contributions(
            edges_df.limit(0), ranks_df, hub_edges
        ).collect()
        == []
    )


def test_build_adjacency_emits_one_row_and_one_sorted_line_per_hub(spark, tmp_path):
    edge_path = write_text(
        tmp_path / "edges.txt", [f"{src} {dst}" for src, dst in _make_web_graph()] * 2
    )
    adjacency_path = f"{tmp_path}/adjacency"
    initial_ranks_path = f"{tmp_path}/start"
    adjacency_df = jobs.build_adjacency(
        spark, edge_path, adjacency_path, initial_ranks_path, targets_per_slice=25
    )
    targets_by_node = {
        node: sorted(dst for src, dst in _make_web_graph() if src == node)
        for edge in _make_web_graph()
        for node in edge
    }
    assert_rows_equal(
        adjacency_df,
        [
            (
                node,
                len(targets),
                str(targets) if targets else None,
                float(bool(targets)),
            )
            for node, targets in targets_by_node.items()
        ],
    )
    assert sorted(read_output_lines(adjacency_path)) == sorted(
        f"{node}\t{targets}" for node, targets in targets_by_node.items() if targets
    )
    assert_rows_equal(
        jobs.update_ranks(
            spark, adjacency_path, initial_ranks_path, f"{tmp_path}/next"
        ),
        _reference_pagerank(_make_web_graph(), 1).items(),
    )


def test_oversized_adjacency_list_raises_error_naming_the_node(spark):
    with pytest.raises(ValueError, match="node hub .* too many for one line"):
        gather_targets(
            create_df(spark, _make_web_graph(), "src string, dst string"),
            targets_per_slice=25,
            max_list_bytes=1000,
        )


def test_slicing_hubs_does_not_change_ranks(spark):
    edges_df = create_df(
        spark, [*_make_web_graph(), *_make_web_graph()], "src string, dst string"
    )
    with pagerank.link_graph(edges_df, targets_per_slice=16) as graph:
        assert max(len(row.targets) for row in graph.links.collect()) <= 16
        ranks_df = pagerank.compute_pagerank(graph, rounds=6)
    assert_rows_equal(
        ranks_df.select("node", "page_rank"),
        _reference_pagerank(_make_web_graph(), 6).items(),
    )


def test_hubs_are_not_broadcast_on_string_keys(spark):
    non_hub_df, hub_slices_df = split_adjacency(
        create_df(spark, _make_web_graph(), "src string, dst string"), 40
    )
    assert {row.node for row in hub_slices_df.collect()} == {"hub"}
    for df in (non_hub_df, hub_slices_df):
        assert not re.search(
            r"BroadcastExchange .*input\[\d+, string", get_executed_plan(df)
        )


def test_links_are_recomputed_after_cache_eviction(spark):
    with pagerank.link_graph(
        create_df(spark, _make_web_graph(), "src string, dst string"),
        targets_per_slice=16,
    ) as graph:
        ranks_df = pagerank.compute_pagerank(graph, rounds=1)
        spark.catalog.clearCache()
        assert_rows_equal(
            graph.iterate(ranks_df, 1).select("node", "page_rank"),
            _reference_pagerank(_make_web_graph(), 2).items(),
        )


def test_interrupted_pagerank_resumes_from_checkpoint(
    spark, tmp_path, edge_path, monkeypatch
):
    original_iterate = pagerank.LinkGraph.iterate
    requested_rounds = []

    def fail_on_second_call(graph, ranks, rounds):
        requested_rounds.append(rounds)
        if len(requested_rounds) == 2:
            raise InterruptedError
        return original_iterate(graph, ranks, rounds)

    monkeypatch.setattr(pagerank.LinkGraph, "iterate", fail_on_second_call)
    with pytest.raises(InterruptedError):
        jobs.rank_nodes(spark, edge_path, f"{tmp_path}/ranks", rounds=7)
    jobs.rank_nodes(spark, edge_path, f"{tmp_path}/ranks", rounds=7)
    assert requested_rounds == [5, 2, 2]
    expected = [
        f"{node},{rank:.5f}" for node, rank in _reference_pagerank(EDGES, 7).items()
    ]
    assert sorted(read_output_lines(tmp_path / "ranks")) == sorted(expected)


def test_spark_job_count_does_not_grow_exponentially_with_hub(spark, tmp_path):
    edges = EDGES | {("1", str(node)) for node in range(pagerank.TARGETS_PER_SLICE + 1)}
    edge_path = write_text(tmp_path / "edges.txt", map(" ".join, edges))
    sc = spark.sparkContext

    def count_spark_jobs(rounds: int) -> int:
        path = f"{tmp_path}/ranks{rounds}"
        sc.setLocalProperty("spark.jobGroup.id", path)
        try:
            jobs.rank_nodes(spark, edge_path, path, rounds=rounds)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(path))

    assert 0 < count_spark_jobs(5) < 2 * count_spark_jobs(2)
    expected = [
        f"{node},{rank:.5f}" for node, rank in _reference_pagerank(edges, 5).items()
    ]
    assert sorted(read_output_lines(tmp_path / "ranks5")) == sorted(expected)


def test_fingerprint_depends_on_distinct_edges_and_damping(spark):
    def compute_fingerprint(edges: list, damping: float = 0.85) -> str:
        with pagerank.link_graph(
            create_df(spark, edges, "src string, dst string"), damping
        ) as graph:
            return graph.fingerprint()

    edges = sorted(EDGES)
    baseline = compute_fingerprint(edges)
    assert baseline == compute_fingerprint(edges[::-1] * 2)
    assert baseline not in (
        compute_fingerprint(edges[1:]),
        compute_fingerprint(edges, damping=0.5),
    )


@pytest.mark.parametrize(("threshold", "settled"), [(0.25, True), (1e-9, False)])
def test_warm_start_stops_at_convergence_or_max_rounds(
    spark, tmp_path, edge_path, threshold, settled
):
    old_ranks = {"1": 3.0, "3": 0.2, "gone": 9.0}
    ranks, rounds, mean_delta = (
        by_hand.run_pagerank_iteration(EDGES, old_ranks),
        1,
        threshold,
    )
    while rounds < 4 and mean_delta >= threshold:
        previous_ranks, ranks, rounds = (
            ranks,
            by_hand.run_pagerank_iteration(EDGES, ranks),
            rounds + 1,
        )
        mean_delta = sum(
            abs(ranks[node] - previous_ranks[node]) for node in ranks
        ) / len(ranks)

    old_path = write_text(
        tmp_path / "old.txt", [f"{node},{rank}" for node, rank in old_ranks.items()]
    )
    refreshed_df = jobs.refresh_ranks(
        spark, edge_path, old_path, f"{tmp_path}/new", threshold=threshold, max_rounds=4
    )
    assert_rows_equal(
        refreshed_df,
        [
            (node, old_ranks.get(node), rank, rounds, settled)
            for node, rank in ranks.items()
        ],
    )
    with pytest.raises(FileExistsError):
        jobs.refresh_ranks(spark, edge_path, old_path, old_path)


def test_converged_ranks_match_exact_solution_within_tolerance(spark, tmp_path):
    lines = [f"{src}\t{dst}" for src, dst in _make_web_graph()] * 2 + [
        "# comment",
        "lonely",
    ]
    rank_rows = queries.pagerank_converged(
        spark, write_tables(tmp_path, edge_lines=with_line_numbers(lines))
    ).collect()
    exact_ranks = by_hand.solve_exact_pagerank(_make_web_graph())
    expected_shares = {
        node: rank / sum(exact_ranks.values()) for node, rank in exact_ranks.items()
    }
    assert {row.node: row.page_rank for row in rank_rows} == pytest.approx(
        exact_ranks, rel=1e-3
    )
    assert {row.node: row.rank_share for row in rank_rows} == pytest.approx(
        expected_shares, rel=1e-3
    )


def test_approx_popular_nodes_finds_all_heavy_hitters_with_exact_counts(
    spark, tmp_path
):
    counts = {"hub": 3000, "007": 20, "7": 19} | {f"rare{i}": 1 for i in range(6961)}
    lines = [f"src {node}" for node, count in counts.items() for _ in range(count)] + [
        "# src hub",
        "a b hub",
    ]
    Random(1).shuffle(lines)
    popular_df = queries.approx_popular_nodes(
        spark, write_tables(tmp_path, edge_lines=with_line_numbers(lines))
    )
    assert_rows_equal(popular_df, [("hub", 3000, 10_000), ("007", 20, 10_000)])


@pytest.mark.parametrize("options", [{"rounds": 0}, {"damping": 1.0}])
def test_rank_nodes_rejects_invalid_options(spark, tmp_path, edge_path, options):
    with pytest.raises(ValueError, match=next(iter(options))):
        jobs.rank_nodes(spark, edge_path, f"{tmp_path}/ranks", **options)
