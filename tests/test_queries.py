"""Compare the built-in queries with their reference SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_matches_sql
from triptych.plans.catalog import discover_queries
from triptych.sources.storage import materialize

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Approximate and k-means-based queries have no exact expected result. Other test modules check their invariants.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_sketches",
    "approx_stroke_quantiles",
    "approx_popular_nodes",
    "approx_rating_quantiles",
    "pagerank_converged",
    "player_clustering_job",
    "predictions_refresh",
    "cluster_centres",
    "player_style_clusters",
    "cluster_count_selection",
    "rating_model_quality",
    "win_prediction_requests",
    "answer_requests",
    "feed_to_answers",
    "stream_win_predictions",
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future[DataFrame]]]:
    """Run the selected tests' queries concurrently, since single-threaded query planning dominates their runtime."""

    def run_query(name: str, data_dir: str) -> DataFrame:
        return materialize(QUERIES[name](spark, data_dir))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


def test_only_exempt_queries_lack_reference_sql():
    assert set(QUERIES) - set(STATEMENTS) == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, data):
    assert_matches_sql(
        results[name, data].result(), STATEMENTS[name], request.getfixturevalue(data)
    )


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, data):
    assert results[name, data].result().collect() == []
