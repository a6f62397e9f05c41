"""Tests that compare queries with their SQL equivalents in DuckDB, on sample and edge-case documents."""

from __future__ import annotations

import duckdb
import pytest

from tests.building import write_parquet
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, stored
from triptych.llm import queries, queries_sql

STATEMENTS = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.license_findings: queries_sql.LICENSE_NAMES,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_data, tmp_path, query):
    rows = [
        *stored(sample_data, "documents", "doc_id", "text"),
        *enumerate(EDGE_CASE_TEXTS * 2, -100),
    ]
    path = write_parquet(
        tmp_path / "documents.parquet", rows, "doc_id long, text string"
    )
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{path}'")
        expected = conn.sql(STATEMENTS[query])
        assert_rows_equal(
            query(spark, str(tmp_path)).select(expected.columns), expected.fetchall()
        )
