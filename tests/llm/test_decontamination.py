"""Tests for benchmark decontamination against a reference dynamic programming edit distance."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    create_docs_df,
    get_executed_plan,
    random_words,
    stored,
    with_conflicting_columns,
)
from triptych.llm import cgk, queries
from triptych.llm.benchmark_index import BenchmarkIndex
from triptych.llm.decontamination import drop_contaminated, find_contamination
from triptych.llm.edit_distance import find_best_match

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distances(pattern, text, anywhere=True):
    """Return the edit distance from the pattern to the best-matching substring ending at each position.

    If ``anywhere`` is false, return the distance to each prefix of the text instead.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (pattern_word != text_word),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return row


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    edits, start, end = find_best_match(pattern, text, len(pattern))
    assert (
        edits
        == min(reference_edit_distances(pattern, text))
        == reference_edit_distances(pattern, text[start:end], anywhere=False)[-1]
    )


def test_cgk_embeddings_realign_after_word_deletion():
    rng = np.random.default_rng(0)
    words = rng.integers(1, 2**64, (200, 61), np.uint64)
    original = cgk.padded(words[:, :60])
    shifted = cgk.padded(words[:, 1:])
    walk = cgk.RandomWalk.draw(60, rng)
    assert np.mean(original == shifted) < 0.05
    assert np.mean(walk.embed(original) == walk.embed(shifted)) > 0.7


def test_high_recall_within_edit_threshold_without_false_positives():
    rng = random.Random(8)
    items = [
        random_words(rng, length)
        for length in (3, 5, 9, 15, 19, 23, 31, 40, 55, 63, 70, 200)
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))}),
        20,
        0.99,
    )
    cases = [
        (item_id, edit_rate)
        for item_id in range(len(items))
        for edit_rate in (0, 0.1, 0.2, 0.2, 0.2, 0.4)
    ] * 6
    edited_items = [
        apply_random_edits(rng, items[item_id], int(edit_rate * len(items[item_id])))
        for item_id, edit_rate in cases
    ]
    documents = [
        random_words(rng, rng.choice([0, 20]))
        + edited_item
        + random_words(rng, rng.choice([0, 9]))
        for edited_item in edited_items
    ]
    results = index.search(pa.array(map(" ".join, documents))).to_pylist()

    detected = []
    for (item_id, edit_rate), words, matches in zip(cases, documents, results):
        min_distance = min(reference_edit_distances(items[item_id], words))
        assert [(match["item_id"], match["edits"]) for match in matches] in (
            [],
            [(item_id, min_distance)],
        )
        if min_distance <= len(items[item_id]) // 5:
            detected.append(bool(matches))
            assert matches or edit_rate
        else:
            assert not matches
    assert np.mean(detected) >= 0.98


@pytest.mark.parametrize("shard_bytes", [1 << 20, 60])
def test_handles_edge_cases_and_ignores_case_and_punctuation(spark, shard_bytes):
    question = "Which Éclair is the best of all the ones sold here?"
    benchmark_df = create_df(
        spark,
        [(1, question), (1, question), (2, None), (3, "?!"), (None, "one two three")],
        BENCHMARK_SCHEMA,
    )
    contaminated_text = (
        "So: WHICH éclair, is the best of\nall the cakes sold here -- one two three"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, contaminated_text),
        (None, contaminated_text),
        (98, question[:24]),
        (99, question[25:]),
    ]
    result_df = find_contamination(
        with_conflicting_columns(create_df(spark, rows), "matches", "row"),
        benchmark_df,
        shard_bytes=shard_bytes,
    )
    results = result_df.collect()
    assert len(results) == len(rows)
    assert [row for row in results if row.matches] == [
        (None, [(None, 0, 12, 15), (1, 1, 1, 12)])
    ] * 2


def test_drop_contaminated_preserves_columns_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, ["it says one two three", "one two four", None]),
        "matches",
        "row",
        "digest",
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, [(1, "One, two, three.")], BENCHMARK_SCHEMA)
    )
    assert clean_df.collect() == docs_df.collect()[1:]
    assert "Exchange" not in get_executed_plan(clean_df)


def test_empty_tables(spark):
    assert find_contamination(
        create_docs_df(spark, ["a text"]), create_df(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(0, [])]
    assert (
        find_contamination(
            create_docs_df(spark, []),
            create_df(spark, [(1, "a text")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert find_contamination(
        create_docs_df(spark, [None]),
        create_df(spark, [(1, "a text")], BENCHMARK_SCHEMA),
    ).collect() == [(0, [])]


def test_query_flags_documents_containing_benchmark_items(spark, sample_data):
    items = [text for (text,) in stored(sample_data, "benchmark", "text")]
    documents = stored(sample_data, "documents", "doc_id", "text")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in documents
    }
    flagged_df = queries.benchmark_contamination(spark, sample_data).select(
        "doc_id", "contaminated"
    )
    assert dict(flagged_df.collect()) == expected
    assert any(expected.values())
