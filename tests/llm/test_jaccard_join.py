"""Tests for the Jaccard similarity join and connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    split_on_whitespace,
    apply_random_edits,
    create_df,
    create_docs_df,
    random_words,
    stored,
    with_conflicting_columns,
)
from triptych.llm import jaccard_join, queries
from triptych.llm.components import connected_components
from triptych.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    probe_tiles,
)


def reference_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def shingles(text, width=5):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_components(rows, width=5, threshold_percent=80):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    components = reference_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingle_set), components[doc_id], degrees[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    )


def make_similar_documents():
    rng = random.Random(5)
    base = random_words(rng, 90)
    long_text = random_words(rng, 400)
    passage = random_words(rng, 60)
    word_lists = [
        apply_random_edits(rng, base, rng.randrange(5)) for _ in range(150)
    ] + [base] * 150
    word_lists += [long_text[start : start + 100] for start in range(0, 300, 7)]
    word_lists += [passage + random_words(rng, rng.randrange(20)) for _ in range(60)]
    word_lists += [
        random_words(rng, rng.randrange(1, 90), vocabulary=2) for _ in range(120)
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["\n".join(base).upper(), "É a", "é A"]
    )
    rng.shuffle(texts)
    return list(enumerate(texts, -3))


@pytest.mark.parametrize(
    ("width", "percent", "limits"),
    [
        (5, 80, {}),
        (
            5,
            80,
            {
                "block_bytes": 40_000,
                "hop_bits": 2,
                "family_members": 7,
                "slice_entries": 5,
            },
        ),
        (2, 50, {"family_members": 30}),
    ],
)
def test_jaccard_components_match_brute_force(spark, width, percent, limits):
    rows = make_similar_documents()
    result_df = jaccard_components(
        with_conflicting_columns(create_df(spark, rows), "digest", "size"),
        width,
        percent,
        **limits,
    )
    assert sorted(result_df.collect()) == brute_force_components(rows, width, percent)


def test_hubs_reduce_comparisons_in_large_group_without_changing_components(
    spark, monkeypatch
):
    rng = random.Random(6)
    comparison_counts = []
    original_links = jaccard_join._links
    base = random_words(rng, 150)
    rows = make_similar_documents() + [
        (1000 + n, " ".join(apply_random_edits(rng, base, 1))) for n in range(900)
    ]

    def count_pairs(families, pairs, *args, **kwargs):
        """Count the comparisons within the large group, whose IDs start at 1000."""
        comparison_counts[-1] += pairs.filter("left_id >= 1000").count()
        return original_links(families, pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_links", count_pairs)
    expected = brute_force_components(rows)
    for count_links, n_columns in ((True, 4), (False, 3)):
        comparison_counts.append(0)
        result_df = jaccard_components(
            create_df(spark, rows),
            count_links=count_links,
            family_members=10,
            slice_entries=8,
        )
        assert sorted(result_df.collect()) == [row[:n_columns] for row in expected]
    assert comparison_counts[1] < comparison_counts[0] / 4


def test_dedup_threshold_is_inclusive_and_keeps_one_row_per_group(spark):
    words = random_words(random.Random(1), 104)
    rows = [(7, " ".join(words)), (8, " ".join(words[:84])), (9, " ".join(words[21:]))]
    rows += [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, "no id")]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows), "row", "place", "component_id")
    )
    assert deduped_df.columns == ["doc_id", "text", "row", "place", "component_id"]
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2, 3, 7, 9]


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 9), st.integers(1, 12)),
        min_size=1,
        max_size=40,
    )
)
def test_block_skipping_keeps_all_pairs_passing_position_filter(entries):
    entries.sort(key=lambda entry: (entry[0], entry[1], -entry[2]))
    columns = dict(zip(("tile", "size", "reach"), zip(*entries)))
    candidate_pairs = probe_tiles(
        pa.record_batch(
            columns | {"side": [0] * len(entries), "family_id": range(len(entries))}
        )
    )
    assert sorted(zip(*candidate_pairs.to_pydict().values())) == [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(entries), 2)
        if left[0] == right[0] and left[1] <= right[2] and right[1] <= left[2]
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(60)] + [
        (199, leaf) for leaf in range(100, 199)
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    components_df = connected_components(create_df(spark, edges, "a long, b long"))
    assert sorted(components_df.collect()) == sorted(
        reference_components({node for edge in edges for node in edge}, edges).items()
    )


def test_empty_input(spark):
    assert jaccard_components(create_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    expected = brute_force_components(
        stored(sample_data, "documents", "doc_id", "text")
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, sample_data).collect()) == expected
    )
