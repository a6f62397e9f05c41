"""Tests for substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    apply_random_edits,
    create_df,
    create_docs_df,
    get_executed_plan,
    random_words,
    stored,
    with_conflicting_columns,
)
from triptych.llm import queries, substring_dedup
from triptych.llm.parcels import BucketShuffle
from triptych.llm.substring_dedup import remove_repeated_passages
from triptych.llm.words import split_words


def brute_force_dedup(rows, width=13):
    documents = [
        (doc_id, split_on_whitespace(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    first_doc_by_window, results = {}, []
    for doc_id, words in sorted(documents):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + width))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append(
            (
                doc_id,
                deduped_text,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
            )
        )
    return sorted(results)


def collect_results(result_df):
    return sorted(
        (*row[:4], [pos for span in row.removed for pos in range(*span)])
        for row in result_df.collect()
    )


def make_overlapping_documents():
    rng = random.Random(4)
    passages = [random_words(rng, length) for length in (12, 13, 14, 60, 200)]
    texts = [
        " ".join(
            random_words(rng, rng.randrange(40))
            + apply_random_edits(rng, rng.choice(passages), n % 3)
        )
        for n in range(150)
    ]
    texts += [" ".join(random_words(rng, 300, vocabulary=2)) for _ in range(30)] + [
        "\n\t".join(passages[3])
    ] * 100
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    shared_text = " ".join(passages[3])
    return [
        *enumerate(texts, -5),
        (None, shared_text),
        (900, shared_text),
        (900, shared_text),
        (900, f"other {shared_text} words"),
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"bucket_bytes": 12_000, "hop_bits": 2}, {"width": 1}, {"width": 50}],
    ids=str,
)
def test_matches_brute_force_on_overlaps_duplicates_and_edge_cases(spark, settings):
    rows = make_overlapping_documents()
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_df(spark, rows), "version", "spans", "n_words"),
        **settings,
    )
    assert collect_results(result_df) == brute_force_dedup(
        rows, settings.get("width", 13)
    )


def test_duplicate_rows_get_identical_results(spark):
    rows = [(1, "a b c d"), *[(2, "x a b c y")] * 3000, (2, "a b c y z"), (3, "b c y")]
    result_df = remove_repeated_passages(
        create_df(spark, rows), width=3, bucket_bytes=2000, hop_bits=2
    )
    counts_df = result_df.groupBy("doc_id", "text").count()
    assert sorted(counts_df.collect()) == [
        (1, "a b c d", 1),
        (2, "x y", 3000),
        (2, "y z", 1),
        (3, "", 1),
    ]


def test_matches_windows_against_original_text_and_keeps_intra_document_repeats(spark):
    texts = ["a b c", "a b c d e", "x c d e", "p q r p q r", "A b c"]
    result_df = remove_repeated_passages(create_docs_df(spark, texts), width=3)
    assert [row.text for row in sorted(result_df.collect())] == [
        "a b c",
        "d e",
        "x",
        "p q r p q r",
        "A b c",
    ]
    assert "hashpartitioning" not in get_executed_plan(result_df)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        substring_dedup,
        "gram_hashes",
        lambda hashes, width: np.zeros(len(hashes), np.uint64),
    )
    window_tasks = substring_dedup._WindowTasks(2, BucketShuffle(1, ()))
    earliest_doc_ids = window_tasks.earliest_holders(
        split_words(pa.array(["a b c", "b c d"])), np.array([1, 2])
    )
    assert earliest_doc_ids.tolist() == [1, 1, 1, 2]


def test_skewed_minimiser_is_repartitioned_by_window(spark):
    window_tasks = substring_dedup._WindowTasks(
        13, BucketShuffle(6, substring_dedup._RUN_NUMBERS, "words")
    )
    rng = random.Random(2)
    shared_words = random_words(rng, 10)
    docs_df = create_docs_df(
        spark,
        [
            " ".join(random_words(rng, 3) + shared_words + random_words(rng, 3))
            for _ in range(2000)
        ],
    )
    (batch,) = (
        docs_df.selectExpr("*", "1L AS version").toArrow().combine_chunks().to_batches()
    )

    def get_max_bucket_fraction(skewed_buckets):
        buckets = window_tasks.route.unpack(
            window_tasks.pack_runs(batch, skewed_buckets, wave=0)
        )["bucket"].to_numpy()
        return np.bincount(buckets).max() / len(buckets)

    assert get_max_bucket_fraction(np.zeros(0, np.int64)) > 0.1
    assert (
        get_max_bucket_fraction(
            substring_dedup._find_skewed_buckets(docs_df, window_tasks)
        )
        < 0.03
    )


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_empty_input_and_texts_shorter_than_window(spark, texts):
    assert collect_results(
        remove_repeated_passages(create_docs_df(spark, texts))
    ) == brute_force_dedup(enumerate(texts))


def test_query_hashes_deduplicated_text(spark, sample_data):
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(deduped_text.encode()).hexdigest())
        for doc_id, deduped_text, n_words, n_removed, _ in brute_force_dedup(
            stored(sample_data, "documents", "doc_id", "text")
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_data).collect()) == expected
