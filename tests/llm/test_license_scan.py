"""Tests for license scanning against a naive word-by-word search and on modified license notices."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_df,
    create_docs_df,
    random_words,
    has_python_stage,
    stored,
    with_conflicting_columns,
)
from triptych.llm import queries
from triptych.llm.license_scan import WORD_PATTERN, scan_licenses
from triptych.llm.license_templates import NAME_TEMPLATES, TEMPLATES, LicenseTemplate

FRAGMENTS = [
    "GNU general public",
    *"License licensé Apache CC by MİT mit x the under 2.0".split(),
]


def tokenize(text):
    return re.findall(WORD_PATTERN, ascii_lower(text))


def find_license_names(text):
    words = tokenize(text)
    phrases = [(tokenize(template.text), template.label) for template in NAME_TEMPLATES]
    return [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


def test_finds_all_license_names_in_random_and_edge_case_texts(spark):
    rng = random.Random(7)
    texts = [
        "".join(
            word + rng.choice([" ", " ", "-", "_", "\n", "\xa0"])
            for word in rng.choices(FRAGMENTS, k=n % 30)
        )
        for n in range(500)
    ]
    texts += [*EDGE_CASE_TEXTS, "cc by " * 3000, "mit license", "mit"]
    result_df = scan_licenses(
        with_conflicting_columns(
            create_docs_df(spark, texts), "words", "template", "n_words"
        )
    )
    exact_matches = [
        (row.n_words, [(n.start, n.label) for n in row.notices if n.exact])
        for row in sorted(result_df.collect())
    ]
    assert exact_matches == [
        (len(tokenize(text)), find_license_names(text)) for text in texts
    ]
    assert not has_python_stage(result_df)


def test_every_template_matches_its_own_text(spark):
    results = sorted(
        scan_licenses(
            create_docs_df(spark, [f"Some words. {t.text} More." for t in TEMPLATES])
        ).collect()
    )
    for template, row in zip(TEMPLATES, results):
        assert (
            2,
            2 + len(tokenize(template.text)),
            template.label,
            template.exact,
            1.0,
        ) in row.notices


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    notice = [f"term{i}" for i in range(40)]
    filler = random_words(random.Random(1), 50)
    cases = [
        (filler + notice[:20] + ["two", "more"] + notice[20:], [(50, 92, 0.95)]),
        (notice[:10] + notice[14:30] + ["other"] + notice[31:], [(0, 36, 0.875)]),
        (notice + notice, [(0, 40, 1.0), (40, 80, 1.0)]),
        (notice[:30], [(0, 30, 0.75)]),
        (notice[:29], []),
        (notice[:20] + filler + notice[20:], []),
        # All of these hits fall on adjacent diagonals, but the words are out of order.
        (
            [
                word
                for pos in range(0, 40, 10)
                for word in notice[pos + 5 : pos + 10] + notice[pos : pos + 5]
            ],
            [],
        ),
    ]
    result_df = scan_licenses(
        create_docs_df(spark, [" ".join(words) for words, _ in cases]),
        [LicenseTemplate("x", " ".join(notice))],
    )
    spans = [
        [(n.start, n.end, n.score) for n in row.notices]
        for row in sorted(result_df.collect())
    ]
    assert spans == [expected for _, expected in cases]


def test_duplicate_rows_null_ids_empty_input_and_invalid_template(spark):
    rows = [(None, "CC BY"), (None, "CC BY"), (None, "by cc it")]
    results = scan_licenses(create_df(spark, rows)).collect()
    assert sorted((row.n_words, len(row.notices)) for row in results) == [
        (2, 1),
        (3, 0),
    ]
    assert scan_licenses(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(create_docs_df(spark, []), [LicenseTemplate("x", "...")])


def test_query_summarises_license_name_matches(spark, sample_data):
    expected = []
    for doc_id, text in sorted(stored(sample_data, "documents", "doc_id", "text")):
        labels_by_pos = dict(find_license_names(text))
        pos_bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
        expected.append(
            (
                doc_id,
                len(tokenize(text)),
                len(labels_by_pos),
                *pos_bounds,
                ",".join(sorted(set(labels_by_pos.values()))),
            )
        )
    results = sorted(queries.license_findings(spark, sample_data).collect())
    assert [row[:6] for row in results] == expected
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in results
    )
    assert all((row.score > 0) == bool(row.labels) for row in results)
