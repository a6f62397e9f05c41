"""Integration tests for the five pipeline stages, using the sample documents with injected test cases."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    stored,
    with_conflicting_columns,
)
from triptych.llm.tables import load
from triptych.sources.storage import exists, materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_affects_only_its_target_rows(spark, sample_data):
    high_quality_ids = {
        doc_id
        for doc_id, quality in stored(sample_data, "labels", "doc_id", "quality")
        if quality
    }
    benchmark_texts = [text for (text,) in stored(sample_data, "benchmark", "text")]
    excluded_substrings = [*benchmark_texts, "=", "AKIA"]
    texts_by_suffix = {
        text[-200:]: text
        for doc_id, text in stored(sample_data, "documents", "doc_id", "text")
        if doc_id in high_quality_ids
        and 2000 < len(text) < 4000
        and not any(substring in text for substring in excluded_substrings)
    }
    first, second, third, fourth, *_ = texts_by_suffix.values()
    # The spam and the password are synthetic test data.
    texts = {
        1: first,
        2: "!! ".join(second.upper().split()),
        3: first,
        4: f"{first} One more line.",
        5: f"{second} {benchmark_texts[0]}",
        6: f"{third} password=made-up-value end",
        7: fourth,
    }
    rows = [
        (doc_id, text, None, None, len(text))
        for doc_id, text in [*texts.items(), (7, fourth), (None, fourth)]
    ]
    rows += [
        (100 + i, text, "en", "odd", None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "row",
        "matches",
        "secrets",
        "n_tokens",
    )

    ids_by_stage, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, sample_data))
        ids_by_stage[name] = sorted(
            row.doc_id
            for row in docs_df.filter("doc_id < 100").select("doc_id").collect()
        )
    assert list(ids_by_stage.values()) == [
        [1, 3, 4, 5, 6, 7, 7],
        [1, 5, 6, 7],
        [1, 6, 7],
        [1, 6, 7],
        [1, 6, 7],
    ]

    redacted_text = f"{third} [REDACTED] end"
    row = docs_df.filter("doc_id = 6").first()
    assert (row.n_chars, row.decoded_sha256) == (
        len(redacted_text),
        hashlib.sha256(redacted_text.encode()).hexdigest(),
    )
    assert row.n_tokens == len(row.token_ids) > 0


@pytest.mark.parametrize("rows", [0, 40])
def test_pipeline_runs_end_to_end(spark, sample_data, tmp_path, rows):
    for table in ("documents", "labels", "benchmark"):
        load(spark, sample_data, table).limit(rows).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert rows / 2 <= corpus_pipeline.run(spark, str(tmp_path)).count() <= rows


def test_interrupted_run_resumes_from_failed_stage(
    spark, sample_data, tmp_path, monkeypatch
):
    calls = []
    scratch_files = []
    output_dir = str(tmp_path / "corpus")

    def filter_even_ids(spark, docs, data_dir):
        calls.append("even")
        filtered_df = materialize(docs.filter("doc_id % 2 = 0"))
        scratch_files.extend(filtered_df.inputFiles())
        return filtered_df

    def fail_on_first_call(spark, docs, data_dir):
        calls.append("ids")
        return docs.selectExpr(
            "doc_id"
            if calls.count("ids") > 1
            else "bigint(raise_error('stopped')) AS doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("ids", fail_on_first_call)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.prepare_corpus(spark, sample_data, output_dir)
    assert scratch_files and not any(exists(spark, file) for file in scratch_files)
    with pytest.raises(ValueError, match="already fed"):
        corpus_pipeline.prepare_corpus(spark, str(tmp_path / "other"), output_dir)

    result_df = corpus_pipeline.prepare_corpus(spark, sample_data, output_dir)
    expected = [
        row for row in stored(sample_data, "documents", "doc_id") if row[0] % 2 == 0
    ]
    assert sorted(result_df.collect()) == sorted(expected)
    assert calls == ["even", "ids", "ids"]
    with pytest.raises(FileExistsError):
        corpus_pipeline.prepare_corpus(spark, sample_data, output_dir)
