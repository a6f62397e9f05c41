"""Tests for token counting against the tokenizer libraries run on unsplit texts."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_docs_df,
    stored,
    with_conflicting_columns,
)
from triptych.llm import queries
from triptych.llm.batches import balanced_slices
from triptych.llm.tables import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from triptych.llm.token_counts import (
    JsonTokenizerCounter,
    SentencePieceCounter,
    count_batch_tokens,
    count_tokens,
)

COUNTER_CLASSES = {
    SENTENCEPIECE_MODEL_FILE: SentencePieceCounter,
    "byte_bpe_50k.json": JsonTokenizerCounter,
    "word_bpe_49k.json": JsonTokenizerCounter,
}
COUNTERS = {
    name: counter_cls(Path(get_tokenizer_path(name)).read_bytes())
    for name, counter_cls in COUNTER_CLASSES.items()
}
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x85",
    *"▁ a the é 語 न 🙂 . 's 7 <s>".split(),
]


def reference_token_count(name, text):
    counter = COUNTERS[name]
    if name == SENTENCEPIECE_MODEL_FILE:
        return len(counter.processor.encode(text or ""))
    return len(counter.tokenizer.encode(text or "", add_special_tokens=False))


def test_splitting_is_enabled_only_for_tokenizers_with_space_boundaries():
    assert [counter.cuts_at_spaces for counter in COUNTERS.values()] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("name", COUNTERS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_splitting_preserves_token_counts(name, texts):
    counts = count_batch_tokens(
        pa.array(texts, pa.string()), COUNTERS[name], bytes_per_call=16
    )
    assert counts.to_pylist() == [reference_token_count(name, text) for text in texts]


def test_slices_are_balanced_by_bytes_not_rows():
    texts = pa.array(["x" * 999] * 3 + ["x" * 9] * 300)
    assert balanced_slices(texts, 3000) == [slice(0, 3), slice(3, 303)]


@pytest.mark.parametrize("name", COUNTERS)
def test_counts_tokens_for_edge_case_rows(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    counts_df = count_tokens(
        with_conflicting_columns(
            create_df(spark, rows).coalesce(2), "n_tokens", "n_bytes"
        ),
        get_tokenizer_path(name),
    )
    assert counts_df.collect() == [
        (*row, len((row[1] or "").encode()), reference_token_count(name, row[1]))
        for row in rows
    ]


def test_empty_input_and_unknown_tokenizer_format(spark):
    assert (
        count_tokens(
            create_docs_df(spark, []), get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="neither"):
        count_tokens(create_docs_df(spark, []), "vocabulary.txt")


def test_query_flags_long_documents(spark, sample_data):
    documents = sorted(stored(sample_data, "documents", "doc_id", "text"))
    counts = [
        (
            doc_id,
            len(text.encode()),
            reference_token_count(SENTENCEPIECE_MODEL_FILE, text),
        )
        for doc_id, text in documents
    ]
    assert sorted(queries.token_lengths(spark, sample_data).collect()) == [
        (*row, row[2] > 4096) for row in counts
    ]
    assert any(row[2] > 4096 for row in counts)
