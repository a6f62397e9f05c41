"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import hashlib
import random
import struct
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_docs_df,
    get_executed_plan,
    stored,
    with_conflicting_columns,
)
from triptych.llm import bpe, queries
from triptych.llm.tables import BPE_RANKS_FILE, get_tokenizer_path

RANKS = bpe.read_ranks(get_tokenizer_path(BPE_RANKS_FILE))


def make_tiktoken_encoding(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(ranks, texts):
    return bpe.Encoder(ranks).encode(pa.array(texts, pa.string())).to_pylist()


@given(st.lists(st.tuples(st.integers(0, 300_000), st.integers(0, 9))))
def test_rank_queue_drains_in_rank_then_position_order(entries):
    queue = bpe.RankQueue(300_000)
    for rank, position in entries:
        queue.bucket(rank).append(position)
    assert [
        (rank, position) for rank, positions in queue.drain() for position in positions
    ] == sorted(entries)
    assert not queue.buckets and not any(queue.leaves) and not any(queue.branches)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("ab", max_size=40)),
)
def test_merges_follow_rank_order_when_token_outranks_its_parts(tokens, texts):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        token.encode(): 256 + n for n, token in enumerate(tokens)
    }
    assert encode_texts(ranks, texts) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_splitting_and_caching_preserve_token_ids(pattern):
    rng = random.Random(2)
    fragments = [" ", "  ", "\n", "\xa0", "\u3000", *"a the é 語 🙂 . ' 's s 7".split()]
    encoder = bpe.Encoder(RANKS, pattern)
    reference = make_tiktoken_encoding(RANKS, pattern)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(reference.encode_ordinary, texts)
        )


def test_recent_unicode_letters_and_digits_match_tiktoken():
    unassigned = "".join(
        char for char in map(chr, range(0x40000)) if unicodedata.category(char) == "Cn"
    )
    texts = [
        f"a{char}'s {char}7{char}."
        for char in [*regex.findall(r"\P{Cn}", unassigned), "\uffff", "\u0378"]
    ]
    assert encode_texts(RANKS, texts) == list(
        map(make_tiktoken_encoding(RANKS).encode_ordinary, texts)
    )


def test_very_long_pre_token_matches_tiktoken():
    text = "".join(random.Random(1).choices("etaoinshrdlu", k=60_000))
    assert encode_texts(RANKS, [text]) == [
        make_tiktoken_encoding(RANKS).encode_ordinary(text)
    ]


def test_pre_token_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PRE_TOKENS", 20)
    encoder = bpe.Encoder(RANKS)
    text = " ".join(map(str, range(500)))
    assert encoder.encode(pa.array([text])).to_pylist() == [
        make_tiktoken_encoding(RANKS).encode_ordinary(text)
    ]
    assert len(encoder.remembered) <= 20


@pytest.mark.parametrize("name", [BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    ranks = bpe.read_ranks(get_tokenizer_path(name))
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    reference = make_tiktoken_encoding(ranks)
    result_df = bpe.decode(
        bpe.encode(
            with_conflicting_columns(
                create_df(spark, rows).coalesce(2), "token_ids", "DECODED"
            ),
            ranks,
        ),
        ranks,
    )
    assert result_df.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert result_df.collect() == [
        (*row, reference.encode_ordinary(row[1] or ""), (row[1] or "").encode())
        for row in rows
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_encode_and_decode_matches_separate_calls_in_one_python_stage(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_TEXTS), "token_ids", "ids_sha256"
    )
    fused_df = bpe.encode_and_decode(docs_df, RANKS)
    separate_df = bpe.decode(bpe.encode(docs_df, RANKS), RANKS)
    assert (
        fused_df.drop("ids_sha256").collect()
        == separate_df.drop("ids_sha256").collect()
    )
    assert get_executed_plan(fused_df).count("over_batches") == 1


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, RANKS), RANKS)
        .select("decoded")
        .first()[0]
        == "a�b".encode()
    )


def test_out_of_vocabulary_ids_decode_to_null(spark):
    token_ids_df = create_df(
        spark,
        [(None,), ([],), ([64, None],), ([-1],), ([10**6],), ([64, 65],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, RANKS).collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]


def test_empty_input_returns_no_rows(spark):
    assert queries.with_round_trip(create_docs_df(spark, [])).collect() == []


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, sample_data):
    expected = []
    reference = make_tiktoken_encoding(RANKS)
    for doc_id, text in stored(sample_data, "documents", "doc_id", "text"):
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, sample_data).collect()) == sorted(
        expected
    )
