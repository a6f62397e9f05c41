"""Tests for the array helpers shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower, split_on_whitespace
from triptych.llm.batches import rebatch_by_key
from triptych.llm.parcels import BucketShuffle
from triptych.llm.words import LOWERCASE_TABLE, split_words

LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉ\x00 \n\x0b\xa0", max_size=40) | st.text("ab", max_size=30))
)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], LOWERCASE_TABLE)
    expected = [split_on_whitespace(ascii_lower(text)) for text in texts]
    all_words = [word.encode() for text_words in expected for word in text_words]
    assert words.counts().tolist() == list(map(len, expected))
    assert (
        words.phrases(
            np.arange(len(all_words)), np.arange(len(all_words)) + 1
        ).to_pylist()
        == all_words
    )
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes())))
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 63), LONGS, st.binary()), max_size=50),
    st.integers(0, 63),
)
def test_pack_round_trips_rows_with_bounded_fan_out(rows, sender):
    shuffle = BucketShuffle(6, ("number",), "data", hop_bits=2)
    schema = pa.schema(
        {"bucket": pa.int64(), "number": pa.int64(), "data": pa.large_binary()}
    )
    packed = shuffle.pack(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        sender,
    )
    assert len(packed) <= 4
    assert sorted(zip(*shuffle.unpack(packed).to_pydict().values())) == sorted(rows)


@settings(deadline=None)
@given(st.integers(1, 25), st.integers(1, 10), LONGS, LONGS)
def test_row_has_valid_wave_and_reaches_its_bucket_on_last_hop(
    bits, hop_bits, key, origin
):
    shuffle = BucketShuffle(bits, (), hop_bits=hop_bits)
    bucket, address = shuffle.bucket_of(np.array([key, origin], np.int64)).tolist()
    for hop in range(1, shuffle.hops + 1):
        (address,) = shuffle.pack(pa.table({"bucket": [bucket]}), address, hop)[
            "address"
        ].to_pylist()
    assert address == bucket
    assert 0 <= shuffle.wave_of(np.array([bucket]))[0] < shuffle.hops


def test_buckets_are_evenly_distributed_across_waves():
    shuffle = BucketShuffle(12, (), hop_bits=4)
    assert np.bincount(shuffle.wave_of(np.arange(4096))).tolist() == [1366, 1365, 1365]


def test_rebatch_by_key_merges_groups_split_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2, 3], [3], [4])]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1, 2],
        [3, 3],
        [4],
    ]
