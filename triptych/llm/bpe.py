"""Byte-level BPE encoding and decoding, with a bucket priority queue that scales to very long pre-tokens.

The tokens of a pre-token form a doubly linked list. Every mergeable adjacent pair is queued in
the bucket for its rank, and a three-level bitmap locates the lowest non-empty bucket. A merge only
updates its two neighbours, so a million-byte pre-token takes about a million steps in total, whereas
scanning for the best pair would take a million per merge. Short pre-tokens are concatenated into
one list and share the queue, which amortizes the cost of finding each rank.
"""

from __future__ import annotations

import base64
import hashlib
import math
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from triptych.llm.arrays import (
    strings_to_buffers,
    sizes_to_offsets,
    run_offsets,
    buffers_to_strings,
)
from triptych.llm.batches import (
    append_columns,
    balanced_slices,
    broadcast,
    limit_arrow_batch_size,
    make_text_udf,
    sanitize_text,
)
from triptych.llm.segments import to_string_list, segment_texts

# Pre-tokenization regex for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

REMEMBERED_PRE_TOKENS = 500_000
LONGEST_REMEMBERED = 40

_TEXT_BYTES_AT_ONCE = 32 << 10
_ROUND_TRIP = {"token_ids": "array<int>", "ids_sha256": "string", "decoded": "binary"}


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in filter(lambda fields: len(fields) == 2, lines)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no rank"
        )
    return ranks


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class RankQueue:
    """Bucket queue of positions keyed by rank.

    Each bit of ``leaves`` marks an active bucket, and each bit of a higher level summarizes 64 bits of the one below.
    """

    def __init__(self, max_rank: int) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.leaves = [0] * ((max_rank >> 6) + 1)
        self.branches = [0] * ((max_rank >> 12) + 1)
        self.root = 0

    def bucket(self, rank: int) -> list[int]:
        """Get or create the bucket for a rank. Callers append positions to the returned list."""
        if rank not in self.buckets:
            self.buckets[rank] = []
            self.leaves[rank >> 6] |= 1 << (rank & 63)
            self.branches[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.root |= 1 << (rank >> 12)
        return self.buckets[rank]

    def drain(self, rank_limit: float = math.inf) -> Iterator[tuple[int, list[int]]]:
        """Pop each rank below the limit with its sorted positions, lowest first, including ranks added meanwhile."""
        while self.root:
            branch = _lowest_set_bit(self.root)
            leaf = branch << 6 | _lowest_set_bit(self.branches[branch])
            rank = leaf << 6 | _lowest_set_bit(self.leaves[leaf])
            if rank >= rank_limit:
                return
            self.leaves[leaf] ^= 1 << (rank & 63)
            if not self.leaves[leaf]:
                self.branches[branch] ^= 1 << (leaf & 63)
                if not self.branches[branch]:
                    self.root ^= 1 << branch
            yield rank, sorted(self.buckets.pop(rank))


class Encoder:
    """BPE encoder that merges the lowest-ranked pair, leftmost on ties, until no mergeable pair remains."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.no_rank = max(ranks.values()) + 1
        self.byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.byte_pair_ranks = np.full((256, 256), self.no_rank)
        for token in filter(lambda token: len(token) == 2, ranks):
            self.byte_pair_ranks[tuple(token)] = ranks[token]
        self.remembered: dict[str, bytes] = {}

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Apply BPE merges and return the token ids of each pre-token as packed 32-bit integers."""
        data = b"".join(pieces)
        offsets = sizes_to_offsets(list(map(len, pieces)))
        get_rank = self.ranks.get
        no_rank = self.no_rank
        queue = RankQueue(self.no_rank)
        byte_values = np.frombuffer(data + b" ", np.uint8)
        get_bucket = queue.bucket
        boundary_mask = np.zeros(len(byte_values), bool)
        boundary_mask[offsets] = True
        initial_ranks = np.where(
            boundary_mask[1:],
            no_rank,
            self.byte_pair_ranks[byte_values[:-1], byte_values[1:]],
        )
        order = np.argsort(initial_ranks)
        for run_start, run_end in pairwise(run_offsets(initial_ranks[order]).tolist()):
            get_bucket(initial_ranks.item(order[run_start])).extend(
                order[run_start:run_end].tolist()
            )

        # Tokens are indexed by start offset. `pair_ranks` holds the rank of each token merged with the next one.
        ids = self.byte_ranks[byte_values[:-1]].tolist()
        pair_ranks = initial_ranks.tolist()
        is_boundary = boundary_mask.tobytes()
        prev_starts = list(range(-1, len(byte_values)))
        next_starts = prev_starts[2:]

        def merge_below(rank_limit: int) -> None:
            for rank, starts in queue.drain(rank_limit):
                for start in starts:
                    if pair_ranks[start] != rank:
                        continue
                    right_start = next_starts[start]
                    next_starts[start] = end = next_starts[right_start]
                    prev_starts[end], ids[start] = start, rank
                    ids[right_start] = pair_ranks[right_start] = left_rank = (
                        right_rank
                    ) = no_rank
                    if (
                        not is_boundary[end]
                        and (
                            right_rank := get_rank(
                                data[start : next_starts[end]], no_rank
                            )
                        )
                        < no_rank
                    ):
                        get_bucket(right_rank).append(start)
                    pair_ranks[start] = right_rank
                    if not is_boundary[start]:
                        left_start = prev_starts[start]
                        pair_ranks[left_start] = left_rank = get_rank(
                            data[left_start:end], no_rank
                        )
                        if left_rank < no_rank:
                            get_bucket(left_rank).append(left_start)
                    # In some vocabularies a token has a lower rank than its parts, so it must be merged
                    # before the rest of this bucket.
                    if left_rank < rank or right_rank < rank:
                        merge_below(rank)

        merge_below(no_rank)
        merged = np.array(ids, np.int32)
        return to_string_list(
            buffers_to_strings(
                merged[merged < no_rank],
                4 * sizes_to_offsets(merged < no_rank)[offsets],
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Pre-tokens are cached across calls, up to a size limit.

        With the default pattern, every `segment_texts` boundary is also a pre-token boundary, so duplicate segments
        are encoded once, and a segment that is itself a cached pre-token skips pre-tokenization.
        """
        is_default_pattern = self.pattern.pattern == SPLIT_PATTERN
        segments, segment_offsets = segment_texts(texts, at_spaces=is_default_pattern)
        dict_encoded = segments.dictionary_encode()
        packed_ids = list(
            map(
                (self.remembered if is_default_pattern else {}).get,
                to_string_list(dict_encoded.dictionary),
            )
        )
        miss_indices = np.flatnonzero([ids is None for ids in packed_ids])
        uncached_segments = dict_encoded.dictionary.take(miss_indices)
        for batch in balanced_slices(uncached_segments, _TEXT_BYTES_AT_ONCE):
            for index, ids in zip(
                miss_indices[batch].tolist(),
                self._packed(to_string_list(uncached_segments[batch])),
            ):
                packed_ids[index] = ids
        data, offsets = strings_to_buffers(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets[segment_offsets] // 4, pa.int32()), data.view(np.int32)
        )

    def _pre_tokens(self, texts: list[str]) -> list[list[str]]:
        """Pre-tokenize texts like the tokenizer libraries, which treat the newest letters in `regex` as unassigned."""
        if "Cn" not in map(unicodedata.category, set("".join(texts))):
            return list(map(self.pattern.findall, texts))
        # U+FFFF is unassigned in every version of Unicode.
        mask_unassigned = tokenizers.normalizers.Replace(
            tokenizers.Regex(r"\p{Cn}"), "\uffff"
        ).normalize_str
        return [
            [
                text[slice(*match.span())]
                for match in self.pattern.finditer(mask_unassigned(text))
            ]
            for text in texts
        ]

    def _packed(self, texts: list[str]) -> list[bytes]:
        pre_tokenized = self._pre_tokens(texts)
        cache = self.remembered
        cache_misses = list(set().union(*pre_tokenized).difference(cache))
        pieces = list(map(str.encode, cache_misses))
        for pre_token, piece, ids in zip(cache_misses, pieces, self.merge(pieces)):
            # A pre-token in the vocabulary maps to a single token, even if no merge sequence produces it.
            cache[pre_token] = (
                np.int32(self.ranks[piece]).tobytes() if piece in self.ranks else ids
            )
        packed_ids = [
            b"".join(map(cache.__getitem__, pre_tokens)) for pre_tokens in pre_tokenized
        ]

        for pre_token in filter(
            lambda pre_token: len(pre_token) > LONGEST_REMEMBERED, cache_misses
        ):
            del cache[pre_token]
        # Evict the newest entries first, since frequent pre-tokens tend to be cached early.
        while len(cache) > REMEMBERED_PRE_TOKENS:
            cache.popitem()
        return packed_ids


class Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.unknown = max(tokens_by_id) + 1
        self.tokens = pa.array(
            map(tokens_by_id.get, range(self.unknown + 1)), pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the bytes for each list, or null if the list is null or has a null or out-of-vocabulary id."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        token_bytes = self.tokens.take(
            np.where((ids < 0) | (ids > self.unknown), self.unknown, ids)
        )
        offsets = pa.array(
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the full ``text``, without a shuffle.

    Each match of ``pattern`` is encoded independently, and special tokens are treated as ordinary
    text. Null or empty text yields an empty array. All rows, including duplicates, and all other columns
    are preserved; an existing ``token_ids`` column is replaced. Only the vocabulary is broadcast.
    """
    encoder = broadcast(docs.sparkSession, Encoder(ranks, pattern))
    encode_udf = make_text_udf(
        docs.sparkSession, lambda: encoder.value.encode, "array<int>"
    )
    return append_columns(docs, token_ids=encode_udf(sanitize_text()))


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from ``token_ids``.

    The result may not be valid UTF-8 if the ids are only a slice of an encoding. An empty array yields
    empty bytes. A null array, a null id or an out-of-vocabulary id yields null.
    """
    limit_arrow_batch_size(encoded_df.sparkSession)
    decoder = broadcast(encoded_df.sparkSession, Decoder(ranks))

    def to_bytes(id_lists: pa.Array) -> pa.Array:
        return decoder.value.decode(id_lists)

    return append_columns(
        encoded_df, decoded=arrow_udf(to_bytes, "binary")("token_ids")
    )


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run `encode` and `decode` in one Python worker per task instead of two, and add or replace ``ids_sha256``.

    ``ids_sha256`` is the digest of the token ids serialized as little-endian 32-bit integers.
    """
    codec = broadcast(docs.sparkSession, (Encoder(ranks, pattern), Decoder(ranks)))

    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.value
        id_lists = encoder.encode(texts)
        ids_per_row = np.split(
            id_lists.values.to_numpy().astype("<u4"), id_lists.offsets.to_numpy()[1:-1]
        )
        digests = pa.array([hashlib.sha256(ids).hexdigest() for ids in ids_per_row])
        return pa.StructArray.from_arrays(
            [id_lists, digests, decoder.decode(id_lists)], list(_ROUND_TRIP)
        )

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _ROUND_TRIP.items()
    )
    result = make_text_udf(docs.sparkSession, lambda: round_trip, f"struct<{fields}>")(
        sanitize_text()
    )
    return append_columns(
        append_columns(docs, token_ids=result),
        **{name: col("token_ids")[name] for name in _ROUND_TRIP},
    )
