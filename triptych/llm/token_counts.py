"""Count tokens with the tokenizer's native library, in Arrow batches that return only the counts.

Texts are split at spaces that no token can span, so a text's count is the sum of its segments'
counts. As a result, long texts are never passed to the library whole, duplicate segments in a batch
are encoded once, and each library call receives roughly the same number of bytes.
"""

from __future__ import annotations

import json
import re
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from triptych.llm.arrays import sizes_to_offsets
from triptych.llm.batches import (
    append_columns,
    balanced_slices,
    make_text_udf,
    sanitize_text,
)
from triptych.llm.segments import to_string_list, segment_texts

BYTES_PER_CALL = 256 << 10


class TokenCounter(Protocol):
    """Token counting interface. If ``cuts_at_spaces`` is true, splitting with `segment_texts` preserves the tokens."""

    cuts_at_spaces: bool

    def count_openings(self, segments: list[str]) -> list[int]:
        """Count the tokens in segments that start a text."""

    def count_sequels(self, segments: list[str]) -> list[int]:
        """Count the tokens in continuation segments, which start with the space they were split at."""


class SentencePieceCounter:
    """Token counter for a SentencePiece ``.model`` file."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        has_multiword_pieces = any("▁" in piece.lstrip("▁") for piece in pieces)
        self.cuts_at_spaces = (
            not has_multiword_pieces
            and "▁" in pieces
            and self.processor.normalize("a b") == "▁a▁b"
        )

    def count_openings(self, segments: list[str]) -> list[int]:
        return list(map(len, self.processor.encode(segments, num_threads=1)))

    def count_sequels(self, segments: list[str]) -> list[int]:
        # Drop the leading space, because the model prepends one to every input.
        return self.count_openings([segment[1:] for segment in segments])


class JsonTokenizerCounter:
    """Token counter for a Hugging Face ``tokenizers`` ``.json`` file."""

    def __init__(self, model: bytes) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(model)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        consumes_whitespace = any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
        self.cuts_at_spaces = (
            splits_words and not consumes_whitespace and not config.get("normalizer")
        )

    def count_openings(self, segments: list[str]) -> list[int]:
        return list(
            map(
                len,
                self.tokenizer.encode_batch_fast(segments, add_special_tokens=False),
            )
        )

    count_sequels = count_openings


def count_batch_tokens(
    texts: pa.Array, counter: TokenCounter, bytes_per_call: int = BYTES_PER_CALL
) -> pa.Array:
    """Return the token count of each text. ``texts`` must not contain nulls."""
    segments, segment_offsets = segment_texts(texts, counter.cuts_at_spaces)
    is_first_segment = np.zeros(len(segments), bool)
    is_first_segment[segment_offsets[:-1]] = True

    counts = np.zeros(len(segments), np.int64)
    for mask, count_fn in (
        (is_first_segment, counter.count_openings),
        (~is_first_segment, counter.count_sequels),
    ):
        encoded = segments.filter(mask).dictionary_encode()
        distinct_segments = encoded.dictionary
        lengths = np.zeros(len(distinct_segments), np.int64)
        for row_slice in balanced_slices(distinct_segments, bytes_per_call):
            lengths[row_slice] = count_fn(to_string_list(distinct_segments[row_slice]))
        counts[mask] = lengths[encoded.indices.to_numpy()]
    return pa.array(np.diff(sizes_to_offsets(counts)[segment_offsets]))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full ``text``, using a ``.model`` or ``.json`` tokenizer.

    No special tokens, truncation or padding are applied. Texts are passed whole unless splitting is
    known to be safe for the tokenizer. A null or empty text counts as 0. All rows, including duplicates,
    and all other columns are preserved; existing ``n_bytes`` and ``n_tokens`` columns are replaced.
    Only the tokenizer file is broadcast, and there is no shuffle.
    """
    counter_cls = {".model": SentencePieceCounter, ".json": JsonTokenizerCounter}.get(
        Path(tokenizer_path).suffix
    )
    if counter_cls is None:
        raise ValueError(f"{tokenizer_path} is neither a .model nor a .json tokenizer")
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    def make_count_fn():
        counter = counter_cls(model.value)
        return lambda texts: count_batch_tokens(texts, counter)

    n_tokens = make_text_udf(docs.sparkSession, make_count_fn, "long")(sanitize_text())
    return append_columns(
        docs,
        n_bytes=coalesce(octet_length("text"), lit(0)).cast("long"),
        n_tokens=n_tokens,
    )
