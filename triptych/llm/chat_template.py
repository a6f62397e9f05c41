"""Render turns as training text with a loss mask, and parse both back, using built-in Spark functions.

A control string inside a role or text is escaped with a backslash after its first character, so ``</s>``
becomes ``<\\/s>`` and cannot end a turn. If it already has backslashes there, one more is added, which
keeps the escaping reversible. All other text is unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from triptych.llm.batches import append_columns
from triptych.llm.expressions import let

LOSS_ROLE = "assistant"

_SPAN_ACCUMULATOR_TYPE = (
    "struct<length: int, spans: array<struct<start: int, end: int>>>"
)
_SPANS_PER_BLOCK = 16


def _escape_java_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``divider``, text and ``closing``. ``reserved`` strings are also escaped."""

    opening: str = "<|role|>"
    divider: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters, and must not hold a backslash"
            )
        for (left_index, left), (right_index, right) in product(
            enumerate(self.controls), repeat=2
        ):
            suffixes = [
                left[start:] for start in range(left_index == right_index, len(left))
            ]
            if any(
                suffix.startswith(right) or right.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"{left} and {right} can overlap, so a rendering could be read in two ways"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped inside a role or text."""
        return self.opening, self.divider, self.closing, *self.reserved

    def _first_characters(self) -> str:
        """Return a regex matching the first character of any control string, escaped or not.

        The regex starts with a character class; otherwise Java would try every alternative at every position.
        """
        first_chars = "".join(
            sorted({_escape_java_regex(control[0]) for control in self.controls})
        )
        suffix_pattern = "|".join(
            rf"(?<={_escape_java_regex(control[0])})\\*+{_escape_java_regex(control[1:])}"
            for control in self.controls
        )
        return f"[{first_chars}](?={suffix_pattern})"

    def escape(self, text: Column) -> Column:
        """Escape the control strings in a text. Null becomes an empty string."""
        return regexp_replace(
            coalesce(text, lit("")), self._first_characters(), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, skipping the regex for texts that contain no backslash."""
        pattern = rf"({self._first_characters()})\\"
        return let(
            text,
            lambda value: when(
                value.contains("\\"), regexp_replace(value, pattern, "$1")
            ).otherwise(value),
        )

    def render(self, turns: Column) -> Column:
        """Return a struct of the ``formatted`` text and its ``loss_spans``."""

        def escape_turn(turn: Column) -> Column:
            header = concat(
                lit(self.opening), self.escape(turn["role"]), lit(self.divider)
            )
            body = self.escape(turn["text"])
            is_loss_role = turn["role"] == LOSS_ROLE
            return struct(
                header.alias("header"),
                body.alias("body"),
                is_loss_role.alias("trained"),
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(turn["header"])
            end = start + length(turn["body"])
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
            return struct(
                (end + len(self.closing)).alias("length"), spans.alias("spans")
            )

        def build_result(escaped_turns: Column) -> Column:
            rendered_turns = transform(
                escaped_turns,
                lambda turn: concat(turn["header"], turn["body"], lit(self.closing)),
            )
            spans = aggregate(
                escaped_turns,
                struct(lit(0), array()).cast(_SPAN_ACCUMULATOR_TYPE),
                accumulate_spans,
            )["spans"]
            return struct(
                array_join(rendered_turns, "").alias("formatted"),
                spans.alias("loss_spans"),
            )

        return let(transform(turns, escape_turn), build_result)

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into roles and texts."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = substring_index(rendered_turn, self.divider, 1)
            text = substring_index(
                substring_index(rendered_turn, self.divider, -1), self.closing, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, _escape_java_regex(self.opening)), ""),
            parse_turn,
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the concatenated, unescaped text covered by the loss mask.

        Spark locates a substring by scanning from the start of the string. Spans are therefore read in blocks,
        so the text before a block is scanned once per block rather than once per span.
        """

        def extract_block_text(spans: Column) -> Column:
            block_offset = greatest(array_min(spans["start"]), lit(0))

            def extract_span(suffix: Column, span: Column) -> Column:
                return self.unescape(
                    suffix.substr(
                        span["start"] - block_offset + 1, span["end"] - span["start"]
                    )
                )

            texts = let(
                substr(formatted, block_offset + 1),
                lambda suffix: transform(
                    spans, lambda span: extract_span(suffix, span)
                ),
            )
            return array_join(texts, "")

        block_starts = sequence(
            lit(1), array_size(loss_spans) + 1, lit(_SPANS_PER_BLOCK)
        )
        blocks = transform(
            block_starts, lambda start: F.slice(loss_spans, start, _SPANS_PER_BLOCK)
        )
        return array_join(transform(blocks, extract_block_text), "")


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add the ``formatted`` text of each row's ``turns``, and the ``loss_spans`` of its assistant texts.

    Spans are zero-based, end-exclusive code point offsets. Roles may appear in any order, so the rendered parts
    of a conversation can be concatenated. A null role or text is treated as empty, an empty array yields an empty
    string, and null turns yield null. All rows and other columns are preserved; existing columns with the two
    output names are replaced.
    """
    rendered = append_columns(chats, formatted=template.render(col("turns")))
    return append_columns(
        rendered,
        formatted=col("formatted.formatted"),
        loss_spans=col("formatted.loss_spans"),
    )
