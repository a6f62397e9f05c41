"""Normalize JSON chat records with mixed layouts into canonical turns, using built-in Spark functions.

A record's schema *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. It selects
one of the declared layouts, which maps fields to roles and texts. Only paths referenced by a layout are
hashed, so ids, other metadata and field order do not affect the fingerprint.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    floor,
    lit,
    map_entries,
    nullif,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from triptych.llm.batches import append_columns
from triptych.operators.skew import join_dimension, with_row_number
from triptych.sources.storage import materialize

TURNS_TYPE = "array<struct<role: string, text: string>>"
TURNS_PER_RECORD = 256
UNNUMBERED_PART = -(2**63)
MAX_ROWS_PER_TURN = 4

_TURN_ORDER = ("turn", "role", "content")


def _get_string_field(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, f"$.{path}", "string"), lit(""))


@dataclass(frozen=True)
class FieldTurn:
    """A single turn with a fixed ``role``, whose text is the non-empty fields joined by blank lines.

    If there are no ``required`` fields, the turn is omitted when its text is empty.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        parts = [
            nullif(_get_string_field(record, path), lit(""))
            for path in self.required + self.optional
        ]
        turn_array = array(
            struct(
                lit(self.role).alias("role"), concat_ws("\n\n", *parts).alias("text")
            )
        )
        return (
            turn_array
            if self.required
            else F.filter(turn_array, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class MessageList:
    """One turn per element of the array at ``path``, read from the fields named by ``role`` and ``text``."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    @property
    def optional(self) -> tuple[str, ...]:
        return ()

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_string_field(message, self.role)
            role_cases = [
                when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            ]
            return struct(
                coalesce(*role_cases, role).alias("role"),
                _get_string_field(message, self.text).alias("text"),
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


Layout = Sequence[FieldTurn | MessageList]

_SYSTEM_TURN = FieldTurn("system", optional=("system",))

# Common layouts of public chat datasets. Each lists its turn sources in order.
LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM_TURN, MessageList("messages", "role", "content")),
    "conversations": (
        _SYSTEM_TURN,
        MessageList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "thread": (MessageList("thread.posts", "author.role", "body.text"),),
    "instruction": (
        _SYSTEM_TURN,
        FieldTurn("user", ("instruction",), ("input",)),
        FieldTurn("assistant", ("output",)),
    ),
    "response": (
        _SYSTEM_TURN,
        FieldTurn("user", ("instruction",), ("context",)),
        FieldTurn("assistant", ("response",)),
    ),
    "completion": (
        _SYSTEM_TURN,
        FieldTurn("user", ("prompt",)),
        FieldTurn("assistant", ("completion",)),
    ),
    "question": (
        _SYSTEM_TURN,
        FieldTurn("user", ("question",), ("context",)),
        FieldTurn("assistant", ("answer",)),
    ),
}


def _iter_path_sets(layout: Layout) -> Iterator[list[str]]:
    required = [path for source in layout for path in source.required]
    optional = [path for source in layout for path in source.optional]
    for subset_size in range(len(optional) + 1):
        yield from (
            sorted({*required, *subset})
            for subset in combinations(optional, subset_size)
        )


def _build_fingerprint_map(layouts: Mapping[str, Layout]) -> dict[str, str]:
    layout_by_fingerprint: dict[str, str] = {}
    for name, layout in layouts.items():
        for paths in _iter_path_sets(layout):
            if (
                layout_by_fingerprint.setdefault(
                    hashlib.sha256("\n".join(paths).encode()).hexdigest(), name
                )
                != name
            ):
                raise ValueError(f"the fields {paths} fit {name} and another layout")
    return layout_by_fingerprint


def _leaf_path_suffixes(value: Column, shapes: Collection[str]) -> Column:
    """Return the relative paths to the scalar leaves of a value, using ``.name`` for a field and ``[]`` for an array.

    Paths are built bottom-up, so those of an array's elements are deduplicated before being prefixed.
    Only paths matching ``shapes`` are traversed. A shape has a ``.`` for each field and a ``[`` for each array.
    """
    fields = value.try_cast("map<string, variant>")
    elements = value.try_cast("array<variant>")
    field_shapes, element_shapes = (
        {shape[1:] for shape in shapes if shape.startswith(step)} for step in ".["
    )

    def get_entry_paths(entry: Column) -> Column:
        name = translate(entry["key"], ".[", "__")
        return transform(
            _leaf_path_suffixes(entry["value"], field_shapes),
            lambda suffix: concat(lit("."), name, suffix),
        )

    path_exprs = []
    if field_shapes:
        path_exprs.append(flatten(transform(map_entries(fields), get_entry_paths)))
    if element_shapes:
        element_paths = array_distinct(
            flatten(
                transform(
                    elements, lambda item: _leaf_path_suffixes(item, element_shapes)
                )
            )
        )
        path_exprs.append(
            transform(element_paths, lambda suffix: concat(lit("[]"), suffix))
        )
    if "" in shapes:
        path_exprs.append(when(fields.isNull() & elements.isNull(), array(lit(""))))
    return coalesce(*path_exprs, array().cast("array<string>"))


def field_paths(
    value: Column,
    max_depth: int,
    prefix: Column,
    nested_like: Collection[str] | None = None,
) -> Column:
    """Return the distinct paths to scalar leaves within ``max_depth`` levels. Each field or array is one level.

    The expression doubles in size with every level. ``nested_like`` prunes it: only paths with the same sequence of
    fields and arrays as one of the given paths are returned, regardless of field names.
    """
    shapes = {
        "".join(steps)
        for depth in range(max_depth + 1)
        for steps in product(".[", repeat=depth)
    }
    if nested_like is not None:
        # A path that starts with an array may also be nested under a field with an empty name.
        reference_paths = [f".{path}" for path in nested_like] + [
            path for path in nested_like if path.startswith("[")
        ]
        shapes &= {
            re.sub(r"[^.\[]", "", reference_path) for reference_path in reference_paths
        }

    def to_full_path(suffix: Column) -> Column:
        without_prefix = when(suffix != "", regexp_replace(suffix, r"^\.", ""))
        return coalesce(concat(prefix, suffix), without_prefix)

    return array_distinct(transform(_leaf_path_suffixes(value, shapes), to_full_path))


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add the ``fingerprint``, ``layout`` and ``turns`` of the record in ``column``, without a shuffle.

    A record is a JSON string or a variant. Spark cannot parse JSON strings over 20 million characters; a variant
    can hold up to 128 MiB.

    A null role or text becomes an empty string. Records that are null, are invalid JSON, have an empty message
    list or match no layout are kept with null layout and turns. All other columns and duplicate rows are
    preserved; existing columns with the three output names are replaced.
    """
    known_paths = sorted(
        {
            path
            for layout in layouts.values()
            for paths in _iter_path_sets(layout)
            for path in paths
        }
    )
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    layout_by_fingerprint = create_map(
        *[
            lit(part)
            for pair in _build_fingerprint_map(layouts).items()
            for part in pair
        ]
    )

    # The `turns` column temporarily holds the parsed record.
    record = col("turns")
    record_paths = field_paths(
        record, max_depth, lit(None).cast("string"), nested_like=known_paths
    )
    paths = sort_array(array_intersect(record_paths, lit(known_paths)))
    is_variant = records.select(column).dtypes[0][1] == "variant"
    df = append_columns(
        records, turns=col(column) if is_variant else try_parse_json(column)
    )
    df = append_columns(df, fingerprint=sha2(array_join(paths, "\n"), 256))
    df = append_columns(df, layout=try_element_at(layout_by_fingerprint, "fingerprint"))
    layout_cases = [
        when(
            col("layout") == name,
            concat(*[source.turns(record) for source in layout]).cast(TURNS_TYPE),
        )
        for name, layout in layouts.items()
    ]
    return append_columns(df, turns=coalesce(*layout_cases))


def _split_oversized_parts(turns: DataFrame, turns_per_record: int) -> DataFrame:
    """Re-split conversations that have an oversized ``part`` by row number instead of turn number."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.withColumn("chat", struct("conv_id"))
    part_sizes = keyed.groupBy("chat", "part").count()
    skewed_keys = materialize(
        part_sizes.filter(col("count") > MAX_ROWS_PER_TURN * turns_per_record)
        .select("chat")
        .distinct()
    )
    if skewed_keys.isEmpty():
        return turns
    regular_df, skewed_df = (
        join_dimension(keyed, skewed_keys, "chat", how)
        for how in ("left_anti", "left_semi")
    )
    numbered_df = with_row_number(skewed_df, ["chat"], _TURN_ORDER, "place")
    resplit_df = numbered_df.withColumn(
        "part", floor((col("place") - 1) / turns_per_record)
    )
    return regular_df.select(turns.columns).union(resplit_df.select(turns.columns))


def collect_messages(
    df: DataFrame, turns_per_record: int = TURNS_PER_RECORD
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into arrays in the ``messages`` layout.

    Each conversation is split into one ``part`` per ``turns_per_record`` turn numbers, so very long ones are
    distributed across the cluster. If null or duplicate turn numbers would make a part more than
    `MAX_ROWS_PER_TURN` times that size, the conversation is split every ``turns_per_record`` rows instead. Either
    way, its parts contain all its rows, in order.

    A null role or text becomes an empty string. Null turns sort first, and ties are broken by role and text;
    duplicate rows are preserved. Rows with a null id form one conversation. Other columns are ignored.
    """
    role, content = (coalesce(name, lit("")) for name in ("role", "text"))
    part = coalesce(floor(col("turn") / turns_per_record), lit(UNNUMBERED_PART))
    turns = df.select(
        "conv_id",
        part.alias("part"),
        "turn",
        role.alias("role"),
        content.alias("content"),
    )
    grouped = _split_oversized_parts(turns, turns_per_record).groupBy("conv_id", "part")
    sorted_messages = sort_array(collect_list(struct(*_TURN_ORDER)))
    return grouped.agg(
        transform(sorted_messages, lambda message: message.dropFields("turn")).alias(
            "messages"
        )
    )
