"""Tests for chat layout detection and chat template round trips. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    lit,
    repeat,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
)

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    has_python_stage,
    with_conflicting_columns,
)
from triptych.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    UNNUMBERED_PART,
    FieldTurn,
    normalize_turns,
    field_paths,
    collect_messages,
)
from triptych.llm.chat_template import DEFAULT_TEMPLATE, ChatTemplate, format_chats

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXPECTED_TURNS]
POSTS = [
    {"author": {"role": role, "id": 3}, "body": {"text": text}}
    for role, text in EXPECTED_TURNS
]
INCOMPLETE_MESSAGES = [{"role": "human", "content": None}, None, {"content": 7}]
RECORDS = [
    ({"messages": MESSAGES}, "messages", EXPECTED_TURNS),
    (
        {"meta": {"a": [[{"b": [1]}]]}, "messages": MESSAGES, "system": "S"},
        "messages",
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {"messages": INCOMPLETE_MESSAGES},
        "messages",
        [("human", ""), ("", ""), ("", "7")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "conversations",
        EXPECTED_TURNS,
    ),
    ({"thread": {"posts": POSTS}}, "thread", EXPECTED_TURNS),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXPECTED_TURNS),
    (
        {"output": "", "input": "I", "instruction": "Q"},
        "instruction",
        [("user", "Q\n\nI"), ("assistant", "")],
    ),
    (
        {"instruction": "Q", "response": "A", "category": "x"},
        "response",
        EXPECTED_TURNS,
    ),
    ({"prompt": "Q", "completion": "A", "system": None}, "completion", EXPECTED_TURNS),
    ({"question": "Q", "answer": "A"}, "question", EXPECTED_TURNS),
    ({"prompt": {"text": "Q"}, "completion": "A"}, None, None),
    ({"prompt": "Q", "completion": "A", "messages": MESSAGES}, None, None),
    ({"messages[].role": "user", "messages[].content": "Q"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
    ("text", None, None),
]


def test_detects_layout_from_fingerprint(spark):
    texts = [json.dumps(record) for record, _, _ in RECORDS] + ['{"cut off', None]
    records_df = with_conflicting_columns(
        create_df(spark, [(text,) for text in texts], "record string"),
        "turns",
        "layout",
        "formatted",
    )
    chats_df = format_chats(normalize_turns(records_df))
    rows = chats_df.collect()
    assert [(row.layout, row.turns) for row in rows] == [
        case[1:] for case in RECORDS
    ] + [(None, None)] * 2
    assert [row.formatted is None for row in rows] == [
        row.layout is None for row in rows
    ]
    assert rows[5].fingerprint == rows[6].fingerprint != rows[7].fingerprint
    assert not has_python_stage(chats_df) and "Exchange" not in get_executed_plan(
        chats_df
    )


def test_field_paths_handles_nulls_empty_values_and_unusual_keys(spark):
    cases = [
        (None, [None], ["p"]),
        ("null", [None], ["p"]),
        ('{"a": {}, "b": []}', [], []),
        ('{"": 1, "a.b": 2, "a[b": null}', ["", "a_b"], ["p.", "p.a_b"]),
        ('{"": {"a": 1}}', [".a"], ["p..a"]),
        (
            '[1, {"a": 1}, null, [2], {"a": 3}]',
            ["[]", "[].a", "[][]"],
            ["p[]", "p[].a", "p[][]"],
        ),
        ('{"a": [{"b": 1, "c": {"too deep": 1}}, {"b": 2}]}', ["a[].b"], ["p.a[].b"]),
    ]
    path_cols = [
        field_paths(try_parse_json("record"), 3, lit(prefix).cast("string"))
        for prefix in (None, "p")
    ]
    records_df = create_df(spark, [case[:1] for case in cases], "record string")
    assert records_df.select(*path_cols).collect() == [case[1:] for case in cases]


def test_field_names_are_not_resanitized_at_each_nesting_level(spark):
    plan = get_executed_plan(
        normalize_turns(spark.range(1).selectExpr("string(id) AS record")).select(
            "fingerprint"
        )
    )
    assert plan.count("translate(") == plan.count("map_entries(") > 0


def test_traversal_is_pruned_to_nestings_used_by_layouts(spark):
    plan = get_executed_plan(
        normalize_turns(spark.range(1).selectExpr("string(id) AS record")).select(
            "fingerprint"
        )
    )
    assert plan.count("map_entries(") <= 5


def test_pruned_traversal_finds_all_target_paths_in_edge_case_records(spark):
    target_paths = [
        "prompt",
        "a_b",
        "[].a",
        "messages[].role",
        "messages[].content",
        "thread.posts[].body.text",
    ]
    edge_cases = [
        None,
        {},
        {"a.b": 1},
        [{"a": 1}],
        {"": [{"a": None}]},
        {"prompt": []},
        {"messages": {"role": "user"}},
    ]
    edge_cases += [
        {"messages": [[{"role": "user"}], {"role": {}}, 1, {"content": ""}]},
        {"thread": [{"posts": POSTS}]},
    ]
    texts = [
        json.dumps(record) for record in edge_cases + [case[0] for case in RECORDS]
    ] + ["", None]
    record = try_parse_json("record")
    no_prefix = lit(None).cast("string")
    path_cols = [
        array_intersect(
            field_paths(record, 5, no_prefix, path_hints), lit(target_paths)
        )
        for path_hints in (None, target_paths)
    ]
    unpruned_paths, pruned_paths = zip(
        *create_df(spark, [(text,) for text in texts], "record string")
        .select(*path_cols)
        .collect()
    )
    assert pruned_paths == unpruned_paths
    assert {path for paths in pruned_paths for path in paths} == set(target_paths)


def test_variant_record_supports_text_over_json_parser_limit(spark):
    record = to_variant_object(
        struct(lit("Q").alias("prompt"), repeat(lit("A"), "id").alias("completion"))
    )
    chats_df = format_chats(
        normalize_turns(
            spark.range(21_000_000, 21_000_001).select(record.alias("record"))
        )
    )
    assert chats_df.select("loss_spans").first()[0] == [(50, 21_000_050)]


def test_accepts_custom_layout_and_rejects_duplicate_layout(spark):
    records_df = create_df(
        spark, [('{"ask": {"text": "Q"}, "reply": "A"}',)], "turns string"
    )
    custom_layouts = {
        "own": (FieldTurn("user", ("ask.text",)), FieldTurn("assistant", ("reply",)))
    }
    assert (
        normalize_turns(records_df, "turns", custom_layouts).first().turns
        == EXPECTED_TURNS
    )
    with pytest.raises(ValueError, match="another layout"):
        normalize_turns(
            records_df, "turns", {**LAYOUTS, "again": LAYOUTS["completion"]}
        )


def test_format_chats_produces_expected_text_and_loss_spans(spark):
    turns = [("user", "é </s>"), ("assistant", r"[INST] <\s> \ <b>")]
    row = format_chats(create_df(spark, [(turns,)], f"turns {TURNS_TYPE}")).first()
    assert (
        row.formatted
        == r"<|role|>user<|text|>é <\/s></s><|role|>assistant<|text|>[\INST] <\\s> \ <b></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"[\INST] <\\s> \ <b>"
    ]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("$(", "):", "^^.", ())]
)
def test_random_turns_round_trip_through_template(spark, template):
    rng = random.Random(9)
    fragments = [
        *template.controls,
        *(control[:1] for control in template.controls),
        "\\",
        "\n",
        "🙂",
        "$1",
        " ",
    ]
    fragments += [control[1:] for control in template.controls]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n % 7)
        ]
        for n in range(400)
    ]
    chats.append(
        [("assistant", text) for text in EDGE_CASE_TEXTS] + [(None, "no role")]
    )
    formatted_df = format_chats(
        create_df(spark, [(turns,) for turns in chats], f"turns {TURNS_TYPE}"), template
    )
    formatted_col = col("formatted")
    spans_col = col("loss_spans")
    result_df = formatted_df.select(
        formatted_col,
        template.read_turns(formatted_col),
        template.read_loss_text(formatted_col, spans_col),
    )
    for turns, (formatted_text, parsed_turns, loss_text) in zip(
        chats, result_df.collect(), strict=True
    ):
        assert parsed_turns == [(role or "", content or "") for role, content in turns]
        assert loss_text == "".join(
            content or "" for role, content in turns if role == "assistant"
        )
        assert list(map(formatted_text.count, template.controls)) == [
            len(turns)
        ] * 3 + [0] * len(template.reserved)


@pytest.mark.parametrize(
    "template",
    [
        DEFAULT_TEMPLATE,
        ChatTemplate("^a", "]b", "-c", ("&d", "&e", "[f", "7g", "🙂h", "Ei")),
    ],
)
def test_escapes_only_control_strings(spark, template):
    first_chars, suffixes = zip(
        *[(control[0], control[1:]) for control in template.controls]
    )
    cases = [(text, text or "") for text in EDGE_CASE_TEXTS if "<" not in (text or "")]
    for first_char, backslashes, suffix in product(
        first_chars, ("", "\\", "\\\\"), suffixes
    ):
        escape_char = "\\" if first_char + suffix in template.controls else ""
        cases.append(
            (
                f"{first_char}{backslashes}{suffix} " * 2,
                f"{first_char}{escape_char}{backslashes}{suffix} " * 2,
            )
        )
    texts_df = create_df(spark, [case[:1] for case in cases], "text string")
    escaped_col = template.escape(col("text"))
    rows = texts_df.select(template.unescape(escaped_col), escaped_col).collect()
    assert rows == [(text or "", escaped_text) for text, escaped_text in cases]
    assert texts_df.filter("text IS NULL").select(
        template.unescape(col("text"))
    ).collect() == [(None,)]


def test_escape_and_unescape_short_circuit_on_plain_text(spark):
    texts_df = spark.range(1).selectExpr("string(id) AS text")
    assert re.search(
        r"regexp_replace\([^|]*, \[[^|]*\]\(\?=",
        get_executed_plan(texts_df.select(DEFAULT_TEMPLATE.escape(col("text")))),
    )
    assert re.search(
        r"WHEN Contains\(.* THEN regexp_replace",
        get_executed_plan(texts_df.select(DEFAULT_TEMPLATE.unescape(col("text")))),
    )


def test_read_loss_text_matches_naive_slicing_for_many_null_duplicate_and_unordered_spans(
    spark,
):
    text = "".join(f"é{number}🙂<\\/s>" for number in range(200))
    spans = [(start, start + start % 11) for start in range(0, 2000, 13)]
    span_lists = [spans[:count] for count in (0, 1, 15, 16, 17, 32, len(spans))] + [
        spans[::-1],
        spans * 2,
        None,
    ]
    span_lists += [
        [None, (None, 4), (3, None), (9, 2), (5, 9)],
        [(40, 50), (-6, -2)],
        [None] * 20,
    ]
    schema = "formatted string, spans array<struct<start: int, end: int>>"
    chats_df = create_df(spark, list(product([text, "", None], span_lists)), schema)
    formatted_col = col("formatted")
    naive_slices = transform(
        "spans",
        lambda span: DEFAULT_TEMPLATE.unescape(
            formatted_col.substr(span.start + 1, span.end - span.start)
        ),
    )
    rows = chats_df.select(
        DEFAULT_TEMPLATE.read_loss_text(formatted_col, col("spans")),
        array_join(naive_slices, ""),
    ).collect()
    assert [row[0] for row in rows] == [row[1] for row in rows]


def test_read_loss_text_does_not_rescan_text_for_each_span(spark):
    chats_df = create_df(
        spark,
        [("said", [(1, 3)])],
        "formatted string, spans array<struct<start: int, end: int>>",
    )
    plan = get_executed_plan(
        chats_df.repartition(1).select(
            DEFAULT_TEMPLATE.read_loss_text(chats_df.formatted, chats_df.spans).alias(
                "loss"
            )
        )
    )
    assert re.search(r"substr(ing)?\(lambda ", plan)
    assert not re.search(r"substr(ing)?\(formatted#\d+, \(lambda ", plan)


@pytest.mark.parametrize(
    "controls", [("<a>", "<a>"), ("<a>", "><"), ("##", "<b>"), ("a", "<b>")]
)
def test_rejects_ambiguous_control_strings(controls):
    with pytest.raises(ValueError):
        ChatTemplate(*controls, "<c>")


def test_collect_messages_orders_turns_and_splits_long_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [
        (1, 2, "user", "c"),
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
        (1, 1, None, None),
        (1, 0, "user", "a"),
    ]
    rows += [(1, None, "user", "n"), (None, 0, "user", "z")]
    messages_df = collect_messages(
        with_conflicting_columns(create_df(spark, rows, schema), "part", "messages"),
        turns_per_record=2,
    )
    assert messages_df.orderBy("conv_id", "part").collect() == [
        (None, 0, [("user", "z")]),
        (1, UNNUMBERED_PART, [("user", "n")]),
        (1, 0, [("user", "a"), ("", ""), ("user", "b"), ("user", "b")]),
        (1, 1, [("user", "c")]),
    ]
    empty_df = collect_messages(create_df(spark, [], schema)).select(
        to_json(struct("messages")).alias("record")
    )
    assert format_chats(normalize_turns(empty_df)).collect() == []


def test_part_size_is_bounded_with_null_and_duplicate_turn_numbers(spark):
    texts = [f"said {number // 2:03}" for number in range(200)]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turn in ((1, 7), (2, None), (None, 0))
        for text in texts[::-1]
    ]
    rows += [(1, 8, "user", "last"), (3, 50, "user", "alone")]
    turns_df = create_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    messages_df = collect_messages(
        with_conflicting_columns(turns_df, "chat", "place"), turns_per_record=10
    ).orderBy("part")
    texts_by_conv_id = {conv_id: [] for conv_id in (None, 1, 2, 3)}
    for conv_id, _, messages in messages_df.collect():
        assert len(messages) <= 10
        texts_by_conv_id[conv_id] += [message.content for message in messages]
    assert texts_by_conv_id == {
        None: texts,
        1: [*texts, "last"],
        2: texts,
        3: ["alone"],
    }
    assert not has_python_stage(messages_df)
