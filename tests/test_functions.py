"""Tests for column expressions: rounding, number and timestamp parsing, packed lists and strict JSON parsing."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.building import create_df
from triptych.functions import dates, numbers, packed
from triptych.functions.strict_json import parse_object


def assert_column_mapping(
    spark, function, cases: dict, input_type: str = "string"
) -> None:
    input_df = create_df(spark, [(value,) for value in cases], f"value {input_type}")
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def test_ties_and_near_ties_round_toward_positive_infinity(spark):
    cases = {
        0.316405: 0.31641,
        0.316405 - 1e-12: 0.31641,
        0.316405 - 1e-10: 0.3164,
        -0.316405: -0.3164,
        1e300: 1e300,
    }
    assert_column_mapping(spark, numbers.round5, cases | {None: None}, "double")


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            numbers.parse_count,
            {"0": 0, "007": 7},
            ["null", "", " 1", "-1", "1\n", "1234567890", "٣"],
        ),
        (
            numbers.parse_signed_count,
            {" 3 ": 3, "+3": 3, "-1": -1},
            ["3.0", "n/a", "\t3", "- 1", "1234567890"],
        ),
        (
            numbers.parse_id,
            {"-5": -5, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1.0", " 1"],
        ),
        (
            numbers.parse_finite,
            {"1": 1.0, " 2.5e-01 ": 0.25, "-.5": -0.5},
            ["NaN", "inf", "1e999", "1d", "0x1", "."],
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, function, readable, unreadable):
    assert_column_mapping(
        spark, function, readable | dict.fromkeys([*unreadable, None])
    )


def test_parse_drawing_time_requires_fractional_seconds_and_valid_date(spark):
    valid_cases = {
        "2021-01-09 10:00:00.12345 UTC": datetime(2021, 1, 9, 10, 0, 0, 123450),
        "2020-2-29 1:2:3.4 CET": datetime(2020, 2, 29, 1, 2, 3, 400000),
    }
    invalid_inputs = [
        "2021-01-09 10:00:00 UTC",
        "2021-02-29 10:00:00.1 UTC",
        "2021-01-09 10:00:60.1 UTC",
    ]
    invalid_inputs += [
        "2021-01-09T10:00:00.1 UTC",
        "2021-01-09 10:00:00.1234567 UTC",
        "0000-01-01 0:0:0.0 UTC",
        "",
        None,
    ]
    assert_column_mapping(
        spark, dates.parse_drawing_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_start_of_hour_ignores_session_time_zone_dst_gap(spark):
    assert_column_mapping(
        spark,
        dates.start_of_hour,
        {datetime(2022, 3, 13, 2, 59): datetime(2022, 3, 13, 2)},
        "timestamp_ntz",
    )


def test_packed_lists_round_trip(spark):
    rows = [([], []), ([7, -9, 7], [(7, 20001, "2"), (9, 20005, "1+1"), (3, 4, "")])]
    df = create_df(
        spark,
        rows,
        "ids array<bigint>, goals array<struct<player_id:bigint,team_id:bigint,figure:string>>",
    )
    packed_ids = packed.pack_players(col("ids"))
    packed_goals = packed.pack_goals(col("goals"))
    assert df.select(packed_ids, packed_goals).collect() == [
        ("No players",) * 2,
        ("7+-9+7", "7+20001+2*9+20005+1+1*3+4+"),
    ]
    assert (
        df.select(
            packed.unpack_players(packed_ids), packed.unpack_goals(packed_goals)
        ).collect()
        == rows
    )


_SCHEMA = "n bigint, s string, items array<struct<n: bigint, s: string>>, names map<string, string>"


def _parse(spark, texts: list[str]) -> list[dict | None]:
    rows = (
        create_df(spark, [(text,) for text in texts], "text string")
        .select(parse_object("text", _SCHEMA))
        .collect()
    )
    return [parsed and parsed.asDict(recursive=True) for (parsed,) in rows]


def test_parse_object_requires_single_valid_json_object(spark):
    # Synthetic malformed documents.
    texts = [
        "",
        "null",
        "7",
        "[{}]",
        "{}{}",
        "{},{}",
        "{}}",
        "{} x",
        "{}]}",
        '{"n": 1',
        '{"n": 1,}',
        "{'n': 1}",
    ]
    texts += [
        "{n: 1}",
        '{"n": 01}',
        '{"x": NaN}',
        '{"x": "\t"}',
        '{"x": "\\q"}',
        '{"n": 1} // one',
        None,
    ]
    texts += ['],"_items_":[{"n": 1}']
    assert _parse(spark, texts) == [None] * len(texts)


def test_parse_object_keeps_last_value_of_duplicate_keys(spark):
    (parsed,) = _parse(
        spark, [' {"n": 1, "n": 2, "names": {"a": "x", "b": "y", "a": "z"}}\r\n']
    )
    assert parsed == {"n": 2, "s": None, "items": None, "names": {"a": "z", "b": "y"}}


def _reference_parse(document: dict) -> dict:
    def typed_or_none(expected_type: type, value: object) -> object:
        return (
            value
            if type(value) is expected_type
            and (expected_type is not int or -(2**63) <= value < 2**63)
            else None
        )

    def parse_scalar_fields(value: object) -> dict | None:
        return (
            {
                "n": typed_or_none(int, value.get("n")),
                "s": typed_or_none(str, value.get("s")),
            }
            if isinstance(value, dict)
            else None
        )

    items = typed_or_none(list, document.get("items"))
    names = typed_or_none(dict, document.get("names"))
    return parse_scalar_fields(document) | {
        "items": items and [parse_scalar_fields(item) for item in items],
        "names": names
        and {key: typed_or_none(str, name) for key, name in names.items()},
    }


_KEYS = st.sampled_from(["n", "s", "items", "names", "other"])
_WRONG_TYPE_VALUES = st.sampled_from([1.0, 2.5, 1e30, "7", "NaN"])
_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.text(max_size=3)
    | _WRONG_TYPE_VALUES,
    lambda children: st.lists(children, max_size=3) | st.dictionaries(_KEYS, children),
    max_leaves=6,
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.dictionaries(_KEYS, _VALUES), min_size=25, max_size=25))
def test_type_mismatch_nulls_only_the_affected_value(spark, documents):
    assert _parse(spark, [json.dumps(document) for document in documents]) == list(
        map(_reference_parse, documents)
    )
