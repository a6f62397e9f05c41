"""Repair, parse and route hand-written JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    replace,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType

from triptych.functions.arrays import once
from triptych.functions.strict_json import parse_object, cast_variant_strict

# In a team map, the "name" key holds the club name and every other entry holds a player name.
REQUEST_JSON_SCHEMA = "req_type variant, date string, name string, label string, team1 map<string, string>, team2 map<string, string>"
CLUB_KEY = "name"

# Replacements that fix common errors in hand-written JSON, applied in this order before parsing.
JSON_REPAIRS = {"\t": "", "\n": "", "\r": "", ",}": "}", ",]": "]"}

ROUTES = {1: "predict", 2: "player", 3: "match"}
DEFAULT_ROUTE = "match"
INVALID_INPUT = "invalid_input"
OK = "ok"


def route_requests(requests: DataFrame) -> DataFrame:
    """Parse each request ``body`` and assign a route based on its ``req_type``.

    Tabs and line breaks are removed first, then trailing commas directly before a closing bracket. Requests
    without a type default to the ``match`` route. Requests with an unknown type, or that are not a valid JSON
    object after repair, are routed to ``invalid_input`` with all parsed fields set to null.
    """
    repaired_body = col("body")
    for substring, replacement in JSON_REPAIRS.items():
        repaired_body = replace(repaired_body, lit(substring), lit(replacement))
    request = col("request")
    route_map = map_from_arrays(
        lit(list(ROUTES)).cast("array<double>"), lit(list(ROUTES.values()))
    )
    explicit_route = try_element_at(
        route_map, cast_variant_strict("request.req_type", DoubleType())
    )
    route = when(
        request.isNotNull() & request["req_type"].isNull(), DEFAULT_ROUTE
    ).otherwise(explicit_route)
    return (
        requests.withColumn("body", repaired_body)
        .select(
            "request_id",
            once(parse_object("body", REQUEST_JSON_SCHEMA)).alias("request"),
        )
        .withColumn("route", route)
        .withColumn("request", when(col("route").isNotNull(), request))
        .select(
            "request_id",
            coalesce("route", lit(INVALID_INPUT)).alias("route"),
            request["date"].alias("request_date"),
            request["name"].alias("player_name"),
            request["label"].alias("match_label"),
            request["team1"][CLUB_KEY].alias("team1_name"),
            request["team2"][CLUB_KEY].alias("team2_name"),
            request["team1"].alias("team1"),
            request["team2"].alias("team2"),
        )
    )


def filter_by_route(routed_requests: DataFrame, route: str) -> DataFrame:
    """Return the requests assigned to ``route``."""
    return routed_requests.filter(col("route") == route)
