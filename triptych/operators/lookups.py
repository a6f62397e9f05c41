"""Answer player and match lookup requests, and combine the responses from multiple routes.

Responses are precomputed once per name or date and then joined to the requests, so repeated requests
for the same player or date need no recomputation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from triptych.functions.dates import extract_date_string
from triptych.functions.numbers import coalesce_zero
from triptych.functions.strict_json import to_json_with_nulls
from triptych.operators.predictions import RETIRED_PLAYERS
from triptych.operators.requests import INVALID_INPUT, OK, filter_by_route
from triptych.operators.skew import join_dimension

PLAYER_NOT_FOUND = "player_not_found"
INVALID_MATCH = "invalid_match"

# JSON keys in a player response: biography fields (by column name), followed by season statistics.
BIOGRAPHY_KEYS = {
    "birth_area": "birthArea",
    "birth_date": "birthDate",
    "foot": "foot",
    "player_role": "role",
    "height": "height",
    "passport_area": "passportArea",
    "weight": "weight",
}
SEASON_KEYS = ["fouls", "own_goals", "pass_accuracy", "shots_on_target"]


def _deduplicate_by_lowest_id(df: DataFrame, key: str, id_column: str) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name != key])
    return (
        df.dropna(subset=key)
        .groupBy(key)
        .agg(min_by(value_struct, id_column).alias("row"))
        .select(key, "row.*")
    )


def _join_responses(
    routed_requests: DataFrame, route: str, responses: DataFrame, not_found_status: str
) -> DataFrame:
    """Join a route's requests to precomputed responses, using the first column of ``responses`` as the join key."""
    join_key, *value_columns = responses.columns
    joined = join_dimension(
        filter_by_route(routed_requests, route).select("request_id", join_key),
        responses,
        join_key,
        "left",
    )
    status = when(col("response").isNull(), not_found_status).otherwise(OK)
    return joined.select("request_id", join_key, status.alias("status"), *value_columns)


def build_responses_by_name(players: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the profile response for each player name, keeping the lowest id when names are duplicated.

    The ``response`` omits season statistics for players with no appearances.
    """
    season_stats = totals.withColumnRenamed(
        "shot_effectiveness", "shots_on_target"
    ).select("player_id", *SEASON_KEYS)
    biography = [
        col("player_name").alias("name"),
        *[col(name).alias(key) for name, key in BIOGRAPHY_KEYS.items()],
    ]
    full_response = to_json_with_nulls(*biography, *SEASON_KEYS)
    response = when(col("fouls").isNotNull(), full_response).otherwise(
        to_json_with_nulls(*biography)
    )
    return (
        _deduplicate_by_lowest_id(players, "player_name", "player_id")
        .join(season_stats, "player_id", "left")
        .select(
            "player_name",
            "player_id",
            *BIOGRAPHY_KEYS,
            *SEASON_KEYS,
            response.alias("response"),
        )
    )


def answer_player_requests(
    routed_requests: DataFrame, responses_by_name: DataFrame
) -> DataFrame:
    """Answer player requests using the output of `build_responses_by_name`."""
    return _join_responses(
        routed_requests, "player", responses_by_name, PLAYER_NOT_FOUND
    )


def build_responses_by_date(profiles: DataFrame, teams: DataFrame) -> DataFrame:
    """Build the match response for each date, keeping the lowest match id when several matches share a date."""
    match_columns = [
        "match_id",
        "duration",
        "winner",
        "venue",
        "gameweek",
        "goals",
        "yellow_cards",
        "red_cards",
    ]
    dated_profiles = profiles.withColumns(
        {
            "request_date": extract_date_string("date_utc"),
            "winner": coalesce_zero("winner"),
            "gameweek": coalesce_zero("gameweek"),
        }
    )
    matches = _deduplicate_by_lowest_id(
        dated_profiles.select("request_date", *match_columns, "scorers"),
        "request_date",
        "match_id",
    )
    scorers = matches.select(
        "*", posexplode_outer("scorers").alias("position", "scorer")
    ).select("*", "scorer.*")
    goal = struct(
        col("player_id").alias("name"),
        col("team_id").alias("team"),
        "team_name",
        col("figure").alias("goals"),
    )
    indexed_goal = when(
        col("position").isNotNull(), struct("position", goal.alias("goal"))
    )
    response = to_json_with_nulls(
        col("request_date").alias("date"),
        "duration",
        "winner",
        "venue",
        "gameweek",
        col("listed.goal").alias("goals"),
        "yellow_cards",
        "red_cards",
    )
    return (
        join_dimension(scorers, teams, "team_id", "left")
        .groupBy("request_date", *match_columns)
        .agg(
            array_join(sort_array(collect_set("team_name")), "|").alias(
                "scoring_teams"
            ),
            sort_array(collect_list(indexed_goal)).alias("listed"),
        )
        .select(
            "request_date", *match_columns, "scoring_teams", response.alias("response")
        )
    )


def answer_match_requests(
    routed_requests: DataFrame, responses_by_date: DataFrame
) -> DataFrame:
    """Answer match requests using the output of `build_responses_by_date`. The request's label is ignored."""
    return _join_responses(routed_requests, "match", responses_by_date, INVALID_MATCH)


def find_matches_by_label(
    routed_requests: DataFrame, records: DataFrame, teams: DataFrame
) -> DataFrame:
    """Look up each request's match by date and the club names in its ``Home - Away, 2 - 1`` label.

    The clubs may appear in either order. A club name can itself contain a dash, so the label is not split
    into names; it is compared with both possible orderings for each match.
    """
    matches = records.filter(size("teams_data") == 2).select(
        extract_date_string("date_utc").alias("request_date"),
        struct("match_id", "winner", "venue").alias("match"),
        col("teams_data.team_id").alias("team_ids"),
    )
    for position, side in enumerate(("home", "away")):
        with_team_id = matches.withColumn("team_id", get("team_ids", position))
        matches = join_dimension(
            with_team_id,
            teams.dropna(subset="team_name").withColumnRenamed("team_name", side),
            "team_id",
        )
    label_variants = array_distinct(
        array(concat_ws(" - ", "home", "away"), concat_ws(" - ", "away", "home"))
    )
    fixtures = (
        matches.withColumn("clubs", explode(label_variants))
        .groupBy("request_date", "clubs")
        .agg(count("*").alias("candidates"), F.min("match").alias("match"))
    )
    clubs = regexp_extract("match_label", r"(?s)\A(.*),", 1)
    match_requests = filter_by_route(routed_requests, "match").select(
        "request_id", "request_date", clubs.alias("clubs")
    )
    return join_dimension(
        match_requests, fixtures, ["request_date", "clubs"], "left"
    ).select(
        "request_id",
        when(col("candidates").isNull(), INVALID_MATCH).otherwise(OK).alias("status"),
        coalesce_zero("candidates").alias("candidates"),
        "match.*",
    )


def union_responses(
    routed_requests: DataFrame, **responses_by_route: DataFrame
) -> DataFrame:
    """Union the responses of several routes with the invalid requests. Columns from other routes are null.

    A request is ``accepted`` if it was valid and complete, even if it was voided because of retired players.
    """
    responses_by_route[INVALID_INPUT] = filter_by_route(
        routed_requests, INVALID_INPUT
    ).select("request_id", col("route").alias("status"))
    route_dfs = [
        responses.withColumn("route", lit(route))
        for route, responses in responses_by_route.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), route_dfs
    )
    return combined.withColumn("accepted", col("status").isin(OK, RETIRED_PLAYERS))
