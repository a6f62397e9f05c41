"""DuckDB SQL reference implementations of the feed queries, each a full recomputation over all lines."""

from triptych.plans import matches_sql, players_sql
from triptych.plans.sql_terms import json_integer, json_object, json_string

_PARSED_LINES = f"""
SELECT *, CASE WHEN record_id IS NOT NULL THEN 'match'
               WHEN list_count([event_code, event_match_id, team_id, player_id]) = 4 THEN 'event'
               ELSE 'rejected' END AS kind,
       CASE kind WHEN 'match' THEN record_id WHEN 'event' THEN event_match_id END AS match_id
FROM (
    SELECT *, {json_integer("doc", "wyId")} AS record_id, {json_integer("doc", "eventId")} AS event_code,
           {json_integer("doc", "subEventId")} AS sub_event_code, {json_integer("doc", "matchId")} AS event_match_id,
           {json_integer("doc", "teamId")} AS team_id, {json_integer("doc", "playerId")} AS player_id
    FROM (SELECT seq, received_at, {json_object("line_text")} AS doc FROM feed_lines)
)
"""

FEED_EVENTS = f"""
SELECT seq, event_code, sub_event_code, match_id, team_id, player_id,
       [struct_pack(id := {json_integer("tag", "id")}) FOR tag IN json_extract(doc, '$.tags[*]')] AS tags
FROM ({_PARSED_LINES}) WHERE kind = 'event'
"""

_MEMBER_STRUCT = f"""struct_pack(
    player_id := {json_integer("item", "playerId")}, goals := {json_string("item", "goals")},
    own_goals := {json_string("item", "ownGoals")}, yellow_cards := {json_string("item", "yellowCards")},
    red_cards := {json_string("item", "redCards")}
)"""

_SUBSTITUTION_STRUCT = f"""struct_pack(
    player_in := {json_integer("item", "playerIn")}, player_out := {json_integer("item", "playerOut")},
    at_minute := {json_integer("item", "minute")}
)"""

FEED_RECORDS = f"""
SELECT seq, match_id, {json_string("doc", "dateutc")} AS date_utc, {json_string("doc", "duration")} AS duration,
       {json_integer("doc", "winner")} AS winner, {json_string("doc", "venue")} AS venue,
       {json_integer("doc", "gameweek")} AS gameweek,
       [struct_pack(
            team_id := CASE WHEN regexp_full_match(side[1], '-?[0-9]+') THEN try_cast(side[1] AS BIGINT) END,
            lineup := [{_MEMBER_STRUCT} FOR item IN json_extract(side[2], '$.formation.lineup[*]')],
            bench := [{_MEMBER_STRUCT} FOR item IN json_extract(side[2], '$.formation.bench[*]')],
            substitutions := [{_SUBSTITUTION_STRUCT} FOR item IN json_extract(side[2], '$.formation.substitutions[*]')]
        ) FOR side IN list_zip(json_keys(doc, '$.teamsData'), json_extract(doc, '$.teamsData.*'))] AS teams_data
FROM ({_PARSED_LINES}) WHERE kind = 'match'
"""

LATEST_FEED_RECORDS = (
    f"FROM ({FEED_RECORDS}) QUALIFY seq = max(seq) OVER (PARTITION BY match_id)"
)


def _with_source_tables(query: str, events_sql: str, records_sql: str) -> str:
    """Rewrite an archive query to read from the given event and record subqueries."""
    return f"""
    WITH given_events AS MATERIALIZED ({events_sql}), given_records AS MATERIALIZED ({records_sql})
    FROM ({query.replace("match_events", "given_events").replace("match_records", "given_records")})
    """


def with_feed_source(query: str) -> str:
    """Rewrite an archive query to read from the feed instead."""
    return _with_source_tables(query, FEED_EVENTS, LATEST_FEED_RECORDS)


def with_archive_and_feed_sources(query: str) -> str:
    """Rewrite an archive query to read from both the archive and the feed, using each match's latest record."""
    records_sql = f"""
    FROM (FROM match_records UNION ALL BY NAME FROM ({FEED_RECORDS}))
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY seq DESC NULLS LAST) = 1
    """
    return _with_source_tables(
        query, f"FROM match_events UNION ALL BY NAME FROM ({FEED_EVENTS})", records_sql
    )


def _with_per_record_source(query: str) -> str:
    per_record_sql = _with_source_tables(
        query, FEED_EVENTS, f"SELECT * REPLACE (seq AS match_id) FROM ({FEED_RECORDS})"
    )
    return f"SELECT * RENAME (match_id AS seq) FROM ({per_record_sql})"


FEED_SPLIT = f"""
SELECT seq, 'event' AS kind, match_id, event_code, sub_event_code, team_id, player_id, len(tags) AS tag_count
FROM ({FEED_EVENTS})
UNION ALL BY NAME SELECT seq, kind, match_id FROM ({_PARSED_LINES}) WHERE kind <> 'event'
"""

FEED_ORDER_AUDIT = f"""
SELECT match_id, count(*) FILTER (kind = 'match') AS records, count(*) FILTER (kind = 'event') AS events,
       first_record_seq,
       count(*) FILTER (kind = 'event' AND (first_record_seq IS NULL OR seq < first_record_seq)) AS early_events,
       first_received,
       count(*) FILTER (kind = 'event' AND received_at > first_received + INTERVAL 3 HOUR) AS late_events
FROM (
    SELECT *, min(seq) FILTER (kind = 'match') OVER (PARTITION BY match_id) AS first_record_seq,
           min(received_at) OVER (PARTITION BY match_id) AS first_received
    FROM ({_PARSED_LINES}) WHERE kind <> 'rejected'
)
GROUP BY ALL
"""

FEED_INGEST = with_feed_source(matches_sql.PLAYER_MATCH_COUNTERS)

FEED_CSV_TO_METRICS = with_feed_source(f"""
SELECT scored.*, date_utc, venue, sheet_goals
FROM ({players_sql.PLAYER_METRICS_JOB}) AS scored
LEFT JOIN (SELECT match_id, date_utc, venue FROM ({matches_sql.MATCH_PROFILES})) USING (match_id)
LEFT JOIN (
    SELECT match_id, player_id, team_id, sum(goals)::BIGINT AS sheet_goals
    FROM ({matches_sql.PLAYER_MATCH_GOALS}) GROUP BY ALL
) USING (match_id, player_id, team_id)
""")

TIMELINE_REPLAY = matches_sql.PLAYER_MATCH_COUNTERS

STREAM_MATCH_TABLES = f"""
WITH scored AS (
    SELECT seq, count(*) AS entries, sum(goals)::BIGINT AS total
    FROM ({_with_per_record_source(matches_sql.PLAYER_MATCH_GOALS)}) GROUP BY seq
),
played AS (
    SELECT seq, count(*) AS entries, sum(minutes)::BIGINT AS total
    FROM ({_with_per_record_source(matches_sql.MINUTES_PLAYED)}) GROUP BY seq
)
SELECT seq, match_id, profiles.* EXCLUDE (seq), coalesce(scored.entries, 0) AS goal_rows,
       coalesce(scored.total, 0) AS goals_total, coalesce(played.entries, 0) AS minute_rows,
       coalesce(played.total, 0) AS minutes_total
FROM ({FEED_RECORDS}) JOIN ({_with_per_record_source(matches_sql.MATCH_PROFILES)}) AS profiles USING (seq)
LEFT JOIN scored USING (seq) LEFT JOIN played USING (seq)
"""

STREAM_LATEST_MINUTES = f"""
SELECT match_id, player_id, team_id, minutes, seq AS source_seq
FROM ({with_feed_source(matches_sql.MINUTES_PLAYED)}) JOIN ({LATEST_FEED_RECORDS}) USING (match_id)
"""

STREAM_PLAYER_RATINGS = with_feed_source(players_sql.PLAYER_TOTALS)

STREAM_MATCH_BOARD = f"""
SELECT match_id, team_id, team_name, records.seq IS NOT NULL AS has_record, date_utc, gameweek, count(*) AS events,
       count(DISTINCT nullif(player_id, 0)) AS players, sum(total_shots)::BIGINT AS total_shots,
       sum(goals)::BIGINT AS goals, sum(fouls)::BIGINT AS fouls
FROM ({with_feed_source(matches_sql.EVENT_COUNTERS)})
LEFT JOIN ({LATEST_FEED_RECORDS}) AS records USING (match_id) LEFT JOIN teams USING (team_id)
GROUP BY ALL
"""

STREAM_FEED_ACTIVITY = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS line_count,
       count(*) FILTER (kind = 'event') AS events, count(*) FILTER (kind = 'match') AS records,
       count(*) FILTER (kind = 'rejected') AS rejected, count(DISTINCT match_id) AS active_matches
FROM ({_PARSED_LINES}) GROUP BY ALL
"""

COUNTERS_MERGE = f"""
SELECT match_id, player_id, team_id, sum(COLUMNS(* EXCLUDE (match_id, player_id, team_id, archived)))::BIGINT,
       CASE WHEN bool_and(archived) THEN 'kept' WHEN bool_or(archived) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (
    SELECT *, true AS archived FROM ({matches_sql.PLAYER_MATCH_COUNTERS}) UNION ALL SELECT *, false FROM ({FEED_INGEST})
)
GROUP BY ALL
"""

MATCH_PROFILES_UPSERT = f"""
SELECT profiles.*, seq AS source_seq,
       CASE WHEN seq IS NULL THEN 'kept' WHEN match_id IN (SELECT match_id FROM match_records) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM ({with_archive_and_feed_sources(matches_sql.MATCH_PROFILES)}) AS profiles LEFT JOIN ({LATEST_FEED_RECORDS}) USING (match_id)
"""

RATINGS_REFRESH = f"""
SELECT player_id, matches, archived.rating AS old_rating, refreshed.rating, carried.rating AS running_rating
FROM ({with_archive_and_feed_sources(players_sql.FINAL_RATINGS)}) AS refreshed
JOIN ({with_archive_and_feed_sources(players_sql.CARRIED_RATINGS)}) AS carried USING (player_id)
LEFT JOIN ({players_sql.FINAL_RATINGS}) AS archived USING (player_id)
"""

PAIR_CHEMISTRY_REFRESH = f"""
SELECT player1, player2, coalesce(archived.matches, 0) AS old_matches, archived.coef AS old_coef, refreshed.matches,
       refreshed.coef
FROM ({with_archive_and_feed_sources(players_sql.PAIR_CHEMISTRY)}) AS refreshed
LEFT JOIN ({players_sql.PAIR_CHEMISTRY}) AS archived USING (player1, player2)
"""

STREAM_PAIR_CHEMISTRY = (
    f"SELECT player1, player2, matches, coef FROM ({PAIR_CHEMISTRY_REFRESH})"
)
