"""DuckDB SQL for the request queries that do not depend on clustering."""

from triptych.plans.matches_sql import MATCH_INCIDENTS, MATCH_PROFILES, UNIQUE_RECORDS
from triptych.plans.models_sql import PREDICTED_RATINGS
from triptych.plans.players_sql import PLAYER_CHEMISTRY, PLAYER_TOTALS
from triptych.plans.sql_terms import json_number, json_object, json_string

_ROUTED_REQUESTS = rf"""
SELECT request_id, coalesce(route, 'invalid_input') AS route, CASE WHEN route IS NOT NULL THEN doc END AS doc
FROM (
    SELECT request_id, {json_object("repaired")} AS doc,
           CASE WHEN NOT json_exists(doc, '$.req_type') THEN 'match'
                ELSE CASE {json_number("doc", "req_type")}
                     WHEN 1 THEN 'predict' WHEN 2 THEN 'player' WHEN 3 THEN 'match' END
           END AS route
    FROM (
        SELECT *, replace(replace(regexp_replace(body, '[\t\n\r]', '', 'g'), ',}}', '}}'), ',]', ']') AS repaired
        FROM request_files
    )
)
"""

REQUEST_ROUTING = f"""
SELECT request_id, route, {json_string("doc", "date")} AS request_date, {json_string("doc", "name")} AS player_name,
       {json_string("doc", "label")} AS match_label, {json_string("doc", "team1.name")} AS team1_name,
       {json_string("doc", "team2.name")} AS team2_name
FROM ({_ROUTED_REQUESTS})
"""

_REQUESTED_SIDES = f"""
SELECT request_id, unnest([1, 2]) AS side, unnest([doc -> '$.team1', doc -> '$.team2']) AS team
FROM ({_ROUTED_REQUESTS}) WHERE route = 'predict'
"""

_LISTED_NAMES = f"""
SELECT request_id, side, slot, entry ->> '$' AS player_name
FROM (SELECT *, unnest(json_keys(team)) AS slot, unnest(json_extract(team, '$.*')) AS entry FROM ({_REQUESTED_SIDES}))
WHERE slot <> 'name' AND json_type(entry) = 'VARCHAR'
"""

LINEUP_RESOLUTION = f"""
SELECT request_id, side, slot, player_id, player_role FROM ({_LISTED_NAMES}) JOIN players USING (player_name)
"""

LINEUP_NAME_AUDIT = f"""
SELECT player_name, count(DISTINCT (request_id, side, slot)) AS listings, count(DISTINCT request_id) AS requests,
       count(DISTINCT player_id) AS players
FROM ({_LISTED_NAMES}) LEFT JOIN players USING (player_name)
GROUP BY player_name HAVING count(DISTINCT player_id) <> 1
"""

LINEUP_VALIDATION = f"""
SELECT *, bool_and(side_valid) OVER (PARTITION BY request_id) AS request_valid FROM (
    SELECT request_id, side, count(player_id) AS resolved, count(*) FILTER (player_role = 'GK') AS keepers,
           count(*) FILTER (player_role = 'DF') AS defenders, count(*) FILTER (player_role = 'MD') AS midfielders,
           count(*) FILTER (player_role = 'FW') AS forwards,
           keepers = 1 AND defenders >= 3 AND midfielders >= 2 AND forwards >= 1 AS side_valid
    FROM ({_REQUESTED_SIDES}) LEFT JOIN ({LINEUP_RESOLUTION}) USING (request_id, side) GROUP BY request_id, side
)
"""

TEAM_STRENGTH = f"""
WITH counted AS (
    FROM (SELECT request_id, player_id, min(side) AS side FROM ({LINEUP_RESOLUTION}) GROUP BY ALL)
    JOIN ({PLAYER_CHEMISTRY}) USING (player_id) JOIN ({PREDICTED_RATINGS}) USING (player_id)
)
SELECT request_id, side, model, count(player_id) AS players,
       coalesce(sum(chemistry * predicted_rating), 0) / 11 AS strength, count(*) FILTER (counted.retired) AS retired
FROM (SELECT *, unnest(['penalized', 'plain']) AS model FROM ({LINEUP_VALIDATION}) WHERE request_valid)
LEFT JOIN counted USING (request_id, side, model) GROUP BY request_id, side, model
"""

WIN_CHANCES = f"""
WITH rated AS (
    SELECT request_id, model, sum(retired) AS retired, 50 + 50 * sum(if(side = 1, strength, -strength)) AS chance
    FROM ({TEAM_STRENGTH}) GROUP BY ALL
)
SELECT request_id, model,
       CASE WHEN chance IS NULL THEN 'invalid_team' WHEN retired > 0 THEN 'retired_players' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN trunc(chance)::BIGINT END AS chance1,
       CASE WHEN status = 'ok' THEN trunc(100 - chance)::BIGINT END AS chance2
FROM (SELECT request_id, unnest(['penalized', 'plain']) AS model FROM ({_ROUTED_REQUESTS}) WHERE route = 'predict')
LEFT JOIN rated USING (request_id, model)
"""

MATCH_LOOKUP_BY_LABEL = f"""
WITH fixtures AS (
    SELECT match_id, left(date_utc, 10) AS match_day,
           [a.team_name || ' - ' || b.team_name, b.team_name || ' - ' || a.team_name] AS labels
    FROM ({UNIQUE_RECORDS})
    JOIN teams AS a ON a.team_id = teams_data[1].team_id JOIN teams AS b ON b.team_id = teams_data[2].team_id
    WHERE len(teams_data) = 2
),
found AS (
    SELECT request_id, count(match_id) AS candidates, min(match_id) AS match_id
    FROM ({REQUEST_ROUTING}) LEFT JOIN fixtures
        ON match_day = request_date AND list_contains(labels, array_to_string(string_split(match_label, ',')[:-2], ','))
    WHERE route = 'match' GROUP BY request_id
)
SELECT request_id, if(candidates > 0, 'ok', 'invalid_match') AS status, candidates, match_id, winner, venue
FROM found LEFT JOIN ({UNIQUE_RECORDS}) USING (match_id)
"""

PLAYER_ANSWERS = f"""
SELECT request_id, player_name, if(player_id IS NULL, 'player_not_found', 'ok') AS status, player_id, birth_area,
       birth_date, foot, player_role, height, passport_area, weight, fouls, own_goals, pass_accuracy,
       shot_effectiveness AS shots_on_target
FROM ({REQUEST_ROUTING}) LEFT JOIN players USING (player_name) LEFT JOIN ({PLAYER_TOTALS}) USING (player_id)
WHERE route = 'player' QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY player_id) = 1
"""

MATCH_ANSWERS = f"""
WITH scoring AS (
    SELECT match_id, string_agg(DISTINCT team_name, '|' ORDER BY team_name) AS clubs
    FROM ({MATCH_INCIDENTS}) WHERE kind = 'goal' GROUP BY ALL
),
details AS (
    SELECT left(date_utc, 10) AS request_date, match_id, duration, coalesce(winner, 0) AS winner, venue,
           coalesce(gameweek, 0) AS gameweek, goals, yellow_cards, red_cards, coalesce(clubs, '') AS scoring_teams
    FROM ({MATCH_PROFILES}) LEFT JOIN scoring USING (match_id)
)
SELECT request_id, request_date, if(match_id IS NULL, 'invalid_match', 'ok') AS status, details.* EXCLUDE (request_date)
FROM ({REQUEST_ROUTING}) LEFT JOIN details USING (request_date)
WHERE route = 'match' QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY match_id) = 1
"""

STREAM_LOOKUP_REQUESTS = f"""
SELECT request_id, route, coalesce(player.status, fixture.status, route) AS status, player_id, fouls, pass_accuracy,
       match_id, winner
FROM ({REQUEST_ROUTING})
LEFT JOIN ({PLAYER_ANSWERS}) AS player USING (request_id) LEFT JOIN ({MATCH_ANSWERS}) AS fixture USING (request_id)
WHERE route <> 'predict'
"""
