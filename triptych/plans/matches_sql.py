"""DuckDB SQL equivalents of the event and team sheet queries."""

EVENT_COUNTERS = """
SELECT seq, match_id, player_id, team_id,
       (event_code = 8 AND 1801 IN ids)::BIGINT AS accurate_normal_pass,
       if(event_code = 8, len(list_intersect(ids, [1801, 1802])), 0) AS normal_pass,
       (event_code = 8 AND 302 IN ids)::BIGINT AS key_pass,
       (event_code = 8 AND list_has_all(ids, [302, 1801]))::BIGINT AS accurate_key_pass,
       (event_code = 1 AND 703 IN ids)::BIGINT AS duels_won,
       (event_code = 1 AND 702 IN ids)::BIGINT AS neutral_duels,
       if(event_code = 1, len(list_intersect(ids, [701, 702, 703])), 0) AS total_duels,
       (event_code = 3 AND 1801 IN ids)::BIGINT AS effective_free_kicks,
       if(event_code = 3, len(list_intersect(ids, [1801, 1802])), 0) AS total_free_kicks,
       if(event_code = 3 AND sub_event_code = 35 AND 101 IN ids, 1, 0)::BIGINT AS penalties_scored,
       (event_code = 10 AND list_has_all(ids, [101, 1801]))::BIGINT AS on_target_goal,
       (event_code = 10 AND 1801 IN ids AND NOT 101 IN ids)::BIGINT AS on_target_no_goal,
       (event_code = 10 AND list_has_any(ids, [1801, 1802]))::BIGINT AS total_shots,
       (event_code = 2)::BIGINT AS fouls, (102 IN ids)::BIGINT AS own_goal, (101 IN ids)::BIGINT AS goals
FROM (SELECT *, [tag.id FOR tag IN coalesce(tags, []) IF tag.id IS NOT NULL] AS ids FROM match_events)
"""

PLAYER_MATCH_COUNTERS = f"""
SELECT match_id, player_id, team_id, sum(COLUMNS(* EXCLUDE (seq, match_id, player_id, team_id)))::BIGINT
FROM ({EVENT_COUNTERS}) WHERE player_id IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL
"""

UNIQUE_RECORDS = "SELECT DISTINCT ON (match_id) * FROM match_records"

MATCH_SIDES = f"""
SELECT * FROM (
    SELECT * EXCLUDE (teams_data), generate_subscripts(teams_data, 1) AS side_no, unnest(teams_data, max_depth := 2)
    FROM ({UNIQUE_RECORDS})
) WHERE team_id IS NOT NULL
"""

SQUAD_ENTRIES = f"""
WITH sides AS ({MATCH_SIDES})
SELECT * FROM (
    SELECT match_id, date_utc, team_id, side_no, false AS starter, generate_subscripts(bench, 1) AS entry_no,
           unnest(bench, max_depth := 2) FROM sides
    UNION ALL
    SELECT match_id, date_utc, team_id, side_no, true, generate_subscripts(lineup, 1), unnest(lineup, max_depth := 2)
    FROM sides
) WHERE player_id IS NOT NULL
"""

MATCH_SQUADS = f"""
SELECT match_id, date_utc, team_id, player_id, goals, own_goals, yellow_cards, red_cards, starter FROM ({SQUAD_ENTRIES})
"""

PLAYER_MATCH_GOALS = f"""
SELECT DISTINCT match_id, player_id, team_id, date_utc,
       CASE WHEN regexp_full_match(goals, '[0-9]{{1,9}}') THEN goals::BIGINT END AS goals
FROM ({SQUAD_ENTRIES})
"""

MINUTES_PLAYED = f"""
WITH sides AS (SELECT *, if(duration = 'Regular', 90, 120) AS full_time FROM ({MATCH_SIDES})),
changes AS (
    SELECT * FROM (
        SELECT match_id, team_id, full_time, side_no, generate_subscripts(substitutions, 1) AS change_no,
               unnest(substitutions, max_depth := 2)
        FROM sides
    ) WHERE player_in IS NOT NULL AND player_out IS NOT NULL AND at_minute IS NOT NULL
),
moved AS (
    SELECT match_id, player_id, team_id,
           first(if(goes_off, full_time, 0) ORDER BY at_minute, side_no, change_no, goes_off)
               + sum(if(goes_off, at_minute - full_time, full_time - at_minute)) AS minutes
    FROM (SELECT *, unnest([player_in, player_out]) AS player_id, unnest([false, true]) AS goes_off FROM changes)
    GROUP BY ALL
),
benched AS (SELECT DISTINCT match_id, unnest([member.player_id FOR member IN bench]) AS player_id, team_id FROM sides)
SELECT match_id, player_id, team_id, coalesce(minutes, 0)::BIGINT AS minutes
FROM moved FULL JOIN benched USING (match_id, player_id, team_id) WHERE player_id IS NOT NULL
"""

_INCIDENTS = f"""
SELECT * FROM (
    SELECT *, unnest(['goal', 'own_goal', 'yellow_card', 'red_card']) AS kind,
           unnest([goals, own_goals, yellow_cards, red_cards]) AS figure
    FROM ({SQUAD_ENTRIES})
) WHERE figure NOT IN ('0', 'null')
"""

MATCH_INCIDENTS = f"""
SELECT match_id, player_id, team_id, kind, figure, player_name, team_name
FROM ({_INCIDENTS}) LEFT JOIN players USING (player_id) LEFT JOIN teams USING (team_id)
"""

MATCH_PROFILES = f"""
WITH lists AS (
    SELECT match_id, kind, string_agg(player_id, '+' ORDER BY side_no, starter, entry_no) AS ids,
           string_agg(concat_ws('+', player_id, team_id, figure), '*' ORDER BY side_no, starter, entry_no) AS entries
    FROM ({_INCIDENTS}) GROUP BY ALL
)
SELECT match_id, date_utc, duration, nullif(winner, 0) AS winner, venue, gameweek,
       coalesce(max(entries) FILTER (kind = 'goal'), 'No players') AS goals,
       coalesce(max(entries) FILTER (kind = 'own_goal'), 'No players') AS own_goals,
       coalesce(max(ids) FILTER (kind = 'yellow_card'), 'No players') AS yellow_cards,
       coalesce(max(ids) FILTER (kind = 'red_card'), 'No players') AS red_cards
FROM match_records LEFT JOIN lists USING (match_id) GROUP BY ALL
"""

PROFILE_INCIDENTS = f"""
SELECT match_id, kind,
       (row_number() OVER (PARTITION BY match_id, kind ORDER BY side_no, starter, entry_no))::INT AS place, player_id,
       if(kind LIKE '%goal', team_id, NULL) AS team_id, if(kind LIKE '%goal', figure, NULL) AS figure
FROM ({_INCIDENTS})
"""

MATCH_TIMELINE_EXPORT = """
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY seq) AS line_no, 'event' AS kind, seq, event_code,
       player_id
FROM match_events
UNION ALL
SELECT DISTINCT match_id, 0, 'match', NULL, NULL, NULL FROM match_records SEMI JOIN match_events USING (match_id)
"""

PLAYER_SEASON_SHEET = f"""
WITH entries AS ({SQUAD_ENTRIES}),
call_ups AS (
    SELECT player_id, count(DISTINCT match_id) AS squads, count(DISTINCT match_id) FILTER (starter) AS starts,
           count(DISTINCT match_id) FILTER (yellow_cards NOT IN ('0', 'null')) AS yellow_matches,
           count(DISTINCT match_id) FILTER (red_cards NOT IN ('0', 'null')) AS red_matches
    FROM entries GROUP BY ALL
),
played AS (
    SELECT player_id, sum(coalesce(minutes, 90))::BIGINT AS minutes
    FROM (SELECT DISTINCT match_id, player_id, team_id FROM entries)
    LEFT JOIN ({MINUTES_PLAYED}) USING (match_id, player_id, team_id) GROUP BY ALL
),
scored AS (SELECT player_id, sum(coalesce(goals, 0))::BIGINT AS goals FROM ({PLAYER_MATCH_GOALS}) GROUP BY ALL)
SELECT player_id, squads, starts, minutes, goals, yellow_matches, red_matches,
       CASE WHEN minutes > 0 THEN 90 * goals / minutes END AS goals_per_90
FROM call_ups JOIN played USING (player_id) JOIN scored USING (player_id)
"""

GOAL_RECONCILIATION = f"""
WITH sheet AS (
    SELECT match_id, player_id, team_id, sum(coalesce(goals, 0)) AS listed FROM ({PLAYER_MATCH_GOALS}) GROUP BY ALL
)
SELECT match_id, player_id, team_id, coalesce(listed, 0)::BIGINT AS sheet_goals, coalesce(goals, 0) AS event_goals,
       listed IS NOT NULL AS on_sheet, goals IS NOT NULL AS has_events
FROM sheet FULL JOIN ({PLAYER_MATCH_COUNTERS}) USING (match_id, player_id, team_id)
WHERE sheet_goals <> event_goals
"""

SHEET_COVERAGE = f"""
WITH judged AS (
    SELECT *, (player_id <> 0 AND team_id IS NOT NULL) IS TRUE AS attributed,
           EXISTS (
               FROM ({SQUAD_ENTRIES}) AS entry
               WHERE entry.match_id = e.match_id AND entry.player_id = e.player_id AND entry.team_id = e.team_id
           ) AS listed
    FROM match_events AS e
)
SELECT match_id, match_id IN (SELECT match_id FROM match_records) AS has_record, count(seq) AS events,
       count(*) FILTER (NOT attributed) AS unattributed_events,
       count(DISTINCT (player_id, team_id)) FILTER (attributed) AS players,
       count(DISTINCT (player_id, team_id)) FILTER (attributed AND NOT listed) AS unlisted_players
FROM judged FULL JOIN (SELECT DISTINCT match_id FROM match_records) USING (match_id) GROUP BY ALL
"""
