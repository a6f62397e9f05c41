"""DuckDB SQL for the sketch and shape queries."""

from triptych.plans.sql_terms import (
    WHITESPACE_CHARS,
    json_number,
    json_object,
    json_string,
)

_DRAWN_AT = r"""
CASE WHEN regexp_full_match(left(stamp, -4), '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):\d\d?:\d\d?\.\d{1,6}')
          AND stamp NOT LIKE '0000%'
     THEN try_strptime(left(stamp, -4), '%Y-%m-%d %H:%M:%S.%f') END
"""

_VALIDATED_LINES = rf"""
WITH fields AS (
    SELECT line_id, doc, {json_string("doc", "word")} AS word, {json_string("doc", "countrycode")} AS countrycode,
           {json_string("doc", "key_id")} AS key_id, {json_string("doc", "timestamp")} AS stamp,
           CASE WHEN json_type(doc, '$.recognized') = 'BOOLEAN' THEN (doc ->> '$.recognized') = 'true'
                WHEN {json_number("doc", "recognized")} = 1 THEN true
                WHEN {json_number("doc", "recognized")} = 0 THEN false END AS recognized,
           json_extract(doc, '$.drawing[*]') AS strokes,
           {json_number("doc", "drawing[0][0][0]")} AS x, {json_number("doc", "drawing[0][1][0]")} AS y
    FROM (SELECT line_id, {json_object("line_text")} AS doc FROM sketch_lines)
)
SELECT *,
       regexp_full_match(word, '[\p{{L}}{WHITESPACE_CHARS}]*') IS TRUE AS good_word,
       (length(countrycode) = 2 AND regexp_matches(countrycode, '\p{{Lu}}')
           AND NOT regexp_matches(countrycode, '\p{{Ll}}')) IS TRUE AS good_country,
       recognized IS NOT NULL AS good_recognized,
       regexp_full_match(key_id, '\p{{N}}{{16}}') IS TRUE AS good_key,
       list_bool_and([json_type(stroke, '$[*]') = ['ARRAY', 'ARRAY'] IS TRUE FOR stroke IN strokes]) IS TRUE
           AS good_drawing,
       good_word AND good_country AND good_recognized AND good_key AND good_drawing AS valid
FROM fields
"""

VALID_SKETCHES = f"""
SELECT line_id, word, countrycode, key_id, recognized, len(strokes) AS strokes, {_DRAWN_AT} AS drawn_at
FROM ({_VALIDATED_LINES}) WHERE valid
"""

SKETCH_REJECTIONS = f"""
SELECT line_id, doc IS NULL AS malformed,
       NOT (malformed OR good_word) AS bad_word, NOT (malformed OR good_country) AS bad_country,
       NOT (malformed OR good_recognized) AS bad_recognized, NOT (malformed OR good_key) AS bad_key,
       NOT (malformed OR good_drawing) AS bad_drawing
FROM ({_VALIDATED_LINES}) WHERE NOT valid
"""

SKETCHES_TO_SHAPE_TABLES = f"""
SELECT key_id, word, countrycode, if(recognized, 'True', 'False') AS recognized,
       len(strokes)::VARCHAR AS total_strokes, stamp AS drawn_at
FROM ({_VALIDATED_LINES}) WHERE valid
QUALIFY line_id = min(line_id) OVER (PARTITION BY key_id)
"""

RECOGNITION_COUNTS_ALL_WORDS = f"""
SELECT word, count(*) AS sketches, count(*) FILTER (recognized) AS recognized_count,
       count(*) FILTER (NOT recognized AND isodow(drawn_at) >= 6) AS weekend_misses,
       count(*) FILTER (NOT recognized AND isodow(drawn_at) < 6) AS weekday_misses,
       count(*) FILTER (NOT recognized AND drawn_at IS NULL) AS undated_misses,
       recognized_count / sketches AS recognition_rate
FROM ({VALID_SKETCHES}) GROUP BY word
"""

STREAM_RECOGNITION_COUNTS = f"""
SELECT word, countrycode, count(*) AS sketches, count(*) FILTER (recognized) AS recognized_count,
       count(*) FILTER (NOT recognized AND isodow(drawn_at) >= 6) AS weekend_misses
FROM ({VALID_SKETCHES}) GROUP BY word, countrycode
"""

FAR_STARTS_ALL_WORDS = f"""
SELECT word, countrycode, distance, count(*) AS sketches,
       count(*) FILTER (x * x + y * y > distance * distance) AS far_starts
FROM (SELECT *, unnest([50, 100, 200]) AS distance FROM ({_VALIDATED_LINES}) WHERE valid AND x + y IS NOT NULL)
GROUP BY ALL
"""

TYPED_STATS = f"""
SELECT word, key_id, CASE recognized WHEN 'True' THEN true WHEN 'False' THEN false END AS recognized,
       CASE WHEN regexp_full_match(total_strokes, ' *[+-]?[0-9]{{1,9}} *') THEN total_strokes::BIGINT END
           AS total_strokes,
       {_DRAWN_AT} AS drawn_at
FROM (SELECT * RENAME (drawn_at AS stamp) FROM shape_stats)
"""

SHAPE_STAT_PAIRS = """
SELECT key_id, shape_stats.word, countrycode, recognized, total_strokes FROM shape_stats JOIN shapes USING (key_id)
"""

SHAPE_KEY_AUDIT = """
SELECT key_id, count(shape) AS shape_rows, count(stat) AS stat_rows, shape_rows * stat_rows AS pairs,
       count(DISTINCT word) AS words, count(DISTINCT countrycode) AS countries
FROM (SELECT *, 1 AS shape FROM shapes UNION ALL BY NAME SELECT *, 1 AS stat FROM shape_stats)
WHERE key_id IS NOT NULL GROUP BY key_id HAVING pairs <> 1 OR words > 1
"""

STROKE_REPORT_ALL_WORDS = f"""
SELECT stats.word, countrycode, count(*) AS drawings,
       coalesce(avg(total_strokes) FILTER (recognized), 0) AS recognized_mean,
       coalesce(avg(total_strokes) FILTER (NOT recognized), 0) AS unrecognized_mean,
       count(*) FILTER (NOT recognized AND total_strokes < 4) AS short_misses
FROM ({TYPED_STATS}) AS stats JOIN shapes USING (key_id)
WHERE stats.word IS NOT NULL AND countrycode IS NOT NULL AND recognized IS NOT NULL AND total_strokes IS NOT NULL
GROUP BY ALL
"""
