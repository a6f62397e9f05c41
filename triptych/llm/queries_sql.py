"""DuckDB SQL reference implementations of three corpus queries, used by the tests. Written for clarity, not speed."""

from string import ascii_lowercase, ascii_uppercase

from triptych.llm.license_scan import WORD_PATTERN
from triptych.llm.license_templates import NAME_TEMPLATES

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words_sql(text_expr: str, pattern: str) -> str:
    """Build a query that returns one row per word, with its zero-based position."""
    return f"""
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{pattern}') AS words FROM documents)
    """


def _ngram_sql(n: int) -> str:
    frame = f"ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING"
    return f"string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place {frame})"


REPEATED_PASSAGES = f"""
WITH windows AS (SELECT *, {_ngram_sql(13)} AS phrase FROM ({_words_sql(_TEXT, _NON_WHITESPACE_PATTERN)})),
judged AS (SELECT *, place + 13 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT *, {_ngram_sql(5)} AS shingle FROM ({_words_sql(_LOWERCASE_TEXT, _NON_WHITESPACE_PATTERN)}))
    WHERE place + 5 <= n_words OR place = 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, size AS n_shingles, (SELECT min(one) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes
"""

_LICENSE_NAME_VALUES = ", ".join(
    f"('{template.label}', '{template.text.lower()} ')" for template in NAME_TEMPLATES
)

# Covers only the columns determined by the four exact-match license names.
LICENSE_NAMES = f"""
WITH phrases AS (SELECT *, {_ngram_sql(4)} || ' ' AS phrase FROM ({_words_sql(_LOWERCASE_TEXT, WORD_PATTERN)}))
SELECT doc_id, count(word) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN phrases USING (doc_id)
LEFT JOIN (VALUES {_LICENSE_NAME_VALUES}) AS names (label, name) ON starts_with(phrase, name)
GROUP BY doc_id
"""
