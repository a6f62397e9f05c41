"""SQL expressions shared by the DuckDB queries."""

from __future__ import annotations

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
ROLES = "('GK', 'DF', 'MD', 'FW')"


def round5(value: str) -> str:
    """Round half up to five decimal places."""
    return f"(floor(({value})::DOUBLE * 1e5 + 0.5 + 1e-6) / 1e5)"


def json_object(text: str) -> str:
    """Cast text to JSON if it is a strictly valid object. DuckDB's own parser accepts trailing commas and NaN."""
    outside_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    is_strict_json = rf"json_valid({text}) AND NOT regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return rf"(CASE WHEN regexp_matches({text}, '^\s*\{{') AND {is_strict_json} THEN {text} END)::JSON"


def json_string(document: str, path: str) -> str:
    """Extract the value at ``path`` if it is a JSON string, otherwise NULL."""
    value = f"json_extract_string({document}, '$.{path}')"
    return f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {value} END"


def json_integer(document: str, path: str) -> str:
    """Extract the value at ``path`` if it is a JSON integer, otherwise NULL."""
    value = f"try_cast(json_extract({document}, '$.{path}') AS BIGINT)"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN {value} END"


def json_number(document: str, path: str) -> str:
    """Extract the value at ``path`` if it is any JSON number, otherwise NULL."""
    value = f"try_cast(json_extract({document}, '$.{path}') AS DOUBLE)"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value} END"
