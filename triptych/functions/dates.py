"""Timestamp and age expressions that do not depend on the session time zone or the current date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    regexp_extract,
    substring,
    weekday,
    year,
)

# Drawing timestamp format: date, time, required fractional seconds and a four-character zone suffix such as " UTC".
_DRAWING_TIME_PATTERN = (
    r"(?s)\A((?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\.\d{1,6}).{4}\z"
)
_SATURDAY = 5
_DAYS_PER_YEAR = 365


def parse_drawing_time(text: Column) -> Column:
    """Read ``2021-01-09 10:00:00.12345 UTC``, ignoring the zone; null if it names no real time."""
    return regexp_extract(text, _DRAWING_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def is_weekend(moment: Column | str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return weekday(moment) >= _SATURDAY


def start_of_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour. Unlike ``date_trunc``, this avoids any time zone conversion."""
    return make_timestamp_ntz(
        year(moment), month(moment), day(moment), hour(moment), lit(0), lit(0)
    )


def extract_date_string(timestamp_str: Column | str) -> Column:
    """Return the ``YYYY-MM-DD`` prefix of a timestamp string without casting it to a date."""
    return substring(timestamp_str, 1, 10)


def age_in_years(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in fractional years on the ``as_of`` date, assuming 365-day years."""
    return datediff(lit(as_of.isoformat()).cast("date"), birth_date) / _DAYS_PER_YEAR
