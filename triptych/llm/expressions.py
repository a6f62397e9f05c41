"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, sha2, transform, unhex


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it in ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_digest(column: str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of a text column. Null is hashed as the empty string."""
    return unhex(sha2(coalesce(column, lit("")), 256))
