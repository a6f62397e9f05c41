"""Array column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode


def coalesce_empty_array(array_col: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array_col, array())


def once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not re-evaluate it.

    When Spark pushes a predicate below a projection, it inlines the projected expression at every
    reference in the predicate. Generator output cannot be inlined, so it acts as a pushdown barrier.
    """
    return explode(array(expr))
