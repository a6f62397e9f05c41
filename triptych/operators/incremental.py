"""Incremental updates to stored tables, with cost proportional to the size of the change.

Every operator returns only the rows to upsert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rint, struct, when

from triptych.functions.numbers import exact
from triptych.operators.chemistry import PAIR_KEY
from triptych.operators.skew import join_dimension
from triptych.sources.keyed_table import KeyedTable

MAX_LISTED_IDS = 1000

# Chemistry has five decimal places, so sums are stored as scaled integers to keep them exact.
_COEF_SCALE = 100_000


class IdFilter:
    """Filters other tables to the distinct ids in a non-null integer column of ``df``."""

    def __init__(
        self, df: DataFrame, id_column: str, max_in_list_size: int = MAX_LISTED_IDS
    ) -> None:
        self.column = id_column
        self.ids = df.select(id_column).distinct()
        collected_ids = [row[0] for row in self.ids.take(max_in_list_size + 1)]
        self.listed = collected_ids if len(collected_ids) <= max_in_list_size else None

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to these ids, using an IN predicate for small sets (enabling data skipping) or else a semi-join."""
        if self.listed is None:
            return join_dimension(df, self.ids, self.column, "left_semi")
        return df.filter(
            f"{self.column} IN ({', '.join(map(str, self.listed)) or 'NULL'})"
        )

    def read(self, table: KeyedTable, as_of: int) -> DataFrame:
        """Read a table and apply `narrow`, pruning partitions if it is partitioned by the id column."""
        if table.key[0] != self.column:
            return self.narrow(table.read(as_of))
        return self.narrow(
            table.read(
                as_of,
                table.partitions_of(self.ids if self.listed is None else self.listed),
            )
        )


def join_stored(
    df: DataFrame, stored: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Left join the stored row with the same key as a ``stored`` struct, which is null if there is no match."""
    return df.join(
        stored.select(*key_columns, struct(*stored.columns).alias("stored")),
        list(key_columns),
        "left",
    )


def add_stored_sums(
    df: DataFrame,
    stored: DataFrame,
    key_columns: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add the stored values, if any, to ``sum_columns``; see `join_stored`."""
    totals = {
        name: expr(f"{name} + coalesce(stored.{name}, 0)") for name in sum_columns
    }
    return join_stored(df, stored, key_columns).withColumns(totals)


def filter_newer_than_stored(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep match records that are new or have a higher ``source_seq`` than the stored row; see `join_stored`."""
    is_newer = expr("stored.source_seq IS NULL OR stored.source_seq < source_seq")
    return join_stored(records, stored, ["match_id"]).filter(is_newer)


def outcome(archived_label: str) -> Column:
    """Label a changed row ``inserted`` if its key exists only in the feed, otherwise ``archived_label``."""
    return when(col("stored.outcome") != "inserted", archived_label).otherwise(
        "inserted"
    )


def _union_with_sign(added: DataFrame, retracted: DataFrame) -> DataFrame:
    return added.withColumn("sign", lit(1)).unionByName(
        retracted.withColumn("sign", lit(-1))
    )


def _signed_sum(value: Column) -> Column:
    return F.sum(when(col("sign") > 0, value).otherwise(-value))


def update_player_totals(
    stored: DataFrame, added: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Update player totals from ``added`` rated metrics and the ``retracted`` rows they replace.

    Running sums are stored alongside the means, so a player's earlier matches are never re-read.
    """
    latest_match = F.max(when(col("sign") > 0, struct("match_id", "team_id", "rating")))
    sums = {
        "matches": F.sum("sign"),
        "fouls": _signed_sum(col("fouls")),
        "own_goals": _signed_sum(col("own_goal")),
        "pass_accuracy_sum": exact(_signed_sum(exact(col("pass_accuracy")))),
        "shot_effectiveness_sum": exact(_signed_sum(exact(col("shot_effectiveness")))),
    }
    aliased_sums = [total.alias(name) for name, total in sums.items()]
    deltas = (
        _union_with_sign(added, retracted)
        .groupBy("player_id")
        .agg(latest_match.alias("last"), *aliased_sums)
    )
    stored_is_later = expr(
        "(stored.last.match_id, stored.last.team_id) > (last.match_id, last.team_id)"
    )
    return (
        add_stored_sums(deltas, stored, ["player_id"], list(sums))
        .withColumn(
            "last", when(stored_is_later, col("stored.last")).otherwise(col("last"))
        )
        .selectExpr(
            "*",
            "double(pass_accuracy_sum) / matches AS pass_accuracy",
            "double(shot_effectiveness_sum) / matches AS shot_effectiveness",
            "last.rating",
        )
    )


def update_pair_chemistry(
    stored: DataFrame, added: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Update pair chemistry from ``added`` per-match chemistry and the ``retracted`` rows it replaces."""
    scaled_coef = rint(col("coef") * _COEF_SCALE).cast("bigint")
    by_pair = _union_with_sign(added, retracted).groupBy(*PAIR_KEY)
    deltas = by_pair.agg(
        F.sum("sign").alias("matches"), _signed_sum(scaled_coef).alias("coef_parts")
    )
    updated = add_stored_sums(deltas, stored, PAIR_KEY, ["matches", "coef_parts"])
    return updated.withColumn("coef", col("coef_parts") / _COEF_SCALE / col("matches"))
