"""Helpers for passing columns to Python UDFs in Arrow batches of similar byte size and appending the results."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
)

from triptych.llm.arrays import sizes_to_offsets, run_offsets

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def append_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Append columns, dropping any existing columns with the same names."""
    temp_to_final = {f"_attached_{name}": name for name in columns}
    extended_df = df.withColumns(
        {temp_name: columns[name] for temp_name, name in temp_to_final.items()}
    )
    return extended_df.drop(*columns).withColumnsRenamed(temp_to_final)


class _SelfContainedPickle:
    """A wrapper that unpickles to the wrapped value, even where the value's classes cannot be imported."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object defined in this package. Each Python worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def balanced_slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return evenly sized slices of about ``target_bytes`` each, without splitting any individual text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    num_slices = max(1, round(offsets[-1] / target_bytes))
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(offsets[:-1] * num_slices // offsets[-1]).tolist()
        )
    ]


def make_text_udf(
    spark: SparkSession,
    batch_fn_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over text batches. ``batch_fn_factory`` is called once per task to build the batch function."""
    limit_arrow_batch_size(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for texts in batches:
            for batch_slice in balanced_slices(texts):
                yield batch_fn(texts[batch_slice])

    return arrow_udf(process_batches, result_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that no key spans two batches. Each group must fit in memory."""
    pending_group = []
    for batch in batches:
        combined = pa.concat_batches([*pending_group, batch])
        keys = combined.column(key).to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending_group = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending_group
