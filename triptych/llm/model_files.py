"""Save and load a fitted model's arrays as a small Parquet table on any file system Spark supports."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from triptych.sources.storage import save_table


def save_arrays(
    spark: SparkSession, arrays: Mapping[str, ArrayLike], path: str
) -> None:
    """Atomically write one row per array or scalar, with its ``name``, ``shape`` and ``values``."""
    shapes = pa.array(
        [np.shape(array) for array in arrays.values()], pa.list_(pa.int64())
    )
    values = pa.array(
        [np.ravel(array).astype(float) for array in arrays.values()],
        pa.list_(pa.float64()),
    )
    df = spark.createDataFrame(
        pa.table({"name": list(arrays), "shape": shapes, "values": values})
    )
    save_table(df.coalesce(1), path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays` as float64 arrays, keyed by name."""
    return {
        name: np.reshape(values, shape)
        for name, shape, values in spark.read.parquet(path).collect()
    }
