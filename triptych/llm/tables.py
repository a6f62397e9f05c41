"""Helpers for loading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from triptych.sources.storage import get_file_size
from triptych.sources.tables import get_table_path

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Spark's default minimum input split size.
_SPLIT_BYTES = 4 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table whose input splits would leave cores idle. Otherwise return it without a shuffle."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(files) < cores
        and sum(get_file_size(spark, unquote(file)) for file in files)
        < cores * _SPLIT_BYTES
    )
    return df.repartition(cores) if is_small else df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
