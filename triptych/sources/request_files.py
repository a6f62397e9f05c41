"""Read request documents and write JSON responses."""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    url_decode,
)

from triptych.sources.storage import get_file_size, list_paths, read_small_file
from triptych.sources.tables import is_parquet, read_table, repartition_if_needed

# Spark's readers skip files with these prefixes, so they are read on the driver, up to MAX_HIDDEN_BYTES in total.
_HIDDEN_PREFIXES = ("_", ".")
MAX_HIDDEN_BYTES = 64 << 20
_COMMIT_MARKER = "_SUCCESS"


def _request_id_from_path(path: Column) -> Column:
    return regexp_replace(path, "^file:/+", "/").alias("request_id")


def as_requests(documents_df: DataFrame) -> DataFrame:
    """Convert a whole-file text scan to ``request_id`` and ``body`` columns, using the file path as the id."""
    # The path is URI-encoded, so escape literal plus signs to stop url_decode from turning them into spaces.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return documents_df.select(_request_id_from_path(path), col("value").alias("body"))


def _read_hidden_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Read the hidden files that a Spark scan would skip, whether they match ``path`` or are directly under it."""
    candidate_paths = list_paths(spark, path) + list_paths(spark, f"{path}/[_.]*")
    names = {file_path: posixpath.basename(file_path) for file_path in candidate_paths}
    hidden_paths = [
        file_path
        for file_path, name in names.items()
        if name.startswith(_HIDDEN_PREFIXES) and name != _COMMIT_MARKER
    ]
    sizes = {
        file_path: size
        for file_path in hidden_paths
        if (size := get_file_size(spark, file_path)) is not None
    }
    if sum(sizes.values()) > MAX_HIDDEN_BYTES:
        raise ValueError(
            f"the files in {path} whose names start with _ or . are too large to be requests"
        )
    return {
        file_path: read_small_file(spark, file_path).decode(errors="replace")
        for file_path in sizes
    }


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read request documents from a Parquet table or from directories with one file per request.

    Every file except a ``_SUCCESS`` marker is treated as a request, including empty and hidden files.
    """
    if is_parquet(path):
        return repartition_if_needed(read_table(spark, path, "request_files"))
    text_df = spark.read.text(path, wholetext=True)
    # Zero-byte files appear in inputFiles() but produce no rows.
    bodies_by_path = dict.fromkeys(
        map(unquote, text_df.inputFiles()), ""
    ) | _read_hidden_files(spark, path)
    files_df = spark.createDataFrame(
        list(bodies_by_path.items()), "path string, body string"
    )
    combined_df = files_df.select(
        _request_id_from_path(regexp_replace("path", ":///", ":/")), "body"
    ).union(as_requests(text_df))
    return combined_df.groupBy("request_id").agg(F.max("body").alias("body"))


def write_responses(responses_df: DataFrame, path: str) -> None:
    """Write one JSON line per answered request, with its id, route and nested ``response``."""
    metadata_json = to_json(struct("request_id", "route"))
    line = concat(
        left(metadata_json, length(metadata_json) - 1),
        lit(',"response":'),
        "response",
        lit("}"),
    )
    responses_df.filter(col("response").isNotNull()).select(line).write.text(path)


def write_unanswered(responses_df: DataFrame, path: str) -> None:
    """Write one JSON line per unanswered request, with its id, route and ``status``."""
    responses_df.filter(col("response").isNull()).select(
        "request_id", "route", "status"
    ).write.json(path)
