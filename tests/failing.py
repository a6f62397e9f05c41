"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from triptych.sources import storage


@contextmanager
def stop_before_writing(output: str) -> Iterator[None]:
    """Make the enclosed job fail just before it publishes a path ending in ``output``."""
    original_require_absent = storage.require_absent

    def fail_on_output_path(spark: SparkSession, *paths: str) -> None:
        if any(path.endswith(output) for path in paths):
            raise InterruptedError("stopped by the test")
        original_require_absent(spark, *paths)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(storage, "require_absent", fail_on_output_path)
        yield
