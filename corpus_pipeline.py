"""Five-stage pipeline from raw documents to token ids. Each stage consumes the full output of the previous one.

A stage is a function of ``(spark, docs, sf_dir)``, where the directory ``sf_dir`` contains the tables
``documents``, ``labels`` and ``benchmark``. All stages but the last preserve their input columns,
whatever their names. Every stage treats null text as an empty string and returns empty output for empty input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from triptych.cli import build_job_parser, run_job
from triptych.llm.decontamination import drop_contaminated
from triptych.llm.jaccard_join import drop_near_duplicates
from triptych.llm.quality import filter_by_quality, fit_quality_model
from triptych.llm.queries import training_labels, with_round_trip
from triptych.llm.secret_scan import redact_secrets
from triptych.llm.tables import load, repartition_if_small
from triptych.llm.text_statistics import with_statistics
from triptych.sources.storage import (
    exists,
    require_absent,
    claim_table_root,
    save_table,
    create_scratch_dir,
    scratch_scope,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents in ``sf_dir`` and drop the documents it rejects."""
    labelled_df = (
        load(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .join(training_labels(spark, sf_dir), "doc_id")
    )
    return filter_by_quality(
        repartition_if_small(docs), fit_quality_model(with_statistics(labelled_df))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact and near duplicates. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for redacted texts. No rows are dropped."""
    return redact_secrets(
        docs,
        create_scratch_dir(spark),
        length="n_chars" if "n_chars" in docs.columns else None,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE token ids, plus digests of the ids and of the decoded bytes."""
    return with_round_trip(repartition_if_small(docs)).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def prepare_corpus(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and save each stage's output as a Parquet table.

    The tables are ``1_quality`` to ``5_tokens`` under ``output_root``. An interrupted job resumes from the first
    missing table. The job fails if the output is already complete or was started from a different ``data_dir``.
    """
    stage_paths = [
        f"{output_root}/{number}_{name}" for number, (name, _) in enumerate(STAGES, 1)
    ]
    require_absent(spark, stage_paths[-1])
    claim_table_root(
        spark,
        output_root,
        f"corpus-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}",
    )
    docs = load(spark, data_dir, "documents")
    for path, (_, stage) in zip(stage_paths, STAGES):
        if exists(spark, path):
            docs = spark.read.parquet(path)
            continue
        # Delete a stage's intermediate tables as soon as its output is written.
        with scratch_scope(spark):
            docs = save_table(stage(spark, docs, data_dir), path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared scratch directory."""
    return prepare_corpus(spark, sf_dir, create_scratch_dir(spark))


if __name__ == "__main__":
    run_job(build_job_parser("corpus_pipeline.py", {"prepare": prepare_corpus})[0])
