"""Batch jobs that run the corpus operators on Parquet tables and atomically write a new Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triptych.llm import (
    bpe,
    chat_layouts,
    chat_template,
    decontamination,
    jaccard_join,
    license_scan,
    neighbours,
    quality,
    secret_scan,
    substring_dedup,
    token_counts,
)
from triptych.llm.text_statistics import with_statistics
from triptych.sources.storage import require_absent, save_table


def encode_tokens(
    spark: SparkSession, docs_path: str, ranks_path: str, output_path: str
) -> DataFrame:
    """Replace each text with its token ids, using a byte-level vocabulary from a .tiktoken file."""
    return save_table(
        bpe.encode(spark.read.parquet(docs_path), bpe.read_ranks(ranks_path)).drop(
            "text"
        ),
        output_path,
    )


def decode_tokens(
    spark: SparkSession, tokens_path: str, ranks_path: str, output_path: str
) -> DataFrame:
    """Replace each list of token ids with its decoded bytes."""
    decoded = bpe.decode(spark.read.parquet(tokens_path), bpe.read_ranks(ranks_path))
    return save_table(decoded.drop("token_ids"), output_path)


def count_tokens(
    spark: SparkSession, docs_path: str, tokenizer_path: str, output_path: str
) -> DataFrame:
    """Replace each text with its byte and token counts, using a .model or .json tokenizer."""
    counts = token_counts.count_tokens(spark.read.parquet(docs_path), tokenizer_path)
    return save_table(counts.drop("text"), output_path)


def score_quality(
    spark: SparkSession, docs_path: str, labelled_path: str, output_path: str
) -> DataFrame:
    """Train a quality model on texts labelled 0 or 1, and replace each document's text with its score."""
    require_absent(spark, output_path)
    model = quality.fit_quality_model(
        with_statistics(spark.read.parquet(labelled_path))
    )
    scored = quality.with_quality_score(
        with_statistics(spark.read.parquet(docs_path)), model
    )
    return save_table(scored.drop("text", "statistics"), output_path)


def train_quality(spark: SparkSession, labelled_path: str, model_path: str) -> None:
    """Train a quality model on texts labelled 0 or 1, and save it for filter-quality."""
    require_absent(spark, model_path)
    quality.save_model(
        spark,
        quality.fit_quality_model(with_statistics(spark.read.parquet(labelled_path))),
        model_path,
    )


def filter_quality(
    spark: SparkSession,
    docs_path: str,
    model_path: str,
    output_path: str,
    *,
    threshold: float = quality.QUALITY_THRESHOLD,
) -> DataFrame:
    """Write the documents that a saved model scores at or above the threshold, keeping all columns."""
    model = quality.load_model(spark, model_path)
    return save_table(
        quality.filter_by_quality(spark.read.parquet(docs_path), model, threshold),
        output_path,
    )


def group_near_duplicates(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    *,
    width: int = jaccard_join.SHINGLE_WORDS,
    percent: int = jaccard_join.PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    require_absent(spark, output_path)
    clusters = jaccard_join.jaccard_components(
        spark.read.parquet(docs_path), width, percent, count_links=count_links
    )
    return save_table(clusters, output_path)


def remove_repeated_passages(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    *,
    width: int = substring_dedup.WINDOW_WORDS,
) -> DataFrame:
    """Remove from each document the passages that also occur in a document with a smaller id."""
    require_absent(spark, output_path)
    return save_table(
        substring_dedup.remove_repeated_passages(spark.read.parquet(docs_path), width),
        output_path,
    )


def find_contamination(
    spark: SparkSession,
    docs_path: str,
    benchmark_path: str,
    output_path: str,
    *,
    edit_percent: int = decontamination.EDIT_PERCENT,
    shard_bytes: int = decontamination.SHARD_BYTES,
) -> DataFrame:
    """List the benchmark items that each document contains, as exact or fuzzy matches."""
    docs = spark.read.parquet(docs_path)
    benchmark = spark.read.parquet(benchmark_path)
    matches = decontamination.find_contamination(
        docs, benchmark, edit_percent, shard_bytes=shard_bytes
    )
    return save_table(matches, output_path)


def scan_secrets(
    spark: SparkSession,
    versions_path: str,
    ledger_path: str,
    output_path: str,
    *,
    keys: Sequence[str] = ("doc_id",),
    redact: bool = False,
) -> DataFrame:
    """Locate or redact the secrets in each text, scanning only content not yet recorded in the ledger."""
    require_absent(spark, output_path)
    operator = secret_scan.redact_secrets if redact else secret_scan.scan_secrets
    return save_table(
        operator(spark.read.parquet(versions_path), ledger_path, keys), output_path
    )


def scan_licenses(spark: SparkSession, docs_path: str, output_path: str) -> DataFrame:
    """List the license names and notices in each document."""
    return save_table(
        license_scan.scan_licenses(spark.read.parquet(docs_path)), output_path
    )


def format_chats(spark: SparkSession, lines_path: str, output_path: str) -> DataFrame:
    """Render JSON Lines files in mixed chat layouts as training text. Unrecognised layouts keep their raw record."""
    records = spark.read.text(lines_path).toDF("record")
    return save_table(
        chat_template.format_chats(chat_layouts.normalize_turns(records)), output_path
    )


def find_neighbours(
    spark: SparkSession,
    vectors_path: str,
    queries_path: str,
    output_path: str,
    *,
    k: int = neighbours.NUM_NEIGHBOURS,
) -> DataFrame:
    """Index a table of embeddings and find the nearest neighbours of each row in a query table."""
    require_absent(spark, output_path)
    index = neighbours.build_index(spark.read.parquet(vectors_path), k)
    return save_table(
        neighbours.search(index, spark.read.parquet(queries_path)), output_path
    )


def index_vectors(
    spark: SparkSession,
    vectors_path: str,
    index_path: str,
    *,
    k: int = neighbours.NUM_NEIGHBOURS,
    target_recall: float = neighbours.TARGET_RECALL,
    sample_values: int = neighbours.MAX_SAMPLE_VALUES,
) -> None:
    """Index a table of embeddings and save the index for search-index. A larger sample allows more posting lists."""
    require_absent(spark, index_path)
    index = neighbours.build_index(
        spark.read.parquet(vectors_path), k, target_recall, sample_values=sample_values
    )
    neighbours.save_index(index, index_path)


def search_index(
    spark: SparkSession, index_path: str, queries_path: str, output_path: str
) -> DataFrame:
    """Search a saved index for the nearest neighbours of each row in a query table."""
    index = neighbours.load_index(spark, index_path)
    return save_table(
        neighbours.search(index, spark.read.parquet(queries_path)), output_path
    )


COMMANDS = {
    "encode-tokens": encode_tokens,
    "decode-tokens": decode_tokens,
    "count-tokens": count_tokens,
    "score-quality": score_quality,
    "train-quality": train_quality,
    "filter-quality": filter_quality,
    "group-near-duplicates": group_near_duplicates,
    "remove-repeated-passages": remove_repeated_passages,
    "find-contamination": find_contamination,
    "scan-secrets": scan_secrets,
    "scan-licenses": scan_licenses,
    "format-chats": format_chats,
    "find-neighbours": find_neighbours,
    "index-vectors": index_vectors,
    "search-index": search_index,
}
