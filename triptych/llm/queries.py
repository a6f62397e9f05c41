"""Queries that run the operators on the full tables of a data directory, each a function of ``(spark, data_dir)``.

Texts, ids and spans are reported as SHA-256 digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from triptych.llm import bpe
from triptych.llm.batches import append_columns
from triptych.llm.decontamination import find_contamination
from triptych.llm.jaccard_join import jaccard_components
from triptych.llm.license_scan import scan_licenses
from triptych.llm.neighbours import build_index, search
from triptych.llm.quality import fit_quality_model, with_quality_score
from triptych.llm.secret_scan import BASE_RULES, scan_secrets
from triptych.llm.substring_dedup import remove_repeated_passages
from triptych.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    BPE_RANKS_FILE,
    load,
    repartition_if_small,
    get_tokenizer_path,
)
from triptych.llm.text_statistics import with_statistics
from triptych.llm.token_counts import count_tokens
from triptych.sources.storage import materialize, create_scratch_dir

CONTEXT_TOKENS = 4096


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def _format_records(records: Column, *fields: str) -> Column:
    return array_join(
        transform(
            records, lambda record: concat_ws(":", *[record[name] for name in fields])
        ),
        ",",
    )


def with_round_trip(docs: DataFrame) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 digests of the ids and of the decoded text."""
    encoded = bpe.encode_and_decode(
        docs, bpe.read_ranks(get_tokenizer_path(BPE_RANKS_FILE))
    )
    hashed = append_columns(
        encoded,
        n_tokens=size("token_ids").cast("long"),
        decoded_sha256=sha2("decoded", 256),
    )
    return hashed.drop("decoded")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode every document. Token ids are hashed as little-endian 32-bit integers."""
    return with_round_trip(_load_texts(spark, data_dir)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote benchmark items, listing matches as ``item:edits:start:end``, measured in words."""
    contamination = find_contamination(
        _load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        _format_records(col("matches"), "item_id", "edits", "start", "end").alias(
            "matches"
        ),
    )


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out for evaluating the classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``quality`` for the labelled documents that are not held out."""
    return (
        load(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on the labels that are not held out."""
    stats_df = materialize(
        with_statistics(_load_texts(spark, data_dir)).select("doc_id", "statistics")
    )
    model = fit_quality_model(stats_df.join(training_labels(spark, data_dir), "doc_id"))
    return with_quality_score(stats_df, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also appear in a document with a smaller id."""
    deduplicated = remove_repeated_passages(_load_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_components(_load_texts(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document, starting from an empty ledger."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_load_texts(spark, data_dir), create_scratch_dir(spark)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(
            _format_records(filter_by_kind(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_records(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses it names or quotes. The base columns cover the four exact-match names."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    exact_matches = F.filter("notices", lambda notice: notice["exact"])
    return scan_licenses(_load_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches["start"]).alias("first_word"),
        array_max(exact_matches["start"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in every document, and flag documents over the 4,096-token context window."""
    token_counts = count_tokens(
        _load_texts(spark, data_dir), get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the ten nearest other vectors for each vector whose id is divisible by 100."""
    embeddings = load(spark, data_dir, "embeddings")
    neighbours = search(
        build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")
