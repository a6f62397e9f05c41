"""Incremental secret scanning over every version of every file, with results cached in a ledger.

Texts are content-addressed: each distinct text is a *blob* identified by its SHA-256. The ledger has
one row per scanned (blob, rule version) pair, with any spans found. A scan processes only the missing
pairs, so duplicate and unchanged files are only hashed, and a new or changed rule does not rerun the
others. The ledger stores offsets, never the secrets themselves. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from triptych.llm.batches import sanitize_text
from triptych.llm.expressions import let, text_digest
from triptych.operators.skew import join_dimension
from triptych.sources.storage import (
    create_empty_df,
    list_names,
    materialize,
    save_table,
)

_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, start_byte: long, end_byte: long>>"
)
LEDGER_SCHEMA = f"blob binary, rule_version string, spans {_SPANS_SCHEMA}"
REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Finds the leftmost non-overlapping matches of a Java regex, which must not match the empty string.

    A match is dropped if its capture ``group`` has fewer than ``shortest`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, shortest=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}+:[^\s/@]{3,256}+@"),
)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the rows of all completed scans from a ledger directory, which need not exist yet."""
    if not list_names(spark, ledger, "scan-*"):
        return create_empty_df(spark, LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger}/scan-*")


def _rule_versions(rules: Sequence[SecretRule]) -> list[str]:
    return [rule.version for rule in rules]


def _find_unscanned_blobs(
    blob_refs: DataFrame, ledger: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return blobs with ``missing`` rule versions, each with the key hash (``_holder``) of a row to read it from."""
    entries = read_ledger(blob_refs.sparkSession, ledger).filter(
        col("rule_version").isin(_rule_versions(rules))
    )
    scanned = entries.groupBy(col("blob").alias("_blob")).agg(
        collect_set("rule_version").alias("seen")
    )
    blobs = (
        blob_refs.groupBy("_blob")
        .agg(F.min("_holder").alias("_holder"))
        .join(scanned, "_blob", "left")
    )
    missing = array_except(lit(_rule_versions(rules)), coalesce("seen", array()))
    return blobs.select("_blob", "_holder", missing.alias("missing")).filter(
        size("missing") > 0
    )


def _match_and_gap_lengths(rule: SecretRule) -> Column:
    """Return the lengths of each match in ``text`` and the gap before it. Cumulative sums give offsets in linear time."""
    pattern = lit(rule.pattern)

    def compute_lengths(matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(matches))
        captures = (
            regexp_extract_all("text", pattern, rule.group) if rule.group else matches
        )
        return transform(
            arrays_zip(gaps, matches, captures).cast(
                "array<struct<gap: string, match: string, tested: string>>"
            ),
            lambda item: struct(
                F.length(item["gap"]).alias("gap"),
                F.length(item["match"]).alias("size"),
                octet_length(item["gap"]).alias("gap_bytes"),
                octet_length(item["match"]).alias("size_bytes"),
                (F.length(item["tested"]) >= rule.shortest).alias("counts"),
            ),
        )

    return let(
        regexp_extract_all("text", pattern, 0),
        lambda matches: when(size(matches) > 0, compute_lengths(matches)),
    )


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` with its ``missing`` rule versions and return the new ledger rows."""
    scan_exprs = [
        when(
            array_contains("missing", rule.version),
            struct(
                lit(rule.version).alias("rule_version"),
                _match_and_gap_lengths(rule).alias("steps"),
            ),
        )
        for rule in rules
    ]
    blob_rule_pairs = blobs.select(
        col("_blob").alias("blob"), inline(array_compact(array(*scan_exprs)))
    )
    matches = blob_rule_pairs.select(
        "blob", "rule_version", posexplode_outer("steps").alias("number", "step")
    )
    # Deduplicate, since duplicate input rows were scanned once per copy.
    matches = (
        matches.select("blob", "rule_version", "number", "step.*")
        .repartition("blob", "rule_version")
        .distinct()
    )

    window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumns(
        {
            "end": F.sum(col("gap") + col("size")).over(window),
            "end_byte": F.sum(col("gap_bytes") + col("size_bytes")).over(window),
        }
    )
    span = struct(
        col("end") - col("size"), "end", col("end_byte") - col("size_bytes"), "end_byte"
    )
    spans = collect_list(when(col("counts"), span)).cast(_SPANS_SCHEMA)
    return with_offsets.groupBy("blob", "rule_version").agg(spans.alias("spans"))


def _read_findings(
    spark: SparkSession, ledger: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs that have findings for these rules, with ``secrets`` sorted by start offset, then rule."""
    entries = read_ledger(spark, ledger).filter(
        col("rule_version").isin(_rule_versions(rules))
    )
    rule_index = array_position(lit(_rule_versions(rules)), col("rule_version")).cast(
        "int"
    )
    spans = entries.select(
        col("blob").alias("_blob"), rule_index.alias("rule"), inline("spans")
    )
    kind = element_at(lit([rule.kind for rule in rules]), col("rule")).alias("kind")
    secret = struct("start", "rule", kind, "end", "start_byte", "end_byte")
    # Deduplicate, since concurrent scans may have recorded the same (blob, rule version) pair.
    sorted_secrets = sort_array(collect_set(secret))
    return spans.groupBy("_blob").agg(
        transform(sorted_secrets, lambda x: x.dropFields("rule")).alias("secrets")
    )


def _with_findings(
    df: DataFrame, ledger: str, rules: Sequence[SecretRule]
) -> DataFrame:
    joined = join_dimension(
        df, _read_findings(df.sparkSession, ledger, rules), "_blob", "left"
    )
    return joined.withColumn("secrets", coalesce("secrets", array()))


def _update_ledger(
    versions: DataFrame, ledger: str, keys: Sequence[str], rules: Sequence[SecretRule]
) -> DataFrame:
    """Append any missing scans to the ledger, and return each row's keys as ``_row`` along with its ``_blob``."""
    hash_cols = [text_digest().alias("_blob"), xxhash64(*keys).alias("_holder")]
    blob_refs = materialize(versions.select(struct(*keys).alias("_row"), *hash_cols))
    unscanned = materialize(_find_unscanned_blobs(blob_refs, ledger, rules))
    if not unscanned.isEmpty():
        # Including `_holder` in the join key selects one copy of each blob and avoids skew from heavily duplicated blobs.
        blobs = versions.select(*hash_cols, sanitize_text().alias("text")).join(
            unscanned, ["_blob", "_holder"]
        )
        save_table(_scan(blobs, rules), f"{ledger}/scan-{uuid4().hex}")
    return blob_refs


def scan_secrets(
    versions: DataFrame,
    ledger: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return the ``keys`` of every row, such as path and commit, with the ``secrets`` found anywhere in its ``text``.

    Each secret has a ``kind`` and the span of the full match: ``start`` and ``end`` in code points, plus
    ``start_byte`` and ``end_byte``, all zero-based and end-exclusive. Secrets are sorted by start, then by rule.
    ``ledger`` is a shared directory to which new scan results are appended atomically.

    Null or empty texts have no secrets. Duplicate rows and null keys are preserved. Other columns are ignored.
    """
    return _with_findings(
        _update_ledger(versions, ledger, keys, rules), ledger, rules
    ).select("_row.*", "secrets")


def _redact_spans(text: Column, secrets: Column, marker: str) -> Column:
    """Join the text outside all spans with ``marker``.

    With starts and ends sorted independently, each gap runs from one end to the next start.
    """
    ends = concat(array(lit(0)), sort_array(secrets["end_byte"]))
    starts = concat(sort_array(secrets["start_byte"]), array(octet_length(text)))
    gaps = arrays_zip(ends, starts).cast("array<struct<start: int, end: int>>")
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, size(secrets))
    )

    def extract_gaps(data: Column) -> Column:
        return transform(
            valid_gaps,
            lambda gap: data.substr(gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            ),
        )

    return array_join(let(text.cast("binary"), extract_gaps), marker)


def redact_secrets(
    versions: DataFrame,
    ledger: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
    marker: str = REDACTION_MARKER,
    length: str | None = None,
) -> DataFrame:
    """Replace the secrets found by `scan_secrets` with ``marker``, merging adjacent or overlapping spans.

    All rows and columns are preserved. Rows without secrets, including those with null text, are unchanged.
    If ``length`` names a column, it is updated to the length in code points of each redacted text.
    """
    _update_ledger(versions, ledger, keys, rules)
    findings = _with_findings(
        versions.select(struct("*").alias("_row"), text_digest().alias("_blob")),
        ledger,
        rules,
    )
    redacted = when(
        size("secrets") > 0,
        _redact_spans(sanitize_text("_row.text"), col("secrets"), marker),
    )
    row = col("_row").withField("text", coalesce("cleaned", "_row.text"))
    if length:
        row = row.withField(length, coalesce(F.length("cleaned"), col("_row")[length]))
    return findings.withColumn("cleaned", redacted).select(inline(array(row)))
