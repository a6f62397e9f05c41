"""License detection by diagonal voting, using only built-in Spark functions and a single pass over the texts.

Each word n-gram of a document is joined on its hash to its occurrences in the templates. Each hit
votes for a *diagonal*: its position in the document minus its position in the template. An exact
copy of a template puts all its votes on one diagonal, while an inserted or deleted word shifts the
remaining votes to an adjacent one. Nearby diagonals are merged into a span, which is verified by its
word-level edit distance from the template. Only votes are shuffled, never the texts.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    explode_outer,
    flatten,
    from_json,
    get,
    inline,
    lag,
    length,
    levenshtein,
    lit,
    posexplode_outer,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from triptych.llm.expressions import let
from triptych.llm.license_templates import TEMPLATES, LicenseTemplate

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MAX_EDIT_RATIO = 0.25
MIN_FUZZY_MATCH_WORDS = 10
MAX_TEMPLATE_WORDS = 500_000

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_FIRST_SYMBOL_CODEPOINT = 0x10000
_UNKNOWN_WORD_SYMBOL = "?"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _build_template_tables(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    max_edit_ratio: float,
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return a table of templates, a table of their n-grams, and the distinct n-gram sizes.

    Each distinct word of a template is encoded as one character (its symbol), so `levenshtein` counts word edits.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.translate(_ASCII_LOWERCASE_TABLE))
        for template in templates
    ]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} together"
        )
    template_rows, ngram_rows = [], []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        word_to_symbol = {
            word: chr(_FIRST_SYMBOL_CODEPOINT + i) for i, word in enumerate(words)
        }
        symbols = "".join(map(word_to_symbol.get, words))
        max_edits = (
            0
            if template.exact or len(words) < MIN_FUZZY_MATCH_WORDS
            else int(max_edit_ratio * len(words))
        )
        template_rows.append((template_id, template.label, template.exact, symbols))
        width = min(ngram_size, len(words))
        for offset in range(len(words) - width + 1):
            ngram_slice = slice(offset, offset + width)
            ngram_rows.append(
                (
                    template_id,
                    max_edits,
                    offset,
                    words[ngram_slice],
                    list(symbols[ngram_slice]),
                )
            )
    return (
        _create_literal_df(
            spark,
            template_rows,
            "template int, label string, exact boolean, wording string",
        ),
        _create_literal_df(
            spark,
            ngram_rows,
            "template int, allowed int, offset int, gram array<string>, symbols array<string>",
        ),
        sorted({min(ngram_size, len(words)) for words in template_words}),
    )


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Embed rows in the query plan as a single literal, so reading them needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def _ngram_hash(words_col: str, start: Column, width: int) -> Column:
    """Hash the ``width`` words beginning at ``start``. Positions past the end of the array are ignored."""
    return xxhash64(*[get(words_col, start + i) for i in range(width)])


def _find_ngram_hits(
    docs: DataFrame, ngrams: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per n-gram hit. Each document's first position is always kept, so no document is dropped."""
    lowercase_text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized_docs = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
    )
    positions = tokenized_docs.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    hashes = array(
        *[_ngram_hash("words", col("position"), width) for width in ngram_sizes]
    )
    doc_ngrams = positions.withColumn("hash", explode_outer(hashes))
    template_ngrams = ngrams.withColumn(
        "hash", _ngram_hash("gram", lit(0), max(ngram_sizes))
    )
    hits = doc_ngrams.join(broadcast(template_ngrams), "hash", "left")
    hits = hits.filter(
        col("template").isNotNull() | (coalesce("position", lit(0)) == 0)
    )
    words_match = F.slice("words", col("position") + 1, size("gram")) == col("gram")
    return hits.select(
        "doc_id",
        "text_hash",
        size("words").cast("long").alias("n_words"),
        when(col("template").isNotNull() & words_match, col("template")).alias(
            "template"
        ),
        "allowed",
        (col("position") - col("offset")).alias("diagonal"),
        struct("position", "symbols").alias("vote"),
    )


def _merge_hits_into_spans(hits: DataFrame) -> DataFrame:
    """Merge diagonals within the allowed edit distance into spans, collecting their matched words in ``known``."""
    group_keys = [*_DOCUMENT_COLUMNS, "template", "allowed"]
    # All later steps operate within a document, so they reuse this shuffle.
    diagonals = (
        hits.repartition(*_DOCUMENT_COLUMNS)
        .groupBy(*group_keys, "diagonal")
        .agg(collect_set("vote").alias("votes"))
    )
    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_new_span = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "allowed"
    )
    with_span_ids = diagonals.withColumn("is_apart", is_new_span).withColumn(
        "span", count_if("is_apart").over(diagonal_window)
    )

    def expand_to_words(vote: Column) -> Column:
        return transform(
            vote["symbols"],
            lambda symbol, i: struct(
                (vote["position"] + i).alias("position"), symbol.alias("symbol")
            ),
        )

    matched_words = flatten(transform(flatten(collect_list("votes")), expand_to_words))
    return with_span_ids.groupBy(*group_keys, "span").agg(
        sort_array(array_distinct(matched_words)).alias("known")
    )


def _verify_span(matched_words: Column) -> Column:
    """Return a notice if the span is within the allowed edit distance of its template, otherwise null.

    Words not covered by any hit count as mismatches.
    """

    def pad_gap(word: Column, index: Column) -> Column:
        gap_size = coalesce(
            word["position"] - get(matched_words, index - 1)["position"] - 1, lit(0)
        )
        return concat(repeat(lit(_UNKNOWN_WORD_SYMBOL), gap_size), word["symbol"])

    def build_notice(edit_distance: Column) -> Column:
        notice = struct(
            matched_words[0]["position"].cast("long").alias("start"),
            (element_at(matched_words, -1)["position"] + 1).cast("long").alias("end"),
            "label",
            "exact",
            (1 - edit_distance / length("wording")).alias("score"),
        )
        return when(edit_distance <= col("allowed"), notice)

    return let(
        levenshtein(array_join(transform(matched_words, pad_gap), ""), col("wording")),
        build_notice,
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    max_edit_ratio: float = MAX_EDIT_RATIO,
) -> DataFrame:
    """Scan each document's full ``text`` and return its ``doc_id``, ``n_words`` and license ``notices``.

    A notice has zero-based word offsets ``start`` (inclusive) and ``end`` (exclusive), its template's ``label`` and
    ``exact`` flag, and a ``score`` of 1 minus the edits per template word. Notices are sorted by position.
    Matching ignores ASCII case and punctuation. A non-exact template with at least `MIN_FUZZY_MATCH_WORDS` words
    may differ in up to ``max_edit_ratio`` of them. The templates are broadcast after a size check.

    A null or empty text has no words and no notices. Rows with the same id and text are deduplicated, even
    if the id is null. Other columns are ignored.
    """
    template_info, ngrams, ngram_sizes = _build_template_tables(
        docs.sparkSession, templates, ngram_size, max_edit_ratio
    )
    spans = _merge_hits_into_spans(_find_ngram_hits(docs, ngrams, ngram_sizes)).join(
        broadcast(template_info), "template", "left"
    )
    notice = when(col("template").isNotNull(), _verify_span(col("known")))
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list(notice)).alias("notices"))
        .drop("text_hash")
    )
