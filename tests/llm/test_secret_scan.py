"""Tests for secret scanning against Python's ``re`` module, and for incremental scans using the ledger."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_docs_df,
    has_python_stage,
    stored,
    with_conflicting_columns,
)
from triptych.llm import queries
from triptych.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    read_ledger,
    redact_secrets,
    scan_secrets,
)

# All credentials in this file are fake.
ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "é",
    "🙂",
    "abc",
    "x.y/z+",
]
FRAGMENTS += ["AKIA", ACCESS, HEX]
PLAIN_RULES = [
    ("assign", BASE_RULES[0].pattern, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def by_hand(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(PLAIN_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(row):
    return [(secret.kind, secret.start, secret.end) for secret in row.secrets]


def test_scan_matches_reference_on_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(6)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        HEX[:23],
        HEX[:24],
        ACCESS[:19],
        f"é {ACCESS} " * 5000,
    ]
    result_df = scan_secrets(
        with_conflicting_columns(
            create_docs_df(spark, texts), "secrets", "_blob", "missing"
        ),
        str(tmp_path),
    )
    assert {row.doc_id: spans(row) for row in result_df.collect()} == dict(
        enumerate(map(by_hand, texts))
    )
    assert not has_python_stage(result_df)


def test_detects_known_credential_formats(spark, tmp_path):
    examples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nMADE+UP\n-----END TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 20,
        "web_token": f"eyJ{'X' * 9}.eyJ{'Y' * 9}.{'Z' * 16}",
        "url_password": "://someone:made-up@",
    }
    result_df = scan_secrets(
        create_docs_df(spark, [f"« {text} »" for text in examples.values()]),
        str(tmp_path),
    )
    assert list(map(spans, sorted(result_df.collect()))) == [
        [(kind, 2, 2 + len(text))] for kind, text in examples.items()
    ]


def test_scans_only_new_text_rule_pairs_and_reports_findings_for_every_path(
    spark, tmp_path
):
    ledger_path = str(tmp_path / "ledger")
    schema = "path string, commit int, text string"
    history = [
        ("a.cfg", 1, HEX),
        ("copy.cfg", 1, HEX),
        ("a.cfg", 2, "removed"),
        (None, None, HEX),
        (None, None, HEX),
    ]

    def run_scan(rows, rules):
        results = scan_secrets(
            create_df(spark, rows, schema), ledger_path, ["path", "commit"], rules
        ).collect()
        assert len(results) == len(rows)
        return {
            (row.path, row.commit): spans(row) for row in results if row.secrets
        }, read_ledger(spark, ledger_path).count()

    expected_findings = {
        key: [("hex", 0, 32)] for key in [("a.cfg", 1), ("copy.cfg", 1), (None, None)]
    }
    assert run_scan(history, BASE_RULES) == (expected_findings, 2 * 3)
    assert run_scan(history, BASE_RULES) == (expected_findings, 2 * 3)
    history += [("a.cfg", 3, HEX), ("b.cfg", 3, "new")]
    assert run_scan(history, BASE_RULES) == (
        expected_findings | {("a.cfg", 3): [("hex", 0, 32)]},
        3 * 3,
    )
    updated_rules = (*BASE_RULES[:2], SecretRule("hex", "removed"))
    assert run_scan(history, updated_rules) == (
        {("a.cfg", 2): [("hex", 0, 7)]},
        3 * 3 + 3,
    )
    assert len(list((tmp_path / "ledger").glob("scan-*"))) == 3


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, tmp_path):
    cases = {
        f'é token = "{HEX}" 🙂 {ACCESS}.': 'é #" 🙂 #.',
        HEX: "#",
        f"{HEX}{ACCESS} {HEX}": "# #",
        "nothing": "nothing",
        None: None,
    }
    docs_df = with_conflicting_columns(
        create_docs_df(spark, list(cases)).selectExpr("*", "-1L AS n_chars"),
        "secrets",
        "cleaned",
        "_row",
    )
    redacted_df = redact_secrets(docs_df, str(tmp_path), marker="#", length="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (redacted, -1 if redacted == original else len(redacted), "theirs")
        for original, redacted in cases.items()
    ]
    assert [
        (row.text, row.n_chars, row.secrets) for row in sorted(redacted_df.collect())
    ] == expected


def test_empty_input(spark, tmp_path):
    assert (
        scan_secrets(create_docs_df(spark, []), str(tmp_path), rules=RULES).collect()
        == []
    )
    assert redact_secrets(create_docs_df(spark, []), str(tmp_path)).collect() == []


def test_query_counts_and_hashes_base_rule_spans(spark, sample_data):
    expected = []
    for doc_id, text in stored(sample_data, "documents", "doc_id", "text"):
        kinds = [span[0] for span in by_hand(text)]
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in by_hand(text))
        counts = map(kinds.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(queries.secret_findings(spark, sample_data).collect()) == sorted(
        expected
    )
