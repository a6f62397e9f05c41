"""End-to-end tests for every corpus command, from argument parsing to the output table."""

from __future__ import annotations

import json

import pytest

from tests.building import write_parquet, write_text
from triptych.cli import build_job_parser
from triptych.llm.jobs import COMMANDS
from triptych.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    BPE_RANKS_FILE,
    get_tokenizer_path,
)

# The text, its password and the chat are synthetic test data.
TEXT = "MIT License password=made-up"
ID_COLUMNS_SCHEMA = "doc_id long, item_id long, vec_id long"
SCHEMA = f"{ID_COLUMNS_SCHEMA}, text string, quality int, token_ids array<int>, embedding array<float>"
CASES = {
    "encode-tokens {table} {ranks} {out}": "size(token_ids) = 7",
    "decode-tokens {table} {ranks} {out}": "string(decoded) = 'ab'",
    "count-tokens {table} {pieces} {out}": "n_bytes = 28 AND n_tokens > 0",
    "score-quality {table} {table} {out}": "predicted = 1",
    "train-quality {table} {model}; filter-quality {table} {model} {out}": f"text = '{TEXT}'",
    "group-near-duplicates {table} {out} --count-links": "component_id = 1 AND n_links = 1",
    "remove-repeated-passages {table} {out} --width 3": "n_removed = 3 * (doc_id - 1)",
    "find-contamination {table} {table} {out}": "size(matches) = 2",
    "scan-secrets {table} {out}.ledger {out} --redact": "text = 'MIT License [REDACTED]'",
    "scan-licenses {table} {out}": "notices[0].label = 'mit'",
    "format-chats {lines} {out}": "layout = 'completion' AND size(loss_spans) = 1",
    "find-neighbours {table} {table} {out} --k 1": "vec_id = 3 - query_id AND distance = 1",
    "index-vectors {table} {model} --k 1; search-index {model} {table} {out}": "vec_id = 3 - query_id AND distance = 1",
}


def test_every_command_has_a_test_case():
    assert [
        command.split()[0] for line in CASES for command in line.split(";")
    ] == list(COMMANDS)


@pytest.mark.parametrize("line", CASES, ids=lambda line: line.split()[0])
def test_command_writes_output_table(spark, tmp_path, line):
    paths = {
        "table": write_parquet(
            tmp_path / "in.parquet",
            [(n, n, n, TEXT, 1, [64, 65], [n]) for n in (1, 2)],
            SCHEMA,
        ),
        "lines": write_text(
            tmp_path / "chats.jsonl",
            [json.dumps({"prompt": "Q", "completion": "A"})] * 2,
        ),
        "ranks": get_tokenizer_path(BPE_RANKS_FILE),
        "pieces": get_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        "model": f"{tmp_path}/model",
        "out": f"{tmp_path}/out",
    }
    parser, _ = build_job_parser("test", COMMANDS)
    for command in line.split(";"):
        args = vars(parser.parse_args([arg.format(**paths) for arg in command.split()]))
        del args["command"]
        args.pop("job")(spark, **args)
    assert spark.read.parquet(paths["out"]).filter(CASES[line]).count() == 2
