"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from tests.building import make_sketch_line, write_text, read_output_lines
from tests.comparing import assert_rows_equal
from triptych import cli
from triptych.streaming.sketches import open_recognition_counts_table


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("command", [*cli.COMMANDS, "query"])
def test_command_supports_help_and_rejects_missing_arguments(command, capsys):
    for args, exit_code in (([command, "--help"], 0), ([command], 2)):
        with pytest.raises(SystemExit) as exc_info:
            cli.main(args)
        assert exc_info.value.code == exit_code
    assert "required" in capsys.readouterr().err


def test_options_are_parsed_as_job_parameter_types():
    options = ["--routes", "player", "match", "--as-of", "2020-01-31", "--csv"]
    parsed = cli.build_parser().parse_args(
        ["answer-requests", "in", "tables", "out", *options]
    )
    assert (parsed.routes, parsed.as_of, parsed.csv) == (
        ["player", "match"],
        date(2020, 1, 31),
        True,
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["count-short-misses", "kite", "four", "shapes", "stats", "out"]
        )


def test_runs_batch_job(run, tmp_path):
    run(
        "count-far-starts",
        "kite",
        4.9,
        write_text(tmp_path / "in", [make_sketch_line()]),
        tmp_path / "out",
    )
    assert read_output_lines(tmp_path / "out") == ["US,1"]


def test_streaming_job_awaits_termination(spark, run, tmp_path):
    write_text(tmp_path / "in" / "lines", [make_sketch_line(), "not a sketch"])
    run("follow-sketches", tmp_path / "in", tmp_path / "out")
    assert_rows_equal(
        open_recognition_counts_table(spark, f"{tmp_path}/out").read(),
        [("kite", "US", 1, 0, 1)],
    )


def test_named_query_writes_output_and_refuses_to_overwrite(run, odd_data, tmp_path):
    run("query", "sink_nodes", odd_data, tmp_path / "out", "--csv")
    assert {"node,in_degree", "04,1"} <= set(read_output_lines(tmp_path / "out"))
    with pytest.raises(SystemExit, match="refusing to overwrite"):
        run("query", "sink_nodes", odd_data, tmp_path / "out")


def test_unknown_query_error_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "sinks", "data", "out"])
    assert "sink_nodes" in capsys.readouterr().err
