"""Tests for file formats, atomic writes, scratch storage and keyed tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import create_df, read_part_files, write_text, read_output_lines
from tests.comparing import assert_rows_equal, settings
from triptych.jobs.sketches import average_strokes
from triptych.operators.incremental import IdFilter
from triptych.session import run_concurrently
from triptych.sources import graph_files, storage
from triptych.sources.csv_files import read_csv, read_input, write_csv
from triptych.sources.keyed_table import MAX_PARTITIONS, RANGE_WIDTHS, KeyedTable
from triptych.sources.request_files import read_requests
from triptych.sources.text_files import read_lines

_TEXT_SCHEMA = "id bigint, text string"
_EDGE_CASE_TEXTS = list(
    enumerate(
        [
            None,
            "",
            " padded ",
            'say "hi", you',
            "back\\slash\\",
            "NA",
            "null",
            "#1",
            "é",
        ]
    )
)
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "40"}


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [*_EDGE_CASE_TEXTS, (20, "two\nlines"), (21, "a\r\nb\rc"), (None, None)]
    write_csv(create_df(spark, rows, _TEXT_SCHEMA), f"{tmp_path}/out")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/out", _TEXT_SCHEMA, multi_line=True), rows
    )


def test_single_csv_file_is_split_into_partitions(spark, tmp_path):
    write_csv(
        create_df(spark, _EDGE_CASE_TEXTS, _TEXT_SCHEMA),
        f"{tmp_path}/out",
        single_file=True,
    )
    with settings(spark, _SMALL_SPLITS_CONF):
        df = read_csv(spark, f"{tmp_path}/out", _TEXT_SCHEMA)
        assert df.rdd.getNumPartitions() > 1
        assert_rows_equal(df, _EDGE_CASE_TEXTS)


@pytest.mark.parametrize("splits", [{}, _SMALL_SPLITS_CONF])
def test_mixed_line_endings_and_unclosed_quote_do_not_drop_valid_rows(
    spark, tmp_path, splits
):
    # Synthetic malformed input.
    lines = [
        "word,timestamp,recognized,key_id,Total_Strokes",
        "kite,,True,1,2",
        'kite,"cut off',
    ]
    path = write_text(
        tmp_path / "stats.csv", [*lines, "kite,,True,2,10\r", "kite,,True,3,12\r"]
    )
    with settings(spark, splits):
        assert_rows_equal(
            average_strokes(spark, "kite", path, f"{tmp_path}/out"), [(8.0, 0.0)]
        )


def test_csv_append_is_opt_in_and_each_file_has_a_header(spark, tmp_path):
    df = create_df(spark, [(1, "a"), (2, "b")], _TEXT_SCHEMA)
    path = f"{tmp_path}/out"
    write_csv(df, path, single_file=True)
    with pytest.raises(FileExistsError):
        write_csv(df, path)
    write_csv(df, path, single_file=True, append=True)
    assert [(lines[0], len(lines)) for lines in read_part_files(path)] == [
        ("id,text", 3)
    ] * 2


def test_read_input_maps_columns_by_header_and_nulls_invalid_values(spark, tmp_path):
    # Synthetic player records.
    lines = [
        "name,birthArea,birthDate,foot,role,height,passportArea,weight,Id",
        'Player One,"Isles, Upper",1990-01-31,left,GK,190,Isles,80,7',
        "Player Two,,31/01/1990,null,md,tall,,0,8",
    ]
    assert_rows_equal(
        read_input(spark, write_text(tmp_path / "players.csv", lines), "players"),
        [
            (
                7,
                "Player One",
                "Isles, Upper",
                date(1990, 1, 31),
                "left",
                "GK",
                190,
                "Isles",
                80,
            ),
            (8, "Player Two", None, None, "null", "md", None, None, 0),
        ],
    )


def test_read_lines_splits_on_lf_and_crlf_but_not_bare_cr(spark, tmp_path):
    lines_df = read_lines(
        spark, write_text(tmp_path / "lines.txt", ["a\r", "b\rc", "", "d"])
    )
    assert [row.line_text for row in lines_df.orderBy("line_id").collect()] == [
        "a",
        "b\rc",
        "",
        "d",
    ]


def test_read_ranks_keeps_last_valid_rank_across_files_and_splits(spark, tmp_path):
    write_text(
        tmp_path / "a.txt", [f"{node},{rank}" for rank in range(30) for node in "xy"]
    )
    write_text(tmp_path / "b.txt", ["x,0.5", "x,n/a"])
    with settings(spark, _SMALL_SPLITS_CONF):
        assert_rows_equal(
            graph_files.read_ranks(spark, str(tmp_path)),
            [("x", 0.5, 31), ("y", 29.0, 30)],
        )


def test_adjacency_round_trip_preserves_special_characters_in_node_ids(spark, tmp_path):
    rows = [("1", ["10", "9"]), ("it's", ["',", "['x']", "a,b"])]
    adjacency_df = graph_files.with_neighbor_list(
        create_df(spark, rows, "node string, targets array<string>")
    )
    graph_files.write_adjacency(adjacency_df, f"{tmp_path}/out")
    assert "1\t['10', '9']" in read_output_lines(tmp_path / "out")
    write_text(tmp_path / "out" / "padded.txt", ["2 \t ['3']", "no list"])
    assert_rows_equal(
        graph_files.read_adjacency(spark, f"{tmp_path}/out"), [*rows, ("2", ["3"])]
    )


def test_write_ranks_reports_nodes_that_cannot_round_trip(spark, tmp_path, caplog):
    ranks_df = create_df(
        spark, [("a,b", 1.0), ("c", 0.5)], "node string, page_rank double"
    )
    assert graph_files.write_ranks(ranks_df, f"{tmp_path}/out") == 1
    assert "1 nodes" in caplog.text
    assert_rows_equal(graph_files.read_ranks(spark, f"{tmp_path}/out"), [("c", 0.5, 1)])


def test_read_requests_returns_one_row_per_file_keyed_by_path(spark, tmp_path):
    bodies = {
        "a/r.json": ["1"],
        "b/r.json": ["2"],
        "a/_mine.json": ["é"],
        "a/.dot": ["4"],
        "b/100% empty+é": [],
    }
    for name, lines in {**bodies, "a/_SUCCESS": []}.items():
        write_text(tmp_path / name, lines)
    expected = [
        (f"{tmp_path}/{name}", "".join(f"{line}\n" for line in lines))
        for name, lines in bodies.items()
    ]
    assert_rows_equal(read_requests(spark, f"{tmp_path}/*"), expected)
    assert_rows_equal(read_requests(spark, f"{tmp_path}/*/*.json"), expected[:3])


def test_discard_deletes_only_directories_marked_replaceable_by_this_run(
    spark, tmp_path
):
    storage.save_table(spark.range(1), f"{tmp_path}/output")
    storage.write_replaceable_atomically(
        spark, f"{tmp_path}/own", spark.range(1).write.parquet
    )
    assert [
        storage.discard(spark, f"{tmp_path}{name}") for name in ("", "/output", "/own")
    ] == [False, False, True]
    assert [path.name for path in tmp_path.iterdir()] == ["output"]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(3).write.parquet(path)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        storage.write_atomically(spark, f"{tmp_path}/batch=0", write_then_fail)
    assert not storage.exists(spark, f"{tmp_path}/batch=0")
    storage.save_table(spark.range(1), f"{tmp_path}/batch=0")
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(storage.CHECKPOINT_SETTING) in path for path in files
    )


def test_scratch_dir_does_not_fall_back_to_local_disk_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.create_scratch_dir(cluster_session)


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    dir_before = storage.create_scratch_dir(spark)
    with storage.scratch_scope(spark):
        scoped_dirs = [
            storage.create_scratch_dir(spark),
            *run_concurrently(spark, [lambda: storage.create_scratch_dir(spark)]),
        ]
        assert all(Path(path).exists() for path in scoped_dirs)
    dir_after = storage.create_scratch_dir(spark)
    assert [Path(path).exists() for path in (dir_before, *scoped_dirs, dir_after)] == [
        True,
        False,
        False,
        True,
    ]


def test_keyed_table_supports_time_travel_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), _TEXT_SCHEMA, ["id"], snapshot_every=2)
    upserts = {
        0: {1: "a", 2: "b"},
        1: {2: None},
        4: {},
        9: {1: "c", 3: "d"},
        10: {3: "e"},
    }
    for version, rows in upserts.items():
        table.upsert(
            version, lambda rows=rows: create_df(spark, rows.items(), _TEXT_SCHEMA)
        )
    assert (tmp_path / "snapshots" / "9").exists()
    assert table.read(-1).collect() == []
    expected = {}
    for version, rows in upserts.items():
        expected |= rows
        assert_rows_equal(table.read(version), expected.items())
    assert_rows_equal(table.changes(9), upserts[9].items())


def test_upserts_expire_old_versions_and_do_not_rewrite_unchanged_partitions(
    spark, tmp_path
):
    schema = "match_id bigint, figure bigint"
    cold_partition_key = 5 * RANGE_WIDTHS["match_id"]
    table = KeyedTable(spark, str(tmp_path), schema, ["match_id"], snapshot_every=8)
    expected = {}
    for version in range(101):
        previous_state, rows = dict(expected), (
            {version % 7: version} if version else {cold_partition_key: 0, -1: 0, 0: 0}
        )
        table.upsert(version, lambda rows=rows: create_df(spark, rows.items(), schema))
        expected |= rows
    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(99), previous_state.items())
    assert len(list(tmp_path.glob("*/[0-9]*"))) <= 2 * 8 + 3 and table.expired() == []
    assert list(tmp_path.glob("*/*/range=5")) == [tmp_path / "changes/0/range=5"]
    with pytest.raises(ValueError, match="expired"):
        table.read(50)


@pytest.mark.parametrize("count", [10, 3000])
def test_id_lookup_prunes_partitions(spark, tmp_path, count):
    range_width = RANGE_WIDTHS["match_id"]
    table = KeyedTable(spark, str(tmp_path), "match_id bigint", ["match_id"])
    table.upsert(
        0, lambda: spark.range(-2 * range_width, 6 * range_width).toDF("match_id")
    )
    matched_df = IdFilter(spark.range(-5, count - 5).toDF("match_id"), "match_id").read(
        table, 0
    )
    assert matched_df.count() == count
    assert {Path(path).parent.name for path in matched_df.inputFiles()} == {
        "range=0",
        f"range={MAX_PARTITIONS - 1}",
    }


def test_upsert_skips_computation_for_already_applied_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), _TEXT_SCHEMA, ["id"])
    table.upsert(5, lambda: create_df(spark, [(1, "a")], _TEXT_SCHEMA))
    for version in (4, 5):
        table.upsert(
            version, lambda: pytest.fail("an applied version was computed again")
        )
    assert_rows_equal(table.read(), [(1, "a")])
