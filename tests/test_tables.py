"""Tests for stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starledger import open_warehouse
from starledger.sources import files
from starledger.sources.commits import Commit, CommitLog
from starledger.sources.folders import CsvFolder, PartitionedFolder
from starledger.sources.scratch import (
    materialize,
    materialize_steps,
    scratch_scope,
    get_shared_folder,
)
from starledger.sources.stamps import fingerprint_tables
from starledger.sources.tables import KeyedTable, StoredTable
from tests.support import assert_rows_equal, append_parquet_files, make_df, make_line

# Synthetic values that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "\\",
        '\\"',
    ),
    *(
        "ends\\",
        "\\N",
        "null",
        "NULL",
        "#comment",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        "x\r",
    ),
    *(
        "nul\0char",
        "\0",
        "\ufeffmark",
        "Ñandú 🎸",
        "é",
        " ",
        "long " * 5000,
        "=1+1",
        '",',
    ),
]


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "key int, value string")


def test_writes_are_atomic_and_readers_keep_their_snapshot(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(make_key_value_df(spark, (1, "old")))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.write(
            table.read().withColumn("value", F.raise_error("stop").cast("string"))
        )
    assert_rows_equal(table.read(), [(1, "old")])

    StoredTable(spark, tmp_path).write(make_key_value_df(spark, (2, "new")))
    assert_rows_equal(table.read(), [(2, "new")])
    assert_rows_equal(snapshot_df, [(1, "old")])


def test_version_cannot_be_committed_twice(spark, tmp_path):
    CommitLog(spark, str(tmp_path)).add(Commit(version=1))
    with pytest.raises(FileExistsError):
        CommitLog(spark, str(tmp_path)).add(Commit(version=1))


def test_merges_upsert_delete_and_reinsert_keys_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_pending=2)
    table.write(
        make_key_value_df(
            spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "d"), (None, "e")
        )
    )
    table.merge(
        make_key_value_df(spark, (1, "f"), (None, "g"), (4, "h")),
        delete=make_key_value_df(spark, (2, None)),
    )
    table.merge(
        make_key_value_df(spark, (1, "i"), (1, "i")),
        delete=make_key_value_df(spark, (4, None), (1, None)),
    )
    expected = [(1, "i"), (1, "i"), (3, "d"), (3, "d"), (None, "g")]
    assert_rows_equal(StoredTable(spark, tmp_path).read(), expected)
    with pytest.raises(ValueError, match="is keyed by"):
        KeyedTable(spark, tmp_path, ["value"]).merge(make_key_value_df(spark))

    table.merge(make_key_value_df(spark, (2, "j")))
    assert len(table.live_folders()) == 1
    assert_rows_equal(table.read(), [*expected, (2, "j")])


def test_small_merges_are_compacted_without_rewriting_base_data(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_pending=2)
    table.write(make_key_value_df(spark, *((key, "old") for key in range(50_000))))
    (base_path,) = table.live_folders()
    for key in range(5):
        table.merge(
            make_key_value_df(spark, (key, "new"), (9, f"last {key}")),
            delete=make_key_value_df(spark, (8, None)),
        )
    assert table.live_folders()[0] == base_path
    assert len(table.live_folders()) <= 5
    expected = [*((key, "new") for key in range(5)), (5, "old"), (9, "last 4")]
    assert_rows_equal(table.read().filter("key < 6 OR key IN (8, 9)"), expected)


def test_partition_overwrite_handles_empty_input_and_null_partition(spark, tmp_path):
    table = PartitionedFolder(spark, tmp_path / "years", ["year"])
    schema = "year int, value string"
    table.write(make_df(spark, [(2010, "a"), (None, "b")], schema))
    table.write(make_df(spark, [], schema), replaces=lambda year: year == 2010)
    table.write(
        make_df(spark, [(None, "c")], schema), replaces=lambda year: year is None
    )
    assert_rows_equal(table.read(), [(None, "c")])
    table.write(make_df(spark, [], schema), replaces=lambda year: year is None)
    assert_rows_equal(table.read(), [])


def test_write_interrupted_during_rename_is_detected_and_resumed(spark, tmp_path):
    table = PartitionedFolder(spark, tmp_path / "years", ["year"])
    schema = "year int, value string"
    table.write(make_df(spark, [(2009, "a"), (2010, "b"), (2011, "c")], schema))
    original_move = files.move
    allowed_moves = iter(range(4))

    def move_or_fail(*args):
        next(allowed_moves)
        original_move(*args)

    with mock.patch.object(files, "move", move_or_fail), pytest.raises(StopIteration):
        table.write(
            make_df(spark, [(2010, "d"), (2011, "e")], schema), lambda year: year > 2009
        )
    assert not table.exists()
    assert_rows_equal(table.resume().read(), [(2009, "a"), (2010, "d"), (2011, "e")])


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [(2010, text, index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows.append((2011, None, None, None))
    table = CsvFolder(spark, tmp_path / "export", ["year"])
    table.write(make_df(spark, rows, "year int, first string, number int, last string"))
    assert_rows_equal(table.read(), rows)
    (null_row_file,) = Path(table.path, "year=2011").glob("*.csv")
    assert null_row_file.read_text() == "first,number,last\n,,\n"


def test_scratch_scope_removes_only_files_written_in_scope(spark):
    def materialize_to_file(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unscoped_file = materialize_to_file(make_key_value_df(spark, (1, "a")))
    with scratch_scope(spark):
        scoped_file = materialize_to_file(make_key_value_df(spark, (2, "b")))
        assert scoped_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_materialize_steps_removes_intermediate_files(spark):
    intermediate_files = []

    def run_steps():
        df = materialize(make_key_value_df(spark, (1, "a")))
        intermediate_files.extend(df.inputFiles())
        return df.distinct()

    assert_rows_equal(materialize_steps(spark, run_steps), [(1, "a")])
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )


def test_fingerprint_depends_on_files_filters_and_content(spark, tmp_path):
    def read_fact():
        return open_warehouse(spark, tmp_path).fact_sales

    append_parquet_files(tmp_path, fact_sales=[make_line(1), make_line(2)])
    initial_fingerprint = fingerprint_tables(read_fact())
    assert (
        initial_fingerprint
        == fingerprint_tables(read_fact())
        != fingerprint_tables(read_fact().filter("invoice_id = 1"))
    )
    append_parquet_files(tmp_path, fact_sales=[make_line(3)])
    assert fingerprint_tables(read_fact()) != initial_fingerprint
    assert fingerprint_tables(
        make_key_value_df(spark, (1, "a"), (2, None))
    ) == fingerprint_tables(make_key_value_df(spark, (2, None), (1, "a")))
    assert fingerprint_tables(make_key_value_df(spark, (1, "a"))) != fingerprint_tables(
        make_key_value_df(spark, (1, "b"))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///c/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///c"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
