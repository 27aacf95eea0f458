"""Tests for reading SQLite files and writing to a JDBC database."""

import sqlite3
import uuid
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starloom.operators.schemas import TableSpec
from starloom.sources import sqlite_tasks
from starloom.sources.sqlite import SqliteSource, read_sqlite
from tests.support import collect_sorted_rows


def create_sqlite_database(path, script):
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


def test_discovers_user_tables_with_declared_types(spark, tmp_path):
    path = create_sqlite_database(
        tmp_path / "odd name #1?.db",
        """
        CREATE TABLE "Order Details" (ID INTEGER PRIMARY KEY AUTOINCREMENT, "Unit `Price" NUMERIC,
                                      Qty INT, Name NVARCHAR(9), Due DATETIME, Photo BLOB, Loose);
        INSERT INTO "Order Details" VALUES
            (1, 14, NULL, 'é😀', '2021-01-02', x'00ff', NULL),
            (2, 0.1, 9007199254740993, '', '20210102', NULL, 7);
        CREATE TABLE Empty (note TEXT);
        CREATE TABLE sqlitefans (code TEXT PRIMARY KEY) WITHOUT ROWID;
        INSERT INTO sqlitefans VALUES ('a');
        CREATE VIEW Recent AS SELECT * FROM Empty;
        """,
    )
    original_bytes = Path(path).read_bytes()
    source = SqliteSource(spark, "nw", [path])

    assert source.table_names() == ["Empty", "Order Details", "sqlitefans"]
    details_df = source.read("Order Details")
    expected_types = [
        "bigint",
        "double",
        "bigint",
        "string",
        "string",
        "binary",
        "bigint",
    ]
    assert [dtype for _, dtype in details_df.dtypes] == expected_types
    assert collect_sorted_rows(details_df) == [
        (1, 14.0, None, "é😀", "2021-01-02", b"\x00\xff", None),
        (2, 0.1, 9007199254740993, "", "20210102", None, 7),
    ]
    assert (
        source.read("Empty").dtypes == [("note", "string")]
        and source.read("Empty").isEmpty()
    )
    assert collect_sorted_rows(source.read("sqlitefans")) == [("a",)]
    assert (
        Path(path).read_bytes() == original_bytes and len(list(tmp_path.iterdir())) == 1
    )


@pytest.mark.parametrize("spacing", [1, 10**17])
def test_shards_are_partitioned_by_row_range_regardless_of_id_gaps(
    spark, tmp_path, spacing
):
    def create_shard(numbers):
        values = ", ".join(f"({n * spacing}, 0)" for n in numbers)
        script = (
            "CREATE TABLE t (id INTEGER PRIMARY KEY, rowid INT); INSERT INTO t VALUES "
        )
        return create_sqlite_database(tmp_path / f"{numbers[0]}.db", script + values)

    df = read_sqlite(
        spark,
        [create_shard(range(-50, 0)), create_shard(range(45))],
        "t",
        rows_per_split=10,
    )
    assert df.rdd.getNumPartitions() == 10
    assert collect_sorted_rows(df) == [(n * spacing, 0) for n in range(-50, 45)]


def test_remote_file_partition_count_is_capped(spark, tmp_path, monkeypatch):
    values = ", ".join(f"({number})" for number in range(32))
    script = f"CREATE TABLE t (v INT); INSERT INTO t VALUES {values}"
    path = create_sqlite_database(tmp_path / "a.db", script)
    monkeypatch.setattr(sqlite_tasks, "_mounted_path", lambda _: None)
    df = read_sqlite(spark, [path], "t", rows_per_split=1)
    assert df.rdd.getNumPartitions() == sqlite_tasks.REMOTE_SPLITS
    assert collect_sorted_rows(df) == [(number,) for number in range(32)]


def test_without_rowid_table_is_partitioned_by_primary_key(spark, tmp_path):
    expected = [(code, bytes([tag])) for code in ("B", "a", "é") for tag in range(7)]
    values = ", ".join(f"('{code}', x'{tag.hex()}')" for code, tag in expected)
    columns = "code TEXT COLLATE NOCASE, tag BLOB, PRIMARY KEY (code, tag DESC)"
    script = f"CREATE TABLE t ({columns}) WITHOUT ROWID; INSERT INTO t VALUES {values}"
    df = read_sqlite(
        spark,
        [create_sqlite_database(tmp_path / "a.db", script)],
        "t",
        rows_per_split=5,
    )
    assert (df.rdd.getNumPartitions(), collect_sorted_rows(df)) == (5, expected)


def test_infers_undeclared_column_types_from_all_values_across_shards(spark, tmp_path):
    script = "CREATE TABLE t (a, b, c); INSERT INTO t VALUES "
    paths = [
        create_sqlite_database(
            tmp_path / "a.db", script + "(1, NULL, 1), (2.5, NULL, 2)"
        ),
        create_sqlite_database(tmp_path / "b.db", script + "(3, 4, 'x')"),
    ]
    df = read_sqlite(spark, paths, "t")
    assert collect_sorted_rows(df) == [
        (1.0, None, "1"),
        (2.5, None, "2"),
        (3.0, 4, "x"),
    ]


@pytest.mark.parametrize("stray", ["'many'", "1.5", "x'01'"])
def test_type_mismatch_error_reports_table_and_column(spark, tmp_path, stray):
    script = (
        f"CREATE TABLE Stock (Qty INTEGER); INSERT INTO Stock VALUES (1), ({stray})"
    )
    with pytest.raises(PySparkException, match="table 'Stock', column 'Qty'"):
        read_sqlite(
            spark, [create_sqlite_database(tmp_path / "a.db", script)], "Stock"
        ).collect()


def test_shard_schemas_must_match_unless_type_is_overridden(spark, tmp_path):
    paths = [
        create_sqlite_database(
            tmp_path / "a.db", "CREATE TABLE t (v INT); INSERT INTO t VALUES (1)"
        ),
        create_sqlite_database(
            tmp_path / "b.db", "CREATE TABLE t (v REAL); INSERT INTO t VALUES (1.5)"
        ),
    ]
    with pytest.raises(ValueError, match="other columns"):
        read_sqlite(spark, paths, "t")
    df = read_sqlite(spark, paths, "t", column_types={"t": {"v": "double"}})
    assert collect_sorted_rows(df) == [(1.0,), (1.5,)]
