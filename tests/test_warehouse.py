"""Test warehouse read isolation during in-progress, failed and concurrent writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starloom.operators.keys import with_surrogate_key
from starloom.quality.profile import distinct_row_counts, summarize_landed_tables
from starloom.session import create_child_session
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import ConcurrentChangeError, Warehouse
from tests.support import collect_sorted_rows


def list_data_folders(warehouse):
    return sorted(Path(str(warehouse.root).removeprefix("file:"), "data").iterdir())


def test_replace_overwrites_rows_and_schema_but_preserves_older_releases(
    spark, warehouse
):
    assert warehouse.replace("odd name/*", spark.range(9)) == 9
    assert (
        warehouse.replace("odd name/*", spark.range(1).selectExpr("'x' AS `a b.(c)`"))
        == 1
    )
    reopened = Warehouse(spark, str(warehouse.root))
    assert [row.asDict() for row in reopened.read("odd name/*").collect()] == [
        {"a b.(c)": "x"}
    ]
    assert reopened.release(1).read("odd name/*").count() == 9
    with pytest.raises(LookupError, match="absent"):
        reopened.read("absent")


def test_failed_draft_rolls_back_and_removes_only_its_own_files(spark, warehouse):
    warehouse.replace("one", spark.range(1))
    original_folders = list_data_folders(warehouse)
    with pytest.raises(PySparkException), warehouse.draft() as draft:
        draft.replace("one", spark.range(2))
        assert (draft.read("one").count(), warehouse.read("one").count()) == (2, 1)
        draft.replace("two", spark.sql("SELECT string(raise_error('no')) AS value"))
    assert list(warehouse.release().tables) == ["one"]
    assert warehouse.read("one").count() == 1
    assert list_data_folders(warehouse) == original_folders


def test_append_preserves_existing_files_and_validates_schema(spark, warehouse):
    warehouse.replace("log", spark.range(2))
    original_files = set(warehouse.read("log").inputFiles())
    with warehouse.draft() as draft:
        draft.append("log", spark.range(1))
        with pytest.raises(ValueError, match="has the columns"):
            draft.append("log", spark.range(1).selectExpr("int(id) AS id"))
    assert collect_sorted_rows(warehouse.read("log")) == [(0,), (0,), (1,)]
    assert original_files < set(warehouse.read("log").inputFiles())


def test_partition_can_be_replaced_or_emptied(spark, warehouse):
    def create_df(*rows):
        return spark.createDataFrame(rows, "value string, year int")

    warehouse.replace(
        "sales", create_df(("a", 1), ("b", 2), ("c", 3), ("d", None)), "year"
    )
    with warehouse.draft() as draft:
        draft.replace_partition("sales", 2, create_df(("stale", 2)))
        draft.replace_partition("sales", 2, create_df(("new", 2), ("stray", 1)))
        draft.replace_partition("sales", 3, create_df())
    assert collect_sorted_rows(warehouse.read("sales")) == [
        ("a", 1),
        ("d", None),
        ("new", 2),
    ]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, str(warehouse.root))
    with warehouse.draft() as draft:
        draft.replace("mine", spark.range(1))
        other_writer.replace("theirs", spark.range(1))
    assert list(other_writer.release().tables) == ["mine", "theirs"]

    with pytest.raises(ConcurrentChangeError, match="mine"), warehouse.draft() as draft:
        draft.append("mine", spark.range(5))
        other_writer.replace("mine", spark.range(3))
    assert warehouse.read("mine").count() == 3


def test_only_folders_unreferenced_by_retained_releases_are_superseded(
    spark, warehouse
):
    assert warehouse.superseded_folders() == []
    warehouse.replace("steady", spark.range(1))
    warehouse.replace("moving", spark.range(1))
    original_folder = warehouse.release().tables["moving"].folders[0]
    warehouse.replace("moving", spark.range(2))
    assert warehouse.superseded_folders(releases_to_keep=2) == []
    assert warehouse.superseded_folders() == [
        f"{warehouse.root}/data/{original_folder}"
    ]


def test_profiling_handles_special_characters_in_names_and_empty_tables(
    spark, warehouse
):
    df = spark.createDataFrame(
        [(b"ab", None)] * 2, "`it's.a` binary, due timestamp_ntz"
    )
    warehouse.replace("full", df)
    warehouse.replace("o'empty", df.limit(0))
    expected_summary = [
        ("full", "it's.a,due", 2, 2, 4),
        ("o'empty", "it's.a,due", 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(summarize_landed_tables(warehouse.release()))
        == expected_summary
    )
    assert collect_sorted_rows(distinct_row_counts(warehouse.release())) == [
        ("full", 2, 1),
        ("o'empty", 0, 0),
    ]


def test_surrogate_keys_use_under_one_byte_per_row(spark, warehouse):
    keyed_df = with_surrogate_key(spark.range(200_000).selectExpr("1 AS units"), "key")
    warehouse.replace("fact", keyed_df)
    for df in keyed_df, warehouse.read("fact"):
        assert (
            tuple(df.selectExpr("count(DISTINCT key)", "max(key)").first())
            == (200_000,) * 2
        )
        assert (
            sum(StoragePath(spark, file).size() for file in df.inputFiles()) < 200_000
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_child_sessions_inherit_settings_without_leaking_their_own(spark, configure):
    configure({"spark.sql.shuffle.partitions": "5"})
    child = create_child_session(spark)
    child.conf.set("spark.sql.caseSensitive", "true")
    assert child.conf.get("spark.sql.shuffle.partitions") == "5"
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
