"""Tests for load job idempotency, failure recovery and handling of invalid input."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.model.shops import ShopTables
from starloom.model.views import all_documents
from starloom.operators.keys import PrimaryKeyError
from starloom.operators.schemas import TableSpec
from starloom.plans import dimension_upkeep, fact_upkeep, tables
from starloom.plans.transforms import TransformError, apply_sql_transforms
from starloom.reports.revenue import revenue_by_quarter
from starloom.sources.systems import ParquetSource
from tests.support import assert_contiguous_keys, collect_sorted_rows, write_extracts

SPEC = TableSpec(
    "stock", {"id": "int", "label": "varchar(3)", "price": "decimal(4,2)"}, "id"
)


class Flaky:
    """Fake source whose second table fails mid-write on its first `failures` reads."""

    prefix = "x"

    def __init__(self, spark, failures):
        self.spark = spark
        self.failures = failures
        self.reads = []

    def table_names(self):
        return ["Steady", "Flaky One"]

    def read(self, table):
        self.reads.append(table)
        should_fail = table != "Steady" and self.reads.count(table) <= self.failures
        return self.spark.range(100).filter(
            f"assert_true(id < 99 OR {not should_fail}, 'gone') IS NULL"
        )


def with_replaced_column(source, table_name, column, value):
    updated_df = source[table_name].withColumn(
        column, F.lit(value).cast(dict(source[table_name].dtypes)[column])
    )
    return source.replacing({table_name: updated_df})


def write_partitioned_table(output_dir, table, missing_columns=()):
    """Write a table as twelve single-file partitions, omitting `missing_columns` from the sixth."""
    for partition in range(12):
        path = output_dir / "goods_orders.parquet" / f"shipvia={partition + 10}"
        path.mkdir(parents=True)
        rows = table.slice(0, 20 + 5 * partition).drop_columns(
            ["shipvia", *missing_columns * (partition == 5)]
        )
        pq.write_table(rows, path / "rows.parquet")
    return str(output_dir)


def test_detects_columns_missing_from_one_partition_file(spark, small_dir, tmp_path):
    orders = pq.read_table(f"{small_dir}/goods_orders.parquet")
    complete_dir = write_partitioned_table(tmp_path / "whole", orders)
    assert not ShopTables.open(spark, complete_dir).absent("goods_orders")
    assert ParquetSource(spark, "nw", complete_dir).read("goods_orders").count() == 570

    missing_columns = ("employeeid", "freight", "shipcity")
    incomplete_dir = write_partitioned_table(
        tmp_path / "uneven 1%", orders, missing_columns
    )
    assert (
        tuple(ShopTables.open(spark, incomplete_dir).absent("goods_orders"))
        == missing_columns
    )
    with pytest.raises(LookupError, match="lack employeeid, freight, shipcity"):
        ParquetSource(spark, "nw", incomplete_dir).read("goods_orders")


def write_sql_scripts(output_dir, scripts):
    for name, text in scripts.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(text)
    return str(output_dir)


def test_sql_transforms_run_in_filename_order_and_read_earlier_outputs(
    spark, warehouse, tmp_path
):
    warehouse.replace("numbers", spark.range(3))
    scripts = {
        "10_b.sql": "CREATE TABLE Steps AS SELECT id, 'a;b' AS note FROM numbers -- no semicolon",
        "2_a.sql": """INSERT INTO steps VALUES (9, '{x}');
                      CREATE TEMP VIEW evens AS SELECT * FROM steps WHERE id % 2 = 0; -- end""",
        "3_c.SQL": "DROP TABLE steps",
        "4_empty.sql": "-- nothing yet",
        "5_kinds.sql": """CREATE TABLE parted PARTITIONED BY (id) AS SELECT * FROM evens;
                          CREATE TABLE other USING orc AS SELECT * FROM evens;
                          CREATE VIEW total AS SELECT sum(id) AS total FROM steps;""",
        "6_typed.sql": "CREATE TABLE typed (code VARCHAR(2)); INSERT INTO typed VALUES ('ab ')",
        "notes.txt": "DROP TABLE steps",
        "old.sql/9.sql": "DROP TABLE steps",
    }
    for _ in range(2):
        created_tables = apply_sql_transforms(
            warehouse, write_sql_scripts(tmp_path / "sql", scripts), ["numbers"]
        )
        assert sorted(created_tables) == ["other", "parted", "steps", "total", "typed"]
        assert collect_sorted_rows(warehouse.read("steps")) == [
            (0, "a;b"),
            (1, "a;b"),
            (2, "a;b"),
            (9, "{x}"),
        ]
    assert collect_sorted_rows(warehouse.read("parted")) == [("a;b", 0), ("a;b", 2)]
    assert collect_sorted_rows(warehouse.read("other")) == [(0, "a;b"), (2, "a;b")]
    assert collect_sorted_rows(warehouse.read("total")) == [(12,)]
    assert collect_sorted_rows(warehouse.read("typed")) == [("ab",)]
    assert (
        spark.catalog.currentDatabase() == "default"
        and not spark.catalog.tableExists("evens")
    )
    assert not spark.catalog.listDatabases("transforms*")


@pytest.mark.parametrize(
    "statement",
    [
        "SELEC 1",
        "INSERT OVERWRITE numbers VALUES (7)",
        "SELECT assert_true(id < 2) FROM numbers",
    ],
)
def test_failed_sql_transform_publishes_nothing(spark, warehouse, tmp_path, statement):
    warehouse.replace("numbers", spark.range(3))
    scripts = {"1.sql": "CREATE TABLE early AS SELECT 1 AS one", "2.sql": statement}
    with pytest.raises(TransformError, match="2.sql"):
        apply_sql_transforms(
            warehouse, write_sql_scripts(tmp_path / "sql", scripts), ["numbers"]
        )
    assert list(warehouse.release().tables) == ["numbers"]
    assert warehouse.read("numbers").count() == 3


def test_sql_transforms_read_published_tables_and_overwrite_outputs(
    spark, warehouse, tmp_path
):
    warehouse.replace("numbers", spark.range(3))
    script = """CREATE TABLE numbers AS SELECT id + 1 AS id FROM numbers; /* now; the new */
                BEGIN
                    CREATE TABLE parted (note STRING, id BIGINT) PARTITIONED BY (id);
                    INSERT INTO parted SELECT 'it\\'s; here', max(id) FROM numbers;
                END;"""
    for max_id in (3, 4):
        apply_sql_transforms(
            warehouse, write_sql_scripts(tmp_path / "sql", {"1.sql": script})
        )
        assert collect_sorted_rows(warehouse.read("parted")) == [("it's; here", max_id)]
    with pytest.raises(ValueError, match="is partitioned"), warehouse.draft() as draft:
        draft.append("parted", warehouse.read("parted"))


def test_create_table_as_can_replace_its_source_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    tables.create_table_as(
        warehouse, "numbers", "SELECT string(id * 2) AS twice FROM {numbers}"
    )
    assert collect_sorted_rows(warehouse.read("numbers")) == [("0",), ("2",), ("4",)]


def test_insert_matches_columns_by_name_and_keeps_existing_table_on_overflow(
    spark, warehouse
):
    source_dfs = [
        spark.sql("SELECT 1 AS id, 'a' AS label"),
        spark.sql("SELECT 0.995D AS price"),
    ]
    assert tables.create_and_insert(warehouse, SPEC, source_dfs) == 2
    with pytest.raises(PySparkException, match="stock.price"):
        tables.create_and_insert(
            warehouse, SPEC, [source_dfs[0], spark.sql("SELECT 100D AS price")]
        )
    assert collect_sorted_rows(warehouse.read("stock")) == [
        (None, None, Decimal("1.00")),
        (1, "a", None),
    ]


def test_rejected_rows_keep_their_original_values(spark, warehouse):
    df = spark.createDataFrame([(1, "abc "), (2**40, "abcd")], "id long, label string")
    assert tables.load_with_quarantine(warehouse, SPEC, df) == {
        "stock": 1,
        "stock_rejected": 1,
    }
    assert collect_sorted_rows(warehouse.read("stock")) == [(1, "abc", None)]
    assert collect_sorted_rows(warehouse.read("stock_rejected")) == [
        (2**40, "abcd", "id,label")
    ]


def test_customer_upsert_is_idempotent(spark, warehouse, awkward_dir):
    dimension_upkeep.dim_customer_upsert(spark, awkward_dir, str(warehouse.root))
    before = collect_sorted_rows(warehouse.read(dimension_upkeep.BILLING_DIMENSION))
    rerun_df = dimension_upkeep.dim_customer_upsert(
        spark, awkward_dir, str(warehouse.root)
    )
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert (
        collect_sorted_rows(warehouse.read(dimension_upkeep.BILLING_DIMENSION))
        == before
    )


def test_inferred_member_load_is_idempotent(spark, warehouse, awkward_dir):
    inferred_df = dimension_upkeep.inferred_product_members(
        spark, awkward_dir, str(warehouse.root)
    )
    dimension_df = warehouse.read(dimension_upkeep.PRODUCT_REGISTER)
    assert_contiguous_keys([row.productkey for row in dimension_df.collect()])
    early_sales_df = warehouse.read(dimension_upkeep.EARLY_ARRIVING_SALES)
    matched_df = early_sales_df.join(dimension_df, ["productkey", "product_id"])
    assert matched_df.count() == sum(row.fact_rows for row in inferred_df.collect()) > 0

    rerun_df = dimension_upkeep.inferred_product_members(
        spark, awkward_dir, str(warehouse.root)
    )
    assert rerun_df.isEmpty()
    assert collect_sorted_rows(
        warehouse.read(dimension_upkeep.PRODUCT_REGISTER)
    ) == collect_sorted_rows(dimension_df)


def test_inferred_member_update_fills_name_and_preserves_surrogate_key(
    spark, warehouse, tmp_path
):
    line = {"orderid": 1, "productid": 7}
    order_extracts = {"goods_orders": [{"orderid": 1}], "goods_order_details": [line]}
    product_extracts = {
        "goods_products": [{"productid": 7, "productname": "Tea"}, {"productid": 3}]
    }
    for run_number, extracts in enumerate(
        [order_extracts, order_extracts | product_extracts]
    ):
        input_dir = write_extracts(tmp_path / str(run_number), extracts)
        dimension_upkeep.inferred_product_members(spark, input_dir, str(warehouse.root))
    dimension_df = warehouse.read(dimension_upkeep.PRODUCT_REGISTER)
    assert collect_sorted_rows(dimension_df) == [
        (1, "NWD_7", "Tea"),
        (2, "NWD_3", None),
    ]


def test_late_arriving_sales_in_loaded_batches_are_inserted_once(
    spark, warehouse, tmp_path
):
    def load(name, entry_times, line_order_ids):
        extracts = {
            "goods_orders": [
                {"orderid": i, "entrytime": day} for i, day in enumerate(entry_times)
            ],
            "goods_order_details": [
                {"orderid": i, "quantity": 1} for i in line_order_ids
            ],
        }
        input_dir = write_extracts(tmp_path / name, extracts)
        fact_upkeep.fact_incremental_load(spark, input_dir, str(warehouse.root))
        return warehouse.read(fact_upkeep.FACT_BY_ENTRY)

    first_df = load("first", ["2024-01-01", None, "2023-01-01"], [0, 1, 2])
    updated_inputs = ["2024-01-01", None, "2023-01-01", "2024-05-05", None], [
        0,
        0,
        1,
        2,
        3,
        4,
        4,
    ]
    second_df = load("second", *updated_inputs)
    release_number = warehouse.release().number
    keys, document_ids = zip(
        *collect_sorted_rows(second_df.select("factsalekey", "document_id"))
    )
    assert_contiguous_keys(keys)
    assert sorted(document_ids) == updated_inputs[1] and set(
        first_df.inputFiles()
    ) < set(second_df.inputFiles())
    assert (
        load("again", *updated_inputs).count() == 7
        and warehouse.release().number == release_number
    )


def test_append_resumes_after_crash_without_rewriting_committed_batches(
    spark, warehouse
):
    df = spark.range(30).selectExpr("id", "int(id % 3) AS batch")

    def exit_on_batch_one(draft, batch):
        if batch == 1:
            raise SystemExit

    with pytest.raises(SystemExit):
        fact_upkeep.append_batches(
            warehouse, "fact", df, "key", audit=exit_on_batch_one
        )
    first_batch_files = set(warehouse.read("fact").inputFiles())
    assert warehouse.read("fact").count() == 10

    assert fact_upkeep.append_batches(warehouse, "fact", df, "key") == [1, 2]
    assert fact_upkeep.append_batches(warehouse, "fact", df, "key") == []
    keys, ids, batches = zip(*collect_sorted_rows(warehouse.read("fact")))
    assert_contiguous_keys(keys)
    assert_contiguous_keys(ids, start=0)
    assert list(batches) == sorted(batches)
    assert first_batch_files < set(warehouse.read("fact").inputFiles())


def test_year_is_restated_from_corrected_sources(spark, warehouse, awkward_dir):
    def get_totals_by_year():
        fact_df = warehouse.read(fact_upkeep.FACT_BY_YEAR)
        return dict(
            collect_sorted_rows(
                fact_df.groupBy("year").agg(F.array(F.count("*"), F.sum("quantity")))
            )
        )

    source_tables = ShopTables.open(spark, awkward_dir)
    fact_upkeep.write_sales_by_year(warehouse, source_tables)
    before = get_totals_by_year()
    corrected_tables = with_replaced_column(
        source_tables, "goods_order_details", "quantity", 1
    )
    corrected_tables = with_replaced_column(
        corrected_tables, "music_invoiceline", "quantity", 1
    )
    fact_upkeep.restate_year(
        warehouse, corrected_tables, 2022, load_number=2, drop_repeats=False
    )
    assert get_totals_by_year() == before | {2022: [before[2022][0]] * 2} != before


def test_snapshot_diff_is_null_safe(spark):
    schema = "productid long, productname string, categoryid long"
    old_df = spark.createDataFrame(
        [(1, None, None), (2, "a", None), (3, None, None)], schema
    )
    new_df = spark.createDataFrame(
        [(1, None, None), (2, "a", 0), (4, None, None)], schema
    )
    assert collect_sorted_rows(dimension_upkeep.diff_products(old_df, new_df)) == [
        ("NWD_2", "changed", "a", "a", None, 0),
        ("NWD_3", "removed", None, None, None, None),
        ("NWD_4", "added", None, None, None, None),
    ]


def test_backfill_is_idempotent_and_does_not_rewrite_other_years(
    spark, warehouse, awkward_dir
):
    def backfill():
        summary_df = fact_upkeep.fact_period_backfill(
            spark, awkward_dir, str(warehouse.root)
        )
        other_years_df = warehouse.read(fact_upkeep.FACT_BY_YEAR).filter(
            "year IS DISTINCT FROM 2023"
        )
        return collect_sorted_rows(summary_df), collect_sorted_rows(
            other_years_df.select(F.input_file_name())
        )

    assert backfill() == backfill()
