"""Typed and query-defined tables outside the star schema."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from string import Formatter, Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import PRICE, price_sql
from starloom.model import views
from starloom.model.calendar import build_dim_date
from starloom.model.shops import GOODS, MUSIC, SHOPS, SOURCE, Shop, ShopTables
from starloom.operators.schemas import (
    TableSpec,
    conform_to_schema,
    enforce_schema,
    try_cast_columns,
    schema_violations,
)
from starloom.session import map_concurrently
from starloom.sources.warehouse import Release, Warehouse

SALES_DOCUMENTS = TableSpec(
    "sales_documents",
    {
        "sourcesystemkey": "string",
        "document_id": "bigint",
        "date": "date",
        "customer_id": "string",
        "total": PRICE,
        "freight": PRICE,
    },
)

# Column lengths match the customer dimension, since these addresses may be loaded into it.
SHIP_TO = TableSpec(
    "ship_to",
    {
        "orderid": "bigint",
        "company": "varchar(255)",
        "address": "varchar(255)",
        "city": "varchar(100)",
        "postalcode": "varchar(50)",
        "country": "varchar(100)",
    },
)

# Selects one shop's rows for the wide sales table.
WIDE_SALES_SQL = Template("""
    SELECT '$code' AS sourcesystemkey, date, customer_id, country, product_id, product_group,
           CAST(quantity AS INT) AS salesquantity,
           salesquantity * $price AS totalamount
    FROM {${code}_lines}
    LEFT JOIN {${code}_products} USING (productid)
    JOIN (
        SELECT document_id, calendar.date, customer_id, country
        FROM {${code}_headers} AS header
        LEFT JOIN {${code}_customers} USING (customerid)
        LEFT JOIN {calendar} AS calendar ON calendar.date = header.date
    ) USING (document_id)
""")


def create_table_as(
    warehouse: Warehouse, name: str, query: str, **dataframes: DataFrame
) -> int:
    """Drop a table if it exists and recreate it from a Spark SQL query, in one release.

    Inputs are referenced by placeholder: ``{factsales}`` resolves to the DataFrame passed under
    that name, falling back to the warehouse table, which may be the one being replaced.
    Returns the number of rows written.
    """
    with warehouse.draft() as draft:
        placeholders = {field for _, field, _, _ in Formatter().parse(query) if field}
        inputs = {
            n: dataframes[n] if n in dataframes else draft.read(n) for n in placeholders
        }
        result_df = _run_query(warehouse.spark, query, inputs)
        draft.drop(name)
        return draft.replace(name, result_df)


def _run_query(
    spark: SparkSession, query: str, inputs: dict[str, DataFrame]
) -> DataFrame:
    """Run the query over global temp views, because large inputs use separate Spark sessions."""
    view_names = {field: f"input_{uuid.uuid4().hex}" for field in inputs}
    database = spark.conf.get("spark.sql.globalTempDatabase")
    try:
        for field, df in inputs.items():
            df.createGlobalTempView(view_names[field])
        qualified_names = {
            field: f"{database}.{name}" for field, name in view_names.items()
        }
        return spark.sql(query.format(**qualified_names) if inputs else query)
    finally:
        for name in view_names.values():
            spark.catalog.dropGlobalTempView(name)


def create_and_insert(
    warehouse: Warehouse, spec: TableSpec, dfs: Iterable[DataFrame]
) -> int:
    """Recreate a typed table and append each DataFrame, matching columns by name.

    A value that violates the schema fails the job and leaves the existing table unchanged.
    """
    with warehouse.draft() as draft:
        draft.replace(
            spec.name, enforce_schema(warehouse.spark.range(0).select(), spec)
        )
        return sum(draft.append(spec.name, enforce_schema(df, spec)) for df in dfs)


def load_with_quarantine(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame
) -> dict[str, int]:
    """Write valid rows to a typed table and quarantine invalid rows in ``<table>_rejected``.

    Rejected rows keep their original values, plus a ``violations`` column with the reasons.
    """
    validated_df = df.withColumn("violations", schema_violations(df, spec))
    outputs = {
        spec.name: enforce_schema(
            validated_df.filter("violations = ''").drop("violations"), spec
        ),
        f"{spec.name}_rejected": validated_df.filter("violations <> ''"),
    }
    with warehouse.draft() as draft:
        counts = map_concurrently(
            warehouse.spark, lambda n: draft.replace(n, outputs[n]), outputs
        )
    return dict(zip(outputs, counts))


def get_quarantine_results(release: Release, spec: TableSpec) -> DataFrame:
    """Return all `load_with_quarantine` rows with validation status and invalid values nulled."""
    accepted = release.read(spec.name).withColumn("violations", F.lit(""))
    rejected = release.read(f"{spec.name}_rejected")
    results = accepted.unionByName(
        rejected.withColumns(try_cast_columns(rejected, spec)), True
    )
    return results.withColumn("accepted", F.col("violations") == "")


def sales_wide(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the denormalised sales table for dashboard tools that do not support joins."""
    tables = ShopTables.open(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    view_fns = {
        "lines": views.lines,
        "headers": views.headers,
        "customers": views.customers,
        "products": views.grouped_products,
    }
    inputs = {
        f"{s.code}_{name}": fn(tables, s)
        for s in SHOPS
        for name, fn in view_fns.items()
    }
    price = price_sql("unitprice")
    query = "UNION ALL".join(
        WIDE_SALES_SQL.substitute(code=shop.code, price=price) for shop in SHOPS
    )
    create_table_as(
        warehouse, "sales_wide", query, calendar=build_dim_date(spark), **inputs
    )
    return warehouse.read("sales_wide")


def sales_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load both shops' headers into one typed table; each populates only its own amount column."""
    tables = ShopTables.open(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    dfs = [
        _select_sales_documents(tables, MUSIC, "total"),
        _select_sales_documents(tables, GOODS, "freight"),
    ]
    create_and_insert(warehouse, SALES_DOCUMENTS, dfs)
    return warehouse.read(SALES_DOCUMENTS.name)


def ship_to_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load order ship-to addresses into a typed table, quarantining rows with overlong values."""
    warehouse = Warehouse.at(spark, target)
    mapping = {
        "company": "shipname",
        "address": "shipaddress",
        "city": "shipcity",
        "postalcode": "shippostalcode",
        "country": "shipcountry",
    }
    addresses = conform_to_schema(
        ShopTables.open(spark, data_dir)[GOODS.headers], SHIP_TO, mapping
    )
    load_with_quarantine(warehouse, SHIP_TO, addresses)
    return get_quarantine_results(warehouse.release(), SHIP_TO)


def _select_sales_documents(
    tables: ShopTables, shop: Shop, *extra_cols: str
) -> DataFrame:
    df = views.headers(tables, shop)
    customer_id = views.natural_id(shop, df, "customerid").alias("customer_id")
    return df.select(
        F.lit(shop.code).alias(SOURCE), "document_id", "date", customer_id, *extra_cols
    )
