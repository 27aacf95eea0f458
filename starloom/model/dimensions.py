"""Conformed dimensions: both shops' members in a shared schema, without entity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model.shops import GOODS, MUSIC, SHOPS, Shop, ShopTables
from starloom.model.views import natural_id, as_timestamp
from starloom.operators.joins import enrich
from starloom.operators.schemas import TableSpec, conform_to_schema, union_all

DIM_SOURCE_SYSTEM = TableSpec(
    "dimsource_system",
    {
        "sourcesystemkey": "varchar(50)",
        "source_system_name": "varchar(100)",
        "description": "varchar(255)",
    },
    key="sourcesystemkey",
)

DIM_CUSTOMER = TableSpec(
    "dimcustomer",
    {
        "customerkey": "bigint",
        "customer_id": "varchar(100)",
        "company": "varchar(255)",
        "address": "varchar(255)",
        "city": "varchar(100)",
        "state": "varchar(100)",
        "postalcode": "varchar(50)",
        "country": "varchar(100)",
        "phone": "varchar(100)",
        "email": "varchar(255)",
        "fax": "varchar(100)",
    },
    key="customerkey",
)

DIM_EMPLOYEE = TableSpec(
    "dimemployee",
    {
        "employeekey": "bigint",
        "employee_id": "varchar(100)",
        "firstname": "varchar(255)",
        "lastname": "varchar(255)",
        "title": "varchar(255)",
        "hiredate": "timestamp_ntz",
        "country": "varchar(100)",
    },
    key="employeekey",
)

DIM_PRODUCT = TableSpec(
    "dimproduct",
    {
        "productkey": "bigint",
        "product_id": "varchar(100)",
        "productname": "varchar(255)",
        "genrekey": "bigint",
        "genrename": "varchar(255)",
        "categorykey": "bigint",
        "categoryname": "varchar(255)",
        "composer": "varchar(255)",
    },
    key="productkey",
)


def build_dim_source_system(spark: SparkSession) -> DataFrame:
    """Build the source system dimension, with one row per shop."""
    members = (
        F.struct(F.lit(shop.code), F.lit(shop.display_name), F.lit(shop.description))
        for shop in SHOPS
    )
    return spark.tvf.inline(F.array(*members)).toDF(*DIM_SOURCE_SYSTEM.columns)


def stage_dim_customer(tables: ShopTables, shops: Sequence[Shop] = SHOPS) -> DataFrame:
    """Stage the customer dimension, before validation and surrogate key assignment."""
    overrides = {
        MUSIC: {},
        GOODS: {"company": "companyname", "state": "region", "email": None},
    }

    def stage_shop(shop: Shop) -> DataFrame:
        df = tables[shop.customers]
        mapping = {"customer_id": natural_id(shop, df, "customerid"), **overrides[shop]}
        return conform_to_schema(df, DIM_CUSTOMER.without_key(), mapping)

    return union_all(map(stage_shop, shops))


def stage_dim_employee(tables: ShopTables, shops: Sequence[Shop] = SHOPS) -> DataFrame:
    """Stage the employee dimension, before validation and surrogate key assignment."""

    def stage_shop(shop: Shop) -> DataFrame:
        df = tables[shop.employees]
        mapping = {
            "employee_id": natural_id(shop, df, "employeeid"),
            "hiredate": as_timestamp(df, "hiredate"),
        }
        return conform_to_schema(df, DIM_EMPLOYEE.without_key(), mapping)

    return union_all(map(stage_shop, shops))


def stage_dim_product(tables: ShopTables, shops: Sequence[Shop] = SHOPS) -> DataFrame:
    """Stage the product dimension, before validation and surrogate key assignment.

    A product with an unmatched genre or category keeps that id, and the corresponding name is null.
    """
    genre = {"genrekey": "genreid", "genrename": "group_name"}
    category = {"categorykey": "categoryid", "categoryname": "group_name"}
    overrides = {
        MUSIC: {**genre, **dict.fromkeys(category)},
        GOODS: {**category, **dict.fromkeys(genre), "composer": None},
    }

    def stage_shop(shop: Shop) -> DataFrame:
        groups = tables[shop.groups]
        df = enrich(
            tables[shop.products],
            groups,
            shop.group_id,
            {"group_name": shop.group_name},
        )
        mapping = {
            "product_id": natural_id(shop, df, shop.product_id),
            "productname": shop.product_name,
            **overrides[shop],
        }
        return conform_to_schema(df, DIM_PRODUCT.without_key(), mapping)

    return union_all(map(stage_shop, shops))
