"""Employee reports: sales performance, reporting hierarchy and team revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import zero_if_null
from starloom.model import views
from starloom.model.shops import GOODS, MUSIC, SOURCE, Shop, ShopTables
from starloom.operators.hierarchy import ancestors, subtree_totals
from starloom.operators.joins import with_group_aggregates
from starloom.operators.ranking import with_group_position
from starloom.sources.warehouse import Warehouse

EMPLOYEE_BRIDGE = "employee_bridge"


def employee_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all employees by revenue within their shop, with document and known customer counts.

    Music sales are attributed to the customer's current support rep. Ties share a rank.
    """
    tables = ShopTables.open(spark, data_dir)

    def get_employee_totals(shop: Shop) -> DataFrame:
        customers = tables[shop.customers].withColumn("is_known", F.lit(True))
        if shop is MUSIC:
            customers = customers.withColumnRenamed("supportrepid", "employeeid")
        grain = ["customerid"] if shop is MUSIC else ["customerid", "employeeid"]
        customer_totals = (
            views.documents(tables, shop)
            .groupBy(grain)
            .agg(F.count("*").alias("documents"), F.sum("amount").alias("amount"))
        )
        totals = (
            customer_totals.join(customers, "customerid", "left")
            .groupBy("employeeid")
            .agg(
                F.sum("documents").alias("documents"),
                F.count("is_known").alias("customers"),
                F.sum("amount").alias("amount"),
            )
        )
        employees = tables[shop.employees]
        return employees.join(totals, "employeeid", "left").select(
            views.natural_id(shop, employees, "employeeid").alias("employee_id"),
            "title",
            F.zeroifnull("documents").alias("documents"),
            F.zeroifnull("customers").alias("customers"),
            zero_if_null("amount").alias("amount"),
        )

    numbered = with_group_position(
        views.union_shops(get_employee_totals),
        [SOURCE],
        [F.desc("amount"), "employee_id"],
    )
    ranked = with_group_aggregates(numbered, [SOURCE, "amount"], rank=F.min("position"))
    return ranked.select(
        "employee_id", "title", "documents", "customers", "amount", "rank"
    )


def employee_hierarchy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a bridge table with one row per employee-ancestor pair, including self-references."""
    tables = ShopTables.open(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    edges = views.union_shops(lambda shop: _hierarchy_edges(tables, shop)).select(
        "node", "parent"
    )
    bridge = ancestors(edges).withColumnsRenamed(
        {"node": "employee_id", "ancestor": "ancestor_id"}
    )
    warehouse.replace(EMPLOYEE_BRIDGE, bridge)
    return warehouse.read(EMPLOYEE_BRIDGE)


def team_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goods employee's own revenue, and the size and revenue of their whole team."""
    tables = ShopTables.open(spark, data_dir)
    revenue = (
        views.documents(tables, GOODS)
        .groupBy("employeeid")
        .agg(F.sum("amount").alias("amount"))
    )
    employees = (
        _hierarchy_edges(tables, GOODS)
        .join(revenue, "employeeid", "left")
        .select(
            "node",
            "parent",
            F.expr("1L AS heads"),
            zero_if_null("amount").alias("amount"),
        )
    )
    return subtree_totals(employees, ["heads", "amount"]).selectExpr(
        "node AS employee_id",
        "total_heads AS team_size",
        "amount AS own_amount",
        "total_amount AS team_amount",
    )


def _hierarchy_edges(tables: ShopTables, shop: Shop) -> DataFrame:
    employees = tables[shop.employees]
    return employees.select(
        "employeeid",
        views.natural_id(shop, employees, "employeeid").alias("node"),
        views.natural_id(shop, employees, "reportsto").alias("parent"),
    )
