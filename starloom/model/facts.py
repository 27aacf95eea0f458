"""The sales fact table: one row per sale from either shop, at gross value.

A sale with an unmatched customer, employee or product is kept, with a null foreign key. The date
key is computed rather than looked up, so it can fall outside the date dimension.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.casts import strict_cast
from starloom.functions.dates import date_key
from starloom.functions.ids import strip_source_prefix
from starloom.functions.money import AMOUNT, PRICE, line_amount, to_price
from starloom.model import views
from starloom.model.dimensions import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    stage_dim_customer,
    stage_dim_employee,
)
from starloom.model.shops import GOODS, MUSIC, SHOPS, SOURCE, Shop, ShopTables
from starloom.operators.joins import (
    shuffle_hash_if_large,
    join_header,
    lookup_key,
    lookup_key_via,
)
from starloom.operators.keys import union_with_surrogate_key, with_surrogate_key
from starloom.operators.schemas import TableSpec
from starloom.sources.warehouse import Release

FACT_SALES = TableSpec(
    "factsales",
    {
        "factsalekey": "bigint",
        "datekey": "int",
        "customerkey": "bigint",
        "employeekey": "bigint",
        "productkey": "bigint",
        "sourcesystemkey": "varchar(50)",
        "salesquantity": "int",
        "unitprice": PRICE,
        "totalamount": AMOUNT,
    },
    key="factsalekey",
)
# The base columns of a sale. The wide amount is cheaper to recompute than to shuffle or stage.
SALE_COLUMNS = [
    name for name in FACT_SALES.without_key().columns if name != "totalamount"
]


@dataclass(frozen=True)
class DimensionLookup:
    """A dimension lookup for fact rows: matches members on ``natural_id`` and returns ``key``."""

    members: DataFrame
    natural_id: str
    key: str

    def of_shop(self, shop: Shop, df: DataFrame, column: str) -> DataFrame:
        """Return the shop's members, with a ``source_id`` join key typed like ``df[column]``.

        Stripping the prefix from the small dimension, rather than adding it to every sale, lets
        the join run on integers.
        """
        shop_members = self.members.filter(
            F.col(self.natural_id).startswith(f"{shop.code}_")
        )
        source_id = strip_source_prefix(shop.code, self.natural_id).try_cast(
            dict(df.dtypes)[column]
        )
        return shop_members.withColumn("source_id", source_id)

    def add_key(
        self, shop: Shop, df: DataFrame, column: str, *extra_columns: str
    ) -> DataFrame:
        """Look up the member referenced by ``column``, and add its key and ``extra_columns``."""
        members = self.of_shop(shop, df, column)
        return lookup_key(df, members, column, "source_id", self.key, *extra_columns)


@dataclass(frozen=True)
class Dimensions:
    """The three dimension lookups used to resolve a sale's foreign keys."""

    customer: DimensionLookup
    employee: DimensionLookup
    product: DimensionLookup

    @classmethod
    def stored(cls, release: Release) -> Dimensions:
        """Build lookups that resolve to the surrogate keys of a release's dimensions."""
        return cls(
            DimensionLookup(
                release.read(DIM_CUSTOMER.name), "customer_id", DIM_CUSTOMER.key
            ),
            DimensionLookup(
                release.read(DIM_EMPLOYEE.name), "employee_id", DIM_EMPLOYEE.key
            ),
            DimensionLookup(
                release.read(DIM_PRODUCT.name), "product_id", DIM_PRODUCT.key
            ),
        )

    @classmethod
    def unkeyed(cls, tables: ShopTables, shop: Shop) -> Dimensions:
        """Build lookups that resolve to a shop's natural ids, which are stable across refreshes."""
        return cls(
            DimensionLookup(
                stage_dim_customer(tables, [shop]), "customer_id", "customer_id"
            ),
            DimensionLookup(
                stage_dim_employee(tables, [shop]), "employee_id", "employee_id"
            ),
            DimensionLookup(views.products(tables, shop), "product_id", "product_id"),
        )

    def lookups(self) -> tuple[DimensionLookup, ...]:
        return self.customer, self.employee, self.product


def resolve_header_keys(
    tables: ShopTables, shop: Shop, dimensions: Dimensions
) -> DataFrame:
    """Return ``document_id``, ``datekey`` and the customer and employee keys for each header row.

    An order references its employee directly. An invoice is attributed to its customer's *current*
    support rep, so historical music sales are reattributed when a customer is reassigned.
    """
    customer = dimensions.customer
    employee = dimensions.employee
    headers = views.headers(tables, shop)
    if shop is MUSIC:
        customer_with_rep = _with_support_rep(
            customer, tables[shop.customers], employee
        )
        df = customer_with_rep.add_key(shop, headers, "customerid", employee.key)
    else:
        df = employee.add_key(
            shop, customer.add_key(shop, headers, "customerid"), "employeeid"
        )
    return df.select(
        "document_id", date_key("date").alias("datekey"), customer.key, employee.key
    )


def _with_support_rep(
    customer: DimensionLookup, raw_customers: DataFrame, employee: DimensionLookup
) -> DimensionLookup:
    """Add the support rep's key to each customer, so invoices join on the skewed key only once."""
    join_key = customer.natural_id
    bridge = raw_customers.withColumn(
        join_key, views.natural_id(MUSIC, raw_customers, "customerid")
    )
    reps = employee.of_shop(MUSIC, raw_customers, "supportrepid")
    members = lookup_key_via(
        customer.members,
        bridge,
        join_key,
        reps,
        "supportrepid",
        "source_id",
        employee.key,
    )
    return replace(customer, members=members)


def resolve_sale_keys(
    lines: DataFrame, headers: DataFrame, shop: Shop, product: DimensionLookup
) -> DataFrame:
    """Add the product key to lines, join the `resolve_header_keys` output and cast the measures.

    Customer and employee keys are already resolved per header, so lines need only two joins. The
    product join runs first, while rows are narrow, which also leaves them partitioned by document.
    """
    joined = join_header(
        product.add_key(shop, lines, "productid"), headers, "document_id"
    )
    return with_measures(joined).withColumn(SOURCE, F.lit(shop.code))


def with_measures(sales: DataFrame) -> DataFrame:
    """Set the three fact measures. A quantity or price that does not fit its type fails the job."""
    label = f"{FACT_SALES.name}.salesquantity"
    quantity = strict_cast(
        F.col("quantity"), dict(sales.dtypes)["quantity"], "int", label
    )
    typed = sales.withColumns(
        {"salesquantity": quantity, "unitprice": to_price("unitprice")}
    )
    return with_amount(typed)


def with_amount(sales: DataFrame) -> DataFrame:
    """Set ``totalamount`` from the typed quantity and price."""
    return sales.withColumn("totalamount", line_amount("salesquantity", "unitprice"))


def build_shop_sales(
    tables: ShopTables, shop: Shop, dimensions: Dimensions
) -> DataFrame:
    """Build one shop's sales rows using `resolve_sale_keys`."""
    headers = resolve_header_keys(tables, shop, dimensions)
    return resolve_sale_keys(
        views.lines(tables, shop), headers, shop, dimensions.product
    )


def build_fact_sales(tables: ShopTables, dimensions: Dimensions) -> DataFrame:
    """Build the full fact table with a single surrogate key sequence, music sales first.

    Each partition holds one shop's rows, sorted by date. This needs no shuffle, and lets date range
    queries skip irrelevant pages in every Parquet file.
    """
    shop_sales = [
        build_shop_sales(tables, shop, dimensions).select(SALE_COLUMNS)
        for shop in SHOPS
    ]
    sorted_sales = [df.sortWithinPartitions("datekey") for df in shop_sales]
    return with_amount(union_with_surrogate_key(sorted_sales, FACT_SALES.key))


def with_natural_ids(release: Release) -> DataFrame:
    """Return a release's fact table with each member's natural id, looked up by surrogate key.

    Customers and employees are looked up once per distinct pair, so sales need only two joins.
    """
    sales = release.read(FACT_SALES.name).select(FACT_SALES.key, *SALE_COLUMNS)
    customer, employee, product = lookups = Dimensions.stored(release).lookups()

    def with_id(df: DataFrame, lookup: DimensionLookup) -> DataFrame:
        return df.join(
            lookup.members.select(lookup.key, lookup.natural_id), lookup.key, "left"
        )

    aliases = {customer.key: "_customer", employee.key: "_employee"}
    pairs = with_id(with_id(sales.select(*aliases).distinct(), employee), customer)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined = with_id(sales, product).join(
        pairs.withColumnsRenamed(aliases), join_condition, "left"
    )
    return with_amount(joined).select(
        *FACT_SALES.columns, *(lookup.natural_id for lookup in lookups)
    )


def fact_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return music sales as fact rows with natural ids, plus ``invoicelineid`` for lineage."""
    return _build_sales_with_lineage(
        ShopTables.open(spark, data_dir), MUSIC, "invoicelineid"
    )


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goods sales as fact rows with natural ids, plus ``orderid`` for lineage."""
    return _build_sales_with_lineage(
        ShopTables.open(spark, data_dir), GOODS, "document_id AS orderid"
    )


def numbered_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic ``linekey`` to the order lines, which have no id of their own.

    Keys are ordered by product, order and quantity, so even the most frequent product's lines are
    spread across many tasks.
    """
    sort_columns = ["productid", "orderid", "quantity"]
    lines = ShopTables.open(spark, data_dir)[GOODS.lines].select(sort_columns)
    return with_surrogate_key(
        lines, "linekey", [F.asc_nulls_last(name) for name in sort_columns]
    )


def _build_sales_with_lineage(
    tables: ShopTables, shop: Shop, lineage_expr: str
) -> DataFrame:
    dimensions = Dimensions.unkeyed(tables, shop)
    headers = shuffle_hash_if_large(
        resolve_header_keys(tables, shop, dimensions), tables.largest_bytes
    )
    return resolve_sale_keys(
        views.lines(tables, shop), headers, shop, dimensions.product
    ).selectExpr(
        lineage_expr,
        SOURCE,
        "datekey",
        "customer_id",
        "employee_id",
        "product_id",
        "salesquantity",
        "unitprice",
        "totalamount",
    )
