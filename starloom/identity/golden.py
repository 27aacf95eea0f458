"""Build one golden record per person or company from their accounts in both shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import email_key, folded, phone_key, trim_to_null
from starloom.identity.matching import (
    match_by_contact,
    match_by_company,
    with_cluster_id,
)
from starloom.model import views
from starloom.model.shops import GOODS, MUSIC, SOURCE, Shop, ShopTables
from starloom.sources.warehouse import Warehouse

ACCOUNT_CROSSWALK = "customer_crosswalk"
GOLDEN_CUSTOMERS = "golden_customers"

ADDRESS_COLUMNS = ["address", "city", "state", "postalcode", "country"]

# Fields resolved by most frequent value, mapped to the normalizer used to compare values.
VOTED_FIELDS = {
    "contact_name": folded,
    "company": folded,
    "phone": phone_key,
    "email": email_key,
    "fax": phone_key,
}


def customer_golden_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge accounts matched by phone, email or company name; write golden records and a crosswalk.

    A record's ``golden_id`` is its smallest account id. The crosswalk maps every account to its
    ``golden_id``, so that sales can be regrouped and each merge can be audited.
    """
    tables = ShopTables.open(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    accounts = views.union_shops(lambda shop: _standardize_accounts(tables, shop))
    clustered = with_cluster_id(
        accounts, match_by_contact(accounts).union(match_by_company(accounts))
    )
    with warehouse.draft() as draft:
        draft.replace(
            ACCOUNT_CROSSWALK, clustered.withColumnRenamed("cluster_id", "golden_id")
        )
        draft.replace(
            GOLDEN_CUSTOMERS, apply_survivorship(draft.read(ACCOUNT_CROSSWALK))
        )
    return warehouse.read(GOLDEN_CUSTOMERS)


def apply_survivorship(accounts: DataFrame) -> DataFrame:
    """Merge the accounts of each ``golden_id`` into one record, using only aggregations.

    Each of the `VOTED_FIELDS` takes its most frequent valid value. All address columns come from
    the account with the most complete address, to avoid mixing one account's street with
    another's city. Ties are broken by the smallest account id.
    """
    null_count = sum(
        F.col(name).isNull().cast("int") for name in ADDRESS_COLUMNS
    ).alias("gaps")
    records = accounts.groupBy("golden_id").agg(
        F.count("*").alias("accounts"),
        F.count_if(F.col(SOURCE) == MUSIC.code).alias("music_accounts"),
        F.count_if(F.col(SOURCE) == GOODS.code).alias("goods_accounts"),
        F.min(F.struct(null_count, "customer_id", *ADDRESS_COLUMNS)).alias("home"),
    )
    return records.join(_most_frequent_values(accounts), "golden_id", "left").select(
        *records.columns[:-1],
        *VOTED_FIELDS,
        *(f"home.{name}" for name in ADDRESS_COLUMNS),
    )


def _most_frequent_values(accounts: DataFrame) -> DataFrame:
    field_structs = [
        F.struct(
            F.lit(name).alias("field"),
            normalize(name).alias("choice"),
            F.col(name).alias("value"),
        )
        for name, normalize in VOTED_FIELDS.items()
    ]
    unpivoted = accounts.select(
        "golden_id", "customer_id", F.inline(F.array(*field_structs))
    )
    value_counts = (
        unpivoted.filter("choice IS NOT NULL")
        .groupBy("golden_id", "field", "choice")
        .agg(
            F.expr(
                "struct(-count(*), min(customer_id), min_by(value, customer_id) AS value) AS tally"
            )
        )
    )

    def select_most_frequent(name: str) -> Column:
        return F.expr(f"min(tally) FILTER (WHERE field = '{name}')")["value"].alias(
            name
        )

    return value_counts.groupBy("golden_id").agg(
        *map(select_most_frequent, VOTED_FIELDS)
    )


def _standardize_accounts(tables: ShopTables, shop: Shop) -> DataFrame:
    """Map a shop's accounts to a common schema, trimming values and converting blanks to null."""
    customers = tables[shop.customers]
    column_mapping = {
        MUSIC: {
            "contact_name": F.concat_ws(
                " ", trim_to_null("firstname"), trim_to_null("lastname")
            )
        },
        GOODS: {
            "contact_name": "contactname",
            "company": "companyname",
            "state": "region",
            "email": F.lit(None),
        },
    }[shop]
    return customers.select(
        views.natural_id(shop, customers, "customerid").alias("customer_id"),
        *(
            trim_to_null(column_mapping.get(n, n)).alias(n)
            for n in [*VOTED_FIELDS, *ADDRESS_COLUMNS]
        ),
    )
