"""Match customer accounts by shared contact details or similar company names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import email_key, folded, phone_key, trim_to_null
from starloom.model.dimensions import stage_dim_customer
from starloom.model.shops import GOODS, MUSIC, Shop, ShopTables
from starloom.operators.components import connected_components
from starloom.operators.joins import with_group_aggregates
from starloom.operators.similarity import edit_distance_join
from starloom.sources.scratch import materialize

MAX_NAME_EDITS = 2
# Any two very short names are within two edits, so the merge threshold scales with name length.
LETTERS_PER_EDIT = 4


def match_by_contact(accounts: DataFrame) -> DataFrame:
    """Link each account to the smallest account id with the same phone or email.

    A contact shared by n accounts produces n edges, with the same connectivity as all pairs.
    """
    contacts = F.explode(
        F.array_compact(F.array(phone_key("phone"), email_key("email")))
    )
    account_contacts = accounts.select("customer_id", contacts.alias("contact"))
    edges = with_group_aggregates(
        account_contacts, ["contact"], other_id=F.min("customer_id")
    )
    return edges.select("customer_id", "other_id")


def match_by_company(accounts: DataFrame) -> DataFrame:
    """Link accounts from any shop by exact or fuzzy company name, blocking on postal code.

    Exact matches link to their smallest account id; only those representatives are fuzzy-matched.
    """
    companies = accounts.select(
        "customer_id",
        trim_to_null("postalcode").alias("block"),
        folded("company").alias("text"),
    ).dropna()
    representative = F.struct(
        F.min("customer_id").alias("account"), F.length("text").alias("letters")
    )
    distinct_names = materialize(
        companies.groupBy("block", "text").agg(representative.alias("id"))
    )
    exact_matches = companies.join(distinct_names, ["block", "text"]).select(
        "customer_id", "id.account"
    )
    fuzzy_matches = edit_distance_join(
        distinct_names, distinct_names, MAX_NAME_EDITS
    ).filter(
        f"distance * {LETTERS_PER_EDIT} <= least(left_id.letters, right_id.letters)"
    )
    return exact_matches.union(
        fuzzy_matches.select("left_id.account", "right_id.account")
    )


def company_matches(tables: ShopTables) -> DataFrame:
    """Match music and goods customers with the same postal code and similar company names.

    Case and surrounding spaces are ignored, and blank names never match.
    """

    def get_companies(shop: Shop) -> DataFrame:
        return stage_dim_customer(tables, [shop]).select(
            F.col("customer_id").alias("id"),
            trim_to_null("postalcode").alias("block"),
            folded("company").alias("text"),
        )

    matches = edit_distance_join(
        get_companies(MUSIC), get_companies(GOODS), MAX_NAME_EDITS
    )
    return matches.toDF("music_customer_id", "goods_customer_id", "distance")


def with_cluster_id(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id``, the smallest ``customer_id`` in each account's connected component."""
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    clustered = accounts.join(components, "customer_id", "left")
    return clustered.withColumn(
        "cluster_id", F.coalesce("component", "customer_id")
    ).drop("component")


def cross_source_customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that likely buy from both shops but have separate customer dimension rows."""
    return company_matches(ShopTables.open(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by phone or email."""
    accounts = stage_dim_customer(ShopTables.open(spark, data_dir))
    clustered = with_cluster_id(
        accounts.select("customer_id"), match_by_contact(accounts)
    )
    with_sizes = with_group_aggregates(
        clustered, ["cluster_id"], cluster_size=F.count("*")
    )
    return with_sizes.select("customer_id", "cluster_id", "cluster_size")
