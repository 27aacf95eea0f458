"""Detect schema drift between deliveries before the star schema depends on the changed columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import TOTAL, sum_money
from starloom.functions.names import column_named, normalize_name
from starloom.model.facts import FACT_SALES
from starloom.model.shops import SHOPS
from starloom.operators.cleaning import normalize_columns
from starloom.operators.schemas import union_all
from starloom.plans.star import STAR_INPUTS, RefreshError, run_warehouse
from starloom.sources.systems import Source
from starloom.sources.warehouse import Warehouse

COLUMN_CHANGES_SCHEMA = "table_name string, column_name string, change string, filled_rows long, blocking boolean"


@dataclass(frozen=True)
class DeliveryOutcome:
    """A delivery's `detect_schema_drift` report, with any refresh error in ``refusal``."""

    changes: DataFrame
    refusal: RefreshError | None


def process_delivery(
    warehouse: Warehouse, previous: Sequence[Source], delivery: Sequence[Source]
) -> DeliveryOutcome:
    """Run the warehouse job on a delivery and report schema drift, even if the refresh is rejected.

    Each report row includes ``published_amount``, the published fact table's total after the run.
    """
    refresh_error, amount = None, 0
    try:
        run_warehouse(warehouse, delivery)
    except RefreshError as error:
        refresh_error = error
    if FACT_SALES.name in (release := warehouse.release()).tables:
        (amount,) = release.read(FACT_SALES.name).agg(sum_money("totalamount")).first()
    changes = detect_schema_drift(warehouse.spark, previous, delivery)
    report = changes.withColumn("published_amount", F.lit(amount).cast(TOTAL))
    return DeliveryOutcome(report, refresh_error)


def detect_schema_drift(
    spark: SparkSession, previous: Sequence[Source], delivery: Sequence[Source]
) -> DataFrame:
    """Find 'added', 'removed' and 'retyped' columns by comparing normalized names and source types.

    ``filled_rows`` counts the affected non-null values, and ``blocking`` flags removed columns that
    the star schema requires. Only changed columns are read.
    """
    old = _read_source_tables(previous)
    new = _read_source_tables(delivery)

    def diff_columns(table: str) -> Iterator[DataFrame]:
        old_types, new_types = (
            dict(dfs[table].dtypes) if table in dfs else {} for dfs in (old, new)
        )
        for name in {name for name, _ in old_types.items() ^ new_types.items()}:
            change = (
                "removed"
                if name not in new_types
                else "retyped" if name in old_types else "added"
            )
            yield (new if name in new_types else old)[table].agg(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(change).alias("change"),
                F.count(column_named(name)).alias("filled_rows"),
                F.lit(
                    name not in new_types and name in STAR_INPUTS.get(table, ())
                ).alias("blocking"),
            )

    changes = (
        change for table in sorted({*old, *new}) for change in diff_columns(table)
    )
    return union_all(
        [spark.createDataFrame([], COLUMN_CHANGES_SCHEMA).limit(0), *changes]
    )


def _read_source_tables(sources: Sequence[Source]) -> dict[str, DataFrame]:
    """Read all source tables with normalized column names, keyed by extract name."""
    prefixes = {shop.raw_prefix: shop.extract_prefix for shop in SHOPS}
    return {
        prefixes.get(s.prefix, f"{s.prefix}_")
        + normalize_name(table): normalize_columns(s.read(table))
        for s in sources
        for table in s.table_names()
    }
