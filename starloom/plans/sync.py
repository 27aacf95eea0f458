"""Sync source changes to the published star schema, preserving existing surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model.dimensions import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    stage_dim_customer,
    stage_dim_employee,
    stage_dim_product,
)
from starloom.model.facts import (
    FACT_SALES,
    SALE_COLUMNS,
    Dimensions,
    build_shop_sales,
    with_amount,
)
from starloom.model.shops import SHOPS, ShopTables
from starloom.operators.joins import broadcast_if_small
from starloom.operators.keys import (
    get_next_key,
    validate_primary_key,
    with_surrogate_key,
)
from starloom.operators.keysets import KeySet, count_changes, build_key_bitmasks
from starloom.operators.ranking import with_group_position
from starloom.operators.schemas import TableSpec, enforce_schema, union_all
from starloom.plans.star import refresh_star, star_draft, write_checked
from starloom.session import map_concurrently
from starloom.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    materialize_with_metrics,
)
from starloom.sources.warehouse import Draft, Release, Warehouse

COPIES_PER_STEP = 10_000


def sync_star(warehouse: Warehouse, tables: ShopTables) -> None:
    """Update the star schema to match a full refresh from ``tables``, except for surrogate keys.

    Dimension members are matched on natural key, and sales one-to-one on all values. Matched rows
    keep their keys, and new rows get keys above the previous maximum. All tables are committed
    atomically. Unchanged tables are not rewritten, and insert-only fact changes are appended. The
    first run performs a full refresh.
    """
    if FACT_SALES.name not in warehouse.release().tables:
        refresh_star(warehouse, tables)
        return
    with star_draft(warehouse, tables) as draft:
        dimensions = [
            (DIM_CUSTOMER, "customer_id", stage_dim_customer(tables)),
            (DIM_EMPLOYEE, "employee_id", stage_dim_employee(tables)),
            (DIM_PRODUCT, "product_id", stage_dim_product(tables)),
        ]
        map_concurrently(
            warehouse.spark, lambda args: _sync_dimension(draft, *args), dimensions
        )
        shop_sales = (
            build_shop_sales(tables, shop, Dimensions.stored(draft)) for shop in SHOPS
        )
        _sync_fact(
            draft, FACT_SALES, union_all(df.select(SALE_COLUMNS) for df in shop_sales)
        )


def count_star_changes(before: Release, after: Release) -> DataFrame:
    """Count the inserted, deleted, updated and unchanged rows in each synced table."""

    def count_table_changes(spec: TableSpec) -> DataFrame:
        counts = count_changes(before.read(spec.name), after.read(spec.name), spec.key)
        return materialize(counts.selectExpr(f"'{spec.name}' AS table_name", "*"))

    specs = DIM_CUSTOMER, DIM_EMPLOYEE, DIM_PRODUCT, FACT_SALES
    return union_all(
        map_concurrently(after.warehouse.spark, count_table_changes, specs)
    )


def _sync_dimension(
    draft: Draft, spec: TableSpec, natural_key: str, members: DataFrame
) -> None:
    attributes = F.struct(*spec.without_key().columns)
    old = draft.read(spec.name).select(spec.key, natural_key, attributes.alias("old"))
    new = enforce_schema(members, spec.without_key()).select(
        natural_key, attributes.alias("new")
    )
    joined, metrics = materialize_with_metrics(
        old.join(new, natural_key, "full").selectExpr(
            spec.key, "new", "old <=> new AS is_same"
        ),
        COMPACT_PARQUET_OPTIONS,
        highest_key=F.max(spec.key),
        changes=F.count_if(~F.col("is_same")),
    )
    if metrics["changes"]:
        current = joined.filter("new IS NOT NULL").select(spec.key, "new.*")
        inserts = current.filter(F.col(spec.key).isNull()).drop(spec.key)
        keyed = with_surrogate_key(
            inserts, spec.key, start=(metrics["highest_key"] or 0) + 1
        )
        write_checked(draft, spec, current.dropna(subset=spec.key).unionByName(keyed))


def _sync_fact(draft: Draft, spec: TableSpec, sales: DataFrame) -> None:
    """Compare each sale's row count in source and target, and insert or delete the difference.

    Dimension keys are never reassigned, so comparing sales by surrogate key is equivalent to
    comparing by natural key. When a sale's count decreases, its newest rows are deleted by key.
    """
    existing = draft.read(spec.name)
    columns = [spec.key, *SALE_COLUMNS]
    sale = F.struct(*SALE_COLUMNS).alias("sale")
    incoming = enforce_schema(sales, spec).select(*columns, F.lit(1).alias("gain"))
    net_counts = (
        incoming.union(existing.select(*columns, F.lit(-1)))
        .groupBy(SALE_COLUMNS)
        .agg(F.sum("gain").alias("gain"), F.max(spec.key).alias("newest"))
    )
    deltas, metrics = materialize_with_metrics(
        net_counts.filter("gain <> 0").select(sale, "gain", "newest"),
        COMPACT_PARQUET_OPTIONS,
        least=F.min("gain"),
        losing_several=F.count_if(F.col("gain") < -1),
    )
    if metrics["least"] is None:
        return

    # Explode in two stages to limit array size when a sale has many duplicates.
    chunks = deltas.filter("gain > 0").selectExpr(
        "sale", f"explode(sequence(gain, 1, -{COPIES_PER_STEP})) AS rest"
    )
    copies = chunks.selectExpr(
        f"inline(array_repeat(sale, int(least(rest, {COPIES_PER_STEP}))))"
    )
    sorted_df = copies.sortWithinPartitions(*SALE_COLUMNS)
    inserts = with_amount(
        with_surrogate_key(sorted_df, spec.key, start=get_next_key(existing, spec.key))
    )
    if metrics["least"] > 0:
        draft.append(spec.name, inserts)
        validate_primary_key(draft.read(spec.name), spec.key, spec.name)
        return

    delete_keys = deltas.filter("gain = -1").select(F.col("newest").alias(spec.key))
    if metrics["losing_several"]:
        multi_deletes = broadcast_if_small(
            deltas.filter("gain < -1"), metrics["losing_several"]
        )
        candidates = (
            existing.select(spec.key, sale).join(multi_deletes, "sale").drop("newest")
        )
        ranked = with_group_position(candidates, ["sale"], [F.desc(spec.key)])
        delete_keys = delete_keys.union(
            ranked.filter("position <= -gain").select(spec.key)
        )
    retained = KeySet(build_key_bitmasks(delete_keys, spec.key)).remove(
        existing, spec.key
    )
    write_checked(
        draft, spec, retained.unionByName(inserts).sortWithinPartitions("datekey")
    )
