"""Land source tables, rebuild the sales star and run reports on it."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import DATE_FORMATS
from starloom.identity import golden, matching
from starloom.model import facts, steps
from starloom.model.shops import ShopTables
from starloom.operators.cleaning import DATE_TOKENS, Cleaning
from starloom.plans import backlog, dimension_upkeep, fact_upkeep, tables
from starloom.plans.ingest import ingest, ingest_listed
from starloom.plans.star import STAR_TABLES, refresh_star, run_warehouse
from starloom.plans.sync import sync_star
from starloom.plans.transforms import customer_trend, load_and_transform
from starloom.predictions import demand, genres, recommendations, risk, segments
from starloom.quality import dates, keys, profile, reconciliation
from starloom.reports import (
    baskets,
    customers,
    employees,
    orders,
    products,
    revenue,
    sketches,
)
from starloom.session import build_session
from starloom.sources.jdbc import JdbcDatabase
from starloom.sources.locations import open_source
from starloom.sources.systems import Source
from starloom.sources.warehouse import Warehouse

# What the job command can run, by function name.
JOBS = {
    job.__name__: job
    for job in (
        revenue.revenue_by_source,
        revenue.revenue_by_quarter,
        revenue.revenue_cube,
        revenue.monthly_growth,
        revenue.daily_moving_revenue,
        revenue.weekly_source_comparison,
        products.top_products,
        products.product_group_share,
        products.product_pareto,
        products.unsold_products,
        products.discount_impact,
        customers.top_customers,
        customers.customer_rfm,
        customers.cohort_retention,
        employees.employee_performance,
        employees.employee_hierarchy,
        employees.team_revenue_rollup,
        orders.order_value_percentiles,
        orders.stratified_sales_sample,
        orders.shipping_delays,
        baskets.tracks_bought_together,
        baskets.frequent_product_sets,
        sketches.approx_active_customers,
        sketches.approx_amount_quantiles,
        keys.primary_key_check,
        keys.orphan_references,
        keys.approx_heavy_keys,
        dates.date_parse_rejects,
        dates.late_entries,
        profile.raw_column_profile,
        profile.source_row_counts,
        reconciliation.sales_reconciliation,
        reconciliation.calendar_coverage,
        reconciliation.invoice_total_check,
        matching.cross_source_customer_matches,
        matching.customer_identity_clusters,
        golden.customer_golden_records,
        demand.demand_forecast,
        segments.customer_segments,
        risk.customer_churn_scores,
        risk.late_shipment_scores,
        recommendations.track_recommendations,
        genres.missing_genre_fill,
        dimension_upkeep.dim_customer_upsert,
        dimension_upkeep.customer_address_history,
        dimension_upkeep.inferred_product_members,
        fact_upkeep.fact_incremental_load,
        fact_upkeep.fact_period_backfill,
        backlog.open_order_backlog,
        customer_trend,
        tables.sales_wide,
        tables.sales_documents,
        tables.ship_to_check,
        facts.fact_invoice_lines,
        facts.fact_order_lines,
        facts.numbered_order_lines,
        steps.paired_lines,
        steps.conformed_customers,
        steps.product_catalogue,
        steps.credited_invoices,
        steps.document_dates,
        steps.covering_calendar,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    options.command(build_session(), options)


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land all sources, then rebuild and publish the star."""
    warehouse = Warehouse(spark, options.warehouse)
    report = run_warehouse(
        warehouse, _open_sources(spark, options), _build_cleaner(options)
    )
    _print_counts(report.raw_rows | report.star_rows)


def ingest_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the sources' tables, all or only those listed."""
    warehouse = Warehouse(spark, options.warehouse)
    sources = _open_sources(spark, options)
    if not options.tables:
        _print_counts(ingest(warehouse, sources, _build_cleaner(options)))
        return
    for source in sources:
        _print_counts(
            ingest_listed(
                warehouse, source, options.tables, cleaning=_build_cleaner(options)
            )
        )


def transform_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land any sources given, then run a folder of SQL files over the whole warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    sources = _open_sources(spark, options)
    print(
        *load_and_transform(warehouse, sources, options.sql, _build_cleaner(options)),
        sep="\n",
    )


def refresh_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the star from the raw tables that are already landed."""
    warehouse = Warehouse(spark, options.warehouse)
    _print_counts(refresh_star(warehouse, ShopTables.landed(warehouse.release())))


def sync_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry the changes in the landed raw tables into the star, keeping surrogate keys."""
    warehouse = Warehouse(spark, options.warehouse)
    sync_star(warehouse, ShopTables.landed(warehouse.release()))


def export_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy tables of the newest release, by default the star, into a relational database."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    database = JdbcDatabase(options.url, properties)
    release = Warehouse(spark, options.warehouse).release()
    exported = {name: release.read(name) for name in options.tables}
    _print_counts(database.replace_all(exported, STAR_TABLES))


def job_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one report, check, model or upkeep job."""
    job = JOBS[options.name]
    if "target" in inspect.signature(job).parameters:
        result = job(spark, options.data, target=options.warehouse)
    elif options.warehouse:
        raise SystemExit(f"{options.name} stores no table of its own; use --output")
    else:
        result = job(spark, options.data)
    _write_or_show(result, options.output)


def sql_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the tables of the newest release."""
    session = Warehouse(spark, options.warehouse).release().sql_session()
    _write_or_show(session.sql(options.query), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, date_tokens: Sequence[str] = ()) -> argparse.ArgumentParser:
        name = command.__name__.removesuffix("_command")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        added.add_argument(
            "--warehouse", required=name != "job", help="root folder of the tables"
        )
        if date_tokens:
            added.add_argument(
                "--source",
                action="append",
                type=_prefix_and_pattern,
                required=name != "transform",
                default=[],
                metavar="PREFIX=PATTERN",
                help="such as cnk=extracts/music_*.parquet or nw=shards/*.sqlite; repeatable",
            )
            added.add_argument(
                "--date-tokens", nargs="*", default=date_tokens, metavar="TOKEN"
            )
            added.add_argument(
                "--date-layouts", nargs="*", default=(), choices=DATE_FORMATS
            )
        return added

    add(run_command, DATE_TOKENS)
    add(ingest_command, DATE_TOKENS).add_argument(
        "--tables", nargs="+", metavar="TABLE"
    )
    add(transform_command, ["date"]).add_argument(
        "--sql", required=True, metavar="FOLDER"
    )
    add(refresh_command)
    add(sync_command)

    export = add(export_command)
    export.add_argument("--url", required=True, help="JDBC URL")
    export.add_argument(
        "--properties", type=Path, help="JSON file with user, password and options"
    )
    export.add_argument(
        "--tables", nargs="+", default=[spec.name for spec in STAR_TABLES]
    )

    job = add(job_command)
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    job.epilog = "\n".join(
        f"{name}\n    {JOBS[name].__doc__.splitlines()[0]}" for name in JOBS
    )
    job.add_argument("name", choices=JOBS, metavar="NAME", help="one of the jobs below")
    job.add_argument(
        "--data", required=True, help="folder of extracts, or a warehouse root"
    )
    sql = add(sql_command)
    sql.add_argument("query")
    for command in (job, sql):
        command.add_argument(
            "--output", help="new Parquet folder; without it, some rows are shown"
        )
    return parser


def _prefix_and_pattern(text: str) -> tuple[str, str]:
    prefix, _, pattern = text.partition("=")
    if not prefix or not pattern:
        raise argparse.ArgumentTypeError(f"expected PREFIX=PATTERN, got {text!r}")
    return prefix, pattern


def _open_sources(spark: SparkSession, options: argparse.Namespace) -> list[Source]:
    return [open_source(spark, *source) for source in options.source]


def _build_cleaner(options: argparse.Namespace) -> Cleaning:
    return Cleaning(options.date_tokens, options.date_layouts)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _print_counts(counts: Mapping[str, int]) -> None:
    for table, rows in counts.items():
        print(f"{table}\t{rows}")
