"""Derived tables built from a folder of user-provided Spark SQL scripts."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from starloom.model.shops import SHOPS, extract_source
from starloom.operators.cleaning import Cleaning
from starloom.plans.ingest import ingest
from starloom.plans.star import run_warehouse
from starloom.sources.paths import ManagedFolder, StoragePath
from starloom.sources.systems import Source
from starloom.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

MONTHLY_SALES_PROJECT = (Path(__file__).parent / "monthly_sales").absolute()
CUSTOMER_MART_PROJECTS = [
    (Path(__file__).parent / name).absolute()
    for name in ("customer_years", "customer_trend")
]

# Semicolons inside quoted text or comments do not terminate a statement.
_QUOTED_TEXT_PATTERN = r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_SEMICOLON_RE = re.compile(rf"(;)|{_QUOTED_TEXT_PATTERN}|{_COMMENT_PATTERN}", re.DOTALL)
_WHITESPACE_OR_COMMENT_RE = re.compile(rf"(?:\s|{_COMMENT_PATTERN})*+", re.DOTALL)
_CREATED_NAME_RE = re.compile(
    r"\bcreate\s+(?:table|view)\s+(?:if\s+not\s+exists\s+)?`?(\w+)"
)


class TransformError(RuntimeError):
    """A SQL script failed and no derived tables were published. Chains the original error."""


def load_and_transform(
    warehouse: Warehouse,
    sources: Sequence[Source],
    sql_folder: str,
    cleaner: Cleaning = Cleaning(tokens=("date",)),
) -> list[str]:
    """Ingest all sources, then run `apply_sql_transforms` over the whole warehouse."""
    ingest(warehouse, sources, cleaner)
    return apply_sql_transforms(warehouse, sql_folder)


def apply_sql_transforms(
    warehouse: Warehouse, sql_folder: str, inputs: Iterable[str] | None = None
) -> list[str]:
    """Run the folder's ``.sql`` scripts in filename order and publish the tables they create.

    All published tables, or only those in ``inputs``, are exposed as read-only views. A table
    created by a script replaces the view of the same name from the next statement on, or from the
    start of its ``BEGIN ... END`` block. Scripts run in a temporary database, so the first error
    aborts the run without publishing anything. Tables they don't create are left unchanged.
    Returns the names of the published tables.
    """
    folder = StoragePath(warehouse.spark, sql_folder)
    scripts = [name for name in folder.names(files_only=True) if name.endswith(".sql")]
    with warehouse.draft() as draft:
        session = draft.sql_session(inputs)
        location = draft.new_folder("transforms")
        with _temporary_database(session, location):
            for script in scripts:
                log.info("running %s", script)
                try:
                    _run_statements(
                        session, (folder / script).read_text(), draft.tables
                    )
                except Exception as error:
                    raise TransformError(f"{script} failed: {error}") from error
            return _add_tables_to_draft(session, location, draft)


@contextmanager
def _temporary_database(
    session: SparkSession, location: ManagedFolder
) -> Iterator[None]:
    database = location.name.replace("-", "_")
    session.sql(f"CREATE DATABASE {database} LOCATION :path", {"path": str(location)})
    try:
        session.catalog.setCurrentDatabase(database)
        yield
    finally:
        session.sql(f"DROP DATABASE {database} CASCADE")


def _run_statements(
    session: SparkSession, sql: str, published_tables: Collection[str]
) -> None:
    def drop_shadowing_views(created_tables: Iterable[str]) -> None:
        """Drop the temp views of recreated tables, since Spark resolves temp views first."""
        for name in {name.lower() for name in published_tables}.intersection(
            created_tables
        ):
            session.catalog.dropTempView(name)

    start = 0
    for end in [
        *(match.start() for match in _SEMICOLON_RE.finditer(sql) if match[1]),
        len(sql),
    ]:
        if statement := sql[
            _WHITESPACE_OR_COMMENT_RE.match(sql, start, end).end() : end
        ]:
            if statement.lower().startswith("begin"):
                drop_shadowing_views(_CREATED_NAME_RE.findall(statement.lower()))
            try:
                result = session.sql(statement)
            except ParseException:
                if end < len(sql):
                    continue  # The semicolon may be inside a BEGIN ... END block.
                raise
            if result.columns:
                result.write.format("noop").mode("overwrite").save()
            drop_shadowing_views(_list_created_tables(session))
        start = end + 1


def _list_created_tables(session: SparkSession) -> list[str]:
    return [
        row.tableName
        for row in session.sql("SHOW TABLES").collect()
        if not row.isTemporary
    ]


def _add_tables_to_draft(
    session: SparkSession, location: ManagedFolder, draft: Draft
) -> list[str]:
    """Add the current database's tables to the draft without rewriting managed Parquet tables."""
    created_tables = _list_created_tables(session)
    tables_to_move = []
    for name in created_tables:
        metadata = json.loads(
            session.sql(f"DESCRIBE EXTENDED `{name}` AS JSON").first()[0]
        )
        if (
            metadata["type"] == "MANAGED"
            and metadata.get("provider", "").lower() == "parquet"
        ):
            first_partition_col = next(
                iter(metadata.get("partition_columns", ())), None
            )
            tables_to_move.append(
                (name, session.table(name).schema, first_partition_col)
            )
        else:
            draft.replace(name, session.table(name))
    # Move files last, once no view depends on their original location.
    for name, schema, partition_by in tables_to_move:
        draft.adopt(name, schema, location, partition_by)
    return created_tables


def load_then_sql_transforms(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest both shops' extracts and build monthly sales with the bundled SQL project."""
    warehouse = Warehouse.at(spark, target)
    sources = [extract_source(spark, data_dir, shop) for shop in SHOPS]
    load_and_transform(warehouse, sources, f"file:{MONTHLY_SALES_PROJECT}")
    return warehouse.read("monthly_sales")


def customer_trend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the main job, then two bundled SQL projects that build year-over-year customer trends.

    The first project reads the star schema; the second reads the first's output and the raw layer.
    """
    warehouse = Warehouse.at(spark, target)
    run_warehouse(warehouse, [extract_source(spark, data_dir, shop) for shop in SHOPS])
    for project in CUSTOMER_MART_PROJECTS:
        apply_sql_transforms(warehouse, f"file:{project}")
    return warehouse.read("customer_trend")
