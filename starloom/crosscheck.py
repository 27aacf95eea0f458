"""DuckDB reference queries for independently validating job results.

Each package keeps these in its ``sql`` directory. They favour readability over performance and
build on the shared CTEs in ``model/sql/common_terms.sql``. The extracts must be registered in
DuckDB as views under their own names.
"""

from __future__ import annotations

from importlib.resources import files


def duckdb_statement(package: str, name: str) -> str:
    """Load a package's ``sql/<name>.sql`` as a self-contained statement."""
    return with_common_ctes((files(package) / "sql" / f"{name}.sql").read_text("utf-8"))


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``sales`` and ``all_customers``, to a query."""
    ctes = (files("starloom.model") / "sql" / "common_terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"
