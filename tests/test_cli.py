"""End-to-end tests for the CLI that loads source files and serves the star schema."""

import sqlite3
import uuid
from contextlib import closing

import pyarrow.parquet as pq
import pytest

from starloom.cli import main
from starloom.model.shops import EXTRACT_SCHEMAS
from starloom.reports.revenue import revenue_by_quarter
from tests.support import read_extracts


@pytest.fixture
def goods_database(awkward_dir, tmp_path):
    """Write the goods shop extracts to a SQLite file with capitals and spaces in identifiers."""
    db_path = tmp_path / "goods.db"
    with closing(sqlite3.connect(db_path)) as conn, conn:
        for name, rows in read_extracts(awkward_dir).items():
            if name.startswith("goods_"):
                table_name = name.removeprefix("goods_").replace("_", " ").title()
                schema_ddl = (
                    EXTRACT_SCHEMAS[name]
                    .replace("string", "text")
                    .replace("binary", "blob")
                )
                conn.execute(f'CREATE TABLE "{table_name}" ({schema_ddl.title()})')
                insert_sql = f'INSERT INTO "{table_name}" VALUES ({", ".join("?" * len(rows[0]))})'
                conn.executemany(insert_sql, [list(row.values()) for row in rows])
    return db_path


def test_ingests_only_selected_tables(warehouse, goods_database):
    options = [
        "--source",
        f"nw={goods_database}",
        "--tables",
        "Orders",
        "--date-tokens",
        "date",
    ]
    main(["ingest", "--warehouse", str(warehouse.root), *options])
    assert list(warehouse.release().tables) == ["nw_orders"]
    dtypes = dict(warehouse.read("nw_orders").dtypes)
    assert (dtypes["orderdate"], dtypes["entrytime"]) == ("timestamp_ntz", "string")
