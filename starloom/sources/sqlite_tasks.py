"""Executor-side functions that describe the tables in a SQLite file and read row ranges."""

from __future__ import annotations

import json
import math
import shutil
import sqlite3
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 8 << 20
INITIAL_BATCH_ROWS = 256
MAX_BATCH_ROWS = 20_000
# Cap the splits per remote file, because each task has to download the whole file.
REMOTE_SPLITS = 8

# Substrings of declared SQLite types mapped to Spark types; the first match wins. Dates remain
# strings until they are parsed during landing. Any other declared type is treated as numeric.
DECLARED_TYPES = {
    "INT": "bigint",
    "BOOL": "bigint",
    "CHAR": "string",
    "CLOB": "string",
    "TEXT": "string",
    "DATE": "string",
    "TIME": "string",
    "BLOB": "binary",
}

# Python types accepted from sqlite3 for each Arrow type.
ACCEPTED_PYTHON_TYPES = {
    "int64": {int},
    "double": {int, float},
    "string": {str},
    "binary": {bytes},
}


def describe_files(files: Batches, rows_per_split: int) -> Batches:
    """Yield a JSON description of the columns and splits of each user table in each file."""
    for path in (path for batch in files for path in batch["path"].to_pylist()):
        with _connect(path) as conn:
            cursor = conn.execute("SELECT name FROM sqlite_master WHERE type = 'table'")
            for table in [name for (name,) in cursor if not name.startswith("sqlite_")]:
                key, boundaries = _find_split_boundaries(conn, table, rows_per_split)
                if _mounted_path(path) is None:
                    step = math.ceil((len(boundaries) + 1) / REMOTE_SPLITS)
                    boundaries = boundaries[step - 1 :: step]
                description = {
                    "path": path,
                    "table": table,
                    "columns": _infer_column_types(conn, table),
                    "splits": [
                        _build_split(key, *bounds)
                        for bounds in zip([(), *boundaries], [*boundaries, ()])
                    ],
                }
                yield pa.record_batch({"description": [json.dumps(description)]})


def read_splits(splits: Batches, table: str, schema: pa.Schema) -> Batches:
    """Yield the rows of each split as Arrow batches of roughly ``BATCH_BYTES``."""
    query = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {_quote_identifier(table)}"
    for split in (split for batch in splits for split in batch.to_pylist()):
        with _connect(split["path"]) as conn:
            bounds = [
                bytes(v) if isinstance(v, list) else v
                for v in json.loads(split["ends"])
            ]
            cursor = conn.execute(f"{query} WHERE {split['condition']}", bounds)
            fetch_size = INITIAL_BATCH_ROWS
            while rows := cursor.fetchmany(fetch_size):
                columns = [
                    _to_arrow_array(table, f, values)
                    for f, values in zip(schema, zip(*rows))
                ]
                batch = pa.record_batch(columns, schema=schema)
                fetch_size = min(
                    MAX_BATCH_ROWS, 1 + len(rows) * BATCH_BYTES // (1 + batch.nbytes)
                )
                yield batch


def _to_arrow_array(table: str, column: pa.Field, values: tuple) -> pa.Array:
    """Convert values to an Arrow array, validating each as SQLite doesn't enforce column types."""
    message = (
        f"table {table!r}, column {column.name!r}: a value does not fit {column.type}"
    )
    unexpected_types = (
        set(map(type, values)) - ACCEPTED_PYTHON_TYPES[str(column.type)] - {type(None)}
    )
    if (
        unexpected_types
        and column.type == pa.string()
        and bytes not in unexpected_types
    ):
        # In a date column SQLite stores text such as '20210102' as a number.
        values = [None if value is None else str(value) for value in values]
    elif unexpected_types:
        raise ValueError(f"{message} (found {unexpected_types.pop().__name__})")
    try:
        return pa.array(values, column.type)
    except pa.ArrowInvalid as error:
        raise ValueError(f"{message} ({error})") from None


def _mounted_path(path: str) -> str | None:
    return (
        "/" + path.removeprefix("file:").lstrip("/")
        if path.startswith("file:")
        else None
    )


@contextmanager
def _connect(path: str) -> Iterator[sqlite3.Connection]:
    """Open a read-only connection to a database file.

    SQLite requires a local file, so a remote database is downloaded to a temporary file on the
    executor. That copy is private to the task and is deleted when the context exits.
    """
    with ExitStack() as stack:
        if (local_path := _mounted_path(path)) is None:
            file_system, remote_path = fs.FileSystem.from_uri(
                path.replace("s3a://", "s3://", 1)
            )
            temp_file = stack.enter_context(tempfile.NamedTemporaryFile())
            with file_system.open_input_stream(remote_path) as stream:
                shutil.copyfileobj(stream, temp_file, BATCH_BYTES)
            temp_file.flush()
            local_path = temp_file.name
        db_uri = f"file:{quote(local_path)}?mode=ro"
        yield stack.enter_context(closing(sqlite3.connect(db_uri, uri=True)))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _declared_columns(conn: sqlite3.Connection, table: str) -> dict[str, str]:
    query = "SELECT name, type FROM pragma_table_xinfo(?) WHERE hidden <> 1"
    return dict(conn.execute(query, [table]))


def _infer_column_types(
    conn: sqlite3.Connection, table: str
) -> dict[str, str | list[str]]:
    """Map each column to its Spark type, or to its values' storage classes if it is untyped."""
    types = {}
    for name, declared_type in _declared_columns(conn, table).items():
        if declared_type:
            matches = (
                dtype
                for substring, dtype in DECLARED_TYPES.items()
                if substring in declared_type.upper()
            )
            types[name] = next(matches, "double")
        else:
            query = f"SELECT DISTINCT typeof({_quote_identifier(name)}) FROM {_quote_identifier(table)}"
            types[name] = [storage_class for (storage_class,) in conn.execute(query)]
    return types


def _find_split_boundaries(
    conn: sqlite3.Connection, table: str, size: int
) -> tuple[str, list[tuple]]:
    """Return the table's clustering key and split boundaries at most ``size`` rows apart."""
    column_names = {name.lower() for name in _declared_columns(conn, table)}
    rowid = next(
        (alias for alias in ("rowid", "_rowid_", "oid") if alias not in column_names),
        "",
    )
    source = _quote_identifier(table)
    try:
        bounds_query = f"SELECT (SELECT min({rowid}) FROM {source}), (SELECT max({rowid}) FROM {source})"
        min_rowid, max_rowid = conn.execute(bounds_query).fetchone()
    except sqlite3.OperationalError:
        # The table was created WITHOUT ROWID, or its columns shadow every rowid alias.
        pk_query = "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk"
        key = ", ".join(
            _quote_identifier(name) for (name,) in conn.execute(pk_query, [table])
        )
        return key, _sample_every_nth_key(conn, source, key, size) if key else []

    file_size_query = (
        "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
    )
    if (
        min_rowid is not None
        and max_rowid - min_rowid < conn.execute(file_size_query).fetchone()[0]
    ):
        return rowid, [
            (start,) for start in range(min_rowid + size, max_rowid + 1, size)
        ]
    # Fixed-width ranges over sparse 64-bit ids would mostly be empty, so split by row count.
    return rowid, _sample_every_nth_key(conn, source, rowid, size)


def _sample_every_nth_key(
    conn: sqlite3.Connection, source: str, key: str, size: int
) -> list[tuple]:
    boundaries = [()]
    while True:
        base_query = f"SELECT {key} FROM {source} WHERE {_build_split(key, boundaries[-1], ())['condition']}"
        boundary_query = f"{base_query} ORDER BY {key} LIMIT 1 OFFSET {size}"
        if not (
            next_boundary := conn.execute(boundary_query, boundaries[-1]).fetchone()
        ):
            return boundaries[1:]
        boundaries.append(next_boundary)


def _build_split(key: str, start: tuple, end: tuple) -> dict[str, str]:
    """Build the predicate and parameters for ``start <= key < end``, omitting empty bounds."""
    bounds = [(">=", start), ("<", end)]
    predicates = [
        f"({key}) {op} ({', '.join('?' * len(value))})" for op, value in bounds if value
    ]
    return {
        "condition": " AND ".join(predicates) or "1",
        "ends": json.dumps(start + end, default=list),
    }
