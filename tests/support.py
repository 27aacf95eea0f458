"""Test helpers for writing small extracts and comparing Spark results with DuckDB's."""

import math
import threading
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.crosscheck import duckdb_statement, with_common_ctes
from starloom.model.shops import EXTRACT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
}


def write_extracts(data_dir, tables):
    """Write all extracts from lists of dicts. Missing tables are empty; missing values are null."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in EXTRACT_SCHEMAS.items():
        fields = (column.split() for column in schema_ddl.split(","))
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_extracts(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in EXTRACT_SCHEMAS
    }


def run_duckdb(data_dir, statement, table_names=EXTRACT_SCHEMAS):
    """Run a SQL statement against a directory of extracts and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in table_names:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return conn.sql(statement).to_arrow_table()


def query_reference_rows(data_dir, query):
    """Run a DuckDB query with the common CTEs available and return its sorted rows."""
    return collect_sorted_rows(run_duckdb(data_dir, with_common_ctes(query)))


def get_reference_sql(job):
    """Return the reference SQL stored in the job's package under the job's name."""
    return duckdb_statement(job.__module__.rpartition(".")[0], job.__name__)


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if value is None:
        return 0, 0
    return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)


def assert_frames_equal(result, expected, tolerance=1e-12):
    """Assert equal column names, types and unordered rows, with a relative tolerance for floats."""

    def approx_if_float(value):
        return (
            pytest.approx(value, tolerance, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(map(approx_if_float, expected_row))
    assert actual.num_rows == expected.num_rows


def assert_contiguous_keys(keys, start=1):
    assert sorted(keys) == list(range(start, start + len(keys)))


def get_executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output whenever a Spark job starts."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    seen_job_ids = set()
    stop_event = threading.Event()

    def drop_shuffle_output_on_new_jobs():
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                seen_job_ids.update(new_job_ids)

    fault_injector = threading.Thread(target=drop_shuffle_output_on_new_jobs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
    stages = (
        status_tracker.getStageInfo(s)
        for job_id in seen_job_ids
        for s in status_tracker.getJobInfo(job_id).stageIds
    )
    assert any(
        stage and stage.currentAttemptId > 0 for stage in stages
    ), "nothing was retried"
