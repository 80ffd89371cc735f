"""Shared test helpers for querying a data folder with DuckDB and comparing results."""

import math
import os
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def query(name: str, *folders: str):
    """Parametrize a test to check a query's ``result`` for each named data folder."""
    return pytest.mark.parametrize(
        ("name", "folder"), [(name, folder) for folder in folders]
    )


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp, defaulting to 12 March 2025 when no date is given."""
    return datetime.fromisoformat(
        f"{text if ' ' in text else '2025-03-12 ' + text}+00:00"
    )


def write_tables(folder, **tables: list[tuple]) -> str:
    """Write the given rows to a data folder as Parquet; omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema such as ``a int, b string``."""
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            column: pa.array([row[index] for row in rows], _ARROW_TYPES[type_name])
            for index, (column, type_name) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python workers."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement over the tables of a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            if os.path.exists(table_path(folder, name)):
                connection.read_parquet(table_path(folder, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def count_scanned_rows(executed_df: DataFrame) -> int:
    """Count the rows output by the scans of an executed plan, which must have no shuffles."""
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(table) == _get_column_types(expected)
    actual_rows, expected_rows = (
        collect_sorted_rows(_timestamps_to_numbers(tbl)) for tbl in (table, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def _timestamps_to_numbers(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to int64, which converts to Python much faster."""
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return pa.table(columns, table.column_names)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list<{normalize_type(dtype.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted


def _sort_key(row: tuple) -> list:
    """Build a sort key that ignores floats and lists; the other values include the row's key."""
    exact_values = [
        None if isinstance(value, (float, list)) else value for value in row
    ]
    return [(value is not None, value) for value in exact_values]
