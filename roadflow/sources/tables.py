"""Readers for the input tables and for the cell store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.operators.hashes import from_hash_rows
from roadflow.operators.spans import Span, timestamp_in_spans
from roadflow.sources import layouts
from roadflow.sources.cell_store import CellStore
from roadflow.sources.store import Store


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, either a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream.

    The name is wrapped in a glob because the file stream source otherwise rejects a single file.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def read_cells(
    spark: SparkSession, path: str, spans: list[Span] | None = None
) -> DataFrame:
    """Read minute cells from a cell store, a key-value store or a plain Parquet table.

    Filters to ``spans`` if given. Requesting minutes that have been rolled up raises an error.
    """
    if not Store.exists(spark, path):
        cells = spark.read.schema(schemas.CELLS).parquet(path)
        return (
            cells
            if spans is None
            else cells.filter(timestamp_in_spans("bucket_ts", spans))
        )
    hash_store = Store(spark, path, layouts.HASH_ROWS)
    if hash_store.holds(layouts.HASH_ROWS):
        return from_hash_rows(
            hash_store.read() if spans is None else hash_store.read_spans(spans)
        )
    return CellStore(spark, path).read_minutes(spans)


def read_stats(
    spark: SparkSession,
    path: str,
    start: str | datetime,
    end: str | datetime,
    monitors: DataFrame | None = None,
) -> DataFrame:
    """Read the cells in ``[start, end)``, optionally filtered to ``monitors``."""
    cells = read_cells(spark, path, [Span.between(start, end)])
    return (
        cells if monitors is None else cells.join(monitors, "monitor_id", "left_semi")
    )
