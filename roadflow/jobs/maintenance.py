"""Backfill, merge and compaction jobs for the cell store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.cells import bucket_speed_stats
from roadflow.operators.readings import filter_valid_readings
from roadflow.sources import layouts
from roadflow.sources.cell_store import CellStore
from roadflow.sources.store import IdempotencyKey, Store


def run_backfill(
    readings: DataFrame, cells_path: str, rejected_path: str | None = None
) -> DataFrame:
    """Recompute and overwrite cells from archived readings, and return the store's contents.

    Cells in already compacted hours are written to ``rejected_path``. If it is not set, such cells
    fail the job before anything is written.
    """
    store = CellStore(readings.sparkSession, cells_path)
    rejected_store = (
        Store(readings.sparkSession, rejected_path, layouts.CELLS)
        if rejected_path
        else None
    )
    store.replace_minutes(
        bucket_speed_stats(filter_valid_readings(readings)), rejected_store
    )
    return store.read_all()


def run_merge(readings: DataFrame, cells_path: str, delivery_id: str) -> DataFrame:
    """Add incremental readings to the minute or hourly totals, and return the store's contents.

    The new totals and ``delivery_id`` are committed atomically, so a delivery is applied exactly
    once, even if it is resubmitted or an attempt fails partway through.
    """
    store = CellStore(readings.sparkSession, cells_path)
    store.add(
        bucket_speed_stats(filter_valid_readings(readings)),
        IdempotencyKey(f"delivery {delivery_id}"),
    )
    return store.read_all()


def run_compaction(
    spark: SparkSession, cells_path: str, cutoff: str | datetime
) -> DataFrame:
    """Roll up minute cells for each hour ending by ``cutoff``, and return the store's contents."""
    store = CellStore(spark, cells_path)
    store.fold(cutoff)
    return store.read_all()
