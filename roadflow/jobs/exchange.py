"""Imports from and exports to other systems."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadflow.operators.hashes import (
    get_latest_cells_from_dump,
    get_latest_forecasts_from_dump,
    parse_hash_rows,
)
from roadflow.operators.models import with_lag_config
from roadflow.sources import layouts
from roadflow.sources.cell_store import CellStore
from roadflow.sources.mllib_models import read_mllib_models
from roadflow.sources.model_store import ModelStore
from roadflow.sources.store import Store


def run_cell_import(
    dump: DataFrame, cells_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert a dump's cells, quarantine its other rows and return the cell store's contents."""
    spark = dump.sparkSession
    non_cell_df = parse_hash_rows(dump).filter("NOT is_cell")
    Store(spark, quarantine_path, layouts.DUMP_QUARANTINE).replace(non_cell_df)
    store = CellStore(spark, cells_path)
    store.replace_minutes(get_latest_cells_from_dump(dump))
    return store.read_all()


def run_forecast_import(dump: DataFrame, forecasts_path: str) -> DataFrame:
    """Upsert a dump's forecasts with a null model version and return all stored forecasts."""
    store = Store(dump.sparkSession, forecasts_path, layouts.FORECASTS)
    store.upsert(
        get_latest_forecasts_from_dump(dump).withColumn("model_version", lit(None))
    )
    return store.read()


def run_model_import(mllib_root: str, neighbours: DataFrame, models_path: str) -> None:
    """Import MLlib models under their existing paths, so that imported model pointers resolve.

    The model directories record no neighbour list; ``neighbours`` supplies those used in training.
    """
    spark = neighbours.sparkSession
    models = read_mllib_models(spark, mllib_root).join(neighbours, "target_id")
    ModelStore(spark, models_path).saved.upsert(with_lag_config(models))


def run_export(hash_rows: DataFrame, export_path: str) -> DataFrame:
    """Overwrite the export with ``hash_rows``, atomically for readers, and return its contents."""
    store = Store(hash_rows.sparkSession, export_path, layouts.HASH_ROWS)
    store.replace(hash_rows)
    return store.read()
