"""Queries that import and export cells, forecasts and model pointers in key-value format."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.exchange import run_cell_import, run_export, run_forecast_import
from roadflow.operators import hashes
from roadflow.operators.models import get_current_entries
from roadflow.plans import shared_sql as sql
from roadflow.plans.workspace import Workspace
from roadflow.session import repartition_small_scan
from roadflow.sources.model_store import ModelStore


def export_cell_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cell store in key-value format and read the export back."""
    workspace = Workspace(spark, data_dir, "cell-export")
    hash_rows = hashes.to_hash_rows(
        repartition_small_scan(workspace.table("minute_cells"))
    )
    return run_export(hash_rows, workspace.path("export"))


EXPORT_CELL_HASHES_SQL = sql.hash_rows_query("minute_cells")


def export_forecast_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored forecasts keyed by time and target, as key-value consumers expect."""
    workspace = Workspace(spark, data_dir, "forecast-export")
    hash_rows = hashes.forecasts_to_hash_rows(workspace.table("stored_forecasts"))
    return run_export(hash_rows, workspace.path("export"))


EXPORT_FORECAST_HASHES_SQL = """
SELECT strftime(as_of, '%Y-%m-%d %H:%M:%S') AS hash_key, target_id AS hash_field,
    arg_max(prediction, as_of) || '.0' AS hash_value
FROM stored_forecasts WHERE prediction IS NOT NULL GROUP BY ALL
"""


def export_model_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the path of each target's current model in key-value format."""
    workspace = Workspace(spark, data_dir, "pointer-export")
    hash_rows = hashes.pointers_to_hash_rows(
        get_current_entries(workspace.table("model_registry"))
    )
    return run_export(hash_rows, workspace.path("export"))


EXPORT_MODEL_POINTERS_SQL = """
SELECT 'model' AS hash_key, target_id AS hash_field,
    arg_max(model_path, model_version) AS hash_value
FROM model_registry GROUP BY target_id
"""


def import_cell_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cells in overlapping dumps and import them into a new cell store."""
    workspace = Workspace(spark, data_dir, "cell-import")
    paths = workspace.path("cells"), workspace.path("quarantine")
    return run_cell_import(workspace.table("cell_dump"), *paths).drop("step_seconds")


IMPORT_CELL_DUMP_SQL = """
WITH parsed AS (
    SELECT hash_key[10:] AS monitor_id, hash_key[:8] || hash_field AS minute_text,
        try_strptime(minute_text, '%Y%m%d%H%M') AS minute,
        try_cast(split_part(hash_value, '-', 1) AS BIGINT) AS speed_sum,
        try_cast(split_part(hash_value, '-', 2) AS BIGINT) AS car_count, dumped_at
    FROM cell_dump
    WHERE regexp_full_match(hash_key, '(?s)[0-9]{8}_.+')
        AND regexp_full_match(hash_value, '[0-9]+-[0-9]+')
)
SELECT monitor_id, minute::TIMESTAMPTZ AS bucket_ts, speed_sum, car_count FROM parsed
WHERE strftime(minute, '%Y%m%d%H%M') = minute_text AND year(minute) > 0
    AND speed_sum IS NOT NULL AND car_count IS NOT NULL
QUALIFY car_count > 0 AND 1 = row_number() OVER (
    PARTITION BY monitor_id, minute ORDER BY dumped_at DESC, car_count DESC, speed_sum DESC
)
"""


def import_forecast_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the forecasts contained in the cell dumps into a new forecast store."""
    workspace = Workspace(spark, data_dir, "forecast-import")
    stored_forecasts = run_forecast_import(
        workspace.table("cell_dump"), workspace.path("forecasts")
    )
    return stored_forecasts.drop("model_version")


IMPORT_FORECAST_DUMP_SQL = """
SELECT hash_field AS target_id, parsed::TIMESTAMPTZ AS as_of,
    try_cast(hash_value AS DOUBLE)::INTEGER AS prediction
FROM (SELECT *, try_strptime(hash_key, '%Y-%m-%d %H:%M:%S') AS parsed FROM cell_dump)
WHERE strftime(parsed, '%Y-%m-%d %H:%M:%S') = hash_key AND year(parsed) > 0
    AND regexp_full_match(hash_value, '(10|[0-9])[.]0')
QUALIFY 1 = row_number() OVER (
    PARTITION BY hash_field, hash_key ORDER BY dumped_at DESC, prediction DESC
)
"""


def import_model_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a model registry from the model pointers in the dumps."""
    workspace = Workspace(spark, data_dir, "pointer-import")
    store = ModelStore(spark, workspace.path("models"))
    store.register_models(
        hashes.get_model_pointers_from_dump(workspace.table("cell_dump"))
    )
    return store.entries()


IMPORT_MODEL_POINTERS_SQL = """
SELECT hash_field AS target_id, right(hash_value, 14) AS model_version,
    arg_max(hash_value, (dumped_at, hash_value)) AS model_path
FROM cell_dump
WHERE hash_key = 'model' AND regexp_full_match(hash_value, '(?s).*_[0-9]{14}') GROUP BY ALL
"""
