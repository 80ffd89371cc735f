"""The key-value format used to serve and dump cells, forecasts and model pointers.

All three share one key space of ``(hash_key, hash_field, hash_value)`` rows:

=============  =======================  ==========  ===============================
Entry          Key                      Field       Value
=============  =======================  ==========  ===============================
cell           ``yyyyMMdd_<monitor>``   ``HHmm``    ``<speed sum>-<vehicles>``
forecast       ``yyyy-MM-dd HH:mm:ss``  target      the level, like ``4.0``
model pointer  ``model``                target      a path ending in ``_<version>``
=============  =======================  ==========  ===============================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    isnotnull,
    lit,
    max_by,
    regexp_extract,
    struct,
    substr,
    substring_index,
    when,
)

from roadflow.functions.clock import format_utc, format_utc_minute, parse_utc, utc_day
from roadflow.functions.columns import with_pushdown_barrier
from roadflow.operators.cells import CELL_KEY, drop_empty_cells

MODEL_POINTER_KEY = "model"


def to_hash_rows(cells: DataFrame) -> DataFrame:
    """Convert non-empty cells to key-value rows."""
    day = date_format(utc_day("bucket_ts"), "yyyyMMdd")
    return drop_empty_cells(cells).select(
        concat_ws("_", day, "monitor_id").alias("hash_key"),
        format_utc_minute("bucket_ts").alias("hash_field"),
        concat_ws("-", "speed_sum", "car_count").alias("hash_value"),
    )


def cell_time() -> Column:
    """Parse a cell's minute timestamp from its hash key and field; null if invalid."""
    key = col("hash_key")
    field = col("hash_field")
    date = concat_ws("-", key.substr(1, 4), key.substr(5, 2), key.substr(7, 2))
    time = concat_ws(":", field.substr(1, 2), field.substr(3, 2), lit("00"))
    return parse_utc(concat_ws(" ", date, time))


def parse_hash_rows(hash_rows: DataFrame) -> DataFrame:
    """Add the parsed cell columns and ``is_cell``, true if the row is a well-formed cell."""
    key = col("hash_key")
    field = col("hash_field")
    value = col("hash_value")
    matches_cell_format = (
        key.rlike(r"(?s)\A[0-9]{8}_.")
        & field.rlike(r"\A[0-9]{4}\z")
        & value.rlike(r"\A[0-9]+-[0-9]+\z")
    )
    cell = struct(
        substr(key, lit(10)).alias("monitor_id"),
        cell_time().alias("bucket_ts"),
        substring_index(value, "-", 1).try_cast("long").alias("speed_sum"),
        substring_index(value, "-", -1).try_cast("long").alias("car_count"),
    )
    parsed = with_pushdown_barrier(hash_rows, "cell", when(matches_cell_format, cell))
    is_cell = isnotnull("bucket_ts") & isnotnull("speed_sum") & isnotnull("car_count")
    return parsed.select(*hash_rows.columns, "cell.*").withColumn("is_cell", is_cell)


def from_hash_rows(hash_rows: DataFrame) -> DataFrame:
    """Extract cells from key-value rows, preserving extra columns such as the dump timestamp."""
    cells = parse_hash_rows(hash_rows).filter("is_cell")
    return cells.drop("hash_key", "hash_field", "hash_value", "is_cell")


def get_latest_cells_from_dump(dump: DataFrame) -> DataFrame:
    """Deduplicate overlapping dumps to one cell per monitor and minute.

    Selects the cell from the latest dump, breaking ties by highest ``car_count``, then
    ``speed_sum``. If the selected cell is empty, it is dropped.
    """
    latest = F.max(struct("dumped_at", "car_count", "speed_sum")).alias("winner")
    latest_cells = from_hash_rows(dump).groupBy(CELL_KEY).agg(latest)
    return drop_empty_cells(
        latest_cells.select(*CELL_KEY, "winner.speed_sum", "winner.car_count")
    )


def forecasts_to_hash_rows(forecasts: DataFrame) -> DataFrame:
    """Convert the latest non-null prediction per target and second to a key-value row."""
    hash_key = format_utc("as_of", "yyyy-MM-dd ", ":").alias("hash_key")
    return (
        forecasts.dropna(subset="prediction")
        .groupBy(hash_key, col("target_id").alias("hash_field"))
        .agg(
            max_by("prediction", "as_of")
            .cast("double")
            .cast("string")
            .alias("hash_value")
        )
    )


def get_latest_forecasts_from_dump(dump: DataFrame) -> DataFrame:
    """Return the latest dumped forecast per target and time, breaking ties by highest level."""
    forecasts = dump.filter(col("hash_value").rlike(r"\A(?:10|[0-9])\.0\z")).select(
        col("hash_field").alias("target_id"),
        parse_utc("hash_key").alias("as_of"),
        substring_index("hash_value", ".", 1).try_cast("int").alias("prediction"),
        "dumped_at",
    )
    return (
        forecasts.filter(col("as_of").isNotNull())
        .groupBy("target_id", "as_of")
        .agg(F.max(struct("dumped_at", "prediction"))["prediction"].alias("prediction"))
    )


def pointers_to_hash_rows(entries: DataFrame) -> DataFrame:
    """Convert each target's current registry entry to a key-value row."""
    return entries.select(
        lit(MODEL_POINTER_KEY).alias("hash_key"),
        col("target_id").alias("hash_field"),
        col("model_path").alias("hash_value"),
    )


def get_model_pointers_from_dump(dump: DataFrame) -> DataFrame:
    """Extract one registry entry per target and model version from dumps."""
    version = regexp_extract("hash_value", r"_([0-9]{14})\z", 1)
    return (
        dump.filter((col("hash_key") == MODEL_POINTER_KEY) & (version != ""))
        .groupBy(col("hash_field").alias("target_id"), version.alias("model_version"))
        .agg(F.max(struct("dumped_at", "hash_value"))["hash_value"].alias("model_path"))
    )
