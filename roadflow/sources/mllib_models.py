"""Read classifiers saved by Spark's RDD-based MLlib API, one directory per model."""

from pyspark.ml.functions import vector_to_array
from pyspark.mllib.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, regexp_extract
from pyspark.sql.types import StructType

from roadflow.functions.speed import MAX_LEVEL

_FOLDER_NAME_PATTERN = r"(?s)\A(.+)_([0-9]{14})\z"


def read_mllib_models(spark: SparkSession, root: str) -> DataFrame:
    """Read the models in ``<root>/<target>_<version>`` in a single scan, one row per model.

    Models must have one class per level and no intercept. MLlib uses level 0 as the reference
    class and stores no weights for it, so a row of zeros is prepended for that level.
    """
    root = root.rstrip("/")
    weights_df = spark.read.schema(StructType().add("weights", VectorUDT())).parquet(
        f"{root}/*/data"
    )
    folder = expr(
        "url_decode(replace(split_part(_metadata.file_path, '/', -3), '+', '%2B'))"
    )
    n_features = f"int(array_size(flat) / {MAX_LEVEL})"
    matrix = f"transform(sequence(0, {MAX_LEVEL - 1}), n -> slice(flat, n * {n_features} + 1, {n_features}))"
    return (
        weights_df.select(
            folder.alias("folder"), vector_to_array(col("weights")).alias("flat")
        )
        .filter(col("folder").rlike(_FOLDER_NAME_PATTERN))
        .select(
            concat(lit(f"{root}/"), "folder").alias("model_path"),
            regexp_extract("folder", _FOLDER_NAME_PATTERN, 1).alias("target_id"),
            regexp_extract("folder", _FOLDER_NAME_PATTERN, 2).alias("model_version"),
            expr(f"array_prepend({matrix}, array_repeat(0D, {n_features})) AS weights"),
        )
    )
