"""Readers for the text tables in a data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, struct

from roadflow.sources.files import Folder
from roadflow.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Spark's minimum input split size. Far less text than this is enough to keep a core busy.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one text table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the documents, optionally only ``columns``. Repartition small tables across cores."""
    docs = read_table(spark, data_dir, "documents").select(*columns or "*")
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = Folder(spark, table_path(data_dir, "documents")).size("")
    return docs.repartition(n_cores) if n_bytes < n_cores * _MIN_SPLIT_BYTES else docs


def phase_from_row_position(df: DataFrame, n_phases: int) -> Column:
    """Return each row's phase by splitting a sorted Parquet table into ``n_phases`` equal ranges.

    Spark reads files in arbitrary order, so the write order is recovered from file names and row
    indices. Only the phase boundaries are collected, and the data rows are not shuffled. Rows that
    are not read directly from such a table have no ordering and are all assigned to phase 0.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        file_name = metadata["file_name"]
        row_index = metadata["row_index"]
        positions = df.select(file_name.alias("name"), row_index.alias("row_no"))
    except AnalysisException:
        return lit(0)

    # File numbers are only padded to five digits, so longer names must sort later.
    file_order = Window.orderBy(length("name"), "name")
    boundaries = (
        positions.groupBy("name")
        .agg((F.max("row_no") + 1).alias("n_rows"))
        .withColumn("before", F.sum("n_rows").over(file_order) - col("n_rows"))
        .withColumn("total", F.sum("n_rows").over(Window.partitionBy()))
        .withColumn("phase", expr(f"explode(sequence(1, {n_phases}))"))
        .withColumn("row_no", expr(f"total * phase div {n_phases} - before"))
        .filter("row_no >= 0 AND row_no < n_rows")
    )

    def sort_key(name: Column, index: Column) -> Column:
        return struct(length(name), name, index).cast(
            "struct<a: int, b: string, c: long>"
        )

    starts = [sort_key(lit(row.name), lit(row.row_no)) for row in boundaries.collect()]
    return sum(
        ((sort_key(file_name, row_index) >= start).cast("int") for start in starts),
        lit(0),
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents that are labelled high quality and not flagged as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")
