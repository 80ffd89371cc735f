"""From raw documents to packed training sequences: ``python corpus_pipeline.py DATA OUT``.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns, including extra ones, and keep ``n_chars`` in sync with the text. The
first stage drops null and empty texts, rows with a null in any other column are retained, and every
stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from roadflow.llm.line_dedup import LINE_WORD, dedup_lines
from roadflow.llm.mixing import mix_documents
from roadflow.llm.near_dedup import drop_near_duplicates
from roadflow.llm.packing import pack_documents
from roadflow.llm.quality import evaluate_quality
from roadflow.llm.queries import (
    assign_rotating_schedules,
    resolve_tokenizer_path,
    with_checksums,
)
from roadflow.llm.steps import save_result
from roadflow.llm.tables import (
    read_documents,
    read_trusted_ids,
    phase_from_row_position,
)
from roadflow.session import build_session

N_PHASES = 10
_REQUIRED_COLUMNS = ["doc_id", "text", "source"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted documents."""
    evaluated_df = evaluate_quality(
        _pack_passthrough_columns(docs), read_trusted_ids(spark, sf_dir)
    )
    return _restore_columns(evaluated_df.filter("kept"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents that have no words left as a result."""
    deduped_df = dedup_lines(_pack_passthrough_columns(docs))
    filtered_df = _restore_columns(
        deduped_df.filter((col("n_removed") == 0) | col("text").rlike(LINE_WORD)), docs
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates or duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them for training."""
    mixed_df = mix_documents(
        _pack_passthrough_columns(docs),
        assign_rotating_schedules(docs),
        budget=1.5,
        max_repeats=2,
    )
    return _restore_columns(mixed_df, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, so a document that was sampled twice is packed twice.

    Each row's position in the stored mixing output determines its training ``phase``.
    """
    phase = phase_from_row_position(docs, N_PHASES)
    return with_checksums(pack_documents(docs, resolve_tokenizer_path(), phase=phase))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's output is written and read back, then deleted once the next one is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        return save_result(lambda: stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in a struct to avoid name collisions with operator output."""
    return docs.select(
        *_REQUIRED_COLUMNS, struct("*").dropFields("text").alias("stowed")
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    passthrough = col("stowed")
    return df.select(
        [c if c == "text" else passthrough[c].alias(c) for c in docs.columns]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("out", help="new Parquet folder for the packed pieces")
    paths = parser.parse_args()
    run(build_session("corpus pipeline"), paths.data).write.parquet(paths.out)
