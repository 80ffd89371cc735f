"""Predefined queries that run the corpus operators on the text tables in a data directory."""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    expr,
    lit,
    row_number,
    sha2,
)

from roadflow.llm import spans
from roadflow.llm.chat import format_conversations
from roadflow.llm.credential_parts import STRONG_ROLES
from roadflow.llm.credentials import find_secrets
from roadflow.llm.fingerprints import fingerprint_documents, find_near_fingerprints
from roadflow.llm.identifiers import KINDS
from roadflow.llm.line_dedup import dedup_lines
from roadflow.llm.mixing import plan_mix
from roadflow.llm.near_dedup import group_near_duplicates
from roadflow.llm.packing import decode_ids, pack_documents
from roadflow.llm.personal_data import find_personal_data
from roadflow.llm.quality import evaluate_quality
from roadflow.llm.simhash import to_hex
from roadflow.llm.steps import save
from roadflow.llm.substring_dedup import remove_repeated_substrings
from roadflow.llm.tables import read_documents, read_table, read_trusted_ids

TOKENIZER_FILE = "byte_bpe_50k.json"

# Weights at the start, middle and end of training. Their means are 3, 1 and 2: the highest-weighted
# sources ramp up, the lowest-weighted ramp down, and the others peak halfway.
ROTATING_SCHEDULES = [[2.0, 3.0, 4.0], [1.5, 1.0, 0.5], [1.5, 2.5, 1.5]]


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and a hash of the rest."""
    deduped = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect addresses, card and phone numbers in each document by format and learned context."""
    detections = find_personal_data(read_documents(spark, data_dir, "doc_id", "text"))
    return _build_span_report(
        detections, KINDS, F.filter("spans", lambda span: span["is_seed"])
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its score against trusted documents, and its ``kept`` flag."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    return evaluate_quality(docs, read_trusted_ids(spark, data_dir)).drop("text")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and mark the spans to train on."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def near_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weighted SimHash and other fingerprints within Hamming distance 3."""
    fingerprints = save(
        fingerprint_documents(read_documents(spark, data_dir, "doc_id", "text"))
    )
    return fingerprints.join(
        save(find_near_fingerprints(fingerprints)), "fingerprint", "left"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at Hamming distance 2."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    groups = group_near_duplicates(docs, shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keys and passwords in each document, along with their accounts and hosts."""
    detections = find_secrets(read_documents(spark, data_dir, "doc_id", "text"))
    return _build_span_report(
        detections, list(STRONG_ROLES), F.filter("spans", lambda s: s["is_strong"])
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return dedup_lines(read_documents(spark, data_dir, "doc_id", "text"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document, in training order, for a 150% corpus budget."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "source")
    plan = plan_mix(docs, assign_rotating_schedules(docs), budget=1.5, max_repeats=2)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed sequences of 512, 1024 and 2048 tokens."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    return with_checksums(pack_documents(docs, resolve_tokenizer_path())).drop("ids")


def assign_rotating_schedules(docs: DataFrame) -> DataFrame:
    """Assign ``ROTATING_SCHEDULES`` to sources round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = lit(ROTATING_SCHEDULES)[source_index % len(ROTATING_SCHEDULES)]
    return docs.select("source").distinct().withColumn("weights", weights)


def resolve_tokenizer_path(directory: str | None = None) -> str:
    """Return the default tokenizer's path in ``directory``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed chunks so that a data loader can verify the decoded token ids."""

    @arrow_udf("long")
    def crc32(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        decoded = map(decode_ids, ids.to_pylist(), lengths.to_pylist())
        return pa.array(map(zlib.crc32, decoded), pa.int64())

    checksum = crc32("ids", "length").alias("ids_crc32")
    return chunks.select(
        *(checksum if name == "ids" else name for name in chunks.columns), "ids"
    )


def _build_span_report(
    detections: DataFrame, kinds: list[str], format_matches: Column
) -> DataFrame:
    """Report per-kind counts and a digest of the format-matched spans, plus all spans as text."""
    count_exprs = [
        f"bigint(size(filter(base, span -> span.kind = '{k}'))) AS n_{k}" for k in kinds
    ]
    return detections.withColumn("base", format_matches).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(spans.format_spans(col("base")), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )
