"""Single-pass span extraction from text, and helpers for sorting and formatting spans.

A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from roadflow.llm.documents import coalesce_text
from roadflow.llm.steps import save


def scan_texts(
    docs: DataFrame, matcher: Callable[[str], Iterable[tuple]], fields: str
) -> DataFrame:
    """Scan each text and materialize its ``doc_id``, matches (``found``) and unique ``row_no``."""
    matches_ddl = f"array<struct<{fields}>>"
    arrow_type = to_arrow_type(DataType.fromDDL(matches_ddl))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = pa.array(
                [list(matcher(text.as_py())) for text in batch["text"]], arrow_type
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "found": matches})

    texts = docs.select(col("doc_id").cast("long"), coalesce_text().alias("text"))
    scanned = texts.mapInArrow(scan_batches, f"doc_id long, found {matches_ddl}")
    return save(scanned.withColumn("row_no", monotonically_increasing_id()))


def sort_spans(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    """Sort spans by the columns that ``key`` returns for each span."""

    def with_sort_keys(span: Column) -> Column:
        sort_keys = [value.alias(f"key{i}") for i, value in enumerate(key(span))]
        return struct(*sort_keys, span.alias("span"))

    return sort_array(transform(spans, with_sort_keys))["span"]


def kind_rank(kinds: list[str], span: Column) -> Column:
    """Return the 1-based position of a span's kind in ``kinds``."""
    return array_position(lit(kinds), span["kind"])


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")
