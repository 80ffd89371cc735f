"""Column expressions and row keys shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    xxhash64,
)

from roadflow.functions.columns import ColumnOrName, to_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

# Key columns added by ``wrap_with_row_key``. Rows that match on both are duplicates.
ROW_KEY = ["id", "variant"]


def coalesce_text(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(to_column(text), lit(""))


def sort_id() -> Column:
    """Return ``doc_id`` as a non-null numeric sort key that orders null ids last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ID))


def split_words(text: ColumnOrName = "text") -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(coalesce_text(text), lit(WORD_PATTERN), 0)


def word_ngrams(words: Column, size: int) -> Column:
    """Return all n-grams of ``size`` words, as structs with fields ``w0``, ``w1`` and so on.

    Shorter input produces one n-gram padded with trailing nulls, and empty input produces none.
    """
    n_ngrams = greatest(F.size(words) - (size - 1), lit(1))
    return arrays_zip(
        *(F.slice(words, i + 1, n_ngrams).alias(f"w{i}") for i in range(size))
    )


def ngram_text(ngram: Column, size: int) -> Column:
    """Join the words of an n-gram from ``word_ngrams`` with spaces."""
    return concat_ws(" ", *(ngram[f"w{i}"] for i in range(size)))


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if array lambdas use it."""
    return transform(array(value), lambda computed: func(computed))[0]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct to avoid name collisions, and add its ``ROW_KEY``."""
    wrapped_df = docs.select(struct("*").alias("row"), sort_id().alias("id"))
    other_columns = to_json(col("row").dropFields("text"), {"timeZone": "UTC"})
    return wrapped_df.withColumn("variant", xxhash64("row.text", other_columns))


def unwrap_rows(wrapped_df: DataFrame, **results: ColumnOrName) -> DataFrame:
    """Undo ``wrap_with_row_key`` and add ``results``, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    columns |= {name: to_column(value).alias(name) for name, value in results.items()}
    return wrapped_df.select(*columns.values())
