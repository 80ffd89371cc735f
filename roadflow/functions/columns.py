"""Small helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once per row and binds it to ``name`` within ``body``.

    Spark does not eliminate common subexpressions inside array lambdas or conditional branches,
    so an expensive expression there would otherwise be recomputed at every use.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters can reference without recomputing it.

    Predicate pushdown moves a filter below a plain projection and inlines the expression.
    Exploding a single-element array blocks this without changing the rows.
    """
    return df.withColumn(name, explode(array(value)))
