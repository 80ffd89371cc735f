"""Time spans for pruning day partitions and row groups on read."""

import math
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from roadflow.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    QUARTER_HOUR,
    to_bucket_index,
    utc,
)

# The largest epoch second that a timestamp can represent.
MAX_EPOCH_SECOND = (2**63 - 1) // MICROS_PER_SECOND

# Fall back to a coarser granularity when the rows occupy more periods than this.
_MAX_PERIODS = 1_000


class Span(NamedTuple):
    """A half-open interval ``[start, end)`` in epoch seconds."""

    start: int
    end: int

    @classmethod
    def between(cls, start: str | datetime, end: str | datetime) -> "Span":
        return cls(math.ceil(utc(start).timestamp()), math.ceil(utc(end).timestamp()))

    @classmethod
    def since(cls, start: int) -> "Span":
        return cls(start, MAX_EPOCH_SECOND)

    @classmethod
    def of_day(cls, day: str) -> "Span":
        """Return the span of a UTC date. Accepts any year, since a faulty clock can report any."""
        start = int(np.datetime64(day, "s").astype("int64"))
        return cls(start, start + DAY)

    def overlaps(self, other: "Span") -> bool:
        return self.start < other.end and other.start < self.end


def timestamp_in_spans(time_col: str, spans: list[Span]) -> Column:
    """Check that a timestamp column is in any span. The predicate pushes down to Parquet scans."""
    predicates = [
        (col(time_col) >= timestamp_seconds(lit(span.start)))
        & (col(time_col) < timestamp_seconds(lit(span.end)))
        for span in spans
    ]
    return reduce(or_, predicates, lit(False))


def epoch_second_in_spans(epoch_second: Column, spans: list[Span]) -> Column:
    """Like :func:`timestamp_in_spans`, for a column of integer epoch seconds."""
    predicates = [
        (epoch_second >= span.start) & (epoch_second < span.end) for span in spans
    ]
    return reduce(or_, predicates, lit(False))


def compute_covering_spans(
    df: DataFrame, time_col: str, before: int = 0, after: int = 0, max_spans: int = 16
) -> list[Span]:
    """Return spans covering the minutes in ``df``, padded by ``before`` and ``after`` minutes.

    One range is collected per quarter hour, so that a late row or a bad timestamp does not pull in
    all the time in between. Ranges are then merged across all but the widest gaps, leaving at most
    ``max_spans`` to keep the filter short.
    """
    timestamped = df.filter(col(time_col).isNotNull())
    bound_aggs = [
        F.min(to_bucket_index(time_col)).alias("first"),
        F.max(to_bucket_index(time_col)).alias("last"),
    ]
    for period in (QUARTER_HOUR, DAY):
        periods = timestamped.groupBy(to_bucket_index(time_col, period)).agg(
            *bound_aggs
        )
        if (
            len(bounds := periods.orderBy("first").take(_MAX_PERIODS + 1))
            <= _MAX_PERIODS
        ):
            break
    else:
        bounds = timestamped.agg(*bound_aggs).collect()
    if not bounds:
        return []
    starts = sorted((row.first - before) * MINUTE for row in bounds)
    ends = sorted((row.last + after + 1) * MINUTE for row in bounds)
    gaps = [Span(end, start) for end, start in zip(ends, starts[1:]) if end < start]
    widest_gaps = sorted(gaps, key=lambda gap: gap.start - gap.end)[: max_spans - 1]
    endpoints = sorted(
        [starts[0], *(point for gap in widest_gaps for point in gap), ends[-1]]
    )
    return [Span(start, end) for start, end in zip(endpoints[::2], endpoints[1::2])]
