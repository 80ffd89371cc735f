"""Cell store that supports compacting old minute cells into hourly aggregates.

Each compaction commits a cutoff: rows before it are hourly, and rows at or after it are minute
cells. The two granularities therefore never share a key, and jobs can always tell them apart.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from roadflow.functions.clock import HOUR, MINUTE, get_bucket_start, from_epoch
from roadflow.operators.cells import add_to_stored, compact_old_cells
from roadflow.operators.spans import Span, compute_covering_spans
from roadflow.session import cached
from roadflow.sources import layouts
from roadflow.sources.store import IdempotencyKey, Store


class CompactedHoursError(ValueError):
    """Raised when a job needs minute-level data that has been compacted into hourly aggregates."""


class CellStore(Store):
    """Store of minute cells and hourly aggregates. Only hourly rows have ``step_seconds`` set."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, layouts.COMPACTED_CELLS)

    @property
    def folded_before(self) -> datetime | None:
        """The compaction cutoff, or ``None`` if the store has never been compacted into hours."""
        cutoff = self._manifest.closed_before
        return None if cutoff is None else from_epoch(cutoff)

    def read_all(self) -> DataFrame:
        """Read both minute cells and hourly rows, with ``step_seconds`` populated."""
        return self.read().fillna(MINUTE, ["step_seconds"])

    def read_minutes(self, spans: list[Span] | None = None) -> DataFrame:
        """Read all minute cells, or those within ``spans``. Raise if any have been compacted."""
        cutoff = self._manifest.closed_before
        if cutoff is not None and spans is None:
            self._refuse(self.read().filter(self._is_folded()), "read")
        elif cutoff is not None:
            hour_spans = [
                Span(span.start // HOUR * HOUR, min(span.end, cutoff)) for span in spans
            ]
            self._refuse(
                self.read_spans([span for span in hour_spans if span.start < cutoff]),
                "read",
            )
        cells = self.read() if spans is None else self.read_spans(spans)
        return cells.filter(isnull("step_seconds")).drop("step_seconds")

    def replace_minutes(
        self, cells: DataFrame, rejected_store: Store | None = None
    ) -> None:
        """Upsert minute cells.

        A minute's contribution to a compacted hour is no longer known, so it cannot be replaced.
        Such cells go to ``rejected_store``. If none is given, ``CompactedHoursError`` is raised
        and nothing is written.
        """
        self.refresh()
        if self.folded_before:
            if rejected_store:
                rejected_store.upsert(cells.filter(self._is_folded()))
            else:
                self._refuse(cells.filter(self._is_folded()), "replace")
            cells = cells.filter(~self._is_folded())
        self._add_layer(cells.withColumn("step_seconds", lit(None)), None)

    def add(self, increments: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Add increments to their minute cells or compacted hours, once per ``idempotency_key``."""
        self.refresh()
        if self.has(idempotency_key):
            return
        if self.folded_before:
            increments = compact_old_cells(increments, self.folded_before)
        with cached(increments):
            stored = self.read_near(increments, "bucket_ts")
            totals = add_to_stored(*self.in_parts_by_key(increments, stored))
            step_seconds = when(self._is_folded(), HOUR)
            self._add_layer(
                totals.withColumn("step_seconds", step_seconds), idempotency_key
            )

    def fold(self, before: str | datetime) -> None:
        """Atomically compact the hours that ended by ``before`` and drop empty cells.

        Only the affected day partitions are rewritten.
        """
        self.refresh()
        cutoff = max(filter(None, [get_bucket_start(before, HOUR), self.folded_before]))
        needs_compaction = isnull("step_seconds") & (col("bucket_ts") < lit(cutoff))
        affected_cells = self.read().filter(needs_compaction | (col("car_count") == 0))
        days = self.days_within(compute_covering_spans(affected_cells, "bucket_ts"))
        if days or cutoff != self.folded_before:
            compacted_rows = self.in_bounded_parts(
                compact_old_cells(self.read(days), cutoff)
            )
            rewritten_days = self._write_whole_days(compacted_rows, days)
            self._commit(rewritten_days, closed_before=int(cutoff.timestamp()))

    def _is_folded(self) -> Column:
        return col("bucket_ts") < lit(self.folded_before)

    def _refuse(self, compacted_rows: DataFrame, action: str) -> None:
        if not compacted_rows.isEmpty():
            raise CompactedHoursError(
                f"cannot {action} minutes before {self.folded_before:%Y-%m-%d %H:%M:%S}: "
                f"{self._folder.path} has folded them into hours"
            )
