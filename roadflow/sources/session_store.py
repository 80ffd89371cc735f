"""The store of reporting sessions, partitioned by session end time."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.spans import Span, compute_covering_spans
from roadflow.sources import layouts
from roadflow.sources.store import Store


class SessionStore(Store):
    """Looks up sessions near given timestamps without scanning the history between them."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, layouts.SESSIONS)
        self._longest = self._measured_version = 0

    def read_touching(self, partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
        """Read a superset of the sessions within ``gap_seconds`` of ``partial_sessions``.

        Each partial session must last at most ``gap_seconds``. The maximum stored session duration
        bounds how much later a matching session can end, so input from a clock that is years
        behind adds only a short span to the scan rather than all the history since.
        """
        spans = compute_covering_spans(partial_sessions, "first_ts")
        lookahead = 2 * gap_seconds + self._longest_seconds() if len(spans) > 1 else 0
        older_spans = [
            Span(span.start - gap_seconds, span.end + lookahead) for span in spans[:-1]
        ]
        open_ended_spans = [Span.since(span.start - gap_seconds) for span in spans[-1:]]
        return self.read_spans(older_spans + open_ended_spans)

    def _longest_seconds(self) -> int:
        """Return an upper bound on session duration, updated incrementally after one full scan."""
        if self._measured_version != self.version:
            max_expr = "max(unix_seconds(last_ts) - unix_seconds(first_ts)) + 1"
            duration = (
                self.read_changed_since(self._measured_version)
                .selectExpr(max_expr)
                .first()[0]
            )
            self._longest, self._measured_version = (
                max(self._longest, duration or 0),
                self.version,
            )
        return self._longest
