"""Parquet tables partitioned by UTC day, with atomic upserts.

Plain Parquet has no MERGE, and overwriting a partition in place loses data if the job fails midway.
Every write therefore goes to a new directory, ``data/layer=<id>/day=<date>``, and is committed only
once a small manifest in ``_manifests`` references it. Upserts write only the changed rows; layers
are merged on read, with newer layers overriding older ones by key.

Jobs that write to different days, such as ingest and compaction, can share a store. A job deletes
only superseded layers that it wrote itself; :meth:`Store.unused_folders` lists those of other jobs.
"""

import json
import time
from bisect import bisect_left
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    assert_true,
    col,
    desc,
    expr,
    lit,
    nvl,
    row_number,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import StructType

from roadflow.functions.clock import utc_day
from roadflow.operators.skew import hint_sort_merge
from roadflow.operators.spans import Span, compute_covering_spans, epoch_second_in_spans
from roadflow.session import get_cpu_partition_count, get_partition_count_for_rows
from roadflow.sources.files import Folder

# This many layers of one tier are compacted into one layer of the next, keeping the layers per day
# logarithmic in the number of upserts. A layer from a full-day overwrite is never compacted.
LAYERS_PER_FOLD = 8
WHOLE_DAY_TIER = -1

# Rows compress to 1-2 bytes, so changes of this size can already hold up to a million keys.
MAX_BROADCAST_BYTES = 2**20

# Superseded layers are retained this long so that in-flight reads can finish.
RETENTION_SECONDS = 3_600

# Target partition size for large tables, because each task sorts the rows it writes or joins.
ROWS_PER_WRITE_TASK = 1_000_000

# Rows are sorted by time, so Parquet's page index lets a read of a few minutes skip most of a file.
_ROWS_PER_PAGE = 2_000

_UNDATED = "all"


@dataclass(frozen=True)
class Layout:
    """The schema, primary key, partitioning timestamp and file format of a store.

    ``key`` uniquely identifies a row; without one the store is append-only. ``time`` names or
    computes the timestamp used for partitioning, and must be determined by the key.
    """

    schema: str
    key: tuple[str, ...] = ()
    time: str | Callable[[], Column] | None = None
    format: str = "parquet"

    def row_time(self) -> Column:
        return (
            self.time() if callable(self.time) else expr(self.time or "timestamp(NULL)")
        )


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a write by ``source`` and ``sequence`` number so that it is applied only once."""

    source: str
    sequence: int = 0


@dataclass
class _Manifest:
    """Each day's ``[layer, tier]`` pairs, oldest first, and each source's last committed sequence.

    ``key`` identifies the layout for readers. Rows before ``closed_before`` have been rolled up.
    """

    version: int = 0
    days: dict[str, list] = field(default_factory=dict)
    receipts: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    closed_before: int | None = None


class Store:
    """A snapshot of the store at ``path``, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._fields = StructType.fromDDL(layout.schema).fields
        self.columns = [column.name for column in self._fields]
        self._folder = Folder(spark, path)
        if set(self._folder.children()) - {"data", "_manifests"}:
            raise ValueError(f"{path} holds files, but is not a store")
        # For each layer and day written by this instance, when it was first found unreferenced.
        self._unused_since: dict[str, dict[str, float | None]] = {}
        self._manifest = _Manifest()
        self.refresh()

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a store exists at ``path``."""
        return Folder(spark, path).exists("_manifests")

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other writers."""
        self._manifest = self._latest_manifest()

    def holds(self, layout: Layout) -> bool:
        """Return whether the store was written with the primary key of ``layout``."""
        return tuple(self._manifest.key) == layout.key

    @property
    def days(self) -> list[str]:
        """The UTC dates of the stored partitions, as ``yyyy-MM-dd``."""
        return sorted(self._manifest.days)

    @property
    def version(self) -> int:
        """The manifest version, incremented on every commit."""
        return self._manifest.version

    def days_within(self, spans: list[Span]) -> list[str]:
        """Return the stored days that overlap any of the spans."""
        dates = [day for day in self.days if day[-1].isdigit()]
        return [day for day in dates if any(map(Span.of_day(day).overlaps, spans))]

    def has(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether the write with this idempotency key has already been committed."""
        return (
            self._manifest.receipts.get(idempotency_key.source, -1)
            >= idempotency_key.sequence
        )

    def read(self, days: list[str] | None = None) -> DataFrame:
        """Read the current rows. If ``days`` is given, only those partitions are scanned."""
        stored = self._manifest.days
        selected = (
            stored
            if days is None
            else {day: stored[day] for day in days if day in stored}
        )
        return _drop_tombstones(self._merge(selected))

    def read_spans(self, spans: list[Span]) -> DataFrame:
        """Read the rows whose timestamp falls within any of the spans."""
        days = {day: self._manifest.days[day] for day in self.days_within(spans)}
        # The first filter is pushed down. The second handles older layers without epoch_second.
        epoch_second = col("epoch_second")
        pushdown_filter = (
            epoch_second_in_spans(epoch_second, spans) | epoch_second.isNull()
        )
        exact_filter = epoch_second_in_spans(
            nvl(epoch_second, unix_seconds(self.layout.row_time())), spans
        )
        return _drop_tombstones(self._merge(days, pushdown_filter & exact_filter))

    def read_changed_since(self, version: int) -> DataFrame:
        """Read a superset of the current rows written by commits after ``version``."""
        previous_layers = self._manifest_at(version).days if version else {}
        new_layers = {
            day: [
                layer for layer in layers if layer not in previous_layers.get(day, [])
            ]
            for day, layers in self._manifest.days.items()
        }
        return _drop_tombstones(self._merge(new_layers))

    def stream_versions(self) -> DataFrame:
        """Stream the ``version`` of every commit, starting from the first."""
        reader = self.spark.readStream.schema("version bigint")
        return reader.json(f"{self._folder.path}/_manifests/*.json")

    def read_near(
        self, df: DataFrame, ts_col: str, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Read at least the rows from ``before`` to ``after`` minutes around any row of ``df``."""
        if not self.days:
            return self.read()
        return self.read_spans(compute_covering_spans(df, ts_col, before, after))

    def replace(self, df: DataFrame, days: list[str] | None = None) -> None:
        """Overwrite the whole store, or only the given day partitions, with ``df``."""
        self._commit(self._write_whole_days(df, days))

    def load(self, df: DataFrame) -> None:
        """Overwrite the whole store with a persisted table of any size."""
        self.replace(self.in_bounded_parts(df))

    def upsert(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> DataFrame:
        """Upsert ``df`` by primary key. Keys must be unique within ``df``.

        A true value in the optional ``withdrawn`` column is a tombstone that deletes the key.
        Read-modify-write updates need an ``idempotency_key``: the write is then skipped if already
        committed, and rejected if its partitions have changed since the read. Returns the written
        rows so that callers can reuse them without recomputation.
        """
        if idempotency_key is None:
            self.refresh()
        if (cutoff := self._manifest.closed_before) is not None:
            is_open = unix_seconds(self.layout.row_time()) >= cutoff
            df = df.filter(
                assert_true(is_open, "a row lies in the closed period").isNull()
            )
        return self._add_layer(df, idempotency_key)

    def reclaim(self, retention_seconds: float = 0) -> None:
        """Delete data this instance wrote that has been unreferenced for ``retention_seconds``."""
        now = time.monotonic()
        stored = self._latest_manifest().days
        for layer, days in list(self._unused_since.items()):
            for day, unused_since in list(days.items()):
                if unused_since is None and all(
                    layer != name for name, _ in stored.get(day, [])
                ):
                    unused_since = days[day] = now
                if unused_since is not None and now - unused_since >= retention_seconds:
                    self._folder.discard(_layer_name(layer), f"day={day}")
                    del days[day]
            if not days:
                self._folder.discard(_layer_name(layer))
                del self._unused_since[layer]

    def unused_folders(self) -> list[str]:
        """List unreferenced directories. Keep recent ones, as running jobs may still use them."""
        used = {
            (day, layer)
            for day, layers in self._manifest.days.items()
            for layer, _ in layers
        }
        layers = [name.removeprefix("layer=") for name in self._folder.children("data")]
        on_disk = {(day, layer) for layer in layers for day in self._days_of(layer)}
        return sorted(self._path(day, layer) for day, layer in on_disk - used)

    def _add_layer(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None
    ) -> DataFrame:
        if idempotency_key and self.has(idempotency_key):
            return self.read([])
        layer, written_days = self._write(self._typed(df))
        if written_days or idempotency_key or not self._manifest.version:
            stored = self._manifest.days
            self._commit(
                {day: [*stored.get(day, []), [layer, 0]] for day in written_days},
                idempotency_key,
            )
            # The rows are already committed. A compaction that hits a conflict is retried later.
            with suppress(FileExistsError):
                self._fold_full_tiers()
        self.reclaim(RETENTION_SECONDS)
        return _drop_tombstones(self._scan([(day, layer) for day in written_days]))

    def in_bounded_parts(self, df: DataFrame) -> DataFrame:
        """Count ``df`` and range-partition it by time so that each task can sort in memory.

        Spark splits scans by byte size, which can assign tens of millions of rows to one task.
        """
        n_partitions = -(-df.count() // ROWS_PER_WRITE_TASK)
        if n_partitions <= 1:
            return df
        n_tasks = max(n_partitions, self.spark.sparkContext.defaultParallelism)
        return df.repartitionByRange(n_tasks, self.layout.row_time(), *self.layout.key)

    def in_parts_by_key(self, *dfs: DataFrame) -> list[DataFrame]:
        """Count ``dfs`` and hash-partition them by key to bound the size of each join task.

        The inputs are returned unchanged if they fit the session's partition count.
        """
        n_tasks = get_partition_count_for_rows(
            self.spark, sum(df.count() for df in dfs), ROWS_PER_WRITE_TASK
        )
        if n_tasks == get_cpu_partition_count(self.spark):
            return list(dfs)
        return [df.repartition(n_tasks, *self.layout.key) for df in dfs]

    def _write_whole_days(
        self, df: DataFrame, days: list[str] | None
    ) -> dict[str, list]:
        layer, written_days = self._write(self._typed(df))
        if days is not None and not set(written_days) <= set(days):
            raise ValueError(
                f"rows lie outside the days to replace: {set(written_days) - set(days)}"
            )
        cleared_days = {day: [] for day in (self.days if days is None else days)}
        return cleared_days | {day: [[layer, WHOLE_DAY_TIER]] for day in written_days}

    def _merge(
        self, days: dict[str, list], predicate: Column | None = None
    ) -> DataFrame:
        """Return the latest row per key. Base layers are not shuffled when the deltas are small."""

        def scan(partitions: list[tuple[str, str]]) -> DataFrame:
            return (
                self._scan(partitions)
                if predicate is None
                else self._scan(partitions).filter(predicate)
            )

        single_layers = [
            (day, layers[0][0]) for day, layers in days.items() if len(layers) == 1
        ]
        base_layers = [
            (day, layers[0][0]) for day, layers in days.items() if len(layers) > 1
        ]
        delta_layers = [
            (day, layer) for day, layers in days.items() for layer, _ in layers[1:]
        ]
        key = list(self.layout.key)
        if not delta_layers or not key:
            return scan(single_layers + base_layers + delta_layers)
        base_df = scan(base_layers)
        delta_df = scan(delta_layers)
        n_bytes = sum(
            self._folder.size(_partition_name(day, layer))
            for day, layer in delta_layers
        )
        if n_bytes <= MAX_BROADCAST_BYTES:
            unchanged_df = base_df.join(delta_df, key, "left_anti")
        else:
            # The join inherits the partitioning of the deltas. Spark would move a repartition of
            # the base rows after the anti join, shuffling them twice.
            _, delta_df = self.in_parts_by_key(base_df, delta_df)
            unchanged_df = base_df.join(hint_sort_merge(delta_df), key, "left_anti")
        if len(delta_layers) > len(base_layers):
            row_num = row_number().over(Window.partitionBy(key).orderBy(desc("layer")))
            delta_df = delta_df.withColumn("age", row_num).filter("age = 1").drop("age")
        return scan(single_layers).unionByName(unchanged_df).unionByName(delta_df)

    def _fold_full_tiers(self) -> None:
        while full_tiers := {
            day: layers[-LAYERS_PER_FOLD:]
            for day, layers in self._manifest.days.items()
            if len(layers) >= LAYERS_PER_FOLD
            and layers[-LAYERS_PER_FOLD][1] == layers[-1][1]
        }:
            layer, _ = self._write(
                self._merge(full_tiers).drop("layer").hint("rebalance")
            )
            stored = self._manifest.days
            compacted = {
                day: [*stored[day][:-LAYERS_PER_FOLD], [layer, tier_layers[0][1] + 1]]
                for day, tier_layers in full_tiers.items()
            }
            self._commit(compacted)

    def _scan(self, partitions: list[tuple[str, str]]) -> DataFrame:
        schema = f"{self.layout.schema}, withdrawn boolean, epoch_second bigint, layer string"
        if not partitions:
            empty_array = f"CAST(array() AS array<struct<{schema}>>)"
            return self.spark.sql(f"SELECT inline({empty_array}) LIMIT 0")
        reader = self.spark.read.format(self.layout.format).schema(
            f"{schema}, day string"
        )
        reader = reader.option("basePath", f"{self._folder.path}/data")
        return reader.load([self._path(day, layer) for day, layer in partitions]).drop(
            "day"
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        cast_exprs = [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self._fields
        ]
        tombstone_expr = (
            "withdrawn" if "withdrawn" in df.columns else "boolean(NULL) AS withdrawn"
        )
        return df.selectExpr(*cast_exprs, tombstone_expr)

    def _write(self, df: DataFrame) -> tuple[str, list[str]]:
        """Write an uncommitted layer and return its ID and day partitions."""
        folder = self._folder.new_subfolder(
            _layer_name(f"{self._manifest.version + 1:012d}-")
        )
        day = (
            utc_day(timestamp_seconds("epoch_second"))
            if self.layout.time
            else lit(_UNDATED)
        )
        df = df.withColumn("epoch_second", unix_seconds(self.layout.row_time()))
        df = df.withColumn("day", day)
        if self.layout.time:
            df = df.sortWithinPartitions("day", "epoch_second")
        writer = df.write.format(self.layout.format).partitionBy("day")
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.save(f"{self._folder.path}/{folder}")
        layer = folder.removeprefix(_layer_name(""))
        self._unused_since[layer] = dict.fromkeys(self._days_of(layer))
        return layer, list(self._unused_since[layer])

    def _commit(
        self,
        changes: dict[str, list],
        idempotency_key: IdempotencyKey | None = None,
        **marks: int,
    ) -> None:
        """Commit new layer lists per day, failing if another writer changed or closed those days.

        A writer that only loses the race for a version number retries with the next one.
        """
        sequences = (
            {idempotency_key.source: idempotency_key.sequence}
            if idempotency_key
            else {}
        )
        while True:
            latest = self._latest_manifest()
            if conflicts := self._changed_meanwhile(
                latest, changes, marks.get("closed_before")
            ):
                raise FileExistsError(
                    f"another writer has changed {conflicts} in {self._folder.path}"
                )
            manifest = asdict(latest) | marks
            manifest.update(
                version=latest.version + 1,
                days={
                    day: layers
                    for day, layers in (latest.days | changes).items()
                    if layers
                },
                receipts=latest.receipts | sequences,
                key=list(self.layout.key),
            )
            try:
                self._folder.publish_text(
                    _manifest_name(latest.version + 1), json.dumps(manifest)
                )
            except FileExistsError:
                if not self._folder.exists(_manifest_name(latest.version + 1)):
                    raise
            else:
                self._manifest = _Manifest(**manifest)
                return

    def _changed_meanwhile(
        self, latest: _Manifest, changes: dict, new_cutoff: int | None
    ) -> set[str]:
        """Return the days changed or closed by both this commit and a concurrent writer."""

        def days_before(days, cutoff: int | None) -> set[str]:
            return (
                set()
                if cutoff is None
                else {day for day in days if Span.of_day(day).start < cutoff}
            )

        snapshot = self._manifest
        affected = set(changes) | days_before(latest.days, new_cutoff)
        conflicts = {
            day for day in affected if latest.days.get(day) != snapshot.days.get(day)
        }
        cutoff_changed = latest.closed_before != snapshot.closed_before
        return (
            conflicts | days_before(affected, latest.closed_before)
            if cutoff_changed
            else conflicts
        )

    def _latest_manifest(self) -> _Manifest:
        """Binary-search the contiguous versions for the latest manifest to avoid a long listing."""
        base_version = self._manifest.version

        def is_missing(offset: int) -> bool:
            return not self._folder.exists(_manifest_name(base_version + offset))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        if offset := bisect_left(range(1, upper_bound), True, key=is_missing):
            return self._manifest_at(base_version + offset)
        return self._manifest

    def _manifest_at(self, version: int) -> _Manifest:
        return _Manifest(**json.loads(self._folder.read_text(_manifest_name(version))))

    def _days_of(self, layer: str) -> list[str]:
        names = self._folder.children(_layer_name(layer))
        return [name.removeprefix("day=") for name in names if name.startswith("day=")]

    def _path(self, day: str, layer: str) -> str:
        return f"{self._folder.path}/{_partition_name(day, layer)}"


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("withdrawn IS NOT TRUE").drop("withdrawn", "epoch_second", "layer")


def _layer_name(layer: str) -> str:
    return f"data/layer={layer}"


def _partition_name(day: str, layer: str) -> str:
    return f"{_layer_name(layer)}/day={day}"


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:012d}.json"
