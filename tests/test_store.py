"""Test upserts, atomicity and partition pruning in the day-partitioned store."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from roadflow.operators.hashes import to_hash_rows
from roadflow.operators.spans import Span, compute_covering_spans
from roadflow.sources import layouts
from roadflow.sources import store as store_module
from roadflow.sources.files import Folder
from roadflow.sources.store import Layout, IdempotencyKey, Store
from roadflow.sources.tables import read_stats
from tests.support import parse_utc, make_df, collect_sorted_rows, count_scanned_rows

LAYOUT = Layout("id string, ts timestamp, n int", ("id", "ts"), time="ts")
MONDAY = parse_utc("2025-03-10 23:59:00")
TUESDAY = parse_utc("2025-03-11 00:00:00")


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda layout=LAYOUT: Store(spark, str(tmp_path / "store"), layout)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, LAYOUT.schema)


def test_upsert_writes_only_updated_and_inserted_rows(open_store, rows):
    open_store().replace(
        rows(("0005", MONDAY, 1), ("0005", TUESDAY, 2), ("5", TUESDAY, 3))
    )
    written_df = open_store().upsert(rows(("0005", TUESDAY, 20), ("0006", TUESDAY, 40)))
    assert written_df.count() == 2
    assert [row[2] for row in collect_sorted_rows(open_store().read())] == [
        1,
        20,
        40,
        3,
    ]
    assert open_store().unused_folders() == []


def test_read_spans_prunes_day_partitions(open_store, rows):
    open_store().replace(rows(("a", MONDAY, 1), ("a", TUESDAY, 2)))
    monday_df = open_store().read_spans([Span.between(MONDAY, TUESDAY)])
    assert collect_sorted_rows(monday_df) == [("a", MONDAY, 1)]
    assert all("day=2025-03-10" in uri for uri in monday_df.inputFiles())


def test_random_upserts_and_deletes_match_reference_dict(
    spark, open_store, monkeypatch
):
    monkeypatch.setattr(store_module, "LAYERS_PER_FOLD", 3)
    rng, store, expected = random.Random(5), open_store(), {}
    keys = [(row_id, ts) for row_id in "abcd" for ts in (MONDAY, TUESDAY)]
    for batch_id in range(11):
        changes = [(*key, batch_id, rng.random() < 0.3) for key in rng.sample(keys, 5)]
        store.upsert(make_df(spark, changes, f"{LAYOUT.schema}, withdrawn boolean"))
        expected |= {change[:2]: change for change in changes}
    expected_rows = sorted(change[:3] for change in expected.values() if not change[3])
    assert collect_sorted_rows(open_store().read()) == expected_rows
    active_dirs = {
        str(Path(uri.removeprefix("file://")).parent)
        for uri in store.read().inputFiles()
    }
    assert len(active_dirs) == 6
    assert store.unused_folders() and not active_dirs & set(store.unused_folders())


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_changes_are_broadcast_only_within_size_limit(
    open_store, rows, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(store_module, "MAX_BROADCAST_BYTES", limit)
    open_store().replace(rows(("a", MONDAY, 1), ("b", MONDAY, 2)))
    open_store().upsert(rows(("a", MONDAY, 3)))
    current_df = open_store().read()
    current_df.explain()
    assert join in capsys.readouterr().out
    assert collect_sorted_rows(current_df) == [("a", MONDAY, 3), ("b", MONDAY, 2)]


def test_failed_write_leaves_store_unchanged(open_store, rows):
    open_store().replace(rows(("a", MONDAY, 1)))
    failing_df = rows(("a", MONDAY, 2)).withColumn("n", raise_error("lost").cast("int"))
    for write in (open_store().upsert, open_store().replace):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert collect_sorted_rows(open_store().read()) == [("a", MONDAY, 1)]


def test_reads_use_snapshot_isolation(open_store, rows):
    open_store().replace(rows(("a", MONDAY, 1)))
    snapshot_df = open_store().read()
    open_store().replace(rows(("b", TUESDAY, 2)))
    assert collect_sorted_rows(snapshot_df) == [("a", MONDAY, 1)]
    assert collect_sorted_rows(open_store().read()) == [("b", TUESDAY, 2)]


def test_idempotency_key_skips_replayed_writes(open_store, rows):
    for n, sequence in [(1, 0), (2, 1), (3, 1), (4, 0)]:
        open_store().upsert(rows(("a", MONDAY, n)), IdempotencyKey("feed", sequence))
    assert collect_sorted_rows(open_store().read()) == [("a", MONDAY, 2)]


def test_conflicting_write_from_stale_snapshot_is_rejected(open_store, rows):
    writer, stale_writer = open_store(), open_store()
    writer.upsert(rows(("a", MONDAY, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.upsert(rows(("b", MONDAY, 2)), IdempotencyKey("delivery"))
    with pytest.raises(FileExistsError):
        stale_writer.replace(rows(("b", MONDAY, 2)))
    assert collect_sorted_rows(open_store().read()) == [("a", MONDAY, 1)]


def test_non_conflicting_writers_can_share_store(open_store, rows):
    ingest_writer = open_store()
    compaction_writer = open_store()
    ingest_writer.upsert(rows(("a", TUESDAY, 1)))
    compaction_writer.replace(rows(("b", MONDAY, 2)), ["2025-03-10"])
    ingest_writer.upsert(rows(("c", MONDAY, 3)))
    assert [row[2] for row in collect_sorted_rows(open_store().read())] == [1, 2, 3]


def test_concurrent_writers_do_not_lose_commits(open_store):
    def commit_many(day):
        store = open_store()
        for sequence in range(1, 61):
            store._commit(
                {day: [[f"layer-{n}", 0] for n in range(sequence)]},
                IdempotencyKey(day, sequence),
            )

    days = ["2025-03-10", "2025-03-11", "2025-03-12"]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(commit_many, days))
    assert open_store().version == 180
    assert all(open_store().has(IdempotencyKey(day, 60)) for day in days)


def test_publish_does_not_overwrite_when_existence_check_races(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))
    monkeypatch.setattr(Folder, "exists", lambda *_: False)
    folder.publish_text("claim", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("claim", "second")
    assert folder.read_text("claim") == "first"
    assert [path.name for path in tmp_path.iterdir()] == ["claim"]


def test_writer_vacuums_only_its_own_superseded_layers(open_store, rows, monkeypatch):
    open_store().replace(rows(("a", MONDAY, 0)))
    writer = open_store()
    writer.replace(rows(("a", MONDAY, 1), ("a", TUESDAY, 1)))
    other_writer_dirs = writer.unused_folders()
    writer.replace(rows(("a", MONDAY, 2)), ["2025-03-10"])
    writer.upsert(rows(("b", MONDAY, 3)))
    assert len(writer.unused_folders()) == 2

    monkeypatch.setattr(store_module, "RETENTION_SECONDS", 0)
    writer.upsert(rows(("c", MONDAY, 4)))
    assert writer.unused_folders() == other_writer_dirs != []
    assert [row[2] for row in collect_sorted_rows(open_store().read())] == [2, 1, 3, 4]


@pytest.mark.parametrize(
    "layout", [layouts.CELLS, layouts.HASH_ROWS], ids=["cells", "key-value"]
)
def test_narrow_time_range_scans_small_fraction_of_partition(
    spark, open_store, tmp_path, layout
):
    monitor_ordered_df = spark.range(0, 200 * 1440, numPartitions=2).selectExpr(
        "string(id DIV 1440) AS monitor_id",
        "timestamp_seconds(id % 1440 * 60) AS bucket_ts",
        "50 AS speed_sum",
        "1 AS car_count",
    )
    open_store(layout).upsert(
        monitor_ordered_df
        if layout is layouts.CELLS
        else to_hash_rows(monitor_ordered_df)
    )
    cells_df = read_stats(
        spark, f"{tmp_path}/store", "1970-01-01 10:00:00", "1970-01-01 10:03:00"
    )
    assert open_store(layout).days == ["1970-01-01"]
    assert len(cells_df.collect()) == 600 <= count_scanned_rows(cells_df) <= 10_000


def test_partition_overwrite_rejects_rows_outside_target_days(open_store, rows):
    with pytest.raises(ValueError, match="outside the days"):
        open_store().replace(rows(("a", TUESDAY, 1)), ["2025-03-10"])


def test_open_rejects_directory_with_non_store_files(open_store, rows, tmp_path):
    rows(("a", MONDAY, 1)).write.parquet(str(tmp_path / "store"))
    with pytest.raises(ValueError, match="not a store"):
        open_store()


def test_far_future_timestamp_round_trips(spark, open_store):
    far_future_df = spark.sql(
        "SELECT 'a' AS id, timestamp_seconds(900000000000) AS ts, 1 AS n"
    )
    open_store().upsert(far_future_df)
    assert open_store().read_near(far_future_df, "ts").count() == 1


def test_spans_cover_rows_and_exclude_largest_gaps(rows):
    outliers = [parse_utc("2000-01-01 00:00:30"), parse_utc("2025-03-01 00:00:00")]
    timestamps_df = rows(*[("a", ts, 0) for ts in (*outliers, MONDAY, TUESDAY, None)])
    assert compute_covering_spans(
        timestamps_df, "ts", before=1, after=2, max_spans=2
    ) == [
        Span.between("1999-12-31 23:59:00", "2000-01-01 00:03:00"),
        Span.between("2025-02-28 23:59:00", "2025-03-11 00:03:00"),
    ]


def test_many_distinct_days_fall_back_to_single_span(spark):
    timestamps_df = spark.range(3000).selectExpr("timestamp_seconds(id * 86400) AS ts")
    assert compute_covering_spans(timestamps_df, "ts") == [Span(0, 2999 * 86400 + 60)]
