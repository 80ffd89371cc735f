"""Test which stored sessions and date partitions are read for a batch."""

from roadflow.sources import layouts
from roadflow.sources.session_store import SessionStore
from tests.support import parse_utc, make_df


def create_sessions_df(spark, *rows):
    session_rows = [
        (monitor_id, parse_utc(start), parse_utc(end), 1, 0)
        for monitor_id, start, end in rows
    ]
    return make_df(spark, session_rows, layouts.SESSIONS.schema)


def read_sessions_within_gap(store, *timestamps):
    batch_df = create_sessions_df(store.spark, *[("any", ts, ts) for ts in timestamps])
    return store.read_touching(batch_df, gap_seconds=120)


def collect_monitor_ids(df):
    return sorted(row.monitor_id for row in df.collect())


def test_large_clock_skew_does_not_scan_intermediate_partitions(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    store.upsert(
        create_sessions_df(
            spark,
            ("behind", "2000-01-01 00:00:00", "2000-01-01 00:01:00"),
            ("past", "2025-03-05 08:00:00", "2025-03-05 20:00:00"),
            ("live", "00:00:00", "00:08:00"),
        )
    )
    matched_df = read_sessions_within_gap(store, "2000-01-01 00:03:00", "00:10:00")
    assert collect_monitor_ids(matched_df) == ["behind", "live"]
    assert not [path for path in matched_df.inputFiles() if "2025-03-05" in path]


def test_late_event_matches_multi_day_session(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    timestamps = ("2025-03-01 07:58:00", "00:10:00")
    assert collect_monitor_ids(read_sessions_within_gap(store, *timestamps)) == []
    store.upsert(create_sessions_df(spark, ("short", "00:07:00", "00:08:00")))
    assert collect_monitor_ids(read_sessions_within_gap(store, *timestamps)) == [
        "short"
    ]

    store.upsert(
        create_sessions_df(
            spark, ("long", "2025-03-01 08:00:00", "2025-03-09 08:00:00")
        )
    )
    assert collect_monitor_ids(read_sessions_within_gap(store, *timestamps)) == [
        "long",
        "short",
    ]
    assert collect_monitor_ids(
        read_sessions_within_gap(SessionStore(spark, str(tmp_path)), *timestamps)
    ) == ["long", "short"]
    assert collect_monitor_ids(read_sessions_within_gap(store)) == []
