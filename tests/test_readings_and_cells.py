"""Test message parsing, windowing and cell aggregation against hand-computed results."""

import json
import random
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import expr, lit

from roadflow import schemas
from roadflow.functions.clock import from_epoch, utc
from roadflow.functions.speed import congestion_status, mean_speed, speed_level
from roadflow.operators import cells, hashes
from roadflow.operators.readings import (
    assign_time,
    encode_readings,
    parse_messages,
    extract_readings,
)
from roadflow.plans.feed import decode_messages
from roadflow.sources import messages as topics
from roadflow.sources.tables import read_table
from tests.odd_tables import EDGE_CASE_PAYLOADS
from tests.support import parse_utc, make_df, collect_sorted_rows

READINGS = [
    ("0004", parse_utc("21:16:40"), 0),
    ("0005", parse_utc("21:16:05"), 30),
    ("0005", parse_utc("21:16:35.000001"), 45),
    ("0005", parse_utc("21:16:45"), 48),
    ("0005", parse_utc("21:16:55"), 59),
    ("0005", parse_utc("21:17:00"), 5),
]


@pytest.fixture
def readings(spark):
    return make_df(spark, READINGS, schemas.READINGS)


def decoded(messages):
    return collect_sorted_rows(
        extract_readings(parse_messages(messages)).select("monitor_id", "ts", "speed")
    )


def create_messages_df(spark, *payloads):
    """Create a messages DataFrame from synthetic payloads, some deliberately malformed."""
    rows = [
        (i, parse_utc("00:00:00"), parse_utc("00:00:01"), payload)
        for i, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, schemas.MESSAGES)


def test_payload_fields_are_zero_padded_without_truncation(spark):
    rows = [
        ("5", None, 7),
        ("1234567", None, 1200),
        ("0005", None, -1),
        (None, None, 5),
    ]
    assert collect_sorted_rows(
        encode_readings(make_df(spark, rows, schemas.READINGS))
    ) == [
        (None, '{"monitor_id":"0005","speed":"007"}'),
        (None, '{"monitor_id":"1234567","speed":"1200"}'),
    ]


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_readings_round_trip_through_file_topic(spark, readings, tmp_path, format):
    options = {"path": str(tmp_path / "topic")}
    topics.write_messages(encode_readings(readings), format, options)
    assert (
        decoded(topics.read_messages(spark, format, options, streaming=False))
        == READINGS
    )


def test_streaming_readings_can_be_published(spark, readings, tmp_path):
    readings.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schemas.READINGS).parquet(str(tmp_path / "in"))
    options = {
        "path": str(tmp_path / "topic"),
        "checkpointLocation": str(tmp_path / "checkpoint"),
    }
    streaming_query = topics.write_messages(encode_readings(stream), "parquet", options)
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert (
        decoded(topics.read_messages(spark, "parquet", options, streaming=False))
        == READINGS
    )


def test_kafka_records_store_event_time_in_header(readings):
    records = topics.to_kafka_records(encode_readings(readings)).withColumns(
        {
            "value": expr("binary(value)"),
            "offset": lit(0),
            "timestamp": lit(parse_utc("23:00:00")),
        }
    )
    assert decoded(topics.from_kafka_records(records)) == READINGS
    without_headers = records.withColumn(
        "headers", lit(None).cast(records.schema["headers"].dataType)
    )
    assert {row[1] for row in decoded(topics.from_kafka_records(without_headers))} == {
        parse_utc("23:00:00")
    }


def test_json_numbers_are_parsed_as_literal_text(spark):
    payloads = ['{"monitor_id":1.50,"speed":45}', '{"monitor_id":"0005","speed":-0}']
    parsed = parse_messages(create_messages_df(spark, *payloads))
    assert [row[-3:] for row in collect_sorted_rows(parsed)] == [
        ("1.50", 45, None),
        (None, None, "bad_speed"),
    ]


def plain_problem(payload):
    try:
        fields = json.loads(payload, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        return "not_object"
    if not isinstance(fields, dict):
        return "not_object"
    if fields.get("monitor_id") is None:
        return "no_monitor"
    if fields.get("speed") is None:
        return "no_speed"
    is_number = re.fullmatch(r"\+?[0-9]+", str(fields["speed"]))
    return None if is_number and int(fields["speed"]) < 2**31 else "bad_speed"


def test_fuzzed_payload_validation_matches_strict_json_parser(spark):
    rng, payloads = random.Random(1), []
    tokens = [
        *'{}[]",:\\ \n\x0c-+.09eu',
        "",
        "",
        "",
        "null",
        "NaN",
        '"speed":',
        ',"a":{"b":[1]}',
    ]
    for payload in rng.choices([p for p in EDGE_CASE_PAYLOADS if p], k=20_000):
        position = rng.randrange(len(payload))
        suffix = payload[position + rng.randrange(2) :]
        payloads.append(payload[:position] + rng.choice(tokens) + suffix)
    parsed = parse_messages(create_messages_df(spark, *payloads)).select(
        "message_id", "problem"
    )
    assert collect_sorted_rows(parsed) == list(enumerate(map(plain_problem, payloads)))


def test_extract_readings_drops_or_fails_on_invalid_messages(spark):
    parsed = parse_messages(
        create_messages_df(spark, '{"monitor_id":"1","speed":"2"}', '{"speed":"2"}')
    )
    assert extract_readings(parsed, "drop").count() == 1
    with pytest.raises(Exception, match="message 1 is invalid: no_monitor"):
        extract_readings(parsed, "fail").count()


def test_decode_messages_supports_drop_and_fail_modes(spark, folders):
    valid_rows = collect_sorted_rows(
        decode_messages(spark, folders["odd"]).filter("problem IS NULL")
    )
    assert (
        collect_sorted_rows(decode_messages(spark, folders["odd"], on_error="drop"))
        == valid_rows
    )
    with pytest.raises(Exception, match="is invalid"):
        decode_messages(spark, folders["odd"], on_error="fail").count()


def test_processing_time_uses_current_timestamp(spark):
    (row,) = collect_sorted_rows(
        assign_time(create_messages_df(spark, "{}"), "processing").select("ts")
    )
    assert abs(row[0] - datetime.now(timezone.utc)) < timedelta(minutes=5)


def test_minute_cells_count_every_reading_once(readings):
    assert collect_sorted_rows(cells.bucket_speed_stats(readings)) == [
        ("0004", parse_utc("21:16:00"), 0, 1),
        ("0005", parse_utc("21:16:00"), 182, 4),
        ("0005", parse_utc("21:17:00"), 5, 1),
    ]


def test_window_ending_on_minute_boundary_is_assigned_to_new_minute(readings):
    expected = [
        ("0004", parse_utc("21:16:00"), 0, 1),
        ("0004", parse_utc("21:17:00"), 0, 1),
        ("0005", parse_utc("21:16:00"), 93, 2),
        ("0005", parse_utc("21:17:00"), 5, 1),
    ]
    assert (
        collect_sorted_rows(
            cells.last_window_per_minute(cells.sliding_speed_stats(readings))
        )
        == expected
    )
    assert collect_sorted_rows(cells.last_window_cells(readings)) == expected


@pytest.mark.parametrize(("length", "slide"), [(20, 10), (25, 7), (60, 60), (200, 90)])
def test_sliding_windows_support_arbitrary_length_and_slide(readings, length, slide):
    speeds_by_window = defaultdict(list)
    for monitor_id, ts, speed in READINGS:
        epoch_seconds = int(ts.timestamp())
        for start in range(
            epoch_seconds // slide * slide, epoch_seconds - length, -slide
        ):
            speeds_by_window[
                monitor_id, from_epoch(start), from_epoch(start + length)
            ].append(speed)
    windows = cells.sliding_speed_stats(readings, length, slide)
    assert collect_sorted_rows(windows) == sorted(
        (*key, sum(speeds), len(speeds)) for key, speeds in speeds_by_window.items()
    )
    last_windows = cells.last_window_cells(readings, length, slide)
    assert collect_sorted_rows(last_windows) == collect_sorted_rows(
        cells.last_window_per_minute(windows)
    )


def test_speed_level_and_congestion_status_boundaries(spark):
    totals = [
        (0, 0),
        (0, 1),
        (99, 10),
        (10, 1),
        (399, 10),
        (40, 1),
        (999, 10),
        (100, 1),
        (250, 1),
    ]
    level = speed_level(mean_speed())
    totals_df = make_df(spark, totals, "speed_sum bigint, car_count bigint")
    levels, statuses = zip(*totals_df.select(level, congestion_status(level)).collect())
    assert levels == (None, 0, 0, 1, 3, 4, 9, 10, 10)
    assert statuses == (None, *["congested"] * 4, *["clear"] * 4)


def test_cells_with_monitor_id_round_trip_through_hash_rows(spark, folders):
    stored = read_table(spark, folders["odd"], "minute_cells")
    restored = hashes.from_hash_rows(hashes.to_hash_rows(stored))
    # An empty monitor ID cannot be imported: a key with nothing after the underscore is malformed.
    assert collect_sorted_rows(restored) == collect_sorted_rows(
        cells.drop_empty_cells(stored).filter("monitor_id <> ''")
    )


@pytest.mark.parametrize(
    "text", ["2025-03-12", "2025-03-12T00:00:00", "2025-02-30 00:00:00"]
)
def test_invalid_job_timestamp_is_rejected(text):
    with pytest.raises(ValueError):
        utc(text)
