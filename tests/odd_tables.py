"""Small input tables covering the edge cases that their schemas allow.

All data is synthetic, including the deliberately corrupted payloads and dumps.
"""

import json
import random
from datetime import timedelta

from tests.support import parse_utc

MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)

# IDs that differ only in padding, case or width, need escaping, or sort differently in UTF-16.
EDGE_CASE_IDS = [
    "5",
    " 0005",
    "0005 ",
    "０００５",
    "a_b",
    "A_B",
    "a|1",
    "",
    'q"\\\n',
    "￮",
    "😀",
]
ROAD_MONITOR_IDS = [f"{number:04d}" for number in range(1, 13)]
MONITORS = ROAD_MONITOR_IDS + EDGE_CASE_IDS

NEIGHBOUR_LISTS = {
    "0003": ROAD_MONITOR_IDS[0:5],
    "0005": ROAD_MONITOR_IDS[2:7],
    "0007": ROAD_MONITOR_IDS[8:3:-1],
    "0009": ["0009", None, "0010", "0010", "silent"],
    "0011": ["0010", "0012"],
    "0012": [],
    "5": [None],
    "": ["", "😀", "￮", "a_b"],
    "😀": ["😀", "￮", 'q"\\\n'],
    "0005 ": ["0005 ", " 0005", "stuck"],
    "stuck": ["stuck", "0001", "halted"],
    "silent": ["0001", "0002", "０００５"],
    "old": ["old"],
    "alone": [],
}

EDGE_CASE_PAYLOADS = [
    '{"speed":"045","monitor_id":"0005"}',
    '{ "monitor_id" : "0005",\n\t"speed" : 45 } ',
    '{"monitor_id":"0005","speed":"+45","unit":{"speed":"kmh"}}',
    '{"monitor_id":5,"speed":"0000000000000000000000045"}',
    '{"monitor_id":true,"speed":0}',
    '{"monitor_id":"\\u0030005","sp\\u0065ed":"2147483647"}',
    '{"monitor_id":"0005","speed":"2147483648"}',
    '{"monitor_id":"0005","speed":"1","speed":"2"}',
    '{"monitor_id":"0005","speed":"1","speed":null}',
    '{"monitor_id":"0005","speed":"045"}\n',
    '{"monitor_id":"0005","speed":"45\\n"}',
    '{"monitor_id":"0005","speed":" 45"}',
    '{"monitor_id":"0005","speed":"４５"}',
    '{"monitor_id":"0005","speed":"-5"}',
    '{"monitor_id":"0005","speed":4.5}',
    '{"monitor_id":"0005","speed":[45]}',
    '{"monitor_id":"0005","speed":""}',
    '{"monitor_id":"0005","speed":045}',
    '{"monitor_id":"0005","speed":"045"} junk',
    '{"monitor_id":"0005","speed":"045"}]',
    '{"monitor_id":"0005","speed":"045"},{"monitor_id":"0005","speed":"045"}',
    '[{"monitor_id":"0005","speed":"045"}]',
    "{'monitor_id':'0005','speed':'045'}",
    '{"monitor_id":"0005","speed":"045"',
    '{"monitor_id":"00\\q,"speed":"045"}',
    '{"inner":{"monitor_id":"0005","speed":"045"}}',
    '{"MONITOR_ID":"0005","Speed":"045"}',
    '{"monitor_id":null,"speed":"045"}',
    '{"monitor_id":"0005"}',
    "{}",
    "null",
    '""',
    "45",
    " ",
    "",
    None,
]

EDGE_CASE_TIMESTAMPS = [
    "2025-03-12 00:01:20 ",
    "2025-03-12 00:01:20\n",
    "2025-03-12T00:01:20",
    "2025-03-12 00:01",
    "2025-3-12 00:01:20",
    "2025-02-29 00:00:00",
    "2025-03-11 24:00:00",
    "2025-03-11 23:59:60",
    "0000-01-01 00:00:00",
    "２０２５-03-12 00:01:20",
    "now",
    "",
    None,
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    saved_models, registry = _models(rng)
    tables = {
        "speed_readings": _generate_readings(rng),
        "monitor_messages": _generate_messages(rng),
        "minute_cells": _generate_cells(rng),
        "cell_dump": _generate_dump(rng),
        "target_neighbours": list(NEIGHBOUR_LISTS.items()),
        "labelled_examples": _generate_examples(rng),
        "saved_models": saved_models,
        "model_registry": registry,
        "forecast_requests": _generate_requests(rng),
        "stored_forecasts": _generate_forecasts(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_timestamp(rng):
    """Generate a timestamp around midnight, often on or just before a window boundary."""
    boundary_ts = parse_utc("2025-03-11 23:40:00") + timedelta(
        seconds=10 * rng.randrange(540)
    )
    return boundary_ts + rng.choice([0, 0, -1, 1, 4_321_987]) * MICROSECOND


def _generate_readings(rng):
    speeds = [0, 5, 39, 40, 41, 80, 100, 255, -1, None]
    rows = [
        (rng.choice(MONITORS), _generate_timestamp(rng), rng.choice(speeds))
        for _ in range(1500)
    ]
    rows += [("0005", _generate_timestamp(rng), rng.randrange(90)) for _ in range(800)]
    rows += [("0004", parse_utc("00:10:00"), 2**31 - 1)] * 3
    rows += [(None, parse_utc("00:10:00"), 50), ("0005", None, 50), (None, None, None)]
    rows += [
        ("0005", parse_utc("2000-01-01 00:00:05"), 3),
        ("old", parse_utc("1969-12-31 23:59:55"), 20),
    ]
    rows += [
        ("0006", parse_utc("2025-03-15 08:00:00"), 10),
        ("long-id-0001", parse_utc("00:20:35"), 1200),
    ]
    return rows + rows[:50]


def _generate_messages(rng):
    delays = [0, 1, 999, 1_500_000, 120_000_000, 120_000_001, 9 * 10**9]
    messages = [
        (_generate_timestamp(rng), payload) for payload in EDGE_CASE_PAYLOADS * 2
    ]
    for monitor_id, ts, speed in _generate_readings(rng):
        fields = {"monitor_id": monitor_id, "speed": str(speed)}
        messages.append((ts, json.dumps(fields, separators=(",", ":"))))
    rows = []
    for ts, payload in messages + messages[:300]:
        delay = rng.choice(delays) * rng.choice([1, 1, -1]) * MICROSECOND
        is_in_range = ts and abs(ts - parse_utc("00:00:00")) < timedelta(hours=2)
        rows.append(
            (
                len(rows),
                ts,
                ts + delay if is_in_range else _generate_timestamp(rng),
                payload,
            )
        )
    return rows


def _generate_cells(rng):
    periods = {
        "03-09 23:50": 15,
        "03-11 11:35": 50,
        "03-11 21:40": 40,
        "03-11 23:20": 80,
    }
    minutes = [
        parse_utc(f"2025-{start}:00") + step * MINUTE
        for start, length in periods.items()
        for step in range(length)
    ]
    rows = []
    for monitor_id in MONITORS:
        speed = 50
        coverage = rng.choice([0.3, 0.8, 0.95, 1])
        for minute in minutes[: rng.choice([-30, -15, -14, None, None])]:
            speed = min(
                120, max(0, speed + rng.choice([-40, -10, 0, 0, 0, 10, 10, 20]))
            )
            count = rng.choice([0, 1, 1, 2, 2, 3, 3, 4, 7, 10, 10, 30])
            if rng.random() < coverage:
                rows.append(
                    (monitor_id, minute, abs(speed * count - rng.choice([0, 1])), count)
                )
    rows += [
        ("stuck", ts, 100 * (1 + n % 3), 3 * (1 + n % 3))
        for n, ts in enumerate(minutes)
    ]
    rows += [
        ("halted", minutes[0] + 500 * step * MINUTE, 0, 1) for step in range(-6, 6)
    ]
    rows += [
        ("old", parse_utc("1969-12-31 23:57:00") + n * MINUTE, 10 * n, 1)
        for n in range(6)
    ]
    rows += [("silent", minute, 0, 0) for minute in minutes[-20:]]
    return rows + [
        ("racer", minutes[-9], 2**40, 3),
        ("once", parse_utc("00:00:00"), 1, 1),
    ]


def _generate_dump(rng):
    keys = [
        "20250306_0005",
        "20250307_a_b",
        "20240229_ ",
        "20250306_\n",
        "20250229_0005",
    ]
    keys += [
        "20250306_",
        "20250306-0005",
        "2025036_0005",
        " 20250306_0005",
        "00000101_0005",
    ]
    fields = [
        "0000",
        "2359",
        "1200",
        "2400",
        "1260",
        "959",
        "09:59",
        "0959\n",
        "０９５９",
    ]
    values = [
        "90-2",
        "91-2",
        "10-3",
        "007-01",
        "0-0",
        "5-0",
        f"{2**63 - 1}-1",
        f"{2**63}-1",
    ]
    values += ["90_2", "-90-2", "90-2 ", "90-2\n", "9.5-2", "90", "", "1-2-3"]
    rows = [tuple(map(rng.choice, (keys, fields, values))) for _ in range(1500)]
    timestamps = [
        "2025-03-06 22:45:13",
        "2025-03-07 00:00:00",
        *filter(None, EDGE_CASE_TIMESTAMPS),
    ]
    levels = ["0.0", "4.0", "10.0", "11.0", "4", "4.5", "-1.0", ""]
    rows += [
        tuple(map(rng.choice, (timestamps, ROAD_MONITOR_IDS[:4], levels)))
        for _ in range(300)
    ]
    paths = [
        "a/0005_20250306225200",
        "b/0005_20250306225200",
        "a/0005_20250307000800",
        "a/0005_1",
    ]
    rows += [
        ("model", rng.choice(ROAD_MONITOR_IDS[:3]), rng.choice(paths))
        for _ in range(20)
    ]
    return [(*row, parse_utc(rng.choice(["01:00:00", "02:00:00"]))) for row in rows]


def _generate_examples(rng):
    rows = []
    for target_id, neighbours in [
        *NEIGHBOUR_LISTS.items(),
        ("unlisted", ROAD_MONITOR_IDS[:5]),
        ("0005", ROAD_MONITOR_IDS[:2]),
    ]:
        for _ in range(60 if len(neighbours) == 5 else rng.choice([1, 2, 25])):
            speed = rng.uniform(0, 115)
            features = [
                rng.choice([-1.0, speed, speed + 5]) for _ in range(3 * len(neighbours))
            ]
            anchor_ts = parse_utc("2025-03-08 20:00:00") + rng.randrange(360) * MINUTE
            rows.append(
                (len(rows), target_id, anchor_ts, features, min(10, int(speed // 10)))
            )
    return rows


def _models(rng):
    def generate_weights(neighbours, scale=1.0):
        return [[rng.uniform(-scale, scale) for _ in neighbours * 3] for _ in range(11)]

    valid_weights = generate_weights(ROAD_MONITOR_IDS[:5])
    edge_case_weights = [
        None,
        [],
        valid_weights[:10],
        [*valid_weights[:10], None],
        [*valid_weights[:10], valid_weights[0][:14]],
    ]
    edge_case_weights += [
        [*valid_weights[:10], [None] * 15],
        [[0.0] * 15] * 11,
        generate_weights(ROAD_MONITOR_IDS[:5], scale=1e6),
    ]
    models = [
        (target_id, version, neighbours, generate_weights(neighbours))
        for target_id, neighbours in NEIGHBOUR_LISTS.items()
        for version in ("20250309120000", "20250311235930", "20250312001000")
        if target_id != "alone"
    ]
    models += [
        ("0003", f"2025031200150{n}", ROAD_MONITOR_IDS[:5], weights)
        for n, weights in enumerate(edge_case_weights[::-1])
    ]
    models += [
        ("0007", "20250312002000", sorted(NEIGHBOUR_LISTS["0007"]), valid_weights)
    ]
    models += [
        (
            "stuck",
            version,
            NEIGHBOUR_LISTS["stuck"],
            generate_weights(NEIGHBOUR_LISTS["stuck"]),
        )
        for version in ("", "3")
    ]
    saved_models = [(f"models/{model[0]}_{model[1]}", *model) for model in models]
    registry = [
        (target_id, version, path) for path, target_id, version, *_ in saved_models
    ]
    registry += [
        ("0011", "20250312003001", "lost"),
        ("unlisted", "20250101000000", saved_models[0][0]),
    ]
    for index, weights in enumerate(edge_case_weights):
        saved_models.append(
            (
                f"spare/{index}",
                "0005",
                f"2025031{index}000000",
                ROAD_MONITOR_IDS[:5],
                weights,
            )
        )
    saved_models += [
        ("spare/alone", "alone", "20250101000000", [], generate_weights([]))
    ]
    return saved_models, registry + registry[:9]


def _generate_requests(rng):
    targets = [*NEIGHBOUR_LISTS, "0005", "0005", "0005", "unknown", None]
    timestamps = [
        f"{_generate_timestamp(rng):%Y-%m-%d %H:%M:%S}" for _ in range(60)
    ] + EDGE_CASE_TIMESTAMPS
    timestamps += ["2025-03-11 23:59:30", "2025-03-11 23:59:29", "2025-03-10 00:01:00"]
    timestamps += ["2024-02-29 12:00:00", "1970-01-01 00:00:30", "9999-12-31 23:59:59"]
    return [
        (request_id, rng.choice(targets), rng.choice(timestamps))
        for request_id in range(900)
    ]


def _generate_forecasts(rng):
    keys = sorted(
        {
            (rng.choice([*NEIGHBOUR_LISTS, "unknown"]), _generate_timestamp(rng))
            for _ in range(600)
        }
    )
    return [(*key, rng.choice([None, *range(10)])) for key in keys]
