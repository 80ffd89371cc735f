"""Schemas, primary keys and partitioning of the stores that the jobs maintain."""

from roadflow import schemas
from roadflow.operators.hashes import cell_time
from roadflow.sources.store import Layout

_MONITOR_BUCKET_KEY = ("monitor_id", "bucket_ts")
_TARGET_BUCKET_KEY = ("target_id", "bucket_ts")

CELLS = Layout(schemas.CELLS, _MONITOR_BUCKET_KEY, time="bucket_ts")

# The cell store after old minutes are rolled up; step_seconds is null for minute cells.
COMPACTED_CELLS = Layout(
    f"{schemas.CELLS}, step_seconds int", _MONITOR_BUCKET_KEY, time="bucket_ts"
)

DISTINCT_CELLS = Layout(
    f"{schemas.CELLS}, n_resent bigint", _MONITOR_BUCKET_KEY, time="bucket_ts"
)

SEEN_MESSAGES = Layout("ts timestamp, payload string", time="ts")

WINDOWS = Layout(
    "monitor_id string, window_start timestamp, window_end timestamp, "
    "speed_sum bigint, car_count bigint",
    ("monitor_id", "window_start"),
    time="window_start",
)

# The latest window so far that ends in each minute; slot is its position within that minute.
LAST_WINDOWS = Layout(
    f"{schemas.CELLS}, slot int", _MONITOR_BUCKET_KEY, time="bucket_ts"
)

# Cells are partitioned by day. Other entries have no timestamp and share one partition.
HASH_ROWS = Layout(schemas.HASH_ROWS, ("hash_key", "hash_field"), time=cell_time)

QUARANTINE = Layout(f"{schemas.MESSAGES}, problem string", time="arrived_at")

OFF_TIME = Layout(
    f"{schemas.MESSAGES}, monitor_id string, speed int", time="arrived_at"
)

DUMP_QUARANTINE = Layout(schemas.DUMP)

EXAMPLES = Layout(
    "target_id string, bucket_ts timestamp, features array<double>, label int",
    _TARGET_BUCKET_KEY,
    time="bucket_ts",
)

MODELS = Layout(f"{schemas.MODELS}, {schemas.SPACING}", ("model_path",))

FITTED_MODELS = Layout(
    "target_id string, model_version string, n_features int, n_train bigint, "
    "weights array<array<double>>, log_loss double",
    ("target_id", "model_version", "n_features"),
)

REGISTRY = Layout(f"{schemas.REGISTRY}, {schemas.SPACING}")

ACCURACY_REPORT = Layout(
    "target_id string, model_version string, n_test bigint, n_correct bigint, accuracy double",
    ("target_id",),
    format="json",
)

FORECASTS = Layout(
    f"{schemas.FORECASTS}, model_version string", ("target_id", "as_of"), time="as_of"
)

OUTLOOKS = Layout(
    f"target_id string, bucket_ts timestamp, {schemas.SPACING}, "
    "model_version string, features array<double>, prediction int",
    (*_TARGET_BUCKET_KEY, "lags", "step_seconds", "horizon"),
    time="bucket_ts",
)

REJECTED_REQUESTS = Layout(schemas.REQUESTS, ("request_id",))

LIVE_FORECASTS = Layout(
    "target_id string, bucket_ts timestamp, model_version string, prediction int, status string",
    _TARGET_BUCKET_KEY,
    time="bucket_ts",
)

FORECAST_OUTCOMES = Layout(
    f"{schemas.FORECASTS}, car_count bigint, observed_level int, level_error int",
    ("target_id", "as_of"),
    time="as_of",
)

STATUS_CHANGES = Layout(
    "monitor_id string, bucket_ts timestamp, status string, avg_speed double, "
    "previous_ts timestamp",
    _MONITOR_BUCKET_KEY,
    time="bucket_ts",
)

# Cells with the timestamp and status of the same monitor's previous cell.
LINKED_CELLS = Layout(
    f"{schemas.CELLS}, previous_ts timestamp, previous_status string",
    _MONITOR_BUCKET_KEY,
    time="bucket_ts",
)

# Each monitor's latest minute within the most recent batch that contained it.
MONITOR_CLOCKS = Layout("monitor_id string, bucket_ts timestamp", ("monitor_id",))

MONITOR_BOARD = Layout(
    "monitor_id string, last_ts timestamp, n_readings bigint, speed_sum bigint, "
    "car_count bigint, avg_speed double, status string",
    ("monitor_id",),
)

SESSIONS = Layout(
    "monitor_id string, first_ts timestamp, last_ts timestamp, n_rows bigint, n_bad_speed bigint",
    ("monitor_id", "last_ts"),
    time="last_ts",
)
