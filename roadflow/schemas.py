"""Explicit schemas for the input tables. The library never uses schema inference."""

READINGS = "monitor_id string, ts timestamp, speed int"
MESSAGES = "message_id bigint, ts timestamp, arrived_at timestamp, payload string"
CELLS = "monitor_id string, bucket_ts timestamp, speed_sum bigint, car_count bigint"
HASH_ROWS = "hash_key string, hash_field string, hash_value string"
DUMP = f"{HASH_ROWS}, dumped_at timestamp"
NEIGHBOURS = "target_id string, neighbours array<string>"
EXAMPLES = "example_id bigint, target_id string, anchor_ts timestamp, features array<double>, label int"
MODELS = (
    "model_path string, target_id string, model_version string, "
    "neighbours array<string>, weights array<array<double>>"
)
SPACING = "lags int, step_seconds int, horizon int"
REGISTRY = "target_id string, model_version string, model_path string"
REQUESTS = "request_id bigint, target_id string, as_of_text string"
FORECASTS = "target_id string, as_of timestamp, prediction int"

TABLES = {
    "speed_readings": READINGS,
    "monitor_messages": MESSAGES,
    "minute_cells": CELLS,
    "cell_dump": DUMP,
    "target_neighbours": NEIGHBOURS,
    "labelled_examples": EXAMPLES,
    "saved_models": MODELS,
    "model_registry": REGISTRY,
    "forecast_requests": REQUESTS,
    "stored_forecasts": FORECASTS,
}
