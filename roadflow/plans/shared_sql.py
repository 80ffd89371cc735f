"""Common table expressions shared by the DuckDB queries."""

READINGS_CTE = """
readings AS (
    SELECT *, date_trunc('minute', ts) AS bucket_ts
    FROM speed_readings
    WHERE monitor_id IS NOT NULL AND ts IS NOT NULL AND speed >= 0
),
reading_cells AS (
    SELECT monitor_id, bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
    FROM readings GROUP BY ALL
)"""

MESSAGES_CTE = """
objects AS (
    SELECT message_id, payload FROM monitor_messages
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
),
fields AS (
    SELECT message_id,
        arg_max_null(value ->> '$', id) FILTER (key = 'monitor_id') AS monitor_id,
        arg_max_null(value ->> '$', id) FILTER (key = 'speed') AS speed_text
    FROM objects, json_each(payload) GROUP BY ALL
),
decoded AS (
    SELECT m.*, monitor_id, try_cast(speed_text AS INTEGER) AS speed,
        CASE
            WHEN objects.message_id IS NULL THEN 'not_object'
            WHEN monitor_id IS NULL THEN 'no_monitor'
            WHEN speed_text IS NULL THEN 'no_speed'
            WHEN NOT regexp_full_match(speed_text, '[+]?[0-9]+') OR speed IS NULL THEN 'bad_speed'
            WHEN ts IS NULL THEN 'no_time'
        END AS problem
    FROM monitor_messages m
    LEFT JOIN objects ON objects.message_id = m.message_id
    LEFT JOIN fields ON fields.message_id = m.message_id
),
valid AS (SELECT *, date_trunc('minute', ts) AS bucket_ts FROM decoded WHERE problem IS NULL)"""

ENTRIES_CTE = """
entries AS (
    SELECT target_id, (generate_subscripts(neighbours, 1) - 1)::INTEGER AS list_position,
        unnest(neighbours) AS monitor_id
    FROM target_neighbours
),
pairs AS (SELECT DISTINCT target_id, monitor_id FROM entries WHERE monitor_id IS NOT NULL)"""

REQUESTS_CTE = """
requests AS (
    SELECT request_id, target_id, parsed::TIMESTAMPTZ AS as_of,
        date_trunc('minute', parsed)::TIMESTAMPTZ AS bucket_ts
    FROM (SELECT *, try_strptime(as_of_text, '%Y-%m-%d %H:%M:%S') AS parsed FROM forecast_requests)
    WHERE target_id IS NOT NULL AND year(parsed) > 0
        AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = as_of_text
)"""

MODELS_CTE = """
whole_models AS (
    SELECT *, len(weights[1]) AS n_features FROM saved_models
    WHERE len(weights) = 11 AND len(list_filter(
        weights, lambda w: len(w) = len(weights[1]) AND list_count(w) = len(w)
    )) = 11
),
current_entries AS (
    SELECT target_id, max(model_version) AS model_version,
        arg_max(model_path, model_version) AS model_path,
        count(DISTINCT model_version) AS n_versions
    FROM model_registry GROUP BY ALL
),
current_models AS (
    SELECT e.target_id, e.model_version, neighbours, weights, n_features
    FROM current_entries e JOIN whole_models USING (model_path)
),
fitting_models AS (
    SELECT m.* FROM current_models m JOIN target_neighbours t USING (target_id)
    WHERE m.neighbours IS NOT DISTINCT FROM t.neighbours AND n_features = 3 * len(t.neighbours)
)"""

MARGINS_EXPR = """list_transform(
    weights, lambda w: coalesce(list_sum(list_transform(w, lambda x, i: x * features[i])), 0)
)"""

PREDICTION_EXPR = (
    f"(list_position({MARGINS_EXPR}, list_max({MARGINS_EXPR})) - 1)::INTEGER"
)


def level_expr(speed: str) -> str:
    """Build a SQL expression that buckets a non-null speed into a speed level."""
    return f"least(10, floor(({speed}) / 10))::INTEGER"


def status_expr(level: str) -> str:
    """Build a SQL expression that maps a speed level to a road status."""
    return f"CASE WHEN {level} >= 4 THEN 'clear' WHEN {level} < 4 THEN 'congested' END"


def speeds_cte(name: str = "cells", source_table: str = "minute_cells") -> str:
    """Build a CTE of the non-empty cells in ``source_table`` with ``avg_speed`` and ``level``."""
    return f"""
{name} AS (
    SELECT *, speed_sum / car_count AS avg_speed, {level_expr("speed_sum / car_count")} AS level
    FROM {source_table} WHERE car_count > 0
)"""


def features_cte(
    name: str, keys_table: str, cells_table: str = "cells", lags: str = "[3, 2, 1]"
) -> str:
    """Build a CTE of ``features`` for each known target and ``bucket_ts`` in ``keys_table``.

    Requires the ``entries`` CTE.
    """
    return f"""
{name} AS (
    SELECT p.target_id, p.bucket_ts, coalesce(
        list(coalesce(c.avg_speed, -1) ORDER BY lag DESC, list_position)
            FILTER (list_position IS NOT NULL),
        []
    ) AS features
    FROM (
        SELECT *, unnest({lags}) AS lag FROM (SELECT DISTINCT target_id, bucket_ts FROM {keys_table})
        SEMI JOIN target_neighbours USING (target_id)
    ) p
    LEFT JOIN entries e USING (target_id)
    LEFT JOIN {cells_table} c
        ON c.monitor_id = e.monitor_id AND c.bucket_ts = p.bucket_ts - to_minutes(lag)
    GROUP BY ALL
)"""


def examples_cte(
    name: str = "examples", cells_table: str = "cells", lags: str = "[3, 2, 1]"
) -> str:
    """Build CTEs that compute ``features`` and ``label`` for every target cell.

    Requires the ``entries`` CTE.
    """
    return f"""
{name}_own AS (SELECT monitor_id AS target_id, bucket_ts, level, avg_speed FROM {cells_table}),
{features_cte(f"{name}_vectors", f"{name}_own", cells_table, lags)},
{name} AS (
    SELECT target_id, bucket_ts, features, level AS label, avg_speed
    FROM {name}_own JOIN {name}_vectors USING (target_id, bucket_ts)
)"""


def windows_cte(readings_table: str) -> str:
    """Build CTEs for sliding ``windows`` and the latest per monitor-minute, ``window_cells``."""
    return f"""
windows AS (
    SELECT monitor_id, time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(back) AS window_start,
        window_start + INTERVAL 20 SECOND AS window_end,
        sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
    FROM (SELECT *, unnest([0, 10]) AS back FROM {readings_table}) GROUP BY ALL
),
window_cells AS (
    SELECT monitor_id, date_trunc('minute', window_end) AS bucket_ts,
        arg_max(speed_sum, window_end) AS speed_sum, arg_max(car_count, window_end) AS car_count
    FROM windows GROUP BY ALL
)"""


def hash_rows_query(cells_table: str) -> str:
    """Build a SELECT that encodes the non-empty cells in ``cells_table`` as key-value rows."""
    return f"""
SELECT strftime(bucket_ts, '%Y%m%d') || '_' || monitor_id AS hash_key,
    strftime(bucket_ts, '%H%M') AS hash_field, speed_sum || '-' || car_count AS hash_value
FROM {cells_table} WHERE car_count > 0"""


CELLS_CTE = speeds_cte()

PERIODS_CTE = """
periods AS (
    SELECT *, time_bucket(to_minutes(minutes), bucket_ts) AS period_start
    FROM (
        SELECT *, unnest(['quarter_hour', 'hour', 'day']) AS grain,
            unnest([15, 60, 1440]) AS minutes
        FROM cells
    )
)"""
