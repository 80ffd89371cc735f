"""UTC time arithmetic. Results never depend on the session's time zone."""

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from roadflow.functions.columns import ColumnOrName, to_column

MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400
MINUTES_PER_DAY = DAY // MINUTE
MICROS_PER_SECOND = 1_000_000

_TIME_TEXT = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def utc(moment: str | datetime) -> datetime:
    """Convert a job's time argument, a ``yyyy-MM-dd HH:mm:ss`` string or a datetime, to UTC.

    Strings and naive datetimes are assumed to be in UTC.
    """
    if isinstance(moment, str):
        if not re.fullmatch(_TIME_TEXT, moment):
            raise ValueError(f"expected a time as yyyy-MM-dd HH:mm:ss, got {moment!r}")
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def resolve_run_time(moment: str | datetime | None) -> datetime:
    """Convert ``moment`` with :func:`utc`, defaulting to the current time truncated to seconds."""
    return (
        datetime.now(timezone.utc).replace(microsecond=0)
        if moment is None
        else utc(moment)
    )


def from_epoch(seconds: int) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, timezone.utc)


def get_bucket_start(moment: str | datetime, step_seconds: int = MINUTE) -> datetime:
    """Return the start of the bucket containing ``moment``."""
    return from_epoch(int(utc(moment).timestamp() // step_seconds) * step_seconds)


def to_bucket_index(ts: ColumnOrName, step_seconds: int = MINUTE) -> Column:
    """Return the index of the bucket containing ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / step_seconds)


def from_bucket_index(index: ColumnOrName, step_seconds: int = MINUTE) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return timestamp_seconds(to_column(index).cast("long") * step_seconds)


def floor_time(ts: ColumnOrName, step_seconds: int = MINUTE) -> Column:
    """Truncate ``ts`` to the start of its bucket."""
    return from_bucket_index(to_bucket_index(ts, step_seconds), step_seconds)


def add_seconds(ts: ColumnOrName, seconds: Column | int) -> Column:
    """Shift ``ts`` by a number of elapsed seconds."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from ``start`` to ``end``, after truncating both to the minute."""
    return to_bucket_index(end) - to_bucket_index(start)


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(to_bucket_index(ts, DAY).cast("int"))


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return pmod(to_bucket_index(ts, HOUR), lit(24)).cast("int")


def format_utc(ts: ColumnOrName, date_pattern: str, separator: str = "") -> Column:
    """Format ``ts`` in UTC as ``date_pattern``, then HH, mm and ss joined by ``separator``."""
    return concat(
        date_format(utc_day(ts), date_pattern),
        format_utc_minute(ts, separator),
        lit(separator),
        _pad_two_digits(pmod(unix_seconds(ts), lit(60))),
    )


def format_utc_minute(ts: ColumnOrName, separator: str = "") -> Column:
    """Format the UTC time of day as ``HH`` and ``mm`` joined by ``separator``."""
    minute = pmod(to_bucket_index(ts), lit(60))
    return concat(
        _pad_two_digits(hour_of_day(ts)), lit(separator), _pad_two_digits(minute)
    )


def parse_utc(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null if invalid."""
    text = to_column(text)
    well_formed = text.rlike(rf"\A{_TIME_TEXT}\z")
    return when(well_formed, concat(text, lit("Z")).try_cast("timestamp_ltz"))


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
