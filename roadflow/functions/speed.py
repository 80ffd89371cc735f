"""Mean speeds, speed levels and road status."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, try_divide, when

from roadflow.functions.columns import ColumnOrName, to_column

# A level covers 10 km/h, the top level is open-ended, and a road is clear at 40 km/h or above.
LEVEL_WIDTH = 10
MAX_LEVEL = 10
CLEAR_LEVEL = 4
N_LEVELS = MAX_LEVEL + 1
CLEAR_SPEED = CLEAR_LEVEL * LEVEL_WIDTH

# Sentinel for a missing cell in a feature vector. Zero cannot be used because it is a valid speed.
MISSING = -1.0


def mean_speed(
    speed_sum: ColumnOrName = "speed_sum", car_count: ColumnOrName = "car_count"
) -> Column:
    """Return the mean speed of a cell's vehicles, or null for an empty cell."""
    return try_divide(speed_sum, car_count)


def speed_level(
    speed: ColumnOrName, width: int = LEVEL_WIDTH, max_level: int = MAX_LEVEL
) -> Column:
    """Bin a speed into levels of size ``width``, capped at ``max_level``. Nulls propagate."""
    level = floor(to_column(speed) / width)
    return when(level > max_level, max_level).otherwise(level).cast("int")


def congestion_status(level: ColumnOrName, threshold: int = CLEAR_LEVEL) -> Column:
    """Return ``clear`` at or above level ``threshold``, else ``congested``. Nulls propagate."""
    level = to_column(level)
    return when(level >= threshold, "clear").when(level < threshold, "congested")


def is_congested(speed: ColumnOrName) -> Column:
    """Return whether a mean speed is below ``CLEAR_SPEED``."""
    return to_column(speed) < CLEAR_SPEED


def is_same_status(level: ColumnOrName, other: ColumnOrName) -> Column:
    """Return whether two levels are both clear or both congested."""
    return (to_column(level) < CLEAR_LEVEL) == (to_column(other) < CLEAR_LEVEL)
