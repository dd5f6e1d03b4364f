"""Calendar parts of pickup and dropoff times.

Trip times are ``timestamp_ntz`` (wall clock, no zone), so weekday, day and
hour never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wall_clock_hour(column: str | Column) -> Column:
    """Hour of day, 0 to 23, as ``int``; null stays null."""
    return F.hour(column).cast("int")


def pickup_date(column: str | Column = "pickup_datetime") -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(column)


def calendar_columns(prefix: str, column: str) -> dict[str, Column]:
    """Weekday (Sunday 1 to Saturday 7), day of month and hour of ``column``."""
    return {
        f"{prefix}_day_of_week": F.dayofweek(column).cast("int"),
        f"{prefix}_day": F.dayofmonth(column).cast("int"),
        f"{prefix}_hour": wall_clock_hour(column),
    }


def add_calendar_columns(df: DataFrame) -> DataFrame:
    """Add the six calendar columns of pickup and dropoff, replacing any present.

    Applying it to its own output changes nothing.
    """
    return df.withColumns(
        {**calendar_columns("pickup", "pickup_datetime"), **calendar_columns("dropoff", "dropoff_datetime")}
    )


EPOCH = "1970-01-01 00:00:00"


def micros_since_epoch(column: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, as ``bigint``.

    Computed on the wall clock itself, so differences never shift with the
    session time zone or daylight-saving changes.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), col)


def floor_wall_clock(column: str | Column, seconds: int) -> Column:
    """A wall-clock time rounded down to a whole multiple of ``seconds`` (minute,
    hour, ...), as ``timestamp_ntz``; independent of the session time zone."""
    micros = micros_since_epoch(column)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, step), F.lit(EPOCH).cast("timestamp_ntz"))
