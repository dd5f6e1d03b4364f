"""Per-trip derived values: duration in minutes, speed, yes/no flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
# Speeds are exact decimal quotients rounded half up to this many places.
SPEED_SCALE = 13


def trip_minutes(seconds: str | Column = "trip_time") -> Column:
    """Seconds as fractional minutes (``double``); 90 gives 1.5, null stays null."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return col.cast("double") / F.lit(60.0)


def exact_speed_mph(miles: str | Column = "trip_miles", seconds: str | Column = "trip_time") -> Column:
    """Miles per hour as an exact decimal, rounded half up to 13 places.

    Miles are multiplied by 3600 before the one division, so equal ratios
    (2.50 miles in 600 s, 5.00 in 1200 s) give equal values. Zero or null
    durations give null instead of a division error.
    """
    miles_col = F.col(miles) if isinstance(miles, str) else miles
    seconds_col = F.col(seconds) if isinstance(seconds, str) else seconds
    quotient = F.try_divide(miles_col * F.lit(SECONDS_PER_HOUR), seconds_col.cast("decimal(10,0)"))
    return F.round(quotient, SPEED_SCALE)


def trip_speed_mph(miles: str | Column = "trip_miles", seconds: str | Column = "trip_time") -> Column:
    """Average speed in miles per hour as ``double`` (see :func:`exact_speed_mph`)."""
    return exact_speed_mph(miles, seconds).cast("double")


def flag_is_yes(column: str | Column) -> Column:
    """True when a Y/N flag, trimmed and upper-cased, is ``Y``; null is not yes."""
    col = F.col(column) if isinstance(column, str) else column
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.coalesce(F.upper(trimmed) == F.lit("Y"), F.lit(False))
