"""Column expressions shared by batch and streaming jobs."""

from ridelake.functions.calendar import add_calendar_columns, pickup_date, wall_clock_hour
from ridelake.functions.trip_math import flag_is_yes, trip_minutes, trip_speed_mph

__all__ = [
    "add_calendar_columns",
    "flag_is_yes",
    "pickup_date",
    "trip_minutes",
    "trip_speed_mph",
    "wall_clock_hour",
]
