"""The six published metrics and their hourly count, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import metrics
from ridelake.plans.data import TripData


def trips_by_pickup_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per license and pickup zone, plus one, with zone details."""
    data = TripData(spark, folder)
    return metrics.trips_by_pickup_locations(data.trips(), data.zones())


def trips_by_dropoff_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per license and dropoff zone, plus one, with zone details."""
    data = TripData(spark, folder)
    return metrics.trips_by_dropoff_locations(data.trips(), data.zones())


def trips_by_license_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Plain trip count per license code and dropoff hour of day."""
    return metrics.trips_by_license_hour(TripData(spark, folder).trips())


def top_licenses_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Every license's rank within each dropoff hour, with the company name."""
    data = TripData(spark, folder)
    return metrics.top_licenses_by_hour(data.trips(), data.licenses())


def avg_tip_by_trip_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip per exact trip distance."""
    return metrics.avg_tip_by_trip_distance(TripData(spark, folder).trips())


def avg_tip_by_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip per exact duration, the duration in minutes."""
    return metrics.avg_tip_by_trip_duration(TripData(spark, folder).trips())


def avg_tip_by_trip_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip per exact average speed in miles per hour."""
    return metrics.avg_tip_by_trip_speed(TripData(spark, folder).trips())
