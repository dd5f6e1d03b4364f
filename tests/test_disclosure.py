"""Trip counts for publication against reference SQL and their own laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators import disclosure
from ridelake.plans.data import TripData
from ridelake.workspace import new_work_dir
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_released_counts_match_sql_and_lose_no_trip(spark, scale):
    folder = os.path.join(data_root(), scale)
    data, out = TripData(spark, folder), new_work_dir(spark, "open-test")
    disclosure.publish_trip_counts(data.trips(), data.zones(), f"{out}/released", f"{out}/withheld")
    released = spark.read.parquet(f"{out}/released")
    assert_same_rows(released.collect(), duck(folder).execute(disclosure.PUBLISH_OPEN_TRIP_COUNTS_SQL).fetchall())
    withheld = spark.read.parquet(f"{out}/withheld").first().trips
    known = disclosure.count_by_zone_pair(data.trips(), data.zones()).agg(F.sum("trips")).first()[0]
    assert (released.agg(F.sum("trips")).first()[0] or 0) + withheld == known


def test_left_over_trips_move_to_coarser_groups(spark):
    """Made-up counts: a pair with enough trips, three that reach ten together, some only over the month, some never."""
    days = ["2026-03-01", "2026-03-02"]
    rows = [(days[0], 1, 2, "A", "B", 10), *((days[0], 1, z, "A", "B", 4) for z in (3, 4, 5)), *((d, 6, 7, "C", "C", 6) for d in days), (days[1], 8, 8, "D", None, 9)]
    counted = spark.createDataFrame(rows, "day string, PULocationID int, DOLocationID int, pickup_borough string, dropoff_borough string, trips long")
    released, withheld = disclosure.release_trip_counts(counted.withColumn("period_start", F.to_date("day")))
    found = released.withColumn("period_start", F.col("period_start").cast("string")).collect()
    assert_same_rows(found, [(1, days[0], 1, 2, "A", "B", 10), (2, days[0], None, None, "A", "B", 12), (3, days[0], None, None, "C", "C", 12)])
    assert withheld.first().trips == 9
