"""Merging batches of trips into the stored zone counts."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridelake.operators.metrics import trips_by_pickup_locations
from ridelake.plans.data import TripData
from ridelake.plans.incremental import merge_zone_counts, read_zone_counts, write_zone_counts
from tests.conftest import assert_same_rows


def files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_merge_adds_changed_rows_only_and_can_be_repeated(spark, odd):
    data = TripData(spark, odd)
    trips, zones = data.trips(), data.zones()
    part = F.pmod(F.xxhash64("pickup_datetime", "PULocationID"), F.lit(3))
    table = f"{tempfile.mkdtemp(prefix='zone-counts-')}/table"
    write_zone_counts(trips_by_pickup_locations(trips.where(part == 0), zones), table)
    before = files(table)
    for batch_id in (1, 2, 2, 1):
        merge_zone_counts(spark, table, trips.where(part == batch_id), zones, batch_id)
    after = files(table)
    assert before.items() <= after.items()
    full = trips_by_pickup_locations(trips, zones)
    assert_same_rows(read_zone_counts(spark, table).select(*full.columns).collect(), full.collect())

    merge_zone_counts(spark, table, trips.limit(0), zones, 3)
    assert files(table) == after
    with pytest.raises(ValueError, match="start at 1"):
        merge_zone_counts(spark, table, trips, zones, 0)


def test_a_small_batch_writes_a_single_row(spark, odd):
    data = TripData(spark, odd)
    zones = data.zones()
    trips = data.trips().join(zones.select(F.col("LocationID").cast("int").alias("PULocationID")), "PULocationID", "left_semi")
    table = f"{tempfile.mkdtemp(prefix='zone-counts-')}/table"
    write_zone_counts(trips_by_pickup_locations(trips, zones), table)
    merge_zone_counts(spark, table, trips.limit(1), zones, 1)
    assert spark.read.parquet(f"{table}/since=0/batch=1").count() == 1
