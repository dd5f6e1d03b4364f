"""Row-level, schema, message and report queries against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.operators import messages, reports, reshape
from ridelake.plans import batch_jobs as jobs
from tests.conftest import assert_same_rows


def test_calendar_columns_are_idempotent_and_zone_free(spark, sf001):
    from ridelake.functions.calendar import add_calendar_columns

    trips = jobs.scan_trip_table(spark, sf001)
    once = add_calendar_columns(trips)
    assert once.columns == add_calendar_columns(once).columns
    before = once.collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = add_calendar_columns(trips).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_calendar_known_days(spark):
    from ridelake.functions.calendar import add_calendar_columns

    df = spark.createDataFrame(
        [("2024-03-03 08:00:00",), ("2024-03-09 23:59:59",), ("2024-02-29 12:00:00",), (None,)], "t string"
    ).selectExpr("CAST(t AS TIMESTAMP_NTZ) AS pickup_datetime", "CAST(t AS TIMESTAMP_NTZ) AS dropoff_datetime")
    rows = [(r.pickup_day_of_week, r.pickup_day, r.pickup_hour) for r in add_calendar_columns(df).collect()]
    assert rows == [(1, 3, 8), (7, 9, 23), (5, 29, 12), (None, None, None)]


def test_conform_is_idempotent(spark, sf001):
    once = jobs.conform_to_trip_schema(spark, sf001)
    from ridelake.schema import conform

    assert conform(once).collect() == once.collect()


def test_union_of_nothing_is_an_error():
    with pytest.raises(ValueError):
        reshape.union_all([])
    with pytest.raises(ValueError):
        reshape.union_trips_by_name([])


def test_limit_is_a_sub_multiset(spark, sf001):
    from collections import Counter

    all_rows = Counter(tuple(r) for r in jobs.scan_trip_table(spark, sf001).collect())
    taken = Counter(tuple(r) for r in jobs.limit_trips(spark, sf001).collect())
    assert sum(taken.values()) == 20
    assert all(all_rows[row] >= n for row, n in taken.items())
    ordered = reshape.take(jobs.scan_trip_table(spark, sf001), 5, order_by=["trip_time"]).collect()
    assert len(ordered) == 5


def test_metric_plans_read_only_needed_columns(spark, sf001):
    from tests.conftest import plan_text

    plan = plan_text(jobs.fare_totals_by_license(spark, sf001))
    assert "dispatching_base_num" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_null_profile_of_an_empty_table_lists_every_column(spark, sf001):
    empty = jobs.scan_trip_table(spark, sf001).limit(0)
    rows = reports.trip_null_profile(empty).collect()
    assert [r.column_name for r in rows] == list(reports.TRIP_FIELDS)
    assert all((r.null_count, r.non_null_count, r.distinct_count) == (0, 0, 0) for r in rows)


def test_trip_table_reader_applies_legacy_names(spark, odd):
    from ridelake.sources.tables import read_trip_table

    via_reader = read_trip_table(spark, f"{odd}/legacy_trips.parquet", rename_legacy=True)
    assert via_reader.collect() == jobs.conform_to_trip_schema(spark, odd).collect()


def trips_at(spark, *times):
    """Trips of one company between zones 1 and 2, made up for the test; other fields are null."""
    from ridelake.schema import conform

    rows = [("HV0103", 1, 2, f"2026-03-01 {a}:00", f"2026-03-01 {b}:00") for a, b in times]
    made = spark.createDataFrame(rows, "hvfhs_license_num string, PULocationID int, DOLocationID int, a string, b string")
    return conform(made.selectExpr("*", "CAST(a AS TIMESTAMP_NTZ) AS pickup_datetime", "CAST(b AS TIMESTAMP_NTZ) AS dropoff_datetime"))


def test_peak_counts_a_trip_until_its_dropoff(spark):
    trips = trips_at(spark, ("10:00", "10:20"), ("10:10", "10:30"), ("10:20", "10:40"), ("10:20", "10:40"))
    row = reports.peak_trips_in_progress(trips).first()
    assert (row.trips, row.peak_trips, str(row.peak_time)) == (3, 2, "2026-03-01 10:10:00")


def test_shared_rides_pair_neighbours(spark):
    trips = trips_at(spark, ("10:00", "11:00"), ("10:04", "11:00"), ("10:08", "11:00"), ("10:20", "11:00"))
    assert tuple(reports.shared_ride_potential(trips).first()) == (1, 2, 4, 3, 1)


def made_trips(spark, columns, *rows):
    """Trips with the given fields, made up for the test; other fields are null."""
    from ridelake.schema import TRIP_SCHEMA, conform

    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return conform(text.select(*(F.col(c).cast(TRIP_SCHEMA[c].dataType).alias(c) for c in columns)))


def test_bases_count_null_and_handed_off_trips(spark):
    trips = made_trips(
        spark,
        ("dispatching_base_num", "originating_base_num", "PULocationID"),
        ("B1", "B1", "7"),
        ("B1", "B2", "7"),
        ("B1", None, "8"),
        ("B1", "B1 ", None),
        (None, "B1", "7"),
        (None, None, None),
    )
    assert_same_rows(reports.trips_by_base(trips).collect(), [("B1", 4, 2, 2), (None, 2, 1, 1)])


def test_rank_changes_need_the_hour_before(spark):
    def hour(code, hour, trips):
        return [(code, f"2026-03-01 {hour:02d}:30:00")] * trips

    trips = made_trips(
        spark,
        ("hvfhs_license_num", "dropoff_datetime"),
        *hour("A", 8, 3), *hour("B", 8, 1), *hour("A", 9, 1), *hour("B", 9, 2), *hour("A", 11, 1), *hour("A", 0, 1), *hour("A", 23, 1),
    )
    expected = [
        ("A", 0, 1, None, None),
        ("A", 8, 1, None, None),
        ("B", 8, 2, None, None),
        ("A", 9, 2, 1, -1),
        ("B", 9, 1, 2, 1),
        ("A", 11, 1, None, None),
        ("A", 23, 1, None, None),
    ]
    assert_same_rows(reports.hourly_rank_change(trips).collect(), expected)


def test_dispatch_gaps_cross_minutes_and_skip_missing_times(spark):
    trips = made_trips(
        spark,
        ("dispatching_base_num", "request_datetime"),
        ("B1", "2026-03-01 10:00:00"),
        ("B1", "2026-03-01 10:00:50"),
        ("B1", "2026-03-01 10:03:00"),
        ("B1", None),
        ("B2", "2026-03-01 10:00:00"),
        ("B3", "2026-03-01 10:00:00"),
        ("B3", "2026-03-01 10:00:00"),
        (None, "2026-03-01 10:00:00"),
    )
    expected = [("B1", 3, 90.0, 130.0), ("B2", 1, None, None), ("B3", 2, 0.0, 0.0)]
    assert_same_rows(reports.base_dispatch_gaps(trips).collect(), expected)


def test_rollup_adds_zones_up_to_boroughs_and_all(spark):
    zones = spark.createDataFrame(
        [("1", "Bronx", "a", "x"), ("2", "Bronx", "b", "x"), ("3", "Queens", "c", "x")],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    trips = made_trips(spark, ("PULocationID",), ("1",), ("1",), ("2",), ("3",), ("99",), (None,))
    expected = [
        ("zone", "Bronx", 1, 2),
        ("zone", "Bronx", 2, 1),
        ("zone", "Queens", 3, 1),
        ("borough", "Bronx", None, 3),
        ("borough", "Queens", None, 1),
        ("all", None, None, 4),
    ]
    assert_same_rows(reports.borough_zone_rollup(trips, zones).collect(), expected)
