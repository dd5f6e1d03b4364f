"""The published metrics against reference SQL, at two scales and on odd rows."""

from __future__ import annotations

import pytest

from ridelake.operators import metrics as m
from ridelake.plans import metric_jobs as jobs
from tests.conftest import assert_same_rows, duck, plan_text

CASES = [
    (jobs.trips_by_pickup_locations, m.TRIPS_BY_PICKUP_LOCATIONS_SQL),
    (jobs.trips_by_dropoff_locations, m.TRIPS_BY_DROPOFF_LOCATIONS_SQL),
    (jobs.trips_by_license_hour, m.TRIPS_BY_LICENSE_HOUR_SQL),
    (jobs.top_licenses_by_hour, m.TOP_LICENSES_BY_HOUR_SQL),
    (jobs.avg_tip_by_trip_distance, m.AVG_TIP_BY_TRIP_DISTANCE_SQL),
    (jobs.avg_tip_by_trip_duration, m.AVG_TIP_BY_TRIP_DURATION_SQL),
    (jobs.avg_tip_by_trip_speed, m.AVG_TIP_BY_TRIP_SPEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_metric_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    actual = job(spark, path).collect()
    expected = duck(path).execute(sql).fetchall()
    assert_same_rows(actual, expected)


def _golden(spark):
    # Seven hand-made trips with ties, rank gaps, nulls and a zero duration.
    rows = [
        ("HV0103", 1, 2, "2024-03-03 08:10:00", "2.50", 600, "1.00"),
        ("HV0103", 1, 2, "2024-03-03 08:20:00", "2.50", 600, "2.00"),
        ("HV0105", 2, 1, "2024-03-03 08:30:00", "5.00", 1200, "6.00"),
        ("HV9999", 1, 999, "2024-03-03 08:40:00", "5.00", 1200, None),
        ("HV9999", 999, 1, "2024-03-03 08:50:00", "1.00", 0, "4.00"),
        ("HV0105", None, None, "2024-03-03 23:59:59", "0.50", 90, None),
        ("HV0102", 2, 2, None, None, None, "5.00"),
    ]
    df = spark.createDataFrame(rows, "lic string, pu int, dl int, d string, mi string, secs int, tip string")
    return df.selectExpr(
        "lic AS hvfhs_license_num",
        "pu AS PULocationID",
        "dl AS DOLocationID",
        "CAST(d AS TIMESTAMP_NTZ) AS dropoff_datetime",
        "CAST(mi AS DECIMAL(11,2)) AS trip_miles",
        "secs AS trip_time",
        "CAST(tip AS DECIMAL(11,2)) AS tips",
    )


def _lookups(spark):
    zones = spark.createDataFrame(
        [("1", "Queens", "Zone A", "Boro Zone"), ("2", "Bronx", "Zone B", "Boro Zone"), ("x", "NA", "N/A", "N/A")],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    licenses = spark.createDataFrame(
        [("HV0102", "A"), ("HV0103", "B"), ("HV0104", "C"), ("HV0105", "D")], "Hvfhs_license_num string, license string"
    )
    return zones, licenses


def test_golden_trips(spark):
    trips = _golden(spark)
    zones, licenses = _lookups(spark)
    pick = {(r.LocationID, r.Hvfhs_license_num, r.trip_count) for r in m.trips_by_pickup_locations(trips, zones).collect()}
    assert pick == {(1, "HV0103", 3), (1, "HV9999", 2), (2, "HV0105", 2), (2, "HV0102", 2)}
    drop = {(r.LocationID, r.Hvfhs_license_num, r.trip_count) for r in m.trips_by_dropoff_locations(trips, zones).collect()}
    assert drop == {(2, "HV0103", 3), (1, "HV0105", 2), (1, "HV9999", 2), (2, "HV0102", 2)}
    top = {(r.Hvfhs_license_num, r.dropoff_hour, r["count"], r["rank"]) for r in m.top_licenses_by_hour(trips, licenses).collect()}
    assert top == {("HV0103", 8, 2, 1), ("HV0105", 8, 1, 3), ("HV0105", 23, 1, 1), ("HV0102", None, 1, 1)}
    dist = {(None if r.trip_miles is None else float(r.trip_miles), r.avg_tips) for r in m.avg_tip_by_trip_distance(trips).collect()}
    assert dist == {(2.5, 1.5), (5.0, 6.0), (1.0, 4.0), (0.5, None), (None, 5.0)}
    dur = {(r.trip_time, r.avg_tips) for r in m.avg_tip_by_trip_duration(trips).collect()}
    assert dur == {(10.0, 1.5), (20.0, 6.0), (0.0, 4.0), (1.5, None), (None, 5.0)}
    speed = {(r.trip_speed, r.avg_tips) for r in m.avg_tip_by_trip_speed(trips).collect()}
    assert speed == {(15.0, 3.0), (20.0, None), (None, 4.5)}


def test_zone_count_offset_zero_gives_true_counts(spark):
    trips = _golden(spark)
    zones, _ = _lookups(spark)
    rows = m.trips_by_pickup_locations(trips, zones, count_offset=0).collect()
    assert sum(r.trip_count for r in rows) == 5


def test_metrics_plan_prunes_columns_and_broadcasts(spark, sf001):
    plan = plan_text(jobs.trips_by_pickup_locations(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<hvfhs_license_num:string,PULocationID:int>" in plan


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_pass_metrics_equal_per_metric_results(spark, request, folder):
    from ridelake.plans.data import TripData

    data = TripData(spark, request.getfixturevalue(folder))
    trips, zones, licenses = data.trips(), data.zones(), data.licenses()
    together = m.metrics_from_aggregate(m.one_pass_aggregate(trips), zones, licenses)
    separate = {
        "trips_by_pickup_locations": m.trips_by_pickup_locations(trips, zones),
        "trips_by_dropoff_locations": m.trips_by_dropoff_locations(trips, zones),
        "top_licenses_by_hour": m.top_licenses_by_hour(trips, licenses),
        "avg_tip_by_trip_distance": m.avg_tip_by_trip_distance(trips),
        "avg_tip_by_trip_duration": m.avg_tip_by_trip_duration(trips),
        "avg_tip_by_trip_speed": m.avg_tip_by_trip_speed(trips),
    }
    assert list(together) == list(separate)
    for name, frame in separate.items():
        assert together[name].schema == frame.schema, name
        assert_same_rows(together[name].collect(), frame.collect())


def test_one_pass_reads_the_trip_table_once(spark, sf001):
    from ridelake.plans.data import TripData

    plan = plan_text(m.one_pass_aggregate(TripData(spark, sf001).trips()))
    import re

    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "Expand" in plan
