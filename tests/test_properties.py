"""Results do not depend on partition count, ANSI mode or the session time zone."""

from __future__ import annotations

import pytest

from ridelake.plans import batch_jobs, metric_jobs
from tests.conftest import assert_same_rows

JOBS = [
    metric_jobs.trips_by_pickup_locations,
    metric_jobs.top_licenses_by_hour,
    metric_jobs.avg_tip_by_trip_speed,
    batch_jobs.add_calendar_columns,
    batch_jobs.weekday_hour_demand,
    batch_jobs.daily_trips_by_license,
    batch_jobs.pickup_wait_by_zone,
    batch_jobs.trips_by_zone_pair,
    batch_jobs.base_dispatch_gaps,
    batch_jobs.cumulative_daily_trips,
    batch_jobs.decode_json_trips,
    batch_jobs.trip_null_profile,
]

SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_settings_do_not_change_results(spark, odd, job):
    baseline = job(spark, odd).collect()
    previous = {key: spark.conf.get(key) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        changed = job(spark, odd).collect()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert_same_rows(changed, baseline)
