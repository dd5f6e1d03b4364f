"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from ridelake.plans import batch_jobs, metric_jobs
from tests.conftest import plan_text

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_JOBS = [
    metric_jobs.trips_by_pickup_locations,
    metric_jobs.top_licenses_by_hour,
    metric_jobs.avg_tip_by_trip_speed,
    batch_jobs.decode_json_trips,
    batch_jobs.message_validation_report,
    batch_jobs.dedupe_redelivered_messages,
    batch_jobs.zone_activity,
    batch_jobs.unmatched_zone_trips,
    batch_jobs.trip_null_profile,
    batch_jobs.base_dispatch_gaps,
    batch_jobs.trip_duration_percentiles_by_license,
    batch_jobs.license_hour_pivot,
    batch_jobs.borough_zone_rollup,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_stay_in_the_jvm(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_metrics_read_only_their_columns(spark, sf001):
    expected = {
        metric_jobs.trips_by_pickup_locations: "hvfhs_license_num:string,PULocationID:int",
        metric_jobs.trips_by_license_hour: "hvfhs_license_num:string,dropoff_datetime:timestamp_ntz",
        metric_jobs.avg_tip_by_trip_distance: "trip_miles:decimal(11,2),tips:decimal(11,2)",
        metric_jobs.avg_tip_by_trip_speed: "trip_miles:decimal(11,2),trip_time:int,tips:decimal(11,2)",
    }
    for job, columns in expected.items():
        assert f"struct<{columns}>" in _read_schemas(plan_text(job(spark, sf001))), job.__name__


def test_lookup_join_sits_above_the_aggregate(spark, sf001):
    plan = plan_text(metric_jobs.trips_by_pickup_locations(spark, sf001))
    tree = plan.split("\n\n")[0]
    join_at = tree.index("BroadcastHashJoin")
    assert tree.index("HashAggregate") > join_at  # the aggregate is below (inside) the join
    assert "SortMergeJoin" not in tree


def test_dispatch_gaps_shuffle_raw_rows_by_base_and_bucket(spark, sf001):
    plan = plan_text(batch_jobs.base_dispatch_gaps(spark, sf001))
    partitionings = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert any("bucket" in p for p in partitionings)


def test_unmatched_zones_never_shuffle_trips(spark, sf001):
    plan = plan_text(batch_jobs.unmatched_zone_trips(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in tree


def test_broadcast_only_within_the_row_bound(spark):
    from ridelake.workspace import broadcast_if_small

    left = spark.range(1000).withColumnRenamed("id", "k")
    lookup = spark.range(50).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = plan_text(left.join(broadcast_if_small(lookup, max_rows=100), "k"))
        unhinted = plan_text(left.join(broadcast_if_small(lookup, max_rows=10), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in unhinted and "SortMergeJoin" in unhinted
