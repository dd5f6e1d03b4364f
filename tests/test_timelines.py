"""Look-back reports, schema drift, table differences and the clean trip table."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import Counter

import pytest

from ridelake.operators import cleaning, drift, reconcile, timelines
from ridelake.plans import batch_jobs, publish_jobs, stream_jobs
from ridelake.schema import TRIP_FIELDS, TRIP_SCHEMA
from ridelake.settings import parse_settings
from tests.conftest import assert_same_rows, duck

CASES = [
    (batch_jobs.idle_time_before_request, timelines.IDLE_TIME_BEFORE_REQUEST_SQL),
    (batch_jobs.waiting_riders_by_zone, timelines.WAITING_RIDERS_BY_ZONE_SQL),
    (batch_jobs.message_schema_drift, drift.MESSAGE_SCHEMA_DRIFT_SQL),
    (publish_jobs.build_clean_trip_table, cleaning.BUILD_CLEAN_TRIP_TABLE_SQL),
    (stream_jobs.ingest_with_configured_schema, stream_jobs.INGEST_WITH_CONFIGURED_SCHEMA_SQL),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).collect(), duck(odd).execute(sql).fetchall(), digits=11)


def trips_of(spark, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in TRIP_FIELDS) for r in rows], TRIP_SCHEMA)


@pytest.mark.parametrize("bucket_seconds", [1, 60, 10**9])
def test_idle_time_equals_sorted_sweep(spark, bucket_seconds):
    """One base holds most of the made-up trips; the bucket size changes nothing."""
    random.seed(6)
    start = dt.datetime(2026, 3, 1)

    def moment():
        return random.choice([None, *(start + dt.timedelta(seconds=random.randrange(400)) for _ in range(6))])

    rows = [
        {"dispatching_base_num": random.choice(["B1", "B1", "B1", "B2", None]), "request_datetime": moment(), "dropoff_datetime": moment(), "DOLocationID": random.choice([None, 0, 5, 9])}
        for _ in range(400)
    ]
    expected = []
    for row in rows:
        base, request = row["dispatching_base_num"], row["request_datetime"]
        if base is None or request is None:
            continue
        drops = sorted(r["dropoff_datetime"] for r in rows if r["dispatching_base_num"] == base and r["dropoff_datetime"])
        place = bisect.bisect_right(drops, request)
        last = drops[place - 1] if place else None
        zones = [r["DOLocationID"] for r in rows if r["dispatching_base_num"] == base and r["dropoff_datetime"] == last and r["DOLocationID"] is not None]
        expected.append((base, request, last, min(zones, default=None) if last else None, (request - last).total_seconds() if last else None))
    found = timelines.idle_time_before_request(trips_of(spark, rows), bucket_seconds).drop("PULocationID")
    assert_same_rows(found.collect(), expected)


def test_waiting_riders_example(spark):
    at = [dt.datetime(2026, 3, 1, 10, m) for m in range(21)]
    rows = [{"PULocationID": 4, "request_datetime": at[a], "pickup_datetime": at[b]} for a, b in ((0, 10), (5, 7), (7, 20), (7, 20))]
    found = timelines.waiting_riders_by_zone(trips_of(spark, rows))
    assert sorted(tuple(r) for r in found.collect()) == [(4, 0, 1, 600.0), (4, 1, 2, 450.0)]


def test_difference_equals_counters(spark):
    random.seed(8)
    rows = [(random.choice([None, "a", "A", ""]), random.choice([None, 1, 2])) for _ in range(200)]
    left, right = rows[:120] + [("hot", 1)] * 90, rows[120:] + [("hot", 1)] * 90
    tables = [spark.createDataFrame(r, "name string, n int") for r in (left, right)]
    found = {(r.name, r.n): (r.expected, r.stored) for r in reconcile.multiset_difference(*tables, ("name", "n")).collect()}
    counts = Counter(left), Counter(right)
    assert found == {k: (counts[0][k], counts[1][k]) for k in {*left, *right} if counts[0][k] != counts[1][k]}


def test_schema_drift_counts_odd_keys_once(spark):
    """Repeated keys, escapes, nested repeats and payloads that are no object; all made up."""
    payloads = ['{"tips":1,"tips":"x","T\\u0069ps":true}', '{"Tips":null,"a b":{"x":1,"x":2},"":"5"}', "[1]", "{", None, '{"tips":[]} {}']
    at = dt.datetime(2026, 3, 1)
    records = spark.createDataFrame([(at, p and bytearray(p.encode())) for p in payloads], "timestamp timestamp_ntz, value binary")
    found = {r.field: r for r in drift.schema_drift(records, ("tips", "tolls")).collect()}
    assert set(found) == {"tips", "tolls", "Tips", "a b", ""}
    assert found["tips"].declared and found["tips"].messages == 1 and found["tolls"].messages == 0 and found["tolls"].first_timestamp is None
    assert (found["Tips"].near_field, found["Tips"].messages, found["Tips"].booleans, found["Tips"].nulls) == ("tips", 2, 1, 1)
    assert found["a b"].nested == 1 and found["a b"].near_field is None


def test_rejected_trips_are_kept_with_their_reason(spark, sf001, tmp_path):
    data = duck(sf001)
    tables = [spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("trip_records", "zones", "licenses")]
    publish_jobs.write_clean_trips(*tables, f"{tmp_path}/clean", f"{tmp_path}/rejected")
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    clean = data.execute(f"SELECT count(*) FROM ({cleaning.BUILD_CLEAN_TRIP_TABLE_SQL})").fetchall()[0][0]
    assert spark.read.parquet(f"{tmp_path}/clean").count() == clean
    assert clean + rejected.count() == cleaning.tidy_trips(tables[0]).count()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} == {"unknown_license", "unknown_pickup_zone", "unknown_dropoff_zone"}


def test_unknown_type_name_is_an_error_before_reading():
    with pytest.raises(ValueError, match="client_build"):
        parse_settings({"root": "r", "topics": ["t"], "checkpoint_location": "c", "schema": [{"field_name": "client_build", "type": "text"}]})
