"""Writing, reading and streaming jobs against reference SQL."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
import pytest

from ridelake.operators import messages
from ridelake.plans import publish_jobs, stream_jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (publish_jobs.refresh_all_metrics, publish_jobs.REFRESH_ALL_METRICS_SQL),
    (publish_jobs.write_trips_partitioned, publish_jobs.WRITE_TRIPS_PARTITIONED_SQL),
    (publish_jobs.publish_metric_table, publish_jobs.PUBLISH_METRIC_TABLE_SQL),
    (stream_jobs.read_trip_topics, stream_jobs.READ_TRIP_TOPICS_SQL),
    (stream_jobs.ingest_trip_stream_once, messages.INGEST_TRIP_STREAM_SQL),
    (stream_jobs.ingest_trip_stream, messages.INGEST_TRIP_STREAM_SQL),
    (stream_jobs.stream_trips_by_pickup_locations, stream_jobs.STREAM_TRIPS_BY_PICKUP_LOCATIONS_SQL),
    (stream_jobs.stream_trips_by_dropoff_locations, stream_jobs.STREAM_TRIPS_BY_DROPOFF_LOCATIONS_SQL),
    (stream_jobs.stream_top_licenses_by_hour, stream_jobs.STREAM_TOP_LICENSES_BY_HOUR_SQL),
    (stream_jobs.stream_license_hour_counts, stream_jobs.STREAM_LICENSE_HOUR_COUNTS_SQL),
    (stream_jobs.stream_avg_tip_by_trip_distance, stream_jobs.STREAM_AVG_TIP_BY_TRIP_DISTANCE_SQL),
    (stream_jobs.stream_avg_tip_by_trip_duration, stream_jobs.STREAM_AVG_TIP_BY_TRIP_DURATION_SQL),
    (stream_jobs.stream_avg_tip_by_trip_speed, stream_jobs.STREAM_AVG_TIP_BY_TRIP_SPEED_SQL),
    (stream_jobs.stream_zone_counts_15min, stream_jobs.STREAM_ZONE_COUNTS_15MIN_SQL),
    (stream_jobs.stream_dedupe_messages, stream_jobs.STREAM_DEDUPE_MESSAGES_SQL),
    (stream_jobs.stream_topic_partition_throughput, stream_jobs.STREAM_TOPIC_PARTITION_THROUGHPUT_SQL),
    (stream_jobs.stream_base_sessions, stream_jobs.STREAM_BASE_SESSIONS_SQL),
    (stream_jobs.stream_late_message_report, stream_jobs.STREAM_LATE_MESSAGE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).collect(), duck(odd).execute(sql).fetchall())


def test_simultaneous_pickups_share_a_session(spark):
    """500 pickups of one base at the same moment of every hour are one session an hour."""
    folder = tempfile.mkdtemp(prefix="simultaneous-")
    # Messages made up for this test.
    duckdb.execute(f"""
        COPY (
          SELECT NULL::BLOB AS key, encode(json_object('dispatching_base_num', 'B1', 'pickup_datetime',
                   strftime(TIMESTAMP '2026-03-01' + to_hours((i * 7919 % 40)::INTEGER), '%Y-%m-%d %H:%M:%S'))::VARCHAR) AS value,
                 'ride-trips' AS topic, 0::INTEGER AS partition, i AS "offset", TIMESTAMP '2026-04-01' AS timestamp, 0::INTEGER AS timestampType
          FROM range(20000) r(i)
        ) TO '{folder}/trip_messages.parquet' (FORMAT parquet)
    """)
    starts = [dt.datetime(2026, 3, 1) + dt.timedelta(hours=h) for h in range(40)]
    expected = [("B1", start, start + dt.timedelta(minutes=30), 500) for start in starts]
    sessions = duck(folder, ["trip_messages"]).execute(stream_jobs.STREAM_BASE_SESSIONS_SQL).fetchall()
    assert_same_rows(sessions, expected)
    assert_same_rows(stream_jobs.stream_base_sessions(spark, folder).collect(), expected)
