"""Streaming jobs over a data folder's broker records, run until drained.

Each job subscribes to the trip topics of the folder's record files, runs its
query in drain mode, and returns the table the query keeps, read back whole.
Outputs and checkpoints go to a fresh folder under the session's checkpoint
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import metrics
from ridelake.operators.messages import (
    INGEST_TRIP_STREAM_SQL,
    decoded_messages_sql,
    drop_null_payloads,
    over_decoded_messages,
    stored_messages_sql,
)
from ridelake.plans.data import TRIP_TOPICS, TripData
from ridelake.settings import parse_settings
from ridelake.sources.tables import read_stored_trips
from ridelake.sources.topics import read_topics
from ridelake.streaming import live_metrics as live
from ridelake.streaming import sessions
from ridelake.streaming.ingest import (
    decoded_trip_stream,
    run_to_completion,
    start_configured_ingest,
    start_ingest,
    start_ingest_with_quarantine,
    stored_schema,
)
from ridelake.workspace import new_work_dir


def _paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = new_work_dir(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def ingest_trip_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous ingest (60-second micro-batches), stopped once caught up."""
    data = TripData(spark, folder)
    out, checkpoint = _paths(spark, "ingest")
    query = start_ingest(spark, data.topic_source(), TRIP_TOPICS, out, checkpoint, once=False)
    run_to_completion(query)
    return read_stored_trips(spark, out)


def ingest_trip_stream_once(spark: SparkSession, folder: str) -> DataFrame:
    """Drain-mode ingest: everything available at start, then a clean stop."""
    data = TripData(spark, folder)
    out, checkpoint = _paths(spark, "ingest-once")
    start_ingest(spark, data.topic_source(), TRIP_TOPICS, out, checkpoint, once=True).awaitTermination()
    return read_stored_trips(spark, out)


def stream_quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest with quarantine, drained; the quarantined records."""
    data = TripData(spark, folder)
    root = new_work_dir(spark, "ingest-quarantine")
    trips_query, bad_query = start_ingest_with_quarantine(
        spark, data.topic_source(), TRIP_TOPICS, f"{root}/trips", f"{root}/quarantine", f"{root}/checkpoint", once=True
    )
    trips_query.awaitTermination()
    bad_query.awaitTermination()
    return spark.read.parquet(f"{root}/quarantine")


# What an analysis of client builds needs of each trip message.
CLIENT_BUILD_FIELDS = (
    ("hvfhs_license_num", "str"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("PULocationID", "int"),
    ("trip_miles", "decimal"),
    ("client_build", "str"),
)


def ingest_with_configured_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with fields of one's own, among them the client build that the declared trip fields lack."""
    root = new_work_dir(spark, "configured")
    settings = parse_settings(
        {
            "root": root,
            "topic_folder": TripData(spark, folder).topic_source().path,
            "topics": list(TRIP_TOPICS),
            "schema": [{"field_name": name, "type": kind} for name, kind in CLIENT_BUILD_FIELDS],
            "partition_key": "hvfhs_license_num",
            "output_table": "trips",
            "quarantine_table": "quarantine",
            "checkpoint_location": f"{root}/checkpoint",
        }
    )
    for query in start_configured_ingest(spark, settings, once=True):
        query.awaitTermination()
    return read_stored_trips(spark, settings.path("trips"), stored=stored_schema(settings.schema), partition_key=settings.partition_key)


_HAS_FIELD_SQL = " OR ".join(f"json_exists(obj, '$.\"{name}\"')" for name, _ in CLIENT_BUILD_FIELDS)
INGEST_WITH_CONFIGURED_SCHEMA_SQL = stored_messages_sql(
    decoded_messages_sql(types=CLIENT_BUILD_FIELDS, where=f"arr IS NOT NULL OR {_HAS_FIELD_SQL}"), CLIENT_BUILD_FIELDS
)


def read_trip_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the trip topics, collected by a drained stream into Parquet."""
    data = TripData(spark, folder)
    out, checkpoint = _paths(spark, "topics")
    records = read_topics(spark, data.topic_source(), TRIP_TOPICS, stream=True)
    query = (
        records.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


def _trips(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return decoded_trip_stream(spark, TripData(spark, folder).topic_source(), TRIP_TOPICS, keep=keep)


def _records(spark: SparkSession, folder: str, topics=TRIP_TOPICS, drop_nulls: bool = True) -> DataFrame:
    records = read_topics(spark, TripData(spark, folder).topic_source(), topics, stream=True)
    return drop_null_payloads(records) if drop_nulls else records


def stream_trips_by_pickup_locations(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-pickups")
    live.start_trips_by_pickup_locations(_trips(spark, folder), TripData(spark, folder).zones(), out, checkpoint).awaitTermination()
    return live.read_trips_by_pickup_locations(spark, out)


def stream_trips_by_dropoff_locations(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-dropoffs")
    live.start_trips_by_dropoff_locations(_trips(spark, folder), TripData(spark, folder).zones(), out, checkpoint).awaitTermination()
    return live.read_trips_by_zone(spark, out)


def stream_avg_tip_by_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-tip-duration")
    live.start_avg_tip_by_trip_duration(_trips(spark, folder), out, checkpoint).awaitTermination()
    return live.read_avg_tip_by_trip_duration(spark, out)


def stream_avg_tip_by_trip_speed(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-tip-speed")
    live.start_avg_tip_by_trip_speed(_trips(spark, folder), out, checkpoint).awaitTermination()
    return live.read_avg_tip_by_trip_speed(spark, out)


def stream_top_licenses_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-ranking")
    live.start_top_licenses_by_hour(_trips(spark, folder), TripData(spark, folder).licenses(), out, checkpoint).awaitTermination()
    return live.read_top_licenses_by_hour(spark, out)


def stream_license_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-hours")
    live.start_license_hour_counts(_trips(spark, folder), out, checkpoint).awaitTermination()
    return live.read_license_hour_counts(spark, out)


def stream_avg_tip_by_trip_distance(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-tips")
    live.start_avg_tip_by_trip_distance(_trips(spark, folder), out, checkpoint).awaitTermination()
    return live.read_avg_tip_by_trip_distance(spark, out)


def stream_zone_counts_15min(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-windows")
    live.start_zone_counts_15min(_trips(spark, folder), out, checkpoint).awaitTermination()
    return live.read_zone_counts_15min(spark, out)


def stream_zone_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-watermark")
    live.start_zone_counts_watermarked(_trips(spark, folder), out, checkpoint).awaitTermination()
    return live.read_zone_counts_watermarked(spark, out)


def stream_base_sessions(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-sessions")
    sessions.start_base_sessions(_trips(spark, folder), out, checkpoint).awaitTermination()
    return sessions.read_base_sessions(spark, out)


def stream_dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-dedupe")
    for query in live.start_dedupe_messages(_records(spark, folder), out, checkpoint):
        query.awaitTermination()
    return live.read_dedupe_messages(spark, out)


def stream_late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-lateness")
    trips = _trips(spark, folder, keep=("topic", "timestamp"))
    live.start_late_message_report(trips, out, checkpoint).awaitTermination()
    return live.read_late_message_report(spark, out)


def stream_topic_partition_throughput(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _paths(spark, "live-throughput")
    records = _records(spark, folder, topics=None, drop_nulls=False)
    live.start_topic_partition_throughput(records, out, checkpoint).awaitTermination()
    return live.read_topic_partition_throughput(spark, out)


# Reference SQL: raw records of the two trip topics.
READ_TRIP_TOPICS_SQL = "SELECT * FROM trip_messages WHERE topic IN ('ride-trips', 'ride-trips-replay')"

# Reference SQL for the live tables: the batch metric over the decoded messages.
STREAM_TRIPS_BY_PICKUP_LOCATIONS_SQL = over_decoded_messages(metrics.TRIPS_BY_PICKUP_LOCATIONS_SQL)
STREAM_TRIPS_BY_DROPOFF_LOCATIONS_SQL = over_decoded_messages(metrics.TRIPS_BY_DROPOFF_LOCATIONS_SQL)
STREAM_TOP_LICENSES_BY_HOUR_SQL = over_decoded_messages(metrics.TOP_LICENSES_BY_HOUR_SQL)
STREAM_LICENSE_HOUR_COUNTS_SQL = over_decoded_messages(metrics.TRIPS_BY_LICENSE_HOUR_SQL)
STREAM_AVG_TIP_BY_TRIP_DISTANCE_SQL = over_decoded_messages(metrics.AVG_TIP_BY_TRIP_DISTANCE_SQL)
STREAM_AVG_TIP_BY_TRIP_DURATION_SQL = over_decoded_messages(metrics.AVG_TIP_BY_TRIP_DURATION_SQL)
STREAM_AVG_TIP_BY_TRIP_SPEED_SQL = over_decoded_messages(metrics.AVG_TIP_BY_TRIP_SPEED_SQL)

STREAM_ZONE_COUNTS_15MIN_SQL = over_decoded_messages("""
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
       PULocationID, count(*) AS trips
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
""")

STREAM_DEDUPE_MESSAGES_SQL = """
SELECT value, count(*) AS copies, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM trip_messages WHERE topic IN ('ride-trips', 'ride-trips-replay') AND value IS NOT NULL
GROUP BY value
"""

STREAM_TOPIC_PARTITION_THROUGHPUT_SQL = """
SELECT topic, partition, date_trunc('minute', timestamp) AS minute, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS payload_bytes
FROM trip_messages GROUP BY 1, 2, 3
"""

# Sessions as gaps and islands: a pickup 30 minutes or more after the
# previous one of its base starts a new session. Of simultaneous pickups the
# one that starts the session is counted first.
STREAM_BASE_SESSIONS_SQL = over_decoded_messages("""
WITH p AS (
  SELECT dispatching_base_num AS base, pickup_datetime AS t,
         CASE WHEN lag(pickup_datetime) OVER (PARTITION BY dispatching_base_num ORDER BY pickup_datetime) IS NULL
                OR pickup_datetime - lag(pickup_datetime) OVER (PARTITION BY dispatching_base_num ORDER BY pickup_datetime)
                   >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM trip_records WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY base ORDER BY t, starts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM p
)
SELECT base AS dispatching_base_num, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS trips
FROM s GROUP BY base, n
""")

STREAM_LATE_MESSAGE_REPORT_SQL = f"""
WITH r AS ({decoded_messages_sql("timestamp")})
SELECT topic, CAST(dropoff_datetime AS DATE) AS dropoff_date, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(timestamp) - epoch_us(dropoff_datetime) > 3600000000) AS late,
       max(CAST(epoch_us(timestamp) - epoch_us(dropoff_datetime) AS DOUBLE) / 1e6) AS max_lateness_seconds
FROM r WHERE dropoff_datetime IS NOT NULL GROUP BY 1, 2
"""
