"""Streaming versions of the trip metrics and broker reports.

Each ``start_*`` function starts a query over a stream of decoded trips (or
raw records) and keeps a result table current under ``out``; the matching
``read_*`` function returns that table as a batch frame. Aggregation state
lives in the query's checkpoint, so a restart continues the running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.calendar import floor_wall_clock, micros_since_epoch, pickup_date, wall_clock_hour
from ridelake.functions.trip_math import exact_speed_mph
from ridelake.operators.lookups import ZONE_DETAIL_COLUMNS, with_license, zone_keys
from ridelake.operators.metrics import ZONE_COUNT_OFFSET, rank_licenses_by_hour
from ridelake.streaming.live_tables import batch_writer, changelog_writer, current_rows, latest_snapshot
from ridelake.workspace import broadcast_if_small

WINDOW = "15 minutes"
LATE_AFTER_SECONDS = 3600


def _start(frame: DataFrame, mode: str, sink, checkpoint: str, once: bool, interval: str) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def _count():
    return F.count(F.lit(1))


# Pickup-zone counts per license -------------------------------------------------


def start_trips_by_zone(
    trips: DataFrame,
    zones: DataFrame,
    out: str,
    checkpoint: str,
    id_col: str = "PULocationID",
    once: bool = True,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Running trip counts per (license, zone of ``id_col``), published with zone details."""
    counts = trips.groupBy(
        F.col("hvfhs_license_num").alias("Hvfhs_license_num"), F.col(id_col).alias("LocationID")
    ).agg(_count().alias("trips"))
    keyed_zones = zone_keys(zones)

    def publish(batch: DataFrame) -> DataFrame:
        joined = batch.join(broadcast_if_small(keyed_zones), "LocationID", "inner")
        return joined.select(
            "LocationID",
            "Hvfhs_license_num",
            (F.col("trips") + F.lit(ZONE_COUNT_OFFSET)).alias("trip_count"),
            *ZONE_DETAIL_COLUMNS,
        )

    sink = changelog_writer(out, ["LocationID", "Hvfhs_license_num"], publish)
    return _start(counts, "update", sink, checkpoint, once, interval)


def start_trips_by_pickup_locations(
    trips: DataFrame, zones: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Running trip counts per (license, pickup zone), published with zone details."""
    return start_trips_by_zone(trips, zones, out, checkpoint, "PULocationID", once, interval)


def start_trips_by_dropoff_locations(
    trips: DataFrame, zones: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Running trip counts per (license, dropoff zone), published with zone details."""
    return start_trips_by_zone(trips, zones, out, checkpoint, "DOLocationID", once, interval)


def read_trips_by_zone(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, ["LocationID", "Hvfhs_license_num"]).select(
        "LocationID", "Hvfhs_license_num", "trip_count", *ZONE_DETAIL_COLUMNS
    )


read_trips_by_pickup_locations = read_trips_by_zone


# Hourly license counts and ranking ------------------------------------------------


def _license_hour_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        F.col("hvfhs_license_num").alias("Hvfhs_license_num"),
        wall_clock_hour("dropoff_datetime").alias("dropoff_hour"),
    ).agg(_count().alias("count"))


def start_license_hour_counts(trips: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Running trip counts per exact license code and dropoff hour."""
    sink = changelog_writer(out, ["Hvfhs_license_num", "dropoff_hour"])
    return _start(_license_hour_counts(trips), "update", sink, checkpoint, once, interval)


def read_license_hour_counts(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, ["Hvfhs_license_num", "dropoff_hour"]).select(
        "Hvfhs_license_num", "dropoff_hour", "count"
    )


def start_top_licenses_by_hour(
    trips: DataFrame, licenses: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Re-rank licenses within each hour from the running counts after every batch.

    The counts table is small (codes x 25 hours), so each batch receives it
    whole (complete mode), ranks it and publishes a new snapshot.
    """

    def publish(batch: DataFrame) -> DataFrame:
        ranked = rank_licenses_by_hour(batch)
        return with_license(ranked, licenses, "Hvfhs_license_num").select(
            "Hvfhs_license_num", "dropoff_hour", "count", "rank", "license"
        )

    return _start(_license_hour_counts(trips), "complete", batch_writer(out, publish), checkpoint, once, interval)


def read_top_licenses_by_hour(spark: SparkSession, out: str) -> DataFrame:
    return latest_snapshot(spark, out)


# Mean tip per distance ------------------------------------------------------------


def _start_mean_tip(keyed: DataFrame, out: str, checkpoint: str, once: bool, interval: str) -> StreamingQuery:
    """Running exact tip sum and count per ``key``; the mean is taken on publish."""
    sums = keyed.groupBy("key").agg(F.sum("tips").alias("tip_sum"), F.count("tips").alias("tip_count"))

    def publish(batch: DataFrame) -> DataFrame:
        return batch.select("key", F.try_divide(F.col("tip_sum").cast("double"), F.col("tip_count")).alias("avg_tips"))

    return _start(sums, "update", changelog_writer(out, ["key"], publish), checkpoint, once, interval)


def start_avg_tip_by_trip_distance(trips: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Running mean tip per exact distance."""
    return _start_mean_tip(trips.select(F.col("trip_miles").alias("key"), "tips"), out, checkpoint, once, interval)


def read_avg_tip_by_trip_distance(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, ["key"]).select(F.col("key").alias("trip_miles"), "avg_tips")


def start_avg_tip_by_trip_duration(trips: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Running mean tip per exact duration in seconds (shown in minutes on read)."""
    return _start_mean_tip(trips.select(F.col("trip_time").alias("key"), "tips"), out, checkpoint, once, interval)


def read_avg_tip_by_trip_duration(spark: SparkSession, out: str) -> DataFrame:
    rows = current_rows(spark, out, ["key"])
    return rows.select((F.col("key").cast("double") / F.lit(60.0)).alias("trip_time"), "avg_tips")


def start_avg_tip_by_trip_speed(trips: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Running mean tip per exact speed (decimal, 13 places; shown as ``double`` on read)."""
    keyed = trips.select(exact_speed_mph("trip_miles", "trip_time").alias("key"), "tips")
    return _start_mean_tip(keyed, out, checkpoint, once, interval)


def read_avg_tip_by_trip_speed(spark: SparkSession, out: str) -> DataFrame:
    rows = current_rows(spark, out, ["key"])
    return rows.select(F.col("key").cast("double").alias("trip_speed"), "avg_tips")


# Zone counts in 15-minute pickup windows ------------------------------------------


def start_zone_counts_15min(trips: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Trips per raw pickup zone in 15-minute wall-clock pickup windows; late rows still count."""
    windowed = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.window("pickup_datetime", WINDOW).alias("w"), "PULocationID")
        .agg(_count().alias("trips"))
    )

    def publish(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "PULocationID", "trips"
        )

    sink = changelog_writer(out, ["window_start", "PULocationID"], publish)
    return _start(windowed, "update", sink, checkpoint, once, interval)


def read_zone_counts_15min(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, ["window_start", "PULocationID"]).select(
        "window_start", "window_end", "PULocationID", "trips"
    )


def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _as_instant(column: str):
    """Wall-clock ``timestamp_ntz`` as the same wall clock in UTC (``timestamp``)."""
    return F.timestamp_micros(micros_since_epoch(column))


def _as_wall_clock(column):
    return F.timestamp_add("MICROSECOND", F.unix_micros(column), _epoch_ntz())


def start_zone_counts_watermarked(
    trips: DataFrame, out: str, checkpoint: str, delay: str = "1 hour", once: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Finalized 15-minute pickup-zone counts, emitted once the watermark passes.

    Rows arriving later than ``delay`` behind the newest pickup seen are
    dropped; each window is written exactly once by the file sink.
    """
    events = trips.where(F.col("pickup_datetime").isNotNull()).withColumn("event_time", _as_instant("pickup_datetime"))
    windowed = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", WINDOW).alias("w"), "PULocationID")
        .agg(_count().alias("trips"))
        .select(
            _as_wall_clock(F.col("w.start")).alias("window_start"),
            _as_wall_clock(F.col("w.end")).alias("window_end"),
            "PULocationID",
            "trips",
        )
    )
    writer = windowed.writeStream.outputMode("append").format("parquet").option("path", out)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def read_zone_counts_watermarked(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


# Broker-side reports --------------------------------------------------------------


def start_dedupe_messages(
    records: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds"
) -> tuple[StreamingQuery, StreamingQuery]:
    """One row per distinct payload: copies, first and last broker time.

    Payloads are keyed by their SHA-256 digest, so streaming state holds 32
    bytes per payload instead of the payload. One query keeps the counts per
    digest (a changelog under ``out/counts``); the other writes each distinct
    payload once (``out/payloads``, de-duplicated on the digest, exactly-once
    file sink). :func:`read_dedupe_messages` joins the two.
    """
    keyed = records.select(F.sha2(F.col("value"), 256).alias("digest"), "value", "timestamp")
    counts = keyed.groupBy("digest").agg(
        _count().alias("copies"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")
    )
    root = out.rstrip("/")
    counting = _start(counts, "update", changelog_writer(f"{root}/counts", ["digest"]), f"{checkpoint}/counts", once, interval)
    payloads = keyed.select("digest", "value").dropDuplicates(["digest"])
    writer = (
        payloads.writeStream.format("parquet")
        .option("path", f"{root}/payloads")
        .option("checkpointLocation", f"{checkpoint}/payloads")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return counting, writer.start()


def read_dedupe_messages(spark: SparkSession, out: str) -> DataFrame:
    root = out.rstrip("/")
    counts = current_rows(spark, f"{root}/counts", ["digest"])
    payloads = spark.read.parquet(f"{root}/payloads")
    return counts.join(payloads, "digest").select("value", "copies", "first_timestamp", "last_timestamp")


def start_late_message_report(trips: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Per topic and dropoff date: messages, those over an hour late, worst lateness.

    ``trips`` must carry the record's ``topic`` and ``timestamp`` columns.
    """
    lateness = F.timestamp_diff("MICROSECOND", F.col("dropoff_datetime"), F.col("timestamp")).cast("double") / F.lit(1e6)
    rows = trips.where(F.col("dropoff_datetime").isNotNull()).select(
        "topic", pickup_date("dropoff_datetime").alias("dropoff_date"), lateness.alias("lateness")
    )
    report = rows.groupBy("topic", "dropoff_date").agg(
        _count().alias("messages"),
        F.count(F.when(F.col("lateness") > LATE_AFTER_SECONDS, F.lit(1))).alias("late"),
        F.max("lateness").alias("max_lateness_seconds"),
    )
    return _start(report, "update", changelog_writer(out, ["topic", "dropoff_date"]), checkpoint, once, interval)


def read_late_message_report(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, ["topic", "dropoff_date"]).select(
        "topic", "dropoff_date", "messages", "late", "max_lateness_seconds"
    )


def start_topic_partition_throughput(records: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Records and payload bytes per topic, partition and minute of broker time."""
    per_minute = records.groupBy("topic", "partition", floor_wall_clock("timestamp", 60).alias("minute")).agg(
        _count().alias("records"), F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("payload_bytes")
    )
    sink = changelog_writer(out, ["topic", "partition", "minute"])
    return _start(per_minute, "update", sink, checkpoint, once, interval)


def read_topic_partition_throughput(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, ["topic", "partition", "minute"]).select(
        "topic", "partition", "minute", "records", "payload_bytes"
    )
