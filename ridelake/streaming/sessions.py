"""Activity sessions of dispatching bases, kept as counts per quarter of an hour.

A session is a run of pickups in which each pickup is less than the gap after
the previous one. Pickups within one quarter of an hour always share a
session, so the stream keeps only the first, last and number of pickups per
base and quarter hour, a built-in aggregation that tasks combine before the
shuffle however busy a base is. Reading joins neighbouring quarters into
sessions; late pickups just change their quarter and may bridge two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.calendar import floor_wall_clock, micros_since_epoch
from ridelake.streaming.live_tables import changelog_writer, current_rows

# Pickups less than this far apart belong to one session (30 minutes).
GAP_MICROS = 30 * 60 * 1_000_000
# Must stay below the gap, so that a bucket never spans two sessions.
BUCKET_SECONDS = 15 * 60
KEYS = ("dispatching_base_num", "bucket")


def start_base_sessions(
    trips: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Keep every base's pickup buckets current; each batch writes the buckets it changed."""
    pickups = trips.where(F.col("dispatching_base_num").isNotNull() & F.col("pickup_datetime").isNotNull())
    buckets = pickups.groupBy(
        "dispatching_base_num", floor_wall_clock("pickup_datetime", BUCKET_SECONDS).alias("bucket")
    ).agg(F.min("pickup_datetime").alias("first"), F.max("pickup_datetime").alias("last"), F.count(F.lit(1)).alias("trips"))
    writer = buckets.writeStream.outputMode("update").foreachBatch(changelog_writer(out, KEYS))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def join_buckets(buckets: DataFrame) -> DataFrame:
    """Sessions from pickup buckets: ``dispatching_base_num, session_start, session_end, trips``."""
    in_order = Window.partitionBy("dispatching_base_num").orderBy("bucket")
    wait = micros_since_epoch("first") - micros_since_epoch(F.lag("last").over(in_order))
    starts = buckets.withColumn("starts", F.coalesce(wait >= GAP_MICROS, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    sessions = numbered.groupBy("dispatching_base_num", "session").agg(
        F.min("first").alias("session_start"),
        F.timestamp_add("MICROSECOND", F.lit(GAP_MICROS), F.max("last")).alias("session_end"),
        F.sum("trips").alias("trips"),
    )
    return sessions.drop("session")


def read_base_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Sessions of each base from the newest state of its buckets."""
    return join_buckets(current_rows(spark, out, KEYS))
