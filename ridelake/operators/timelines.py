"""What lay behind a request: the base's last dropoff, and the riders already waiting.

Rows of one base or zone are put in order inside short time buckets only. A
small table with one row per bucket carries on what earlier buckets left, so a
base or zone with a third of all trips is still many small sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.calendar import micros_since_epoch
from ridelake.schema import TRIP_FIELDS

BUCKET_SECONDS = 60


def _bucket(time: str, seconds: int) -> Column:
    return F.floor(micros_since_epoch(time) / F.lit(seconds * 1_000_000))


def idle_time_before_request(trips: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """For each request with a base, the base's latest dropoff at or before it, its zone, and the seconds between.

    Dropoffs of all rows of the base count, the request's own included. Of
    several dropoffs at that time the smallest known zone is given. Without
    an earlier dropoff all three are null.
    """
    based = trips.where(F.col("dispatching_base_num").isNotNull()).withColumnRenamed("dispatching_base_num", "base")
    # Negated zones: the largest struct is the latest dropoff with the smallest zone, an unknown zone last.
    dropoff = F.struct(F.col("dropoff_datetime").alias("t"), (-F.col("DOLocationID")).alias("zone")).alias("dropoff")
    dropoffs = based.where(F.col("dropoff_datetime").isNotNull()).select("base", _bucket("dropoff_datetime", bucket_seconds).alias("bucket"), dropoff)
    requests = based.where(F.col("request_datetime").isNotNull()).select(
        "base", _bucket("request_datetime", bucket_seconds).alias("bucket"), F.col("request_datetime").alias("request"), "PULocationID"
    )

    buckets = dropoffs.unionByName(requests.select("base", "bucket"), allowMissingColumns=True).groupBy("base", "bucket").agg(F.max("dropoff").alias("dropoff"))
    earlier = Window.partitionBy("base").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("base", "bucket", F.max("dropoff").over(earlier).alias("dropoff")).where("dropoff IS NOT NULL")

    moments = dropoffs.unionByName(carried).unionByName(requests, allowMissingColumns=True)
    # At equal times dropoffs come before requests.
    order = Window.partitionBy("base", "bucket").orderBy(F.coalesce("request", "dropoff.t"), F.col("request").isNotNull())
    found = moments.withColumn("last", F.max("dropoff").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    idle = (micros_since_epoch("request") - micros_since_epoch("last.t")) / F.lit(1e6)
    return found.where("request IS NOT NULL").select(
        F.col("base").alias("dispatching_base_num"),
        F.col("request").alias("request_datetime"),
        "PULocationID",
        F.col("last.t").alias("last_dropoff"),
        (-F.col("last.zone")).alias("last_zone"),
        idle.alias("idle_seconds"),
    )


def waiting_riders_by_zone(trips: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Mean wait for pickup by zone and number of riders already waiting there at the request.

    Exact repeats count once. A rider waits from just after the request until
    just before the pickup; those times themselves don't count. The queue is
    the number of earlier requests minus the number of pickups up to then, so
    no trips are paired.
    """
    timed = trips.select(*TRIP_FIELDS).distinct().where((F.col("pickup_datetime") > F.col("request_datetime")) & F.col("PULocationID").isNotNull())
    wait = micros_since_epoch("pickup_datetime") - micros_since_epoch("request_datetime")
    asks = F.struct(F.col("request_datetime").alias("t"), F.lit(1).alias("asks"), F.lit(0).alias("pickups"), wait.alias("wait"))
    leaves = F.struct(F.col("pickup_datetime").alias("t"), F.lit(0).alias("asks"), F.lit(1).alias("pickups"), F.lit(0).cast("long").alias("wait"))
    moments = timed.select(F.col("PULocationID").alias("zone"), F.inline(F.array(asks, leaves))).groupBy("zone", "t").agg(
        *(F.sum(c).alias(c) for c in ("asks", "pickups", "wait"))
    )
    moments = moments.withColumn("bucket", _bucket("t", bucket_seconds))
    change = F.sum(F.col("asks") - F.col("pickups"))
    earlier = Window.partitionBy("zone").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("zone", "bucket").agg(change.alias("change")).select("zone", "bucket", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("zone", "bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    queued = moments.withColumn("inside", F.coalesce(change.over(inside), F.lit(0))).join(before, ["zone", "bucket"])
    # Whoever is picked up at the very moment no longer waits.
    queued = queued.withColumn("already_waiting", F.col("before") + F.col("inside") - F.col("pickups")).where("asks > 0")
    return queued.groupBy(F.col("zone").alias("PULocationID"), "already_waiting").agg(
        F.sum("asks").alias("requests"), (F.sum("wait") / F.sum("asks") / F.lit(1e6)).alias("avg_wait_seconds")
    )


IDLE_TIME_BEFORE_REQUEST_SQL = """
WITH dropoffs AS (
  SELECT dispatching_base_num, dropoff_datetime, min(DOLocationID) AS zone FROM trip_records
  WHERE dispatching_base_num IS NOT NULL AND dropoff_datetime IS NOT NULL GROUP BY ALL
)
SELECT t.dispatching_base_num, t.request_datetime, t.PULocationID, d.dropoff_datetime, d.zone,
       date_diff('microsecond', d.dropoff_datetime, t.request_datetime) / 1e6
FROM trip_records t ASOF LEFT JOIN dropoffs d
  ON t.dispatching_base_num = d.dispatching_base_num AND t.request_datetime >= d.dropoff_datetime
WHERE t.dispatching_base_num IS NOT NULL AND t.request_datetime IS NOT NULL
"""

WAITING_RIDERS_BY_ZONE_SQL = """
WITH timed AS (
  SELECT row_number() OVER () AS id, PULocationID AS zone, request_datetime AS r, pickup_datetime AS p
  FROM (SELECT DISTINCT * FROM trip_records) WHERE pickup_datetime > request_datetime AND PULocationID IS NOT NULL
), queues AS (
  SELECT a.id, a.zone, date_diff('microsecond', any_value(a.r), any_value(a.p)) AS wait, count(b.id) AS already_waiting
  FROM timed a LEFT JOIN timed b ON a.zone = b.zone AND b.r < a.r AND b.p > a.r GROUP BY a.id, a.zone
)
SELECT zone, already_waiting, count(*), sum(wait) / count(*) / 1e6 FROM queues GROUP BY zone, already_waiting
"""
