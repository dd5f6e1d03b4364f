"""Trip counts fit for publication: no released count describes fewer than a set number of trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.lookups import zone_keys
from ridelake.schema import TRIP_FIELDS
from ridelake.workspace import broadcast_if_small, new_work_dir

LEAST_TRIPS = 10
BOROUGHS = ("pickup_borough", "dropoff_borough")
COLUMNS = ("level", "period_start", "PULocationID", "DOLocationID", *BOROUGHS, "trips")


def count_by_zone_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup date and zone pair, with both boroughs; exact repeats count once, unknown zones not at all."""
    boroughs = zone_keys(zones).groupBy("LocationID").agg(F.min("Borough").alias("borough"))
    boroughs = broadcast_if_small(boroughs)
    timed = trips.select(*TRIP_FIELDS).where(F.col("pickup_datetime").isNotNull()).distinct()
    counted = timed.groupBy(F.to_date("pickup_datetime").alias("period_start"), "PULocationID", "DOLocationID").agg(F.count("*").alias("trips"))
    for zone, name in zip(("PULocationID", "DOLocationID"), BOROUGHS):
        counted = counted.join(boroughs.select(F.col("LocationID").alias(zone), F.col("borough").alias(name)), zone)
    return counted


def release_trip_counts(counted: DataFrame, least: int = LEAST_TRIPS) -> tuple[DataFrame, DataFrame]:
    """The counts to publish, and one row with the number of ``trips`` withheld.

    Zone pairs with ``least`` trips on a date are released as they are (level
    1). What is left over is counted by date and boroughs (level 2), then by
    month and boroughs (level 3); what is too little even then is withheld.
    """

    def coarser(left: DataFrame, period: Column) -> DataFrame:
        return left.groupBy(period.alias("period_start"), *BOROUGHS).agg(F.sum("trips").alias("trips"))

    enough = F.col("trips") >= least
    by_date = coarser(counted.where(~enough), F.col("period_start"))
    by_month = coarser(by_date.where(~enough), F.trunc("period_start", "month"))
    levels = [counted, *(df.withColumns({z: F.lit(None).cast("int") for z in ("PULocationID", "DOLocationID")}) for df in (by_date, by_month))]
    released = [df.where(enough).withColumn("level", F.lit(i)).select(*COLUMNS) for i, df in enumerate(levels, 1)]
    withheld = by_month.where(~enough).agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"))
    return released[0].unionByName(released[1]).unionByName(released[2]), withheld


def publish_trip_counts(trips: DataFrame, zones: DataFrame, released_path: str, withheld_path: str, least: int = LEAST_TRIPS) -> None:
    """Write the counts to publish, and apart from them the number of withheld trips; the trips are read once."""
    stored = f"{new_work_dir(trips.sparkSession, 'open-counts')}/by_zone_pair"
    count_by_zone_pair(trips, zones).write.parquet(stored)
    released, withheld = release_trip_counts(trips.sparkSession.read.parquet(stored), least)
    released.write.parquet(released_path)
    withheld.write.parquet(withheld_path)


# Reference SQL (DuckDB): each level groups what the one before left over.
PUBLISH_OPEN_TRIP_COUNTS_SQL = """
WITH z AS (SELECT TRY_CAST(LocationID AS INTEGER) AS id, min(Borough) AS borough FROM zones GROUP BY 1),
t AS (
  SELECT CAST(pickup_datetime AS DATE) AS day, PULocationID AS pu, DOLocationID AS d, a.borough AS ab, b.borough AS bb
  FROM (SELECT DISTINCT * FROM trip_records) JOIN z a ON a.id = PULocationID JOIN z b ON b.id = DOLocationID
  WHERE pickup_datetime IS NOT NULL
), one AS (SELECT *, count(*) OVER (PARTITION BY day, pu, d) AS n FROM t
), two AS (SELECT *, count(*) OVER (PARTITION BY day, ab, bb) AS m FROM one WHERE n < 10
), three AS (SELECT *, count(*) OVER (PARTITION BY date_trunc('month', day), ab, bb) AS k FROM two WHERE m < 10)
SELECT 1 AS level, day AS period_start, pu AS PULocationID, d AS DOLocationID, ab AS pickup_borough, bb AS dropoff_borough, count(*) AS trips
FROM one WHERE n >= 10 GROUP BY ALL
UNION ALL SELECT 2, day, NULL, NULL, ab, bb, count(*) FROM two WHERE m >= 10 GROUP BY ALL
UNION ALL SELECT 3, CAST(date_trunc('month', day) AS DATE), NULL, NULL, ab, bb, count(*) FROM three WHERE k >= 10 GROUP BY ALL
"""
