"""The six published trip metrics and the hourly count they rank.

Each metric aggregates the trip table first (partial aggregation on every
task absorbs license and zone skew) and only then joins a lookup, so the
join sees a few thousand rows whatever the trip volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.calendar import wall_clock_hour
from ridelake.functions.trip_math import exact_speed_mph
from ridelake.operators.lookups import ZONE_DETAIL_COLUMNS, zone_keys, with_license
from ridelake.workspace import broadcast_if_small

# The published zone counts add this offset to every group's trip count.
ZONE_COUNT_OFFSET = 1


def mean_of(column: str) -> Column:
    """Exact decimal sum over the count of non-null values, as ``double``; null if none."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def trips_by_zone(trips: DataFrame, zones: DataFrame, id_col: str, count_offset: int = ZONE_COUNT_OFFSET) -> DataFrame:
    """Trips per license and zone id plus ``count_offset``, with zone details.

    Groups are formed on the raw id before the lookup, so repeated zone names
    never merge rows; null and unknown ids drop out at the join.
    """
    counts = trips.groupBy(
        F.col("hvfhs_license_num").alias("Hvfhs_license_num"),
        F.col(id_col).alias("LocationID"),
    ).agg((F.count(F.lit(1)) + F.lit(count_offset)).alias("trip_count"))
    joined = counts.join(broadcast_if_small(zone_keys(zones)), "LocationID", "inner")
    return joined.select("LocationID", "Hvfhs_license_num", "trip_count", *ZONE_DETAIL_COLUMNS)


def trips_by_pickup_locations(trips: DataFrame, zones: DataFrame, count_offset: int = ZONE_COUNT_OFFSET) -> DataFrame:
    """Trips per license and pickup zone, plus one, with the zone's details."""
    return trips_by_zone(trips, zones, "PULocationID", count_offset)


def trips_by_dropoff_locations(trips: DataFrame, zones: DataFrame, count_offset: int = ZONE_COUNT_OFFSET) -> DataFrame:
    """Trips per license and dropoff zone, plus one, with the zone's details."""
    return trips_by_zone(trips, zones, "DOLocationID", count_offset)


def trips_by_license_hour(trips: DataFrame) -> DataFrame:
    """Plain trip count per exact license code and dropoff hour of day."""
    return trips.groupBy(
        F.col("hvfhs_license_num").alias("Hvfhs_license_num"),
        wall_clock_hour("dropoff_datetime").alias("dropoff_hour"),
    ).agg(F.count(F.lit(1)).alias("count"))


def rank_licenses_by_hour(counts: DataFrame) -> DataFrame:
    """Rank codes within each hour by count descending, code ascending, null last.

    Input is the small per-hour aggregate, so the window's shuffle moves at
    most (codes x 25) rows.
    """
    order = Window.partitionBy("dropoff_hour").orderBy(F.desc("count"), F.asc_nulls_last("Hvfhs_license_num"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def top_licenses_by_hour(trips: DataFrame, licenses: DataFrame) -> DataFrame:
    """Every license's rank within each dropoff hour, with the company name.

    Ranks are assigned before the lookup, so unknown codes leave gaps.
    """
    ranked = rank_licenses_by_hour(trips_by_license_hour(trips))
    return with_license(ranked, licenses, "Hvfhs_license_num").select(
        "Hvfhs_license_num", "dropoff_hour", "count", "rank", "license"
    )


def avg_tip_by_trip_distance(trips: DataFrame) -> DataFrame:
    """Mean tip per exact ``trip_miles`` value; null miles form one group."""
    return trips.groupBy("trip_miles").agg(mean_of("tips").alias("avg_tips"))


def avg_tip_by_trip_duration(trips: DataFrame) -> DataFrame:
    """Mean tip per exact duration in seconds, the duration shown in minutes."""
    grouped = trips.groupBy("trip_time").agg(mean_of("tips").alias("avg_tips"))
    return grouped.select((F.col("trip_time").cast("double") / F.lit(60.0)).alias("trip_time"), "avg_tips")


def avg_tip_by_trip_speed(trips: DataFrame) -> DataFrame:
    """Mean tip per exact speed (decimal, 13 places), the speed shown as ``double``."""
    grouped = trips.groupBy(exact_speed_mph("trip_miles", "trip_time").alias("trip_speed")).agg(
        mean_of("tips").alias("avg_tips")
    )
    return grouped.select(F.col("trip_speed").cast("double").alias("trip_speed"), "avg_tips")


# Key columns of the one-pass aggregate, in grouping-set order.
_ONE_PASS_SETS = {
    "pickup": ("lic", "pu"),
    "dropoff": ("lic", "do"),
    "hour": ("lic", "hour"),
    "miles": ("miles",),
    "seconds": ("seconds",),
    "speed": ("speed",),
}
_ONE_PASS_KEYS = ("lic", "pu", "do", "hour", "miles", "seconds", "speed")


def _grouping_id(keys: tuple[str, ...]) -> int:
    """Spark's ``grouping_id()`` of a set: one bit per key, set when the key is absent."""
    bits = 0
    for position, key in enumerate(_ONE_PASS_KEYS):
        if key not in keys:
            bits |= 1 << (len(_ONE_PASS_KEYS) - 1 - position)
    return bits


def one_pass_aggregate(trips: DataFrame) -> DataFrame:
    """Counts and exact tip sums for all six metrics from a single scan.

    Six grouping sets share one scan and one shuffle; every task first
    reduces its rows for all six sets. The result is small (groups, not
    trips); :func:`metrics_from_aggregate` turns it into the six tables.
    """
    keyed = trips.select(
        F.col("hvfhs_license_num").alias("lic"),
        F.col("PULocationID").alias("pu"),
        F.col("DOLocationID").alias("do"),
        wall_clock_hour("dropoff_datetime").alias("hour"),
        F.col("trip_miles").alias("miles"),
        F.col("trip_time").alias("seconds"),
        exact_speed_mph("trip_miles", "trip_time").alias("speed"),
        "tips",
    )
    return keyed.groupingSets([list(keys) for keys in _ONE_PASS_SETS.values()], *_ONE_PASS_KEYS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("tips").alias("tip_sum"),
        F.count("tips").alias("tip_count"),
    )


def metrics_from_aggregate(
    aggregate: DataFrame, zones: DataFrame, licenses: DataFrame, count_offset: int = ZONE_COUNT_OFFSET
) -> dict[str, DataFrame]:
    """The six metric tables from :func:`one_pass_aggregate`, same rows as the
    per-metric functions."""

    def part(name: str) -> DataFrame:
        return aggregate.where(F.col("gid") == F.lit(_grouping_id(_ONE_PASS_SETS[name])))

    keyed_zones = broadcast_if_small(zone_keys(zones))

    def zone_counts(name: str, key: str) -> DataFrame:
        counts = part(name).select(
            F.col(key).alias("LocationID"),
            F.col("lic").alias("Hvfhs_license_num"),
            (F.col("n") + F.lit(count_offset)).alias("trip_count"),
        )
        return counts.join(keyed_zones, "LocationID", "inner").select(
            "LocationID", "Hvfhs_license_num", "trip_count", *ZONE_DETAIL_COLUMNS
        )

    def mean_tip() -> Column:
        return F.try_divide(F.col("tip_sum").cast("double"), F.col("tip_count")).alias("avg_tips")

    hourly = part("hour").select(
        F.col("lic").alias("Hvfhs_license_num"), F.col("hour").alias("dropoff_hour"), F.col("n").alias("count")
    )
    ranked = with_license(rank_licenses_by_hour(hourly), licenses, "Hvfhs_license_num")
    return {
        "trips_by_pickup_locations": zone_counts("pickup", "pu"),
        "trips_by_dropoff_locations": zone_counts("dropoff", "do"),
        "top_licenses_by_hour": ranked.select("Hvfhs_license_num", "dropoff_hour", "count", "rank", "license"),
        "avg_tip_by_trip_distance": part("miles").select(F.col("miles").alias("trip_miles"), mean_tip()),
        "avg_tip_by_trip_duration": part("seconds").select(
            (F.col("seconds").cast("double") / F.lit(60.0)).alias("trip_time"), mean_tip()
        ),
        "avg_tip_by_trip_speed": part("speed").select(F.col("speed").cast("double").alias("trip_speed"), mean_tip()),
    }


# Reference SQL (DuckDB, over views named after the tables) for the metrics.
TRIPS_BY_PICKUP_LOCATIONS_SQL = """
SELECT t.id AS LocationID, t.lic AS Hvfhs_license_num, t.trip_count, z.Borough, z.Zone, z.service_zone
FROM (SELECT hvfhs_license_num AS lic, PULocationID AS id, count(*) + 1 AS trip_count
      FROM trip_records GROUP BY 1, 2) t
JOIN zones z ON t.id = TRY_CAST(z.LocationID AS INTEGER)
"""

TRIPS_BY_DROPOFF_LOCATIONS_SQL = """
SELECT t.id AS LocationID, t.lic AS Hvfhs_license_num, t.trip_count, z.Borough, z.Zone, z.service_zone
FROM (SELECT hvfhs_license_num AS lic, DOLocationID AS id, count(*) + 1 AS trip_count
      FROM trip_records GROUP BY 1, 2) t
JOIN zones z ON t.id = TRY_CAST(z.LocationID AS INTEGER)
"""

TRIPS_BY_LICENSE_HOUR_SQL = """
SELECT hvfhs_license_num AS Hvfhs_license_num, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour,
       count(*) AS count
FROM trip_records GROUP BY 1, 2
"""

TOP_LICENSES_BY_HOUR_SQL = """
SELECT r.lic AS Hvfhs_license_num, r.dropoff_hour, r.n AS count, r.pos AS rank, l.license
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dropoff_hour ORDER BY n DESC, lic ASC NULLS LAST) AS INTEGER) AS pos
  FROM (SELECT hvfhs_license_num AS lic, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour, count(*) AS n
        FROM trip_records GROUP BY 1, 2) c
) r JOIN licenses l ON r.lic = l.Hvfhs_license_num
"""

AVG_TIP_BY_TRIP_DISTANCE_SQL = """
SELECT trip_miles, CAST(sum(tips) AS DOUBLE) / nullif(count(tips), 0) AS avg_tips
FROM trip_records GROUP BY 1
"""

AVG_TIP_BY_TRIP_DURATION_SQL = """
SELECT CAST(trip_time AS DOUBLE) / 60 AS trip_time, CAST(sum(tips) AS DOUBLE) / nullif(count(tips), 0) AS avg_tips
FROM trip_records GROUP BY trip_records.trip_time
"""

# Speed rounded half up to 13 places in exact integer arithmetic:
# q = round(cents * 36 * 10^13 / seconds), the speed times 10^13.
AVG_TIP_BY_TRIP_SPEED_SQL = """
WITH s AS (
  SELECT tips,
         CAST(round(trip_miles * 100) AS HUGEINT) * CAST(360000000000000 AS HUGEINT) AS num,
         CAST(trip_time AS HUGEINT) AS den
  FROM trip_records
), q AS (
  SELECT tips,
         CASE WHEN den IS NULL OR den = 0 OR num IS NULL THEN NULL
              ELSE sign(num) * sign(den) * ((abs(num) * 2 + abs(den)) // (2 * abs(den))) END AS scaled
  FROM s
)
SELECT CAST(scaled AS DOUBLE) / 1e13 AS trip_speed,
       CAST(sum(tips) AS DOUBLE) / nullif(count(tips), 0) AS avg_tips
FROM q GROUP BY scaled
"""
