"""Operational reports over the trip table.

All of them are aggregations that Spark evaluates in two phases (a partial
aggregate on every task, then a final one after the shuffle), so a license
holding half the trips or a zone holding a tenth is reduced locally before
anything moves. Windows and lookups only ever see aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, TimestampNTZType

from ridelake.functions.calendar import micros_since_epoch, pickup_date, wall_clock_hour
from ridelake.functions.trip_math import flag_is_yes
from ridelake.operators.lookups import ZONE_DETAIL_COLUMNS, zone_keys
from ridelake.operators.metrics import rank_licenses_by_hour, trips_by_license_hour
from ridelake.schema import MONEY_FIELDS, TRIP_FIELDS
from ridelake.workspace import broadcast_if_small

LICENSE = "hvfhs_license_num"


def _count() -> Column:
    return F.count(F.lit(1))


def _ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as ``double``; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _micros_between(start: str, end: str) -> Column:
    """``end - start`` in microseconds (``bigint``)."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def unmatched_license_trips(trips: DataFrame, licenses: DataFrame) -> DataFrame:
    """Trips per license code that the company lookup does not know exactly."""
    counts = trips.groupBy(LICENSE).agg(_count().alias("trips"))
    codes = broadcast_if_small(licenses.select(F.col("Hvfhs_license_num").alias("_code")))
    return counts.join(codes, counts[LICENSE] == codes["_code"], "left_anti")


def zone_activity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Plain pickup and dropoff counts for every zone of the lookup, 0 when none.

    One scan feeds both counts: each trip emits its two ids, tagged, and one
    aggregation counts them per id.
    """
    ends = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("PULocationID").alias("id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
                F.struct(F.col("DOLocationID").alias("id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
            )
        )
    ).where(F.col("id").isNotNull())
    counts = ends.groupBy("id").agg(F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs"))
    keyed = zones.select("LocationID", *ZONE_DETAIL_COLUMNS, F.col("LocationID").try_cast("int").alias("_id"))
    joined = keyed.join(counts, keyed["_id"] == counts["id"], "left")
    return joined.select(
        "LocationID",
        *ZONE_DETAIL_COLUMNS,
        F.coalesce(F.col("pickups"), F.lit(0).cast("bigint")).alias("pickups"),
        F.coalesce(F.col("dropoffs"), F.lit(0).cast("bigint")).alias("dropoffs"),
    )


def _exact_mean(column: Column) -> Column:
    """Exact sum (decimal or integer) over the count of non-null values, as ``double``.

    Exact sums do not depend on the order rows are added in, so the mean is
    the same whatever the partitioning.
    """
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def trips_by_zone_pair(trips: DataFrame) -> DataFrame:
    """Origin-destination matrix on raw ids: trips, mean miles, mean minutes."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        _count().alias("trips"),
        _exact_mean(F.col("trip_miles")).alias("avg_miles"),
        (_exact_mean(F.col("trip_time")) / F.lit(60.0)).alias("avg_minutes"),
    )


def trips_by_borough_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup borough and pickup hour; unknown pickup zones drop out."""
    counts = trips.groupBy(
        F.col("PULocationID").alias("LocationID"), wall_clock_hour("pickup_datetime").alias("pickup_hour")
    ).agg(_count().alias("trips"))
    joined = counts.join(broadcast_if_small(zone_keys(zones)), "LocationID", "inner")
    return joined.groupBy("Borough", "pickup_hour").agg(F.sum("trips").cast("bigint").alias("trips"))


def fare_totals_by_license(trips: DataFrame) -> DataFrame:
    """Trip count and the exact total of every money column per license code."""
    return trips.groupBy(LICENSE).agg(_count().alias("trips"), *[F.sum(c).alias(c) for c in MONEY_FIELDS])


def driver_pay_share_by_license(trips: DataFrame) -> DataFrame:
    """Driver pay over passenger fare per license code, rows with both present."""
    both = trips.where(F.col("driver_pay").isNotNull() & F.col("base_passenger_fare").isNotNull())
    sums = both.groupBy(LICENSE).agg(
        _count().alias("trips"), F.sum("driver_pay").alias("pay_total"), F.sum("base_passenger_fare").alias("fare_total")
    )
    return sums.withColumn("pay_share", _ratio(F.col("pay_total"), F.col("fare_total")))


def daily_trips_by_license(trips: DataFrame) -> DataFrame:
    """Trips and exact tip total per license code and wall-clock pickup date."""
    return trips.groupBy(LICENSE, pickup_date("pickup_datetime").alias("pickup_date")).agg(
        _count().alias("trips"), F.sum("tips").alias("tips")
    )


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Trips per pickup weekday (Sunday 1) and hour, all weeks together."""
    return trips.groupBy(
        F.dayofweek("pickup_datetime").cast("int").alias("pickup_day_of_week"),
        wall_clock_hour("pickup_datetime").alias("pickup_hour"),
    ).agg(_count().alias("trips"))


def airport_trips_by_license_day(trips: DataFrame) -> DataFrame:
    """Trips with a positive airport fee, and their fees, per license and pickup date."""
    airport = trips.where(F.col("airport_fee") > 0)
    return airport.groupBy(LICENSE, pickup_date("pickup_datetime").alias("pickup_date")).agg(
        _count().alias("airport_trips"), F.sum("airport_fee").alias("airport_fees")
    )


def _yes_count(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def shared_ride_match_rate(trips: DataFrame) -> DataFrame:
    """Shared-ride requests and matches per license code, and their ratio."""
    requested = flag_is_yes("shared_request_flag")
    matched = requested & flag_is_yes("shared_match_flag")
    counts = trips.groupBy(LICENSE).agg(
        _count().alias("trips"), _yes_count(requested).alias("requested"), _yes_count(matched).alias("matched")
    )
    return counts.withColumn("match_rate", _ratio(F.col("matched"), F.col("requested")))


def wav_request_match_rate(trips: DataFrame) -> DataFrame:
    """Wheelchair-accessible requests, matches, their ratio and paratransit trips per code."""
    requested = flag_is_yes("wav_request_flag")
    matched = requested & flag_is_yes("wav_match_flag")
    counts = trips.groupBy(LICENSE).agg(
        _count().alias("trips"),
        _yes_count(requested).alias("wav_requested"),
        _yes_count(matched).alias("wav_matched"),
        _yes_count(flag_is_yes("access_a_ride_flag")).alias("access_a_ride"),
    )
    return counts.select(
        LICENSE,
        "trips",
        "wav_requested",
        "wav_matched",
        _ratio(F.col("wav_matched"), F.col("wav_requested")).alias("wav_match_rate"),
        "access_a_ride",
    )


def pickup_wait_by_zone(trips: DataFrame) -> DataFrame:
    """Request-to-pickup wait per raw pickup zone: count, mean and maximum seconds."""
    waits = trips.where(F.col("request_datetime").isNotNull() & F.col("pickup_datetime").isNotNull()).select(
        "PULocationID", _micros_between("request_datetime", "pickup_datetime").alias("wait")
    )
    return waits.groupBy("PULocationID").agg(
        _count().alias("trips"),
        (_exact_mean(F.col("wait").cast("decimal(38,0)")) / F.lit(1e6)).alias("avg_wait_seconds"),
        (F.max("wait").cast("double") / F.lit(1e6)).alias("max_wait_seconds"),
    )


def trips_by_base(trips: DataFrame) -> DataFrame:
    """Trips, distinct pickup zones and hand-offs per dispatching base."""
    handed = F.col("originating_base_num").isNotNull() & ~F.col("originating_base_num").eqNullSafe(
        F.col("dispatching_base_num")
    )
    return trips.groupBy("dispatching_base_num").agg(
        _count().alias("trips"),
        F.count_distinct("PULocationID").alias("pickup_zones"),
        _yes_count(handed).alias("handed_off"),
    )


def top_pickup_zones_per_license(trips: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest raw pickup zones of each license code, ranked."""
    counts = trips.where(F.col("PULocationID").isNotNull()).groupBy(LICENSE, "PULocationID").agg(_count().alias("trips"))
    order = Window.partitionBy(LICENSE).orderBy(F.desc("trips"), F.asc("PULocationID"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select(LICENSE, "rank", "PULocationID", "trips")


def hourly_rank_change(trips: DataFrame) -> DataFrame:
    """Each code's rank per dropoff hour, its rank the hour before, and the change."""
    ranked = rank_licenses_by_hour(trips_by_license_hour(trips)).where(F.col("dropoff_hour").isNotNull())
    current = ranked.select("Hvfhs_license_num", "dropoff_hour", "rank")
    previous = ranked.select(
        F.col("Hvfhs_license_num").alias("_code"),
        (F.col("dropoff_hour") + 1).alias("_hour"),
        F.col("rank").alias("prev_rank"),
    )
    joined = current.join(
        previous,
        current["Hvfhs_license_num"].eqNullSafe(previous["_code"]) & (current["dropoff_hour"] == previous["_hour"]),
        "left",
    )
    return joined.select(
        "Hvfhs_license_num",
        "dropoff_hour",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
    )


def _profile_forms(column: str, data_type) -> tuple[Column, Column]:
    """A value as (text, integer), exactly one set unless null; one-to-one per column.

    Times become microseconds and decimals their unscaled integer, so only
    text columns are compared as text.
    """
    col = F.col(column)
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    if isinstance(data_type, StringType):
        return col, no_number
    if isinstance(data_type, TimestampNTZType):
        return no_text, micros_since_epoch(col)
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return no_text, (col * F.lit(10**data_type.scale)).cast("bigint")
    if isinstance(data_type, (IntegerType, LongType)):
        return no_text, col.cast("bigint")
    return col.cast("string"), no_number


def trip_null_profile(trips: DataFrame) -> DataFrame:
    """Nulls, non-nulls and exact distinct non-null values of each declared column.

    One scan emits a (column, value) pair per cell, each value in an exact
    form (text for text columns, an integer for numbers and times) and nulls
    kept as a group of their own. Counting the pairs per (column, value) runs
    with a map-side pass, so a column with few values costs almost nothing; a
    second, tiny aggregation then sums per column.
    """
    types = {f.name: f.dataType for f in trips.schema.fields}
    cells = []
    for i, name in enumerate(TRIP_FIELDS):
        text, number = _profile_forms(name, types[name])
        cells.append(F.struct(F.lit(i).alias("i"), text.alias("s"), number.alias("n")))
    per_value = trips.select(F.inline(F.array(*cells))).groupBy("i", "s", "n").agg(_count().alias("c"))
    present = F.col("s").isNotNull() | F.col("n").isNotNull()
    per_column = per_value.groupBy("i").agg(
        F.sum(F.when(~present, F.col("c")).otherwise(F.lit(0))).cast("bigint").alias("null_count"),
        F.sum(F.when(present, F.col("c")).otherwise(F.lit(0))).cast("bigint").alias("non_null_count"),
        F.count(F.when(present, F.lit(1))).alias("distinct_count"),
    )
    # Every declared column gets a row, also when the table is empty.
    columns = trips.sparkSession.createDataFrame(list(enumerate(TRIP_FIELDS)), "i int, column_name string")
    joined = columns.join(F.broadcast(per_column), "i", "left").orderBy("i")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "column_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("null_count", "non_null_count", "distinct_count")],
    )


def borough_zone_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per zone, per borough and overall, as one rollup table."""
    counts = trips.groupBy(F.col("PULocationID").alias("LocationID")).agg(_count().alias("trips"))
    matched = counts.join(broadcast_if_small(zone_keys(zones)), "LocationID", "inner")
    rolled = matched.rollup("Borough", "LocationID").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "zone").when(F.col("_g") == 1, "borough").otherwise("all")
    return rolled.select(level.alias("level"), "Borough", "LocationID", "trips")


HOURS = tuple(range(24))


def license_hour_pivot(trips: DataFrame) -> DataFrame:
    """One row per license code with a trip count per dropoff hour and a total."""
    hourly = trips.where(F.col("dropoff_datetime").isNotNull()).select(
        LICENSE, wall_clock_hour("dropoff_datetime").alias("h")
    )
    pivoted = hourly.groupBy(LICENSE).pivot("h", list(HOURS)).agg(_count())
    hour_cols = [F.coalesce(F.col(str(h)), F.lit(0).cast("bigint")).alias(f"h{h:02d}") for h in HOURS]
    out = pivoted.select(LICENSE, *hour_cols)
    return out.withColumn("total", sum((F.col(f"h{h:02d}") for h in HOURS[1:]), F.col("h00")))


def cumulative_daily_trips(trips: DataFrame) -> DataFrame:
    """Daily trips per license code and the running total over the dates."""
    daily = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(LICENSE, pickup_date("pickup_datetime").alias("pickup_date"))
        .agg(_count().alias("trips"))
    )
    running = Window.partitionBy(LICENSE).orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_trips", F.sum("trips").over(running).cast("bigint"))


def base_dispatch_gaps(trips: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Mean and largest gap between consecutive requests of each dispatching base.

    The mean of consecutive gaps telescopes to ``(last - first) / (n - 1)``, so
    it needs no ordering. The largest gap is found in two bounded steps: gaps
    inside each (base, time bucket) come from a window over that bucket only,
    and gaps across buckets from a window over per-bucket first and last
    times. A base holding a third of all requests is thus split into many
    small sorts instead of one.
    """
    rows = trips.where(F.col("dispatching_base_num").isNotNull() & F.col("request_datetime").isNotNull()).select(
        F.col("dispatching_base_num").alias("base"),
        micros_since_epoch("request_datetime").alias("t"),
    )
    bucket_micros = bucket_seconds * 1_000_000
    rows = rows.withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_micros)))
    inner = Window.partitionBy("base", "bucket").orderBy("t")
    gaps = rows.withColumn("gap", F.col("t") - F.lag("t").over(inner))
    buckets = gaps.groupBy("base", "bucket").agg(
        _count().alias("n"), F.min("t").alias("first"), F.max("t").alias("last"), F.max("gap").alias("inner_max")
    )
    across = Window.partitionBy("base").orderBy("bucket")
    buckets = buckets.withColumn("cross_gap", F.col("first") - F.lag("last").over(across))
    per_base = buckets.groupBy("base").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.greatest(F.max("inner_max"), F.max("cross_gap")).alias("max_gap"),
    )
    return per_base.select(
        F.col("base").alias("dispatching_base_num"),
        "trips",
        F.when(F.col("trips") > 1, (F.col("last") - F.col("first")) / F.lit(1e6) / (F.col("trips") - 1)).alias(
            "avg_gap_seconds"
        ),
        F.when(F.col("trips") > 1, F.col("max_gap") / F.lit(1e6)).alias("max_gap_seconds"),
    )


def trip_duration_percentiles_by_license(trips: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of duration per license code.

    Spark's exact percentile keeps a value-to-count map per group, merged
    across tasks, so memory follows the number of distinct durations, not
    the number of trips.
    """
    present = trips.where(F.col("trip_time").isNotNull())
    grouped = present.groupBy(LICENSE).agg(
        _count().alias("trips"), F.percentile(F.col("trip_time"), [0.5, 0.9, 0.99]).alias("_p")
    )
    return grouped.select(
        LICENSE, "trips", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")
    )


def peak_trips_in_progress(trips: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Most trips of each license code under way at once, per pickup date, and when first.

    Exact repeats count once; trips that do not end after they begin are left
    out. A trip is under way from its pickup up to, but not at, its dropoff.
    The running count is taken inside short time buckets, on top of what the
    earlier buckets left under way, so no task sorts all trips of a company.
    """
    timed = trips.select(*TRIP_FIELDS).distinct().where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    begins = F.struct(F.col("pickup_datetime").alias("t"), F.lit(1).alias("change"), F.lit(1).alias("begun"))
    ends = F.struct(F.col("dropoff_datetime").alias("t"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))
    moments = timed.select(F.col(LICENSE).alias("code"), F.inline(F.array(begins, ends))).groupBy("code", "t").agg(
        F.sum("change").alias("change"), F.sum("begun").alias("begun")
    )
    moments = moments.withColumn("bucket", F.floor(micros_since_epoch("t") / F.lit(bucket_seconds * 1_000_000)))
    earlier = Window.partitionBy("code").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        moments.groupBy("code", "bucket")
        .agg(F.sum("change").alias("change"))
        .select(F.col("code").alias("_code"), F.col("bucket").alias("_bucket"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    )
    inside = moments.withColumn("inside", F.sum("change").over(Window.partitionBy("code", "bucket").orderBy("t")))
    counted = inside.join(before, F.col("code").eqNullSafe(F.col("_code")) & (F.col("bucket") == F.col("_bucket")))
    pickups = counted.where(F.col("begun") > 0).withColumn("under_way", F.col("before") + F.col("inside"))
    return pickups.groupBy(F.col("code").alias(LICENSE), pickup_date("t").alias("pickup_date")).agg(
        F.sum("begun").alias("trips"),
        F.max("under_way").alias("peak_trips"),
        F.max_by("t", F.struct("under_way", -micros_since_epoch("t"))).alias("peak_time"),
    )


SHARING_SECONDS = 300


def shared_ride_potential(trips: DataFrame) -> DataFrame:
    """Per pair of zones: trips, trips begun within five minutes of another, and cars saved by pairing them.

    Exact repeats count once. Trips in a row, each at most five minutes after
    the one before, can be paired off neighbour by neighbour, so a run of n
    saves n // 2 cars. Trips in one five-minute bucket always share a run;
    only bucket rows are put in order, however busy the pair.
    """
    known = trips.select(*TRIP_FIELDS).distinct().dropna(subset=["PULocationID", "DOLocationID", "pickup_datetime"])
    window = SHARING_SECONDS * 1_000_000
    begun = known.select("PULocationID", "DOLocationID", micros_since_epoch("pickup_datetime").alias("t"))
    buckets = begun.groupBy("PULocationID", "DOLocationID", F.floor(F.col("t") / window).alias("bucket")).agg(
        _count().alias("n"), F.min("t").alias("first"), F.max("t").alias("last")
    )
    order = Window.partitionBy("PULocationID", "DOLocationID").orderBy("bucket")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > window, F.lit(True)).cast("int")
    runs = buckets.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
    lengths = runs.groupBy("PULocationID", "DOLocationID", "run").agg(F.sum("n").alias("n"))
    return lengths.groupBy("PULocationID", "DOLocationID").agg(
        F.sum("n").alias("trips"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("shareable"),
        F.sum(F.floor(F.col("n") / 2)).alias("saved_cars"),
    )


UNMATCHED_LICENSE_TRIPS_SQL = """
SELECT hvfhs_license_num, count(*) AS trips FROM trip_records t
WHERE NOT EXISTS (SELECT 1 FROM licenses l WHERE l.Hvfhs_license_num = t.hvfhs_license_num)
GROUP BY 1
"""

ZONE_ACTIVITY_SQL = """
SELECT z.LocationID, z.Borough, z.Zone, z.service_zone,
       (SELECT count(*) FROM trip_records t WHERE t.PULocationID = TRY_CAST(z.LocationID AS INTEGER)) AS pickups,
       (SELECT count(*) FROM trip_records t WHERE t.DOLocationID = TRY_CAST(z.LocationID AS INTEGER)) AS dropoffs
FROM zones z
"""

TRIPS_BY_ZONE_PAIR_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trips,
       CAST(sum(trip_miles) AS DOUBLE) / nullif(count(trip_miles), 0) AS avg_miles,
       CAST(sum(trip_time) AS DOUBLE) / nullif(count(trip_time), 0) / 60 AS avg_minutes
FROM trip_records GROUP BY 1, 2
"""

TRIPS_BY_BOROUGH_HOUR_SQL = """
SELECT z.Borough, CAST(hour(t.pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips
FROM trip_records t JOIN zones z ON t.PULocationID = TRY_CAST(z.LocationID AS INTEGER)
GROUP BY 1, 2
"""

FARE_TOTALS_BY_LICENSE_SQL = """
SELECT hvfhs_license_num, count(*) AS trips, sum(base_passenger_fare) AS base_passenger_fare, sum(tolls) AS tolls,
       sum(bcf) AS bcf, sum(sales_tax) AS sales_tax, sum(congestion_surcharge) AS congestion_surcharge,
       sum(airport_fee) AS airport_fee, sum(tips) AS tips, sum(driver_pay) AS driver_pay
FROM trip_records GROUP BY 1
"""

DRIVER_PAY_SHARE_BY_LICENSE_SQL = """
SELECT hvfhs_license_num, count(*) AS trips, sum(driver_pay) AS pay_total, sum(base_passenger_fare) AS fare_total,
       CAST(sum(driver_pay) AS DOUBLE) / nullif(CAST(sum(base_passenger_fare) AS DOUBLE), 0) AS pay_share
FROM trip_records WHERE driver_pay IS NOT NULL AND base_passenger_fare IS NOT NULL GROUP BY 1
"""

DAILY_TRIPS_BY_LICENSE_SQL = """
SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(tips) AS tips
FROM trip_records GROUP BY 1, 2
"""

WEEKDAY_HOUR_DEMAND_SQL = """
SELECT CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips
FROM trip_records GROUP BY 1, 2
"""

AIRPORT_TRIPS_BY_LICENSE_DAY_SQL = """
SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS airport_trips,
       sum(airport_fee) AS airport_fees
FROM trip_records WHERE airport_fee > 0 GROUP BY 1, 2
"""

_YES = "coalesce(upper(regexp_replace({0}, '^\\s+|\\s+$', '', 'g')) = 'Y', false)"

SHARED_RIDE_MATCH_RATE_SQL = f"""
SELECT hvfhs_license_num, count(*) AS trips,
       count(*) FILTER (WHERE {_YES.format('shared_request_flag')}) AS requested,
       count(*) FILTER (WHERE {_YES.format('shared_request_flag')} AND {_YES.format('shared_match_flag')}) AS matched,
       CAST(count(*) FILTER (WHERE {_YES.format('shared_request_flag')} AND {_YES.format('shared_match_flag')}) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE {_YES.format('shared_request_flag')}), 0) AS match_rate
FROM trip_records GROUP BY 1
"""

WAV_REQUEST_MATCH_RATE_SQL = f"""
SELECT hvfhs_license_num, count(*) AS trips,
       count(*) FILTER (WHERE {_YES.format('wav_request_flag')}) AS wav_requested,
       count(*) FILTER (WHERE {_YES.format('wav_request_flag')} AND {_YES.format('wav_match_flag')}) AS wav_matched,
       CAST(count(*) FILTER (WHERE {_YES.format('wav_request_flag')} AND {_YES.format('wav_match_flag')}) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE {_YES.format('wav_request_flag')}), 0) AS wav_match_rate,
       count(*) FILTER (WHERE {_YES.format('access_a_ride_flag')}) AS access_a_ride
FROM trip_records GROUP BY 1
"""

PICKUP_WAIT_BY_ZONE_SQL = """
SELECT PULocationID, count(*) AS trips,
       CAST(sum(epoch_us(pickup_datetime) - epoch_us(request_datetime)) AS DOUBLE) / count(*) / 1e6 AS avg_wait_seconds,
       CAST(max(epoch_us(pickup_datetime) - epoch_us(request_datetime)) AS DOUBLE) / 1e6 AS max_wait_seconds
FROM trip_records WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1
"""

TRIPS_BY_BASE_SQL = """
SELECT dispatching_base_num, count(*) AS trips, count(DISTINCT PULocationID) AS pickup_zones,
       count(*) FILTER (WHERE originating_base_num IS NOT NULL
                        AND originating_base_num IS DISTINCT FROM dispatching_base_num) AS handed_off
FROM trip_records GROUP BY 1
"""

TOP_PICKUP_ZONES_PER_LICENSE_SQL = """
SELECT hvfhs_license_num, CAST(rk AS INTEGER) AS rank, PULocationID, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY hvfhs_license_num ORDER BY trips DESC, PULocationID ASC) AS rk
  FROM (SELECT hvfhs_license_num, PULocationID, count(*) AS trips FROM trip_records
        WHERE PULocationID IS NOT NULL GROUP BY 1, 2) c
) r WHERE rk <= 10
"""

HOURLY_RANK_CHANGE_SQL = """
WITH r AS (
  SELECT lic, h, CAST(row_number() OVER (PARTITION BY h ORDER BY n DESC, lic ASC NULLS LAST) AS INTEGER) AS rk
  FROM (SELECT hvfhs_license_num AS lic, CAST(hour(dropoff_datetime) AS INTEGER) AS h, count(*) AS n
        FROM trip_records GROUP BY 1, 2) c
  WHERE h IS NOT NULL
)
SELECT a.lic AS Hvfhs_license_num, a.h AS dropoff_hour, a.rk AS rank, b.rk AS prev_rank, b.rk - a.rk AS rank_change
FROM r a LEFT JOIN r b ON a.lic IS NOT DISTINCT FROM b.lic AND b.h = a.h - 1
"""

TRIP_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count({name}) AS non_null_count, "
    f"count(DISTINCT {name}) AS distinct_count FROM trip_records"
    for name in TRIP_FIELDS
)

BOROUGH_ZONE_ROLLUP_SQL = """
WITH m AS (
  SELECT z.Borough, t.PULocationID AS LocationID
  FROM trip_records t JOIN zones z ON t.PULocationID = TRY_CAST(z.LocationID AS INTEGER)
)
SELECT 'zone' AS level, Borough, LocationID, count(*) AS trips FROM m GROUP BY 2, 3
UNION ALL SELECT 'borough', Borough, NULL, count(*) FROM m GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM m
"""

LICENSE_HOUR_PIVOT_SQL = (
    "SELECT hvfhs_license_num, "
    + ", ".join(f"count(*) FILTER (WHERE hour(dropoff_datetime) = {h}) AS h{h:02d}" for h in HOURS)
    + ", count(*) AS total FROM trip_records WHERE dropoff_datetime IS NOT NULL GROUP BY 1"
)

CUMULATIVE_DAILY_TRIPS_SQL = """
SELECT hvfhs_license_num, pickup_date, trips,
       CAST(sum(trips) OVER (PARTITION BY hvfhs_license_num ORDER BY pickup_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_trips
FROM (SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
      FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2) d
"""

BASE_DISPATCH_GAPS_SQL = """
WITH g AS (
  SELECT dispatching_base_num AS b,
         CAST(epoch_us(request_datetime) - lag(epoch_us(request_datetime)) OVER (
              PARTITION BY dispatching_base_num ORDER BY request_datetime) AS DOUBLE) / 1e6 AS gap
  FROM trip_records WHERE dispatching_base_num IS NOT NULL AND request_datetime IS NOT NULL
)
SELECT b AS dispatching_base_num, count(*) AS trips, avg(gap) AS avg_gap_seconds, max(gap) AS max_gap_seconds
FROM g GROUP BY 1
"""

TRIP_DURATION_PERCENTILES_BY_LICENSE_SQL = """
SELECT hvfhs_license_num, count(*) AS trips,
       CAST(quantile_cont(trip_time, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(trip_time, 0.9) AS DOUBLE) AS p90,
       CAST(quantile_cont(trip_time, 0.99) AS DOUBLE) AS p99
FROM trip_records WHERE trip_time IS NOT NULL GROUP BY 1
"""

PEAK_TRIPS_IN_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trip_records WHERE dropoff_datetime > pickup_datetime),
e AS (
  SELECT hvfhs_license_num AS code, pickup_datetime AS t, 1 AS change, 1 AS begun FROM d
  UNION ALL SELECT hvfhs_license_num, dropoff_datetime, -1, 0 FROM d
),
m AS (SELECT code, t, sum(change) AS change, sum(begun) AS begun FROM e GROUP BY 1, 2),
r AS (SELECT *, sum(change) OVER (PARTITION BY code ORDER BY t) AS n FROM m),
p AS (SELECT *, max(n) OVER (PARTITION BY code, CAST(t AS DATE)) AS top FROM r WHERE begun > 0)
SELECT code AS hvfhs_license_num, CAST(t AS DATE) AS pickup_date, CAST(sum(begun) AS BIGINT) AS trips,
       CAST(max(n) AS BIGINT) AS peak_trips, min(t) FILTER (WHERE n = top) AS peak_time
FROM p GROUP BY 1, 2
"""

SHARED_RIDE_POTENTIAL_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM trip_records
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND pickup_datetime IS NOT NULL
),
g AS (
  SELECT PULocationID AS p, DOLocationID AS q, epoch_us(pickup_datetime) AS t,
         epoch_us(pickup_datetime) - lag(epoch_us(pickup_datetime)) OVER (
           PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime) AS gap
  FROM d
),
r AS (
  SELECT p, q, sum(CASE WHEN gap <= 300000000 THEN 0 ELSE 1 END) OVER (
           PARTITION BY p, q ORDER BY t ROWS UNBOUNDED PRECEDING) AS run
  FROM g
),
n AS (SELECT p, q, run, count(*) AS n FROM r GROUP BY 1, 2, 3)
SELECT p AS PULocationID, q AS DOLocationID, CAST(sum(n) AS BIGINT) AS trips,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS shareable, CAST(sum(n // 2) AS BIGINT) AS saved_cars
FROM n GROUP BY 1, 2
"""
