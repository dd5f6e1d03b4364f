"""Approximate summaries and sampling with stated error bounds.

Sketches are merged across tasks by Spark's aggregation framework, so their
memory per group is fixed however many trips a zone or license holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LICENSE = "hvfhs_license_num"

# Relative standard deviation of the distinct-count sketch (HyperLogLog++):
# the 5% error allowance is five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Stored distinct-count summaries have 2^14 registers: a relative standard
# deviation of 0.8%, at most 16 KB each and far less for few bases.
SUMMARY_LOG_REGISTERS = 14


def approx_distinct_bases_per_zone(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact trips and an estimate of distinct dispatching bases per raw pickup zone."""
    return trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("exact_trips"),
        F.approx_count_distinct("dispatching_base_num", rsd).alias("distinct_bases"),
    )


def approx_fare_quantiles_by_license(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of base fare per license code."""
    fares = trips.where(F.col("base_passenger_fare").isNotNull())
    grouped = fares.groupBy(LICENSE).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("base_passenger_fare", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return grouped.select(LICENSE, "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q50", "q90", "q99"))])


def approx_median_trip_time_by_zone(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median duration per raw pickup zone."""
    times = trips.where(F.col("trip_time").isNotNull())
    return times.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_time", 0.5, accuracy).cast("int").alias("median_seconds"),
    )


def frequent_zone_pairs(trips: DataFrame, share: float = 0.005) -> DataFrame:
    """Raw pickup-dropoff pairs carrying at least ``share`` of all trips.

    Pair counts are exact: the pair space is bounded by the zone ids squared,
    so the aggregate is small after each task's partial pass. The total trip
    count is one number computed first (from Parquet footers when the input
    is a plain scan) and used as a literal threshold.
    """
    total = trips.count()
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    return pairs.where(F.col("est_trips") >= F.lit(share * total))


def sample_trips(trips: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Every license code is therefore sampled at the same rate. The draw depends
    on the seed and the row's place in its Parquet file, so the same files give
    the same sample however Spark splits them, and repeated rows are drawn
    one by one. ``trips`` must come straight from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return trips.where(F.shiftrightunsigned(place, 11) < F.lit(int(fraction * 2**53)))


def daily_base_summaries(trips: DataFrame) -> DataFrame:
    """One row per raw pickup zone and pickup date: ``trips`` and ``bases``, a mergeable distinct-count summary.

    Trips without a zone or pickup time are left out. Summaries of later trips
    can be appended to the same table, also for dates that it already holds.
    """
    timed = trips.where(F.col("PULocationID").isNotNull() & F.col("pickup_datetime").isNotNull())
    # Summaries skip empty texts, which are values here; with a prefix none is empty.
    base = F.concat(F.lit("="), "dispatching_base_num")
    return timed.groupBy("PULocationID", F.to_date("pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg(base, SUMMARY_LOG_REGISTERS).alias("bases")
    )


def distinct_bases_by_period(summaries: DataFrame, periods: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Exact trips and estimated distinct bases of each zone in the ``periods`` (in days) up to each date with a pickup.

    Works on the rows of ``daily_base_summaries`` alone: one zone's share of the
    work grows with its dates, not with its trips.
    """
    daily = summaries.groupBy("PULocationID", "date").agg(F.sum("trips").alias("trips"), F.hll_union_agg("bases").alias("bases"))
    daily = daily.withColumn("day", F.unix_date("date"))
    by_day = Window.partitionBy("PULocationID").orderBy("day")
    results = []
    for days in periods:
        period = by_day.rangeBetween(1 - days, Window.currentRow)
        bases = F.hll_sketch_estimate(F.hll_union_agg("bases").over(period))
        results.append(F.struct(F.lit(days).alias("days"), F.sum("trips").over(period).alias("trips"), bases.alias("distinct_bases")))
    merged = daily.select("PULocationID", F.col("date").alias("period_end"), F.array(*results).alias("results"))
    return merged.select("PULocationID", "period_end", F.inline("results"))
