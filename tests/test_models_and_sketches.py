"""Graph, learning and sketch queries against brute force and their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from ridelake.plans import batch_jobs
from ridelake.plans.data import TripData


def _pairs(folder):
    return duckdb.sql(f"SELECT PULocationID, DOLocationID FROM read_parquet('{folder}/trip_records.parquet')").fetchall()


def test_sketches_stay_within_their_bounds(spark, odd):
    trips = TripData(spark, odd).trips()
    exact = {
        r.PULocationID: (r.n, r.d)
        for r in trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("dispatching_base_num").alias("d")).collect()
    }
    for r in batch_jobs.approx_distinct_bases_per_zone(spark, odd).collect():
        n, d = exact[r.PULocationID]
        assert r.exact_trips == n
        assert (r.distinct_bases == 0) if d == 0 else abs(r.distinct_bases - d) <= math.ceil(0.05 * d)
    fares = defaultdict(list)
    for r in trips.where("base_passenger_fare IS NOT NULL").select("hvfhs_license_num", "base_passenger_fare").collect():
        fares[r[0]].append(r[1])
    for r in batch_jobs.approx_fare_quantiles_by_license(spark, odd).collect():
        values = sorted(fares[r.hvfhs_license_num])
        n = len(values)
        assert r.trips == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_frequent_pairs_and_sample(spark, odd):
    pairs = Counter(_pairs(odd))
    total = sum(pairs.values())
    got = {(r.PULocationID, r.DOLocationID): r.est_trips for r in batch_jobs.approx_frequent_zone_pairs(spark, odd).collect()}
    for pair, count in pairs.items():
        if count >= 0.005 * total:
            assert pair in got
        if count < 0.004 * total:
            assert pair not in got
    assert all(pairs[p] <= est <= pairs[p] + 0.001 * total for p, est in got.items())
    sample = batch_jobs.sample_trips_by_license(spark, odd)
    per_code = Counter(r[0] for r in sample.select("hvfhs_license_num").collect())
    sizes = Counter(r[0] for r in TripData(spark, odd).trips().select("hvfhs_license_num").collect())
    for code, n in sizes.items():
        assert abs(per_code.get(code, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert sample.collect() == batch_jobs.sample_trips_by_license(spark, odd).collect()


def test_approximate_median_duration_within_rank_bound(spark, odd):
    times = defaultdict(list)
    for r in TripData(spark, odd).trips().where("trip_time IS NOT NULL").select("PULocationID", "trip_time").collect():
        times[r[0]].append(r[1])
    for r in batch_jobs.approx_median_trip_time_by_zone(spark, odd).collect():
        values = sorted(times[r.PULocationID])
        n = len(values)
        assert r.trips == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_seconds]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1
