"""Stored period summaries, fastest routes, zones served together and the replay monitor, by brute force."""

from __future__ import annotations

import datetime as dt
import heapq
import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from ridelake.operators import itemsets, sketches
from ridelake.plans import batch_jobs
from ridelake.schema import RECORD_COLUMNS, RECORD_SCHEMA, TRIP_FIELDS, TRIP_SCHEMA
from ridelake.sources.topics import TopicSource, read_topics
from ridelake.streaming.replay import read_replay_lag, start_replay_lag
from ridelake.workspace import new_work_dir
from tests.conftest import assert_same_rows, duck

START = dt.datetime(2026, 3, 1)


def trips_of(spark, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in TRIP_FIELDS) for r in rows], TRIP_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_estimates_are_close(spark, sf001, odd, scale):
    folder = odd if scale == "odd" else sf001
    exact = duck(folder).execute("""
        WITH t AS (SELECT PULocationID AS zone, pickup_datetime::DATE AS day, dispatching_base_num AS base
                   FROM trip_records WHERE PULocationID IS NOT NULL AND pickup_datetime IS NOT NULL),
             ends AS (SELECT DISTINCT zone, day FROM t)
        SELECT e.zone, e.day, p.days, count(*), count(DISTINCT t.base)
        FROM ends e CROSS JOIN (VALUES (1), (7), (28)) p(days)
        JOIN t ON t.zone = e.zone AND t.day <= e.day AND t.day > e.day - p.days::INTEGER
        GROUP BY 1, 2, 3""").fetchall()
    found = {tuple(r)[:3]: (r.trips, r.distinct_bases) for r in batch_jobs.distinct_bases_by_period(spark, folder).collect()}
    assert len(found) == len(exact)
    for zone, day, days, trips, bases in exact:
        n, estimate = found[zone, day, days]
        assert n == trips and abs(estimate - bases) <= -(-bases // 20) and (estimate == 0) == (bases == 0)


def test_period_summaries_take_later_trips_and_many_bases(spark):
    """Made-up trips: 30,000 bases over three dates, an empty base name, a date without a known base."""
    rows = [{"PULocationID": 1, "pickup_datetime": START + dt.timedelta(days=i % 3), "dispatching_base_num": f"B{i}"} for i in range(30_000)]
    rows += [{"PULocationID": 2, "pickup_datetime": START, "dispatching_base_num": base} for base in ("", None)]
    rows += [{"PULocationID": 3, "pickup_datetime": START}, {"PULocationID": 3}, {"pickup_datetime": START}]
    halves = [sketches.daily_base_summaries(trips_of(spark, rows[i::2])) for i in range(2)]
    found = {(r.PULocationID, r.period_end.day, r.days): r for r in sketches.distinct_bases_by_period(halves[0].unionByName(halves[1])).collect()}
    assert found[1, 3, 1].trips == 10_000 and abs(found[1, 3, 1].distinct_bases - 10_000) <= 500
    assert found[1, 3, 28].trips == 30_000 and abs(found[1, 3, 28].distinct_bases - 30_000) <= 1500
    assert (found[2, 1, 7].trips, found[2, 1, 7].distinct_bases) == (2, 1)
    assert (found[3, 1, 7].trips, found[3, 1, 7].distinct_bases) == (1, 0)
    assert len(found) == 15


def fastest(links, source):
    """Dijkstra's algorithm from one zone."""
    best, queue = {}, [(0.0, source)]
    while queue:
        seconds, zone = heapq.heappop(queue)
        if zone not in best:
            best[zone] = seconds
            for following, length in links[zone].items():
                heapq.heappush(queue, (seconds + length, following))
    return best


def check_routes(found, trips):
    times = defaultdict(list)
    for start, end, seconds in trips:
        if start is not None and end is not None and start != end and seconds is not None and seconds > 0:
            times[start, end].append(seconds)
    links = defaultdict(dict)
    for (start, end), values in times.items():
        links[start][end] = float(statistics.median(values))
    expected = {(a, b): s for a in list(links) for b, s in fastest(links, a).items() if a != b}
    assert {(r.from_zone, r.to_zone): r.seconds for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert (r.route[0], r.route[-1]) == (r.from_zone, r.to_zone)
        assert sum(links[a][b] for a, b in itertools.pairwise(r.route)) == r.seconds
        assert r.direct_seconds == links[r.from_zone].get(r.to_zone)


@pytest.mark.parametrize("share", [0.02, 0.3, 1.1])
def test_zones_served_together_by_brute_force(spark, share):
    """Made-up trips of three bases that often serve the same zones, with rows lacking a base, time or zone."""
    random.seed(8)
    rows = [
        {
            "dispatching_base_num": random.choice(["B1", "B1", "B2", "", None]),
            "pickup_datetime": random.choice([None, *(START + dt.timedelta(minutes=random.randrange(1800)) for _ in range(9))]),
            "PULocationID": random.choice([None, -1, 0, 4, 4, 4, 7, 9, 12, 263]),
        }
        for _ in range(900)
    ]
    served = defaultdict(set)
    for r in rows:
        if None not in r.values():
            served[r["dispatching_base_num"], r["pickup_datetime"].replace(minute=0)].add(r["PULocationID"])
    counts = Counter(s for zones in served.values() for size in (1, 2, 3) for s in itertools.combinations(sorted(zones), size))
    expected = []
    for zones, n in counts.items():
        if n >= share * len(served):
            lift = n / len(served)
            for zone in zones:
                lift /= counts[zone,] / len(served)
            expected.append((*zones, *[None] * (3 - len(zones)), n, lift))
    found = itemsets.zones_served_together(trips_of(spark, rows), share)
    assert_same_rows(found.collect(), expected, digits=10)
    assert itemsets.zones_served_together(trips_of(spark, []), share).count() == 0


def test_counts_of_zone_sets_leave_a_task_in_portions():
    zones = list(range(0, 240, 2))
    pairs = list(itertools.combinations(zones, 2))
    hours = pd.DataFrame({"zones": [np.array(zones + [5]), np.array(zones[:50])]})
    frames = list(itemsets.count_extensions(zones, pairs)(iter([hours])))
    assert max(map(len, frames)) <= itemsets.SETS_AT_ONCE * len(zones)
    found = {tuple(z): n for frame in frames for z, n in zip(frame["zones"], frame["base_hours"])}
    assert found == {s: 1 + (s[2] < 100) for s in itertools.combinations(zones, 3)}


def test_replay_lag_reports_each_copy_and_what_never_arrives(spark):
    """Made-up payloads over two days: repeated ones, copies at and beyond the longest lag, and none at all."""
    random.seed(2)
    records = []
    for i in range(400):
        sent = START + dt.timedelta(minutes=7 * i)
        records.append(("sent", i, sent, b"p%d" % (i // 2 if i % 10 < 4 else i)))
        if i % 5:
            lag = random.choice([0, 1, 1800, 3600, 3601, 9000])
            records.append(("replayed", i, sent + dt.timedelta(seconds=lag), records[-1][3]))
    records += [("sent", 1000, START, None), ("replayed", 1000, START, None)]
    source = TopicSource(path=f"{new_work_dir(spark, 'replay-test')}/topic")
    out = new_work_dir(spark, "replay-test")
    records.sort(key=lambda r: r[2])
    for part in (records[:300], records[300:500], records[500:]):
        values = [{"topic": t, "partition": 0, "offset": n, "timestamp": at, "value": value} for t, n, at, value in part]
        spark.createDataFrame([tuple(v.get(c) for c in RECORD_COLUMNS) for v in values], RECORD_SCHEMA).write.mode("append").parquet(source.path)
        start_replay_lag(read_topics(spark, source, ["sent"]), read_topics(spark, source, ["replayed"]), f"{out}/lags", f"{out}/checkpoint").awaitTermination()
    sent, replayed = ([r for r in records if r[0] == t and r[3] is not None] for t in ("sent", "replayed"))
    final = min(sent[-1][2], replayed[-1][2]) - dt.timedelta(minutes=90)
    expected = []
    for _, n, at, value in sent:
        lags = [(m, (later - at).total_seconds()) for _, m, later, copy in replayed if copy == value and 0 <= (later - at).total_seconds() <= 3600]
        expected += [(0, n, 0, m, lag) for m, lag in lags]
        if not lags and at < final:
            expected.append((0, n, None, None, None))
    assert_same_rows(read_replay_lag(spark, f"{out}/lags").collect(), expected)
