"""Streaming ingest and live tables against their batch equivalents."""

from __future__ import annotations

import datetime as dt
import glob
import json
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.functions.json_codec import decode_trips
from ridelake.operators import metrics
from ridelake.operators.messages import drop_null_payloads, on_topics
from ridelake.plans import stream_jobs
from ridelake.plans.data import TRIP_TOPICS, TripData
from ridelake.schema import RECORD_COLUMNS, RECORD_SCHEMA
from ridelake.sources.tables import read_stored_trips
from ridelake.sources.topics import TopicSource
from ridelake.streaming import live_metrics as live
from tests.conftest import assert_same_rows


def _batch_decoded(spark, folder, keep=()):
    records = drop_null_payloads(on_topics(TripData(spark, folder).messages(), TRIP_TOPICS))
    return decode_trips(records, layout="any", keep=keep)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_topic_match_is_exact(spark):
    # Made-up records on three topics, one a prefix of another.
    rows = [(None, bytearray(b"{}"), t, 0, i, dt.datetime(2026, 3, 1), 0)
            for i, t in enumerate(["ride-trips", "ride-trips-replay", "ride-trips-old", "fleet-telemetry"])]
    root = tempfile.mkdtemp(prefix="topics-")
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(root, mode="append")
    from ridelake.sources.topics import read_topics

    got = {r.topic for r in read_topics(spark, TopicSource(path=root), ["ride-trips", "fleet-telemetry"], stream=False).collect()}
    assert got == {"ride-trips", "fleet-telemetry"}


def test_live_pickup_counts_equal_batch_metric(spark, odd):
    got = stream_jobs.stream_trips_by_pickup_locations(spark, odd)
    expected = metrics.trips_by_pickup_locations(_batch_decoded(spark, odd), TripData(spark, odd).zones())
    assert_same_rows(got.collect(), expected.select(*got.columns).collect())


def test_live_ranking_equals_batch_ranking(spark, sf001):
    got = stream_jobs.stream_top_licenses_by_hour(spark, sf001)
    expected = metrics.top_licenses_by_hour(_batch_decoded(spark, sf001), TripData(spark, sf001).licenses())
    assert_same_rows(got.collect(), expected.collect())


def test_live_hour_counts_and_tips_equal_batch(spark, sf001):
    decoded = _batch_decoded(spark, sf001)
    assert_same_rows(stream_jobs.stream_license_hour_counts(spark, sf001).collect(), metrics.trips_by_license_hour(decoded).collect())
    assert_same_rows(
        stream_jobs.stream_avg_tip_by_trip_distance(spark, sf001).collect(), metrics.avg_tip_by_trip_distance(decoded).collect()
    )


def test_live_windows_equal_batch_windows(spark, sf001):
    decoded = _batch_decoded(spark, sf001).where(F.col("pickup_datetime").isNotNull())
    expected = decoded.groupBy(F.window("pickup_datetime", "15 minutes").alias("w"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    ).select(F.col("w.start"), F.col("w.end"), "PULocationID", "trips")
    assert_same_rows(stream_jobs.stream_zone_counts_15min(spark, sf001).collect(), expected.collect())


def test_watermark_drops_only_late_rows(spark):
    # Made-up pickups: the last one is three hours behind the newest and must be dropped.
    root = tempfile.mkdtemp(prefix="wm-")
    times = ["2026-03-01 10:00:00", "2026-03-01 10:05:00", "2026-03-01 12:00:00", "2026-03-01 14:00:00"]
    batch_a = spark.createDataFrame([(t, 1) for t in times], "p string, z int")
    frames = [batch_a, spark.createDataFrame([("2026-03-01 11:00:00", 1)], "p string, z int")]
    for i, frame in enumerate(frames):
        frame.selectExpr("CAST(p AS TIMESTAMP_NTZ) AS pickup_datetime", "z AS PULocationID").write.parquet(f"{root}/in/{i}")
    schema = "pickup_datetime timestamp_ntz, PULocationID int"
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    for i in range(2):
        stream = spark.readStream.schema(schema).parquet(f"{root}/in/{i}")
        live.start_zone_counts_watermarked(stream, out, f"{ckpt}{i}").awaitTermination()
    starts = sorted(r.window_start.hour * 60 + r.window_start.minute for r in spark.read.parquet(out).collect())
    assert 11 * 60 not in starts


def test_sessions_match_brute_force(spark, sf001):
    got = {(r.dispatching_base_num, r.session_start): (r.session_end, r.trips) for r in stream_jobs.stream_base_sessions(spark, sf001).collect()}
    rows = _batch_decoded(spark, sf001).where("dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL")
    by_base = {}
    for r in rows.select("dispatching_base_num", "pickup_datetime").collect():
        by_base.setdefault(r[0], []).append(r[1])
    expected = {}
    gap = dt.timedelta(minutes=30)
    for base, times in by_base.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev >= gap:
                expected[(base, start)] = (prev + gap, n)
                start, n = t, 0
            prev, n = t, n + 1
        expected[(base, start)] = (prev + gap, n)
    assert got == expected


def test_stream_dedupe_and_reports(spark, sf001):
    records = drop_null_payloads(on_topics(TripData(spark, sf001).messages(), TRIP_TOPICS))
    expected = records.groupBy("value").agg(F.count(F.lit(1)), F.min("timestamp"), F.max("timestamp"))
    assert_same_rows(stream_jobs.stream_dedupe_messages(spark, sf001).collect(), expected.collect())
    everything = TripData(spark, sf001).messages()
    minute = F.expr(
        "make_timestamp_ntz(year(timestamp), month(timestamp), day(timestamp), hour(timestamp), minute(timestamp), 0)"
    )
    per_minute = everything.groupBy("topic", "partition", minute).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.length("value")), F.lit(0))
    )
    got = stream_jobs.stream_topic_partition_throughput(spark, sf001).collect()
    assert_same_rows(got, per_minute.collect())
    late = stream_jobs.stream_late_message_report(spark, sf001)
    decoded = _batch_decoded(spark, sf001, keep=("topic", "timestamp")).where("dropoff_datetime IS NOT NULL")
    lateness = (F.unix_micros(F.col("timestamp").cast("timestamp")) - F.unix_micros(F.col("dropoff_datetime").cast("timestamp"))) / 1e6
    expected = decoded.groupBy("topic", F.to_date("dropoff_datetime")).agg(
        F.count(F.lit(1)), F.count(F.when(lateness > 3600, 1)), F.max(lateness)
    )
    assert_same_rows(late.collect(), expected.collect())


def test_live_dropoff_counts_and_tip_means_equal_batch(spark, odd):
    decoded = _batch_decoded(spark, odd)
    zones = TripData(spark, odd).zones()
    got = stream_jobs.stream_trips_by_dropoff_locations(spark, odd)
    assert_same_rows(got.collect(), metrics.trips_by_dropoff_locations(decoded, zones).select(*got.columns).collect())
    assert_same_rows(stream_jobs.stream_avg_tip_by_trip_duration(spark, odd).collect(), metrics.avg_tip_by_trip_duration(decoded).collect())
    assert_same_rows(stream_jobs.stream_avg_tip_by_trip_speed(spark, odd).collect(), metrics.avg_tip_by_trip_speed(decoded).collect())


def test_late_pickup_bridges_sessions_across_batches(spark, monkeypatch):
    from ridelake.streaming import live_tables
    from ridelake.streaming.sessions import read_base_sessions, start_base_sessions

    monkeypatch.setattr(live_tables, "DEFAULT_FULL_EVERY", 1)

    # Made-up pickups: the second batch's 10:25 joins two earlier sessions into one.
    root = tempfile.mkdtemp(prefix="sessions-")
    schema = "dispatching_base_num string, pickup_datetime timestamp_ntz"
    first = [("B1", "2026-03-01 10:00:00"), ("B1", "2026-03-01 10:50:00"), ("B2", "2026-03-01 09:00:00")]
    second = [("B1", "2026-03-01 10:25:00")]
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, "b string, p string").selectExpr(
            "b AS dispatching_base_num", "CAST(p AS TIMESTAMP_NTZ) AS pickup_datetime"
        ).write.parquet(f"{root}/in/part{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/in")
        start_base_sessions(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = sorted((r.dispatching_base_num, str(r.session_start), str(r.session_end), r.trips)
                 for r in read_base_sessions(spark, f"{root}/out").collect())
    assert got == [
        ("B1", "2026-03-01 10:00:00", "2026-03-01 11:20:00", 3),
        ("B2", "2026-03-01 09:00:00", "2026-03-01 09:30:00", 1),
    ]


def test_bucket_sessions_match_a_sequential_sweep(spark):
    import random
    from datetime import datetime, timedelta

    from pyspark.sql import functions as F

    from ridelake.functions.calendar import floor_wall_clock
    from ridelake.streaming.sessions import BUCKET_SECONDS, join_buckets

    # One base holds most pickups; gaps of exactly 30 minutes end a session.
    draw = random.Random(5)
    day = datetime(2026, 3, 1)
    pickups = [("B1" if draw.random() < 0.9 else "B2", day + timedelta(minutes=15 * draw.randrange(1500))) for _ in range(600)]
    made = spark.createDataFrame(pickups, "dispatching_base_num string, at timestamp_ntz")
    buckets = made.groupBy("dispatching_base_num", floor_wall_clock("at", BUCKET_SECONDS).alias("bucket")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("trips")
    )
    got = sorted(tuple(r) for r in join_buckets(buckets).select("dispatching_base_num", "session_start", "session_end", "trips").collect())
    expected = []
    for base, at in sorted(pickups):
        if expected and expected[-1][0] == base and at < expected[-1][2]:
            expected[-1] = (base, expected[-1][1], at + timedelta(minutes=30), expected[-1][3] + 1)
        else:
            expected.append((base, at, at + timedelta(minutes=30), 1))
    assert got == expected


def test_changelog_with_full_tables_over_many_batches(spark, sf001, monkeypatch):
    from ridelake.streaming import live_tables

    monkeypatch.setattr(live_tables, "DEFAULT_FULL_EVERY", 2)
    records = TripData(spark, sf001).messages().select(*RECORD_COLUMNS)
    root = tempfile.mkdtemp(prefix="changelog-")
    for part in range(5):
        records.where(F.pmod(F.col("offset"), F.lit(5)) == part).write.parquet(f"{root}/topic/part{part}")
    source = TopicSource(path=f"{root}/topic", options={"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"})
    from ridelake.sources.topics import read_topics

    stream = drop_null_payloads(read_topics(spark, source, TRIP_TOPICS, stream=True))
    for query in live.start_dedupe_messages(stream, f"{root}/out", f"{root}/ckpt"):
        query.awaitTermination()
    kinds = {r.kind for r in spark.read.parquet(f"{root}/out/counts").select("kind").distinct().collect()}
    assert kinds == {"delta", "full"}
    expected = drop_null_payloads(on_topics(records, TRIP_TOPICS)).groupBy("value").agg(
        F.count(F.lit(1)), F.min("timestamp"), F.max("timestamp")
    )
    assert_same_rows(live.read_dedupe_messages(spark, f"{root}/out").collect(), expected.collect())


def test_watermarked_windows_are_exactly_the_finished_ones(spark, sf001):
    decoded = _batch_decoded(spark, sf001).where(F.col("pickup_datetime").isNotNull())
    newest = decoded.agg(F.max("pickup_datetime")).first()[0]
    windows = decoded.groupBy(F.window("pickup_datetime", "15 minutes").alias("w"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    cutoff = F.lit(newest).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR")
    expected = windows.where(F.col("w.end") <= cutoff).select("w.start", "w.end", "PULocationID", "trips")
    got = stream_jobs.stream_zone_counts_watermarked(spark, sf001)
    assert_same_rows(got.collect(), expected.collect())


def test_streaming_quarantine_splits_every_record_once(spark, odd):
    from ridelake.operators.messages import quarantined
    from ridelake.streaming.ingest import start_ingest_with_quarantine

    data = TripData(spark, odd)
    root = tempfile.mkdtemp(prefix="quarantine-")
    queries = start_ingest_with_quarantine(
        spark, data.topic_source(), TRIP_TOPICS, f"{root}/trips", f"{root}/bad", f"{root}/ckpt", once=True
    )
    for query in queries:
        query.awaitTermination()
    records = on_topics(data.messages(), TRIP_TOPICS)
    assert_same_rows(spark.read.parquet(f"{root}/bad").collect(), quarantined(records).collect())
    stored = read_stored_trips(spark, f"{root}/trips").count()
    assert stored + spark.read.parquet(f"{root}/bad").count() == records.count()


def test_live_tables_over_many_batches_equal_batch_results(spark, odd, monkeypatch):
    from ridelake.sources.topics import read_topics
    from ridelake.streaming import live_tables

    monkeypatch.setattr(live_tables, "DEFAULT_FULL_EVERY", 2)
    data = TripData(spark, odd)
    records = data.messages().select(*RECORD_COLUMNS)
    root = tempfile.mkdtemp(prefix="batches-")
    for part in range(4):
        records.where(F.pmod(F.col("offset"), F.lit(4)) == part).coalesce(1).write.parquet(f"{root}/topic/part{part}")
    source = TopicSource(path=f"{root}/topic", options={"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"})

    def stream():
        return decode_trips(drop_null_payloads(read_topics(spark, source, TRIP_TOPICS, stream=True)), layout="any")

    live.start_trips_by_pickup_locations(stream(), data.zones(), f"{root}/pick", f"{root}/c1").awaitTermination()
    live.start_top_licenses_by_hour(stream(), data.licenses(), f"{root}/rank", f"{root}/c2").awaitTermination()
    live.start_zone_counts_15min(stream(), f"{root}/win", f"{root}/c3").awaitTermination()
    assert spark.read.parquet(f"{root}/pick").select("batch").distinct().count() >= 4
    decoded = _batch_decoded(spark, odd)
    expected_pick = metrics.trips_by_pickup_locations(decoded, data.zones())
    got_pick = live.read_trips_by_pickup_locations(spark, f"{root}/pick")
    assert_same_rows(got_pick.collect(), expected_pick.select(*got_pick.columns).collect())
    assert_same_rows(
        live.read_top_licenses_by_hour(spark, f"{root}/rank").collect(),
        metrics.top_licenses_by_hour(decoded, data.licenses()).collect(),
    )
    windows = decoded.where(F.col("pickup_datetime").isNotNull()).groupBy(
        F.window("pickup_datetime", "15 minutes").alias("w"), "PULocationID"
    ).agg(F.count(F.lit(1)))
    assert_same_rows(
        live.read_zone_counts_15min(spark, f"{root}/win").collect(),
        windows.select("w.start", "w.end", "PULocationID", "count(1)").collect(),
    )


def test_changelog_readers_list_only_the_newest_full_table(spark):
    from ridelake.streaming.live_tables import changelog_writer, current_folders, current_rows

    root = tempfile.mkdtemp(prefix="changelog-")
    write = changelog_writer(root, ["k"], full_every=3)
    for batch in range(8):
        write(spark.createDataFrame([(None, batch), (batch % 4, batch)], "k int, v int"), batch)
    assert current_folders(spark, root) == [f"{root}/since=6"]
    assert current_folders(spark, root, before=6) == [f"{root}/since=3"]
    assert_same_rows(current_rows(spark, root, ["k"]).collect(), [(None, 7), (0, 4), (1, 5), (2, 6), (3, 7)])


def test_latest_snapshot_skips_an_unfinished_batch(spark):
    import os

    from ridelake.streaming.live_tables import batch_writer, latest_snapshot

    root = tempfile.mkdtemp(prefix="snapshot-")
    for batch in (0, 19, 20):
        batch_writer(root)(spark.createDataFrame([(batch,)], "v int"), batch)
    os.makedirs(f"{root}/since=20/batch=21")
    assert [r.v for r in latest_snapshot(spark, root).collect()] == [20]


@pytest.fixture(scope="module")
def one_and_many_files(spark):
    """Two data folders with the same made-up messages, as one file and as a folder of files."""
    folders = [tempfile.mkdtemp(prefix="layout-") for _ in range(2)]
    records = []
    for i in range(60):
        start = dt.datetime(2026, 3, 1, 6) + dt.timedelta(minutes=7 * i)
        trip = {
            "hvfhs_license_num": f"HV000{i % 3}", "dispatching_base_num": f"B{i % 4}", "PULocationID": i % 5, "DOLocationID": i % 3,
            "pickup_datetime": str(start), "dropoff_datetime": str(start + dt.timedelta(minutes=10)), "trip_miles": i % 6, "trip_time": 600, "tips": i % 4,
        }
        value = b"{broken" if i % 20 == 7 else json.dumps(trip).encode()
        records.append((None, value, TRIP_TOPICS[i % 2], i % 3, i, start + dt.timedelta(minutes=30), 0))
    messages = spark.createDataFrame(records, RECORD_SCHEMA)
    zones = spark.createDataFrame([(i, "Borough", f"Zone {i}", "Yellow Zone") for i in range(5)], "LocationID int, Borough string, Zone string, service_zone string")
    licenses = spark.createDataFrame([(f"HV000{i}", f"Company {i}") for i in range(3)], "Hvfhs_license_num string, license string")
    for folder in folders:
        zones.write.parquet(f"{folder}/zones.parquet")
        licenses.write.parquet(f"{folder}/licenses.parquet")
    messages.repartition(3).write.parquet(f"{folders[1]}/trip_messages.parquet")
    messages.coalesce(1).write.parquet(f"{folders[0]}/written")
    shutil.copy(glob.glob(f"{folders[0]}/written/part-*")[0], f"{folders[0]}/trip_messages.parquet")
    return folders


@pytest.mark.parametrize(
    "job",
    [
        "read_trip_topics",
        "stream_avg_tip_by_trip_duration",
        "stream_avg_tip_by_trip_distance",
        "stream_base_sessions",
        "stream_avg_tip_by_trip_speed",
        "stream_dedupe_messages",
        "stream_late_message_report",
        "stream_license_hour_counts",
        "stream_quarantine_bad_messages",
        "ingest_trip_stream",
        "ingest_trip_stream_once",
        "ingest_with_configured_schema",
        "stream_top_licenses_by_hour",
        "stream_topic_partition_throughput",
        "stream_trips_by_dropoff_locations",
        "stream_trips_by_pickup_locations",
        "stream_zone_counts_watermarked",
        "stream_zone_counts_15min",
    ],
)
def test_streams_read_a_table_of_many_files(spark, one_and_many_files, job):
    one, many = (getattr(stream_jobs, job)(spark, folder).collect() for folder in one_and_many_files)
    assert one
    assert_same_rows(many, one)
