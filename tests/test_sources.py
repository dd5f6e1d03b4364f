"""Trip tables, lookup files, topic folders and published tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ridelake.plans import publish_jobs
from ridelake.plans.data import TripData
from ridelake.sources.database import FolderTarget, JdbcTarget, publish_table, read_table
from ridelake.sources.tables import append_trips, read_lookup, read_stored_trips, write_lookup
from ridelake.sources.topics import TopicSource, read_topics


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_lookup_csv_round_trip_keeps_text_verbatim(spark):
    # Made-up zones with quotes, slashes, NA texts and non-ASCII letters.
    rows = [("1", "EWR", "Newark Airport", "EWR"), ("2", "Queens", "Jamaica Bay, O'Hare/Sö", "Boro Zone"),
            ("264", "Unknown", "NA", "N/A"), ("265", "N/A", " padded ", "N/A")]
    zones = spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")
    path = os.path.join(tempfile.mkdtemp(prefix="lookup-"), "zones.csv")
    write_lookup(zones, path)
    back = read_lookup(spark, path)
    assert back.columns == zones.columns
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_folder_target_overwrite_and_append(spark, sf001):
    from ridelake.operators.metrics import avg_tip_by_trip_distance

    result = avg_tip_by_trip_distance(TripData(spark, sf001).trips())
    target = FolderTarget(tempfile.mkdtemp(prefix="db-"))
    publish_table(result, "avg_tip_by_trip_distance", target)
    publish_table(result, "avg_tip_by_trip_distance", target)
    assert read_table(spark, "avg_tip_by_trip_distance", target).count() == result.count()
    publish_table(result, "avg_tip_by_trip_distance", target, mode="append")
    assert read_table(spark, "avg_tip_by_trip_distance", target).count() == 2 * result.count()
    with pytest.raises(ValueError):
        publish_table(result, "x", target, mode="merge")


def test_jdbc_target_hides_its_secret(monkeypatch):
    # A made-up password for the test.
    monkeypatch.setenv("TEST_DB_SECRET", "not-a-real-password")
    target = JdbcTarget(url="jdbc:postgresql://db.example:5432/trips", user="metrics", password_env="TEST_DB_SECRET")
    assert "not-a-real-password" not in repr(target)
    assert target.properties()["password"] == "not-a-real-password"
    monkeypatch.delenv("TEST_DB_SECRET")
    with pytest.raises(KeyError):
        target.properties()


def test_publish_then_decode_gives_back_trips(spark, odd):
    from ridelake.functions.json_codec import decode_trips

    trips = TripData(spark, odd).trips()
    target = TopicSource(path=os.path.join(tempfile.mkdtemp(prefix="topic-"), "records"))
    publish_jobs.publish_trips(trips, target, "ride-trips")
    published = read_topics(spark, target, ["ride-trips"], stream=False)
    assert published.where(F.col("key").isNotNull()).count() == 0
    assert _rows(decode_trips(published, layout="object")) == _rows(trips)


def test_replay_publishes_a_sub_multiset(spark, sf001):
    from ridelake.functions.json_codec import decode_trips

    published = publish_jobs.replay_trips_to_topic(spark, sf001, n=20)
    decoded = _rows(decode_trips(published, layout="object"))
    everything = _rows(TripData(spark, sf001).trips())
    assert sum(decoded.values()) == 20 and all(everything[k] >= v for k, v in decoded.items())


def test_import_of_nothing_is_an_error():
    with pytest.raises(ValueError):
        publish_jobs.import_trip_tables([], "/unused")


def test_topic_source_needs_exactly_one_transport():
    with pytest.raises(ValueError):
        TopicSource()
    with pytest.raises(ValueError):
        TopicSource(brokers=("broker:9092",), path="/topics")
    assert TopicSource(brokers=("broker:9092",)).brokers == ("broker:9092",)


def test_read_topics_needs_a_topic(spark):
    with pytest.raises(ValueError):
        read_topics(spark, TopicSource(path="/unused"), [], stream=False)


def test_take_rejects_negative_counts(spark, sf001):
    from ridelake.operators.reshape import take

    with pytest.raises(ValueError):
        take(TripData(spark, sf001).trips(), -1)
