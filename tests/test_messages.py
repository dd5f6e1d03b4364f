"""Decoding, encoding and classifying JSON trip messages."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelake.functions.json_codec import decode_trips, encode_trips, payload_class
from ridelake.operators import messages
from ridelake.plans import batch_jobs as jobs
from ridelake.schema import TRIP_FIELDS


def _payloads(spark, texts):
    rows = [(None if t is None else bytearray(t.encode("utf-8")),) for t in texts]
    return spark.createDataFrame(rows, "value binary")


def _positional(values):
    import json

    return json.dumps(values)


def test_object_payloads_decode_by_exact_key(spark):
    # Made-up payloads, including broken and truncated ones.
    texts = [
        '{"hvfhs_license_num":"HV0103","PULocationID":23,"trip_miles":2.755,"trip_time":"840 sec",'
        '"tips":"3.10","pickup_datetime":"2026-03-20T16:35:48.123456Z","dropoff_datetime":"2026-03-20 16:49:09",'
        '"PuLocationId":99,"unknown":"x"}',
        "",
        "oops",
        "{}",
        "[1,2]",
        '{"hvfhs_license_num":"HV0103","disp',
        '{"hvfhs_license_num":"HV0103"} junk',
    ]
    rows = decode_trips(_payloads(spark, texts), layout="object").collect()
    first = rows[0]
    assert first.hvfhs_license_num == "HV0103"
    assert first.PULocationID == 23
    assert first.trip_miles == Decimal("2.76")
    assert first.trip_time is None
    assert first.tips in (Decimal("3.10"), None)
    assert first.pickup_datetime == dt.datetime(2026, 3, 20, 16, 35, 48, 123456)
    assert first.dropoff_datetime == dt.datetime(2026, 3, 20, 16, 49, 9)
    for row in rows[1:]:
        assert all(v is None for v in row), row


def test_positional_payloads_decode_by_position(spark):
    # A made-up array-layout trip with wrapped dates in both forms.
    values = ["HV0105", "B00001", None, {"$date": "2026-04-14T01:19:22Z"}, {"$date": 1776129562000},
              "2026-04-14T01:21:50.5", {"$date": "2026-04-14T01:32:29.000001Z"}, 224, 165, 2.555, 639, 14.64,
              0.0, 0.4, 1.3, 2.75, 0.0, 0.0, 11.06, "N", "N", "N", "N", "Y"]
    texts = [_positional(values), _positional(values[:23]), '{"hvfhs_license_num":"HV0105"}']
    rows = decode_trips(_payloads(spark, texts), layout="positional").collect()
    row = rows[0]
    assert row.hvfhs_license_num == "HV0105" and row.originating_base_num is None
    assert row.request_datetime == dt.datetime(2026, 4, 14, 1, 19, 22)
    assert row.on_scene_datetime == dt.datetime(2026, 4, 14, 1, 19, 22)
    assert row.pickup_datetime == dt.datetime(2026, 4, 14, 1, 21, 50, 500000)
    assert row.dropoff_datetime == dt.datetime(2026, 4, 14, 1, 32, 29, 1)
    assert (row.PULocationID, row.DOLocationID, row.trip_time) == (224, 165, 639)
    assert row.trip_miles == Decimal("2.56")
    assert row.wav_match_flag == "Y"
    assert all(v is None for v in rows[1]) and all(v is None for v in rows[2])


def test_any_layout_takes_each_payload_by_shape(spark):
    # Made-up payloads of each shape.
    values = ["HV0105"] + [None] * 23
    texts = ['{"hvfhs_license_num":"HV0103"}', _positional(values), "[]", "null", "\n\t" + _positional(values)]
    rows = decode_trips(_payloads(spark, texts), layout="any").collect()
    assert [r.hvfhs_license_num for r in rows] == ["HV0103", "HV0105", None, None, "HV0105"]


@pytest.mark.parametrize("layout", ["object", "positional"])
def test_encode_then_decode_gives_back_every_trip(spark, odd, layout):
    trips = jobs.scan_trip_table(spark, odd)
    decoded = decode_trips(encode_trips(trips, layout=layout), layout=layout)
    assert Counter(tuple(r) for r in decoded.collect()) == Counter(tuple(r) for r in trips.collect())


def test_encoded_object_has_declared_keys_in_order(spark, sf001):
    import json

    value = encode_trips(jobs.scan_trip_table(spark, sf001).limit(1)).first().value
    parsed = json.loads(bytes(value).decode("utf-8"))
    assert list(parsed) == list(TRIP_FIELDS)
    assert len(parsed["pickup_datetime"]) == len("2026-03-01T00:00:00.000000")


def test_payload_classes(spark):
    # Made-up payloads covering each validity class.
    texts = [None, "", "  \n", "oops", '{"a":', "null", "[1,2]", "{}", '{"unit":"u1"}',
             '\n {"hvfhs_license_num":"HV0103"}', "\t" + _positional([None] * 24),
             '{"hvfhs_license_num":"HV0103"} junk', "42", '"text"']
    got = [r.c for r in _payloads(spark, texts).select(payload_class("value").alias("c")).collect()]
    assert got == ["null_value", "empty", "empty", "not_json", "not_json", "wrong_shape", "wrong_shape",
                   "no_fields", "no_fields", "object_layout", "array_layout", "not_json", "wrong_shape",
                   "wrong_shape"]


def test_quarantine_and_good_messages_cover_all(spark, odd):
    records = messages.on_topics(jobs.TripData(spark, odd).messages(), ("ride-trips", "ride-trips-replay"))
    good = messages.good_records(records).count()
    bad = messages.quarantined(records)
    assert good + bad.count() == records.count()
    assert bad.where(F.col("reason") == "null_value").where(F.col("raw").isNotNull()).count() == 0


def test_dedupe_keeps_earliest_copy(spark):
    # Made-up broker records: three copies of one payload and one other.
    rows = [
        (bytearray(b"k"), bytearray(b"same"), "ride-trips", 1, 5, dt.datetime(2026, 3, 2), 0),
        (None, bytearray(b"same"), "ride-trips-replay", 0, 1, dt.datetime(2026, 3, 1), 0),
        (None, bytearray(b"same"), "ride-trips", 0, 9, dt.datetime(2026, 3, 1), 0),
        (None, bytearray(b"other"), "ride-trips", 0, 2, dt.datetime(2026, 3, 3), 0),
    ]
    from ridelake.schema import RECORD_SCHEMA

    kept = messages.dedupe_redelivered(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    by_value = {bytes(r.value): (r.topic, r.partition, r.offset) for r in kept}
    assert by_value == {b"same": ("ride-trips", 0, 9), b"other": ("ride-trips", 0, 2)}


def test_split_counts_match_written_rows(spark, odd):
    import tempfile

    from ridelake.plans.publish_jobs import split_messages
    from ridelake.sources.tables import read_stored_trips

    records = messages.on_topics(jobs.TripData(spark, odd).messages(), ("ride-trips", "ride-trips-replay"))
    root = tempfile.mkdtemp(prefix="split-")
    counts = split_messages(records, f"{root}/trips", f"{root}/quarantine")
    assert counts["good"] == read_stored_trips(spark, f"{root}/trips").count()
    assert counts["quarantined"] == spark.read.parquet(f"{root}/quarantine").count()
    assert counts["good"] + counts["quarantined"] == records.count()


def test_a_second_publish_continues_the_offsets(spark):
    import tempfile

    from ridelake.sources.topics import TopicSource, publish, read_topics, unkeyed_messages

    target = TopicSource(path=f"{tempfile.mkdtemp(prefix='topic-')}/records")
    values = spark.range(5).selectExpr("CAST(CAST(id AS STRING) AS BINARY) AS value")
    for _ in range(2):
        publish(unkeyed_messages(values, "trips"), target)
    records = read_topics(spark, target, ["trips"], stream=False)
    assert records.count() == records.select("topic", "partition", "offset").distinct().count() == 10


def test_payloads_are_classified_by_the_given_fields(spark):
    from ridelake.functions.json_codec import classify_payloads

    # Payloads made up for the test.
    texts = ['{"a":1}', '{"tips":1}', "[1,2]", "[1]"]
    got = classify_payloads(_payloads(spark, texts), fields=["a", "b"]).collect()
    assert [r["class"] for r in got] == ["object_layout", "no_fields", "array_layout", "wrong_shape"]


def test_nested_value_is_no_text(spark):
    """An object or array in a text field gives null; quoted text that looks like one stays. Payloads are made up."""
    names = TRIP_FIELDS
    values = ['{"a":1}', "[1]", '"{x}"', '"[1]"', '"{\\"a\\":1}"', "{}", '" {"', "7", "null"]
    expected = [None, None, "{x}", "[1]", '{"a":1}', None, " {", "7", None]
    objects = [f'{{"{names[0]}":{v},"{names[2]}":"{{y}}"}}' for v in values]
    arrays = ["[" + ",".join([v, "null", '"{y}"', '{"$date":0}', *["null"] * 20]) + "]" for v in values]
    for payloads in (objects, arrays):
        rows = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)], "n int, value binary")
        found = decode_trips(rows, keep=("n",)).orderBy("n").collect()
        assert [r[names[0]] for r in found] == expected
        assert {r[names[2]] for r in found} == {"{y}"}
