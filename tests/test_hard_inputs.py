"""Inputs that the stored tables happen not to contain. All rows and payloads are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.functions.json_codec import classify_payloads, decode_trips
from ridelake.operators.graph import zone_components
from ridelake.operators.sketches import sample_trips
from ridelake.schema import STORED_TRIP_SCHEMA, TRIP_SCHEMA
from ridelake.sources.tables import append_trips, read_stored_trips, rewrite_trip_table
from ridelake.workspace import new_work_dir


def test_a_long_chain_of_zones_is_one_component(spark):
    links = [(i, i + 1) for i in range(1, 14) for _ in range(5)]
    rows = zone_components(spark.createDataFrame(links, "PULocationID int, DOLocationID int")).collect()
    assert {(r.zone_id, r.component, r["size"]) for r in rows} == {(i, 1, 14) for i in range(1, 15)}


@pytest.mark.parametrize(
    ("payload", "kind", "trip_time"),
    [
        ("404 Not Found", "not_json", None),
        ('{"trip_time":1}{"trip_time":2}', "not_json", None),
        ('{"trip_time":1} junk }', "not_json", None),
        ("{'trip_time':1}", "not_json", None),
        ('{"tips":NaN,"trip_time":5}', "not_json", None),
        ("1] [2", "not_json", None),
        ('{"trip_time":5', "not_json", None),
        ("[1,2]", "wrong_shape", None),
        ("null", "wrong_shape", None),
        (' {"trip_time":5}\n', "object_layout", 5),
        ('{"pickup_datetime":2026,"trip_time":5}', "object_layout", 5),
    ],
)
def test_only_one_complete_json_document_counts(spark, payload, kind, trip_time):
    message = spark.createDataFrame([(bytearray(payload, "utf-8"),)], "value binary")
    assert classify_payloads(message).first()["class"] == kind
    trip = decode_trips(message).first()
    assert (trip.trip_time, trip.pickup_datetime) == (trip_time, None)


def test_license_texts_survive_the_partitioned_table(spark):
    codes = [None, "", " ", "01", "HV0103"]
    trips = spark.createDataFrame([(c,) for c in codes], "hvfhs_license_num string")
    full = trips.select(*[F.col(f.name) if f.name == "hvfhs_license_num" else F.lit(None).cast(f.dataType).alias(f.name) for f in STORED_TRIP_SCHEMA])
    table, copy = new_work_dir(spark, "table"), new_work_dir(spark, "copy")
    append_trips(full, table)
    rewrite_trip_table(spark, table, copy)
    for path in (table, copy):
        assert sorted((r.hvfhs_license_num for r in read_stored_trips(spark, path).collect()), key=repr) == sorted(codes, key=repr)


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    def drawn():
        trips = spark.read.schema(TRIP_SCHEMA).parquet(f"{sf001}/trip_records.parquet")
        return sorted(map(repr, sample_trips(trips, 0.05).collect()))

    whole = drawn()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert drawn() == whole and len(whole) > 500
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
