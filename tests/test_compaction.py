"""Merging the small files of the stored trip table."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from ridelake.schema import TRIP_SCHEMA
from ridelake.sources import tables
from ridelake.workspace import new_work_dir

CODES = ["HV0102", "HV0103", "HV0103", "HV0103", " hv0103\u200b", "a=b/c {x}%", "", None]


def append(spark, table, portion, rows=40):
    """One small append, every row twice. The trips are made up."""
    start = dt.datetime(2026, 3, 1)
    trips = [
        {"hvfhs_license_num": CODES[i % (8 if portion % 3 else 5)], "trip_time": i, "pickup_datetime": start + dt.timedelta(hours=portion)}
        for i in [*range(rows), *range(rows)]
    ]
    frame = spark.createDataFrame([tuple(t.get(f) for f in TRIP_SCHEMA.fieldNames()) for t in trips], TRIP_SCHEMA)
    tables.append_trips(tables.with_calendar(frame).coalesce(2), table)


def content(spark, table):
    return Counter(tuple(r) for r in tables.read_stored_trips(spark, table).collect())


def all_files(table):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(table) for name in names)


@pytest.fixture
def table(spark):
    path = f"{new_work_dir(spark, 'merge')}/trips"
    for portion in range(6):
        append(spark, path, portion)
    return path.removeprefix("file:")


def test_merge_keeps_rows_and_limits_files(spark, table):
    before = content(spark, table)
    report = {r.hvfhs_license_num: r for r in tables.merge_trip_files(spark, table).collect()}
    assert content(spark, table) == before
    assert {c: r.trips for c, r in report.items()} == Counter(row[0] for row in before.elements())
    assert report["HV0103"].files_before >= 6 and report[None].files_before >= 4 and set(report) == set(CODES)
    assert all(r.files_after == 1 for r in report.values())

    files = all_files(table)
    again = tables.merge_trip_files(spark, table).collect()
    assert all_files(table) == files and all(r.files_before == r.files_after == 1 for r in again)

    append(spark, table, 7)  # rows that arrive after a merge are seen, and the next merge takes them in
    more = content(spark, table)
    assert sum(more.values()) == sum(before.values()) + 80
    assert all(r.files_after == 1 for r in tables.merge_trip_files(spark, table).collect())
    assert content(spark, table) == more


def test_each_merged_file_has_its_own_task(spark, table):
    tables.merge_trip_files(spark, table, target_bytes=20_000)
    tasks = [os.path.basename(f).split("-")[1] for f in all_files(f"{table}/_merged") if os.path.basename(f).startswith("part-")]
    assert len(set(tasks)) == len(tasks) >= 6


def test_large_values_keep_several_files(spark, table):
    before = content(spark, table)
    for r in tables.merge_trip_files(spark, table, target_bytes=20_000).collect():
        assert r.files_after <= min(r.files_before, 1 + r.bytes_before / 20_000)
    assert content(spark, table) == before


@pytest.mark.parametrize("stops_at", ["_merged", "_merges"])
def test_failed_run_changes_nothing(spark, table, monkeypatch, stops_at):
    before = content(spark, table)
    frames = type(spark.range(1))
    write = frames.write.fget

    class Stopping:
        """A writer whose job ends after writing its files, before it is complete."""

        def __init__(self, writer):
            self.writer = writer

        def partitionBy(self, *names):
            return Stopping(self.writer.partitionBy(*names))

        def parquet(self, path):
            self.writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
            if f"/{stops_at}/" in path:
                raise OSError("executor lost")

    with monkeypatch.context() as patched:
        patched.setattr(frames, "write", property(lambda df: Stopping(write(df))))
        with pytest.raises(OSError, match="executor lost"):
            tables.merge_trip_files(spark, table)
    assert content(spark, table) == before
    assert all(r.files_after == 1 for r in tables.merge_trip_files(spark, table).collect())
    assert content(spark, table) == before
