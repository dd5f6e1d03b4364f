"""The command line jobs, run on topic folders and a folder-backed metric store."""

from __future__ import annotations

import os
import tempfile

from ridelake.__main__ import main
from ridelake.plans.data import TripData
from ridelake.schema import TRIP_FIELD_TYPES
from ridelake.settings import load_settings
from ridelake.sources.database import FolderTarget, read_table
from ridelake.sources.tables import read_stored_trips, write_lookup


def test_replay_ingest_refresh(spark, sf001):
    root = tempfile.mkdtemp(prefix="cli-")
    data = TripData(spark, sf001)
    write_lookup(data.zones(), f"{root}/zones.csv")
    write_lookup(data.licenses(), f"{root}/licenses.csv")
    config = os.path.join(root, "settings.yaml")
    with open(config, "w", encoding="utf-8") as handle:
        handle.write(
            f"topics: [ride-trips]\nroot: {root}\ncheckpoint_location: {root}/checkpoint\n"
            f"topic_folder: {root}/topic\nmetrics_folder: {root}/db\nbackfill_table: backfill\n"
            "schema:\n" + "".join(f"  - {{field_name: {name}, type: {kind}}}\n" for name, kind in TRIP_FIELD_TYPES)
        )
    assert main(["replay", "--config", config, "--source", data.path("trip_records"), "--n", "50"]) == 0
    assert main(["ingest", "--config", config, "--once"]) == 0
    stored = read_stored_trips(spark, f"{root}/trips_data.parquet")
    assert stored.count() == 50
    assert main(["import", "--config", config, "--source", data.path("legacy_trips")]) == 0
    assert read_stored_trips(spark, f"{root}/backfill").count() == data.legacy().count()
    assert main(["refresh", "--config", config]) == 0
    assert main(["compact", "--config", config, "--target", f"{root}/compact", "--rows-per-file", "10"]) == 0
    assert read_stored_trips(spark, f"{root}/compact").count() == 50
    target = FolderTarget(f"{root}/db")
    assert read_table(spark, "top_licenses_by_hour", target).count() > 0
    assert load_settings(config).schema.fieldNames()[0] == "hvfhs_license_num"



def test_ingest_with_quarantine_setting(spark, sf001):
    from ridelake.plans.data import TRIP_TOPICS

    root = tempfile.mkdtemp(prefix="cli-q-")
    config = os.path.join(root, "settings.yaml")
    with open(config, "w", encoding="utf-8") as handle:
        handle.write(
            f"topics: [{', '.join(TRIP_TOPICS)}]\nroot: {root}\ncheckpoint_location: {root}/checkpoint\n"
            f"topic_folder: {sf001}\ntopic_files: trip_messages.parquet\nquarantine_table: quarantine\n"
        )
    assert main(["ingest", "--config", config, "--once"]) == 0
    stored = read_stored_trips(spark, f"{root}/trips_data.parquet").count()
    bad = spark.read.parquet(f"{root}/quarantine").count()
    assert stored > 0 and bad > 0


def test_settings_reject_unknown_keys_and_bad_types(tmp_path):
    import pytest

    bad_key = tmp_path / "a.yaml"
    bad_key.write_text("topics: [t]\nroot: /r\ncheckpoint_location: /c\ndb_pass: secret\n", encoding="utf-8")
    with pytest.raises(ValueError, match="unknown settings"):
        load_settings(str(bad_key))
    bad_type = tmp_path / "b.yaml"
    bad_type.write_text(
        "topics: [t]\nroot: /r\ncheckpoint_location: /c\nschema:\n  - {field_name: x, type: float}\n", encoding="utf-8"
    )
    with pytest.raises(ValueError, match="unknown type name"):
        load_settings(str(bad_type))
