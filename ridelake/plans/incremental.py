"""Incremental upkeep of the pickup-zone count table.

The table is a changelog (see :mod:`ridelake.streaming.live_tables`): a new
batch of trips writes only the rows it changes, into a folder named by the
batch's id, and readers take the latest row of every zone and license.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ridelake.operators.lookups import ZONE_DETAIL_COLUMNS
from ridelake.operators.metrics import ZONE_COUNT_OFFSET, trips_by_zone
from ridelake.streaming.live_tables import changelog_writer, current_rows

ZONE_COUNT_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType()),
        StructField("Hvfhs_license_num", StringType()),
        StructField("trip_count", LongType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)
KEYS = ("LocationID", "Hvfhs_license_num")


def write_zone_counts(counts: DataFrame, table_path: str) -> None:
    """Start a zone count table with ``counts`` as its batch 0."""
    changelog_writer(table_path, KEYS)(counts.select(*ZONE_COUNT_SCHEMA.fieldNames()), 0)


def read_zone_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return current_rows(spark, table_path, KEYS, ZONE_COUNT_SCHEMA).select(*ZONE_COUNT_SCHEMA.fieldNames())


def merge_zone_counts(
    spark: SparkSession, table_path: str, batch_trips: DataFrame, zones: DataFrame, batch_id: int, id_col: str = "PULocationID"
) -> None:
    """Merge a batch of trips into a stored zone count table.

    A (zone, license) pair already present gains the batch's trips; a new
    pair starts at its count plus the offset. An empty batch leaves the table
    untouched. Ids of batches start at 1 and rise; a batch that is merged
    again under its id replaces its own rows and is not added twice.
    """
    if batch_id < 1:
        raise ValueError("ids of merged batches start at 1")
    new = trips_by_zone(batch_trips, zones, id_col, count_offset=0)
    if new.isEmpty():
        return
    old = current_rows(spark, table_path, KEYS, ZONE_COUNT_SCHEMA, before=batch_id).select(
        *(F.col(c).alias(f"old_{c}") for c in (*KEYS, "trip_count"))
    )
    same = (F.col("LocationID") == F.col("old_LocationID")) & F.col("Hvfhs_license_num").eqNullSafe(F.col("old_Hvfhs_license_num"))
    start = F.coalesce("old_trip_count", F.lit(ZONE_COUNT_OFFSET).cast("bigint"))
    merged = new.join(old, same, "left").select(*KEYS, (start + F.col("trip_count")).alias("trip_count"), *ZONE_DETAIL_COLUMNS)
    changelog_writer(table_path, KEYS)(merged, batch_id)
