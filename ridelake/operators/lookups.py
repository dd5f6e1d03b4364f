"""Joins with the zone and license lookups.

Both lookups are small and bounded by what they describe (city zones,
licensed companies), so they are broadcast after a size check and the large
trip side is never shuffled for them. Metrics aggregate first and join the
lookup to the much smaller aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.schema import TRIP_FIELDS
from ridelake.workspace import broadcast_if_small

ZONE_DETAIL_COLUMNS = ("Borough", "Zone", "service_zone")


def zone_keys(zones: DataFrame) -> DataFrame:
    """Zones keyed by ``LocationID`` read as an integer; non-integer ids drop out."""
    return zones.select(
        F.col("LocationID").try_cast("int").alias("LocationID"),
        *[F.col(c) for c in ZONE_DETAIL_COLUMNS],
    ).where(F.col("LocationID").isNotNull())


def known_zone_ids(zones: DataFrame) -> DataFrame:
    """Distinct integer zone ids of the lookup, as column ``zone_id``."""
    return zone_keys(zones).select(F.col("LocationID").alias("zone_id")).distinct()


def with_zone(df: DataFrame, zones: DataFrame, id_col: str = "PULocationID") -> DataFrame:
    """Rename ``id_col`` to ``LocationID`` and inner-join the zone details.

    Null ids, ids missing from the lookup and lookup rows whose id is not an
    integer drop out.
    """
    renamed = df.withColumnRenamed(id_col, "LocationID")
    return renamed.join(broadcast_if_small(zone_keys(zones)), "LocationID", "inner").select(
        *[F.col(c) for c in renamed.columns], *[F.col(c) for c in ZONE_DETAIL_COLUMNS]
    )


def pickup_zone_details(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with a known pickup zone: 24 fields (pickup id as ``LocationID``) and zone details."""
    return with_zone(trips.select(*TRIP_FIELDS), zones, "PULocationID")


def with_license(df: DataFrame, licenses: DataFrame, key: str = "hvfhs_license_num") -> DataFrame:
    """Inner-join the company name ``license`` on the exact license code.

    Case, blanks and invisible characters matter; a null code never matches.
    """
    names = licenses.select(F.col("Hvfhs_license_num").alias("_code"), F.col("license"))
    joined = df.join(broadcast_if_small(names), df[key] == F.col("_code"), "inner")
    return joined.select(*[df[c] for c in df.columns], F.col("license"))
