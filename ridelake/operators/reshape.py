"""Schema work on trip tables: legacy renames, unions by name, limits, dedupe."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.schema import LEGACY_RENAMES, TRIP_FIELDS, TRIP_SCHEMA, conform, conform_keep_extra


def rename_legacy_columns(df: DataFrame, mapping: Mapping[str, str] = LEGACY_RENAMES) -> DataFrame:
    """Rename legacy columns to declared names; absent ones are skipped.

    Names match exactly. Values, types and column order are unchanged, and
    legacy vendor ids are not translated to license codes. Callers with
    another spelling (``tip_amount``) pass their own ``mapping``.
    """
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns are null."""
    frames = list(dfs)
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_trips_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack trip tables of any layout: the 24 declared fields first, then extras.

    Each input is first aligned to the declared schema (columns matched
    ignoring case and converted), so the union never mixes types.
    """
    frames = list(dfs)
    if not frames:
        raise ValueError("union_trips_by_name needs at least one DataFrame")
    return union_all([conform_keep_extra(df, TRIP_SCHEMA) for df in frames])


def conform_legacy_trips(legacy: DataFrame, mapping: Mapping[str, str] = LEGACY_RENAMES) -> DataFrame:
    """Legacy trips renamed and brought to the 24 declared columns and types."""
    return conform(rename_legacy_columns(legacy, mapping), TRIP_SCHEMA)


def take(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows: any ``n`` without ``order_by``, else the first ``n`` of that order."""
    if n < 0:
        raise ValueError("n must be non-negative")
    if order_by:
        return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)
    return df.limit(n)


def dedupe_rows(df: DataFrame, columns: Sequence[str] = TRIP_FIELDS) -> DataFrame:
    """One row per distinct combination of ``columns`` (nulls equal nulls).

    Duplicates are removed by hash aggregation with a map-side pre-pass, so a
    row repeated a million times is reduced on its own task before the shuffle.
    """
    return df.select(*columns).distinct()


RENAME_LEGACY_COLUMNS_SQL = """
SELECT VendorID AS hvfhs_license_num, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tips_amount AS tips, tolls_amount AS tolls, improvement_surcharge, total_amount AS driver_pay,
       congestion_surcharge, Airport_fee
FROM legacy_trips
"""

_LEGACY_CONFORMED = """
SELECT CAST(VendorID AS VARCHAR) AS hvfhs_license_num,
       CAST(NULL AS VARCHAR) AS dispatching_base_num, CAST(NULL AS VARCHAR) AS originating_base_num,
       CAST(NULL AS TIMESTAMP) AS request_datetime, CAST(NULL AS TIMESTAMP) AS on_scene_datetime,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       TRY_CAST(PULocationID AS INTEGER) AS PULocationID, TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
       CAST(NULL AS DECIMAL(11,2)) AS trip_miles, CAST(NULL AS INTEGER) AS trip_time,
       CAST(NULL AS DECIMAL(11,2)) AS base_passenger_fare, TRY_CAST(tolls_amount AS DECIMAL(11,2)) AS tolls,
       CAST(NULL AS DECIMAL(11,2)) AS bcf, CAST(NULL AS DECIMAL(11,2)) AS sales_tax,
       TRY_CAST(congestion_surcharge AS DECIMAL(11,2)) AS congestion_surcharge,
       TRY_CAST(Airport_fee AS DECIMAL(11,2)) AS airport_fee, TRY_CAST(tips_amount AS DECIMAL(11,2)) AS tips,
       TRY_CAST(total_amount AS DECIMAL(11,2)) AS driver_pay,
       CAST(NULL AS VARCHAR) AS shared_request_flag, CAST(NULL AS VARCHAR) AS shared_match_flag,
       CAST(NULL AS VARCHAR) AS access_a_ride_flag, CAST(NULL AS VARCHAR) AS wav_request_flag,
       CAST(NULL AS VARCHAR) AS wav_match_flag
"""

CONFORM_TO_TRIP_SCHEMA_SQL = _LEGACY_CONFORMED + "FROM legacy_trips\n"

UNION_TRIPS_BY_NAME_SQL = (
    """
SELECT *, CAST(NULL AS DOUBLE) AS passenger_count, CAST(NULL AS DOUBLE) AS trip_distance,
       CAST(NULL AS DOUBLE) AS RatecodeID, CAST(NULL AS VARCHAR) AS store_and_fwd_flag,
       CAST(NULL AS BIGINT) AS payment_type, CAST(NULL AS DOUBLE) AS fare_amount, CAST(NULL AS DOUBLE) AS extra,
       CAST(NULL AS DOUBLE) AS mta_tax, CAST(NULL AS DOUBLE) AS improvement_surcharge
FROM trip_records
UNION ALL
"""
    + _LEGACY_CONFORMED.rstrip()
    + """,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, payment_type, fare_amount, extra,
       mta_tax, improvement_surcharge
FROM legacy_trips
"""
)

DEDUPE_TRIP_ROWS_SQL = "SELECT DISTINCT * FROM trip_records"
