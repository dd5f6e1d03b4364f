"""A clean analysis table from stored trips, and the trips that cannot be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.schema import TRIP_FIELD_TYPES, TRIP_FIELDS
from ridelake.workspace import broadcast_if_small

# ASCII white space, the no-break space, the zero-width space and the byte order mark.
BLANKS = "\t\n\x0b\x0c\r \xa0\u200b\ufeff"
TEXT_FIELDS = tuple(name for name, kind in TRIP_FIELD_TYPES if kind == "str")
FLAGS = tuple(name for name in TEXT_FIELDS if name.endswith("_flag"))


def tidy_trips(trips: DataFrame) -> DataFrame:
    """The 24 fields with text trimmed and in upper case, empty text and flags other than Y and N null, repeats gone."""

    def tidy(name: str) -> Column:
        text = F.nullif(F.upper(F.btrim(F.col(name), F.lit(BLANKS))), F.lit(""))
        return F.when(text.isin("Y", "N"), text) if name in FLAGS else text

    return trips.select(*(tidy(n).alias(n) if n in TEXT_FIELDS else F.col(n) for n in TRIP_FIELDS)).distinct()


def judge_trips(trips: DataFrame, zones: DataFrame, licenses: DataFrame) -> DataFrame:
    """Tidy trips with company, borough and zone names, and the ``reason`` to reject a trip, null for a good one.

    The first that applies: ``unknown_license``, ``unknown_pickup_zone``,
    ``unknown_dropoff_zone``. A null code or zone is unknown.
    """
    companies = licenses.select(F.col("Hvfhs_license_num").alias("_code"), "license")
    joined = tidy_trips(trips).join(broadcast_if_small(companies), F.col("hvfhs_license_num") == F.col("_code"), "left")
    for end, zone_id in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        named = zones.select(
            F.col("LocationID").try_cast("int").alias(f"_{end}"), F.col("Borough").alias(f"{end}_borough"), F.col("Zone").alias(f"{end}_zone")
        )
        joined = joined.join(broadcast_if_small(named), F.col(zone_id) == F.col(f"_{end}"), "left")
    reason = (
        F.when(F.col("_code").isNull(), "unknown_license")
        .when(F.col("_pickup").isNull(), "unknown_pickup_zone")
        .when(F.col("_dropoff").isNull(), "unknown_dropoff_zone")
    )
    return joined.withColumn("reason", reason).drop("_code", "_pickup", "_dropoff")


def _tidy_sql(name: str) -> str:
    text = f"nullif(upper(trim({name}, '{BLANKS}')), '')"
    return f"CASE WHEN {text} IN ('Y', 'N') THEN {text} END AS {name}" if name in FLAGS else f"{text} AS {name}"


BUILD_CLEAN_TRIP_TABLE_SQL = f"""
SELECT t.*, l.license, p.Borough AS pickup_borough, p.Zone AS pickup_zone, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone
FROM (SELECT DISTINCT {", ".join(_tidy_sql(n) if n in TEXT_FIELDS else n for n in TRIP_FIELDS)} FROM trip_records) t
JOIN licenses l ON t.hvfhs_license_num = l.Hvfhs_license_num
JOIN zones p ON t.PULocationID = CAST(p.LocationID AS INTEGER) JOIN zones d ON t.DOLocationID = CAST(d.LocationID AS INTEGER)
"""
