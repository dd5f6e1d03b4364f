"""The declared trip schema and the conversions that bring tables to it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(11, 2)

# Type names a configuration may use for a trip field. ``timestamp`` keeps the
# time of day (wall clock, no zone); ``date`` is kept for configurations that
# only need the day.
TYPE_NAMES: dict[str, DataType] = {
    "str": StringType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "int": IntegerType(),
    "decimal": MONEY,
}

# The 24 declared trip fields, in declared order, with their type names.
TRIP_FIELD_TYPES: tuple[tuple[str, str], ...] = (
    ("hvfhs_license_num", "str"),
    ("dispatching_base_num", "str"),
    ("originating_base_num", "str"),
    ("request_datetime", "timestamp"),
    ("on_scene_datetime", "timestamp"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("trip_miles", "decimal"),
    ("trip_time", "int"),
    ("base_passenger_fare", "decimal"),
    ("tolls", "decimal"),
    ("bcf", "decimal"),
    ("sales_tax", "decimal"),
    ("congestion_surcharge", "decimal"),
    ("airport_fee", "decimal"),
    ("tips", "decimal"),
    ("driver_pay", "decimal"),
    ("shared_request_flag", "str"),
    ("shared_match_flag", "str"),
    ("access_a_ride_flag", "str"),
    ("wav_request_flag", "str"),
    ("wav_match_flag", "str"),
)

TRIP_FIELDS: tuple[str, ...] = tuple(name for name, _ in TRIP_FIELD_TYPES)

MONEY_FIELDS: tuple[str, ...] = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
)

# Calendar columns added to stored trips, in stored order.
CALENDAR_COLUMNS: tuple[str, ...] = (
    "pickup_day_of_week",
    "pickup_day",
    "pickup_hour",
    "dropoff_day_of_week",
    "dropoff_day",
    "dropoff_hour",
)

PARTITION_KEY = "hvfhs_license_num"

# Legacy column names and the declared names they stand for.
LEGACY_RENAMES: dict[str, str] = {
    "VendorID": "hvfhs_license_num",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "total_amount": "driver_pay",
    "tolls_amount": "tolls",
    "tips_amount": "tips",
}

# Columns of a broker record, as a Kafka source delivers them.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("timestampType", IntegerType()),
    ]
)
RECORD_COLUMNS: tuple[str, ...] = tuple(RECORD_SCHEMA.fieldNames())


def schema_from_config(fields: Iterable[dict]) -> StructType:
    """Build a schema from ``[{"field_name": ..., "type": ...}, ...]``.

    Unknown type names raise ``ValueError`` naming the field.
    """
    out = []
    for field in fields:
        name, type_name = field["field_name"], field["type"]
        if type_name not in TYPE_NAMES:
            raise ValueError(f"field {name!r}: unknown type name {type_name!r}; expected one of {sorted(TYPE_NAMES)}")
        out.append(StructField(name, TYPE_NAMES[type_name], True))
    return StructType(out)


TRIP_SCHEMA: StructType = schema_from_config({"field_name": n, "type": t} for n, t in TRIP_FIELD_TYPES)

STORED_TRIP_SCHEMA: StructType = StructType(
    list(TRIP_SCHEMA.fields) + [StructField(c, IntegerType(), True) for c in CALENDAR_COLUMNS]
)
STORED_TRIP_COLUMNS: tuple[str, ...] = tuple(STORED_TRIP_SCHEMA.fieldNames())


def convert(column: Column, source: DataType, target: DataType) -> Column:
    """Convert ``column`` of type ``source`` to ``target`` without raising.

    Integers become their decimal digits as text, doubles become
    ``decimal(11,2)`` rounded half up from their shortest decimal form, and
    any value that is invalid or overflows becomes null.
    """
    if source == target:
        return column
    return column.try_cast(target)


def _find_column(df: DataFrame, name: str) -> str | None:
    """Name of the first column of ``df`` equal to ``name`` ignoring case."""
    lowered = name.lower()
    for column in df.columns:
        if column.lower() == lowered:
            return column
    return None


def aligned_columns(df: DataFrame, schema: StructType) -> list[Column]:
    """Columns of ``df`` converted to the fields of ``schema``, in schema order.

    Each field takes the column of the same name, compared case-insensitively;
    a field without a column becomes a typed null.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        found = _find_column(df, field.name)
        if found is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            out.append(convert(F.col(f"`{found}`"), types[found], field.dataType).alias(field.name))
    return out


def conform(df: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Give ``df`` exactly the names, order and types of ``schema``.

    Missing fields become null and columns the schema does not declare are
    dropped. The result is one projection, so Spark reads only the matched
    columns; applying it twice changes nothing.
    """
    return df.select(*aligned_columns(df, schema))


def conform_keep_extra(df: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Like :func:`conform`, but keep undeclared columns after the declared ones."""
    declared = {f.name.lower() for f in schema.fields}
    extra = [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*aligned_columns(df, schema), *extra)


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project ``df`` to ``names`` in that order."""
    return df.select(*[F.col(f"`{n}`") for n in names])
