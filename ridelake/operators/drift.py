"""How the keys of trip messages drift away from the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.json_codec import json_object_text
from ridelake.schema import TRIP_FIELDS

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KINDS = ("strings", "numbers", "booleans", "nulls", "nested")


def _kind_of_variant(value: Column) -> Column:
    name = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (name == "VOID"), "nulls")
        .when(name == "STRING", "strings")
        .when(name == "BOOLEAN", "booleans")
        .when(name.startswith("OBJECT") | name.startswith("ARRAY"), "nested")
        .otherwise("numbers")
    )


def _kind_of_text(value: Column) -> Column:
    """Kind of a value by its spelling, which can take quoted text for what it looks like."""
    return (
        F.when(value.isNull(), "nulls")
        .when(value.isin("true", "false"), "booleans")
        .when(value.rlike(r"^[{\[]"), "nested")
        .when(value.rlike(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"), "numbers")
        .otherwise("strings")
    )


def _fields(text: Column) -> Column:
    """Top-level keys of a JSON object with the kind of their values, each key once."""

    def entries(value_type: str, kind) -> Column:
        read = F.map_entries(F.from_json(text, f"map<string,{value_type}>"))
        return F.transform(read, lambda e: F.struct(e["key"].alias("field"), kind(e["value"]).alias("kind")))

    # A value that repeats a key inside itself is no variant, so such an object is read as text.
    return F.coalesce(entries("variant", _kind_of_variant), entries("string", _kind_of_text))


def schema_drift(records: DataFrame, declared: tuple[str, ...] = TRIP_FIELDS) -> DataFrame:
    """One row per top-level key in the JSON objects of ``records``, and per ``declared`` field never found.

    ``near_field`` is the declared name that an undeclared key equals but for
    the case of A to Z. ``messages`` carry the key, first and last at
    ``first_timestamp`` and ``last_timestamp``; ``strings``, ``numbers``,
    ``booleans``, ``nulls`` and ``nested`` (objects and arrays) split them by
    the value. Payloads other than one complete object are passed over. A key
    repeated in an object counts once, by its first value.
    """
    objects = records.select("timestamp", json_object_text("value").alias("text")).where("text IS NOT NULL")
    read = objects.select("timestamp", _fields(F.col("text")).alias("fields"))
    names = F.col("fields.field")
    once = F.filter("fields", lambda f, i: F.array_position(names, f["field"]) == i + 1)
    fields = F.when(F.size(F.array_distinct(names)) < F.size(names), once).otherwise(F.col("fields"))
    found = read.select("timestamp", F.inline(fields)).groupBy("field").agg(
        F.count("*").alias("messages"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in KINDS],
    )
    # The declared names join in as rows that count nothing.
    empty = records.sparkSession.createDataFrame([(name,) for name in declared], "field string")
    every = found.unionByName(empty, allowMissingColumns=True).groupBy("field").agg(
        *[F.coalesce(F.max(c), F.lit(0).cast("long") if c in ("messages", *KINDS) else F.lit(None)).alias(c) for c in found.columns[1:]]
    )
    is_declared = F.col("field").isin(*declared)
    lower = F.create_map(*[F.lit(text) for name in declared for text in (name.lower(), name)])
    near = F.when(~is_declared, F.try_element_at(lower, F.translate("field", CAPITALS, CAPITALS.lower())))
    return every.select("field", is_declared.alias("declared"), near.alias("near_field"), *found.columns[1:])


_DECLARED_SQL = ", ".join(f"('{name}')" for name in TRIP_FIELDS)

MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH declared(name) AS (VALUES {_DECLARED_SQL}),
objects AS (
  SELECT topic, partition, "offset", timestamp, try(decode(value)) AS text FROM trip_messages
  WHERE topic IN ('ride-trips', 'ride-trips-replay') AND json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
),
fields AS (
  SELECT topic, partition, "offset", any_value(timestamp) AS timestamp, e.key AS field, first(e.type) AS type
  FROM objects, json_each(text) e GROUP BY topic, partition, "offset", e.key
),
found AS (
  SELECT field, count(*) AS messages, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
         count(*) FILTER (WHERE type = 'VARCHAR') AS strings,
         count(*) FILTER (WHERE type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS numbers,
         count(*) FILTER (WHERE type = 'BOOLEAN') AS booleans, count(*) FILTER (WHERE type = 'NULL') AS nulls,
         count(*) FILTER (WHERE type IN ('OBJECT', 'ARRAY')) AS nested
  FROM fields GROUP BY field
)
SELECT coalesce(field, name) AS field, name IS NOT NULL AS declared,
       CASE WHEN name IS NULL THEN (SELECT max(d.name) FROM declared d WHERE lower(d.name) = translate(field, '{CAPITALS}', '{CAPITALS.lower()}')) END,
       coalesce(messages, 0), first_timestamp, last_timestamp,
       coalesce(strings, 0), coalesce(numbers, 0), coalesce(booleans, 0), coalesce(nulls, 0), coalesce(nested, 0)
FROM found FULL JOIN declared ON field = name
"""
