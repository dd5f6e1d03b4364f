"""Broker records of trip messages: filtering, decoding, validation, dedupe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.json_codec import BAD_CLASSES, GOOD_CLASSES, classify_payloads, decode_trips, raw_text
from ridelake.schema import RECORD_COLUMNS, TRIP_FIELD_TYPES, TRIP_FIELDS

RECORD_ID = ("topic", "partition", "offset")


def drop_null_payloads(records: DataFrame) -> DataFrame:
    """Records whose value is not null; empty values are kept."""
    return records.where(F.col("value").isNotNull())


def on_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Records whose topic equals one of ``topics`` exactly."""
    return records.where(F.col("topic").isin(list(topics)))


def decode_records(records: DataFrame, layout: str = "any") -> DataFrame:
    """``topic, partition, offset`` and the 24 decoded fields of each record."""
    return decode_trips(records, layout=layout, keep=RECORD_ID)


def dedupe_redelivered(records: DataFrame) -> DataFrame:
    """One record per distinct value: the earliest, ties by topic, partition, offset.

    The choice is a ``min`` over a struct ordered by those fields, so copies of
    a message are reduced on every task before the shuffle; a payload that
    was redelivered a million times costs one row per task.
    """
    first = F.min(F.struct("timestamp", "topic", "partition", "offset", "key", "timestampType")).alias("_first")
    kept = records.groupBy("value").agg(first)
    return kept.select(
        F.col("_first.key").alias("key"),
        "value",
        *[F.col(f"_first.{c}").alias(c) for c in ("topic", "partition", "offset", "timestamp", "timestampType")],
    )


def classify(records: DataFrame) -> DataFrame:
    """Records with column ``class``: their validity class or payload layout."""
    return classify_payloads(records, "value", "class")


def validation_report(records: DataFrame) -> DataFrame:
    """Per topic: record count and counts per validity class and layout."""
    classes = (*BAD_CLASSES, *GOOD_CLASSES)
    classified = classify(records)
    return classified.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count(F.when(F.col("class") == F.lit(c), F.lit(1))).alias(c) for c in classes],
    )


def quarantined(records: DataFrame) -> DataFrame:
    """Bad records with their reason and payload text (invalid bytes replaced)."""
    classified = classify(records)
    bad = classified.where(F.col("class").isin(list(BAD_CLASSES)))
    return bad.select("topic", "partition", "offset", F.col("class").alias("reason"), raw_text("value").alias("raw"))


def good_records(records: DataFrame) -> DataFrame:
    """Records whose payload decodes to a trip (object or 24-element array)."""
    return classify(records).where(F.col("class").isin(list(GOOD_CLASSES))).select(*RECORD_COLUMNS)


_DECLARED_NAMES_SQL = ", ".join(f"'{n}'" for n in TRIP_FIELDS)

# Validity class of a payload in DuckDB, for the reference SQL below.
_CLASS_SQL = f"""
CASE
  WHEN value IS NULL THEN 'null_value'
  WHEN regexp_matches(try(decode(value)), '^\\s*$') THEN 'empty'
  WHEN NOT json_valid(try(decode(value))) THEN 'not_json'
  WHEN json_type(try(decode(value))) = 'OBJECT'
    THEN CASE WHEN len(list_intersect(json_keys(try(decode(value))), [{_DECLARED_NAMES_SQL}])) > 0
              THEN 'object_layout' ELSE 'no_fields' END
  WHEN json_type(try(decode(value))) = 'ARRAY' AND json_array_length(try(decode(value))) = 24
    THEN 'array_layout'
  ELSE 'wrong_shape'
END"""

MESSAGE_VALIDATION_REPORT_SQL = f"""
SELECT topic, count(*) AS messages,
       count(*) FILTER (WHERE c = 'null_value') AS null_value, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'not_json') AS not_json, count(*) FILTER (WHERE c = 'wrong_shape') AS wrong_shape,
       count(*) FILTER (WHERE c = 'no_fields') AS no_fields,
       count(*) FILTER (WHERE c = 'object_layout') AS object_layout,
       count(*) FILTER (WHERE c = 'array_layout') AS array_layout
FROM (SELECT topic, {_CLASS_SQL} AS c FROM trip_messages) GROUP BY topic
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", c AS reason, try(decode(value)) AS raw
FROM (SELECT *, {_CLASS_SQL} AS c FROM trip_messages WHERE topic IN ('ride-trips', 'ride-trips-replay'))
WHERE c NOT IN ('object_layout', 'array_layout')
"""

QUARANTINE_REPORT_COUNTS_SQL = f"""
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE c IN ('object_layout', 'array_layout')) AS good,
       count(*) FILTER (WHERE c NOT IN ('object_layout', 'array_layout')) AS quarantined
FROM (SELECT topic, {_CLASS_SQL} AS c FROM trip_messages WHERE topic IN ('ride-trips', 'ride-trips-replay')) GROUP BY topic
"""

FILTER_NULL_PAYLOADS_SQL = "SELECT * FROM trip_messages WHERE value IS NOT NULL"

READ_TRIP_TOPICS_SQL = "SELECT * FROM trip_messages WHERE topic IN ('ride-trips', 'ride-trips-replay')"

DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, topic, partition, "offset") AS rn
  FROM trip_messages WHERE topic IN ('ride-trips', 'ride-trips-replay') AND value IS NOT NULL
) WHERE rn = 1
"""


# Reference SQL for decoding, built per declared field. Times drop any zone
# suffix before the cast; wrapped epoch milliseconds are read as UTC.
_ZONE_SUFFIX_SQL = "'(Z|[+-][0-9][0-9]:?[0-9][0-9])$'"
_TRIP_PAYLOADS_SQL = """
  SELECT topic, partition, "offset", try(decode(value)) AS raw FROM trip_messages
  WHERE topic IN ('ride-trips', 'ride-trips-replay') AND value IS NOT NULL"""


def _time_sql(text: str) -> str:
    return f"TRY_CAST(regexp_replace({text}, {_ZONE_SUFFIX_SQL}, '') AS TIMESTAMP)"


def _object_field_sql(name: str, kind: str, doc: str = "t", alias: bool = True) -> str:
    sql = _object_value_sql(name, kind, doc)
    return f"{sql} AS {name}" if alias else sql


def _object_value_sql(name: str, kind: str, t: str) -> str:
    path = f"'$.\"{name}\"'"
    text, json_kind = f"json_extract_string({t}, {path})", f"json_type({t}, {path})"
    if kind == "str":
        return f"CASE WHEN {json_kind} NOT IN ('OBJECT', 'ARRAY') THEN {text} END"
    if kind == "timestamp":
        return f"CASE WHEN {json_kind} = 'VARCHAR' THEN {_time_sql(text)} END"
    if kind == "int":
        return f"CASE WHEN {json_kind} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({text} AS INTEGER) END"
    numeric = "('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')"
    return f"CASE WHEN {json_kind} IN {numeric} THEN TRY_CAST({text} AS DECIMAL(11,2)) END"


def _array_field_sql(index: int, name: str, kind: str, doc: str = "t", alias: bool = True) -> str:
    sql = _array_value_sql(index, kind, doc)
    return f"{sql} AS {name}" if alias else sql


def _array_value_sql(index: int, kind: str, t: str) -> str:
    text, json_kind = f"json_extract_string({t}, '$[{index}]')", f"json_type({t}, '$[{index}]')"
    if kind == "str":
        return f"CASE WHEN {json_kind} NOT IN ('OBJECT', 'ARRAY') THEN {text} END"
    if kind == "timestamp":
        wrapped = f"json_extract_string({t}, '$[{index}].\"$date\"')"
        wrapped_kind = f"json_type({t}, '$[{index}].\"$date\"')"
        return (
            f"CASE WHEN {json_kind} = 'OBJECT' AND {wrapped_kind} IN ('UBIGINT', 'BIGINT') "
            f"THEN make_timestamp(CAST({wrapped} AS BIGINT) * 1000) "
            f"WHEN {json_kind} = 'OBJECT' AND {wrapped_kind} = 'VARCHAR' THEN {_time_sql(wrapped)} "
            f"WHEN {json_kind} = 'VARCHAR' THEN {_time_sql(text)} END"
        )
    target = "INTEGER" if kind == "int" else "DECIMAL(11,2)"
    return f"TRY_CAST({text} AS {target})"


DECODE_TRIP_MESSAGES_SQL = f"""
WITH m AS ({_TRIP_PAYLOADS_SQL}
), o AS (
  SELECT *, CASE WHEN trim(raw, ' \t\n\r') LIKE '{{%}}' AND json_valid(raw) AND json_type(raw) = 'OBJECT'
                 THEN raw END AS t FROM m
)
SELECT topic, partition, "offset",
       {", ".join(_object_field_sql(n, k) for n, k in TRIP_FIELD_TYPES)}
FROM o
"""

DECODE_POSITIONAL_MESSAGES_SQL = f"""
WITH m AS ({_TRIP_PAYLOADS_SQL}
), a AS (
  SELECT *, CASE WHEN trim(raw, ' \t\n\r') LIKE '[%]' AND json_valid(raw) AND json_type(raw) = 'ARRAY'
                  AND json_array_length(raw) = 24 THEN raw END AS t FROM m
)
SELECT topic, partition, "offset",
       {", ".join(_array_field_sql(i, n, k) for i, (n, k) in enumerate(TRIP_FIELD_TYPES))}
FROM a
"""

def decoded_messages_sql(extra: str = "", types: Sequence[tuple[str, str]] = TRIP_FIELD_TYPES, where: str = "true") -> str:
    """SQL decoding trip-topic payloads by their own layout into fields of ``types``.

    ``extra`` adds record columns; ``where`` may test the object ``obj`` or the array ``arr``.
    """
    carried = f", {extra}" if extra else ""
    payloads = _TRIP_PAYLOADS_SQL.replace('"offset", try(decode(value))', f'"offset"{carried}, try(decode(value))')
    fields = ", ".join(
        f"CASE WHEN arr IS NOT NULL THEN {_array_field_sql(i, n, k, 'arr', False)} "
        f"ELSE {_object_field_sql(n, k, 'obj', False)} END AS {n}"
        for i, (n, k) in enumerate(types)
    )
    return f"""
WITH m AS ({payloads}
), d AS (
  SELECT *,
         CASE WHEN trim(raw, ' \t\n\r') LIKE '{{%}}' AND json_valid(raw) AND json_type(raw) = 'OBJECT'
              THEN raw END AS obj,
         CASE WHEN trim(raw, ' \t\n\r') LIKE '[%]' AND json_valid(raw) AND json_type(raw) = 'ARRAY'
                   AND json_array_length(raw) = {len(types)} THEN raw END AS arr
  FROM m
)
SELECT topic, partition, "offset"{carried}, {fields}
FROM d WHERE {where}
"""


DECODE_JSON_TRIPS_SQL = decoded_messages_sql()

def stored_messages_sql(decoded: str = DECODE_JSON_TRIPS_SQL, types: Sequence[tuple[str, str]] = TRIP_FIELD_TYPES) -> str:
    """SQL for decoded trips as the ingest stores them, with calendar columns."""
    return f"""
SELECT {", ".join(n for n, _ in types)},
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
       CAST(day(pickup_datetime) AS INTEGER) AS pickup_day, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(dropoff_datetime) + 1 AS INTEGER) AS dropoff_day_of_week,
       CAST(day(dropoff_datetime) AS INTEGER) AS dropoff_day, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour
FROM ({decoded}) decoded
"""


INGEST_TRIP_STREAM_SQL = stored_messages_sql()


def over_decoded_messages(sql: str) -> str:
    """Run trip-table SQL over the decoded trip messages instead of the stored table."""
    decoded = f"trip_records AS ({DECODE_JSON_TRIPS_SQL})"
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {decoded}, {body[5:]}"
    return f"WITH {decoded}\n{body}"
