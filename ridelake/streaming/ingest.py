"""Stream trip messages from the trip topics into the stored trip table.

Each micro-batch drops null payloads, decodes both payload layouts, adds the
calendar columns and appends Parquet files, one directory per license code.
Progress lives in the checkpoint directory: a restarted query resumes after
the last committed batch, and the file sink's commit log makes each batch
appear exactly once even when a batch is retried.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from ridelake.functions.calendar import add_calendar_columns
from ridelake.functions.json_codec import GOOD_CLASSES, classify_payloads, decode_trips, raw_text
from ridelake.operators.messages import drop_null_payloads
from ridelake.schema import CALENDAR_COLUMNS, PARTITION_KEY, TRIP_SCHEMA
from ridelake.settings import Settings
from ridelake.sources.tables import append_trips, mark_empty_key
from ridelake.sources.topics import TopicSource, read_topics

DEFAULT_INTERVAL = "60 seconds"


def decoded_trip_stream(
    spark: SparkSession,
    source: TopicSource,
    topics: Sequence[str],
    keep: tuple[str, ...] = (),
    schema: StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Streaming frame of decoded trips from ``topics``; null payloads dropped."""
    records = drop_null_payloads(read_topics(spark, source, topics, stream=True))
    return decode_trips(records, layout="any", keep=keep, schema=schema)


def stored_trip_rows(trips: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Decoded trips with calendar columns, in stored column order."""
    return add_calendar_columns(trips).select(*schema.fieldNames(), *CALENDAR_COLUMNS)


def start_ingest(
    spark: SparkSession,
    source: TopicSource,
    topics: Sequence[str],
    table_path: str,
    checkpoint: str,
    once: bool = False,
    interval: str = DEFAULT_INTERVAL,
    partition_key: str = PARTITION_KEY,
    exactly_once: bool = True,
    query_name: str | None = None,
    schema: StructType = TRIP_SCHEMA,
    max_records_per_file: int | None = None,
) -> StreamingQuery:
    """Start the ingest and return its running query.

    ``once=True`` drains every message available at start and then stops by
    itself (``availableNow``); otherwise a micro-batch runs every ``interval``.
    ``exactly_once=False`` appends each batch with a plain batch writer
    instead of the file sink, for directories that other batch jobs also
    append to; a retried batch may then be written twice.
    ``max_records_per_file`` caps the size of each written file.
    """
    rows = stored_trip_rows(decoded_trip_stream(spark, source, topics, schema=schema), schema)
    if exactly_once:
        writer = (
            mark_empty_key(rows, partition_key).writeStream.format("parquet")
            .partitionBy(partition_key)
            .option("path", table_path)
            .outputMode("append")
        )
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
    else:
        writer = rows.writeStream.foreachBatch(
            lambda batch, _epoch: append_trips(batch, table_path, partition_key, max_records_per_file)
        )
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def stored_schema(schema: StructType) -> StructType:
    """Columns of the table that an ingest of messages with the fields of ``schema`` keeps."""
    return StructType([*schema.fields, *(StructField(c, IntegerType()) for c in CALENDAR_COLUMNS)])


def start_configured_ingest(spark: SparkSession, settings: Settings, once: bool = False) -> tuple[StreamingQuery, ...]:
    """Start the ingest that ``settings`` describe: topics, fields, partition key, tables and checkpoint.

    With a quarantine table, messages that do not fit the fields go there.
    """
    source, table, checkpoint = settings.topic_source(), settings.path(settings.output_table), settings.checkpoint_location
    same = {"once": once, "partition_key": settings.partition_key, "schema": settings.schema}
    if settings.quarantine_table:
        return start_ingest_with_quarantine(spark, source, settings.topics, table, settings.path(settings.quarantine_table), checkpoint, **same)
    return (start_ingest(spark, source, settings.topics, table, checkpoint, **same),)


def _caught_up(query: StreamingQuery) -> bool:
    progress = query.lastProgress
    if not progress or query.status["isTriggerActive"]:
        return False
    # Sources that report their latest offset (Kafka) must have reached it; the
    # file source takes every file present in one batch unless rate-limited.
    return all(str(s.get("latestOffset")) in ("None", str(s.get("endOffset"))) for s in progress["sources"])


def run_to_completion(query: StreamingQuery, rate_limited: bool = False, poll_seconds: float = 0.2) -> StreamingQuery:
    """Wait for a query to finish what is available now, then stop it.

    Drain-mode queries end by themselves. A continuous query is stopped after
    the first completed batch that reached the latest offsets, without
    waiting for its next trigger; with ``rate_limited`` (a per-trigger cap on
    input) it is stopped only once a trigger finds no new data.
    """
    if rate_limited:
        query.processAllAvailable()
    else:
        while query.isActive and not _caught_up(query):
            time.sleep(poll_seconds)
    if query.isActive:
        query.stop()
    query.awaitTermination()
    return query


def start_ingest_with_quarantine(
    spark: SparkSession,
    source: TopicSource,
    topics: Sequence[str],
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    once: bool = False,
    interval: str = DEFAULT_INTERVAL,
    partition_key: str = PARTITION_KEY,
    schema: StructType = TRIP_SCHEMA,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest decodable trip messages and quarantine the rest, both exactly once.

    Two queries read the same topics: one appends decoded trips to the trip
    table, the other appends bad records (``topic, partition, offset,
    reason, raw``) to ``quarantine_path``. Both classify records with the
    same deterministic expression, so every record lands in exactly one
    output; each query has its own checkpoint under ``checkpoint``. A payload
    is good if it fits ``schema``, the fields of the trip table.
    """
    records = read_topics(spark, source, topics, stream=True)
    classified = classify_payloads(records, fields=schema.fieldNames())
    is_good = F.col("class").isin(list(GOOD_CLASSES))
    trips = stored_trip_rows(decode_trips(classified.where(is_good), layout="any", schema=schema), schema)
    bad = classified.where(~is_good).select(
        "topic", "partition", "offset", F.col("class").alias("reason"), raw_text("value").alias("raw")
    )
    queries = []
    for frame, path, name, partitions in (
        (mark_empty_key(trips, partition_key), table_path, "trips", [partition_key]),
        (bad, quarantine_path, "quarantine", []),
    ):
        writer = frame.writeStream.format("parquet").option("path", path).outputMode("append")
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer = writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
        queries.append(writer.start())
    return queries[0], queries[1]
