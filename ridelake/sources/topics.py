"""Broker topics: subscribing to trip topics and publishing messages.

With ``brokers`` set, the Kafka source and sink of Spark are used. Without
them, a *topic folder* stands in for the broker: Parquet files holding broker
records (``key, value, topic, partition, offset, timestamp, timestampType``),
read with the file source, batch or streaming. Both paths match topic names
exactly and wholly: a subscription to ``ride-trips`` never picks up
``ride-trips-replay`` by prefix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schema import RECORD_COLUMNS, RECORD_SCHEMA
from ridelake.workspace import path_exists


@dataclass(frozen=True)
class TopicSource:
    """Where broker records come from.

    ``brokers``: Kafka bootstrap servers (``host:port`` list); ``path``: a topic
    folder of Parquet record files, optionally narrowed to file names matching
    the glob ``files``. ``options`` pass through to the reader (for example
    ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``).
    """

    brokers: tuple[str, ...] = ()
    path: str | None = None
    files: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if bool(self.brokers) == bool(self.path):
            raise ValueError("give exactly one of brokers or path")


def read_topics(spark: SparkSession, source: TopicSource, topics: Sequence[str] | None, stream: bool = True) -> DataFrame:
    """Records of ``topics`` (``None``: every topic) from the earliest offset.

    Returns the seven record columns. ``stream=False`` reads what is there now
    as a batch frame.
    """
    topics = None if topics is None else list(topics)
    if topics is not None and not topics:
        raise ValueError("subscribe to at least one topic")
    if source.brokers:
        reader = (spark.readStream if stream else spark.read).format("kafka")
        reader = (
            reader.option("kafka.bootstrap.servers", ",".join(source.brokers))
            .option(*(("subscribe", ",".join(topics)) if topics else ("subscribePattern", ".*")))
            .option("startingOffsets", "earliest")
        )
        if not stream:
            reader = reader.option("endingOffsets", "latest")
        for key, value in source.options.items():
            reader = reader.option(key, value)
        df = reader.load()
        # Kafka delivers an instant; keep it as the wall clock in UTC.
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        df = df.withColumn("timestamp", F.timestamp_add("MICROSECOND", F.unix_micros("timestamp"), epoch))
        return df.select(*RECORD_COLUMNS)
    reader = (spark.readStream if stream else spark.read).schema(RECORD_SCHEMA)
    if source.files:
        reader = reader.option("pathGlobFilter", source.files)
    for key, value in source.options.items():
        reader = reader.option(key, value)
    df = reader.parquet(source.path)
    if topics is not None:
        df = df.where(F.col("topic").isin(topics))
    return df.select(*RECORD_COLUMNS)


def unkeyed_messages(values: DataFrame, topic: str) -> DataFrame:
    """``topic, key, value`` rows for a frame of encoded ``value`` messages; key is null."""
    return values.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.col("value"))


def publish(messages: DataFrame, target: TopicSource) -> None:
    """Publish ``topic, key, value`` rows from the executors, never the driver.

    For Kafka each row becomes one message. For a topic folder the rows are
    appended as broker records: ``partition`` is the writing task, ``offset``
    the position within that task's output, counted on from the largest offset
    already in the folder, and ``timestamp`` the write time.
    """
    if target.brokers:
        writer = messages.select("topic", "key", "value").write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", ",".join(target.brokers))
        for key, value in target.options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    spark, first = messages.sparkSession, 0
    if path_exists(spark, target.path):
        last = spark.read.schema(RECORD_SCHEMA).parquet(target.path).agg(F.max("offset")).first()[0]
        first = 0 if last is None else last + 1
    records = messages.select(
        F.col("key"),
        F.col("value"),
        F.col("topic"),
        F.spark_partition_id().alias("partition"),
        # Row position within the task: the id's low 33 bits.
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(first)).alias("offset"),
        F.localtimestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.write.mode("append").parquet(target.path)
