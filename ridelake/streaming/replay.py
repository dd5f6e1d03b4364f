"""Watching a replay: how long after each message its copy arrives, and which never do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.calendar import micros_since_epoch

LONGEST_LAG = "1 hour"
LATENESS = "30 minutes"
LAG_SCHEMA = "partition int, offset long, replay_partition int, replay_offset long, lag_seconds double"


def replay_lag(originals: DataFrame, replays: DataFrame, longest: str = LONGEST_LAG, lateness: str = LATENESS) -> DataFrame:
    """Every original record with each replayed record of the same payload up to ``longest`` after it.

    Both inputs are streams of broker records; those without a payload or time
    are left out. An original without a match comes once, its last three columns null,
    as soon as both streams are ``longest`` and ``lateness`` past it. Records
    that can't match any more leave the state then. Records more than ``lateness`` behind
    the newest of the slower stream may be missed. The state holds a SHA-256
    digest in place of each payload.
    """

    def timed(records: DataFrame, prefix: str) -> DataFrame:
        micros = micros_since_epoch("timestamp")
        sent = records.where(F.col("value").isNotNull() & F.col("timestamp").isNotNull()).select(
            F.unhex(F.sha2("value", 256)).alias(f"{prefix}payload"),
            F.timestamp_micros(micros).alias(f"{prefix}time"),
            F.col("partition").alias(f"{prefix}partition"),
            F.col("offset").alias(f"{prefix}offset"),
        )
        return sent.withWatermark(f"{prefix}time", lateness)

    same = F.expr(f"payload = replay_payload AND replay_time >= time AND replay_time <= time + INTERVAL {longest}")
    lag = (F.unix_micros("replay_time") - F.unix_micros("time")) / F.lit(1e6)
    joined = timed(originals, "").join(timed(replays, "replay_"), same, "left_outer")
    return joined.select("partition", "offset", "replay_partition", "replay_offset", lag.alias("lag_seconds"))


def start_replay_lag(originals: DataFrame, replays: DataFrame, path: str, checkpoint: str, **options: str) -> StreamingQuery:
    """Append the rows of ``replay_lag`` to the Parquet table ``path``, each exactly once, until the input is drained."""
    writer = replay_lag(originals, replays, **options).writeStream.format("parquet").outputMode("append")
    return writer.option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_replay_lag(spark: SparkSession, path: str) -> DataFrame:
    """The table written so far."""
    return spark.read.schema(LAG_SCHEMA).parquet(path)
