"""Jobs that write: the stored trip table, topics, quarantine and metric tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelake.functions.json_codec import GOOD_CLASSES, decode_trips, encode_trips, raw_text
from ridelake.operators import cleaning, enrich, messages, metrics
from ridelake.operators.disclosure import publish_trip_counts
from ridelake.operators.enrich import calendar_trips
from ridelake.operators.reshape import conform_legacy_trips, take, union_all
from ridelake.plans.data import MAIN_TOPIC, TRIP_TOPICS, TripData
from ridelake.schema import PARTITION_KEY, STORED_TRIP_COLUMNS, TRIP_FIELDS, TRIP_SCHEMA
from ridelake.sources.database import FolderTarget, JdbcTarget, publish_table, read_table
from ridelake.sources.tables import append_trips, read_stored_trips
from ridelake.sources.topics import TopicSource, publish, read_topics, unkeyed_messages
from ridelake.workspace import new_work_dir

# Published metric tables, in publication order.
METRIC_TABLES = (
    "trips_by_pickup_locations",
    "trips_by_dropoff_locations",
    "top_licenses_by_hour",
    "avg_tip_by_trip_distance",
    "avg_tip_by_trip_duration",
    "avg_tip_by_trip_speed",
)


# Stored trip table -----------------------------------------------------------------


def write_trips_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Append every trip, with calendar columns, to a fresh partitioned table; read it back."""
    table = f"{new_work_dir(spark, 'trip-table')}/trips"
    append_trips(calendar_trips(TripData(spark, folder).trips()), table)
    return read_stored_trips(spark, table)


def write_clean_trips(trips: DataFrame, zones: DataFrame, licenses: DataFrame, clean_path: str, rejected_path: str) -> None:
    """Write usable trips, tidied and named, partitioned by license code, and the others with their reason.

    The trips are judged once and stored; both tables are written from that.
    """
    spark, folder = trips.sparkSession, f"{new_work_dir(trips.sparkSession, 'judged')}/trips"
    judged = cleaning.judge_trips(trips, zones, licenses)
    judged.write.parquet(folder)
    judged = spark.read.schema(judged.schema).parquet(folder)
    judged.where("reason IS NULL").drop("reason").write.partitionBy(PARTITION_KEY).parquet(clean_path)
    judged.where("reason IS NOT NULL").select(*TRIP_FIELDS, "reason").write.parquet(rejected_path)


def build_clean_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean trip table and the table of rejected trips; the clean trips, read back."""
    data, root = TripData(spark, folder), new_work_dir(spark, "clean")
    write_clean_trips(data.trips(), data.zones(), data.licenses(), f"{root}/trips", f"{root}/rejected")
    names = ("license", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
    schema = StructType([*TRIP_SCHEMA.fields, *(StructField(n, StringType()) for n in names)])
    return spark.read.schema(schema).parquet(f"{root}/trips").select(*schema.fieldNames())


def publish_open_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write trip counts for the public, none below ten trips, and the number withheld; the counts, read back."""
    data, root = TripData(spark, folder), new_work_dir(spark, "open-counts")
    publish_trip_counts(data.trips(), data.zones(), f"{root}/released", f"{root}/withheld")
    return spark.read.parquet(f"{root}/released")


def import_legacy_trips(legacy: DataFrame, table_path: str) -> None:
    """Append legacy-layout trips, renamed, converted and with calendar columns."""
    append_trips(calendar_trips(conform_legacy_trips(legacy)), table_path)


def import_trip_tables(tables: Sequence[DataFrame], table_path: str) -> None:
    """Append trip tables of any layout to the stored table; an empty list is an error."""
    frames = list(tables)
    if not frames:
        raise ValueError("import_trip_tables needs at least one input table")
    for frame in frames:
        import_legacy_trips(frame, table_path)


# Topics --------------------------------------------------------------------------


def encode_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    return encode_trips(TripData(spark, folder).trips(), layout="object")


def publish_trips(trips: DataFrame, target: TopicSource, topic: str = MAIN_TOPIC) -> None:
    """Publish each trip as one unkeyed JSON object message, from the executors."""
    publish(unkeyed_messages(encode_trips(trips, layout="object"), topic), target)


def _published(spark: SparkSession, target: TopicSource, topic: str) -> DataFrame:
    return read_topics(spark, target, [topic], stream=False).select("topic", "key", "value")


def publish_trips_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored trip published to a fresh topic folder; the published records."""
    target = TopicSource(path=f"{new_work_dir(spark, 'topic')}/records")
    publish_trips(TripData(spark, folder).trips(), target, MAIN_TOPIC)
    return _published(spark, target, MAIN_TOPIC)


def replay_trips_to_topic(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A demo feed: ``n`` stored trips published to the trip topic; the published records."""
    target = TopicSource(path=f"{new_work_dir(spark, 'replay')}/records")
    publish_trips(take(TripData(spark, folder).trips(), n), target, MAIN_TOPIC)
    return _published(spark, target, MAIN_TOPIC)


# Quarantine ----------------------------------------------------------------------


def split_messages(records: DataFrame, table_path: str, quarantine_path: str) -> dict[str, int]:
    """Store decodable trip messages and quarantine the rest with a reason.

    Good messages are decoded into the stored trip table; bad ones are
    appended to ``quarantine_path`` with their reason and payload text. The
    records are classified once and stored by class; both writes and the
    returned counts read only their own classes.
    """
    spark, by_class = records.sparkSession, f"{new_work_dir(records.sparkSession, 'classified')}/records"
    classified = messages.classify(records)
    classified.write.partitionBy("class").parquet(by_class)
    classified = spark.read.schema(classified.schema).parquet(by_class)
    is_good = F.col("class").isin(list(GOOD_CLASSES))
    trips = calendar_trips(decode_trips(classified.where(is_good), layout="any"))
    append_trips(trips.select(*STORED_TRIP_COLUMNS), table_path)
    bad = classified.where(~is_good).select(
        "topic", "partition", "offset", F.col("class").alias("reason"), raw_text("value").alias("raw")
    )
    bad.write.mode("append").parquet(quarantine_path)
    return {"good": classified.where(is_good).count(), "quarantined": classified.where(~is_good).count()}


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Split the trip topics into stored trips and a quarantine; the quarantine rows."""
    root = new_work_dir(spark, "quarantine")
    records = messages.on_topics(TripData(spark, folder).messages(), TRIP_TOPICS)
    split_messages(records, f"{root}/trips", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def quarantine_report_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip topic: messages received, and how many each side of the split stored.

    Each topic is split into tables of its own, which are then read back and
    counted, so a lost or repeated message shows as a difference.
    """
    root = new_work_dir(spark, "split-counts")
    records = messages.on_topics(TripData(spark, folder).messages(), TRIP_TOPICS)
    sides = []
    for topic in TRIP_TOPICS:
        trips, quarantine = f"{root}/{topic}/trips", f"{root}/{topic}/quarantine"
        split_messages(messages.on_topics(records, [topic]), trips, quarantine)
        for table, good in ((read_stored_trips(spark, trips), 1), (spark.read.parquet(quarantine), 0)):
            sides.append(table.select(F.lit(topic).alias("topic"), F.lit(good).alias("is_good")))
    stored = union_all(sides).groupBy("topic").agg(
        F.count(F.when(F.col("is_good") == 1, 1)).alias("good"), F.count(F.when(F.col("is_good") == 0, 1)).alias("quarantined")
    )
    received = records.groupBy("topic").agg(F.count("*").alias("messages"))
    return received.join(stored, "topic", "left").select(
        "topic", "messages", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("good", "quarantined")]
    )


# Metric tables -------------------------------------------------------------------


def metric_frames(trips: DataFrame, zones: DataFrame, licenses: DataFrame) -> dict[str, DataFrame]:
    """The six metric tables, keyed by published name, in publication order."""
    return {
        "trips_by_pickup_locations": metrics.trips_by_pickup_locations(trips, zones),
        "trips_by_dropoff_locations": metrics.trips_by_dropoff_locations(trips, zones),
        "top_licenses_by_hour": metrics.top_licenses_by_hour(trips, licenses),
        "avg_tip_by_trip_distance": metrics.avg_tip_by_trip_distance(trips),
        "avg_tip_by_trip_duration": metrics.avg_tip_by_trip_duration(trips),
        "avg_tip_by_trip_speed": metrics.avg_tip_by_trip_speed(trips),
    }


def refresh_metrics(
    spark: SparkSession,
    trips: DataFrame,
    zones: DataFrame,
    licenses: DataFrame,
    target: JdbcTarget | FolderTarget,
    mode: str = "overwrite",
) -> DataFrame:
    """Recompute and publish the six metric tables; one row per table with its row count.

    The trip table is read once: all six aggregations run as grouping sets
    of one scan. The aggregate holds groups, not trips, so it is kept on the
    executors (memory, then disk) while the six tables are derived from it
    and published in order; a lost executor recomputes its share from the
    one scan.
    """
    aggregate = metrics.one_pass_aggregate(trips).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = []
        for name, frame in metrics.metrics_from_aggregate(aggregate, zones, licenses).items():
            publish_table(frame, name, target, mode)
            rows.append((name, read_table(spark, name, target).count()))
    finally:
        aggregate.unpersist()
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_all_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the six tables into a folder-backed ``public`` schema; their row counts."""
    data = TripData(spark, folder)
    target = FolderTarget(new_work_dir(spark, "metrics-db"))
    trips = calendar_trips(data.trips())
    return refresh_metrics(spark, trips, data.zones(), data.licenses(), target)


def publish_metric_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mean tip per distance twice in overwrite mode; read it back."""
    target = FolderTarget(new_work_dir(spark, "metric-db"))
    frame = metrics.avg_tip_by_trip_distance(TripData(spark, folder).trips())
    publish_table(frame, "avg_tip_by_trip_distance", target, "overwrite")
    publish_table(frame, "avg_tip_by_trip_distance", target, "overwrite")
    return read_table(spark, "avg_tip_by_trip_distance", target)


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql.strip()}) t"


# Reference SQL: the row count of each published table, in publication order.
REFRESH_ALL_METRICS_SQL = "\nUNION ALL\n".join(
    _count_sql(name, sql)
    for name, sql in (
        ("trips_by_pickup_locations", metrics.TRIPS_BY_PICKUP_LOCATIONS_SQL),
        ("trips_by_dropoff_locations", metrics.TRIPS_BY_DROPOFF_LOCATIONS_SQL),
        ("top_licenses_by_hour", metrics.TOP_LICENSES_BY_HOUR_SQL),
        ("avg_tip_by_trip_distance", metrics.AVG_TIP_BY_TRIP_DISTANCE_SQL),
        ("avg_tip_by_trip_duration", metrics.AVG_TIP_BY_TRIP_DURATION_SQL),
        ("avg_tip_by_trip_speed", metrics.AVG_TIP_BY_TRIP_SPEED_SQL),
    )
)

# Reference SQL: the partitioned table read back holds every trip with calendar columns.
WRITE_TRIPS_PARTITIONED_SQL = enrich.ADD_CALENDAR_COLUMNS_SQL

# Reference SQL: the published mean tip per distance, read back.
PUBLISH_METRIC_TABLE_SQL = metrics.AVG_TIP_BY_TRIP_DISTANCE_SQL
