"""Trip tables in Parquet and lookup files in CSV."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ridelake.functions.calendar import add_calendar_columns
from ridelake.schema import (
    LEGACY_RENAMES,
    PARTITION_KEY,
    STORED_TRIP_COLUMNS,
    STORED_TRIP_SCHEMA,
    TRIP_SCHEMA,
    conform,
)
from ridelake.sources.compaction import TARGET_BYTES, current_parts, merge_small_files
from ridelake.workspace import broadcast_if_small


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or table as stored (local path or any URI)."""
    return spark.read.parquet(path)


def read_trip_table(spark: SparkSession, path: str, rename_legacy: bool = False) -> DataFrame:
    """Read a trip table and give it the 24 declared columns and types.

    Column names match case-insensitively; ``rename_legacy`` first applies the
    legacy column names. The path string is passed to Spark unchanged.
    """
    df = spark.read.parquet(path)
    if rename_legacy:
        from ridelake.operators.reshape import rename_legacy_columns

        df = rename_legacy_columns(df, LEGACY_RENAMES)
    return conform(df, TRIP_SCHEMA)


# Spark stores a null and an empty partition value in the same directory. This
# column of the stored files tells them apart.
EMPTY_KEY = "partition_key_is_empty"


def file_schema(stored: StructType = STORED_TRIP_SCHEMA) -> StructType:
    """Columns of the files of a table of ``stored`` rows."""
    return StructType([*stored.fields, StructField(EMPTY_KEY, BooleanType())])


def mark_empty_key(df: DataFrame, partition_key: str = PARTITION_KEY) -> DataFrame:
    """``df`` with the column that lets an empty partition value be read back as such."""
    return df.withColumn(EMPTY_KEY, F.col(partition_key) == "")


def read_stored_trips(
    spark: SparkSession, path: str, *more_paths: str, stored: StructType = STORED_TRIP_SCHEMA, partition_key: str = PARTITION_KEY
) -> DataFrame:
    """Read the partitioned trip table (and any backfill tables) as one frame.

    The explicit schema keeps license codes as text (partition discovery would
    otherwise turn a code like ``01`` into a number); columns come back in
    stored order. Each path is read on its own, so a table kept by the
    streaming ingest (read through its commit log) and batch-written backfill
    tables are all seen whole. Files that :func:`merge_trip_files` merged are
    read in place of the small ones.
    """
    key = F.when(F.col(EMPTY_KEY), F.lit("")).otherwise(F.col(partition_key)).alias(partition_key)
    columns = [key if c == partition_key else F.col(c) for c in stored.fieldNames()]
    frames = [part.select(*columns) for p in (path, *more_paths) for part in current_parts(spark, p, file_schema(stored))]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Commit log that Spark's streaming file sink keeps inside its output folder.
STREAM_LOG = "_spark_metadata"


def written_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is the output folder of a streaming file sink.

    Readers of such a folder list only the files in its commit log, so files
    a batch job appends there would be silently skipped.
    """
    try:
        spark.read.format("text").load(f"{path.rstrip('/')}/{STREAM_LOG}")
    except AnalysisException:
        return False
    return True


def append_trips(df: DataFrame, path: str, partition_key: str = PARTITION_KEY, max_records_per_file: int | None = None) -> None:
    """Append trips to a Parquet table with one directory per ``partition_key`` value.

    No shuffle is added: each task writes one file per key value it holds, so
    a license holding half of all trips is still written by every task in
    parallel rather than by one. A null key gets its own default directory.

    A table kept by the streaming ingest is refused: its readers would skip
    the appended files. Backfills go to their own table, read together with
    the stream's via :func:`read_stored_trips`.
    """
    if written_by_stream(df.sparkSession, path):
        raise ValueError(
            f"{path} is written by a streaming file sink; batch-appended files would be invisible to its readers. "
            "Append to a separate backfill table and read both with read_stored_trips(spark, stream_path, backfill_path)."
        )
    writer = mark_empty_key(df, partition_key).write.mode("append").partitionBy(partition_key)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def rewrite_trip_table(
    spark: SparkSession, source: str, target: str, rows_per_file: int = 5_000_000, partition_key: str = PARTITION_KEY
) -> int:
    """Copy a stored trip table to ``target`` with files of about ``rows_per_file`` rows.

    Streaming appends and per-task writes leave many small files; this writes
    a compacted copy (the source is left untouched). Each license value gets
    ``ceil(rows / rows_per_file)`` files: rows are hashed into that many
    buckets, so a license holding half the trips is written by many tasks
    and the others by few. Returns the number of files planned.
    """
    trips = read_stored_trips(spark, source)
    sizes = trips.groupBy(F.col(partition_key).alias("of_key")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("files"))
    total = sizes.agg(F.sum("files")).first()[0]
    if not total:
        return 0
    sized = trips.join(broadcast_if_small(sizes), F.col(partition_key).eqNullSafe(F.col("of_key")))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in STORED_TRIP_COLUMNS]), F.col("files"))
    (
        mark_empty_key(sized.repartition(total, F.col(partition_key), salt).drop("of_key", "files"), partition_key)
        .write.mode("errorifexists")
        .partitionBy(partition_key)
        .parquet(target)
    )
    return total


def merge_trip_files(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of the stored trip table at ``path`` in place, without changing a row.

    Returns a row per license code, as :func:`merge_small_files` does. Run it
    beside the ingest as often as needed; a run without new files changes none.
    """
    return merge_small_files(spark, path, file_schema(), PARTITION_KEY, EMPTY_KEY, target_bytes)


def with_calendar(df: DataFrame) -> DataFrame:
    """Trips in declared order with the calendar columns appended."""
    return add_calendar_columns(conform(df, TRIP_SCHEMA)).select(*STORED_TRIP_COLUMNS)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV with a header line; every column is text, verbatim.

    Quoted fields keep commas and apostrophes; ``NA`` and ``N/A`` stay text
    and nothing is trimmed.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_lookup(df: DataFrame, path: str) -> None:
    """Write a lookup as quoted CSV with a header line, text verbatim.

    Each task writes its own part file into the folder ``path``;
    :func:`read_lookup` reads the folder back.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
