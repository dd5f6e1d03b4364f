"""Result tables that streaming aggregations keep up to date.

Two layouts are used, both written from ``foreachBatch`` into folders named
by the micro-batch id, so a batch that Spark re-runs after a failure simply
overwrites its own folder (idempotent):

* a *changelog* (``update`` output mode): each batch writes only the groups it
  changed (``kind=delta``); the current table is the latest row of every key.
  Writes stay proportional to what changed, not to the table. Every
  ``full_every`` batches the whole current table is written instead
  (``kind=full``).
* a *snapshot* (``complete`` output mode): each batch writes the whole result,
  for results that must be recomputed as a whole, such as rankings. Readers
  take the latest batch.

Batches are grouped under ``since=<id>``, the id of the group's first batch. In
a changelog that batch is the full table, so readers list and read only the
newest group, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridelake.workspace import numbered_folders, path_exists

GROUP_COLUMN = "since"
BATCH_COLUMN = "batch"
KIND_COLUMN = "kind"
DEFAULT_FULL_EVERY = 20


def _batch_folder(path: str, batch_id: int, every: int) -> str:
    return f"{path.rstrip('/')}/{GROUP_COLUMN}={batch_id // every * every}/{BATCH_COLUMN}={batch_id}"


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to a folder of its own under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(_batch_folder(path, batch_id, DEFAULT_FULL_EVERY))

    return write


def changelog_writer(
    path: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    full_every: int | None = None,
):
    """A ``foreachBatch`` function keeping a changelog of ``keys`` under ``path``.

    A batch writes its rows as ``kind=delta``; when its id is a positive
    multiple of ``full_every`` it writes the merged current table as
    ``kind=full`` instead. Both choices depend only on the id, so a replayed
    batch overwrites the same folder. ``full_every`` must stay the same for
    the life of a table.
    """
    root = path.rstrip("/")
    every = full_every or DEFAULT_FULL_EVERY

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        kind = "delta"
        if batch_id > 0 and batch_id % every == 0:
            kind = "full"
            before = current_rows(out.sparkSession, root, keys, schema=out.schema, before=batch_id)
            condition = F.lit(True)
            for key in keys:
                condition = condition & before[key].eqNullSafe(out[key])
            out = before.join(out, condition, "left_anti").unionByName(out)
        out.write.mode("overwrite").parquet(f"{_batch_folder(root, batch_id, every)}/{KIND_COLUMN}={kind}")

    return write


def current_folders(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """The batch groups of a changelog from the newest complete full table on."""
    needed = []
    for first in numbered_folders(spark, path, GROUP_COLUMN):
        if before is None or first < before:
            group = f"{path}/{GROUP_COLUMN}={first}"
            needed.append(group)
            if path_exists(spark, f"{group}/{BATCH_COLUMN}={first}/{KIND_COLUMN}=full/_SUCCESS"):
                break
    return needed


def current_rows(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    schema: StructType | None = None,
    before: int | None = None,
) -> DataFrame:
    """The latest row of every key in a changelog (null keys are keys too).

    Only folders from the newest full table on are read. ``schema`` gives the
    row columns (otherwise read from the files); ``before`` ignores batches
    from that id on.
    """
    root = path.rstrip("/")
    reader = spark.read.option("basePath", root)
    if schema is not None:
        places = [StructField(BATCH_COLUMN, LongType()), StructField(KIND_COLUMN, StringType())]
        reader = reader.schema(StructType([*schema.fields, *places]))
    log = reader.parquet(*(current_folders(spark, root, before) or [root])).drop(GROUP_COLUMN)
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) < F.lit(before))
    values = [c for c in log.columns if c not in keys and c not in (BATCH_COLUMN, KIND_COLUMN)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete snapshot."""
    root = path.rstrip("/")
    for first in numbered_folders(spark, root, GROUP_COLUMN):
        group = f"{root}/{GROUP_COLUMN}={first}"
        for batch in numbered_folders(spark, group, BATCH_COLUMN):
            if path_exists(spark, f"{group}/{BATCH_COLUMN}={batch}/_SUCCESS"):
                return spark.read.parquet(f"{group}/{BATCH_COLUMN}={batch}")
    raise FileNotFoundError(f"no complete snapshot in {path}")
