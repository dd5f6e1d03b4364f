"""Shared-storage locations and size-checked broadcasts.

Jobs that write intermediate tables, stream checkpoints or published results
put them under the cluster's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster names shared storage every executor can reach. Only when a
session has none (a local test run) is a private temporary folder chosen.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Lookups at or below this many rows are broadcast to every task; larger ones
# take a shuffle join instead.
DEFAULT_BROADCAST_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; a private one is set only if none is.

    ``spark.checkpoint.dir`` (set when the cluster starts the application) or
    a directory already given to ``SparkContext.setCheckpointDir`` is used as
    is. Only a local-mode session may fall back to a private temporary folder;
    on a cluster a missing setting is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to shared storage (for example s3a:// or hdfs://); "
                "a machine-local folder would be lost with its executor"
            )
        root = tempfile.mkdtemp(prefix="ridelake-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
        root = context.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint directory for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` with the file system that Spark itself uses for it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    store, place = _hadoop_path(spark, path)
    return store.exists(place)


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the folders ``prefix=<number>`` directly in ``path``, newest first; deeper levels are not listed."""
    store, place = _hadoop_path(spark, path)
    names = [f.getPath().getName() for f in store.listStatus(place)] if store.exists(place) else []
    return sorted((int(n.partition("=")[2]) for n in names if n.startswith(f"{prefix}=")), reverse=True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unhinted and Spark plans a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
