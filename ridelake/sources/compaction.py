"""Merging the small files of a stored table while others read it and append to it.

The merged files go to a hidden folder of the table. One record then names them
and the files they replace, and only a complete record counts. A reader
therefore sees either the small files or the merged ones, and a run that fails
midway changes nothing. Replaced files stay on disk for readers that started
earlier; delete them by the record's list once those are done.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.workspace import numbered_folders, path_exists

TARGET_BYTES = 128 * 1024 * 1024
RECORDS, MERGED = "_merges", "_merged"
FILES = "code string, is_empty boolean, file string, bytes long, trips long, merged boolean"


def _last_parts(path: str, parts: int) -> str:
    return "/".join(path.split("/")[-parts:])


def _last_record(spark: SparkSession, path: str) -> tuple[int, set[str], set[str]]:
    """Number for the next merge record, and the replaced and the merged files of the newest complete one."""
    numbers = numbered_folders(spark, f"{path}/{RECORDS}", "merge")
    following = max(numbers, default=0) + 1
    for number in numbers:
        folder = f"{path}/{RECORDS}/merge={number}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            rows = spark.read.parquet(folder).collect()  # a row per file, as in any file listing
            return following, {r.file for r in rows if not r.merged}, {r.file for r in rows if r.merged}
    return following, set(), set()


def _read(spark: SparkSession, schema: StructType, base: str, files: list[str]) -> list[DataFrame]:
    return [spark.read.schema(schema).option("basePath", base).parquet(*files)] if files else []


def current_parts(spark: SparkSession, path: str, schema: StructType) -> list[DataFrame]:
    """The table at ``path`` as frames to stack: its files as appended, and those of the newest merge."""
    path = path.rstrip("/")
    _, replaced, merged = _last_record(spark, path)
    appended = spark.read.schema(schema).parquet(path)
    if not merged:
        return [appended]
    listed = [unquote(f) for f in appended.inputFiles()]
    left = [f for f in listed if _last_parts(f, 2) not in replaced]
    return _read(spark, schema, path, left) + _read(spark, schema, f"{path}/{MERGED}", [f"{path}/{MERGED}/{f}" for f in sorted(merged)])


def _table_files(parts: list[DataFrame], key: str, empty: str) -> list:
    """A row of :data:`FILES` per code and file; only the mark of empty codes is read."""
    found = []
    for part in parts:
        rows = part.select(key, empty, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
        found.extend(rows.groupBy(key, F.coalesce(empty, F.lit(False)).alias("is_empty"), "file", "bytes").agg(F.count("*").alias("trips")).collect())
    files = []
    for code, is_empty, file, size, trips in found:
        merged = f"/{MERGED}/" in file
        files.append(("" if is_empty else code, is_empty, _last_parts(unquote(file), 3 if merged else 2), size, trips, merged))
    return files


def merge_small_files(
    spark: SparkSession, path: str, schema: StructType, key: str, empty: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Merge the files below ``target_bytes`` of each value of the partition column ``key``.

    ``empty`` is the stored column that tells an empty value from a null one.
    A value is left with at most one file more than its bytes fill, and one
    that has no new files is not touched. Returns per value its ``trips``,
    ``files_before``, ``bytes_before`` and ``files_after``. Rows may be
    appended meanwhile, but only one merge may run at a time: the second to
    finish fails and changes nothing.
    """
    path = path.rstrip("/")
    number, replaced, merged = _last_record(spark, path)
    before = _table_files(current_parts(spark, path, schema), key, empty)
    small = defaultdict(list)
    for row in before:
        if row[3] < target_bytes:
            small[row[:2]].append(row)
    wanted = {code: 1 + sum(r[3] for r in rows) // target_bytes for code, rows in small.items()}
    crowded = {code for code, rows in small.items() if len(rows) > wanted[code] and not all(r[5] for r in rows)}
    # Null and empty values share files, so a file takes all its values along.
    chosen = {(r[2], r[5]) for code in crowded for r in small[code]}
    if chosen:
        run = f"run={uuid.uuid4().hex}"
        old = _read(spark, schema, path, [f"{path}/{f}" for f, is_merged in sorted(chosen) if not is_merged])
        old += _read(spark, schema, f"{path}/{MERGED}", [f"{path}/{MERGED}/{f}" for f, is_merged in sorted(chosen) if is_merged])
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
        rows = reduce(DataFrame.unionByName, [part.select(*schema.fieldNames(), place) for part in old])
        firsts = accumulate(wanted.values(), initial=0)
        numbered = [(None if e else c, e, n, first) for ((c, e), n), first in zip(wanted.items(), firsts)]
        counts = spark.createDataFrame(numbered, "_code string, _is_empty boolean, _files long, _first long")
        same = F.col(key).eqNullSafe(F.col("_code")) & (F.coalesce(empty, F.lit(False)) == F.col("_is_empty"))
        # One task per merged file, so that none reads more than a file's rows.
        file = (F.col("_first") + F.pmod("_place", "_files")).cast("int")
        dealt = rows.join(F.broadcast(counts), same).repartitionById(sum(wanted.values()), file)
        dealt.select(*schema.fieldNames()).write.partitionBy(key).parquet(f"{path}/{MERGED}/{run}")

        written = spark.read.schema(schema).parquet(f"{path}/{MERGED}/{run}")
        expected = sum(r[4] for r in before if (r[2], r[5]) in chosen)
        if written.count() != expected:
            raise RuntimeError(f"{path}: merged files do not hold the {expected} rows of the files they replace")
        merged = merged - {f for f, is_merged in chosen if is_merged} | {_last_parts(unquote(f), 3) for f in written.inputFiles()}
        replaced = replaced | {f for f, is_merged in chosen if not is_merged}
        record = [(f, True) for f in sorted(merged)] + [(f, False) for f in sorted(replaced)]
        spark.createDataFrame(record, "file string, merged boolean").coalesce(1).write.parquet(f"{path}/{RECORDS}/merge={number}")

    after = _table_files(current_parts(spark, path, schema), key, empty) if chosen else before
    sides = [spark.createDataFrame(rows, FILES).withColumn("side", F.lit(side)) for side, rows in (("before", before), ("after", after))]
    old, new = F.col("side") == "before", F.col("side") == "after"
    return sides[0].unionByName(sides[1]).groupBy(F.col("code").alias(key)).agg(
        F.sum(F.when(old, F.col("trips"))).alias("trips"),
        F.count(F.when(old, 1)).alias("files_before"),
        F.sum(F.when(old, F.col("bytes"))).alias("bytes_before"),
        F.count(F.when(new, 1)).alias("files_after"),
    )
