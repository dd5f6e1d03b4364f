"""Nearest neighbours of vectors by cross-polytope hashing.

A vector is scaled to length one and turned by a pseudo-rotation (random signs
and a Hadamard transform, three times over); its hash is the signed axis it then
lies closest to. The hashes of several rotations make one bucket number. Many
such tables are kept. A query opens the closest buckets in each of them, and
every row found is compared once, by the exact distance.

Rows stay where they are: each task compares its own rows with the queries, which
are broadcast a bounded number at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.workspace import new_work_dir

# The same for tables of all sizes, so whether two rows are compared depends on these two alone.
# On 64 nearly even dimensions 200 buckets find 0.96 of the ten nearest among 200 rows, 0.985 among 500
# and 0.99 or more from 2,000 on; the search is a little wider for the sake of smaller tables.
TABLES = 40
ROTATIONS = 2  # of each table
AXES = 24  # closest axes of a query that are combined, for each rotation
OPENED = 256  # closest buckets that a query opens in each table
SEED = 5
QUERIES_PER_PASS = 10_000
QUERIES_AT_ONCE = 64  # compared with a batch of rows in one step
ENTRIES = "vec_id long, vector array<double>, buckets array<long>"
HITS = "query_id long, vec_id long, score double"


class CrossPolytope:
    """The hash tables for vectors of one size."""

    def __init__(self, size: int, tables: int = TABLES, seed: int = SEED):
        self.size, self.width, self.tables = size, 1 << max(size - 1, 1).bit_length(), tables
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables * ROTATIONS, 3, self.width))

    def rotate(self, vectors: np.ndarray, number: int) -> np.ndarray:
        """Unit vectors, padded to a power of two and turned; a pseudo-rotation keeps distances."""
        turned = np.zeros((len(vectors), self.width))
        # Scaled by the largest component first: squares of extreme values would leave the range of doubles.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        turned[:, : self.size] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        for signs in self.signs[number]:
            turned *= signs
            step = 1
            while step < self.width:  # fast Hadamard transform
                pairs = turned.reshape(len(turned), -1, 2, step)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(turned), -1)
                step *= 2
            turned /= np.sqrt(self.width)
        return turned

    def joined(self, vectors: np.ndarray, table: int, per_rotation: int, most: int) -> np.ndarray:
        """The ``most`` closest buckets of each vector in a table, closest first.

        A bucket is one signed axis from each of the table's rotations. The
        ``per_rotation`` closest axes of each are combined.
        """
        closeness, buckets = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), np.int64)
        for number in range(table * ROTATIONS, (table + 1) * ROTATIONS):
            turned = self.rotate(vectors, number)
            turned = np.concatenate([turned, -turned], axis=1)
            axes = np.argsort(-turned, axis=1, kind="stable")[:, :per_rotation]
            own = np.take_along_axis(turned, axes, axis=1)
            closeness = (closeness[:, :, None] + own[:, None, :]).reshape(len(vectors), -1)
            buckets = (buckets[:, :, None] * (2 * self.width) + axes[:, None, :]).reshape(len(vectors), -1)
        order = np.argsort(-closeness, axis=1, kind="stable")[:, :most]
        return np.take_along_axis(buckets, order, axis=1)

    def enter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors with the one bucket that each has in every table."""
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(-1, self.size)
            buckets = np.concatenate([self.joined(vectors, table, 1, 1) for table in range(self.tables)], axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, buckets.size + 1, self.tables, dtype=np.int32)), pa.array(buckets.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "buckets"])

    def search(self, spark: SparkSession, queries: pa.Table, k: int, everywhere: bool) -> Callable:
        """A task that compares its rows with each of ``queries`` they share a bucket with (or ``everywhere``)."""
        asked_ids = queries["vec_id"].to_numpy()
        asked = spark.sparkContext.broadcast(queries["vector"].combine_chunks().flatten().to_numpy().reshape(-1, self.size))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            opened = None
            if not everywhere:
                opened = [self.joined(asked.value, table, AXES, OPENED) for table in range(self.tables)]
            best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
            for batch in batches:
                ids, firsts = np.unique(batch.column(0).to_numpy(), return_index=True)
                vectors = batch.column(1).flatten().to_numpy().reshape(-1, self.size)[firsts]
                buckets = batch.column(2).flatten().to_numpy().reshape(-1, self.tables)[firsts]
                orders = np.argsort(buckets, axis=0, kind="stable")
                for start in range(0, len(asked_ids), QUERIES_AT_ONCE):
                    own = slice(start, start + QUERIES_AT_ONCE)
                    # Each pair is marked once, however many tables it meets in.
                    met = np.full((len(asked_ids[own]), len(ids)), everywhere)
                    for table in range(0 if everywhere else self.tables):
                        order = orders[:, table]
                        wanted, held = opened[table][own], buckets[order, table]
                        begins, ends = np.searchsorted(held, wanted, "left").ravel(), np.searchsorted(held, wanted, "right").ravel()
                        many = ends - begins
                        places = np.arange(many.sum()) + np.repeat(begins - np.concatenate([[0], np.cumsum(many)[:-1]]), many)
                        met[np.repeat(np.arange(many.size) // wanted.shape[1], many), order[places]] = True
                    met &= ids != asked_ids[own, None]
                    query, row = np.nonzero(met)
                    scores = np.sqrt(np.square(vectors[row] - asked.value[own][query]).sum(axis=1))
                    near = nearest_of(query + start, ids[row], scores, k)
                    best = tuple(np.concatenate(pair) for pair in zip(best, near))
                best = nearest_of(*best, k)
            yield pa.RecordBatch.from_arrays([pa.array(asked_ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "vec_id", "score"])

        return compare


def nearest_of(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` entries of each query with the smallest score, equal scores by smaller id."""
    order = np.lexsort((ids, scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    firsts = np.flatnonzero(np.diff(queries, prepend=-1))
    rank = np.arange(len(queries)) - np.repeat(firsts, np.diff(firsts, append=len(queries)))
    return queries[rank < k], ids[rank < k], scores[rank < k]


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, tables: int = TABLES) -> DataFrame:
    """The ``k`` nearest other rows found for each query row of ``vectors`` (``vec_id, embedding``).

    Returns ``query_id, rank, vec_id, score``, nearest first by Euclidean
    distance in double precision, equal distances by smaller id. All rows are
    indexed. Queries that find fewer than ``k`` rows are compared with all.
    Null, zero and non-finite vectors take no part; vectors are compared with
    those of their own size; repeated rows count as one, and rows sharing a
    query's id are never its neighbours.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "neighbours")
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query"))
    rows = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).withColumn("size", F.size("vector"))
    rows.write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    sizes = rows.groupBy("size").agg(F.count(F.when(F.col("is_query"), 1)).alias("queries")).where("queries > 0").collect()
    for size, asked in sizes:
        own = rows.where(F.col("size") == size)
        index = CrossPolytope(size, tables)
        own.select("vec_id", "vector").mapInArrow(index.enter, ENTRIES).write.parquet(f"{folder}/index-{size}")
        entries = spark.read.parquet(f"{folder}/index-{size}")
        parts = -(-asked // QUERIES_PER_PASS)
        for part in range(parts):
            mine = own.where(F.col("is_query") & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part)).select("vec_id", "vector")
            queries = mine.dropDuplicates(["vec_id"]).toArrow()
            found = ranked(entries.mapInArrow(index.search(spark, queries, k, False), HITS), k)
            found.write.mode("append").parquet(f"{folder}/found")
            short = spark.read.parquet(f"{folder}/found").groupBy("query_id").count().where(F.col("count") >= k)
            left = mine.join(short, F.col("vec_id") == F.col("query_id"), "left_anti").dropDuplicates(["vec_id"]).toArrow()
            if len(left):
                every = ranked(entries.mapInArrow(index.search(spark, left, k, True), HITS), k)
                every.write.mode("append").parquet(f"{folder}/found")
    hits = spark.createDataFrame([], HITS)
    if sizes:
        hits = spark.read.parquet(f"{folder}/found").select(*hits.columns)
    return ranked(hits, k)


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best distinct hits of each query, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = hits.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
