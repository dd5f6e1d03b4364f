"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

A length takes one of at most ``capacity`` values, so best fit runs over the
counts per length instead of over documents. Its plan says which ranks of each
length go to which run of sequences; documents then take their places by
joining on their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.store import locate
from ridelake.llm.vocabulary import UnitEncoder
from ridelake.workspace import new_work_dir

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, ids array<int>, part int, nth long"
# Ids take more room than the texts, so they leave a task in batches of this many documents.
BATCH_DOCS = 1_000
PLAN = "length int, first_rank long, last_rank long, first_sequence long, offset int"


def write_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, folder: str) -> DataFrame:
    """Tokenize whole texts, cut the long ones and store the pieces as a table at ``folder``.

    Each document is its ids followed by ``end_id``; a null text is only that
    id. A document of more than ``capacity`` ids is cut into full pieces after
    a first one that takes the remainder. Besides ids and position, a piece
    has the number ``part`` of the task that made it and ``nth``, its rank
    among that task's pieces of equal length.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = UnitEncoder(definition.value), np.array([end_id], "<u4").tobytes()
        part, made = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in (whole.slice(at, BATCH_DOCS) for whole in batches for at in range(0, whole.num_rows, BATCH_DOCS)):
            rows, ids = [], []
            for doc_id, packed in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1).to_pylist())):
                packed += end
                count = len(packed) // 4
                start, stop = 0, (count - 1) % capacity + 1
                for piece in range(-(-count // capacity)):
                    own = packed[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), part, made[stop - start]))
                    made[stop - start] += 1
                    start, stop = stop, stop + capacity
                ids.append(packed)
            if rows:
                doc_ids, pieces, starts, lengths, sums, parts, nths = zip(*rows)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int32()),
                        pa.array(sums, pa.int64()),
                        tokens,
                        pa.array(parts, pa.int32()),
                        pa.array(nths, pa.int64()),
                    ],
                    [field.split()[0] for field in PIECES.split(", ")],
                )

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES).write.parquet(folder)
    return spark.read.schema(PIECES).parquet(folder)


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (pieces per length).

    Sequences that hold the same lengths are handled as one run of numbers.
    Returns rows of :data:`PLAN`: pieces of ``length`` with ranks from
    ``first_rank`` up to ``last_rank`` (exclusive) go to consecutive sequences
    from ``first_sequence`` on, each at ``offset``.
    """
    runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free space: first sequence, how many
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        space = length
        while rank < total:
            while space <= capacity and not runs[space]:
                space += 1
            if space > capacity:  # nothing has room: open as many sequences as the rest needs
                needed = -(-(total - rank) // (capacity // length))
                runs[capacity].append((opened, needed))
                opened, space = opened + needed, capacity
            first, many = runs[space].pop()
            taken = min(many, total - rank)
            if taken < many:
                runs[space].append((first + taken, many - taken))
            runs[space - length].append((first, taken))
            plan.append((length, rank, rank + taken, first, capacity - space))
            rank += taken
            space = max(length, space - length)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece of :func:`write_pieces` a sequence and its place there.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each
    other from offset 0 without gaps. An empty table stays empty.
    """
    spark, folder = pieces.sparkSession, new_work_dir(pieces.sparkSession, "ranks")
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("many"))
    counts = {r.length: r.many for r in per_part.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    plan = spark.createDataFrame(plan_best_fit(counts, capacity), PLAN)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    before.repartition("part").write.partitionBy("part").parquet(folder)

    @F.pandas_udf("long")
    def rank(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        """Rank of a piece among all of its length. A task reads the counts of the parts it meets, so no ids are shuffled."""
        files, path = locate(folder)
        met, before = -1, np.zeros(capacity + 1, np.int64)
        for parts, lengths, nths in batches:
            ranks = nths.to_numpy().copy()
            for part in parts.unique():
                if part != met:
                    table = pq.read_table(f"{path}/part={part}", filesystem=files, partitioning=None)
                    before[table["length"].to_numpy()] = table["before"].to_numpy()
                    met = part
                own = (parts == part).to_numpy()
                ranks[own] += before[lengths.to_numpy()[own]]
            yield pd.Series(ranks)

    ranked = pieces.withColumn("rank", rank("part", "length", "nth"))
    # The plan has a few rows for each of at most `capacity` lengths, whatever the number of pieces.
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "of_length")),
        (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank")),
    )
    return placed.select(
        *(c for c in pieces.columns if c not in ("part", "nth")),
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )


def training_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids``, at most ``capacity`` of them."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(placed, lambda p: p["ids"])).alias("ids"))
