"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Each permutation of the shingles
keeps both its smallest and its largest value, so a signature needs half the
hash evaluations that minima alone would. Signatures are cut into bands;
documents that agree in a band are compared on their full sets, and documents
linked directly or through others form a group.

Documents with equal sets are one node from the start. Within a large band
bucket, documents are first compared with one of them. Those still apart from
the largest group there are then searched for links in blocks, each block
within one task, so no table of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.quality import split_words
from ridelake.workspace import broadcast_if_small, new_work_dir

# Two documents at a similarity of 0.8 agree in a band of six values with
# probability 0.26; all 45 bands miss them once in about a million pairs.
BANDS, BAND_VALUES = 45, 6
SEED = 11
# Up to this many open comparisons per document, a bucket is compared in full.
FULL_COMPARISONS = 8
# Once a turn links fewer than this share of the documents left, they are searched in blocks.
MIN_PROGRESS = 0.1
# Blocks hold about this many shingles.
BLOCK_SHINGLES = 250_000


def shingle_set(text: Column, words: int) -> Column:
    """Distinct shingles of a text, hashed and sorted; A to Z count as lower case.

    A text with fewer than ``words`` words is a single shingle; a null text or
    one without words has none.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = split_words(F.translate(text, capitals, capitals.lower()))

    def hashed(parts: Column) -> Column:
        zipped = F.arrays_zip(parts, *(F.slice(parts, F.lit(i + 1), F.size(parts)) for i in range(1, words)))
        return F.transform(F.slice(zipped, F.lit(1), F.greatest(F.size(parts) - (words - 1), F.lit(1))), lambda s: F.xxhash64(s))

    # One-element array: names the words once, instead of working them out anew for each use.
    sets = F.transform(F.array(parts), lambda p: F.when(F.size(p) > 0, F.sort_array(F.array_distinct(hashed(p)))))
    return F.coalesce(F.get(sets, F.lit(0)), F.array().cast("array<long>"))


def band_keys(sets: pa.Array) -> pa.Array:
    """Per set the hashes of its signature's bands; an empty set has none."""
    random = np.random.default_rng(SEED)
    factors = random.integers(0, 2**63, BANDS * BAND_VALUES // 2, np.uint64) * np.uint64(2) + np.uint64(1)
    mixers = random.integers(0, 2**63, (BANDS, BAND_VALUES), np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(0, 2**63, BANDS, np.uint64)
    keys = []
    for value in sets:
        shingles = value.values.to_numpy().view(np.uint64)
        if not len(shingles):
            keys.append(None)
            continue
        low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
        high = np.zeros(len(factors), np.uint64)
        for at in range(0, len(shingles), 4096):
            permuted = shingles[at : at + 4096, None] * factors
            np.minimum(low, permuted.min(axis=0), out=low)
            np.maximum(high, permuted.max(axis=0), out=high)
        signature = np.concatenate([low, high])
        signature ^= signature >> np.uint64(31)
        bands = (signature.reshape(BANDS, BAND_VALUES) * mixers).sum(axis=1, dtype=np.uint64) + offsets
        keys.append((bands ^ (bands >> np.uint64(29))).view(np.int64))
    return pa.array(keys, pa.list_(pa.int64()))


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written as a table on shared storage and read back."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def group_links(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for the nodes of ``links`` (``a``, ``b``).

    Links are rewired towards the smallest neighbour, alternately among larger
    and smaller nodes, until nothing changes.
    """
    edges, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    for step in range(1_000):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = _stored(small.select("e.*").where("a <> b").distinct(), folder, f"step-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("the groups did not settle")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    compared = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
    total = F.size("set_a") + F.size("set_b") - F.col("shared")
    return compared.where(100 * F.col("shared") >= percent * total).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (whether this
    row's id is that one). Texts that are null or have no word are linked with
    nothing. Rows with one id count as one document; rows without an id are
    grouped with their exact copies only.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], band_keys(batch.column(4))], ["doc_id", "n_shingles", "digest", "check", "bands"]
            )

    sets = texts.select("doc_id", shingle_set(F.col("text"), words).alias("shingles"))
    digests = (F.xxhash64(F.lit(1), "shingles").alias("digest"), F.xxhash64(F.lit(2), "shingles").alias("check"))
    profiles = _stored(
        sets.select("doc_id", F.size("shingles").cast("long").alias("n_shingles"), *digests, "shingles").mapInArrow(
            sign, "doc_id long, n_shingles long, digest long, check long, bands array<long>"
        ),
        folder,
        "profiles",
    )
    slim = profiles.select("doc_id", "n_shingles", "digest", "check")
    classes = slim.where("n_shingles > 0").groupBy("digest", "check").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))

    # Band buckets of the first document of each class, where several meet.
    firsts = profiles.join(classes, ["digest", "check"]).where("doc_id = node")
    banded = firsts.select("node", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket")
    buckets = _stored(banded.join(shared, "bucket"), folder, "buckets")
    members = buckets.select(F.col("node").alias("doc_id")).distinct()
    chosen = texts.join(broadcast_if_small(members), "doc_id", "left_semi")
    candidate_sets = _stored(chosen.select(F.col("doc_id").alias("node"), shingle_set(F.col("text"), words).alias("shingles")), folder, "sets")

    groups = _group_buckets(spark, buckets, candidate_sets, percent, folder)
    of_class = classes.join(groups, "node", "left").select("digest", "check", F.coalesce("component", "node").alias("component"))
    placed = slim.join(of_class, ["digest", "check"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _group_buckets(spark: SparkSession, buckets: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """``node`` and ``component`` of all nodes that a link in some bucket joins to another."""
    groups = spark.createDataFrame([], "node long, component long")
    links = spark.createDataFrame([], "a long, b long")
    found, turn = 0, 0
    while True:
        here = f"{folder}/turn-{turn}"
        placed = buckets.withColumn("component", F.col("node"))
        if turn:
            placed = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("many"))
        sizes = (
            parts.groupBy("bucket")
            .agg(
                F.sum("many").alias("members"),
                F.sum(F.col("many").cast("double") * F.col("many")).alias("squares"),
                F.max_by("component", F.struct("many", "component")).alias("largest"),
            )
            .withColumn("open", (F.col("members").cast("double") * F.col("members") - F.col("squares")) / 2)
            .where("open > 0")
        )
        full = F.col("open") <= FULL_COMPARISONS * F.col("members")
        state = _stored(placed.join(sizes.select("bucket", "largest", full.alias("full")), "bucket"), here, "state")
        left = state.select("node").distinct().count()
        if not left:
            return groups
        if turn and found < MIN_PROGRESS * left:
            rest = _stored(_search_blocks(state, sets, percent), here, "links")
            return group_links(links.unionByName(rest), here)
        other = state.where("full").select(
            "bucket", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "n_shingles"))
        )
        # Every pair from different groups once: the largest group only ever stands on the right.
        apart = (F.col("component") != F.col("other_component")) & (
            (F.col("other_component") == F.col("largest")) | (F.col("component") < F.col("other_component"))
        )
        every = state.where("full AND component <> largest").join(other, "bucket").where(apart)
        center = state.where("NOT full").groupBy("bucket").agg(
            F.min_by(F.struct("node", "component", "n_shingles"), F.xxhash64("bucket", "node", F.lit(turn))).alias("c")
        )
        center = center.select("bucket", *(F.col(f"c.{c}").alias(f"other_{c}") for c in ("node", "component", "n_shingles")))
        star = state.where("NOT full").join(center, "bucket").where("component <> other_component")
        # Sets whose sizes differ too much cannot be similar enough.
        near = 100 * F.least("n_shingles", "other_n_shingles") >= percent * F.greatest("n_shingles", "other_n_shingles")
        pairs = every.select("node", "other_node", "n_shingles", "other_n_shingles").unionByName(
            star.select("node", "other_node", "n_shingles", "other_n_shingles")
        )
        pairs = pairs.where(near).select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b"))
        new = _stored(_linked(pairs.distinct(), sets, percent), here, "links")
        found = new.count()
        if found:
            links = links.unionByName(new)
            groups = group_links(links, here)
        buckets = state.where("NOT full").select("bucket", "node", "n_shingles")
        turn += 1


def _search_blocks(state: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different groups that share a bucket, at least one per pair of linked groups.

    Buckets with the same largest group form a pool. Every document of a pool
    outside that group is compared with the whole pool. Both sides are dealt
    into blocks, and a task compares two of them.
    """
    own = ("node", "component", "n_shingles")
    pool = state.select(F.col("largest").alias("pool"), *own).distinct()
    asks = F.col("component") != F.col("pool")

    def blocks(shingles: Column) -> Column:
        return F.ceil(F.sum(shingles) / BLOCK_SHINGLES).cast("int")

    sizes = pool.groupBy("pool").agg(blocks(F.col("n_shingles")).alias("held"), blocks(F.when(asks, F.col("n_shingles"))).alias("asked"))
    dealt = pool.join(broadcast_if_small(sizes), "pool").join(sets, "node")

    def block(of: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(of)).cast("int")

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    # Aliases throughout: both sides come from one table, and Spark tells their columns apart by them.
    columns = [F.col(c).alias(c) for c in ("pool", "node", "component", "shingles")]
    held = dealt.where("asked > 0").select(block("held").alias("h"), every("asked").alias("q"), *columns)
    asked = dealt.where(asks).select(every("held").alias("h"), block("asked").alias("q"), *columns)
    keys = ("pool", "h", "q")

    def compare(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        if len(held) and len(asked):
            nodes, components = held["node"].to_numpy(), held["component"].to_numpy()
            lengths = held["shingles"].map(len).to_numpy()
            values, owners = np.concatenate(held["shingles"].to_list()), np.repeat(np.arange(len(held)), lengths)
            order = np.argsort(values)
            values, owners = values[order], owners[order]
            for node, component, shingles in zip(asked["node"], asked["component"], asked["shingles"]):
                starts, ends = np.searchsorted(values, shingles, "left"), np.searchsorted(values, shingles, "right")
                shared = np.bincount(np.concatenate([owners[a:b] for a, b in zip(starts, ends)]), minlength=len(held))
                near = (100 * shared >= percent * (lengths + len(shingles) - shared)) & (components != component)
                # One link to each group is enough.
                _, firsts = np.unique(components[near], return_index=True)
                found.extend((max(node, other), min(node, other)) for other in nodes[near][firsts].tolist())
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "a long, b long").distinct()
