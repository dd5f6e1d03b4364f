"""Mixing sources to target weights by capped water-filling.

The wanted number of words is shared by weight. A source that would repeat its
documents too often is held at its cap, and what it cannot take is shared again
among the others until no source is above its cap. Documents are then repeated
whole as often as fits, and a seeded selection of them once more: in seeded
order, every document that still fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.quality import split_words
from ridelake.workspace import broadcast_if_small, new_work_dir

SEED = 7
FILL_KEYS = 1000  # keys of a source looked at in one step when its last gap is filled
MIN_RANGE_BITS = 12
PLAN = (
    "source string, source_size long, target double, whole int, goal double, "
    "last_key long, extra_keys array<long>"
)


def water_fill(sizes: list[int], weights: list[float], wanted: float, most: float) -> list[float]:
    """Shares of ``wanted`` in proportion to ``weights``, none above ``most`` times its size."""
    targets = [0.0] * len(sizes)
    rising = {i for i, size in enumerate(sizes) if size > 0}
    while rising:
        left = wanted - sum(targets)
        total = sum(weights[i] for i in rising)
        full = {i for i in rising if left * weights[i] >= most * sizes[i] * total}
        for i in full or rising:
            targets[i] = most * sizes[i] if i in full else left * weights[i] / total
        rising = rising - full if full else set()
    return targets


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (number of words, 0 for a null text) of every document."""
    size = F.size(split_words(F.col("text"))).cast("long")
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"))


def _key():
    """A document's place in the seeded order, from 0 to below 2^63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id"), 1)


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each source's documents are taken: one row per source.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times all words, none more than ``most`` times its own.
    Every document is taken ``whole`` times. A selection of about ``goal`` words
    is taken once more: in the order of their seeded keys, each document that
    fits what is left of the goal. These are all up to ``last_key`` and those
    with ``extra_keys``. No document left out would still fit.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    own = [r["size"] for r in totals]
    targets = water_fill(own, [weights[i % len(weights)] for i in range(len(own))], share * sum(own), most)
    rows = []
    for row, size, target in zip(totals, own, targets):
        whole = int(target // size) if size else 0
        rows.append((row.source, size, target, whole, target - whole * size))
    goals = spark.createDataFrame(rows, PLAN.rpartition(", last_key")[0])

    def with_goal(df: DataFrame, per_source: DataFrame, *columns: str) -> DataFrame:
        own = per_source.select(F.col("source").alias("of_source"), *columns)
        return df.join(broadcast_if_small(own), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    def last_ranges(keys: DataFrame, amount: Column, most: Column) -> DataFrame:
        """Per source, the last range with at most ``most`` of ``amount`` before it, and what is before it."""
        ranges = keys.groupBy("source", "range").agg(amount.alias("amount"))
        before = F.sum("amount").over(Window.partitionBy("source").orderBy("range")) - F.col("amount")
        reached = with_goal(ranges.withColumn("before", before), goals, "goal").where(F.col("before") <= most)
        return reached.groupBy("source", "goal").agg(F.max("range").alias("edge"), F.max("before").alias("before"))

    # Rows with equal ids have one key and are taken together. Keys fall into
    # ranges of at most about FILL_KEYS; whole ranges are taken up to the one in
    # which the goal is reached, so no task sorts a whole source, and the driver
    # sees as few keys of a large table as of a small one.
    most_documents = max((r.documents for r in totals), default=0)
    shift = 63 - max(MIN_RANGE_BITS, (most_documents // FILL_KEYS).bit_length())
    target = f"{new_work_dir(spark, 'mix')}/keys"
    keyed = sizes.groupBy("source", _key().alias("key")).agg(F.sum("size").alias("size"))
    keyed.withColumn("range", F.shiftright("key", shift)).write.parquet(target)
    keys = spark.read.parquet(target)
    edges = last_ranges(keys, F.sum("size"), F.col("goal")).collect()
    # Without a goal nothing is taken again, not even a document without words.
    last_keys = {r.source: (r.edge << shift) - 1 for r in edges if r.goal > 0}
    gaps = {r.source: r.goal - r.before for r in edges}
    extra_keys: dict[str | None, list[int]] = {r.source: [] for r in edges}
    # From there on keys are tried one by one. What is taken here is less than
    # one range and one document hold, and each step passes a range or more.
    following = {r.source: r.edge for r in edges}
    while following:
        ends = spark.createDataFrame([(s, n, gaps[s]) for s, n in following.items()], "source string, next long, gap double")
        fitting = with_goal(keys, ends, "next", "gap").where((F.col("range") >= F.col("next")) & F.col("size").between(1, F.col("gap")))
        steps = last_ranges(fitting, F.count("*"), F.lit(FILL_KEYS)).collect()
        if not steps:
            break
        upto = spark.createDataFrame([(r.source, r.edge) for r in steps], "source string, edge long")
        tried = with_goal(fitting, upto, "edge").where(F.col("range") <= F.col("edge")).select("source", "key", "size").collect()
        for row in sorted(tried, key=lambda r: r.key):
            if row["size"] <= gaps[row.source]:
                gaps[row.source] -= row["size"]
                extra_keys[row.source].append(row.key)
        following = {r.source: r.edge + 1 for r in steps}
    return spark.createDataFrame([(*r, last_keys.get(r[0]), extra_keys.get(r[0], [])) for r in rows], PLAN)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its source's plan and ``copies``, how often it is taken.

    Depends on the document's source and id alone, so reruns agree and rows
    with equal ids are taken equally often.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("of")
    )
    placed = rows.join(broadcast_if_small(plan.drop("extra_keys")), F.col("of").eqNullSafe(F.col("source"))).withColumn("key", _key())
    extra = plan.select(F.col("source").alias("extra_source"), F.explode("extra_keys").alias("extra_key"))
    same = (F.col("key") == F.col("extra_key")) & F.col("of").eqNullSafe(F.col("extra_source"))
    again = (F.col("key") <= F.col("last_key")) | F.col("extra_key").isNotNull()
    taken = placed.join(broadcast_if_small(extra), same, "left")
    return taken.withColumn("copies", F.col("whole") + F.coalesce(again, F.lit(False)).cast("int")).drop("of", "key", "extra_source", "extra_key")
