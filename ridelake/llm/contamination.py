"""Test passages inside training documents, found and removed with DataFrame expressions only.

Every run of ten words of a test item is a window. The distinct windows are
broadcast by their hash; each window of a document is hashed too and looked up
there, and equal hashes are confirmed on the words themselves. Documents are
read once and only hits leave the task that finds them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.workspace import broadcast_if_small, new_work_dir

WINDOW = 10  # words
MAX_HIT_PERCENT = 50
# Windows broadcast at a time. More of them are looked up in several passes.
WINDOWS_PER_PASS = 500_000

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
IN_WORD = GAP.replace("[", "[^", 1)


def normal_words(text: Column) -> Column:
    """The words of a text with A to Z as lower case; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    # lower() is several times as fast, but beyond ASCII it changes more than A to Z.
    is_ascii = F.octet_length(text) == F.length(text)
    lower = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.array_remove(F.split(lower, f"{GAP}+"), "")


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def test_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of ``items`` (``item_id``, ``text``) with ``length``, ``gram``, ``hash`` and ``item_ids`` (text).

    An item with fewer than ``window`` words is one window, an item without
    words none. Windows of items without an id have no entry in ``item_ids``.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = words.select("item_id", "words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
    grams = starts.select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("gram"))
    grouped = grams.groupBy("length", "gram").agg(F.collect_set("item_id").alias("item_ids"))
    return grouped.select("length", F.array_join("gram", " ").alias("gram"), F.xxhash64("gram").alias("hash"), "item_ids")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), with what it repeats from ``items``.

    ``n_words``; ``hit_words``, the sorted places (from 0) of all words inside
    an occurrence of some window; ``item_ids``, the items with such windows,
    as text; and ``text_hash``, which tells rows of one ``doc_id`` apart. A
    null or empty text has no words. Without any item nothing is hit.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "test-windows")
    test_windows(items, window).write.parquet(folder)
    windows = spark.read.parquet(folder)
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # at most `window` values
    entries = windows.agg(F.sum(F.size("item_ids") + 1)).first()[0] or 0
    passes = -(-entries // windows_per_pass) or 1

    # The generator keeps later filters from working out the words a second time.
    words = F.explode(F.array(F.struct(normal_words(F.col("text")).alias("words")))).alias("of")
    texts = docs.select("doc_id", _text_hash(F.col("text")).alias("text_hash"), words).select("doc_id", "text_hash", "of.words")

    def hits(number: int) -> DataFrame:
        sought = windows.where(F.pmod(F.col("hash"), F.lit(passes)) == number).select("hash", "gram", "item_ids")
        lengths_here = lengths
        if not number:
            # The empty window is found once in every document, so documents without a hit stay in the result.
            empty = spark.range(1).select(F.xxhash64(F.array().cast("array<string>")).alias("hash"), F.lit("").alias("gram"))
            sought = sought.unionByName(empty.withColumn("item_ids", F.array().cast("array<string>")))
            lengths_here = [0, *lengths]
        sized = texts.withColumn("length", F.explode(F.array(*map(F.lit, lengths_here))))
        last = F.when(F.col("length") == 0, 1).otherwise(F.size("words") - F.col("length") + 1)
        placed = sized.withColumn("start", F.explode(F.when(last > 0, F.sequence(F.lit(1), last))))
        gram = F.slice("words", F.col("start"), F.col("length"))
        # Each text starting with the other means equal. A plain comparison would become part of the
        # join key, and then every window would be spelled out, not only those with a known hash.
        spelled = F.array_join(gram, " ")
        same = F.startswith(spelled, F.col("gram")) & F.startswith(F.col("gram"), spelled)
        found = placed.join(F.broadcast(sought), (F.xxhash64(gram) == F.col("hash")) & same)
        return found.select("doc_id", "text_hash", F.size("words").alias("n_words"), "length", "start", "item_ids")

    found = reduce(DataFrame.unionByName, map(hits, range(passes)))
    is_hit = F.col("length") > 0
    per_text = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(~is_hit, 1)).cast("int").alias("copies"),
        F.collect_set(F.when(is_hit, F.struct("start", "length"))).alias("spans"),
        F.collect_set(F.when(is_hit, F.col("item_ids"))).alias("items"),
    )
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"] - 1, s["start"] + s["length"] - 2)))
    return per_text.select(
        "doc_id",
        "text_hash",
        "n_words",
        F.array_sort(F.array_distinct(places)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def without_words(text: Column, places: Column) -> Column:
    """``text`` without the words at ``places`` (sorted, from 0), each gone with what follows it up to the next word."""
    firsts = F.filter(places, lambda p, i: ~(F.get(places, i - 1) == p - 1).eqNullSafe(True))
    lasts = F.filter(places, lambda p, i: ~(F.get(places, i + 1) == p + 1).eqNullSafe(True))
    words = F.regexp_extract_all(text, F.lit(f"{IN_WORD}++{GAP}*+"), F.lit(0))
    begins = F.concat(F.array(F.lit(0)), F.transform(lasts, lambda p: p + 1))
    kept = F.zip_with(begins, F.concat(firsts, F.array(F.size(words))), lambda b, e: F.array_join(F.slice(words, b + 1, e - b), ""))
    return F.concat(F.regexp_extract(text, f"^{GAP}*+", 0), F.array_join(kept, ""))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_hit_percent: int = MAX_HIT_PERCENT) -> DataFrame:
    """``docs`` without the passages they share with ``items``, columns unchanged.

    A document with more than ``max_hit_percent`` of its words hit goes; from
    the others the hit words are cut. Untouched rows, null texts included,
    stay as they are, and repeated rows stay repeated.
    """
    hit = find_passages(docs, items, window).where(F.size("hit_words") > 0)
    hit = hit.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "hit_words", "n_words").distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("hit_id")) & (_text_hash(F.col("row.text")) == F.col("hit_hash"))
    joined = rows.join(broadcast_if_small(hit), same, "left")
    kept = joined.where(F.col("hit_words").isNull() | (100 * F.size("hit_words") <= max_hit_percent * F.col("n_words")))
    text = F.when(F.col("hit_words").isNull(), F.col("row.text")).otherwise(without_words(F.col("row.text"), F.col("hit_words")))
    return kept.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
