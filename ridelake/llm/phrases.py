"""Phrases whose words go together more often than by chance, per language.

Words are counted first, and the frequent ones get numbers; texts are stored as
those numbers. Phrases then grow one word at a time. The frequent phrases of a
length are broadcast as a double-array trie. NumPy leads all positions of a
block of text through it at once, word by word. Only where two accepted phrases
overlap can a longer frequent phrase lie, so only those places are counted;
each task counts its own texts and Spark adds the counts up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.workspace import broadcast_if_small, new_work_dir

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
# Words or phrases broadcast at a time. More of them take several passes over the texts.
ENTRIES_PER_PASS = 1_000_000
# Counts a task holds before it hands them on.
HELD_COUNTS = 1_000_000
# Longer texts are split into words in stretches of about this many bytes.
STRETCH_BYTES = 4_000_000

# Characters that end a piece of text; none of their phrases cross them. The
# byte that stands for them never occurs in UTF-8.
BREAKS = b".,;:!?\n\v\f\r"
BREAK = b"\xff"
TO_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))

SYMBOL_BITS = 10
SYMBOLS = 1 << SYMBOL_BITS


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """Words of a UTF-8 text in order, with ``BREAK`` between pieces; A to Z count as lower case."""
    text, start = (text or b"").lower().translate(TO_BREAK), 0
    while len(text) - start > STRETCH_BYTES:
        cut = text.find(b" ", start + STRETCH_BYTES)
        if cut < 0:
            break
        yield text[start:cut].replace(BREAK, b" \xff ").split()
        start = cut
    yield text[start:].replace(BREAK, b" \xff ").split()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each ``lang`` and ``word`` in one task's texts; the null word has the number of all words."""
    held: dict[str, Counter] = defaultdict(Counter)

    def flush() -> pa.RecordBatch:
        langs, words, counts = [], [], []
        for lang, found in held.items():
            found.pop(BREAK, None)
            langs.extend(repeat(lang, len(found) + 1))
            words.extend([None, *found])
            counts.extend([sum(found.values()), *found.values()])
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["lang", "word", "a"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for words in words_of(text.as_py()):
                held[lang].update(words)
        if sum(map(len, held.values())) > HELD_COUNTS:
            yield flush()
    yield flush()


class Trie:
    """A double-array trie over phrases of equal length, given as rows of word numbers.

    A word number is spelled in symbols of ten bits. The child of node ``s`` by
    symbol ``c`` is ``base[s] + c``, if ``check`` there names ``s``.
    """

    def __init__(self, phrases: np.ndarray, digits: int):
        self.shifts = [SYMBOL_BITS * digit for digit in reversed(range(digits))]
        self.base, self.check = np.zeros(4 * SYMBOLS, np.int32), np.full(4 * SYMBOLS, -1, np.int32)
        self.end = 1  # first node never used; node 0 is the root
        nodes = np.zeros(len(phrases), np.int64)
        for column in phrases.T:
            for shift in self.shifts:
                symbols = column.astype(np.int64) >> shift & (SYMBOLS - 1)
                edges, which = np.unique(nodes << SYMBOL_BITS | symbols, return_inverse=True)
                nodes = self._place(edges >> SYMBOL_BITS, edges & (SYMBOLS - 1))[which]
        # The last node stays empty: what leaves the arrays is looked up there.
        self.base, self.check = self.base[: self.end + 1].copy(), self.check[: self.end + 1].copy()

    def _reserve(self, nodes: int) -> None:
        if self.end + nodes + SYMBOLS >= len(self.check):
            more = len(self.check) + nodes
            self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])

    def _place(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Nodes for the children of ``parents`` (sorted) by ``symbols`` (sorted within a parent)."""
        placed = np.empty(len(parents), np.int64)
        _, firsts, sizes = np.unique(parents, return_index=True, return_counts=True)
        for group in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)].tolist():
            own = slice(firsts[group], firsts[group] + sizes[group])
            codes = symbols[own]
            self._reserve(SYMBOLS)
            # The first child goes to the lowest node near the end that leaves room for the others.
            starts = np.arange(max(1, self.end - SYMBOLS), self.end + 1)
            free = (self.check[starts[:, None] + (codes - codes[0])] < 0).all(axis=1)
            base = starts[free.argmax()] - codes[0]
            placed[own] = base + codes
            self.base[parents[firsts[group]]] = base
            self.check[placed[own]] = parents[firsts[group]]
            self.end = max(self.end, int(placed[own][-1]) + 1)
        single = firsts[sizes == 1]  # only children fill the gaps
        if len(single):
            self._reserve(len(single))
            nodes = np.flatnonzero(self.check[1:] < 0)[: len(single)] + 1
            placed[single] = nodes
            self.base[parents[single]] = nodes - symbols[single]
            self.check[nodes] = parents[single]
            self.end = max(self.end, int(nodes[-1]) + 1)
        return placed


def accept(base: np.ndarray, check: np.ndarray, shifts: list[int], length: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``words`` where one of a trie's phrases of ``length`` words starts, and the node it ends in."""
    places = np.flatnonzero(words[: max(len(words) - length + 1, 0)])
    nodes = np.zeros(len(places), np.int64)
    for step in range(length):
        for shift in shifts:
            following = base[nodes] + (words[places + step] >> shift & (SYMBOLS - 1))
            found = check.take(following, mode="clip") == nodes
            places, nodes = places[found], following[found]
    return places, nodes.astype(np.int64)


class PhraseCounts:
    """Counts of phrases of equal length, summed over the blocks of a task."""

    def __init__(self, length: int):
        self.length = length
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.words = np.empty((0, length), np.int32)

    def add(self, keys: np.ndarray, words: np.ndarray, places: np.ndarray) -> None:
        """Count the phrases of ``words`` that start at ``places``; equal phrases have equal ``keys``."""
        keys, firsts, which = np.unique(keys, return_index=True, return_inverse=True)
        spelled = words[places[firsts, None] + np.arange(self.length)]
        both = np.concatenate([self.keys, keys])
        self.keys, firsts, merged = np.unique(both, return_index=True, return_inverse=True)
        counts = np.concatenate([self.counts, np.bincount(which, minlength=len(keys))])
        self.counts = np.bincount(merged, counts, len(self.keys)).astype(np.int64)
        self.words = np.concatenate([self.words, spelled])[firsts]

    def take(self) -> pa.RecordBatch:
        ends = np.arange(0, len(self.keys) * self.length + 1, self.length, dtype=np.int32)
        words = pa.ListArray.from_arrays(pa.array(ends), pa.array(self.words.ravel()))
        batch = pa.RecordBatch.from_arrays([words, pa.array(self.counts)], ["words", "a"])
        self.__init__(self.length)
        return batch


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _parts(df: DataFrame, key: Column, size: int) -> Iterator[pa.Table]:
    """All rows of ``df`` on the driver, in parts of about ``size`` rows, one at a time."""
    parts = -(-df.count() // size) or 1
    for part in range(parts):
        yield df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).toArrow()


def _number_words(texts: DataFrame, frequent: DataFrame, per_pass: int, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """``texts`` as ``ids``, the numbers of their words; the vocabulary (``id, lang, word, a``); and its size.

    Number 0 stands for the end of a piece or text and for a word that is not frequent.
    """
    spark, known = texts.sparkSession, 0
    numbered, vocabulary = texts.withColumn("ids", F.lit(None).cast("array<int>")), []
    for part, table in enumerate(_parts(frequent, F.col("word"), per_pass)):
        table = table.append_column("id", pa.array(np.arange(known + 1, known + 1 + len(table), dtype=np.int32)))
        vocabulary.append(_stored(spark.createDataFrame(table), f"{folder}/vocabulary-{part}"))
        known += len(table)
        ids: dict[str, dict[bytes, int]] = defaultdict(dict)
        for lang, word, number in zip(*(table[c].to_pylist() for c in ("lang", "word", "id"))):
            ids[lang][word] = number
        shared = spark.sparkContext.broadcast(dict(ids))

        def number_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for lang, text, earlier in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                    get = shared.value.get(lang, {}).get
                    spelled = [np.fromiter(map(get, words, repeat(0)), np.int32, len(words)) for words in words_of(text.as_py())]
                    found.append(np.concatenate([*spelled, np.zeros(1, np.int32)]))
                    if earlier.is_valid:
                        found[-1] += earlier.values.to_numpy()
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists], ["lang", "text", "ids"])

        numbered = numbered.mapInArrow(number_batch, "lang string, text binary, ids array<int>")
        if known < frequent.count():
            numbered = _stored(numbered, f"{folder}/ids-{part}")
    return _stored(numbered.select("ids"), f"{folder}/ids"), reduce(DataFrame.unionByName, vocabulary), known


def _longer_phrases(ids: DataFrame, frequent: DataFrame, length: int, digits: int, per_pass: int) -> DataFrame:
    """Counts ``a`` of the phrases ``words`` of ``length`` numbers that extend a ``frequent`` phrase by one word."""
    tables = list(_parts(frequent, F.col("words"), per_pass))

    def count_with(table: pa.Table) -> DataFrame:
        phrases = table["words"].combine_chunks().flatten().to_numpy().reshape(-1, length - 1)
        trie = Trie(phrases, digits)
        shifts, shared = trie.shifts, ids.sparkSession.sparkContext.broadcast((trie.base, trie.check))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = PhraseCounts(length)
            for batch in batches:
                words = np.append(batch.column(0).flatten().to_numpy(), np.int32(0))
                places, nodes = accept(*shared.value, shifts, length - 1, words)
                if len(tables) == 1:  # the rest of a frequent phrase is frequent too
                    accepted = np.zeros(len(words) + 1, bool)
                    accepted[places] = True
                    safe = accepted[places + 1]
                else:
                    safe = words[places + length - 1] > 0
                places, nodes = places[safe], nodes[safe]
                counts.add(nodes << 32 | words[places + length - 1], words, places)
                if len(counts.keys) > HELD_COUNTS:
                    yield counts.take()
            yield counts.take()

        return ids.mapInArrow(count, "words array<int>, a long")

    return reduce(DataFrame.unionByName, map(count_with, tables)).groupBy("words").agg(F.sum("a").alias("a"))


def _spelled(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``phrases`` with their ``lang`` and the ``phrase`` as text."""
    words = vocabulary.select("id", "lang", F.col("word").cast("string").alias("word"))
    placed = phrases.select("words", "a", F.posexplode("words").alias("place", "id")).join(broadcast_if_small(words), "id")
    ordered = F.array_sort(F.collect_list(F.struct("place", "word")))["word"]
    return placed.groupBy("words", "a").agg(F.min("lang").alias("lang"), F.array_join(ordered, " ").alias("phrase"))


def mine_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    contained_percent: int = 100,
    per_pass: int = ENTRIES_PER_PASS,
) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``lang``, ``text``) by how much their words attract each other.

    A phrase has 2 to ``max_words`` words of one piece of text and occurs
    ``a >= min_count`` times, overlaps included. It scores
    ``floor(1000 * a * n / (l * r))``, where ``n`` is the language's number of
    words and ``l`` and ``r`` count the two parts of the phrase, at the cut that
    scores least. A phrase is dropped if a longer one that contains it occurs
    at least ``contained_percent`` percent as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A null text has no
    words, a null language counts as ``und``, and repeated rows count each time.
    """
    folder = new_work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = texts.mapInArrow(count_words, "lang string, word binary, a long").groupBy("lang", "word").agg(F.sum("a").alias("a"))
    words = _stored(words.where((F.col("a") >= min_count) | F.col("word").isNull()), f"{folder}/words")
    totals = words.where("word IS NULL").select("lang", F.col("a").alias("n"))
    ids, vocabulary, known = _number_words(texts, words.where("word IS NOT NULL"), per_pass, folder)
    digits = -(-max(known.bit_length(), 1) // SYMBOL_BITS)

    levels = [vocabulary.select(F.array("id").alias("words"), "a")]
    for length in range(2, max_words + 1):
        longer = _longer_phrases(ids, levels[-1], length, digits, per_pass).where(F.col("a") >= min_count)
        levels.append(_stored(longer, f"{folder}/phrases-{length}"))
        if levels[-1].isEmpty():
            break
    counts, phrases = reduce(DataFrame.unionByName, levels), reduce(DataFrame.unionByName, levels[1:])

    # A phrase that occurs as often as any longer one also does so in one that is longer by a single word.
    size = F.size("words")
    inner = phrases.where(size > 2).select(F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "a")
    inner = inner.groupBy("words").agg(F.max("a").alias("longer"))
    left = phrases.join(inner, "words", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))
    left = _stored(_spelled(left.select("words", "a"), vocabulary).join(broadcast_if_small(totals), "lang"), f"{folder}/left")

    def parts(name: str) -> DataFrame:
        return broadcast_if_small(counts.select(F.col("words").alias(f"{name}_words"), F.col("a").alias(name)))

    cuts = left.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"l_words": F.slice("words", F.lit(1), F.col("cut")), "r_words": F.slice("words", F.col("cut") + 1, size)})
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "n", "l", "r")}
    scored = cuts.join(parts("l"), "l_words").join(parts("r"), "r_words").withColumns(
        {"over": exact["a"] * exact["n"] * F.lit(1000), "under": exact["l"] * exact["r"]}
    )
    least = scored.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = least.select("lang", "phrase", "a", "n", "least.l", "least.r", "least.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
