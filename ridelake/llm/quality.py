"""Quality rules for documents, as plain DataFrame expressions.

Base rules reject very short texts and texts that mostly repeat themselves.
The verdict on the others compares two histograms of the text, its characters
by class and its common words, with those of each language: a document is kept
if its Jensen-Shannon distance to some language is small enough. Texts too
short for a histogram to mean anything are not judged by it, nor are those in a
language with too few texts to learn one from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.workspace import new_work_dir

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_JUDGED_WORDS = 50
MAX_DISTANCE = 0.3
MIN_REFERENCE_TEXTS = 20

# Character classes besides white space and all other characters.
CLASSES = {
    "capitals": "A-Z",
    "accented": "À-ɏ",
    "digits": "0-9",
    "marks": r".,;:!?'\"()\-",
    "symbols": "#*$%&|<>",
}

# The most frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it was on are as with be at this have from or by not but you which "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine auch es an werden aus er "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se il ce "
    "el y los se las por con no para su al lo como más o pero sus le ha me si sin sobre"
).split()
COMMON_WORDS = tuple(dict.fromkeys(COMMON_WORDS))


def split_words(text: Column) -> Column:
    """The words of a text, cut at ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def _char_shares(text: Column, word_chars: Column) -> Column:
    """Share of the text's characters in each class; all zero for an empty text."""
    counts = [F.length(F.regexp_replace(text, f"[^{chars}]+", "")) for chars in CLASSES.values()]
    length = F.length(text)
    counts.append(length - word_chars)
    whole = F.greatest(length, F.lit(1))
    return F.transform(F.array(*counts, length - sum(counts[1:], counts[0])), lambda n: n / whole)


def _word_shares(words: Column, n_words: Column) -> Column:
    """Share of the text's words that are each common word, and of all others."""
    whole = F.greatest(n_words, F.lit(1))
    common = F.array(*map(F.lit, COMMON_WORDS))
    shares = F.transform(common, lambda w: (F.size(words) - F.size(F.array_remove(words, w))) / whole)
    return F.concat(shares, F.array((n_words - F.size(words)) / whole))


def language_histograms(measured: DataFrame) -> DataFrame:
    """One row with ``languages``: each ``lang`` with its mean character and common-word histogram.

    Learned from all measured documents of at least ``MIN_JUDGED_WORDS`` words.
    A language needs ``MIN_REFERENCE_TEXTS`` of those, whatever its share of
    all documents, so other languages' documents never take its histogram away.
    """
    long = measured.where(F.col("lang").isNotNull() & (F.col("n_words") >= MIN_JUDGED_WORDS))
    shares = long.select("lang", F.posexplode(F.concat("char_shares", "word_shares")).alias("place", "share"))
    means = shares.groupBy("lang", "place").agg(F.avg("share").alias("share"), F.count("*").alias("documents"))
    places = means.where(F.col("documents") >= MIN_REFERENCE_TEXTS).groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "share")))["share"].alias("shares")
    )
    first = len(CLASSES) + 2
    histograms = F.struct(
        "lang",
        F.slice("shares", 1, first).alias("char_shares"),
        F.slice("shares", first + 1, len(COMMON_WORDS) + 1).alias("word_shares"),
    )
    return places.agg(F.sort_array(F.collect_list(histograms)).alias("languages"))


def _distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, between two histogram columns."""

    def part(p: Column, middle: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)

    terms = F.zip_with(shares, reference, lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t), F.lit(0.0)))


def measure_quality(docs: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` (default all) of ``docs`` as the struct ``row``, with ``lang``, counts and histograms."""
    texts = docs.select(F.struct(*(keep or "*")).alias("row"), F.col("lang").alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.withColumn("words", split_words(F.col("text")))
    sized = split.withColumns(
        {
            "n_words": F.size("words"),
            "word_chars": F.length(F.array_join("words", "")),
            "common": F.transform(F.filter("words", lambda w: F.lower(w).isin(*COMMON_WORDS)), F.lower),
        }
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    shifted = F.arrays_zip("words", *(F.slice("words", F.lit(i + 1), F.size("words")) for i in range(1, WINDOW)))
    windows = F.slice(shifted, F.lit(1), F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)))
    counted = sized.withColumns({"lines": lines, "windows": F.transform(windows, lambda w: F.xxhash64(w))})
    # Windows sorted by content put equal ones side by side. Only texts that
    # have equal windows go through this.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    numbered = F.arrays_zip("windows", F.sequence(F.lit(0), F.size("windows") - 1))
    grouped = counted.withColumn("grouped", F.when(repeats, F.sort_array(numbered)))
    repeated = F.filter(
        "grouped",
        lambda w, i: (w["windows"] == F.get("grouped", i - 1)["windows"]).eqNullSafe(True)
        | (w["windows"] == F.get("grouped", i + 1)["windows"]).eqNullSafe(True),
    )
    places = grouped.withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["1"])))
    covered = F.transform(
        "places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW)))
    )
    return places.select(
        "row",
        "lang",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, n: a + n), F.lit(0)).cast("long").alias("n_repeat_words"),
        _char_shares(F.col("text"), F.col("word_chars")).alias("char_shares"),
        _word_shares(F.col("common"), F.col("n_words")).alias("word_shares"),
    )


def judge_quality(docs: DataFrame, *keep: str) -> DataFrame:
    """Every row of ``docs`` (its columns ``keep``, default all) as the struct ``row``, with its measurements and verdict.

    Adds ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside a five-word window that occurs more than
    once; ``distance``, the mean of both histogram distances to the nearest
    language; ``base_failed``; and ``kept``. A null text counts as empty and
    fails. The base rules decide alone for documents whose language has no
    histogram, and for all where no language has one.
    The measurements are stored once, then serve the histograms and the verdict.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "quality")
    measured = measure_quality(docs, *keep)
    measured.write.parquet(f"{folder}/measured")
    measured = spark.read.schema(measured.schema).parquet(f"{folder}/measured")
    histograms = language_histograms(measured)
    histograms.write.parquet(f"{folder}/languages")
    histograms = spark.read.schema(histograms.schema).parquet(f"{folder}/languages")
    distances = F.transform(
        "languages",
        lambda of: (_distance(F.col("char_shares"), of["char_shares"]) + _distance(F.col("word_shares"), of["word_shares"])) / 2,
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = (
        measured.crossJoin(F.broadcast(histograms))
        .withColumn("distance", F.coalesce(F.array_min(distances), F.lit(0.0)))
        .withColumn("base_failed", failed)
    )
    unknown = F.col("lang").isNotNull() & ~F.array_contains(F.col("languages.lang"), F.col("lang"))
    alike = (F.col("n_words") < MIN_JUDGED_WORDS) | F.coalesce(unknown, F.lit(False)) | (F.col("distance") <= MAX_DISTANCE)
    return judged.withColumn("kept", ~F.col("base_failed") & alike).drop("lang", "char_shares", "word_shares", "languages")
