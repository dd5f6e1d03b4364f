"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents its predecessor kept and the folder
of the tables, and returns the rows it keeps with all their columns; the last
returns packed pieces. Every result is stored before the next stage reads it,
so work lost with an executor is redone for one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import jobs, language, mixing, near_duplicates, quality
from ridelake.workspace import broadcast_if_small, new_work_dir

# Below this cosine with every language a text is not prose in any of them. The
# cosine of a short text grows with the square root of its letter triples, so
# the least one does too, up to this many triples.
MIN_LANGUAGE_SCORE = 0.25
FULL_SCORE_TRIPLES = 150


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules. Null, empty and very short texts go."""
    return quality.judge_quality(docs).where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach. Without any label, all stay.

    Null texts and those without a letter have no language and go; repeated rows are judged alike.
    """
    prototypes = language.learn_languages(docs)
    if not prototypes:
        return docs
    predicted = docs.select(F.struct("*").alias("row"), language.predict_language(F.col("text"), prototypes).alias("found"))
    part = F.least(language.count_triples(F.col("row.text")) / FULL_SCORE_TRIPLES, F.lit(1.0))
    score = F.col("found.score")
    prose = (score >= MIN_LANGUAGE_SCORE) | (score >= MIN_LANGUAGE_SCORE * F.sqrt(part))
    return predicted.where((F.col("found.lang_pred") != language.UNKNOWN) & prose).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles: the smallest id.

    Rows without an id stay, and so do all rows of a kept id.
    """
    groups = near_duplicates.near_duplicate_groups(docs, words=5, percent=80)
    return docs.join(broadcast_if_small(groups.where("NOT kept").select("doc_id").distinct()), "doc_id", "left_anti").select(
        *(F.col(f"`{c}`") for c in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice.

    Null and empty texts have no words to mix, so each stays once or twice; repeated rows are mixed one by one.
    """
    target = f"{new_work_dir(spark, 'mix')}/sizes"
    mixing.document_sizes(docs).write.parquet(target)
    mixed = mixing.apply_mix(docs, mixing.plan_mix(spark.read.parquet(target)))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their place in sequences of 1,024 tokens.

    A null or empty text is a piece of its end token only; repeated rows are packed each time.
    """
    return jobs.pack(spark, docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the packed pieces."""
    target = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
