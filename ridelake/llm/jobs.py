"""Corpus jobs over the tables of one folder. Each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import archives, contamination, language, mixing, near_duplicates, neighbours, packing, phrases, quality, token_counts, token_files, whitening
from ridelake.workspace import new_work_dir

SEQUENCE_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens does each document have, and which exceed a 4,096-token context?"""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prototypes = language.learn_languages(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), prototypes).alias("p"))
    return predicted.select("doc_id", "held_out", "p.*")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as bit-packed token ids and read them back."""
    target = new_work_dir(spark, "token-files")
    manifest = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 1, target)
    return token_files.read_token_files(manifest)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    target = f"{new_work_dir(spark, 'mix')}/sizes"
    mixing.document_sizes(_table(spark, folder, "documents")).write.parquet(target)
    sizes = spark.read.parquet(target)
    taken = mixing.apply_mix(sizes, mixing.plan_mix(sizes))
    return taken.select(
        "doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("copies")).alias("taken"), F.col("row.source"), "copies"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and quality verdict for every document."""
    judged = quality.judge_quality(_table(spark, folder, "documents"), "doc_id")
    return judged.select("row.doc_id", *judged.columns[1:])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents on two-word shingles; the smallest id of a group is kept."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=2)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    return archives.read_archives(archives.write_archives(_table(spark, folder, "pages"), new_work_dir(spark, "archives")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return pack(spark, _table(spark, folder, "documents")).drop("ids")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten words in a row of a benchmark item, and which items are those?"""
    found = contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most beyond chance."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding by its four largest principal components, one row per component."""
    rows = whitening.whiten(_table(spark, folder, "embeddings"))
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of")
    return rows.select("vec_id", "n", "deviation", "identity_error", component).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error"
    )


def pack(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with their token ids, sequence and offset."""
    target = new_work_dir(spark, "pieces")
    pieces = packing.write_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS, target)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)
