"""Packing, mixing and archives by hand, and the whole pipeline. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridelake.llm import archives, mixing, packing
from ridelake.llm.vocabulary import UnitEncoder
from ridelake.workspace import new_work_dir
from tests.conftest import plan_text


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_strings_end_white_space(name):
    from tokenizers import Tokenizer

    random.seed(3)
    parts = ["a", "\n", "\n\n", " ", "  ", "\xa0", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "é", "1", "!", "<|", "\t", "'s", "日", "word"]
    texts = ["a\n\n<|endoftext|>b", "a \xa0<|endoftext|>", *("".join(random.choices(parts, k=random.randrange(12))) for _ in range(5_000))]
    library = Tokenizer.from_file(tokenizer(name))
    with open(tokenizer(name), encoding="utf-8") as file:
        encoder = UnitEncoder(file.read())
    for text, ids in zip(texts, encoder.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_pieces_hold_the_library_ids_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    random.seed(5)
    texts = [None, "", " ", "a\n\n<|endoftext|>b", "tail. " * 90, "tail. " * 90, *(" ".join(random.choices("ab cd efg".split(), k=random.randrange(70))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    pieces = packing.write_pieces(docs, tokenizer("byte_bpe_50k.json"), 2, 32, new_work_dir(spark, "pieces"))
    packed = packing.pack_pieces(pieces, 32)
    assert not [line for line in plan_text(packed).split("\n\n") if " Exchange\n" in line and "ids" in line]

    library, rows = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), packed.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes()) and row.length == len(row.ids)
    for doc_id, text in enumerate(texts):
        own = sorted(by_doc[doc_id], key=lambda r: r.piece)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert sum((r.ids for r in own), []) == ids and len(own) == -(-len(ids) // 32)
        assert [r.start for r in own] == [sum(p.length for p in own[:n]) for n in range(len(own))]
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(p.length for p in own[:n]) for n in range(len(own))] and sum(r.length for r in own) <= 32
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 32 + 1


def test_pipeline_keeps_clean_documents_and_packs_them(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    docs.withColumn("meta.url", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    counted = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 100 and counted.where("tokens <> end OR tokens > 1024").count() == 0
    assert packed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0


def test_no_copy_beyond_the_cap_and_totals_by_hand(spark):
    """A source at its cap has nothing left to take, documents without words included."""
    random.seed(9)
    texts = ["", None, *(" ".join("w" * random.randrange(30)) for _ in range(400))]
    docs = spark.createDataFrame([(i, texts[i % len(texts)], "ab"[i % 40 > 0]) for i in range(800)], "doc_id long, text string, source string")
    sizes = mixing.document_sizes(docs)
    rows = mixing.apply_mix(sizes, mixing.plan_mix(sizes)).collect()
    own = {s: sum(r.row["size"] for r in rows if r.row["source"] == s) for s in "ab"}
    whole = 1.5 * sum(own.values())
    wanted = {"a": min(whole * 3 / 4, 2 * own["a"])}
    wanted["b"] = min(whole - wanted["a"], 2 * own["b"])
    for source, target in wanted.items():
        taken = sum(r.row["size"] * r.copies for r in rows if r.row["source"] == source)
        assert abs(taken - target) <= 30 and {r.target for r in rows if r.row["source"] == source} == {target}
    assert max(r.copies for r in rows) == 2 and {r.copies for r in rows if r.row["source"] == "a"} == {2}


def test_pages_without_an_id_are_responses(spark):
    pages = spark.createDataFrame([(None, None, "x" * 200), (3, "u", "x" * 200), (4, "u", "x" * 200)], "page_id long, url string, html string")
    found = archives.read_archives(archives.write_archives(pages, new_work_dir(spark, "archives"))).collect()
    assert {r.page_id: (r.record_type, r.refers_to) for r in found} == {None: ("response", None), 3: ("response", None), 4: ("revisit", 3)}
