"""Corpus operators against the tokenizer libraries, brute force and exact round trips.

All texts, pages, turns and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import archives, chat, language, mixing, near_duplicates, neighbours, packing, quality, token_counts, token_files
from ridelake.llm.vocabulary import UnitEncoder, shared_encoder
from ridelake.workspace import new_work_dir

ODD_TEXTS = [
    None, "", " ", "   ", "\n", "a", " a", "a  b \n\n c ", "don't they'll l'homme 't's", "½3a½3 x² 12ab34", "<|endoftext|> a<|endoftext|>b",
    "<s> a</s>", "ΟΔΟΣ Σ İstanbul é", "\x1c a \x1f\x00b", "日本語 text混ざるtext", "a　b c", "😀😀 x😀y", "▁a▁▁b▁", "a_b __c   ", "Hello, World! 2,5% (x)\r\n\tx",
    "word " * 700 + "end", "tail. " * 30, "tail. " * 30,
]
DOCS = "doc_id long, text string, lang string, source string, n_words string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with null ids, a repeated row and a column whose name clashes with a result."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_unit_encoder_equals_library(name):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer(name))
    with open(tokenizer(name), encoding="utf-8") as file:
        encoder = UnitEncoder(file.read())
    for text, ids in zip(ODD_TEXTS, encoder.encode_all(ODD_TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_is_kept_for_later_texts(name):
    from tokenizers import Tokenizer

    library, random = Tokenizer.from_file(tokenizer(name)), np.random.default_rng(1)
    with open(tokenizer(name), encoding="utf-8") as file:
        definition = file.read()
    first = shared_encoder(definition)
    for _ in range(2):
        words = ["".join(random.choice(list("aeinstÄßéÿQZ"), n)) for n in random.integers(1, 9, 2_000)]
        texts = [" ".join(words[i : i + 20]) for i in range(0, 2_000, 20)]
        encoder = shared_encoder(definition)
        assert encoder is first
        for text, ids in zip(texts, encoder.encode_all(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_encoder_keeps_no_long_units():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = UnitEncoder(file.read())
    texts = [f"short {'日本語' * 500}{i} words, {'x' * 1_000}{i} " for i in range(20)]
    for text, ids in zip(texts, encoder.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert 0 < sum(map(len, encoder.memo)) < 1_000


def test_token_counts_equal_library(docs, none):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(docs, path, limit=100).collect()
    texts = dict(enumerate(ODD_TEXTS)) | {None: "no id"}
    assert len(rows) == docs.count()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text))), text
        assert row.over_limit == (row.n_tokens > 100)
    assert token_counts.count_tokens(none, path).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, np.uint64).astype("<u4")
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-bits * 1001 // 8)
    assert (token_files.unpack_ids(packed, bits, 1001) == ids).all()


def test_packed_ids_start_with_the_lowest_bit():
    ids = np.array([1, 0x1234, 0], "<u4")
    for bits in (13, 16, 32):
        whole = sum(int(number) << (bits * place) for place, number in enumerate(ids))
        assert token_files.pack_ids(ids, bits) == whole.to_bytes(-(-bits * 3 // 8), "little")


def test_token_file_random_access():
    buffer, random = io.BytesIO(), np.random.default_rng(0)
    documents = [random.integers(0, 50_000, n).astype("<u4") for n in (0, 5, 70_000, 1, 140_000, 0)]
    writer = token_files.TokenFileWriter(buffer, 16)
    for number, ids in enumerate(documents):
        writer.add(number or None, ids)
    writer.close()
    stored = token_files.TokenFile(buffer)
    assert stored.doc_ids == [None, 1, 2, 3, 4, 5]
    for place in (4, 1, 2, 5, 0, 3):
        assert (stored.document(place) == documents[place]).all()


def test_token_files(spark, docs, none):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    manifest = token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), 1, new_work_dir(spark, "t"))
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(ODD_TEXTS)), 7])]
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(none, tokenizer("word_bpe_49k.json"), 1, new_work_dir(spark, "t"))
    assert token_files.read_token_files(empty).count() == 0


def test_language_held_out_accuracy(spark):
    words = {"xa": "sol mar tierra cielo luna agua".split(), "xb": "wald berg fluss stein himmel wolke".split()}
    random = np.random.default_rng(3)
    rows = [(i, " ".join(random.choice(words[lang], 12)), lang) for i in range(200) for lang in words]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 !", "xb"), (902, "sol mar", None)], "doc_id long, text string, lang string")
    learned = language.learn_languages(docs.where("doc_id % 5 <> 0"))
    assert list(learned) == ["xa", "xb"]
    found = docs.select("doc_id", "lang", language.predict_language(F.col("text"), learned).alias("p")).select("doc_id", "lang", "p.*").collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 900)
    special = {r.doc_id: (r.lang_pred, r.score) for r in found if r.doc_id >= 900}
    assert special[900] == special[901] == ("und", 0.0) and special[902][0] == "xa"
    assert language.learn_languages(docs.where("false")) == {}


def test_short_prose_keeps_its_language(spark):
    import corpus_pipeline

    random = np.random.default_rng(5)

    def prose(letters: str, words: int) -> str:
        return " ".join("".join(random.choice(list(letters), 8)) for _ in range(words))

    long = [("aa", prose("abcdefgh", 300)) for _ in range(40)] + [("kk", prose("klmnopqr", 300)) for _ in range(40)]
    short = [(None, prose("abcdefgh", 5)) for _ in range(12)]
    other = [(None, prose("uvwxyzäö", 5)) for _ in range(12)] + [(None, prose("uvwxyzäö", 300)), (None, "1 2 3"), (None, None)]
    made = spark.createDataFrame([(i, *r) for i, r in enumerate(long + short + other)], "doc_id long, lang string, text string")
    scores = made.where("doc_id BETWEEN 80 AND 91").select(language.predict_language(F.col("text"), language.learn_languages(made)).alias("p"))
    assert scores.agg(F.min("p.score")).first()[0] < corpus_pipeline.MIN_LANGUAGE_SCORE
    kept = corpus_pipeline.keep_known_languages(spark, made, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(92))
    texts = ["a", " Ab, c 12 dé!", "x1y", "--word--"]
    counts = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", language.count_triples(F.col("text")).alias("n"))
    assert {r.i: r.n for r in counts.collect()} == {i: sum(map(len, language.TripleVectors().triples(t.strip(" -!")))) for i, t in enumerate(texts)}


def test_water_fill_reshares_the_excess():
    assert mixing.water_fill([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.water_fill([10, 1000, 0], [3, 1, 2], 1515, 2) == pytest.approx([20, 1495, 0])


def test_mix_meets_targets(spark, docs, none):
    rows = [(i, " ".join("w" * (i % 40)), "big" if i % 3 else f"small{i % 4}") for i in range(1500)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixing.document_sizes(made).cache()
    taken = mixing.apply_mix(sizes, mixing.plan_mix(sizes)).select("row.*", "target", "copies").collect()
    assert sorted(taken) == sorted(mixing.apply_mix(sizes.repartition(5), mixing.plan_mix(sizes)).select("row.*", "target", "copies").collect())
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 20
        assert max(r.copies for r in own) <= 2
    many = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(1).cast("long").alias("size"))
    assert mixing.apply_mix(many, mixing.plan_mix(many, share=1e-5)).agg(F.sum("copies")).first()[0] == 0
    assert mixing.apply_mix(docs, mixing.plan_mix(mixing.document_sizes(docs))).count() == docs.count()
    assert mixing.apply_mix(none, mixing.plan_mix(mixing.document_sizes(none))).count() == 0


def test_mix_skips_only_documents_that_do_not_fit(spark):
    # Each source has one very long document, first, last or between in the seeded order.
    rows = [(1000 * s + i, f"s{s:02}", 60_000 if i == 0 else 300 + i % 7) for s in range(12) for i in range(800)]
    sizes = spark.createDataFrame([*rows, (None, "s00", 200), (None, "s00", 250)], "doc_id long, source string, size long")
    taken = mixing.apply_mix(sizes, mixing.plan_mix(sizes, weights=(1,), share=0.5)).select("row.*", "target", "copies").collect()
    assert len(taken) == len(rows) + 2
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        gap = own[0].target - sum(r["size"] * r.copies for r in own)
        assert 0 <= gap < min(r["size"] for r in own if not r.copies and r.doc_id is not None)
    assert len({r.copies for r in taken if r.doc_id is None}) == 1


def test_mix_looks_at_few_keys_of_a_large_source(spark, monkeypatch):
    """The larger a source, the narrower the ranges of keys that the driver sees."""
    seen = []
    monkeypatch.setattr(mixing, "FILL_KEYS", 10)
    monkeypatch.setattr(mixing, "MIN_RANGE_BITS", 1)
    collect = type(spark.range(1)).collect

    def counted(df):
        rows = collect(df)
        seen.append(len(rows))
        return rows

    for documents in (1_000, 30_000):
        sizes = spark.range(documents).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), (F.col("id") % 50 + 1).alias("size"))
        sizes = sizes.unionByName(spark.createDataFrame([(-1, "s", 10**4)], "doc_id long, source string, size long"))
        with monkeypatch.context() as patch:
            patch.setattr(type(sizes), "collect", counted)
            plan = mixing.plan_mix(sizes, share=0.2)
        taken = mixing.apply_mix(sizes, plan).agg(F.sum(F.col("row.size") * F.col("copies")), F.first("target")).first()
        assert 0 <= taken[1] - taken[0] < 1
    assert max(seen) <= 60


def test_quality_counts_by_brute_force(spark, docs, none):
    texts = [*ODD_TEXTS, "a b c d e f a b c d e\nx\nx\n \n \n", "q " * 30, "one two three four five six seven eight nine ten eleven $$ ##"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality.judge_quality(made).collect():
        text = texts[row.row.doc_id] or ""
        words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality.judge_quality(docs).count() == docs.count()
    assert quality.judge_quality(none).count() == 0


def test_quality_keeps_clean_texts_of_rare_languages(spark):
    random = np.random.default_rng(3)
    common = {
        "en": "the of and to in a is that for it was on are as with be at this have from".split(),
        "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine".split(),
        "es": "el y los se las por con no para su al lo como más o pero sus le ha me".split(),
    }
    rows = [
        (lang, " ".join(random.choice(common[lang]) if i % 2 else f"w{random.integers(0, 10**6)}" for i in range(60)))
        for lang, n in {"en": 4000, "de": 30, "es": 3}.items()
        for _ in range(n)
    ]
    made = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    judged = quality.judge_quality(made, "doc_id", "lang").groupBy("row.lang").agg(
        F.sum(F.col("kept").cast("int")).alias("kept"), F.max("distance").alias("distance")
    )
    found = {r.lang: r for r in judged.collect()}
    assert {lang: r.kept for lang, r in found.items()} == {"en": 4000, "de": 30, "es": 3}
    assert found["de"].distance <= quality.MAX_DISTANCE < found["es"].distance


def test_near_duplicates_by_brute_force(spark, docs, none):
    random = np.random.default_rng(9)
    base = [f"w{n}" for n in random.integers(0, 900, 60)]
    texts = []
    for _ in range(60):  # a large group of near copies, each pair more or less alike
        copy = list(base)
        for place in random.integers(0, 60, random.integers(0, 5)):
            copy[place] = f"x{random.integers(0, 99)}"
        texts.append(" ".join(copy))
    texts += ["", None, "One", "one", "b c d e f", "b c d e f", "B c d e g"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + 2]) for i in range(max(len(w) - 1, min(len(w), 1)))} for w in words]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicate_groups(made, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }
    assert near_duplicates.near_duplicate_groups(docs).count() == docs.count()
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_near_duplicates_at_the_fringe_of_a_large_group(spark, monkeypatch):
    """Many copies of one text with more or fewer changed words, some just outside the group."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3_000)
    random = np.random.default_rng(3)
    texts = []
    for number in range(300):
        words = [f"w{i}" for i in range(100)]
        for place in random.choice(100, random.integers(0, 14), replace=False):
            words[place] = f"x{number}y{place}"
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2)

    sets = [set(itertools.pairwise(t.split())) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 2 < len(set(group)) < 200
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_neighbours_recall_and_odd_vectors(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(600, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [float("inf")] + [0.0] * 23), (1004, [1.0, 2.0]), (1100, [2.0, 1.0])]
    made = spark.createDataFrame([*rows, rows[5], *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(made, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 600, 100):
        exact = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert [r.score for r in own] == pytest.approx([exact[r.vec_id] for r in own], rel=1e-12)
        hits += len({r.vec_id for r in own} & set(np.argsort(exact)[1:11].tolist()))
    assert hits >= 54
    assert [(r.vec_id, r.rank) for r in found if r.query_id == 1100] == [(1004, 1)]
    assert {r.query_id for r in found} == {*range(0, 600, 100), 1100}
    assert neighbours.nearest_neighbours(made.where("false"), F.lit(True)).count() == 0


def test_neighbours_do_not_depend_on_the_number_of_rows(spark):
    random = np.random.default_rng(6)
    near, far = random.normal(size=(400, 24)), 1000 * random.normal(size=(6000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate([*near, *far])]
    asked = (F.col("vec_id") < 400) & (F.col("vec_id") % 4 == 0)
    few, many = (neighbours.nearest_neighbours(spark.createDataFrame(r, "vec_id long, embedding array<double>"), asked).collect() for r in (rows[:400], rows))
    assert len(few) == 1000
    assert sorted(few) == sorted(many)


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 40
    pages = [(5, "http://x.example/a b", long), (3, None, long), (9, "http://y.example", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "v", "big" * 900_000)]
    made = spark.createDataFrame(pages, "page_id long, url string, html string")
    read = {r.page_id: r for r in archives.read_archives(archives.write_archives(made, new_work_dir(spark, "t"))).collect()}
    assert len(read) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), read[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page_id in (5, 9) else ("response", None))
    assert archives.read_archives(archives.write_archives(made.where("false"), new_work_dir(spark, "t"))).count() == 0


def test_best_fit_plan_fills_sequences():
    random = np.random.default_rng(2)
    counts = {int(n): int(random.integers(1, 50)) for n in random.integers(1, 65, 40)}
    used: dict[int, list[tuple[int, int]]] = {}
    placed = dict.fromkeys(counts, 0)
    for length, first, last, sequence, offset in packing.plan_best_fit(counts, 64):
        assert first == placed[length]
        placed[length] = last
        for number in range(last - first):
            used.setdefault(sequence + number, []).append((offset, length))
    assert placed == counts
    for pieces in used.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    # As few as best fit gives when it handles one piece at a time.
    spaces: list[int] = []
    for length in sorted((n for n, k in counts.items() for _ in range(k)), reverse=True):
        fitting = [s for s in spaces if s >= length]
        spaces.append(64 - length if not fitting else min(fitting) - length)
        if fitting:
            spaces.remove(min(fitting))
    assert len(used) <= len(spaces)


def test_packing_keeps_every_token(spark, docs, none):
    pieces = packing.write_pieces(docs, tokenizer("byte_bpe_50k.json"), 2, 64, new_work_dir(spark, "t"))
    packed = packing.pack_pieces(pieces, 64).cache()
    rows = packed.collect()
    assert sum(r.piece == 0 for r in rows) == docs.count()
    assert all(len(r.ids) == r.length == 64 for r in rows if r.piece > 0)
    sequences = {r.sequence_id: r.ids for r in packing.training_sequences(packed).collect()}
    assert all(sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)
    assert packing.pack_pieces(packing.write_pieces(none, tokenizer("byte_bpe_50k.json"), 2, 64, new_work_dir(spark, "t")), 64).count() == 0


def test_chat_round_trip(spark):
    marks = ["</turn>\n", "<turn user>\n", r"\l \\l \<turn", "", None, "a\\", "<b>ok</b>"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(marks)]
    turns += [(2, 0, "odd>\\role", "x"), (3, 0, "assistant", "y"), (3, 0, "assistant", "y"), (4, None, None, None)]
    made = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.format_conversations(made).cache()
    assert [r.target for r in examples.where("conv_id = 1").orderBy("target").collect()] == [1, 3, 5, 6]
    for row in chat.digest_conversations(examples).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.digest_conversations(chat.format_conversations(made.where("false"))).count() == 0


def test_pipeline_stages_accept_odd_and_empty_tables(spark, docs, none):
    import corpus_pipeline

    for table in (docs, none):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == docs.columns
            assert stage(spark, table, "").count() <= 2 * table.count()
