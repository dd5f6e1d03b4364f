"""Benchmark passages in documents against a search by hand. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from ridelake.llm import contamination

ITEM = " ".join(f"w{i}" for i in range(14))
ROWS = [
    (1, f"Start, {ITEM.upper()}! end of it", "x"),
    (2, ITEM, "y"),
    (3, None, None),
    (4, "", "z"),
    (5, "plain Text.", None),
    (5, "plain Text.", None),
    (None, "TINY item", None),
    (6, " ".join(f"a{i}" for i in range(12)) + f" (tiny) -- ITEM; yes {ITEM} last", None),
    (7, "É é über\x00über 日本 w1 w2", None),
    (8, f"{ITEM} " * 300, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, `meta.url` string").repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, ITEM), (1, "Tiny item"), (None, "a1 a2"), (3, None), (4, "!"), (5, "é über")]
    return spark.createDataFrame(rows, "item_id long, text string")


def by_hand(text, items):
    """Number of words, places of hit words and ids of the items found, window by window."""

    def words(t):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        of = words(item)
        length = min(10, len(of))
        windows = {tuple(of[i : i + length]) for i in range(len(of) - length + 1)} if of else set()
        for start in range(len(own) - length + 1):
            if tuple(own[start : start + length]) in windows:
                hit.update(range(start, start + length))
                ids.update([] if item_id is None else [str(item_id)])
    return len(own), sorted(hit), sorted(ids)


@pytest.mark.parametrize("per_pass", [2, 500_000])
def test_passages_equal_search_by_hand(docs, items, per_pass):
    known = [tuple(r) for r in items.collect()]
    expected = [(i, *by_hand(t, known)) for i, t, _ in ROWS]
    found = contamination.find_passages(docs, items, windows_per_pass=per_pass)
    assert sorted(map(repr, ((r.doc_id, r.n_words, r.hit_words, r.item_ids) for r in found.collect()))) == sorted(map(repr, expected))


def test_random_texts_equal_search_by_hand(spark):
    random.seed(1)
    def text(most):
        return " ".join(random.choices("abc", k=random.randrange(most)))

    items, docs = [(i, text(16)) for i in range(12)], [(i, text(60)) for i in range(60)]
    found = contamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in found.collect()} == {i: by_hand(t, items) for i, t in docs}


def test_removal_cuts_spans_or_drops_documents(docs, items):
    left = contamination.remove_passages(docs, items, max_hit_percent=70)
    assert left.columns == docs.columns
    assert sorted(map(repr, ((r[0], r[1]) for r in left.collect()))) == sorted(
        map(repr, [(3, None), (4, ""), (5, "plain Text."), (5, "plain Text."), (6, "a0 a3 a4 a5 a6 a7 a8 a9 a10 a11 (yes last"), (7, "É über 日本 w1 w2")])
    )


def test_empty_tables(docs, items):
    clean = contamination.find_passages(docs, items.limit(0)).collect()
    assert len(clean) == len(ROWS) and not any(r.hit_words for r in clean)
    assert contamination.find_passages(docs.limit(0), items).count() == 0
    assert contamination.remove_passages(docs, items.limit(0)).count() == len(ROWS)
