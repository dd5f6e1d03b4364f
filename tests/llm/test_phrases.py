"""Phrase mining against counting every phrase in Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelake.llm import phrases


def by_hand(docs, min_count, top, percent):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for length in range(1, 6):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(length))))
    rows = []
    for lang, of in counts.items():
        found = {p: a for p, a in of.items() if a >= min_count and len(p) > 1}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= percent * of[p[i:j]]}
        scored = []
        for p in found.keys() - inside:
            score, _, left, right = min((1000 * of[p] * totals[lang] // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -of[p], " ".join(p).encode(), left, right))
        rows += [(lang, n, p.decode(), -a, x, y, totals[lang], -s) for n, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize(("per_pass", "percent"), [(1_000_000, 100), (7, 60)])
def test_phrases_equal_counting_by_hand(spark, per_pass, percent):
    random.seed(2)
    words = ["the", "The", "red", "cat", "\xa0x", "ÉA", "éa", "日本", "\x00", "a\x1cb", "sat.", "on,", "mat\n", "it's\t", "\r", ":"]
    docs = [(random.choice(["en", "de", None, "und"]), " ".join(random.choices(words, k=random.randrange(80)))) for _ in range(80)]
    docs += [("en", None), ("en", ""), ("fr", " . \n"), *[("en", "one two three four five six")] * 9]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "lang string, text string, words string").repartition(3)
    found = phrases.mine_phrases(table, min_count=8, top=20, contained_percent=percent, per_pass=per_pass)
    assert sorted(tuple(r) for r in found.collect()) == by_hand(docs, 8, 20, percent)


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(phrases, "STRETCH_BYTES", 10)
    text = "Ab cd,ef gh ij.kl mn op qr st uv wx"
    parts = list(phrases.words_of(text.encode()))
    assert len(parts) > 2
    assert sum(parts, []) == b"ab cd \xff ef gh ij \xff kl mn op qr st uv wx".split()


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize(("known", "length"), [(50, 1), (3_000, 2), (2_000_000, 3)])
def test_trie_accepts_its_phrases_and_no_others(known, length):
    random_ids = np.random.default_rng(4)
    stored = np.unique(random_ids.integers(1, known, (3_000, length)).astype(np.int32), axis=0)
    trie = phrases.Trie(stored, -(-known.bit_length() // 10))
    text = np.concatenate([random_ids.permutation(stored).ravel(), random_ids.integers(0, known, 5_000).astype(np.int32)])
    places, nodes = phrases.accept(trie.base, trie.check, trie.shifts, length, text)
    spelled = [tuple(text[i : i + length].tolist()) for i in range(len(text) - length + 1)]
    wanted = set(map(tuple, stored.tolist()))
    assert places.tolist() == [i for i, words in enumerate(spelled) if words in wanted]
    assert len(set(nodes.tolist())) == len({(n, spelled[p]) for n, p in zip(nodes.tolist(), places.tolist())}) == len(wanted)
