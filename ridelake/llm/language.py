"""Language identification with hyperdimensional profiles.

Every letter owns a random vector of +1 and -1. A letter triple is bound into
one vector by multiplying the vectors of its letters, each rotated by its place
in the triple. The triples of a text are bundled (added up) into the vector of
the text, those of all texts in a language into the language's prototype. A
text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
LETTERS = 4096  # letters whose code points agree modulo this share a vector
SEED = 20_240_229
UNKNOWN = "und"
PART_CHARS = 1_000_000
PREDICTION = "lang_pred string, score double"


class TripleVectors:
    """Turns texts into bundled letter-triple vectors."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = SEED):
        letters = np.random.default_rng(seed).integers(0, 2, (LETTERS, dimensions), np.int8) * 2 - 1
        self.places = [np.roll(letters, place, axis=1) for place in range(3)]
        self.other = re.compile(r"[\W\d_]+")

    def triples(self, text: str | None) -> Iterator[np.ndarray]:
        """The text's letter triples, as numbers. Letters count in lower case; anything else is one blank.

        Texts are read in parts of a million characters, each cut counting as
        a blank. No parts come if the text is null or has no letter.
        """
        if not text or not any(map(str.isalpha, text)):
            return
        for at in range(0, len(text), PART_CHARS):
            words = f" {self.other.sub(' ', text[at : at + PART_CHARS].lower())} "
            codes = np.frombuffer(words.encode("utf-32-le"), "<u4").astype(np.int64) % LETTERS
            yield (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]

    def bundle(self, triples: np.ndarray) -> np.ndarray:
        """Sum of the triples' vectors."""
        distinct, counts = np.unique(triples, return_counts=True)
        total = np.zeros(self.places[0].shape[1], np.float64)
        for at in range(0, len(distinct), 2048):
            some = distinct[at : at + 2048]
            first, second, third = some // LETTERS**2, some // LETTERS % LETTERS, some % LETTERS
            bound = self.places[2][first] * self.places[1][second] * self.places[0][third]
            total += counts[at : at + 2048].astype(np.float32) @ bound.astype(np.float32)
        return total


def count_triples(text: Column) -> Column:
    """How many letter triples a text with letters has."""
    return F.length(F.trim(F.regexp_replace(text, r"[^\p{L}]+", " ")))


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototype vector of every non-null ``lang`` in ``docs``, from all of its texts.

    Tasks add up their own texts, about a million letter triples of a language
    at a time; only one sum per language and dimension
    reaches the driver, so the model grows with the languages, not the rows.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, waiting, sizes, sums = TripleVectors(), {}, {}, {}

        def add(lang: str) -> None:
            sizes[lang] = 0
            sums[lang] = sums.get(lang, 0) + vectors.bundle(np.concatenate(waiting.pop(lang)))

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in vectors.triples(text.as_py()):
                    waiting.setdefault(lang, []).append(part)
                    sizes[lang] = sizes.get(lang, 0) + len(part)
                    if sizes[lang] >= PART_CHARS:
                        add(lang)
        for lang in list(waiting):
            add(lang)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(total)), pa.array(range(len(total)), pa.int32()), pa.array(total)],
                ["lang", "dimension", "value"],
            )

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sums = labelled.mapInArrow(bundle, "lang string, dimension int, value double")
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).collect():
        prototypes.setdefault(row.lang, np.zeros(DIMENSIONS))[row.dimension] = row.value
    return {lang: p / np.linalg.norm(p) for lang, p in sorted(prototypes.items()) if p.any()}


def predict_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    ``score`` is the cosine with the best prototype, at least 0. Texts that
    are null or have no letter, and all texts if nothing was learned, get
    ``und`` and 0. Equal cosines go to the first language by name.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names])

    @F.pandas_udf(PREDICTION)
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = TripleVectors()
        for series in texts:
            rows = []
            for value in series:
                parts = [vectors.bundle(part) for part in vectors.triples(value)] if names else []
                if not parts:
                    rows.append((UNKNOWN, 0.0))
                    continue
                bundled = sum(parts)
                cosines = matrix @ bundled / max(np.linalg.norm(bundled), 1e-9)
                best = int(np.argmax(cosines))
                rows.append((names[best], min(max(float(cosines[best]), 0.0), 1.0)))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    # Not deterministic only in name: it keeps Spark from running the model
    # once for a filter on the result and again for the column.
    return predict.asNondeterministic()(text)
