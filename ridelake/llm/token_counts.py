"""Token counts of whole texts, without merging the words that are one token.

Which vocabulary strings encode alone as a single token is found once, before
the job, by encoding the vocabulary itself. In the texts those strings are
counted as they stand; only the remaining pre-tokens are merged by the
SentencePiece library, each distinct one once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.vocabulary import LATIN, MEMO_UNITS, STRETCH_CHARS, stretches

WORD_MARK = "▁"  # how the library writes a blank
ASCII_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"


class TokenCounter:
    """Numbers of tokens a SentencePiece BPE model gives to texts.

    ``model`` holds the bytes of the ``.model`` file. Texts are cut where the
    vocabulary proves that no token crosses: before a run of blanks, around a
    line end, and between a letter and each mark that follows a letter in no
    vocabulary string.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [
            self.processor.id_to_piece(i)
            for i in range(self.processor.get_piece_size())
            if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i))
        ]
        if any("\n" in p for p in pieces) or any(re.search(f"[^{WORD_MARK}]{WORD_MARK}", p) for p in pieces):
            raise ValueError("the vocabulary has tokens that run across words or lines")
        after_letter = {b for p in pieces for a, b in zip(p, p[1:]) if re.match(f"[{LATIN}]", a)}
        stop = re.escape("".join(sorted(set(ASCII_MARKS) - after_letter)))
        self.units = re.compile(f"\n| *[{LATIN}]+(?=[ \n{stop}]|$)| *[^ \n]+| +")
        self.cut = re.compile("(?<=[^ ]) (?=[^ ])")
        texts = [p.replace(WORD_MARK, " ") for p in pieces]
        self.single = {t: 1 for t, n in zip(texts, self._merge(texts)) if n == 1}
        self.memo = dict(self.single)

    def _merge(self, units: list[str]) -> list[int]:
        """Tokens per unit. A leading line end, two tokens by itself, stops the
        library from adding its own blank before the unit."""
        return [len(ids) - 2 for ids in self.processor.encode(["\n" + u for u in units], num_threads=1)]

    def count(self, text: str | None) -> int:
        """Tokens of one text; a null or empty text has none."""
        return sum(self.count_all([text]))

    def count_all(self, texts: list[str | None]) -> Iterator[int]:
        """Tokens of each text, in order."""
        waiting, chars = [], 0
        for text in texts:
            # The library puts a blank before every text that is not empty.
            text = " " + text.replace(WORD_MARK, " ") if text else ""
            if len(text) > STRETCH_CHARS:
                yield from self._count_units(waiting)
                waiting, chars = [], 0
                yield sum(next(self._count_units([self.units.findall(s)])) for s in stretches(text, self.cut))
                continue
            waiting.append(self.units.findall(text))
            chars += len(text)
            if chars > STRETCH_CHARS:
                yield from self._count_units(waiting)
                waiting, chars = [], 0
        yield from self._count_units(waiting)

    def _count_units(self, split: list[list[str]]) -> Iterator[int]:
        if len(self.memo) > MEMO_UNITS:
            self.memo = dict(self.single)
        known = self.memo
        new = [u for u in set().union(*split) if u not in known]
        for at in range(0, len(new), 2_000):
            some = new[at : at + 2_000]
            known.update(zip(some, self._merge(some)))
        for units in split:
            yield sum([known[u] for u in units])


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document's whole text.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` with one row per row of
    ``docs`` (repeated rows give repeated results, a null id stays null).
    Counts leave out begin and end tokens. A null text counts as empty: no
    bytes, no tokens, not over the limit. Other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model.value)
        for batch in batches:
            counts = list(counter.count_all(batch.column(2).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    sized = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
