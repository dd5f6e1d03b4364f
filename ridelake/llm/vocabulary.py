"""Fast exact tokenization: encode each distinct stretch of text once.

Byte-level BPE tokenizers first cut a text into pre-tokens and never merge
across a cut. Texts are cut here only where every such tokenizer cuts too (around
special strings, at white space, and after a run of Latin letters that ASCII
punctuation, a digit or white space follows), so encoding the units one by one
gives the ids of the whole text. Words repeat, so most units are answered from a
bounded memo.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode White_Space, spelled out: Python's \s also takes U+001C to U+001F,
# which the tokenizers treat as ordinary characters.
SPACES = "\t-\r \x85\xa0  -     　"
LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
NOT_LETTER = f"{SPACES}!-@\\[-`{{-~"

UNIT = (
    f"[{SPACES}]+(?![^{SPACES}])"  # white space up to the blank that joins the next word
    f"| ?[{LATIN}]+(?=[{NOT_LETTER}]|$)"
    f"| ?[^{SPACES}]+"
    f"|[{SPACES}]"
)
SAFE_CUT = f"(?<=[^{SPACES}]) (?=[^{SPACES}])"
# Blanks that don't join a word to the text before it.
UNEVEN = f" (?:[{SPACES}]|\\Z)"

# How byte-level vocabularies spell each byte: printable ones as themselves,
# the others as the letters from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
BYTE_SPELLING = [chr(BYTE_LETTERS.get(b, b)) for b in range(256)]
BLANK_LETTER = BYTE_SPELLING[0x20]

# Texts are cut into stretches of about this many characters, so that a text
# of any length is encoded in bounded memory.
STRETCH_CHARS = 1_000_000
JOINED_CHARS = 3_000_000  # texts whose words are looked up together
MEMO_UNITS = 400_000
MEMO_CHARS = 40  # longer units are not kept


def stretches(text: str, cut: re.Pattern, size: int = STRETCH_CHARS) -> Iterator[str]:
    """``text`` in order, in parts that end where no token crosses."""
    start = 0
    while len(text) - start > size:
        found = cut.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


class UnitEncoder:
    """Token ids of whole texts, equal to those of the ``tokenizers`` library.

    ``definition`` is the text of a ``tokenizer.json`` with a byte-level
    pre-tokenizer. Special strings inside a text become special tokens, the
    library's default. Ids come back as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        kinds = {n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])}
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        # The memo answers what repeats; the library's own cache would only cost time.
        self.merges._resize_cache(0)
        self.lower = "Lowercase" in kinds
        # A plain byte-level pre-tokenizer keeps the blank before a word.
        self.keeps_blank = parts["pre_tokenizer"]["type"] == "ByteLevel"
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.find = re.compile(UNIT).findall
        self.special = sorted((token["content"] for token in parts["added_tokens"]), key=len, reverse=True)
        self.around_special = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.is_word = re.compile(f" ?[{LATIN}]+").fullmatch
        self.cut = re.compile(SAFE_CUT)
        self.uneven = re.compile(UNEVEN).search
        self.memo: dict[str, bytes] = {}

    def _word(self, unit: str) -> bytes:
        """Ids of one run of Latin letters, straight from the merges of the model.

        Such a run is one pre-token whatever the tokenizer, and its letters are
        composed already, so no other step of the library would change it.
        """
        word = unit[1:] if unit[0] == " " else unit
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = "".join(map(BYTE_SPELLING.__getitem__, word.encode()))
        if self.keeps_blank and unit[0] == " ":
            word = BLANK_LETTER + word
        return array("I", [token.id for token in self.merges.tokenize(word)]).tobytes()

    def _ids(self, text: str) -> bytes:
        """Ids of a text without special strings, unit by unit."""
        memo, found = self.memo, []
        for unit in self.find(text):
            ids = memo.get(unit)
            if ids is None:
                if self.is_word(unit):
                    ids = self._word(unit)
                else:
                    ids = array("I", self.tokenizer.encode_batch_fast([unit], add_special_tokens=False)[0].ids).tobytes()
                if len(unit) <= MEMO_CHARS:
                    if len(memo) >= MEMO_UNITS:
                        memo.clear()
                    memo[unit] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; a null text counts as empty. White space before a special string ends there, as it does at the end of a text."""
        found = []
        for part in stretches(text or "", self.cut):
            if any(special in part for special in self.special):
                parts = self.around_special.split(part)  # special strings stand at the odd places
                found.extend(self._special(p) if place % 2 else self._ids(p) for place, p in enumerate(parts))
            else:
                found.append(self._ids(part))
        return b"".join(found)

    def _special(self, text: str) -> bytes:
        return array("I", [self.tokenizer.token_to_id(text)]).tobytes()

    def _join(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of some texts. Each distinct stretch between two blanks is looked up once for all of them."""
        uneven = [self.uneven(text) or any(special in text for special in self.special) for text in texts]
        pieces = pc.split_pattern(pa.array(["" if odd else text for text, odd in zip(texts, uneven)], pa.string()), " ")
        places, coded = pieces.offsets.to_numpy(), pieces.values.dictionary_encode()
        # A text's first piece has no blank before it. An uneven text is encoded by itself, as its only piece.
        firsts = [self.encode(text if odd else text.partition(" ")[0]) for text, odd in zip(texts, uneven)]
        known, ids = self.memo.get, []
        for piece in coded.dictionary.to_numpy(zero_copy_only=False).tolist():  # to_pylist is many times slower
            unit = " " + piece
            ids.append(known(unit) or self._ids(unit))
        order = coded.indices.to_numpy().copy()
        order[places[:-1]] = np.arange(len(ids), len(ids) + len(texts))
        joined = pa.array(ids + firsts, pa.binary()).take(pa.array(order))
        _, ends, data = joined.buffers()
        stops = np.frombuffer(ends, np.int32)[places].tolist()
        for start, stop in pairwise(stops):
            yield data[start:stop].to_pybytes()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of many texts, in order."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(text or "")
            chars += len(waiting[-1])
            if chars > JOINED_CHARS:
                yield from self._join(waiting)
                waiting, chars = [], 0
        if waiting:
            yield from self._join(waiting)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> UnitEncoder:
    """The encoder of this process for ``definition``: a worker's later tasks find the units of its earlier ones known."""
    return UnitEncoder(definition)
