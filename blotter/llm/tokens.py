"""Encode whole texts with a public tokenizer, each distinct stretch of text once.

The tokenizers used here never form a token across a change from text to white
space.  A text can therefore be cut in front of every run of white space and the ids
of the parts put together.  Parts repeat far more often than texts do, so their ids
are kept between texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

PART = re.compile(r"\s*\S+|\s+")
# Python and the tokenizers disagree on whether these are white space: such texts go in whole.
UNCLEAR = re.compile("[\x1c-\x1f\x85\u180e\u200b\ufeff]")
# Letters that no Unicode normal form changes and that all agree on how to lower.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
PLAIN = re.compile(f" ?{LETTER}+")
MARKED = re.compile(rf"(.*{LETTER})([!-&(-/:-@\[-`{{-~]+)", re.S)  # an apostrophe may start a token like 's
# How a tokenizer may change a plain word before its model gets the bytes, tried in turn.
SPELLINGS = (lambda word: word, lambda word: word.strip().lower())
PROBES = ("The", " the", " Zyxqv", "worthwhile", " A", "xXx", " Élan", "ÀÿøÞß")


def spelling_of_bytes() -> dict[str, int]:
    """How byte-level tokenizers write bytes: printable ones as themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _spelled_letters() -> dict[int, str]:
    """The letters beyond ASCII of plain words as byte-level tokenizers write them, for ``str.translate``."""
    written = {b: c for c, b in spelling_of_bytes().items()}
    return {code: "".join(written[b] for b in chr(code).encode()) for code in range(0xC0, 0x100)}


SPELLED = _spelled_letters()


class _UnclearText(Exception):
    """A text has to be encoded whole."""


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; maps up to ``kept`` parts to theirs."""

    def __init__(self, path: str, kept: int = 700_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        # An added token, such as an end mark, is one id wherever its text stands: such texts go in whole.
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.I)
        self.kept, self.model = kept, self.tokenizer.model
        self.spell = next((s for s in SPELLINGS if all(
            self._whole(w) == self._word(s, w) for w in PROBES)), None)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, dtype="<u4").tobytes()

    def _word(self, spell: Callable[[str], str], word: str) -> bytes:
        word = spell(word)
        if not word.isascii():
            word = word.translate(SPELLED)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word.replace(" ", "Ġ"))])

    def __missing__(self, part: str) -> bytes:
        if self.spell and PLAIN.fullmatch(part):
            ids = self._word(self.spell, part)
        elif UNCLEAR.search(part):
            raise _UnclearText
        elif marked := MARKED.fullmatch(part):
            ids = self[marked[1]] + self[marked[2]]  # no token holds both a letter and a mark behind it
        elif part[0] == "\n" and part[1:2].isalpha():
            ids = self["\n"] + self[part[1:]]  # nor a line end and a letter
        else:
            ids = self._whole(part)
        if len(self) >= self.kept:
            self.clear()
        self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text; null and empty texts have none."""
        if not text:
            return b""
        if self.added.search(text):
            return self._whole(text)
        try:
            return b"".join(map(self.__getitem__, PART.findall(text)))
        except _UnclearText:
            return self._whole(text)


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python process."""
    return TextEncoder(path)
