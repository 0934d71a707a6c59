"""Encoding by parts gives the ids of the whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm.tokens import TextEncoder

# Made up for the test: words, marks, white space and characters of many kinds.
PARTS = ["the", "The", "don't", "'s", "é", "é", "́", "ΟΔΟΣ", "Σ", "ß", "漢字", "👍🏽", "12", "3,4",
         "!!", "...", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", " ", " ", "　", "\x1c",
         "\x85", "​", "﻿", "\x00", "<|endoftext|>", "<|startoftext|>", "I", "İ", "_", "a_b"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_parts_give_the_ids_of_the_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, plain = TextEncoder(path, kept=50), Tokenizer.from_file(path)
    pick = random.Random(4)
    for _ in range(3000):
        text = "".join(pick.choices(PARTS, k=pick.randint(0, 12)))
        whole = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole, repr(text)
    assert encoder.encode(None) == b""


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_go_straight_to_the_model(name, monkeypatch):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    # Made up for the test: accents, capitals, runs of marks and a line end.
    text = "Él está aquí!! ÇA, où... (sic)\nStraße$$$ naïve; Über%"
    whole, encoded_whole = encoder._whole(text), []
    monkeypatch.setattr(encoder, "_whole", lambda part, plain=encoder._whole: encoded_whole.append(part) or plain(part))
    assert encoder.encode(text) == whole
    assert [part for part in encoded_whole if any(c.isalpha() for c in part)] == [" (sic"]
