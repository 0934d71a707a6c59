"""Token alignment: groups, links and their counts against a direct computation."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from blotter.llm.rows import stored
from blotter.llm.token_links import align_tokens, shared_groups, with_link_counts

# Made up for the test: words, marks, white space and characters of many kinds.
PARTS = ["the", "The", "don't", "'s", "é", "ΟΔΟΣ", "漢字仮名", "👍🏽", "12", "3,4", "!!", "...", " ", " ", "  ", "\n", "\n\n",
         "\t", "\r\n", ";\r", "\x0b", "\xa0", "　", "\x1c", "\x85", "​", "\x00", "<|endoftext|>", "<s>", "<0x41>",
         "aaaaaaaaaaa", "internationalisation", "thisisonelongword", "_"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_groups_end_at_every_shared_end():
    pick = random.Random(1)
    for _ in range(500):
        a, b = (sorted(pick.sample(range(1, 40), pick.randint(0, 30))) + [40] for _ in "ab")
        groups = list(shared_groups(a, b))
        assert [a[g[1] - 1] for g in groups] == [b[g[3] - 1] for g in groups] == sorted(set(a) & set(b))
        assert [g[0] for g in groups] == [0, *[g[1] for g in groups[:-1]]]
        assert [g[2] for g in groups] == [0, *[g[3] for g in groups[:-1]]]


def expected(texts, files):
    """The same figures from whole texts, token by token."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    spell = {t: len(t) for t in a.get_vocab()}  # a byte-level token has one character for each byte
    links, groups, numbers = [], [], []
    for text in texts:
        links.append(Counter())
        groups.append("")
        numbers.append((0, 0, 0, 0))
        if not text or "▁" in text:
            continue
        coded, ids = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        assert decoders.ByteLevel().decode(coded.tokens) == " " + text
        ends = [[], []]
        for t in coded.tokens:
            ends[0].append((ends[0] or [0])[-1] + spell[t])
        for i in ids:
            ends[1].append((ends[1] or [0])[-1] + (1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())))
        assert ends[0][-1] == ends[1][-1]
        shared = sorted(set(ends[0]) & set(ends[1]))
        parts = []
        for low, high in zip([0, *shared], shared):
            x, y = ([i for i, e in zip(tokens, line) if low < e <= high] for tokens, line in zip((coded.ids, ids), ends))
            parts.append(f"{','.join(map(str, x))}|{','.join(map(str, y))}")
            links[-1].update((i, j) for i in x for j in y)
        groups[-1], numbers[-1] = ";".join(parts), (len(coded.ids), len(ids), len(parts), links[-1].total())
    counts, most = Counter(p for line in links for p in line), defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [(*n, sum(t for p, t in line.items() if counts[p] == most[p[0]]), sum(t * counts[p] for p, t in line.items()), g,
             hashlib.sha256(g.encode()).hexdigest() if g else "") for n, line, g in zip(numbers, links, groups)]


@pytest.mark.parametrize("sent", [1_000_000, 30, 0])
def test_links_equal_a_direct_alignment(spark, files, sent):
    pick = random.Random(2)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 25))) for _ in range(300)]
    texts += [None, "", " ", "a ", "a\n", "not ▁ spelled", "not spelled▁a.", *["the same text"] * 5]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = with_link_counts(stored(align_tokens(documents, *files, with_groups=True), "aligned"), sent)
    got = {r.doc_id: tuple(r)[1:] for r in found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                        "groups", "groups_sha256").collect()}
    for i, line in enumerate(expected(texts, files)):
        assert got[i] == line, repr(texts[i])


def test_an_empty_table_has_no_links(spark, files):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(stored(align_tokens(nothing, *files), "aligned")).count() == 0
