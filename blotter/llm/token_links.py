"""Align the tokens that two tokenizers make of the same texts.

Where a token of both ends at the same byte, the text can be cut: tokens on either side have nothing to do with
each other.  The cuts are found by divide and conquer.  In a stretch of text, the shared end nearest to its middle is
looked up by bisection and both halves are treated alike; a stretch without one is a group.  All tokens of a group are
linked.  How telling a link is shows in the number of documents that have it.

Both tokenizers end a token where white space follows a word.  Texts are cut there first, and each distinct part is
encoded and aligned once.  Parts aren't cut at white space that the second tokenizer joins to a word.

A text has no tokens if it is null or empty, or if the tokens of either tokenizer don't spell it.  Repeated rows count as
documents of their own.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, zip_longest

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.rows import keyed, stored
from blotter.llm.tokens import MARKED, PART, UNCLEAR, spelling_of_bytes

CHUNK, KEPT = 4 << 20, 250_000  # characters of documents handled at once, parts remembered
SENT = 1_000_000  # links sent to every machine
# How byte-level tokenizers split a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "groups_sha256 string, pairs array<long>, times array<long>")


def shared_groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Cut two lists of ascending token ends, equal in the last, at every end they share.

    Gives each group's tokens as (first, past the last) in ``a`` and in ``b``.
    """
    waiting = [(0, len(a), 0, len(b))]
    while waiting:
        low, high, first, last = waiting.pop()
        if high - low == 1 or last - first == 1:
            yield low, high, first, last
            continue
        middle, inner = (low + high - 1) // 2, high - 1  # the last end is shared, so it cuts nothing
        for i in chain.from_iterable(zip_longest(range(middle, low - 1, -1), range(middle + 1, inner))):
            if i is not None:
                j = bisect_left(b, a[i], first, last)
                if b[j] == a[i]:
                    waiting += [(i + 1, high, j + 1, last), (low, i + 1, first, j + 1)]
                    break
        else:
            yield low, high, first, last


def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level tokenizer file whose ids follow the order of its merges."""
    tokenizer, spelled = Tokenizer.from_file(path), spelling_of_bytes()
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    for token in tokenizer.get_added_tokens_decoder().values():
        vocabulary.pop(token.content, None)
    merged = ("".join(pair) for pair in json.loads(tokenizer.to_str())["model"]["merges"])
    if any(vocabulary[word] != i for i, word in enumerate(merged, start=256)):
        raise ValueError(f"the ids of {path} don't follow its merges")
    ranks = {bytes(spelled[c] for c in word): i for word, i in vocabulary.items()}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


class Aligner(dict):
    """Maps parts of texts to the place of their alignment in the lists ``groups``, ``pairs`` and ``times``.

    ``numbers`` has four entries for each place: tokens of both kinds, groups and links.
    """

    def __init__(self, byte_level: str, pieces: str):
        super().__init__()
        self.a = byte_level_encoder(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_bytes = {self.a.encode_single_token(t): t for t in self.a.token_byte_values()}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[1:-1], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode()
                        for i, n in enumerate(names)]
        joined = {c for n in names if len(n) > 1 for c in n if c.isspace()}
        self.whole = re.compile("[" + "".join(map(re.escape, sorted(joined))) + "]" if joined else r"(?!)")
        self.cut = "\n" not in joined
        self.marks = not any(MARKED.match(n) for i, n in enumerate(names)
                             if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i)))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.numbers, self.groups, self.pairs, self.times = array("q"), [], [], []

    def _add(self, text: str, b: list[int]) -> int:
        """Align one text; if the tokens don't spell it, it gets -1 for all numbers."""
        a = self.a.encode_ordinary(text)
        some, others = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        groups, pairs, times = [], [], []
        if b"".join(some) == b"".join(others) == text.encode():
            ends, other_ends = list(accumulate(map(len, some))), list(accumulate(map(len, others)))
            for low, high, first, last in shared_groups(ends, other_ends):
                if high - low == last - first == 1:
                    x, y = a[low], b[first]
                    groups.append(f"{x}|{y}")
                    pairs.append(x << 32 | y)
                    times.append(1)
                    continue
                xs, ys = a[low:high], b[first:last]
                groups.append(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}")
                if len(xs) * len(ys) < 40:  # short lists may name a pair twice
                    pairs += [x << 32 | y for x in xs for y in ys]
                    times += [1] * (len(xs) * len(ys))
                else:
                    those = Counter(ys).items()
                    for x, n in Counter(xs).items():
                        pairs += [x << 32 | y for y, _ in those]
                        times += [n * m for _, m in those]
            self.numbers.extend((len(a), len(b), len(groups), sum(times)))
        else:
            self.numbers.extend((-1, -1, -1, -1))
        self.groups.append(";".join(groups))
        self.pairs.append(array("q", pairs).tobytes())
        self.times.append(array("q", times).tobytes())
        return len(self.groups) - 1

    def _join(self, left: int, right: int) -> int:
        """The alignment of two parts side by side."""
        both = list(zip(self.numbers[4 * left:4 * left + 4], self.numbers[4 * right:4 * right + 4]))
        self.numbers.extend([-1 if min(pair) < 0 else sum(pair) for pair in both])
        self.groups.append(f"{self.groups[left]};{self.groups[right]}")
        self.pairs.append(self.pairs[left] + self.pairs[right])
        self.times.append(self.times[left] + self.times[right])
        return len(self.groups) - 1

    def __missing__(self, part: str) -> int:
        if self.marks and (marked := MARKED.fullmatch(part)):
            self[part] = place = self._join(self[marked[1]], self[marked[2]])
            return place
        # Behind a line end, which is a token by itself, the model adds no space of its own.
        self[part] = place = self._add(part, self.b.encode("\n" + part)[2:])
        return place

    def places(self, text: str | None) -> list[int]:
        """The parts that a text consists of."""
        if not text:
            return []
        if self.cut and not UNCLEAR.search(text) and not self.whole.search(text):
            return list(map(self.__getitem__, PART.findall(" " + text)))
        return [self._add(" " + text, self.b.encode(text))]


@lru_cache(maxsize=2)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key, in order, and the sum of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(keys) else values


def _aligned(chunk: pd.DataFrame, aligner: Aligner, with_groups: bool) -> pd.DataFrame:
    """One row per document of ``chunk``, with its distinct pairs of ids."""
    places = [aligner.places(t) for t in chunk["text"]]
    owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
    part = np.fromiter(chain.from_iterable(places), np.int64, len(owner))
    numbers = np.array(aligner.numbers, dtype=np.int64).reshape(-1, 4)
    spelled = np.bincount(owner, numbers[part, 0] < 0, len(places)) == 0
    owner, part = owner[spelled[owner]], part[spelled[owner]]
    totals = np.stack([np.bincount(owner, numbers[part, i], len(places)) for i in range(4)], axis=1).astype(np.int64)
    groups = [";".join([aligner.groups[p] for p in line]) if good else "" for line, good in zip(places, spelled)]
    # Parts repeat in a document, and parts share pairs: sum up twice.
    used, which = np.unique(part, return_inverse=True)
    seen, often = _sums(owner << 32 | which, np.ones(len(which), dtype=np.int64))
    n_pairs = np.array([len(aligner.pairs[p]) // 8 for p in used], dtype=np.int64)
    codes, distinct = pd.factorize(np.frombuffer(b"".join([aligner.pairs[p] for p in used]), np.int64))
    times = np.frombuffer(b"".join([aligner.times[p] for p in used]), np.int64)
    begin, part = np.cumsum(n_pairs) - n_pairs, seen & 0xFFFFFFFF
    count = n_pairs[part]
    at = np.repeat(begin[part] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    keys, sums = _sums(np.repeat(seen >> 32, count) << 32 | codes[at], times[at] * np.repeat(often, count))
    cuts = np.searchsorted(keys >> 32, np.arange(1, len(places)))
    return pd.DataFrame({
        "row": chunk["row"].to_numpy(), "doc_id": chunk["doc_id"].to_numpy(),
        **{name: totals[:, i] for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
        "groups": pd.Series(groups if with_groups else None, index=range(len(groups)), dtype=object),
        "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
        "pairs": np.split(distinct[keys & 0xFFFFFFFF], cuts), "times": np.split(sums, cuts)})


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, with_groups: bool = False) -> DataFrame:
    """Align each whole text of ``documents`` (doc_id, text) between two tokenizer files.

    Returns per row: the numbers of tokens, groups and links; the groups as text (``a1,a2|b1;...``), if asked for, and its
    checksum; and the distinct linked ids as ``pairs`` (first id times 2^32, plus the second) with the ``times`` they are linked.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            batch["doc_id"] = batch["doc_id"].astype("Int64")
            for _, chunk in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // CHUNK):
                yield _aligned(chunk, aligner, with_groups)
                if len(aligner.groups) > KEPT:
                    aligner.forget()

    return keyed(documents, "doc_id", "text").mapInPandas(run, ALIGNED)


def with_link_counts(aligned: DataFrame, sent: int = SENT) -> DataFrame:
    """Add to stored ``aligned`` documents how common their links are in all of them.

    A link's count is the number of documents that have its pair of ids.  ``count_sum`` adds up the counts of all links;
    ``n_best`` is the number of links that no other link of their first id outdoes.  The ``sent`` most common pairs
    are looked up in every task; others, which few documents have, are joined.
    """
    spark = aligned.sparkSession
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "link-counts")
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    kept = [s.power for s, total in zip(sizes, accumulate(s["count"] for s in sizes)) if total <= sent]
    least = 2 ** min(kept, default=62)
    common = counts.filter(F.col("n") >= least).toPandas().sort_values("pair").to_numpy(dtype=np.int64)
    table = spark.sparkContext.broadcast(common)

    @F.pandas_udf("count_sum long, n_best long, rest array<long>, rest_times array<long>")
    def look_up(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, size = table.value, np.array([len(p) for p in pairs])
        owner = np.repeat(np.arange(len(pairs)), size)
        pair, time = np.concatenate(pairs.to_list()).astype(np.int64), np.concatenate(times.to_list()).astype(np.int64)
        at = np.searchsorted(known[:, 0], pair)
        found = at < len(known)
        found[found] = known[at[found], 0] == pair[found]
        n, best = np.zeros((2, len(pair)), dtype=np.int64)
        n[found], best[found] = known[at[found], 1], known[at[found], 2]
        cuts = np.cumsum(np.bincount(owner[~found], minlength=len(pairs)))[:-1]
        total = np.zeros((len(pairs), 2), dtype=np.int64)
        np.add.at(total, owner, np.stack([n, best], axis=1) * time[:, None])
        return pd.DataFrame({"count_sum": total[:, 0], "n_best": total[:, 1],
                             "rest": np.split(pair[~found], cuts), "rest_times": np.split(time[~found], cuts)})

    out = aligned.withColumn("_common", look_up("pairs", "times"))
    if len(kept) == len(sizes):
        return out.withColumns({"count_sum": F.col("_common.count_sum"), "n_best": F.col("_common.n_best")}).drop("_common")
    out = stored(out, "common-links")
    rare = (out.select("row", F.explode(F.arrays_zip("_common.rest", "_common.rest_times")).alias("link"))
            .select("row", F.col("link.rest").alias("pair"), F.col("link.rest_times").alias("times"))
            .join(counts.filter(F.col("n") < least), "pair").groupBy("row")
            .agg(F.sum(F.col("n") * F.col("times")).alias("_n"), F.sum(F.col("best") * F.col("times")).alias("_best")))
    return out.join(rare, "row", "left").withColumns({
        "count_sum": F.col("_common.count_sum") + F.coalesce("_n", F.lit(0)),
        "n_best": F.col("_common.n_best") + F.coalesce("_best", F.lit(0))}).drop("_common", "_n", "_best")
