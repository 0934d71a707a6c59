"""Find benchmark passages in training documents, and take them out.

A benchmark item is looked for by its windows: every ten words in a row, or all words of a
shorter item.  The windows are hashed and sent to every machine; documents are scanned once, each
word window is looked up by its hash, and a match counts only if its words are the same.

What is sent is bounded: a benchmark of more than ``part_bytes`` is cut into parts, items longer than a part
included, and the documents are scanned once for each part.

Words are runs of letters, digits and characters outside ASCII; A-Z equal a-z.  Null and empty texts have no words.
Repeated rows are judged each; items that share an id count as one, and items without an id are found but not named.
An empty benchmark is found nowhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.rows import running_total, stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
PIECE, CHUNK, KEPT = 50_000, 4 << 20, 10_000  # words of an item, characters of documents, lists of names
FOUND = "n_words long, n_hit long, runs array<int>, items array<string>, kept string"


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def _hashes(ids: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of the ``length`` ids from each position on."""
    out = np.zeros(max(len(ids) - length + 1, 0), dtype=np.uint64)
    for i in range(length):
        out = (out + ids[i:i + len(out)].astype(np.uint64)) * np.uint64(base)
    return out


class _Windows:
    """All windows of one length, found by hash and confirmed by their word ids."""

    def __init__(self, rows: np.ndarray, items: np.ndarray):
        self.rows, which = np.unique(rows, axis=0, return_inverse=True)
        self.length, base = rows.shape[1], 0x9E3779B97F4A7C15
        while True:
            hashes = np.concatenate([_hashes(r, self.length, base) for r in self.rows])
            if len(np.unique(hashes)) == len(hashes):
                break
            base = (base * 0xD1342543DE82EF95 + 2) % 2 ** 64 | 1
        order = np.argsort(hashes)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.base, self.hashes, self.rows = base, hashes[order], self.rows[order]
        pairs = np.unique(np.stack([place[which.ravel()], items], axis=1), axis=0)
        self.items, self.cuts = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(order) + 1))
        self.shift = np.uint64(64 - max(10, len(order).bit_length() + 4))
        self.seen = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.seen[self.hashes >> self.shift] = True

    def items_of(self, window: int) -> np.ndarray:
        return self.items[self.cuts[window]:self.cuts[window + 1]]

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start in ``ids``, and which."""
        hashes = _hashes(ids, self.length, self.base)
        at = np.flatnonzero(self.seen[hashes >> self.shift])
        which = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        at, which = at[self.hashes[which] == hashes[at]], which[self.hashes[which] == hashes[at]]
        same = (ids[at[:, None] + np.arange(self.length)] == self.rows[which]).all(axis=1)
        return at[same], which[same]


class WindowIndex:
    """The windows of some benchmark texts, given as (item id, normalised text)."""

    def __init__(self, texts: list[tuple[str | None, str]], length: int):
        self.names = [name for name, _ in texts]
        self.ids: dict[bytes, int] = {}
        rows: dict[int, list[np.ndarray]] = {}
        items: dict[int, list[np.ndarray]] = {}
        for item, (_, text) in enumerate(texts):
            ids = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)], dtype=np.int32)
            if len(ids):
                windows = np.lib.stride_tricks.sliding_window_view(ids, min(length, len(ids)))
                rows.setdefault(windows.shape[1], []).append(windows)
                items.setdefault(windows.shape[1], []).append(np.full(len(windows), item))
        self.windows = [_Windows(np.concatenate(rows[n]), np.concatenate(items[n])) for n in rows]
        self.known: dict[bytes, list[str]] = {}

    def named(self, found: np.ndarray) -> list[str]:
        """The ids of the items that have any of the given windows (kind, window)."""
        names = self.known.get(found.tobytes())
        if names is None:
            items = [self.windows[kind].items_of(i) for kind, i in found]
            names = sorted({self.names[i] for i in np.unique(np.concatenate(items))} - {None})
            if len(self.known) >= KEPT:
                self.known.clear()
            self.known[found.tobytes()] = names
        return names

    def scan(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        """For each text: its number of words, which of them are hit, and the items found."""
        words = [words_of(t) for t in texts]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        begin = np.cumsum(sizes + 1) - sizes - 1  # an unknown word keeps windows inside their text
        ids = np.zeros(int((sizes + 1).sum()), dtype=np.int32)
        known = self.ids.get
        for start, line in zip(begin, words):
            ids[start:start + len(line)] = [known(w, 0) for w in line]
        edge, found = np.zeros(len(ids) + 1, dtype=np.int32), [np.empty((0, 3), dtype=np.int64)]
        for kind, windows in enumerate(self.windows):
            at, which = windows.find(ids)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + windows.length, -1)
            owner = np.searchsorted(begin, at, side="right") - 1
            found.append(np.stack([owner, np.full(len(at), kind), which], axis=1))
        hit = np.cumsum(edge[:-1]) > 0
        pairs = np.unique(np.concatenate(found), axis=0)
        cuts = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))
        for i, (start, size) in enumerate(zip(begin, sizes)):
            some = pairs[cuts[i]:cuts[i + 1], 1:]
            yield int(size), hit[start:start + size], self.named(some) if len(some) else []


def _runs(hit: np.ndarray) -> np.ndarray:
    """The first and last place of every run of true values, in turn."""
    change = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    change[1::2] -= 1
    return change.astype(np.int32)


def _without(text: str, runs: np.ndarray) -> str:
    """``text`` without the words of ``runs`` and what stands between them."""
    spans = [m.span() for m in WORD.finditer(text)]
    ends = [0, *[spans[w][i % 2] for i, w in enumerate(runs)], len(text)]
    return "".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))


def _parts(benchmark: DataFrame, length: int, part_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's (item id, text) by parts of bounded size; long items are cut so that windows stay whole."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch["name"], batch["text"]):
                words = words_of(text)
                for i in range(0, max(len(words) - length + 1, min(len(words), 1)), PIECE):
                    yield pd.DataFrame({"name": [name], "text": [
                        b" ".join(words[i:i + PIECE + length - 1]).decode("utf-8", "replace")]})

    cut = stored(benchmark.select(F.col("item_id").cast("string").alias("name"), "text")
                 .mapInPandas(pieces, "name string, text string")
                 .withColumn("row", F.monotonically_increasing_id()), "benchmark-pieces")
    sized = cut.withColumns({"all": F.lit(0), "size": F.octet_length("text").cast("long")})
    placed = running_total(sized, "all", "size", F.shiftright("row", 33), "row").withColumn(
        "part", F.floor(F.col("before") / part_bytes))
    last = placed.agg(F.coalesce(F.max("part"), F.lit(0))).first()[0]
    for part in range(last + 1):
        yield [(r.name, r.text) for r in placed.filter(F.col("part") == part).select("name", "text").collect()]


def find_benchmark(documents: DataFrame, benchmark: DataFrame, length: int = 10,
                   part_bytes: int = 8 << 20, name: str = "found") -> DataFrame:
    """All columns of ``documents`` (text) and the struct ``name``, which replaces a column of that name.

    It has ``n_words``; ``n_hit``, how many of them are hit; ``runs``, the first and last word of each stretch that ``benchmark`` (item_id, text) has
    too, in turn; ``items``, the ids found; and ``kept``, the text without those stretches (null if there are none).
    """
    spark = documents.sparkSession
    nothing = F.struct(F.lit(None).cast("array<int>").alias("runs"), F.lit(None).cast("array<string>").alias("items"))
    out = documents.withColumn(name, nothing)
    for number, part in enumerate(_parts(benchmark, length, part_bytes)):
        index = spark.sparkContext.broadcast(WindowIndex(part, length))

        @F.pandas_udf(FOUND)
        def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            windows = index.value
            for texts, runs, items in batches:
                rows, ends = [], texts.str.len().fillna(0).cumsum().to_numpy() // CHUNK
                for _, chunk in texts.groupby(ends):
                    at = chunk.index
                    for text, old, names, (size, hit, new) in zip(chunk, runs[at], items[at], windows.scan(list(chunk))):
                        for a, b in np.reshape(old if old is not None else [], (-1, 2)).astype(int):
                            hit[a:b + 1] = True
                        if names is not None and len(names):
                            new = sorted({*new, *names})
                        spans = _runs(hit)
                        rows.append((size, int(hit.sum()), spans, new, _without(text, spans) if len(spans) else None))
                yield pd.DataFrame(rows, columns=["n_words", "n_hit", "runs", "items", "kept"])

        if number:
            out = stored(out, "benchmark-hits")
        out = out.withColumn(name, scan("text", f"{name}.runs", f"{name}.items"))
    return out


def without_benchmark(documents: DataFrame, benchmark: DataFrame, whole: bool = False, **options) -> DataFrame:
    """``documents`` without the stretches found in ``benchmark``, or, with ``whole``, without such documents."""
    found = find_benchmark(documents, benchmark, name="_found", **options)
    if whole:
        found = found.filter("_found.n_hit = 0")
    return found.withColumn("text", F.coalesce("_found.kept", "text")).select(*documents.columns)
