"""Near-duplicate documents by SimHash and anchor-point covering.

Of two fingerprints that differ in at most three bits, one half differs in at most one.  The
anchors are the words of the Hamming code over 31 bits of a half: every half lies
within one bit (the covering radius) of an anchor.  Each fingerprint goes to all
anchors within the radius plus the bits a half may differ in, so two linked
fingerprints meet at the anchor next to either.  At an anchor, all bits are compared.

Documents with the same fingerprint are one node.  Documents without words have
fingerprint zero and are linked like any other.  Rows with repeated ids are
documents of their own; null ids come last when a component is named.

Tables of fingerprints and groups grow with the documents, so joins shuffle them
instead of sending them to all machines through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.groups import components, merge, tiles, whole_groups
from blotter.llm.rows import keyed, stored

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
CODE_BITS = 31
TILE = 4096


def fingerprint(text: str | None, shingle_words: int, seed: int) -> int:
    """The SimHash of one whole text over its word shingles, as an unsigned integer."""
    words = WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 100_000):
        cuts = zip(starts[i:min(n, i + 100_000)].tolist(), last[i:i + 100_000].tolist())
        hashes = np.array([digest(line[a:b], seed) for a, b in cuts], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def _steps_to_anchors(radius: int) -> list[np.ndarray]:
    """For each syndrome, the bits to flip to reach all anchors within ``radius`` (1 or 2)."""
    steps = []
    for syndrome in range(CODE_BITS + 1):
        flips = [0] if syndrome == 0 else [1 << (syndrome - 1)]
        if syndrome and radius > 1:
            flips += [1 << (i - 1) | 1 << ((i ^ syndrome) - 1) for i in range(1, CODE_BITS + 1)
                      if i < i ^ syndrome]
        steps.append(np.array(flips, dtype=np.int64))
    return steps


def anchors(prints: np.ndarray, halves_differ: int) -> tuple[np.ndarray, np.ndarray]:
    """All anchors near each fingerprint: (position in ``prints``, anchor), both halves."""
    steps = _steps_to_anchors(1 + halves_differ)
    where, found = [], []
    for half in (0, 1):
        word = (prints >> np.uint64(32 * half)).astype(np.int64) & ((1 << CODE_BITS) - 1)
        syndrome = np.zeros(len(word), dtype=np.int64)
        for bit in range(CODE_BITS):
            syndrome ^= ((word >> bit) & 1) * (bit + 1)
        for s, flips in enumerate(steps):
            at = np.flatnonzero(syndrome == s)
            where.append(np.repeat(at, len(flips)))
            found.append((word[at][:, None] ^ flips).ravel() | half << CODE_BITS)
    return np.concatenate(where), np.concatenate(found)


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (print) that differ in few enough bits."""
    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy()
            where, anchor = anchors(values.view(np.uint64), max_bits // 2)
            yield pd.DataFrame({"anchor": anchor, "print": values[where]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "tile"):
            tile, value = group["tile"].to_numpy(), group["print"].to_numpy()
            label, step, at = np.arange(len(value)), 1, np.arange(len(value) - 1)
            while len(at):
                at = at[tile[at] == tile[at + step]]
                near = at[np.bitwise_count((value[at] ^ value[at + step]).view(np.uint64)) <= max_bits]
                merge(label, near, near + step)
                step += 1
                at = at[at + step < len(value)]
            linked = label != np.arange(len(value))
            yield pd.DataFrame({"a": value[linked], "b": value[label[linked]]})

    near = prints.mapInPandas(replicate, "anchor long, print long")
    return (tiles(near, "anchor", "print", TILE).select("tile", "print").repartition("tile")
            .sortWithinPartitions("tile").mapInPandas(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    seed: int = 42) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose fingerprints are linked by few differing bits.

    ``max_bits`` is at most 3.  One row per document: (row, doc_id, fingerprint,
    component_id, kept); the document with the smallest id of a component is kept.
    """
    return _groups(keyed(documents, "doc_id", "text"), shingle_words, max_bits, seed)


def _groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """``near_duplicates`` of documents that have their ``row`` already; other columns, all long, follow."""
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors within two bits cover differences of at most 3 bits")
    own = [c for c in documents.columns if c not in ("row", "doc_id", "text")]

    def prints_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fingerprint(t, shingle_words, seed) for t in batch["text"]]
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"].astype("Int64"),
                                "print": np.array(found, dtype=np.uint64).view(np.int64), **{c: batch[c] for c in own}})

    rows = stored(documents.mapInPandas(prints_of, ", ".join(f"{c} long" for c in ("row", "doc_id", "print", *own))),
                  "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    prints = rows.groupBy("print").agg(first)
    found = components(_links(prints.select("print"), max_bits))
    prints = (prints.join(found.withColumnRenamed("node", "print").hint("merge"), "print", "left")
              .withColumn("component", F.coalesce("component", "print")))
    lowest = prints.groupBy("component").agg(F.min("first").alias("lowest"))
    named = prints.select("print", "component").join(lowest.hint("merge"), "component").drop("component")
    return rows.join(named.hint("merge"), "print").select(
        "row", "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("lowest.doc_id").alias("component_id"),
        (F.col("row") == F.col("lowest.row")).alias("kept"), *own)


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """``documents`` in their own columns, one of each group of near-duplicates.

    They are read twice, so store them first if they cost much or differ from read to read.  Rows are found again by
    what they hold, which takes no second copy of the texts; of equal rows, any is as good as the other.  The result is
    dealt out and sorted by the rows' places in the input, as a later seeded draw depends on the order.
    """
    plain = [c for c, kind in documents.dtypes if "<" not in kind]
    held = [*plain, *map(F.isnull, plain)]  # hashes pass over nulls, so they don't tell which column has one
    named = documents.withColumns({"_name": F.xxhash64(*held), "_check": F.hash(*held).cast("long")})
    kept = _groups(keyed(named, "doc_id", "text", "_name", "_check"), **options).filter("kept")
    once = F.row_number().over(Window.partitionBy("_name", "_check").orderBy("_name"))
    return (named.withColumn("_nth", once).filter("_nth = 1")
            .join(kept.select("_name", "_check", F.col("row").alias("_row")).hint("merge"), ["_name", "_check"])
            .repartition("_row").sortWithinPartitions("_row").select(*documents.columns))
