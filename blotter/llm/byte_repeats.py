"""Remove text that already stands in an earlier document, by longest previous factors.

A position's longest previous factor is the longest string starting there that also starts in an
earlier document.  Among the suffixes in order, the earlier match is the nearest neighbour of a
smaller document; with ties in document order, that is the head of the run of suffixes sharing
``least`` bytes.  Every string of ``least`` bytes whose factor is that long is removed where it stands.

No machine ever sorts all suffixes.  In each string of ``least`` bytes, the short substring with the
lowest hash is its anchor: equal strings have equal anchors, so they meet when text is dealt out by
anchor.  Anchors found in one document only are dropped first.  The rest are sent with the
text around them, and suffixes are sorted among texts that share an anchor.  Equal stretches seen by
one task are settled there, so a passage in a third of all documents stays cheap.  Where very many different
texts share an anchor, their strings are dealt out again by a hash of each, and the smallest document is counted.

Documents are ordered by doc_id, null last.  Rows with equal ids don't count as earlier than each other.
Later copies of a whole text are settled by its checksum.  Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.groups import whole_groups
from blotter.llm.rows import bucketed, keyed, stored

ANCHOR, CHUNK, SEVERAL = 20, 1 << 21, -1
LARGE = 20_000  # texts of one anchor that a task compares by itself
SENT = 1_000_000  # anchors sent to every machine
LAST = np.iinfo(np.int64).max


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` (16 + 4) bytes starting at each position."""
    base, four, out, size = 0x9E3779B97F4A7C15, None, data.astype(np.uint64) + np.uint64(1), 1
    while size < 16:
        out = out[:-size] * np.uint64(base) + out[size:]
        base, size = base * base % 2 ** 64, size * 2
        if size == 4:
            four, shift = out, np.uint64(base)
    out = out[:-4] * shift + four[16:]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(32)


def anchors(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of ``least`` bytes in a text: (hash, first start, last start)."""
    found = []
    for begin in range(0, len(text) - least + 1, CHUNK):
        hashes = _hashes(np.frombuffer(text, np.uint8, min(len(text) - begin, CHUNK + least - 1), begin))
        place = np.uint64((1 << 22) - 1)
        lowest, size, width = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1, least - ANCHOR + 1
        while 2 * size <= width:
            lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
        if size < width:
            lowest = np.minimum(lowest[:size - width], lowest[width - size:])
        at = (lowest & place).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.append(first[1:], len(at)) - 1
        found.append((hashes[at[first]].view(np.int64), first + begin, last + begin))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _short(hashes: np.ndarray) -> np.ndarray:
    """Half of each hash: with its bucket enough to find shared anchors, as texts are compared later."""
    return (hashes >> 32).astype(np.int32)


def _anchors_by_bucket(buckets: int, least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [np.unique(anchors(text, least)[0]) for text in batch["text"]]
            hashes = np.concatenate(each)
            rows = np.repeat(batch["row"].to_numpy(), [len(x) for x in each])
            order = np.argsort(hashes, kind="stable")
            hashes, rows = hashes[order], rows[order]
            head = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
            alone = head & np.append(head[1:], True)[:len(hashes)]
            several = head & ~alone
            for known, h, r in ((True, hashes[~alone], rows[~alone]),
                                (False, np.concatenate([hashes[alone], hashes[several]]),
                                 np.concatenate([rows[alone], np.full(several.sum(), SEVERAL)]))):
                bucket = (h % buckets).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                full = np.flatnonzero(np.diff(cuts))
                parts = [order[cuts[b]:cuts[b + 1]] for b in full]
                yield pd.DataFrame({"bucket": full, "known": known,
                                    "hashes": [_short(h[p]).tobytes() for p in parts],
                                    "rows": [r[p].tobytes() for p in parts]})
    return run


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """The anchors of one bucket that stand in more than one document, by document."""
    def joined(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(part["hashes"]), np.int32),
                np.frombuffer(b"".join(part["rows"]), np.int64))

    known, row_of_known = joined(group[group["known"]])
    hashes, rows = joined(group[~group["known"]])
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated = (counts[which] > 1) & (rows != SEVERAL)
    return pd.DataFrame({"row": np.concatenate([row_of_known, rows[repeated]]),
                         "anchor": np.concatenate([known, hashes[repeated]])})


def _earlier(texts: list[bytes], docs: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Stretches (text, from, to) of distinct ``texts`` that an earlier document has too."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    count = sizes - least + 1
    owner = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, least)[begin[owner] + start]
    suffixes = np.ascontiguousarray(suffixes).view(f"S{least}").ravel()
    order = np.argsort(docs[owner], kind="stable")
    order = order[np.argsort(suffixes[order], kind="stable")]
    heads = np.concatenate([[True], suffixes[order][1:] != suffixes[order][:-1]])
    head = order[np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))]
    again = np.zeros(len(owner), dtype=bool)
    again[order] = docs[owner[head]] < docs[owner[order]]
    hit = np.flatnonzero(again)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)])[:len(hit)])
    return [(int(owner[hit[a]]), int(start[hit[a]]), int(start[hit[b]]) + least)
            for a, b in zip(new, np.append(new[1:], len(hit)) - 1)]


def _settle(found: pd.DataFrame, least: int, final: bool) -> tuple[list[tuple], list[int]]:
    """Stretches of later copies (row, from, to), and the places of the first copies.

    ``found`` has (anchor, doc, row, start, around).  With ``final``, texts that differ
    but share an anchor are compared as well.
    """
    columns = [found[c].tolist() for c in ("anchor", "doc", "row", "start", "around")]
    first: dict[bytes, int] = {}
    for doc, text in zip(columns[1], columns[4]):
        if first.get(text, LAST) >= doc:
            first[text] = doc
    cover, keep, by_anchor = [], [], {}
    for i, (anchor, doc, row, start, text) in enumerate(zip(*columns)):
        if doc > first[text]:
            cover.append((row, start, start + len(text)))
        else:
            keep.append(i)
            by_anchor.setdefault(anchor, {}).setdefault(text, []).append((row, start))
    if final:
        for places in by_anchor.values():
            if len(places) > 1:
                texts = list(places)
                for t, a, b in _earlier(texts, np.array([first[t] for t in texts]), least):
                    cover += [(row, start + a, start + b) for row, start in places[texts[t]]]
    return cover, keep


def _by_size(sent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``sent`` whose anchors have few enough texts for one task, and the others."""
    large = stored(sent.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > LARGE).drop("n"), "large-anchors")
    if large.count() <= SENT:
        large = F.broadcast(large)
    return sent.join(large, "anchor", "left_anti"), sent.join(large, "anchor", "left_semi")


def _spread(found: DataFrame, least: int) -> DataFrame:
    """Strings of ``found`` (doc, row, start, around) that an earlier document has too: (row, from, to)."""
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([
                (xxhash.xxh3_128_digest(text[i:i + least]), doc, row, start + i)
                for doc, row, start, text in zip(batch["doc"], batch["row"], batch["start"], batch["around"])
                for i in range(len(text) - least + 1)], columns=["string", "doc", "row", "from"])

    each = found.mapInPandas(strings, "string binary, doc long, row long, from long")
    firsts = each.groupBy("string").agg(F.min("doc").alias("first"))
    return each.join(firsts, "string").filter("doc > first").select(
        "row", "from", (F.col("from") + least).alias("to"))


def repeated_bytes(texts: DataFrame, least: int) -> DataFrame:
    """Where ``texts`` (row, doc, text as bytes) repeat an earlier one: (row, cover)."""
    spark = texts.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = (texts.select("row", "text").mapInPandas(
        _anchors_by_bucket(buckets, least), "bucket long, known boolean, hashes binary, rows binary")
        .groupBy("bucket").applyInPandas(lambda g: _shared(g), "row long, anchor int")
        .groupBy("row").agg(F.collect_set("anchor").alias("shared")))
    fields = "anchor long, doc long, row long, start long, around binary, known boolean"

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, doc, text, wanted in zip(batch["row"], batch["doc"], batch["text"], batch["shared"]):
                hashes, first, last = anchors(text, least)
                for i in np.flatnonzero(np.isin(_short(hashes), wanted)).tolist():
                    out.append((int(hashes[i]), doc, row, int(first[i]), text[first[i]:last[i] + least]))
            found = pd.DataFrame(out, columns=["anchor", "doc", "row", "start", "around"])
            cover, keep = _settle(found, least, final=False)
            yield found.iloc[keep].assign(known=False)
            yield pd.DataFrame([(b, 0, r, a, b"", True) for r, a, b in cover], columns=[*found.columns, "known"])

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in whole_groups(batches, "anchor"):
            yield pd.DataFrame(_settle(found, least, final=True)[0], columns=["row", "from", "to"])

    sent = stored(texts.join(shared, "row").select("row", "doc", "text", "shared").mapInPandas(around, fields),
                  "shared-passages")
    done = sent.filter("known").select("row", F.col("start").alias("from"), F.col("anchor").alias("to"))
    small, large = _by_size(sent.filter("not known"))
    return (small.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(settle, "row long, from long, to long").union(_spread(large, least)).union(done)
            .groupBy("row").agg(F.collect_list(F.struct("from", "to")).alias("cover")))


def remove_repeats(documents: DataFrame, least: int = 50) -> DataFrame:
    """What is left of each of ``documents`` (doc_id, text) without strings of an earlier one.

    One row per document: (row, doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept); ``kept`` holds the
    remaining bytes of texts that lost a part, and is null where all or nothing is left.
    """
    rows = keyed(documents, "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    doc = F.coalesce("doc_id", F.lit(int(LAST)))
    rows = bucketed(rows.select("row", "doc_id", doc.alias("doc"), F.octet_length("text").cast("long").alias("n_bytes"),
                              F.sha2("text", 256).alias("sum"), "text"), "row", "numbered_texts")
    sums = rows.drop("text")
    firsts = sums.groupBy("sum").agg(F.min(F.struct("doc", "row")).alias("first"))
    alone = sums.join(firsts, "sum").filter("row = first.row and n_bytes >= " + str(least)).select("row", "doc")
    texts = rows.select("row", "text").join(alone, "row")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text, cover in zip(batch["row"], batch["text"], batch["cover"]):
                edge = np.zeros(len(text) + 1, dtype=np.int64)
                spans = np.array([(c["from"], c["to"]) for c in cover])
                np.add.at(edge, spans[:, 0], 1)
                np.add.at(edge, spans[:, 1], -1)
                gone = np.cumsum(edge[:-1]) > 0
                left = np.frombuffer(text, np.uint8)[~gone].tobytes()
                n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((row, int(gone.sum()), n_spans, hashlib.sha256(left).hexdigest(), left))
            yield pd.DataFrame(out, columns=["row", "n_removed", "n_spans", "kept_sha256", "kept"])

    cuts = texts.join(repeated_bytes(texts, least), "row").select("row", "text", "cover").mapInPandas(
        cut, "row long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    found = sums.join(firsts, "sum").join(cuts.withColumnRenamed("row", "_row"), F.col("first.row") == F.col("_row"), "left")
    whole = (F.col("doc") > F.col("first.doc")) & (F.col("n_bytes") >= least)
    return found.select(
        "row", "doc_id", "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "sum"))
        .alias("kept_sha256"), F.when(~whole, F.col("kept")).alias("kept"))
