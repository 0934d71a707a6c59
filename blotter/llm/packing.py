"""Pack documents into fixed-length token sequences by column generation.

Documents longer than a sequence first fill whole sequences.  What remains of each
document is shorter than a sequence, and how many remainders there are of each length is a
cutting-stock problem of at most ``capacity - 1`` lengths, whatever the number of
documents.  A linear program chooses how often to use each pattern of lengths; a
knapsack over the program's prices finds the next pattern worth adding.  The
patterns are rounded down to whole sequences and handed to the documents by their rank
within their length.  The few remainders that rounding leaves over are laid end to end and
cut at sequence borders, so only the very last sequence can have padding to speak of.

Null and empty texts are a single end token.  Repeated rows are packed each on their own.
An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.rows import keyed, running_total, shuffled, stored
from blotter.llm.tokens import text_encoder

ID_BYTES = 4


def _knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of ``lengths`` (ascending) that fits into ``capacity``."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room], n = best[room - 1], fitting[room]
        if n:
            value = best[room - lengths[:n]] + prices[:n]
            i = int(value.argmax())
            if value[i] > best[room]:
                best[room], choice[room] = value[i], i
    pattern, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= lengths[choice[room]]
    return pattern


def _greedy_start(lengths: np.ndarray, demand: np.ndarray, capacity: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns to start from (columns), the inverse of their matrix, and how often each is used.

    Patterns are filled longest first.  Each is used until one of its lengths runs out; it
    takes that length's column, and later patterns leave the length out.  That keeps the
    matrix triangular, so its inverse is built along the way.
    """
    left, open_ = demand.copy(), np.ones(len(lengths), dtype=bool)
    patterns, inverse = np.eye(len(lengths)), np.eye(len(lengths))
    used = np.zeros(len(lengths))
    for _ in lengths:
        column, room, i = np.zeros(len(lengths)), capacity, int(np.flatnonzero(open_)[-1])
        while i >= 0:
            if open_[i] and (left[i] > 0 or room == capacity) and lengths[i] <= room:
                column[i] = min(room // lengths[i], max(1, int(left[i])))
                room -= int(column[i]) * lengths[i]
            i = min(i, int(np.searchsorted(lengths, room, side="right"))) - 1
        inside = np.flatnonzero(column)
        out = inside[(left[inside] / column[inside]).argmin()]
        used[out] = left[out] / column[out]
        left = np.maximum(left - column * used[out], 0)
        left[out], open_[out], patterns[:, out] = 0, False, column
        pivot = inverse[out] / column[out]
        inverse[inside] -= column[inside, None] * pivot
        inverse[out] = pivot
    return patterns, inverse, used


def packing_patterns(counts: dict[int, int], capacity: int, gap: float = 1e-4,
                     rounds: int = 200) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern: (copies, {length: pieces in one copy}).

    Patterns are added until none is worth more than ``1 + gap`` sequences at the program's prices, which
    puts its solution within ``gap`` of the optimum, or until there are ``rounds`` new ones; stopping
    early may cost some padding, but no piece.  It is rounded down, so the
    patterns never use more pieces of a length than ``counts`` has.
    """
    lengths = np.array(sorted(n for n, c in counts.items() if c > 0), dtype=int)
    if not len(lengths):
        return []
    demand = np.array([counts[int(n)] for n in lengths], dtype=float)
    uneven = demand * (1 + 1e-3 * np.random.default_rng(0).random(len(demand)))  # no ties
    patterns, inverse, used = _greedy_start(lengths, uneven, capacity)
    fair = lengths / capacity  # the prices if every sequence were full
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        for pull in (0.9, 0.5, 0.0):  # prices swing wildly unless pulled towards fair ones
            column = _knapsack(pull * fair + (1 - pull) * prices, lengths, capacity)
            if (prices * column).sum() > 1 + gap:
                break
        else:
            break
        change = (inverse * column).sum(axis=1)
        ratio = np.where(change > 1e-7, used / np.where(change > 1e-7, change, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        used -= step * change
        used[leaves] = step
        pivot = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, pivot)
        inverse[leaves] = pivot
        patterns[:, leaves] = column
    left, out = demand.copy(), []
    for j in np.argsort(used % 1)[::-1]:
        column = patterns[:, j]
        copies = int(max(0, min(np.floor(used[j] + 1e-6), (left[column > 0] // column[column > 0]).min())))
        left -= copies * column
        out.append([copies, column])
    for use in out:  # one more copy of a pattern where enough pieces are left for it
        if (left >= use[1]).all():
            left -= use[1]
            use[0] += 1
    return [(c, {int(n): int(k) for n, k in zip(lengths, column) if k})
            for c, column in out if c]


def _placements(counts: dict[int, int], capacity: int) -> tuple[list[tuple], int]:
    """Where the pieces of each length go, by rank, and the number of sequences they take.

    Rows are (tail, from_rank, to_rank, per_copy, sequence, offset).  Rows with
    ``per_copy`` 0 are laid end to end; ``offset`` is then a position in that line.
    """
    rows, sequence, given = [], 0, dict.fromkeys(counts, 0)
    for copies, pattern in packing_patterns(counts, capacity):
        offset = 0
        for length, n in pattern.items():
            rows.append((length, given[length], given[length] + copies * n, n, sequence, offset))
            given[length] += copies * n
            offset += length * n
        sequence += copies
    line = 0
    for length, n in sorted(counts.items()):
        if n > given[length]:
            rows.append((length, given[length], n, 0, sequence, line))
            line += length * (n - given[length])
    return rows, sequence + -(-line // capacity)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode ``documents`` (row, doc_id, text) and cut off what fills whole sequences.

    Gives the checksums of the full pieces and the ids of the rest as bytes.
    """
    end, size = np.array([end_id], dtype="<u4").tobytes(), capacity * ID_BYTES

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            ids = [encoder.encode(text) + end for text in batch["text"]]
            full = [len(x) // size for x in ids]
            yield pd.DataFrame({
                "row": batch["row"], "doc_id": batch["doc_id"].astype("Int64"),
                "doc_tokens": [len(x) // ID_BYTES for x in ids], "n_full": full,
                "full_crc32": [[zlib.crc32(x[i * size:(i + 1) * size]) for i in range(n)]
                               for x, n in zip(ids, full)],
                "tail": [len(x) // ID_BYTES - n * capacity for x, n in zip(ids, full)],
                "tail_ids": [x[n * size:] for x, n in zip(ids, full)]})

    return documents.mapInPandas(
        encode, "row long, doc_id long, doc_tokens long, n_full long, full_crc32 array<long>, "
                "tail long, tail_ids binary")


def pack(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).
    """
    spark = documents.sparkSession
    pieces = stored(token_pieces(keyed(documents, "doc_id", "text"), tokenizer, capacity, end_id),
                    "pieces")
    tails = pieces.filter("tail > 0")
    counts = {r["tail"]: r["count"] for r in tails.groupBy("tail").count().collect()}
    rows, n_sequences = _placements(counts, capacity)
    places = spark.createDataFrame(rows, "tail long, from_rank long, to_rank long, "
                                         "per_copy long, sequence long, place long")
    ranked = running_total(tails.select("row", "tail", F.lit(1).alias("one")), "tail", "one",
                           shuffled("row", 5), "row", "rank").drop("one")
    nth = F.col("rank") - F.col("from_rank")
    copy, slot = F.floor(nth / F.col("per_copy")), nth % F.col("per_copy")
    line = F.col("place") + nth * F.col("tail")
    inside = line % capacity
    first = F.least(F.col("tail"), capacity - inside)
    part = "struct<cut: long, length: long, sequence_id: long, offset: long>"
    in_pattern = F.array(F.struct(F.lit(0), F.col("tail"), F.col("sequence") + copy,
                                  F.col("place") + slot * F.col("tail")).cast(part))
    in_line = F.array(
        F.struct(F.lit(0), first, F.col("sequence") + F.floor(line / capacity), inside).cast(part),
        F.struct(first, F.col("tail") - first, F.col("sequence") + F.floor(line / capacity) + 1,
                 F.lit(0)).cast(part))
    placed = (ranked.join(F.broadcast(places), "tail")
              .filter("rank >= from_rank and rank < to_rank")
              .select("row", F.explode(F.when(F.col("per_copy") > 0, in_pattern)
                                       .otherwise(in_line)).alias("p"))
              .filter("p.length > 0").select("row", "p.*"))
    ids = F.substring("tail_ids", (F.col("cut") * ID_BYTES + 1).cast("int"),
                      (F.col("length") * ID_BYTES).cast("int"))
    short = tails.join(placed, "row").select(
        "doc_id", (F.col("n_full") * capacity + F.col("cut")).alias("start"), "length",
        F.crc32(ids).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
    full = running_total(pieces.filter("n_full > 0").drop("tail_ids").withColumn("all", F.lit(0)),
                         "all", "n_full", shuffled("row", 5), "row")
    full = full.select("doc_id", "doc_tokens", "before", F.posexplode("full_crc32")).select(
        "doc_id", (F.col("pos") * capacity).cast("long").alias("start"),
        F.lit(capacity).cast("long").alias("length"), F.col("col").alias("ids_crc32"), "doc_tokens",
        (F.col("before") + F.col("pos") + n_sequences).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return short.unionByName(full)
