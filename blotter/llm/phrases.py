"""Mine phrases whose words stand together more often than chance, by dynamic itemset counting.

The texts are dealt out to shards, and the shards are scanned in turn, again and again.  One scan counts
phrases of all lengths at once.  A phrase joins in as soon as both phrases it holds, without its last and without its
first word, have been seen ``least`` times, and is done after one full cycle.  Scanning ends when no phrase is left to count.

Words are cut and numbered once, and the scans read the stored numbers.  They count in a table of hash values, whose size is fixed however large the corpus is.  Phrases that share a
value may seem frequent, but no frequent phrase is missed.  A last scan counts the phrases that are left exactly, so
rare phrases, by far the most, are never sent anywhere.

A text is cut into pieces at ``. , ; : ! ?`` and line ends, and a piece into words at blanks and tabs; A-Z count as a-z.
Languages are counted apart; null is ``und``.  Null and empty texts have no words, and repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.rows import stored
from blotter.session import new_work_dir

BREAK = b"\xff"  # stands in no UTF-8 text
PLAIN = bytes(range(256)).lower().translate(bytes.maketrans(b".,;:!?\n\x0b\f\r\t", BREAK * 10 + b" "))
CHUNK, NEVER, BASE = 6 << 20, 255, np.uint64(0x9E3779B97F4A7C15)
HELD = 500_000  # phrases a task adds up before it passes them on
BLOCKS, BLOCK = "block long, counts binary", 1 << 18


def _slots(hashes: np.ndarray, table: np.ndarray, last: bool) -> np.ndarray:
    """The place of each hash in the table, whose upper half is for phrases that no other extends."""
    half = len(table) // 2
    return ((hashes ^ hashes >> np.uint64(31)) * BASE >> np.uint64(65 - half.bit_length())).astype(np.int64) + last * half


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut texts into words: a row for every few million bytes of a language, with its different words and their places."""
    waiting: dict[str, list[bytes]] = {}
    size: Counter[str] = Counter()

    def cut(lang: str) -> pd.DataFrame:
        words = BREAK.join(waiting.pop(lang)).translate(PLAIN).replace(BREAK, b" " + BREAK + b" ").split()
        places, distinct = pd.factorize(np.array(words, dtype=object))
        return pd.DataFrame({"lang": [lang], "words": [b" ".join(distinct)], "places": [places.astype(np.int32).tobytes()]})

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            waiting.setdefault(lang, []).append(text.encode())
            size[lang] += len(text) + 1
            if size[lang] >= CHUNK:
                size[lang] = 0
                yield cut(lang)
    for lang in list(waiting):
        yield cut(lang)


class _Phrases:
    """The phrases of one stored row that may be frequent by what ``table`` knows at a ``scan``, by length."""

    def __init__(self, lang: str, words: bytes, places: bytes):
        self.lang, self.distinct, self.word = lang, words.split(), np.frombuffer(places, np.int32)
        self.is_word = np.array([w != BREAK for w in self.distinct], dtype=bool)[self.word]

    def by_size(self, table: np.ndarray, scan: int, longest: int) -> Iterator[tuple]:
        """For each length: (length, slots, places, scans from which they count) of the phrases, repeats included."""
        seed = xxhash.xxh32_intdigest(self.lang)
        hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.distinct], dtype=np.uint64)[self.word]
        at = np.flatnonzero(self.is_word)
        begin, full = np.zeros(len(at), dtype=np.uint8), hashes.copy()
        for size in range(1, longest + 1):
            if size > 1:
                start = np.maximum(ready[:-1], ready[1:])
                at = np.flatnonzero(start <= scan)
                begin = start[at]
                full[at] = full[at] * BASE + hashes[at + size - 1]
            if not len(at):
                return
            slots = _slots(full[at], table, size == longest)
            yield size, slots, at, begin
            # For every position: the scan from which the phrase that starts there may be extended.
            ready = np.full(max(len(hashes) - size + 1, 1), NEVER, dtype=np.uint8)
            ready[at] = np.maximum(begin, table[slots])

    def counted(self, table: np.ndarray, longest: int) -> Iterator[tuple]:
        """For each length: (length, phrases, counts) of all phrases that the table holds."""
        name = self.word.astype(np.int64)
        for size, slots, at, _ in self.by_size(table, NEVER - 1, longest):
            at = at[table[slots] != NEVER]
            if not len(at):
                return
            names, phrases = pd.factorize(name[at] << 32 | self.word[at + size - 1])
            name[at] = names
            first = np.zeros(len(phrases), dtype=np.int64)
            first[names[::-1]] = at[::-1]
            yield size, [b" ".join([self.distinct[w] for w in self.word[p:p + size].tolist()]).decode()
                         for p in first.tolist()], np.bincount(names, minlength=len(phrases))


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[_Phrases]:
    for batch in batches:
        for row in zip(batch["lang"], batch["words"], batch["places"]):
            yield _Phrases(*row)


def _exact(chunks: Iterable[_Phrases], table: np.ndarray, longest: int, held: int = HELD) -> Iterator[pd.DataFrame]:
    """Count the phrases that ``table`` holds over all ``chunks``; under size 0, count all words."""
    sums: dict[tuple[str, int], dict[str, int]] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for (lang, size), counts in sums.items():
            yield pd.DataFrame({"lang": lang, "phrase": list(counts), "size": size, "n": list(counts.values())})

    for found in chunks:
        for size, phrases, n in [(0, [""], found.is_word.sum(keepdims=True)), *found.counted(table, longest)]:
            counts = sums.setdefault((found.lang, size), {})
            for phrase, times in zip(phrases, n.tolist()):
                counts[phrase] = counts.get(phrase, 0) + times
        if sum(map(len, sums.values())) > held:
            yield from rows()
            sums.clear()
    yield from rows()


def _summed(blocks: DataFrame) -> DataFrame:
    """Add up the counters of each block of the table."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch["block"], batch["counts"]):
                counts = np.frombuffer(zstandard.decompress(packed), np.int64)
                sums[block] = sums[block] + counts if block in sums else counts
        if sums:
            yield pd.DataFrame({"block": list(sums), "counts": [zstandard.compress(c.tobytes()) for c in sums.values()]})

    return blocks.repartition("block").mapInPandas(add, BLOCKS)


def count_phrases(documents: DataFrame, longest: int = 5, least: int = 100, shards: int = 3,
                  table_bits: int = 24) -> DataFrame:
    """How often phrases stand in ``documents`` (text, lang): (lang, phrase, size, n).

    Holds all phrases of up to ``longest`` words found at least ``least`` times, and the number of all words of
    each language under size 0.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "phrase-texts")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text != ''")
    numbered = "lang string, words binary, places binary"
    (texts.mapInPandas(_numbered, numbered).withColumn("shard", F.monotonically_increasing_id() % shards)
     .write.option("compression", "zstd").partitionBy("shard").parquet(folder))
    dealt = spark.read.schema(f"{numbered}, shard long").parquet(folder)
    table, scan, end = np.full(1 << table_bits, NEVER, dtype=np.uint8), 0, shards
    size, counts = min(len(table), BLOCK), spark.createDataFrame([], BLOCKS)

    def known(sent) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(sent.value), np.uint8)

    while scan < end:
        sent = spark.sparkContext.broadcast(zstandard.compress(table.tobytes()))

        def count(batches: Iterator[pd.DataFrame], scan: int = scan, sent=sent) -> Iterator[pd.DataFrame]:
            table = known(sent)
            counters = np.zeros(len(table), dtype=np.int32)
            for found in _chunks(batches):
                for _, slots, _, begin in found.by_size(table, scan, longest):
                    np.add.at(counters, slots[scan < begin.astype(np.int16) + shards], 1)
            for block in range(len(counters) // size):
                part = counters[block * size:(block + 1) * size]
                if part.any():
                    yield pd.DataFrame({"block": [block], "counts": [zstandard.compress(part.astype(np.int64).tobytes())]})

        def often(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(counts=[np.packbits(np.frombuffer(zstandard.decompress(c), np.int64) >= least).tobytes()
                                           for c in batch["counts"]])

        shard = dealt.filter(F.col("shard") == scan % shards).drop("shard")
        counts = stored(_summed(counts.union(shard.mapInPandas(count, BLOCKS))), "phrase-counters")
        sent.destroy()
        new = np.zeros(len(table), dtype=bool)
        for block, bits in counts.mapInPandas(often, BLOCKS).collect():
            new[block * size:(block + 1) * size] = np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
        new &= table == NEVER
        scan += 1
        if new[:len(table) // 2].any():
            end = scan + shards
        table = np.where(new, np.uint8(scan), table)
    sent = spark.sparkContext.broadcast(zstandard.compress(table.tobytes()))

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _exact(_chunks(batches), known(sent), longest)

    # A task sends a frequent phrase once, however much text it reads, so there are no more tasks than cores.
    whole = dealt.drop("shard").coalesce(spark.sparkContext.defaultParallelism)
    return (whole.mapInPandas(exact, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("size") == 0) | (F.col("n") >= least)))


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, **options) -> DataFrame:
    """Phrases of ``documents`` (text, lang) that aren't part of an equally frequent longer one.

    Returns (lang, phrase, a, l, r, n, score): the phrase stands ``a`` times among the language's ``n`` words.  Cut in two
    where that makes it least surprising, its parts stand ``l`` and ``r`` times; ``score`` is 1000 a n / (l r), rounded down.
    """
    counts = stored(count_phrases(documents, longest, least, **options), "phrases")
    totals = counts.filter("size = 0").select("lang", "n")
    often = counts.filter("size > 0")
    found = often.filter("size > 1").withColumnRenamed("n", "a")
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"),
                              F.expr("substring_index(phrase, ' ', 1 - size)")))
    longer = found.filter("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    kept = found.join(longer, ["lang", "phrase"], "left").filter("longer is null or longer < a")
    cuts = (kept.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(often.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products of counts can pass 64 bits.
    exact = "(1000 * cast(a as decimal(17)) * cast(n as decimal(17))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
    return (cuts.join(totals, "lang").withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def leading(phrases: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each language, with their ``rank``; large languages are ranked by parts first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
        phrases = phrases.withColumn("rank", place).filter(F.col("rank") <= k)
    return phrases
