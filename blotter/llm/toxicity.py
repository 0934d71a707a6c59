"""Score texts for toxicity with a small convolutional network trained in numpy.

Words are hashed to embeddings.  Filters over one, two and three neighbouring words keep
their strongest response anywhere in the text (max pooling), and a weighted sum of those
responses is the score, so one insult in a long text is enough.

Only a text is ever an input.  The language a threshold applies to is guessed from the text's own
most frequent words.  Thresholds are set on all labelled rows the network hasn't learned from; a
language with few toxic ones among them leans on the others' rows.  The published score is shifted so that ``CUT`` is the threshold of every language.

Null and empty texts score like a text without any telling word.  A model trained on no rows, or
on one class only, gives every text the same low score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.rows import stored

WORDS = re.compile(r"\w+")
BUCKETS, DIMS, WIDTHS, FILTERS, CUT = 1 << 17, 8, (1, 2, 3), 6, 0.3
KNOWN_WORDS = 300_000
BINS = 50  # of the histograms behind the thresholds, for each unit of the score
# Frequent short words that tell the languages apart.
COMMON = {
    "en": "the of and to in is that for was with by are be this from",
    "de": "der die und das ein eine zu von mit sich ist nicht auf den dem",
    "fr": "le les des et une du est que qui dans pour par sur pas avec",
    "es": "el los las y del una por con no su para es al lo se",
}


class _Buckets(dict):
    """Hashed word numbers; 0 is kept for the space around a text."""

    def __missing__(self, word: str) -> int:
        bucket = zlib.crc32(word.encode("utf-8", "replace")) % (BUCKETS - 1) + 1
        if len(self) < KNOWN_WORDS:
            self[word] = bucket
        return bucket


_buckets = _Buckets()


def word_buckets(text: str | None) -> np.ndarray:
    """The hashed words of a whole text between two empty places on either side."""
    words = WORDS.findall((text or "").lower())
    out = np.zeros(len(words) + 4, dtype=np.int32)
    out[2:-2] = np.fromiter(map(_buckets.__getitem__, words), np.int32, len(words))
    return out


def _languages() -> np.ndarray:
    table = np.zeros(BUCKETS, dtype=np.int8)
    for number, words in enumerate(COMMON.values(), start=1):
        table[[_buckets[w] for w in words.split()]] = number
    return table


@dataclass
class ToxicityModel:
    """Responses of each filter to each word bucket, their weights and the thresholds."""

    responses: list[list[np.ndarray]]
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray

    def raw(self, words: np.ndarray) -> float:
        found = [_respond(tables, words) for tables in self.responses]
        pooled = [f[f.argmax(axis=0), np.arange(FILTERS)] for f in found]
        return float(np.maximum(np.concatenate(pooled), 0) @ self.weights + self.bias)


def guess_language(words: np.ndarray, languages: np.ndarray) -> int:
    """Number of the language in ``COMMON`` with the most common words, from 1; 0 if none occur."""
    seen = np.bincount(languages[words], minlength=len(COMMON) + 1)
    return int(seen[1:].argmax()) + 1 if seen[1:].any() else 0


def _respond(tables: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The filters' responses at every place of a text."""
    n = len(words) - len(tables) + 1
    total = tables[0].take(words[:n], axis=0)
    for offset, table in enumerate(tables[1:], start=1):
        total += table.take(words[offset:offset + n], axis=0)
    return total


def _start(texts: list[np.ndarray], toxic: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First embeddings, led by how much likelier a word is in toxic texts, and who may learn."""
    counts = np.zeros((2, BUCKETS))
    for words, label in zip(texts, toxic):
        counts[int(label), np.unique(words)] += 1
    total = np.bincount(toxic.astype(int), minlength=2)
    odds = np.log((counts[1] + 0.5) / (total[1] + 1)) - np.log((counts[0] + 0.5) / (total[0] + 1))
    texts_with = counts.sum(axis=0)
    odds *= texts_with / (texts_with + 5)  # a few texts prove little
    seen = texts_with >= least
    seen[0] = False
    embedding = np.random.default_rng(1).normal(0, 0.05, (BUCKETS, DIMS))
    embedding[:, 0] = np.clip(odds, -3, 6)
    return embedding * seen[:, None], seen


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 4, least: int = 3,
          rate: float = 0.01, seed: int = 1) -> ToxicityModel:
    """Fit the network to hashed ``texts``; all its thresholds are still zero.

    Buckets seen in fewer than ``least`` texts stay neutral.
    """
    pick = np.random.default_rng(seed)
    toxic = np.asarray(toxic, dtype=float)
    n = FILTERS * len(WIDTHS)
    embedding, seen = _start(texts, toxic, least)
    learning = np.flatnonzero(seen)  # all others stay zero, like bucket 0
    place = np.zeros(BUCKETS, dtype=np.int32)
    place[learning] = np.arange(1, len(learning) + 1)
    embedding = np.concatenate([np.zeros((1, DIMS)), embedding[learning]])
    filters = [pick.normal(0, 0.1, (w, DIMS, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[:, 0, 0] += 1 / len(f)
    weights, bias = np.full(n, 0.1), np.array([-2.0])
    weights[::FILTERS] = 0.5
    values = [embedding, *filters, weights, bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs if len(set(toxic)) == 2 else 0):
        for batch in np.array_split(pick.permutation(len(texts)), max(1, len(texts) // 128)):
            step += 1
            tables = [[(embedding @ part).astype(np.float32) for part in f] for f in filters]
            change = [np.zeros_like(v) for v in values]
            for i in batch:
                words, pooled, where = place.take(texts[i]), [], []
                for t in tables:
                    found = _respond(t, words)
                    where.append(found.argmax(axis=0))
                    pooled.append(found[where[-1], np.arange(FILTERS)])
                strongest = np.maximum(np.concatenate(pooled), 0)
                off = 1 / (1 + np.exp(-(strongest @ weights + bias[0]))) - toxic[i]
                change[-1] += off
                change[-2] += off * strongest
                back = (off * weights * (strongest > 0)).reshape(len(WIDTHS), FILTERS)
                for k, f in enumerate(filters):
                    for offset in range(len(f)):
                        at = words[where[k] + offset]
                        change[1 + k][offset] += embedding[at].T * back[k]
                        np.add.at(change[0], at, (f[offset] * back[k]).T)
            change[0][0] = 0
            for v, c, a, b in zip(values, change, first, second):
                c /= len(batch)
                a += 0.1 * (c - a)
                b += 0.001 * (c * c - b)
                v -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    known, embedding = embedding, np.zeros((BUCKETS, DIMS))
    embedding[learning] = known[1:]
    responses = [[(embedding @ part).astype(np.float32) for part in f] for f in filters]
    return ToxicityModel(responses, weights, float(bias[0]), np.zeros(len(COMMON) + 1))


def thresholds(counts: pd.DataFrame, lean: int = 10) -> np.ndarray:
    """The threshold of each language with the best F1, from ``counts`` (language, toxic, bin, n).

    The rows of all languages together count as much as ``lean`` toxic rows of the language itself.
    """
    total = counts.loc[counts["toxic"] == 1, "n"].sum()
    if not total:
        return np.zeros(len(COMMON) + 1)
    bins = np.sort(counts["bin"].unique())[::-1]
    rows = np.zeros((len(COMMON) + 1, 2, len(bins)))
    np.add.at(rows, (counts["language"], counts["toxic"], np.searchsorted(-bins, -counts["bin"])), counts["n"])
    rows += rows.sum(axis=0) * lean / total
    hits, taken = rows[:, 1].cumsum(axis=1), rows.sum(axis=1).cumsum(axis=1)
    best = (2 * hits / (taken + hits[:, -1:])).argmax(axis=1)
    below = bins[np.minimum(best + 1, len(bins) - 1)]
    return np.where(below < bins[best], (bins[best] + below + 1) / 2, bins[best]) / BINS


def _learned(documents: DataFrame, labels: DataFrame, max_rows: int) -> tuple[ToxicityModel, DataFrame]:
    """A network trained on at most ``max_rows`` of ``labels``, and the labels it hasn't learned from."""
    labels = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    place = F.xxhash64("doc_id")
    chosen = labels.filter(F.pmod(place, F.lit(4)) > 0).orderBy(place, "doc_id").limit(max_rows)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "words": [word_buckets(t).tobytes() for t in batch["text"]]})

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", F.xxhash64("text"))
            .mapInPandas(hashed, "doc_id long, toxic int, words binary")).toPandas()
    model = train([np.frombuffer(w, np.int32) for w in rows["words"]], rows["toxic"].to_numpy() == 1)
    learned = documents.sparkSession.createDataFrame([(int(i),) for i in rows["doc_id"].unique()], "doc_id long")
    return model, labels.join(F.broadcast(learned), "doc_id", "left_anti")


def _rated(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a column ``_rated``: the network's own score and the language of each text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("raw double, language int")
    def rate(texts: pd.Series) -> pd.DataFrame:
        languages = _languages()
        words = [word_buckets(t) for t in texts]
        return pd.DataFrame({"raw": np.array([shared.value.raw(w) for w in words], dtype=float),
                             "language": np.array([guess_language(w, languages) for w in words], dtype=np.int32)})

    return documents.withColumn("_rated", rate("text"))


def _calibrated(rated: DataFrame, labels: DataFrame) -> np.ndarray:
    """Thresholds from all ``labels``; only ids and scores are joined to them, no texts."""
    place = F.floor(F.col("_rated.raw") * BINS).alias("bin")
    counts = (rated.select("doc_id", "_rated.language", place).join(labels, "doc_id")
              .groupBy("language", (F.col("toxic") == 1).cast("int").alias("toxic"), "bin")
              .agg(F.count("*").alias("n")).toPandas())
    return thresholds(counts)


def _with_toxicity(rated: DataFrame, limits: np.ndarray) -> DataFrame:
    """Scores between 0 and 1, shifted so that ``CUT`` is the threshold of every language."""
    limit = F.get(F.array(*[F.lit(float(t)) for t in limits]), F.col("_rated.language"))
    over = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("_rated.raw") - limit))
    return rated.withColumn("toxicity", 1 / (1 + F.exp(-over) * ((1 - CUT) / CUT))).drop("_rated")


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> ToxicityModel:
    """Train on at most ``max_rows`` of ``labels`` (doc_id, toxic), taken in hash order.

    At least a quarter of the labels isn't trained on.  All of those set the thresholds.
    """
    model, others = _learned(documents, labels, max_rows)
    model.thresholds = _calibrated(_rated(documents.select("doc_id", "text"), model), others)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a ``toxicity`` between 0 and 1 in place of any column of that name."""
    return _with_toxicity(_rated(documents, model), model.thresholds)


def fit_and_score(documents: DataFrame, labels: DataFrame, columns: list[str], max_rows: int = 6_000) -> DataFrame:
    """``columns`` of ``documents`` with their ``toxicity``, as by a model fitted to the same documents.

    Each text is scored once, for the thresholds and the result.
    """
    model, others = _learned(documents, labels, max_rows)
    own = [c for c in columns if c != "toxicity"]
    rated = stored(_rated(documents, model).select(F.col("doc_id").alias("_id"), *own, "_rated"), "rated-documents")
    limits = _calibrated(rated.select(F.col("_id").alias("doc_id"), "_rated"), others)
    return _with_toxicity(rated.drop("_id"), limits)
