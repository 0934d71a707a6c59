"""Prepare a training corpus from raw documents in five stages.

Toxic documents go, repeated line runs and near-duplicate documents are removed, sources are
mixed to their target weights, and the mix is packed into token sequences.  Each stage takes the
documents its predecessor kept and, except for the last, returns them in the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import line_runs, mixing, packing, simhash, toxicity
from blotter.llm.queries import held_out
from blotter.llm.rows import stored
from blotter.sources.readers import read_table


def _measured(documents: DataFrame) -> DataFrame:
    """``n_chars`` again agrees with the text."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the threshold; learn from the labels in ``sf_dir``."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out("doc_id"))
    scored = toxicity.fit_and_score(docs, labels, docs.columns)
    return scored.filter(F.col("toxicity") < toxicity.CUT).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs; a document that is one keeps its row and no text."""
    return _measured(line_runs.without_repeated_lines(docs).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share; a document stands once for each time it is taken."""
    return _measured(mixing.mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, each stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
