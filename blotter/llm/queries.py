"""The published queries of the training-data operators: ``(spark, data_dir) -> DataFrame``.

Each applies one operator with its production settings to a whole table and
derives what it publishes from the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (benchmark_hits, byte_repeats, line_runs, mixing, neighbours, packing, page_text, phrases,
                         simhash, token_files, token_links, toxicity, vector_duplicates)
from blotter.llm.rows import keyed, stored, word_count
from blotter.session import new_work_dir
from blotter.sources.readers import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words a weighted mix of all documents takes from each document."""
    documents = stored(keyed(read_table(spark, data_dir, "documents"), "doc_id", "source",
                             word_count("text").alias("size")), "document-sizes")
    sources, mix = mixing.mix_sources(documents)
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    named = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (documents.join(named, F.col("source").eqNullSafe(F.col("_source")))
            .join(taken, "row", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and list what the files hold."""
    files = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), new_work_dir(spark, "token-ids"),
        _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and name the near-duplicate group of each."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id", "kept")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents what an earlier one has too, in strings of at least 50 bytes."""
    return byte_repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def held_out(doc_id: str) -> Column:
    """The quarter of documents that no model learns from; it includes those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(True))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a network trained on labels outside the held-out quarter."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id"))
    scored = toxicity.fit_and_score(documents, labels, ["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.CUT).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding, searched among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(embeddings, embeddings.filter("vec_id % 20 = 0"))


def line_run_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of line runs of 50 or more words."""
    return line_runs.without_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of a label with a cosine of at least 0.93 and name their groups."""
    return vector_duplicates.duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and in how many items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_hits.find_benchmark(documents, read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort("found.items"), ",")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))


def leading_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language in all documents."""
    found = phrases.collocations(read_table(spark, data_dir, "documents"))
    return phrases.leading(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def linked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    aligned = stored(token_links.align_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                              _tokenizer("piece_bpe_32k.model")), "aligned-tokens")
    return token_links.with_link_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
