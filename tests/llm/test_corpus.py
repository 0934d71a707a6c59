"""Mixing, packing, token files, SimHash and the whole pipeline on small and odd tables."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import zstandard

import corpus_pipeline
from blotter.llm import mixing, packing, simhash, token_files
from blotter.llm.rows import word_count
from blotter.llm.tokens import TextEncoder
from blotter.operators import components
from blotter.session import checkpointed, new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows and ids, null ids and sources, empty and long texts."""
    rows = [(i, f"w{i} " * (i % 50), "en", f"s{i % 5}") for i in range(120)]
    rows += [(7, "again", "en", "s1")] * 3 + [(None, "no id " * 9, None, None), (200, None, "de", None),
                                              (201, "", "de", "s0"), (202, "long text " * 9000, "de", "s2")]
    return rows, spark.createDataFrame([(*r, 0, "x", "y") for r in rows], SCHEMA).coalesce(3)


def test_mix_meets_its_targets(spark, odd):
    sizes = odd[1].select("doc_id", "source", word_count("text").alias("size")).rdd.zipWithIndex().map(
        lambda x: (x[1], *x[0])).toDF("row long, doc_id long, source string, size long")
    sources, mix = mixing.mix_sources(sizes, block_words=16)
    mix = mix.collect()
    slots = {r.slot for r in mix}
    taken, size = defaultdict(int), {r.row: r for r in sizes.collect()}
    for r in mix:
        taken[r.row] += r.n_words
    total = sum(r.size for r in size.values())
    targets = {r.source: r for r in sources.collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * total)
    for source, r in targets.items():
        got = sum(n for row, n in taken.items() if size[row].source == source)
        assert got == round(r.target) <= 2 * r.source_size
    assert all(n <= 2 * size[row].size for row, n in taken.items())
    assert len(slots) == sum(-(-round(r.target) // 16) for r in targets.values())


def test_mixed_documents_alternate_and_keep_their_white_space(spark):
    texts = {i: "\n\n".join(f"w{i}x{n}" for n in range(30)) for i in range(60)}
    docs = spark.createDataFrame([(i, t, f"s{i // 20}") for i, t in texts.items()], "doc_id long, text string, source string")
    found = mixing.mixed_documents(docs, share=0.51, block_words=16).collect()
    assert all(texts[r.doc_id].startswith(r.text) for r in found)
    assert any(r.text != texts[r.doc_id] for r in found)
    assert sum(a.source != b.source for a, b in zip(found, found[1:])) > len(found) / 3


def test_pieces_hold_every_token_once(odd, tokenizer):
    encoder, pieces = TextEncoder(tokenizer), defaultdict(list)
    for p in packing.pack(odd[1], tokenizer, capacity=64).collect():
        pieces[p.sequence_id].append(p)
    found = defaultdict(int)
    for parts in pieces.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
            found[p.doc_id, p.start, p.length, p.ids_crc32] += 1
        assert at <= 64
    tokens = 0
    for doc_id, text, *_ in set(odd[0]):
        ids = encoder.encode(text) + bytes(4)
        tokens += odd[0].count((doc_id, text, *_)) * len(ids) // 4
        own = sorted((s, n, c) for (i, s, n, c) in found if i == doc_id)
        at = 0
        for start, length, crc in own:
            if start == at and crc == zlib.crc32(ids[4 * start:4 * (start + length)]):
                at += length
        assert at == len(ids) // 4
    assert sum(length * n for (_, _, length, _), n in found.items()) == tokens
    assert len(pieces) <= -(-tokens // 64) * 1.05 + 1


def test_token_files_give_back_every_document(spark, odd, tokenizer):
    files = token_files.write_token_files(odd[1], new_work_dir(spark, "ids"), tokenizer, end_id=2)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.doc_id for r in found] == sorted((r[0] for r in odd[0]), key=lambda i: (i is not None, i or 0))
    encoder, end = TextEncoder(tokenizer), np.array([2], "<u4").tobytes()
    assert sorted(r.ids_crc32 for r in found) == sorted(zlib.crc32(encoder.encode(r[1]) + end) for r in odd[0])
    reader = token_files.TokenFileReader(files.first().path)
    assert len(reader.read(0)) == reader.unpacked[0]


def test_a_damaged_document_is_reported_and_others_are_read(spark, odd, tokenizer):
    files = token_files.write_token_files(odd[1], new_work_dir(spark, "ids"), tokenizer, end_id=2)
    path = files.first().path
    local = path.removeprefix("file:")
    reader = token_files.TokenFileReader(path)
    with open(local, "r+b") as file:  # flip the last byte of the second document's content
        file.seek(int(reader.starts[2]) - 1)
        byte = file.read(1)[0]
        file.seek(int(reader.starts[2]) - 1)
        file.write(bytes([byte ^ 255]))
    reader = token_files.TokenFileReader(path)
    assert reader.read(0) and reader.read(2)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader.read(1)


def test_an_empty_table_gives_no_token_files(spark, tokenizer):
    files = token_files.write_token_files(spark.createDataFrame([], SCHEMA), new_work_dir(spark, "ids"), tokenizer, end_id=2)
    assert files.count() == 0 == token_files.read_token_files(files).count()


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 30)
    pick = np.random.default_rng(5)
    base = pick.integers(0, 2 ** 63, 40, dtype=np.uint64)
    near = base[pick.integers(0, 40, 400)]
    for _ in range(3):
        near = near ^ np.uint64(1) << pick.integers(0, 64, 400).astype(np.uint64)
    prints = np.unique(np.concatenate([base, near])).view(np.int64)
    far = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) > 3
    low = prints.copy()
    for _ in range(20):
        low = np.where(far, 2 ** 63 - 1, low).min(axis=1)
    links = simhash._links(spark.createDataFrame([(int(p),) for p in prints], "print long"), 3)
    found = {r.node: r.component for r in simhash.components(links).collect()}
    assert [found.get(int(p), int(p)) for p in prints] == low.tolist()


def test_near_duplicates_send_no_table_through_the_driver(spark, monkeypatch):
    run = []

    def watched(df):
        done = checkpointed(df)
        run.append(df)
        return done

    monkeypatch.setattr(components, "checkpointed", watched)
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(words[:i] + ["new"] + words[i:]) for i in range(0, 400, 8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = simhash.near_duplicates(docs)
    assert len({r.component_id for r in found.collect()}) < len(texts)
    kept = simhash.without_near_duplicates(docs)
    assert 0 < len(kept.collect()) < len(texts)
    assert len(run) > 2
    assert not [df for df in (*run, found, kept) if "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()]


def test_stages_keep_columns_and_clean_documents(spark, odd, tmp_path):
    odd[1].drop("size", "row").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert kept.count() >= 20
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[1:]])
def test_stages_accept_an_empty_table(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
