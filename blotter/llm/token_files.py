"""Token-id files: one zstandard frame per document and a seek table at the end.

A file is a run of independent frames, each with its own checksum and holding one
document's ids as little-endian unsigned 32-bit integers.  Two skippable frames
follow, so any zstandard tool can unpack the file: the documents' 64-bit ids, and the
seek table of the public "seekable" format with every frame's packed and unpacked size
and the low half of its XXH64.  A reader seeks to a frame and unpacks only that one.

Files are cut by ranges of doc_id and numbered in that order.  Tasks write under names of
their own and report them; the returned list holds each file once, so files of a
lost or repeated attempt are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.tokens import text_encoder
from blotter.session import checkpointed

# Magic numbers of the public zstandard and seekable formats.
SKIPPABLE_IDS, SKIPPABLE_SEEK, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
NO_ID = np.iinfo("<i8").min


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Appends documents to one file; ``close`` adds the ids and the seek table."""

    def __init__(self, path: str):
        store, inner = _open(path)
        self.out = store.open_output_stream(inner, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.ids: list[int] = []
        self.seek = bytearray()
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.out.write(frame)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.seek += struct.pack("<III", len(frame), len(ids),
                                 xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF)
        self.n_tokens += len(ids) // 4

    def close(self) -> None:
        ids = np.array(self.ids, dtype="<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_IDS, len(ids)) + ids)
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK, len(self.seek) + 9) + bytes(self.seek)
                       + struct.pack("<IBI", len(self.ids), WITH_CHECKSUMS, SEEKABLE))
        self.out.close()


class TokenFileReader:
    """Reads single documents of a file; ``doc_ids`` lists them in file order."""

    def __init__(self, path: str):
        store, inner = _open(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table at the end of {path}")
        table = np.frombuffer(self.file.read_at(12 * n, size - 9 - 12 * n), dtype="<u4")
        self.packed, self.unpacked, self.sums = table.reshape(n, 3).T.astype("i8")
        self.starts = np.concatenate([[0], np.cumsum(self.packed)])
        ids = np.frombuffer(self.file.read_at(8 * n, int(self.starts[-1]) + 8), dtype="<i8")
        self.doc_ids = [None if i == NO_ID else int(i) for i in ids]
        self.unpacker = zstandard.ZstdDecompressor()

    def read(self, i: int) -> bytes:
        """The ids of the ``i``-th document, checked against its checksum."""
        frame = self.file.read_at(int(self.packed[i]), int(self.starts[i]))
        ids = self.unpacker.decompress(frame, max_output_size=int(self.unpacked[i]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.sums[i]:
            raise ValueError(f"document {i} doesn't match its checksum")
        return ids


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode whole texts and write them in ascending doc_id order (null ids first).

    Null and empty texts hold only the end token; repeated rows are written each.
    Returns one row per file: (file_no, path, n_docs, n_tokens, start), ``start`` being the
    number of ids in all files before it.  ``folder`` is any location pyarrow opens on
    every executor.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, part = text_encoder(tokenizer), None, TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids.zst"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                writer = writer or TokenFileWriter(path)
                writer.add(None if doc_id is pd.NA else int(doc_id), encoder.encode(text) + end)
        if writer:
            writer.close()
            yield pd.DataFrame({"file_no": [part], "path": [path], "n_docs": [len(writer.ids)],
                                "n_tokens": [writer.n_tokens]})

    store, inner = _open(folder)
    store.create_dir(inner, recursive=True)
    tie = F.xxhash64("text")
    ordered = (documents.select("doc_id", "text").repartitionByRange("doc_id", tie)
               .sortWithinPartitions("doc_id", tie))
    files = checkpointed(ordered.mapInPandas(
        write, "file_no long, path string, n_docs long, n_tokens long"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of ``files``, unpacked: (doc_id, start, n_tokens, ids_crc32)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                reader = TokenFileReader(path)
                sizes = reader.unpacked // 4
                yield pd.DataFrame({
                    "doc_id": pd.array(reader.doc_ids, dtype="Int64"),
                    "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                    "ids_crc32": [zlib.crc32(reader.read(i)) for i in range(len(sizes))]})

    return files.repartition(max(1, files.count())).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
