"""Token files: length-delimited binary records with masked checksums, and a separate offset index.

A record frames one document, all numbers little-endian:

    length of the payload      8 bytes
    masked crc32 of those 8    4 bytes
    payload                    ``length`` bytes
    masked crc32 of payload    4 bytes
    newline                    1 byte, written by Spark's text writer

The payload has a byte that tells whether the document has an id, the id (8 bytes), the number of
tokens (8 bytes), and the ids as unsigned 16 or 32-bit integers, compressed with zstd.  A checksum is masked
by rotating it 15 bits to the right and adding a constant, so that checksums of data that hold
checksums stay useful.

Records lie in ascending order of ``doc_id`` (null first), within a file and from file to file.  The
index has each record's file, position and size, so a reader can fetch documents in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import documents, staging_path, texts
from tidewater.llm.tokens import END_OF_DOCUMENT, TEXTS, encoder, share_tokenizer, tokenizer_path

MASK = 0xA282EAD8
HEAD = struct.Struct("<QI")
BODY = struct.Struct("<?qQB")
DOCUMENTS_PER_FILE = 20_000


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """One record without its newline; ``ids`` are little-endian unsigned 32-bit integers."""
    values = np.frombuffer(ids, "<u4")
    width = 2 if not len(values) or values.max() < 1 << 16 else 4
    body = BODY.pack(doc_id is not None, doc_id or 0, len(values), width)
    body += pa.compress(values.astype(f"<u{width}").tobytes(), codec="zstd", asbytes=True)
    size = struct.pack("<Q", len(body))
    return size + struct.pack("<I", masked_crc(size)) + body + struct.pack("<I", masked_crc(body))


def unframe(data: bytes, at: int = 0) -> tuple[int | None, bytes, int]:
    """The record at a position: document id, its ids and the position after it.  Damage raises ValueError."""
    size, crc = HEAD.unpack_from(data, at)
    first = at + HEAD.size
    if crc != masked_crc(data[at:at + 8]):
        raise ValueError(f"damaged record length at byte {at}")
    body = data[first:first + size]
    if struct.unpack_from("<I", data, first + size)[0] != masked_crc(body):
        raise ValueError(f"damaged record at byte {at}")
    known, doc_id, n, width = BODY.unpack_from(body)
    ids = pa.decompress(body[BODY.size:], decompressed_size=n * width, codec="zstd", asbytes=True)
    return doc_id if known else None, np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes(), first + size + 5


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end: int = END_OF_DOCUMENT) -> None:
    """Tokenize every text and write the records to ``<path>/records`` and their index to ``<path>/index``.

    Null texts are empty and hold the end id alone.  Rows that share an id lie next to each other, in the
    order of their texts.
    """
    spark = docs.sparkSession
    file = share_tokenizer(spark, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(file.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                frames = list(map(frame, part.column("doc_id").to_pylist(), tokens.encode_all(part.column("text"), end)))
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", DOCUMENTS_PER_FILE).text(os.path.join(path, "records")))
    read_records(spark, path).select("file", "position", "size", "doc_id", "n_tokens").write.parquet(os.path.join(path, "index"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its ``file``, ``position`` and ``size`` in bytes, ``doc_id``, ``n_tokens``, ``ids``
    and ``before``, the number of tokens that precede it in its file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column("file").to_pylist(), batch.column("content").to_pylist()):
                at, before, rows = 0, 0, []
                while at < len(data):
                    doc_id, ids, after = unframe(data, at)
                    rows.append((file, at, after - at, doc_id, len(ids) // 4, ids, before))
                    at, before = after, before + len(ids) // 4
                    if len(rows) == 500 or at >= len(data):
                        kinds = [pa.string(), *[pa.int64()] * 4, pa.binary(), pa.int64()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                         ["file", "position", "size", "doc_id", "n_tokens", "ids", "before"])
                        rows = []

    files = spark.read.format("binaryFile").load(os.path.join(path, "records"))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(
        run, "file string, position long, size long, doc_id long, n_tokens long, ids binary, before long")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back and tell where each document's ids lie."""
    path = staging_path(spark, "token-files")
    write_token_files(documents(spark, sf_dir), tokenizer_path("word_bpe_49k.json"), path)
    files = spark.read.parquet(os.path.join(path, "index")).groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("earlier"))
    return read_records(spark, path).join(earlier, "file").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", F.crc32("ids").alias("ids_crc32"))
