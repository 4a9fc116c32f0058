"""Packing of tokenized documents into training sequences by harmonic classes.

Lengths are sorted into reciprocal classes of the capacity C: class k holds pieces of at most C/k
tokens, and a sequence of class k takes exactly k of them.  No search is needed, so every worker packs
its own rows.  A document longer than C first gives whole sequences.  What remains is cut at the
largest C/k that fits, unless it nearly fills its class already, so little room is left over.

The few pieces in sequences that a worker could not fill are laid end to end across all workers and
cut at every C tokens.  Only the last of all sequences can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import documents, staged, texts
from tidewater.llm.tokens import END_OF_DOCUMENT, TEXTS, encoder, share_tokenizer, tokenizer_path

CAPACITY = 4096
SLACK = 0.02             # share of a sequence that may stay empty
PIECES = ("doc_id long, start long, length long, doc_tokens long, ids binary, worker long, sequence long, offset long")


def cuts(n: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[tuple[int, int]]:
    """Cut a document of ``n`` tokens into pieces: (length, how many such pieces share a sequence)."""
    pieces = [(capacity, 1)] * (n // capacity)
    rest = n % capacity
    while rest:
        share = capacity // rest
        if capacity - share * rest > slack * capacity:
            share += 1
        length = min(rest, capacity // share)
        pieces.append((length, share))
        rest -= length
    return pieces


def _pack(vocabulary, end: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, tokens = TaskContext.get().partitionId(), encoder(vocabulary.value)
        open_bins: dict[int, list[tuple]] = {}
        sequence = 0
        done: list[tuple] = []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * 8
            kinds = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              [c.split()[0] for c in PIECES.split(", ")])

        for part in (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS)):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokens.encode_all(part.column("text"), end)):
                n, start = len(ids) // 4, 0
                for length, share in cuts(n, capacity):
                    pieces = open_bins.setdefault(share, [])
                    pieces.append((doc_id, start, length, n, ids[4 * start:4 * (start + length)]))
                    start += length
                    if len(pieces) == share:
                        offset = 0
                        for piece in open_bins.pop(share):
                            done.append((*piece, worker, sequence, offset))
                            offset += piece[2]
                        sequence += 1
                if len(done) >= 2000:
                    yield rows(done)
                    done = []
        at = 0
        for share in sorted(open_bins):             # not full: placed later, counted from this worker's first such token
            for piece in open_bins[share]:
                done.append((*piece, worker, None, at))
                at += piece[2]
        yield rows(done)
    return run


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize every text, end it with ``end`` and pack it into sequences of ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (its document's tokens before it), ``length``, ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset`` there.  A null or
    empty text is a piece with the end id alone; repeated rows are packed each for itself.
    """
    spark = docs.sparkSession
    packed = staged(texts(docs).mapInArrow(_pack(share_tokenizer(spark, vocabulary), end, capacity), PIECES), "packed")
    columns = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    # sequences of worker w are numbered from (w + 1) * 2^33, those shared by the workers from 0
    full = packed.filter("sequence is not null").withColumn("sequence_id", F.expr("(worker + 1) * 8589934592L + sequence"))
    rest = packed.filter("sequence is null")
    before = (rest.groupBy("worker").agg(F.sum("length").alias("n"))
              .select("worker", (F.sum("n").over(Window.orderBy("worker")) - F.col("n")).alias("before")))
    placed = (rest.join(before, "worker").withColumn("first", F.col("before") + F.col("offset"))
              .withColumn("sequence_id", F.explode(F.expr(f"sequence(first div {capacity}, (first + length - 1) div {capacity})")))
              .withColumn("skip", F.greatest(F.lit(0), F.col("sequence_id") * capacity - F.col("first")))
              .withColumn("offset", F.col("first") + F.col("skip") - F.col("sequence_id") * capacity)
              .withColumn("length", F.least(F.col("length") - F.col("skip"), capacity - F.col("offset")))
              .withColumn("start", F.col("start") + F.col("skip"))
              .withColumn("ids", F.expr("substring(ids, cast(4 * skip + 1 as int), cast(4 * length as int))")))
    return full.select(columns).unionByName(placed.select(columns))


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    packed = pack_documents(documents(spark, sf_dir), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
