"""Helpers shared by the corpus operators: staging folders, folds and labelled samples."""

from __future__ import annotations

import os
import uuid
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.sources.tables import read_table


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh folder that driver and executors share.

    It lies under ``spark.checkpoint.dir``, or under the warehouse where that is not set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = base or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_staging")
    return os.path.join(base, "corpus", f"{name}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files that survive a lost executor, and every reader sees the
    same rows in the same order.  Parquet files are written and read many rows at a time, whatever their size, so rows of
    megabytes need a limit of ``file_rows`` in a file.
    """
    path = staging_path(df.sparkSession, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` as long and ``text`` with null as empty, whatever else the input carries."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number: crc32 of the id's decimal text, modulo ``folds`` (null for a null id)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents as (text, label), chosen by a hash of their id.

    Rows without an id or a label are left out, and an id that is labelled or stored several
    times counts once.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (texts(docs).join(chosen, "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .select("doc_id", "text", "label"))


def logistic_fit(x: np.ndarray, y: np.ndarray, prior: np.ndarray, ridge: float = 3.0, rounds: int = 40) -> np.ndarray:
    """Newton steps for a small logistic regression that few rows cannot draw far from ``prior``.

    The first weight is the intercept.
    """
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = prior.astype(float).copy(), np.full(x.shape[1], ridge)
    penalty[0] = 0.1

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - y @ (x @ w) + penalty @ (w - prior) ** 2 / 2)

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * (w - prior))
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step /= 2
        w = w - step
    return w


class WordTable(dict):
    """Numbers words as they appear and keeps a 64-bit hash and the last two bytes of each.

    A worker meets most words again and again, so each is hashed once.
    """

    def __init__(self):
        super().__init__()
        self.hashes, self.endings = array("Q"), array("H")

    def __missing__(self, word: bytes) -> int:
        self.hashes.append(xxh64_intdigest(word))
        self.endings.append(int.from_bytes(word[-2:], "big"))
        self[word] = len(self)
        return len(self) - 1


MEMORY = 1_000_000       # words that a worker remembers
_TABLE = [WordTable()]


def word_numbers(words: list[bytes]) -> tuple[WordTable, np.ndarray]:
    """The worker's table of words and the number of each of ``words`` in it."""
    if len(_TABLE[0]) > MEMORY:
        _TABLE[0] = WordTable()
    table = _TABLE[0]
    return table, np.fromiter(map(table.__getitem__, words), np.int64, len(words))


def split_words(found: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Words of many texts, split at ASCII white space: the distinct ones with a space between them, the number of each
    word in order, and how many words each text has.

    Most words come again within a few texts, so later steps work on the distinct ones.
    """
    lists = pc.ascii_split_whitespace(found.cast(pa.binary()).view(pa.string()))
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.view(pa.binary())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(distinct)], distinct), b" ")[0].as_py()
    numbers, sizes = words.indices.to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
    empty = distinct.index(b"").as_py()         # comes from white space at the ends of a text
    if empty >= 0:
        kept = np.concatenate(([0], np.cumsum(numbers != empty)))
        ends = np.cumsum(sizes)
        numbers, sizes = numbers[numbers != empty], kept[ends] - kept[ends - sizes]
    return joined, numbers, sizes


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, in order; words are split at ASCII white space."""
    table, numbers = word_numbers(text.split())
    return np.frombuffer(table.hashes, np.uint64)[numbers] if len(numbers) else np.empty(0, np.uint64)
