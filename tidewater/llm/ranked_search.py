"""Ranked lexical search, term at a time, with a limited number of accumulators.

Documents are ranked by a BM25-like score in whole numbers, so that results are the same on every machine.  The index
has one row per shard of neighbouring documents: their ids and lengths, and for each term the documents that hold it.

For a query, a shard keeps one accumulator per document and adds up term after term, the rarest first.  What the
terms still to come can add to any document is known.  Once that is less than the k-th best partial score, a document without
an accumulator can no longer be among the k best, and no new ones are made.  The documents that have one are still scored
in full.  Later shards of a task start from the k-th best score that earlier ones have found.

Queries are applied in blocks of a limited number of terms, each against all shards.  Terms are compared by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import documents, staged, texts, word_numbers
from tidewater.sources.tables import read_table

SHARD_ROWS, SHARD_BYTES = 4096, 16 << 20      # documents in a shard, and the size of their texts unless one is larger
FILE_SHARDS = 2                               # index rows in a file, which a task holds in memory together
SLICE = 4 << 20                               # text that is split into words at once
BLOCK_TERMS = 500_000                         # terms of the queries that are applied together
MERGES = 32                                   # groups of tasks whose results are merged first

# letters and digits of ASCII, A-Z lowered, and all other characters as they are; the rest separates terms
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SHARD = "doc_ids binary, lengths binary, terms binary, first binary, docs binary, times binary"


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of limited length."""
    text, at = text.translate(_TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + SLICE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _shard(doc_ids: list[int], found: list[bytes]) -> pa.RecordBatch:
    keys, lengths = [], np.zeros(len(found), np.int64)
    for i, text in enumerate(found):
        for words in text_terms(text):
            table, numbers = word_numbers(words)
            # the table of words can be replaced between two calls, so its hashes are taken here
            mine = np.frombuffer(table.hashes, np.int64)[numbers] if len(numbers) else np.empty(0, np.int64)
            keys.append(mine)
            lengths[i] += len(mine)
    term = np.concatenate(keys) if keys else np.empty(0, np.int64)
    doc = np.repeat(np.arange(len(found), dtype=np.int32), lengths)
    order = np.argsort(term, kind="stable")       # documents stay in order within a term
    term, doc = term[order], doc[order]
    posting = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1]))) if len(term) else np.empty(0, np.int64)
    times = np.diff(np.append(posting, len(term)))
    terms, first = np.unique(term[posting], return_index=True)
    blobs = (np.array(doc_ids, np.int64), lengths, terms, np.append(first, len(posting)).astype(np.int64), doc[posting], times.astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array([b.tobytes()], pa.binary()) for b in blobs], [c.split()[0] for c in _SHARD.split(", ")])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, found, size = [], [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            ids.append(batch.column(0)[i].as_py())
            found.append(batch.column(1)[i].as_buffer().to_pybytes())
            size += len(found[-1])
            if len(ids) == SHARD_ROWS or size > SHARD_BYTES:
                yield _shard(ids, found)
                ids, found, size = [], [], 0
    if ids:
        yield _shard(ids, found)


def build_index(docs: DataFrame) -> DataFrame:
    """The index, one row per shard.  Rows without an id are left out, for a result could not name them."""
    rows = texts(docs).filter("doc_id is not null").select("doc_id", F.col("text").cast("binary"))
    return staged(rows.mapInArrow(_build, _SHARD), "ranked-index", FILE_SHARDS)


class Shard:
    """Documents of one index row and what each term adds to them, before it is weighted."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        arrays = {c: np.frombuffer(row[c], np.int32 if c in ("docs", "times") else np.int64) for c in row}
        self.doc_ids, self.terms, self.first, self.docs = (arrays[c] for c in ("doc_ids", "terms", "first", "docs"))
        size = 100 - 50 + 50 * arrays["lengths"] * n_docs // n_terms
        times = arrays["times"].astype(np.int64)
        self.part = 1_000_000_000 * times // (1000 * times + 20 * size[self.docs])
        self.most = np.maximum.reduceat(self.part, self.first[:-1]) if len(self.terms) else self.part

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that can be among the ``k`` best with at least ``least``.

        ``terms`` come with the rarest first.
        """
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights = at[known], weights[known]
        to_come = np.cumsum((self.most[at] * weights)[::-1])[::-1]
        scores, is_open = np.zeros(len(self.doc_ids), np.int64), True
        for i, term in enumerate(at):
            docs = self.docs[self.first[term]:self.first[term + 1]]
            gain = self.part[self.first[term]:self.first[term + 1]] * weights[i]
            is_open = is_open and to_come[i] >= least
            if not is_open:
                has_one = scores[docs] > 0
                docs, gain = docs[has_one], gain[has_one]
            scores[docs] += gain
            if is_open and len(scores) >= k:
                least = max(least, np.partition(scores, -k)[-k])
        if len(scores) >= k:
            least = max(least, np.partition(scores, -k)[-k])
        best = np.flatnonzero(scores >= max(least, 1))
        return self.doc_ids[best], scores[best]


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Query ids with their different terms, in blocks of limited size."""
    asked = queries.select(F.col("query_id").cast("long").alias("query_id"), F.col("text").cast("binary").alias("text")).dropna()
    block, size = [], 0
    for query_id, text in asked.groupBy("query_id").agg(F.min("text")).toLocalIterator():
        terms = [np.frombuffer(t.hashes, np.int64)[n] for t, n in map(word_numbers, text_terms(bytes(text))) if len(n)]
        if terms:
            block.append((query_id, np.unique(np.concatenate(terms))))
            size += len(block[-1][1])
        if size > BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _document_counts(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """In how many documents each of ``terms`` occurs."""
    wanted = index.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for terms, first in zip(*(column.to_pylist() for column in batch.columns)):
                terms, first = np.frombuffer(terms, np.int64), np.frombuffer(first, np.int64)
                mine, theirs = np.intersect1d(wanted.value, terms, assume_unique=True, return_indices=True)[1:]
                total[mine] += first[theirs + 1] - first[theirs]
        yield pa.RecordBatch.from_arrays([pa.array(wanted.value[total > 0]), pa.array(total[total > 0])], ["term", "n"])

    return dict(map(tuple, index.select("terms", "first").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = [np.frombuffer(b, np.int64) for b in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([int((x > 0).sum()) for x in lengths]), pa.array([int(x.sum()) for x in lengths])], ["docs", "terms"])


def rank_documents(index: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for every query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``query_id`` and ``text``; each different term of a text counts once.  Of rows that share an id, the
    smallest text is the query.  Equal scores are ranked by document id, and documents that share no term are left out.
    Repeated documents rank one by one.
    """
    spark = index.sparkSession
    n_docs, n_terms = (int(x or 0) for x in index.select("lengths").mapInArrow(_totals, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first())
    kept = [spark.createDataFrame([], "query_id long, doc_id long, score long, merge int")]
    for block in _query_blocks(queries) if n_terms else ():
        counts = _document_counts(index, np.unique(np.concatenate([terms for _, terms in block])))
        ranked = []
        for query_id, terms in block:
            terms = sorted((counts[t], t) for t in terms.tolist() if t in counts)
            weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n, _ in terms]
            ranked.append((query_id, np.array([t for _, t in terms], np.int64), np.array(weights, np.int64)))
        asked = spark.sparkContext.broadcast(ranked)

        def run(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked.value]
            for batch in batches:
                for i in range(batch.num_rows):
                    shard = Shard({c: batch.column(c)[i].as_py() for c in batch.schema.names}, n_docs, n_terms)
                    for q, (_, terms, weights) in enumerate(asked.value if len(shard.terms) else ()):
                        least = int(best[q][1][-1]) if len(best[q][1]) == k else 0
                        ids, scores = map(np.concatenate, zip(best[q], shard.best(terms, weights, k, least)))
                        order = np.lexsort((ids, -scores))[:k]
                        best[q] = ids[order], scores[order]
            owner = np.repeat([q for q, _, _ in asked.value], [len(ids) for ids, _ in best])
            yield pa.RecordBatch.from_arrays([pa.array(owner.astype(np.int64)), *(pa.array(np.concatenate(x)) for x in zip(*best))],
                                             ["query_id", "doc_id", "score"])

        kept.append(index.mapInArrow(run, "query_id long, doc_id long, score long").withColumn("merge", F.spark_partition_id() % MERGES))
    found = kept[0]
    for more in kept[1:]:
        found = found.union(more)
    order = [F.desc("score"), F.col("doc_id")]
    # tasks are merged in groups first, so that the last step sees few rows of a query however many tasks there are
    merged = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "merge").orderBy(*order))).filter(F.col("rank") <= k)
    return (merged.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every benchmark item, the fifty documents that match its text best."""
    items = read_table(spark, sf_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return rank_documents(build_index(documents(spark, sf_dir)), items, 50).withColumnRenamed("query_id", "item_id")
