"""Removal of passages that repeat across documents, whatever lines surround them.

A text is read as chunks: every two neighbouring lines, with the blank lines between them, and every line that is long
enough to be a passage of its own.  A chunk repeats if an earlier place (by document id) holds the same one.  Repeated
chunks that share a line form a run, and a run of at least ``min_chars`` characters is removed as a whole, its short
lines included.  So a copied passage goes from its first line to its last, and lines that are merely common, each in
other company, stay.  The earliest place of a line is never removed.

Equal hashes only nominate chunks; equal bytes decide.  Everything runs as DataFrame expressions.  A null text stays
null and an empty one empty.  A document may lose all its text but never its row.  Rows that agree in id and text count
as one document and are treated alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents

MIN_CHARS = 200          # about forty words


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _joined(lines: Column, first: Column, last: Column) -> Column:
    return F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")


def chunks(text: Column, min_chars: int) -> Column:
    """The text's chunks: numbers of their ``first`` and ``last`` line, and a ``hash``."""
    def found(lines: Column, worded: Column) -> Column:
        def chunk(first: Column, last: Column) -> Column:
            return F.struct(first.alias("first"), last.alias("last"), F.xxhash64(_joined(lines, first, last)).alias("hash"))
        pairs = F.transform(worded, lambda i, k: F.when(k + 1 < F.size(worded), chunk(i, F.get(worded, k + 1))))
        alone = F.transform(F.filter(worded, lambda i: F.length(F.get(lines, i)) >= min_chars), lambda i: chunk(i, i))
        return F.array_compact(F.concat(pairs, alone))

    def numbered(lines: Column) -> Column:
        worded = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(r"\S"))
        return _bound(worded, lambda w: found(lines, w))
    return _bound(F.split(text, "\n"), numbered)


def without_runs(text: Column, repeated: Column, min_chars: int) -> Column:
    """The text without runs of ``repeated`` chunks (``first`` and ``last`` line, in order) of ``min_chars`` characters."""
    def runs(chunk: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(chunk) - 1),
                          lambda k: (k == 0) | (F.get(chunk, k)["first"] > F.get(chunk, k - 1)["last"]))
        return _bound(starts, lambda s: F.transform(s, lambda start, k: F.struct(
            F.get(chunk, start)["first"].alias("first"),
            F.get(chunk, F.coalesce(F.get(s, k + 1), F.size(chunk)) - 1)["last"].alias("last"))))

    def left(lines: Column, gone: Column) -> Column:
        # what stands before each run, then what follows the last one
        before = F.transform(gone, lambda run, k: F.struct(
            F.coalesce(F.get(gone, k - 1)["last"] + 1, F.lit(0)).alias("first"), (run["first"] - 1).alias("last")))
        rest = F.struct(F.coalesce(F.get(gone, F.size(gone) - 1)["last"] + 1, F.lit(0)).alias("first"), (F.size(lines) - 1).alias("last"))
        kept = F.transform(F.concat(before, F.array(rest)), lambda x: F.slice(lines, x["first"] + 1, x["last"] - x["first"] + 1))
        return F.array_join(F.flatten(kept), "\n")

    def cut(lines: Column) -> Column:
        long_runs = F.filter(_bound(repeated, runs), lambda run: F.length(_joined(lines, run["first"], run["last"])) >= min_chars)
        return _bound(long_runs, lambda gone: left(lines, gone))
    return _bound(F.split(text, "\n"), cut)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_row_key", F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")))


def repeated_chunks(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Chunks that an earlier place holds: ``_row_key`` of the document, and their ``first`` and ``last`` line."""
    cut = _keyed(docs).select("_row_key", F.inline(chunks(F.col("text"), min_chars)))
    nominated = cut.groupBy("hash").count().filter("count > 1").select("hash")
    at = (cut.join(nominated, "hash", "left_semi").groupBy("_row_key")
          .agg(F.collect_set(F.struct("first", "last", "hash")).alias("_at")))
    # texts are dealt out as in remove_repeated_chunks, so that Spark shuffles them once for both
    shared = _keyed(docs).join(at, "_row_key").select(
        F.col("doc_id").cast("long").alias("doc_id"), "_row_key",
        F.inline(_bound(F.split("text", "\n"), lambda lines: F.transform("_at", lambda x: F.struct(
            x["first"].alias("first"), x["last"].alias("last"), x["hash"].alias("hash"),
            _joined(lines, x["first"], x["last"]).alias("chunk"))))))
    place = F.struct("doc_id", "_row_key", "first", "last")
    earliest = shared.groupBy("hash", "chunk").agg(F.min(place).alias("earliest"))
    return shared.join(earliest, ["hash", "chunk"]).filter(place > F.col("earliest")).select("_row_key", "first", "last")


def _with_text_left(docs: DataFrame, min_chars: int) -> DataFrame:
    repeated = (repeated_chunks(docs, min_chars).groupBy("_row_key")
                .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("_repeated")))
    left = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(
        without_runs(F.col("text"), F.col("_repeated"), min_chars))
    return _keyed(docs).join(repeated, "_row_key", "left").withColumn("_left", left).drop("_row_key", "_repeated")


def remove_repeated_chunks(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` freed of passages that an earlier place holds."""
    return _with_text_left(docs, min_chars).withColumn("text", F.col("_left")).drop("_left")


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its remaining text and how many characters were removed from it."""
    return _with_text_left(documents(spark, sf_dir).select("doc_id", "text"), MIN_CHARS).select(
        "doc_id", F.col("_left").alias("text"), (F.length("text") - F.length("_left")).alias("chars_removed"))
