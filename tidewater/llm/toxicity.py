"""Toxicity scores from two class-conditional Kneser-Ney models.

A word is read letter by letter.  One model gives the probability of each next letter, given the
word so far, in documents labelled toxic; the other does so for the remaining documents.  Both work
on continuation counts, the number of different documents that hold an expression, discount them
and back off to counts that the two classes share.  An expression too rare to judge therefore gets
the same probability from both, while an insult's stem is recognised whatever ending it carries.

The difference of the two log-likelihoods, divided by the number of words, is taken over the whole
document and over its few most suspicious words.  A logistic curve, fitted on labelled documents
that were not counted, turns both into a probability.

Texts without words, null ones included, score like a document with no evidence either way.  Equal
texts get equal scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.common import documents, fold, labelled_sample, logistic_fit, staged, texts
from tidewater.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
END = "."                # ends a word; it never occurs inside one
LONGEST = 16             # letters of a word that are counted apart; the rest is read as one ending
TOP = 3                  # most suspicious words of a document
DISCOUNT = 2.0
PRIOR = np.array([-4.0, 0.0, 2.0])  # intercept, whole text, top words: holds where few labels fit the curve
MAX_LABELLED = 20_000    # labelled documents that the models are fitted on, at most
MEMORY = 1_000_000       # words whose ratio a worker remembers
THRESHOLD = 0.3


def words(text: str) -> set[str]:
    """Different words of a text in lower case; punctuation stuck to a word does not hide it."""
    return set(WORD.findall(text.lower()))


def steps(word: str) -> list[str]:
    """The word letter by letter, from the empty start to its end."""
    return [*(word[:i] for i in range(min(len(word), LONGEST) + 1)), word[:LONGEST] + END]


def expression_hash(part: str) -> int:
    """The hash that Spark's ``xxhash64`` gives a text, as an unsigned number."""
    return xxh64_intdigest(part.encode(), 42)


@dataclass
class ToxicityModel:
    """Log-ratios (toxic over ordinary) by the hash of an expression: ``step`` of reaching it from the one before it, and
    ``leave`` of going on from it to something too rare to tell."""

    hashes: np.ndarray
    step: np.ndarray
    leave: np.ndarray
    curve: np.ndarray
    known: dict[str, float] = field(default_factory=dict)
    table: dict[int, tuple[float, float]] = field(default_factory=dict)

    def ratio(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if not self.table:
                self.table = dict(zip(self.hashes.tolist(), zip(self.step.tolist(), self.leave.tolist())))
            found, leave = 0.0, self.table.get(expression_hash(""), (0.0, 0.0))[1]
            for part in steps(word)[1:]:
                step = self.table.get(expression_hash(part))
                if step is None:
                    found += leave
                    break
                found, leave = found + step[0], step[1]
            if len(self.known) >= MEMORY:
                self.known.clear()
            self.known[word] = found
        return found

    def evidence(self, text: str) -> tuple[float, float]:
        """Log-likelihood ratio per word, of the whole text and of its ``TOP`` words."""
        ratios = sorted(map(self.ratio, words(text)), reverse=True)
        return (sum(ratios) / len(ratios), sum(ratios[:TOP]) / TOP) if ratios else (0.0, 0.0)

    def score(self, text: str) -> float:
        z = self.curve[0] + float(np.dot(self.curve[1:], self.evidence(text)))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _count_expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label].update({part for word in words(text) for part in steps(word)})
        parts = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string())] + [
            pa.array([n[p] for p in parts], pa.int64()) for n in counts], ["part", "ordinary", "toxic"])


def _ratios(counts: DataFrame) -> DataFrame:
    """Discounted, backed-off log-ratios: ``hash``, ``step`` and ``leave`` of each expression that is frequent in a class.

    ``counts`` has the documents of both classes that hold each expression.  Where both counts are within the discount,
    both classes have only what they share, and ``leave`` of the expression before says all there is to say.
    """
    kept = [F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) for c in ("ordinary", "toxic")]
    inner = (counts.filter("part != ''").groupBy(F.expr("left(part, char_length(part) - 1)").alias("before"))
             .agg(*[(F.sum(k) + DISCOUNT).alias(c) for k, c in zip(kept, ("all_ordinary", "all_toxic"))], (F.sum(F.col("ordinary") + F.col("toxic")) + 1).alias("shared")))
    # what the discount sets free in a context goes to the shared counts; one unit stays for the unseen
    share = (F.col("ordinary") + F.col("toxic")) / F.col("shared") * DISCOUNT
    step = F.log((kept[1] + share) / F.col("all_toxic")) - F.log((kept[0] + share) / F.col("all_ordinary"))
    frequent = counts.filter((F.greatest("ordinary", "toxic") > DISCOUNT) | (F.col("part") == "")).withColumn("before", F.expr("left(part, char_length(part) - 1)"))
    steps_in = frequent.join(inner, "before", "left").select("part", F.when(F.col("part") == "", 0.0).otherwise(step).alias("step"))
    leaves = inner.select(F.col("before").alias("part"), F.log(F.col("all_ordinary") / F.col("all_toxic")).alias("leave"))
    return steps_in.join(leaves, "part", "left").select(F.xxhash64("part").alias("hash"), "step", F.coalesce("leave", F.lit(0.0)).alias("leave"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> ToxicityModel:
    """Fit both models and the logistic curve on at most ``max_rows`` labelled documents.

    ``labels`` needs ``doc_id`` and ``toxic``.  Two of three documents are counted; the third fits the
    curve.  Without labelled documents every text scores one half.
    """
    spark = docs.sparkSession
    sample = staged(labelled_sample(docs, labels, "toxic", max_rows).repartition(12, "doc_id"), "toxicity-sample")
    counted = F.abs(F.xxhash64("doc_id")) % 3 != 0
    counts = (sample.filter(counted).select("text", "label")
              .mapInArrow(_count_expressions, "part string, ordinary long, toxic long")
              .groupBy("part").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    ratios = _ratios(staged(counts, "toxicity-counts")).toArrow()
    model = ToxicityModel(*(ratios.column(c).to_numpy() for c in ("hash", "step", "leave")), np.zeros(3))
    model.hashes = model.hashes.view(np.uint64)
    shipped = spark.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shipped.value.evidence(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.float64()) for i in range(2)]
                                             + [batch.column("label").cast(pa.int32())], ["whole", "top", "label"])

    rest = (sample.filter(~counted).select("text", "label")
            .mapInArrow(evidence, "whole double, top double, label int").toPandas())
    if len(rest):
        model.curve = logistic_fit(rest[["whole", "top"]].to_numpy(), rest["label"].to_numpy(), PRIOR)
    return model


def toxicity_score(model: ToxicityModel, spark: SparkSession):
    """A column function: text to score (0 to 1, higher is more toxic)."""
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array([shipped.value.score(t or "") for t in text.to_pylist()], pa.float64())
    return score


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score stays under ``threshold``, with all their columns."""
    score = toxicity_score(fit_toxicity(docs, labels), docs.sparkSession)
    return docs.filter(score("text") < threshold)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; labels of the fold kept for evaluation are never learned."""
    docs = texts(documents(spark, sf_dir))
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, spark)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
