"""Quality rules: fixed limits on counts, then a hashed n-gram classifier against a fixed threshold.

The counts (words, symbols, repeated lines, repeated three-word windows) settle the clear cases.  The
rest is judged by a logistic regression over hashed n-grams of words and of characters, trained on
labelled documents.  Every partition of the sample runs its own stochastic gradient descent and the
weights are averaged; documents left out of that calibrate the probability.

A null text has no words, so it fails the rules like any text under 50 words.  Equal texts get equal
verdicts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents, labelled_sample, logistic_fit, staged, texts, word_hashes
from tidewater.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
MAX_LABELLED = 20_000    # labelled documents that the classifier is trained on, at most
BITS = 18                # the hashed features number 2 ** BITS for each kind of n-gram
KINDS = 4
EPOCHS = 3
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The numbers that the rules compare, in the order of ``COUNTS``."""
    words = text.split()
    characters = len(text.decode()) - (len(text) - len(text.translate(None, SPACES)))
    lines = [line for line in text.split(b"\n") if line.split()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (len(words), characters, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def features(text: bytes) -> np.ndarray:
    """Hashed n-grams of a whole text: an array for each kind, one word, two words, three and four bytes."""
    word, wide = word_hashes(text), np.frombuffer(text, np.uint8).astype(np.uint64)
    three = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)
    four = three[:-1] | wide[3:] << np.uint64(24)
    kinds = (word, word[:-1] * np.uint64(31) + word[1:], three, four)
    return [((h * _SPREAD) >> np.uint64(64 - BITS)).astype(np.int64) + (k << BITS) for k, h in enumerate(kinds)]


def _margin(weights: np.ndarray, grams: list[np.ndarray]) -> float:
    return float(sum(weights[g].mean() for g in grams if len(g)))


@dataclass
class QualityClassifier:
    weights: np.ndarray
    curve: np.ndarray

    def probability(self, text: bytes) -> float:
        z = self.curve @ (1.0, _margin(self.weights, features(text)))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights after a few passes of adaptive gradient descent over one partition's rows."""
    rows = [(features(t), y) for b in batches
            for t, y in zip(b.column("text").cast(pa.binary()).to_pylist(), b.column("label").to_pylist()) if t.split()]
    if not rows:
        return
    weights, squares = np.zeros(KINDS << BITS), np.full(KINDS << BITS, 1e-6)
    bias = float(np.log((sum(y for _, y in rows) + 0.5) / (sum(1 - y for _, y in rows) + 0.5)))
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            grams, label = rows[i]
            error = 1 / (1 + np.exp(-np.clip(bias + _margin(weights, grams), -30, 30))) - label
            for gram in grams:
                if len(gram):
                    at, n = np.unique(gram, return_counts=True)
                    slope = error * n / len(gram)
                    squares[at] += slope ** 2
                    weights[at] -= 0.5 * slope / np.sqrt(squares[at])
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])


def fit_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> QualityClassifier:
    """Train on at most ``max_rows`` labelled documents; ``labels`` needs ``doc_id`` and ``quality``.

    Without labelled documents every text has probability one half.
    """
    spark = docs.sparkSession
    sample = staged(labelled_sample(docs, labels, "quality", max_rows).repartition(6, "doc_id"), "rules-sample")
    kept_back = F.abs(F.xxhash64("doc_id")) % 4 == 0
    parts = sample.filter(~kept_back).select("text", "label").mapInArrow(_descend, "weights binary").collect()
    model = QualityClassifier(np.zeros(KINDS << BITS, np.float32), np.zeros(2))
    if not parts:
        return model
    model.weights = np.mean([np.frombuffer(p.weights, np.float32) for p in parts], axis=0)
    shipped = spark.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def margin(text: pa.Array) -> pa.Array:
        return pa.array([_margin(shipped.value, features(t)) for t in text.cast(pa.binary()).to_pylist()], pa.float64())

    rest = sample.filter(kept_back).select(margin("text").alias("margin"), "label").toPandas()
    if len(rest):
        model.curve = logistic_fit(rest[["margin"]].to_numpy(), rest["label"].to_numpy(), np.array([0.0, 1.0]), ridge=0.01)
    return model


def judge(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """``doc_id`` of every row with its counts, ``base_failed``, ``probability`` and the verdict ``kept``."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("text").cast(pa.binary()).to_pylist()
            counts = np.array([rule_counts(t) for t in found], np.int64).reshape(len(found), len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts.T), pa.array(map(shipped.value.probability, found), pa.float64())],
                ["doc_id", *COUNTS, "probability"])

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = texts(docs).mapInArrow(run, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, probability double")
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"),
                         (~failed & (F.col("probability") >= MIN_PROBABILITY)).alias("kept"), "probability")


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = documents(spark, sf_dir)
    return judge(docs, fit_classifier(docs, read_table(spark, sf_dir, "labels")))
