"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration.

A document is described by a few statistics of its whole text, such as the share of capitals and of
symbols, how often words and lines repeat, and word and line lengths.  Random cosines of these
statistics approximate a Gaussian kernel.  Each partition sums its part of the normal equations, so
fitting moves one small matrix per partition, and a ridge solution gives the raw score.  An isotonic
curve, fitted on labelled documents left out of those sums, turns raw scores into probabilities.

An empty or null text has statistics of its own (all zero) and gets a score like any other.  Equal texts get
equal scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents, fold, labelled_sample, staged, texts
from tidewater.sources.tables import read_table

MAX_LABELLED = 30_000    # labelled documents that the model is fitted on, at most
COSINES = 256
WIDTH = 3.0              # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1.0
THRESHOLD = 0.3
SEED = 7

#: Classes of bytes whose share in a text is a statistic.
BYTE_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"!?", b"|",
                b"#*$%&<>=+~^_@\\/{}[]", b"'\"();:-")
_CLASS = np.full(256, len(BYTE_CLASSES))
for _i, _members in enumerate(BYTE_CLASSES):
    _CLASS[list(_members)] = _i
STATISTICS = len(BYTE_CLASSES) + 10


def statistics(text: bytes) -> np.ndarray:
    """Numbers that describe a whole text, none of which grows faster than the logarithm of its length."""
    words = text.split()
    if not words:
        return np.zeros(STATISTICS)
    n, counts = len(words), Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    bytes_of = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=len(BYTE_CLASSES) + 1) / len(text)
    doubled = sum(a == b for a, b in zip(words, words[1:]))
    lengths = np.fromiter(map(len, words), np.int64, n)
    return np.concatenate([bytes_of, [
        np.log1p(n), np.log(lengths.mean()), np.log1p(lengths.std()), len(counts) / n, np.log1p(n) * len(counts) / n,
        counts.most_common(1)[0][1] / n, doubled / n, len(set(lines)) / len(lines), np.log(n / len(lines))]])


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray          # the isotonic curve: raw scores and their probabilities
    probability: np.ndarray

    def cosines(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(z @ self.directions + self.phases), np.ones(len(x))])

    def score(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        return np.interp(self.cosines(np.array([statistics(t) for t in texts])) @ self.weights, self.raw, self.probability)


def _partition_sums(df: DataFrame, terms) -> np.ndarray:
    """Sum of ``terms(x, y)`` over all rows; each partition sends its own sum only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column("x").to_pylist())
                part = terms(x, batch.column("label").to_numpy().astype(float))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = [np.frombuffer(r.total) for r in df.select("x", "label").mapInArrow(run, "total binary").collect()]
    return np.sum(parts, axis=0)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool-adjacent-violators: a rising curve through the blocks' mean scores and mean labels."""
    order = np.argsort(raw, kind="stable")
    blocks: list[list[float]] = []          # rows, sum of scores, sum of labels
    for s, y in zip(raw[order], label[order]):
        blocks.append([1.0, s, y])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][0] >= blocks[-1][2] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    n, scores, labels = np.array(blocks).T
    # half a row of either label keeps the ends off 0 and 1, and a slight slope keeps the order of scores
    return scores / n, np.maximum.accumulate((labels + 0.5 * label.mean()) / (n + 0.5))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents; ``labels`` needs ``doc_id`` and ``quality``.

    Three of four documents enter the normal equations and the fourth fits the isotonic curve.
    Without labelled documents every text scores one half.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [statistics(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(x, pa.list_(pa.float64())),
                                              batch.column("label").cast(pa.int32())], ["doc_id", "x", "label"])

    sample = labelled_sample(docs, labels, "quality", max_rows).repartition(12, "doc_id")
    described = staged(sample.mapInArrow(describe, "doc_id long, x array<double>, label int"), "quality-sample")
    kept_back = F.abs(F.xxhash64("doc_id")) % 4 == 0
    random = np.random.default_rng(SEED)
    model = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), random.normal(size=(STATISTICS, COSINES)) / WIDTH,
                         random.uniform(0, 2 * np.pi, COSINES), np.zeros(COSINES + 1), np.zeros(1), np.full(1, 0.5))
    fitted = described.filter(~kept_back)
    moments = _partition_sums(fitted, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x ** 2).sum(0)]))
    if not np.ndim(moments):
        return model
    n, total, squares = moments[0], moments[1:STATISTICS + 1], moments[STATISTICS + 1:]
    model.mean = total / n
    model.scale = np.sqrt(np.maximum(squares / n - model.mean ** 2, 0)) + 1e-3

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.cosines(x)
        return (z.T @ np.column_stack([z, y])).ravel()

    sums = _partition_sums(fitted, normal_equations).reshape(COSINES + 1, COSINES + 2)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(COSINES + 1), sums[:, -1])
    rest = described.filter(kept_back).select("x", "label").toPandas()
    if len(rest):
        x, y = np.array(rest["x"].tolist()), rest["label"].to_numpy(float)
        model.raw, model.probability = isotonic(model.cosines(x) @ model.weights, y)
    return model


def quality_score(model: QualityModel, spark: SparkSession):
    """A column function: text to the probability that it is of good quality."""
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(shipped.value.score([t or b"" for t in text.cast(pa.binary()).to_pylist()]), pa.float64())
    return score


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    score = quality_score(fit_quality(docs, labels), docs.sparkSession)
    return docs.filter(score("text") >= threshold)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; labels of the fold kept for evaluation are never learned."""
    docs = texts(documents(spark, sf_dir))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_quality(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, spark)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
