"""Groups of spelling variants: rare words that differ from a far more frequent one by a single character.

Two words one edit apart are found without comparing all words.  The shorter one is cut into two disjoint chunks, its
halves.  One edit can touch only one of them, so the other half appears unchanged in the longer word, where it starts at the
same place or one further on.  The longer word contributes its positional grams of that length; those that start more
than one place from the chunk cannot match and are not made.  Words that share a gram and a chunk are then compared in full.

A rare word takes the most frequent word near it as its form, and the form of that form, and so on, leads to its root.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import staged, texts

SLICE = 4 << 20                               # text that is split into words at once
ROWS = 50_000                                 # rows that leave a task together

# ASCII letters, lowered, and all bytes of other characters; the rest separates words
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
_FOREIGN = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")     # characters outside U+00C0 to U+00FF


def text_words(text: bytes) -> Counter:
    """How often each run of letters from A to Z or from U+00C0 to U+00FF occurs; only A to Z are lower-cased."""
    found, at = Counter(), 0
    text = text.translate(_LETTERS)
    while at < len(text):
        end = text.find(b" ", at + SLICE)
        end = len(text) if end < 0 else end
        found.update(_FOREIGN.sub(b" ", text[at:end]).split())
        at = end
    return found


def document_words(docs: DataFrame) -> DataFrame:
    """The different words of every document: ``doc_id``, ``word`` and ``n``, its occurrences.  A null text has none."""
    def batch(ids: list, sizes: list[int], words: list[bytes], counts: list[int]) -> pa.RecordBatch:
        owner = pa.array([i for i, size in zip(ids, sizes) for _ in range(size)], pa.int64())
        return pa.RecordBatch.from_arrays([owner, pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["doc_id", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, words, counts = [], [], [], []
        for part in batches:
            for i in range(part.num_rows):
                found = text_words(part.column(1)[i].as_buffer().to_pybytes())
                ids.append(part.column(0)[i].as_py())
                sizes.append(len(found))
                words += found.keys()
                counts += found.values()
                if len(words) > ROWS:
                    yield batch(ids, sizes, words, counts)
                    ids, sizes, words, counts = [], [], [], []
        yield batch(ids, sizes, words, counts)

    return texts(docs).select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``word`` and ``near`` that differ by one inserted, deleted or replaced character, in both directions.

    ``words`` has different words of two or more characters and their ``n``; pairs carry ``near_n``.
    """
    size, half = F.char_length("word"), F.floor(F.char_length("word") / 2).cast("int")

    def key(length, part: int, text):
        return F.struct(length.alias("length"), F.lit(part).alias("part"), text.alias("text"))

    chunks = words.select("word", "n", half.alias("half"), size.alias("size"), F.explode(F.array(
        key(size, 0, F.substring("word", F.lit(1), half)), key(size, 1, F.substring("word", half + 1, size)))).alias("key"))
    grams = []
    for shift in (0, 1):                                   # how much longer this word is than the chunks' word
        length = size - shift
        cut = F.floor(length / 2).cast("int")
        grams += [key(length, 0, F.substring("word", F.lit(1), cut)), key(length, 1, F.substring("word", cut + shift + 1, length))]
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), size.alias("near_size"), F.explode(F.array(*grams)).alias("key"))
    # words of one length meet twice, and both halves match when a character was inserted between them: each pair counts once
    once = ((F.col("size") < F.col("near_size")) | (F.col("word") < F.col("near"))) & (
        (F.col("key.part") == 0) | (F.expr("left(word, half)") != F.expr("left(near, half)")))
    found = chunks.join(grams, "key").filter(once & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(both))


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent enough word with its ``form`` and ``root``.

    ``words`` has ``word`` and ``n`` and may name a word in many rows, whose counts are added.  The form is the near word
    with the largest count (of equal ones the first in code-point order), if that is at least ``ratio`` times the word's own.
    Null words are left out.  A word without a form is its own root.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms get more frequent and end")
    counts = staged(words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
                    .filter(F.col("n") >= min_count), "words")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    has_form = -F.col("best.n") >= ratio * F.col("n")
    forms = staged(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.n")).alias("form_n")), "word-forms")
    # counts grow by the ratio with each step, which limits the way to the root; every round doubles the steps taken
    steps = math.log(max(counts.agg(F.max("n")).first()[0] or 1, min_count) / max(min_count, 1), ratio)
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1))) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
