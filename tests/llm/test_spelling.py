"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from tidewater.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain(counts, min_length, min_count, ratio):
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= min_length and n >= min_count}
    out = {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        out[w] = (form, n, len(near), -near[0][0] if form else None)
    rows = []
    for w, (form, n, n_near, form_n) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows.append((w, form, root, n, n_near, form_n))
    return sorted(rows)


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(1)
    seen = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randrange(2, 9)))
        for n in (5000, 900, 150, 20, 5, 1):                      # a chain of ever rarer misspellings
            seen[word] += n + rng.randrange(3)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "ü"]) + word[at + rng.randrange(2):]
            word = word or "a"
    rows = [(w, n // 2) for w, n in seen.items()] + [(w, n - n // 2) for w, n in seen.items()] + [(None, 9)]
    words = spark.createDataFrame(rows, "word string, n long").repartition(3)
    for min_length, min_count, ratio in ((2, 5, 5), (4, 2, 2), (6, 5, 5)):
        got = spelling.spelling_variants(words, min_length, min_count, ratio)
        assert sorted(map(tuple, got.collect())) == plain(seen, min_length, min_count, ratio)


def test_words_of_texts(spark):
    texts = ["Don't Über ÜBER éÀx×y÷z ÿ", "a1b_cĀd’eªf", None, "", "Ω", "the " * 3 + "THE", "x" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("word", spelling.F.lit(1))
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected[i, re.sub("[A-Z]", lambda c: c[0].lower(), run)] += 1
    assert {(r.doc_id, r.word): r.n for r in spelling.document_words(docs).collect()} == expected


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling.document_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0
