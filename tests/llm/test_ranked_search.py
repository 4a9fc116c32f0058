"""Ranked search against a plain scan of all documents."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidewater.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return WORD.findall("".join(c.lower() if c < "\x7f" else c for c in text or ""))


def plain(docs, queries, k):
    held = [(i, Counter(terms_of(t))) for i, t in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    in_docs = Counter(t for _, c in held for t in c)
    out = []
    for query, text in queries:
        found = []
        for i, c in held:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms_of(text)) if t in c)
            if score > 0:
                found.append((-score, i))
        out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k])]
    return sorted(out)


def made_up(rng, n):
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["É", "éa-b", "C3PO", " x", "_"]
    return [(rng.randrange(10**6), " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for _ in range(n)]


def test_same_as_plain_scan(spark, monkeypatch):
    rng = random.Random(3)
    docs = list(dict(made_up(rng, 700)).items())
    docs += [(10**7 + i, docs[i][1]) for i in range(60)]          # copies tie and are ranked by id
    docs += [(5, None), (6, ""), (7, "..."), (None, "w1 w2"), (8, "w1 " * 70_000)]
    queries = [(i, t) for i, (_, t) in enumerate(made_up(rng, 30))] + [(90, None), (91, "!!"), (92, "unknownword")]
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 200)
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    got = ranked_search.rank_documents(index, spark.createDataFrame(queries, "query_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == plain(docs, queries, 10)


def test_index_files_hold_few_shards(spark):
    docs = spark.range(0, 5 * ranked_search.SHARD_ROWS, 1, 1).selectExpr("id as doc_id", "concat('w', id) as text")
    files = ranked_search.build_index(docs).groupBy(F.input_file_name()).count().collect()
    assert sum(n for _, n in files) == 5 and max(n for _, n in files) <= ranked_search.FILE_SHARDS


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b", 3)], "doc_id long, text string, score long")
    query = spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert ranked_search.rank_documents(ranked_search.build_index(none), query).count() == 0
    assert ranked_search.rank_documents(ranked_search.build_index(some), query.limit(0)).count() == 0
    assert [r.doc_id for r in ranked_search.rank_documents(ranked_search.build_index(some), query).collect()] == [1]
