"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

A document is its set of word shingles.  ``VALUES`` minwise hashes, ``BITS`` bits of each, make a signature, and
two sets of Jaccard similarity s agree in about that share of the values.  Signatures are split into chunks.
By the pigeonhole principle, two that differ in at most ``RADIUS`` values have a chunk that differs in at most one,
so every chunk is indexed once for each value that may be wrong.  All pairs within the radius meet under a
common key, and full shingle sets decide which of them are linked.

Groups of copies can be huge, so pairs are never spelled out within a group:

* equal sets are one node from the start;
* nodes under a key are first compared with one of them, the pivot, each node with its best pivot only.  The first
  pivot is the node that meets the most others, as the least edited copy of a text does; others follow as long as
  that finds many links;
* what is left are keys whose nodes lie in several groups.  There, nodes outside the key's largest group are
  compared with all nodes of other groups, so no link between different groups is lost.  Many of them may be just
  below the wanted similarity, so each set also has a parity sketch: shingles are dealt to ``SKETCH_BITS`` bits, and
  each flips its bit.  Two sketches never differ in more bits than their sets do in shingles, so a join that
  rules out pairs by their sketches loses no link.  A pair that meets under several keys counts in its first chunk.
  The bound is close for sets of up to some hundred shingles and grows loose beyond a few thousand, where more pairs
  are left to the full comparison.

One text, node or group may hold a large part of all rows, so joins on these deal its rows to many tasks.

A text without words has no shingles and is linked with nothing, null texts included.  Rows that share an id
are separate documents with that id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tidewater.llm.common import documents, staged, texts, word_hashes

CHUNKS, WIDTH = 12, 5
VALUES = CHUNKS * WIDTH
RADIUS = 2 * CHUNKS - 1
BITS = 12                # of each value, so that a chunk fits a 64-bit integer
SKETCH_BITS = 1024
PIVOT_ROUNDS = 6         # at most
WORTHWHILE = 0.01        # links per node that a pivot round must find for another to follow
BLOCKS = 256             # for the rows of one value in a join

_SEEDS = np.random.default_rng(11).integers(1, 2 ** 63, VALUES, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles of ``width`` words, A-Z lowered.

    A text of fewer words is one shingle, and a text without words has none.
    """
    words = word_hashes(text.lower())
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    h = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        h = mix(h + words[i:len(words) - width + 1 + i])
    return np.unique(h)


def signature(found: np.ndarray) -> np.ndarray:
    """``BITS`` bits of each minwise hash of a shingle set."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(found), 4096):
        least = np.minimum(least, np.multiply.outer(_SEEDS, found[at:at + 4096]).min(axis=1))
    return (mix(least) >> np.uint64(64 - BITS)).astype("<u2")


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` bits whether it gets an odd number of shingles, as 64-bit integers."""
    odd = np.bincount(((found >> np.uint64(20)) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def packed_chunks(values: np.ndarray) -> np.ndarray:
    """The chunks of a signature as 64-bit integers."""
    return (values.reshape(CHUNKS, WIDTH).astype(np.int64) << (BITS * np.arange(WIDTH))).sum(axis=1)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk with each of its values left out in turn.

    The last four bits of a key are the number of its chunk.
    """
    values = signatures.reshape(len(signatures), CHUNKS, WIDTH).astype(np.uint64)
    keys = []
    for left_out in range(WIDTH):
        h = np.arange(CHUNKS, dtype=np.uint64)[None, :] * np.uint64(WIDTH) + np.uint64(left_out)
        for i in range(WIDTH):
            if i != left_out:
                h = mix(h * np.uint64(65599) + values[:, :, i] + np.uint64(1))
        keys.append(h & ~np.uint64(15) | np.arange(CHUNKS, dtype=np.uint64))
    return np.concatenate(keys, axis=1)


def _profile(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            signatures = [signature(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(map(len, sets), pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([None if s is None else s.tobytes() for s in signatures], pa.binary()),
                 pa.array([None if s is None else packed_chunks(s) for s in signatures], pa.list_(pa.int64())),
                 pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_key", "signature", "chunks", "sketch"])
    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(-1, VALUES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(index_keys(signatures).view(np.int64).ravel()),
                 pa.array(np.repeat(batch.column("node").to_numpy(), CHUNKS * WIDTH))], ["key", "node"])


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingles(t, width).tobytes() for t in part.column("text").cast(pa.binary()).to_pylist()]
                keys = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], ["set_key", "shingles"])
    return run


@F.arrow_udf(LongType())
def shared_shingles(a: pa.Array, b: pa.Array) -> pa.Array:
    """Size of the intersection of two sorted shingle sets."""
    return pa.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                     for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())


@F.arrow_udf(IntegerType())
def signature_distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many values of two signatures differ."""
    x, y = (np.frombuffer(b"".join(s.to_pylist()), "<u2").reshape(-1, VALUES) for s in (a, b))
    return pa.array((x != y).sum(axis=1).astype(np.int32))


def may_link(percent: int) -> Column:
    """Whether sizes and sketches of two sets (``n_a``, ``sketch_a`` and ``n_b``, ``sketch_b``) allow a link."""
    differing = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64))
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & ((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))


def first_meeting() -> Column:
    """Whether ``key`` belongs to the first chunk in which ``chunks_a`` and ``chunks_b`` have at most one differing value."""
    chunk = F.col("key").bitwiseAND(F.lit(15))
    value = (1 << BITS) - 1

    def shares_key(differing: Column) -> Column:
        rest = (F.lit(~(value << (BITS * i))).cast("long") for i in range(WIDTH))
        return reduce(Column.__or__, (differing.bitwiseAND(r) == 0 for r in rest))

    earlier = F.transform(F.zip_with("chunks_a", "chunks_b", lambda a, b: a.bitwiseXOR(b)), lambda x, i: (i < chunk) & shares_key(x))
    return ~F.exists(earlier, lambda x: x)


def dealt_join(rows: DataFrame, facts: DataFrame, on: str, by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``facts``, which has one row for each value of ``on``.

    One value may belong to a large part of all rows.  The rows of a value are dealt to ``BLOCKS`` blocks by a hash
    of ``by``, and its fact is copied to those blocks that have rows, so no task gets more than a block of them.
    """
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(by), F.lit(BLOCKS)))
    copies = rows.select(on, "_block").distinct().join(facts, on)
    return rows.join(copies, [on, "_block"], how).drop("_block")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has a single ``b``, which is itself no ``a``."""
    ends = edges.select(F.col("a").alias("node"), "b").union(edges.select("b", F.lit(None).cast("long")))
    open_ends = ends.groupBy("node").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.count_if(F.isnull("b")).alias("centre"))
    return not open_ends.agg(F.count_if(F.expr("low is not null and (low < high or centre > 0)"))).first()[0]


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every other node of ``edges`` (a, b).

    Each round links all neighbours of a node to the smallest of them, first the larger neighbours and then the
    smaller ones, until only stars are left.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "edges")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = dealt_join(both, least, "a", "b").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = staged(large.distinct(), "large")       # read three times below
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = dealt_join(large, least, "a", "b").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        edges = staged(small.union(least.select("a", "least")).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _links(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, root_a, b, root_b) whose full shingle sets are similar enough."""
    def with_both(pairs: DataFrame, facts: DataFrame) -> DataFrame:
        for end, other in ("ab", "ba"):
            own = facts.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in facts.columns if c != "node"))
            pairs = dealt_join(pairs, own, end, other)
        return pairs

    pairs = staged(pairs, "pairs")
    near = staged(with_both(pairs, nodes)
                  .filter(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
                  .filter(signature_distance("signature_a", "signature_b") <= RADIUS)
                  .select(*pairs.columns, (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("n")), "near")
    compared = with_both(near, sets).select(*near.columns, shared_shingles("shingles_a", "shingles_b").alias("shared"))
    return compared.filter(100 * F.col("shared") >= percent * (F.col("n") - F.col("shared"))).select(*pairs.columns)


def _grouped(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return members.withColumn("root", F.col("node"))
    return members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _merged(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """``roots`` after groups that ``links`` connect have become one."""
    joined = connected(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    if roots is None:
        return joined
    moved = dealt_join(roots, joined.select(F.col("node").alias("root"), F.col("root").alias("new_root")), "root", "node", "left")
    return staged(moved.select("node", F.coalesce("new_root", "root").alias("root")).unionByName(joined), "roots")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``group`` of every row of ``docs``.

    Documents are linked when 100 * shared shingles >= ``percent`` * all their shingles.  ``component_id`` is the
    smallest id that links reach.  ``group`` numbers the groups; it is null for rows without words.
    """
    docs = texts(docs).withColumn("text_hash", F.xxhash64("text"))
    profile = staged(docs.mapInArrow(_profile(width), "doc_id long, text_hash long, n_shingles long, set_key binary, signature binary, chunks array<long>, sketch array<long>"), "profiles")
    nodes = staged(profile.filter("n_shingles > 0").groupBy("set_key")
                   .agg(F.min("doc_id").alias("smallest"), F.min(F.struct("doc_id", "text_hash")).alias("example"),
                        F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"),
                        F.min("chunks").alias("chunks"), F.min("sketch").alias("sketch"))
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")
    keys = nodes.select("node", "signature").mapInArrow(_index, "key long, node long")
    shared_keys = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size")).filter("low < high")
    members = staged(keys.join(shared_keys.select("key", "size"), "key"), "members")
    meets = staged(members.groupBy("node").agg(F.sum("size").alias("meets")), "meets")
    members = members.select("key", "node").join(meets, "node")
    active = nodes.join(meets, "node", "left_semi")
    example = active.select("example.*")
    sets = staged(docs.join(example, docs["doc_id"].eqNullSafe(example["doc_id"]) & (docs["text_hash"] == example["text_hash"]), "left_semi")
                  .select("text").mapInArrow(_shingle_sets(width), "set_key binary, shingles binary")
                  .join(active.select("set_key", "node"), "set_key").dropDuplicates(["node"]).select("node", "shingles"), "sets")
    described = nodes.select("node", "n_shingles", "signature")

    roots, active_nodes = None, meets.count()
    turns = iter(range(PIVOT_ROUNDS))
    turn = next(turns)
    while True:
        grouped = _grouped(members, roots)
        rank = F.xxhash64("node", F.lit(turn)) if turn else F.struct("meets", "node")
        mixed = grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                           F.max_by(F.struct(F.col("node").alias("b"), F.col("root").alias("root_b")), rank)
                                           .alias("pivot")).filter("low < high")
        if turn is not None:
            met = (grouped.join(mixed.select("key", "pivot"), "key").filter("root != pivot.root_b")
                   .groupBy("node", "root", "pivot").count())
            pairs = (met.groupBy("node", "root").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
                     .select(F.col("node").alias("a"), F.col("root").alias("root_a"), "pivot.*"))
        else:
            grouped = grouped.join(mixed.select("key"), "key", "left_semi")
            sizes = grouped.groupBy("key", "root").count()
            largest = sizes.groupBy("key").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
            inside = grouped.join(nodes.select("node", F.col("n_shingles").alias("n_b"), F.col("chunks").alias("chunks_b"),
                                               F.col("sketch").alias("sketch_b")), "node")
            outside = inside.join(largest, "key").filter("root != largest").select(
                "key", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("n_b").alias("n_a"),
                F.col("chunks_b").alias("chunks_a"), F.col("sketch_b").alias("sketch_a"))
            both = (outside.join(inside, "key").filter((F.col("root") != F.col("root_a")) & may_link(percent) & first_meeting())
                    .select(F.struct("a", "root_a").alias("one"), F.struct(F.col("node").alias("a"), F.col("root").alias("root_a")).alias("other")))
            pairs = (both.select(F.greatest("one", "other").alias("one"), F.least("one", "other").alias("other")).distinct()
                     .select("one.*", F.col("other.a").alias("b"), F.col("other.root_a").alias("root_b")))
        found = _links(pairs, described, sets, percent).select("root_a", "root_b").distinct()
        found = staged(found, "links")
        new = found.count()
        if new:
            roots = _merged(roots, found)
        if turn is None:
            break
        turn = next(turns, None) if new > WORTHWHILE * active_nodes else None
    ids = staged(_grouped(nodes.select("node", "set_key", "smallest"), roots), "groups")
    component = ids.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = dealt_join(ids, component, "root", "node").select("set_key", "component_id", F.col("root").alias("group"))
    return (dealt_join(profile.select("doc_id", "text_hash", "n_shingles", "set_key"), groups, "set_key", "doc_id", "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of every group of near duplicates, that with the smallest id, with all columns of ``docs``.

    Rows without words all stay.
    """
    found = near_duplicates(docs, width, percent).filter("group is not null")
    kept = found.groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept.*")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.coalesce(F.regexp_like("text", F.lit(r"[^ \t\n\r\x0B\f]")), F.lit(False)).alias("has_words"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["text_hash"] == kept["text_hash"])
    one_each = (rows.filter("has_words").join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*"))
    return one_each.unionByName(rows.filter("not has_words").select("row.*"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document, by shingles of two words, and whether it is the one to keep."""
    found = near_duplicates(documents(spark, sf_dir), width=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
