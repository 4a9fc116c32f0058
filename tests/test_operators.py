"""Operator tests on small frames built here, including nulls, ties, duplicates and disorder."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators.latest import change_feed, latest_non_null, scd2_history, scd2_merge
from tidewater.plans.observability import parse_tag_expression
from tidewater.streaming.core import append_batch

T = dt.datetime


def test_latest_non_null_ignores_nulls_order_and_null_seq(spark):
    rows = [("k", 3, None, "x"), ("k", 1, "a", None), ("k", 2, "", "y"), ("k", None, "zz", "zz"),
            ("j", None, "only-null-seq", None), ("m", 5, None, None)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "key string, seq int, a string, b string").repartition(3)
    got = {r.key: (r.a, r.b) for r in latest_non_null(df, ["key"], "seq", ["a", "b"]).collect()}
    assert got["k"] == ("", "x")      # '' is a value and overwrites; null never erases
    assert got["j"] == (None, None)   # rows without sequence are ignored
    assert got["m"] == (None, None)


def test_latest_non_null_same_for_any_partitioning(spark):
    rows = [(f"k{i % 7}", i, (None if i % 3 == 0 else f"v{i}")) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, seq int, v string")
    a = sorted(latest_non_null(df.repartition(1), ["key"], "seq", ["v"]).collect())
    b = sorted(latest_non_null(df.repartition(13, "seq"), ["key"], "seq", ["v"]).collect())
    assert a == b


def test_change_feed_inserts_and_postimages(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, "B"), (3, "c"), (4, None), (5, "e")], "k int, v string")
    got = {(r.k, r.v, r.change_type) for r in change_feed(before, after, ["k"], ["v"]).collect()}
    assert got == {(2, "B", "update_postimage"), (3, "c", "update_postimage"), (4, None, "update_postimage"),
                   (5, "e", "insert")}


def test_scd2_merge_closes_changed_and_opens_new(spark):
    schema = "k int, v string"
    empty = spark.createDataFrame([], "k int, v string, valid_from timestamp, valid_to timestamp")
    s1 = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (9, "gone")], schema)
    s2 = spark.createDataFrame([(1, "a"), (2, "B"), (3, "c"), (4, "new")], schema)
    t1, t2 = T(2026, 1, 1), T(2026, 1, 2)
    h = scd2_merge(scd2_merge(empty, s1, ["k"], ["v"], F.lit(t1)), s2, ["k"], ["v"], F.lit(t2))
    got = {(r.k, r.v, r.valid_from, r.valid_to) for r in h.collect()}
    assert got == {(1, "a", t1, None), (2, "b", t1, t2), (2, "B", t2, None), (3, None, t1, t2), (3, "c", t2, None),
                   (4, "new", t2, None), (9, "gone", t1, None)}


def test_scd2_history_skips_repeats(spark):
    rows = [(1, "a", T(2026, 1, 1)), (1, "a", T(2026, 1, 2)), (1, "b", T(2026, 1, 3)), (1, "a", T(2026, 1, 4)),
            (2, None, T(2026, 1, 1)), (2, None, T(2026, 1, 5))]
    df = spark.createDataFrame(rows, "k int, v string, ts timestamp")
    got = {(r.k, r.v, r.valid_from, r.valid_to) for r in scd2_history(df, ["k"], ["v"], "ts", ["ts"]).collect()}
    assert got == {(1, "a", T(2026, 1, 1), T(2026, 1, 3)), (1, "a", T(2026, 1, 4), None),
                   (1, "b", T(2026, 1, 3), T(2026, 1, 4)), (2, None, T(2026, 1, 1), None)}


def test_tag_expression_groups():
    assert parse_tag_expression("env:prod, tier:T0 ;team:data:x;; ,") == [
        [("env", "prod"), ("tier", "T0")], [("team", "data:x")]]
    assert parse_tag_expression("flag") == [[("flag", "")]]
    assert parse_tag_expression("") == []


def test_clustered_files_can_be_skipped(spark, tmp_path):
    """Rows of one key lie in few of the files, though they arrive in all partitions."""
    rows = spark.range(4000).select(F.concat(F.lit("p"), F.col("id") % 10).alias("p"), (F.col("id") % 97).alias("r")).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        append_batch(rows, str(tmp_path), 0, cluster_by=["p", "r"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(str(tmp_path)).groupBy(F.input_file_name()).agg(F.min(F.struct("p", "r")).alias("a"), F.max(F.struct("p", "r")).alias("b")).collect()
    assert len(files) == 8
    assert sum(f.a <= ("p3", 50) <= f.b for f in files) <= 2
