"""Keyed latest-state operators: latest non-null value per column, upsert, change feed, SCD2.

All of them are expressed as aggregations or joins on the key, so Spark pre-aggregates on the
map side (``max_by`` has a partial aggregate) and a hot key never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_non_null(df: DataFrame, keys: list[str], seq: str, columns: list[str],
                    renames: dict[str, str] | None = None) -> DataFrame:
    """Per key and per column, the value of the row with the greatest ``seq`` where it is not null.

    Null values never erase an earlier value; rows with a null ``seq`` are ignored; the order
    the rows arrive in does not matter.  Ties on ``seq`` pick any of the tied values.
    """
    renames = renames or {}
    s = F.col(seq)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull() & s.isNotNull(), s)).alias(renames.get(c, c))
            for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (a list of descending sort columns).

    Implemented as ``max_by(struct(*), struct(order))`` so it aggregates partially on the map side.
    """
    cols = df.columns
    ordering = F.struct(*order)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), ordering)
                                   .alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols if c not in keys])


def insert_only_merge(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose key is not yet in ``target``, one per key (insert-only merge)."""
    new = source.join(target.select(key).distinct(), key, "left_anti")
    return new.dropDuplicates([key])


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, comparing nulls as equal values."""
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])


def change_feed(before: DataFrame, after: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Post-image change feed between two states of a keyed table.

    One row per key present after whose row is new (``insert``) or differs null-safely in any
    of ``columns`` (``update_postimage``).  Keys never disappear in the tables this serves,
    so no delete rows are produced.
    """
    b = before.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in columns]).withColumn("_b_present", F.lit(True))
    j = after.join(b, keys, "left")
    differs = null_safe_differs([F.col(c) for c in columns], [F.col(f"_b_{c}") for c in columns])
    out = j.filter(F.col("_b_present").isNull() | differs)
    return out.select(*keys, *columns,
                      F.when(F.col("_b_present").isNull(), F.lit("insert"))
                      .otherwise(F.lit("update_postimage")).alias("change_type"))


def scd2_history(versions: DataFrame, keys: list[str], check_cols: list[str], valid_from: str,
                 order: list[str]) -> DataFrame:
    """Type-2 history from a sequence of versions per key.

    Versions are taken per key in ``order``; a version opens a new history row only when its
    check columns differ null-safely from the previous version (the open row).  ``valid_to`` is
    the next history row's ``valid_from``.  The window is per key, so work spreads over keys.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
    prev = [F.lag(F.col(c)).over(w) for c in check_cols]
    first = F.row_number().over(w) == 1
    opened = versions.withColumn("_opens", first | null_safe_differs([F.col(c) for c in check_cols], prev))
    hist = opened.filter("_opens")
    w2 = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
    hist = hist.withColumn("valid_to", F.lead(F.col(valid_from)).over(w2))
    return (hist.select(*keys, *check_cols, F.col(valid_from).alias("valid_from"), "valid_to")
            .withColumn("is_current", F.col("valid_to").isNull()))


def scd2_merge(history: DataFrame, snapshot: DataFrame, keys: list[str], check_cols: list[str],
               snapshot_time: Column) -> DataFrame:
    """Apply one snapshot to an SCD2 table with the ``check`` strategy.

    Open rows whose check columns changed are closed at ``snapshot_time`` and a new open row
    is added; new keys get an open row; keys absent from the snapshot stay open.
    """
    open_rows = history.filter(F.col("valid_to").isNull())
    closed_rows = history.filter(F.col("valid_to").isNotNull())
    snap = snapshot.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in check_cols]).withColumn("_n", F.lit(True))
    j = open_rows.join(snap, keys, "full_outer")
    changed = F.col("_n").isNotNull() & F.col("valid_from").isNotNull() & null_safe_differs(
        [F.col(c) for c in check_cols], [F.col(f"_n_{c}") for c in check_cols])
    is_new = F.col("valid_from").isNull()
    kept_open = j.filter(F.col("valid_from").isNotNull()).select(
        *keys, *check_cols, "valid_from",
        F.when(changed, snapshot_time).otherwise(F.col("valid_to")).alias("valid_to"))
    opened = j.filter(changed | is_new).select(
        *keys, *[F.col(f"_n_{c}").alias(c) for c in check_cols],
        snapshot_time.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return closed_rows.select(*keys, *check_cols, "valid_from", "valid_to").unionByName(kept_open).unionByName(opened)
