"""Building blocks shared by the incremental jobs: run-to-completion triggers, append tables
written per micro-batch, and keyed tables kept as versions.

Every incremental job here is a Structured Streaming query with its own checkpoint folder.
The query is started with ``trigger(availableNow=True)``: it processes everything that has
arrived since its last run and stops, which is how a scheduled pipeline runs hourly or daily.
A restart with the same checkpoint resumes from the committed offsets, so no input is read
twice and none is lost.

Sinks written from ``foreachBatch`` are made idempotent by naming their output after the batch
id: a micro-batch replayed after a failure overwrites exactly what its first attempt wrote.

* ``append_batch`` writes the rows of batch ``n`` to ``<table>/batch=<n>``; the table is the
  union of all batch folders.
* ``ChangeTable`` also has one row per key, but a batch stores only the rows that it inserts, changes or
  drops, each with its old and new values.  That is the table's change feed, from which later tables are updated.
* ``KeyedTable`` keeps an upserted table as versions ``<table>/v=<n>``; version ``n`` is the
  state after batch ``n`` and is built from the newest version *before* ``n``, so a replayed
  batch yields the same version again.  Readers take the newest complete version.

Paths are folders under the shared ``spark.checkpoint.dir`` (see ``tidewater.session.work_dir``),
reached through Hadoop's file system API so the same code runs on HDFS, object stores or a
local disk.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def table_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern by which a stream reads ``<root>/<name>.parquet``, one file or a folder of files."""
    path = os.path.join(root, f"{name}.parquet")
    fs, p = _fs(spark, path)
    return (path, "*") if fs.getFileStatus(p).isDirectory() else (root, f"{name}.parquet")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a batch write finished there (it leaves a ``_SUCCESS`` marker)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def run_available_now(writer: DataStreamWriter, checkpoint: str, query_name: str | None = None) -> StreamingQuery:
    """Start ``writer`` over all input available now, wait until it finishes, raise on failure."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {query_name or q.id} failed: {q.exception()}")
    return q


# ---- append tables ----------------------------------------------------------------------------

def append_batch(df: DataFrame, table: str, batch_id: int, sort_by: list[str] | None = None,
                 cluster_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``<table>/batch=<batch_id>`` (overwrite: replay-safe).

    ``sort_by`` sorts rows inside each file without a shuffle.  ``cluster_by`` gives every file a range of those columns
    as well, so that a reader of few values skips most files by their statistics.
    """
    out = df.repartitionByRange(*cluster_by) if cluster_by else df
    out = out.sortWithinPartitions(*(cluster_by or sort_by)) if cluster_by or sort_by else out
    out.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))


def read_appended(spark: SparkSession, table: str, schema=None, merge_schema: bool = False,
                  before: int | None = None, with_batch: bool = False) -> DataFrame | None:
    """All complete batch folders of an append table; None when empty.

    ``merge_schema`` unions the columns of batches written with different schemas.  ``before``
    leaves out that batch and later ones, and ``with_batch`` adds the column ``batch``.
    """
    done = [d for d in list_dirs(spark, table) if d.startswith("batch=") and is_complete(spark, os.path.join(table, d))]
    done = [d for d in done if before is None or int(d.split("=", 1)[1]) < before]
    if not done:
        return None
    paths = [os.path.join(table, d) for d in sorted(done, key=lambda d: int(d.split("=", 1)[1]))]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if with_batch:
        reader = reader.option("basePath", table)
    return reader.parquet(*paths)


# ---- keyed tables -----------------------------------------------------------------------------

class KeyedTable:
    """A table with one row per key, updated by merging micro-batches into new versions.

    ``merge(current, updates)`` returns the new full table from the current one (None before
    the first batch) and the batch's updates.  The merges used here are keyed aggregations
    (latest by sequence, earliest by time), so replaying updates that are already applied
    leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _versions(self) -> list[int]:
        vs = []
        for d in list_dirs(self.spark, self.path):
            if d.startswith("v=") and is_complete(self.spark, os.path.join(self.path, d)):
                vs.append(int(d.split("=", 1)[1]))
        return sorted(vs)

    def latest_version(self) -> int | None:
        """Number of the newest complete version, None while the table is empty."""
        vs = self._versions()
        return vs[-1] if vs else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (strictly older than ``before`` when given)."""
        vs = [v for v in self._versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(os.path.join(self.path, f"v={vs[-1]}"))

    def upsert(self, updates: DataFrame, batch_id: int,
               merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        merged = merge(self.read(before=batch_id), updates)
        merged.write.mode("overwrite").parquet(os.path.join(self.path, f"v={batch_id}"))


class ChangeTable:
    """A table with one row per key, stored as the changes that each batch made.

    ``<table>/changes/batch=<n>`` has one row per key that batch ``n`` changed, with all values before (``old``, null
    for a new key) and after (``new``, null for a dropped one).  After every ``COMPACT_AFTER`` batches, the whole table
    is written to ``<table>/base/batch=<n>``, so that readers need only the newest base and the changes since.  A batch
    looks up only the keys that it touches, and a replayed batch starts from the state before it.
    """

    COMPACT_AFTER = 16

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path
        self.keys = keys

    def _batches(self, kind: str, before: int | None) -> list[int]:
        folder = os.path.join(self.path, kind)
        done = [int(d.split("=", 1)[1]) for d in list_dirs(self.spark, folder)
                if d.startswith("batch=") and is_complete(self.spark, os.path.join(folder, d))]
        return sorted(n for n in done if before is None or n < before)

    def _stored(self, before: int | None) -> DataFrame | None:
        """Keys, ``new`` values and ``batch`` of the newest base and all changes since; a key can have several rows."""
        base = self._batches("base", before)[-1:]
        later = [n for n in self._batches("changes", before) if not base or n > base[0]]
        parts = [self.spark.read.parquet(os.path.join(self.path, kind, f"batch={n}")).select(*self.keys, "new", F.lit(n).alias("_batch"))
                 for kind, numbers in (("base", base), ("changes", later)) for n in numbers]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def _newest(self, stored: DataFrame) -> DataFrame:
        newest = stored.groupBy(*self.keys).agg(F.max_by("new", "_batch").alias("new"))
        return newest.filter(F.col("new").isNotNull()).select(*self.keys, "new.*")

    def read(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        """The table after all batches, or after those before ``before``; None while it is empty.

        ``only`` has some of the key columns and selects the rows that match any of its rows.
        """
        stored = self._stored(before)
        if stored is None:
            return None
        return self._newest(stored if only is None else stored.join(only, same_values(stored, only), "left_semi"))

    def changes(self, batch_id: int) -> DataFrame:
        """What one batch changed: the keys, ``old`` and ``new``."""
        return self.spark.read.parquet(os.path.join(self.path, "changes", f"batch={batch_id}"))

    def upsert(self, updates: DataFrame, batch_id: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
               replaced: DataFrame | None = None) -> None:
        """Merge ``updates`` into the rows of their keys and store what changes.

        Rows that match ``replaced`` (some of the key columns) are dropped first, so what they held before has no part in
        the merge.
        """
        old = self.read(batch_id, updates.select(*self.keys).distinct())
        if old is not None and replaced is not None:
            again = self.read(batch_id, replaced)
            old = old.join(replaced, same_values(old, replaced), "left_anti")
        new = merge(old, updates)
        values = [c for c in new.columns if c not in self.keys]
        if old is not None and replaced is not None:
            old = old.unionByName(again)

        def images(df: DataFrame, name: str, other: str) -> DataFrame:
            image = F.struct(*values)
            return df.select(*self.keys, image.alias(name), F.when(F.lit(False), image).alias(other)).select(*self.keys, "old", "new")
        both = images(new, "new", "old")
        both = both if old is None else both.unionByName(images(old, "old", "new"))
        changed = both.groupBy(*self.keys).agg(F.first("old", True).alias("old"), F.first("new", True).alias("new"))
        changed.filter(~F.col("old").eqNullSafe(F.col("new"))).write.mode("overwrite").parquet(
            os.path.join(self.path, "changes", f"batch={batch_id}"))
        base = self._batches("base", batch_id)[-1:]
        if sum(not base or n > base[0] for n in self._batches("changes", batch_id + 1)) >= self.COMPACT_AFTER:
            whole = self.read(batch_id + 1)
            whole.select(*self.keys, F.struct(*values).alias("new")).write.mode("overwrite").parquet(
                os.path.join(self.path, "base", f"batch={batch_id}"))


def same_values(left: DataFrame, right: DataFrame) -> Column:
    """Join condition: all columns of ``right`` equal those of the same name in ``left``, nulls included."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in right.columns])


# ---- several streams into the same tables ---------------------------------------------------------

class BatchLedger:
    """Numbers the micro-batches of all streams that write to one set of tables.

    Every stream counts its batches from 0, but tables need one order for all.  The first attempt at a batch takes the next free
    number, and a replay finds that number again.  A batch that is finished is never applied twice.  An unfinished one has to
    be completed before another stream can go on, so the state of the tables is always that after a whole number of batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _entries(self) -> tuple[dict[tuple[str, int], int], set[int]]:
        begun, done = {}, set()
        for name in list_dirs(self.spark, self.path):
            number, what, *batch = name.split(".")
            if batch:
                begun[what, int(batch[0])] = int(number)
            else:
                done.add(int(number))
        return begun, done

    def _mark(self, name: str) -> None:
        fs, path = _fs(self.spark, os.path.join(self.path, name))
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {path}")

    def unfinished(self) -> str | None:
        """The stream whose last batch was begun but not finished."""
        begun, done = self._entries()
        return next((source for (source, _), number in begun.items() if number not in done), None)

    def begin(self, source: str, batch_id: int) -> int | None:
        """The batch's number, or None if it has been applied already."""
        begun, done = self._entries()
        number = begun.get((source, batch_id))
        if number is None:
            if self.unfinished():
                raise RuntimeError(f"stream {self.unfinished()!r} has an unfinished batch; run it again before {source!r}")
            number = max(begun.values(), default=-1) + 1
            self._mark(f"{number}.{source}.{batch_id}")
        return None if number in done else number

    def finish(self, number: int) -> None:
        self._mark(f"{number}.done")
