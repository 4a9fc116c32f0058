"""Incremental event-log pipeline: equal to the batch tables, across restarts and late rows."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.plans import observability as obs
from tidewater.sources.tables import read_table
from tidewater.streaming import observability as so


def rows(df, columns=None):
    df = df.select(*(columns or df.columns))
    return sorted(map(repr, df.collect()))


def place(df, folder, name, staging):
    """Write ``df`` as one parquet file ``folder/name`` (staged, then moved in whole)."""
    out = os.path.join(staging, name)
    df.coalesce(1).write.parquet(out)
    part = glob.glob(os.path.join(out, "part-*.parquet"))[0]
    shutil.move(part, os.path.join(folder, name))


@pytest.fixture(scope="module")
def batch_tables(spark, sf_dir):
    b = obs.build_bronze_from_log(read_table(spark, sf_dir, "event_log"), read_table(spark, sf_dir, "pipeline_registry"))
    return {
        "created_runs": obs.created_runs(spark, sf_dir),
        "bronze": obs.bronze_columns(b),
        "errors": obs.build_events_errors(b),
        "warnings": obs.build_events_warnings(b),
        "run_status": obs.build_run_status(b),
        "table_status_per_run": obs.build_table_status_per_run(b),
        "table_metrics": obs.build_events_table_metrics(b),
    }


def check_tables(spark, t, expected):
    assert rows(so.read_created_runs(spark, t)) == rows(expected["created_runs"])
    bronze = so.read_bronze(spark, t)
    assert rows(bronze) == rows(expected["bronze"])
    assert bronze.select("id").distinct().count() == bronze.count()
    assert rows(so.read_appended_table(spark, t, "errors", obs.ERROR_COLUMNS)) == rows(expected["errors"])
    assert rows(so.read_appended_table(spark, t, "warnings", obs.WARNING_COLUMNS)) == rows(expected["warnings"])
    assert rows(so.read_run_status(spark, t)) == rows(expected["run_status"])
    assert rows(so.read_table_status_per_run(spark, t)) == rows(expected["table_status_per_run"])
    metrics = so.read_appended(spark, t.path("table_metrics"))
    assert rows(metrics) == rows(expected["table_metrics"], metrics.columns)


def test_single_run_equals_batch(spark, sf_dir, batch_tables):
    t = so.EventLogTables(tempfile.mkdtemp(prefix="el-"))
    so.run_event_log_pipeline(spark, sf_dir, read_table(spark, sf_dir, "pipeline_registry"), t,
                              pattern="event_log.parquet")
    check_tables(spark, t, batch_tables)
    comment = spark.read.parquet(t.path("bronze")).schema["error_code"].metadata.get("comment")
    assert comment == obs.BRONZE_COMMENTS["error_code"]


def test_restart_late_rows_and_copies(spark, sf_dir, batch_tables):
    """The log arrives in three files: early events, held-back late events, then the rest.

    Held-back rows are older than rows already applied, and copies of an event may sit in
    different files; the tables must still equal the batch result, and a further run with no
    new file changes nothing.  Run and flow definitions are not held back: bronze rows are
    joined to the definitions known when they arrive.
    """
    log = read_table(spark, sf_dir, "event_log")
    bounds = log.agg(F.min("timestamp").alias("a"), F.max("timestamp").alias("b")).first()
    cut = bounds["a"] + (bounds["b"] - bounds["a"]) / 2
    window_start = F.lit(cut) - F.expr("INTERVAL 2 DAYS")
    held = (~F.col("event_type").isin("create_update", "flow_definition") & (F.col("timestamp") >= window_start)
            & (F.col("timestamp") < F.lit(cut)) & (F.rand(11) < 0.3))
    tagged = log.withColumn("_held", held).withColumn("_r", F.rand(5)).orderBy("_r").drop("_r")
    tagged = tagged.persist()
    early = tagged.filter(~F.col("_held") & (F.col("timestamp") < F.lit(cut))).drop("_held")
    late = tagged.filter(F.col("_held")).drop("_held")
    rest = tagged.filter(~F.col("_held") & (F.col("timestamp") >= F.lit(cut))).drop("_held")
    assert late.count() > 0

    base = tempfile.mkdtemp(prefix="el-restart-")
    src, staging = os.path.join(base, "log"), os.path.join(base, "staging")
    os.makedirs(src)
    t = so.EventLogTables(os.path.join(base, "tables"))
    reg = read_table(spark, sf_dir, "pipeline_registry")

    place(early, src, "part-0.parquet", staging)
    so.run_event_log_pipeline(spark, src, reg, t)
    place(late, src, "part-1.parquet", staging)
    place(rest, src, "part-2.parquet", staging)
    os.utime(os.path.join(src, "part-2.parquet"), (2_000_000_000, 2_000_000_000))
    so.run_event_log_pipeline(spark, src, reg, t, max_files_per_trigger=1)
    check_tables(spark, t, batch_tables)

    so.run_event_log_pipeline(spark, src, reg, t)
    check_tables(spark, t, batch_tables)
    tagged.unpersist()


def test_byte_bounded_batches_equal_batch(spark, sf_dir, batch_tables):
    """The log as four files of consecutive time ranges, arriving in time order, read with a
    byte bound below one file: one file per batch."""
    log = read_table(spark, sf_dir, "event_log")
    base = tempfile.mkdtemp(prefix="el-bytes-")
    src, staging = os.path.join(base, "log"), os.path.join(base, "staging")
    os.makedirs(src)
    b = log.agg(F.min("timestamp").alias("a"), F.max("timestamp").alias("b")).first()
    span = (b["b"] - b["a"]) / 4
    cuts = [b["a"] + span * i for i in range(1, 4)]
    part = F.lit(0)
    for c in cuts:
        part = part + F.when(F.col("timestamp") >= F.lit(c), 1).otherwise(0)
    parts = log.withColumn("_part", part).persist()
    for i in range(4):
        place(parts.filter(F.col("_part") == i).drop("_part"), src, f"part-{i}.parquet", staging)
        os.utime(os.path.join(src, f"part-{i}.parquet"), (1_900_000_000 + i * 60, 1_900_000_000 + i * 60))
    parts.unpersist()
    t = so.EventLogTables(os.path.join(base, "tables"))
    so.run_event_log_pipeline(spark, src, read_table(spark, sf_dir, "pipeline_registry"), t,
                              max_bytes_per_trigger=1)
    file_batches = [f for f in os.listdir(os.path.join(t.checkpoint, "sources", "0")) if f.isdigit()]
    assert len(file_batches) == 4
    check_tables(spark, t, batch_tables)


def test_files_in_any_order_equal_batch(spark, sf_dir, batch_tables):
    """Events of all times in every file, and definitions in the last one: one file per batch."""
    log = read_table(spark, sf_dir, "event_log")
    base = tempfile.mkdtemp(prefix="el-order-")
    src, staging = os.path.join(base, "log"), os.path.join(base, "staging")
    os.makedirs(src)
    definition = F.col("event_type").isin("create_update", "flow_definition")
    part = F.when(definition & (F.crc32("id") % 3 > 0), 2).otherwise(F.crc32(F.concat("id", F.lit("x"))) % 3)
    copies = log.filter(F.crc32("id") % 20 == 0).withColumn("_part", F.lit(2))
    parts = log.withColumn("_part", part.cast("int")).unionByName(copies).persist()
    for i in range(3):
        place(parts.filter(F.col("_part") == i).drop("_part"), src, f"part-{i}.parquet", staging)
        os.utime(os.path.join(src, f"part-{i}.parquet"), (1_900_000_000 + i * 60, 1_900_000_000 + i * 60))
    parts.unpersist()
    t = so.EventLogTables(os.path.join(base, "tables"))
    so.run_event_log_pipeline(spark, src, read_table(spark, sf_dir, "pipeline_registry"), t, max_bytes_per_trigger=1)
    for name, got in {
        "created_runs": so.read_created_runs(spark, t), "bronze": so.read_bronze(spark, t),
        "errors": so.read_appended_table(spark, t, "errors", obs.ERROR_COLUMNS),
        "warnings": so.read_appended_table(spark, t, "warnings", obs.WARNING_COLUMNS),
        "table_metrics": so.read_events_table(spark, t, "table_metrics"), "run_status": so.read_run_status(spark, t),
        "table_status_per_run": so.read_table_status_per_run(spark, t),
    }.items():
        assert rows(got) == rows(batch_tables[name], got.columns), name


def test_status_summary_from_silver_equals_batch(spark, sf_dir):
    got = so.status_summary(spark, sf_dir)
    assert rows(got) == rows(obs.status_summary(spark, sf_dir))


@pytest.mark.parametrize("order", [("a", "b"), ("b", "a")])
def test_overlapping_logs_equal_their_union(spark, sf_dir, batch_tables, order):
    """Two logs that share the middle third of the events, and definitions that only one of them holds."""
    log = read_table(spark, sf_dir, "event_log")
    base = tempfile.mkdtemp(prefix="el-logs-")
    part = F.crc32("id") % 3
    for name, events in (("a", log.filter(part < 2)), ("b", log.filter(part > 0))):
        events.write.parquet(os.path.join(base, name))
    t = so.EventLogTables(os.path.join(base, "tables"))
    registry = read_table(spark, sf_dir, "pipeline_registry")
    so.run_event_logs(spark, {name: os.path.join(base, name) for name in order}, registry, t)
    bronze = so.read_bronze(spark, t)
    assert rows(bronze) == rows(batch_tables["bronze"])
    assert rows(so.read_run_status(spark, t)) == rows(batch_tables["run_status"])
    assert rows(so.read_events_table(spark, t, "errors")) == rows(batch_tables["errors"])
    for name in order:
        assert os.listdir(os.path.join(t.checkpoint_of(name), "commits"))


def test_stored_events_have_only_what_tables_need(spark, sf_dir):
    registry = read_table(spark, sf_dir, "pipeline_registry")
    t = so.EventLogTables(tempfile.mkdtemp(prefix="el-"))
    so.run_event_log_pipeline(spark, sf_dir, registry, t, pattern="event_log.parquet", outputs=("bronze",))
    stored = so.read_appended(spark, t.path("events"))
    assert stored.schema["origin"].dataType.names == so.ORIGIN_FIELDS
    assert stored.count() == stored.select("id").distinct().count()


def test_run_status_stores_only_events_of_runs(spark, sf_dir):
    registry = read_table(spark, sf_dir, "pipeline_registry")
    t = so.EventLogTables(tempfile.mkdtemp(prefix="el-"))
    so.run_event_log_pipeline(spark, sf_dir, registry, t, pattern="event_log.parquet", outputs=("run_status",))
    types = {r.event_type for r in so.read_appended(spark, t.path("events")).select("event_type").distinct().collect()}
    assert types == {"create_update", "flow_definition", "update_progress"}
