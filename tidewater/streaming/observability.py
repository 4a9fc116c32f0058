"""The event-log pipeline as an incremental stream.

A Structured Streaming query reads the event log (a folder of parquet files) and, per micro-batch, keeps these
tables current:

* ``runs``             keyed: first create_update of every run (earliest time wins)
* ``flows``            keyed: target table of every flow of every run (highest sequence wins)
* ``bronze``           append: events of standard runs, joined to runs, flows and the registry
* ``errors`` / ``warnings`` / ``table_metrics`` / ``expectations``   append, derived from the batch's bronze rows
* ``run_status``       keyed: latest non-null value per column by sequence number
* ``table_status_per_run``  keyed: the same per run and table
* ``pipeline_status``  keyed: latest, latest successful and latest failed run of every pipeline, updated from the
  changes of ``run_status``

Several event logs can feed one set of tables, each as a stream of its own with its own checkpoint.

The events themselves are kept in ``events``, and an event that is already there is dropped however late its copy
arrives and from whichever log.  Copies of an event share its timestamp, so only stored events of the same days are
compared.  Files and rows may arrive in any order: runs and flows whose events come before their definition are listed in
``waiting``.  When the definition arrives, or an earlier one turns out to be wrong, all stored events of that run are
processed again.  The run is then listed in ``reissued``, and readers of append tables skip what earlier batches wrote
for it.  A batch without such definitions does not read the stored events of other days.

Keyed tables store, next to every value column ``c``, the sequence ``_seq_c`` at which it was set.  Merging a batch is
then ``max_by(value, seq)`` per key over the old rows plus the new updates: late and out-of-order events land where
their sequence puts them, a null never erases a value, and replaying a batch changes nothing.  The merge is a keyed
aggregation with a partial (map-side) step, so a pipeline holding a third of all events does not end in one task.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import eventlog as ev
from tidewater.plans import observability as obs
from tidewater.streaming.core import (BatchLedger, ChangeTable, KeyedTable, append_batch, read_appended, run_available_now,
                                      same_values, table_files)

ALL_OUTPUTS = ("runs", "flows", "bronze", "errors", "warnings", "table_metrics", "run_status",
               "table_status_per_run", "pipeline_status", "expectations")
KEYS = {"runs": obs.RUN_KEYS, "flows": [*obs.RUN_KEYS, "flow_name"], "run_status": obs.RUN_KEYS,
        "table_status_per_run": [*obs.RUN_KEYS, "table_name"], "pipeline_status": ["pipeline_id"]}
DEFAULT_LOG = "event_log"
DEFINITIONS = ["create_update", "flow_definition"]
ORIGIN_FIELDS = ["pipeline_id", "update_id", "table_name", "dataset_name", "flow_name", "batch_id", "maintenance_id"]

RUN_FIELDS = ["event_timestamp", "id", "explore_only", "maintenance_id", "cause"]
FLOW_FIELDS = ["seq_num", "event_timestamp", "target", "table_schema_json", "spark_conf"]


# ---- merges ----------------------------------------------------------------------------------

def merge_created_runs(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Keep per run the create_update row with the smallest (time, id)."""
    rows = updates if current is None else current.unionByName(updates)
    first = rows.groupBy(*obs.RUN_KEYS).agg(
        F.min_by(F.struct(*RUN_FIELDS), F.struct("event_timestamp", "id")).alias("r"))
    return first.select(*obs.RUN_KEYS, *[F.col("r")[c].alias(c) for c in RUN_FIELDS])


def merge_flow_targets(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Keep per run and flow the definition with the highest (sequence, time)."""
    keys = [*obs.RUN_KEYS, "flow_name"]
    rows = updates if current is None else current.unionByName(updates)
    best = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*FLOW_FIELDS), F.struct("seq_num", "event_timestamp")).alias("r"))
    return best.select(*keys, *[F.col("r")[c].alias(c) for c in FLOW_FIELDS])


def seq_col(c: str) -> str:
    return f"_seq_{c}"


def latest_updates(updates: DataFrame, keys: list[str], seq: str, columns: list[str]) -> DataFrame:
    """Updates in keyed-table shape: each value with the sequence it was set at (null if unset)."""
    s = F.col(seq)
    return updates.select(*keys, *[c for c in columns],
                          *[F.when(F.col(c).isNotNull() & s.isNotNull(), s).alias(seq_col(c)) for c in columns])


def merge_latest(keys: list[str], columns: list[str]):
    """Merge for keyed latest-non-null tables (see the module notes)."""
    def merge(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        rows = updates if current is None else current.unionByName(updates)
        aggs = []
        for c in columns:
            aggs += [F.max_by(F.col(c), F.col(seq_col(c))).alias(c), F.max(seq_col(c)).alias(seq_col(c))]
        return rows.groupBy(*keys).agg(*aggs)
    return merge


# Feeds of the pipeline-status table: each fills its own columns, in its own order, from the runs that it takes.
PIPELINE_STATUS_COLUMNS = ["latest_pipeline_run_id", "latest_pipeline_run_state", "latest_pipeline_run_create_time", "latest_pipeline_run_end_time",
                           "latest_error_message", "latest_error_code", "latest_successful_run_id", "latest_successful_run_end_time",
                           "latest_failed_run_id", "latest_failed_run_end_time", "latest_failed_run_error_message", "updated_at"]
PIPELINE_RUN_COLUMNS = ["newest_run", "completed_run", "failed_run"]


def pipeline_status_updates(runs: DataFrame, batch_id: int) -> DataFrame:
    """What rows of the run-status table say about their pipelines, in keyed-table shape.

    Runs are ordered by ``updated_at``, then by id.  An error text that is missing clears the one before.  The
    columns of ``PIPELINE_RUN_COLUMNS`` keep whole runs for the pipeline summary: the one created last, and the
    completed and the failed one that ended last.  The batch number lets newer values of a run replace its older ones.
    """
    run, state = F.col("pipeline_run_id"), F.col("latest_state")
    message, code = (F.coalesce(c, F.lit("")) for c in ("latest_error_message", "latest_error_code"))
    version = F.lit(batch_id).alias("batch")
    updated, ended = F.struct("updated_at", run, version), F.struct("end_time", run, version)
    created = F.struct("create_time", "updated_at", run, version)
    done, failed = state == "COMPLETED", state == "FAILED"
    feeds = [
        (F.lit(True), updated, {"latest_pipeline_run_id": run, "latest_pipeline_run_state": state, "latest_pipeline_run_create_time": F.col("create_time"),
                                "latest_pipeline_run_end_time": F.col("end_time"), "latest_error_message": message, "latest_error_code": code,
                                "updated_at": F.col("updated_at")}),
        (done, updated, {"latest_successful_run_id": run, "latest_successful_run_end_time": F.col("end_time")}),
        (failed, updated, {"latest_failed_run_id": run, "latest_failed_run_end_time": F.col("end_time"), "latest_failed_run_error_message": message}),
        (F.lit(True), created, {"newest_run": F.struct(run, "latest_state", "create_time", "end_time")}),
        (done, ended, {"completed_run": F.struct(run, "end_time")}),
        (failed, ended, {"failed_run": F.struct(run, "end_time", "latest_error_message")}),
    ]
    columns = []
    for taken, order, values in feeds:
        for name, value in values.items():
            columns += [F.when(taken, value).alias(name), F.when(taken & value.isNotNull(), order).alias(seq_col(name))]
    return runs.select("pipeline_id", *columns)


def withdrawn(changes: DataFrame) -> DataFrame:
    """Pipelines with a run that no longer stands for something it stood for: it was dropped, moved back in the order of
    runs, lost a value, or is no longer completed or failed."""
    old, new = F.col("old"), F.col("new")
    earlier = F.lit(False)
    for c in ("updated_at", "create_time", "end_time", "latest_state"):
        earlier |= old[c].isNotNull() & (new[c].isNull() | ((new[c] < old[c]) if c != "latest_state" else F.lit(False)))
    left = old["latest_state"].isin("COMPLETED", "FAILED") & ~old["latest_state"].eqNullSafe(new["latest_state"])
    return changes.filter(old.isNotNull() & (new.isNull() | earlier | left)).select("pipeline_id").distinct()


def without_seq(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("_seq_")])


# ---- the pipeline ----------------------------------------------------------------------------

@dataclass
class EventLogTables:
    """Folders of the tables the event-log pipeline keeps, under one base folder."""
    base: str

    def path(self, name: str) -> str:
        return os.path.join(self.base, name)

    def checkpoint_of(self, log: str) -> str:
        return os.path.join(self.base, "_checkpoints", log)

    @property
    def checkpoint(self) -> str:
        return self.checkpoint_of(DEFAULT_LOG)

    def keyed(self, spark: SparkSession, name: str) -> ChangeTable:
        return ChangeTable(spark, self.path(name), KEYS[name])


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments as field metadata; they are stored in the parquet footer."""
    return df.select(*[F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c)
                       for c in df.columns])


# Input read per micro-batch when no file count is given: a first run over a large existing log
# is split into batches of about this many bytes (at least one file each) rather than one batch
# holding the whole backlog.
BATCH_BYTES = 256 * 1024 ** 3


def event_log_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = BATCH_BYTES) -> DataFrame:
    """Event-log files of ``folder`` matching ``pattern`` as a stream.

    A micro-batch takes at most ``max_files_per_trigger`` files when given, otherwise files
    up to ``max_bytes_per_trigger`` bytes.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def event_day() -> Column:
    """Days since 1970 of an event's timestamp, in any session time zone (0 without a timestamp)."""
    return F.coalesce(F.floor(F.unix_seconds("timestamp") / 86400), F.lit(0)).cast("int")


class EventLogBatch:
    """The ``foreachBatch`` handler: applies one micro-batch of events of a log to every output table."""

    def __init__(self, spark: SparkSession, tables: EventLogTables, registry: DataFrame,
                 outputs: tuple[str, ...] = ALL_OUTPUTS, log: str = DEFAULT_LOG):
        self.spark = spark
        self.t = tables
        self.registry = registry
        self.outputs = set(outputs) | ({"run_status"} if "pipeline_status" in outputs else set())
        self.log = log

    def keyed(self, name: str) -> ChangeTable:
        return self.t.keyed(self.spark, name)

    def stored_events(self, before: int) -> DataFrame | None:
        """Raw events that earlier batches kept."""
        return read_appended(self.spark, self.t.path("events"), before=before)

    def event_types(self) -> list[str]:
        """Types of the events that the outputs are made of."""
        if self.outputs <= {"runs", "flows"}:
            return DEFINITIONS
        if self.outputs <= {"runs", "flows", "run_status", "pipeline_status"}:
            return [*DEFINITIONS, "update_progress"]
        return ev.BRONZE_EVENT_TYPES

    def _store_new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Keep the batch's events that are not stored yet, and return them.

        Only the fields that tables are made of are kept.  Events are shuffled once, by one key that finds copies both in the
        batch and among the stored events.
        """
        key = F.concat_ws(" ", "event_type", "id").alias("_event")
        rows = batch.filter(F.col("event_type").isin(self.event_types())).select(
            "id", F.struct(F.struct(F.col("sequence.data_plane_id.seq_no").alias("seq_no")).alias("data_plane_id")).alias("sequence"),
            F.struct(*[F.col("origin")[c].alias(c) for c in ORIGIN_FIELDS]).alias("origin"),
            "timestamp", "message", "level", "error", "details", "event_type", event_day().alias("event_day"), key)
        rows = rows.repartition("_event").dropDuplicates(["_event"])
        stored = self.stored_events(batch_id)
        if stored is not None:
            days = batch.agg(F.min(event_day()).alias("first"), F.max(event_day()).alias("last")).first()
            known = stored.filter(F.col("event_day").between(days["first"], days["last"])).select(key)
            rows = rows.join(known, "_event", "left_anti")
        rows = rows.drop("_event")
        append_batch(rows, self.t.path("events"), batch_id, sort_by=["event_day"])
        return self.spark.read.schema(rows.schema).parquet(os.path.join(self.t.path("events"), f"batch={batch_id}"))

    def _note_waiting(self, events: DataFrame, batch_id: int) -> None:
        """List the runs and flows of the batch that have no definition yet; ``flow_name`` is null where the run has none."""
        def undefined(seen: DataFrame, name: str) -> DataFrame:
            known = self.keyed(name).read(only=seen).select(*seen.columns)
            return seen.join(known, same_values(seen, known), "left_anti")
        runs = undefined(events.select(*obs.RUN_KEYS).distinct(), "runs")
        unnamed = events.filter("origin_table_name is null and origin_dataset_name is null and flow_name is not null")
        flows = undefined(unnamed.select(*KEYS["flows"]).distinct(), "flows")
        append_batch(runs.withColumn("flow_name", F.lit(None).cast("string")).unionByName(flows), self.t.path("waiting"), batch_id)

    def _reissue(self, batch_id: int) -> DataFrame | None:
        """Runs with stored events that this batch's run or flow definitions change; None if there are none."""
        waiting = read_appended(self.spark, self.t.path("waiting"), before=batch_id)
        if waiting is None:
            return None
        old, new = F.col("old"), F.col("new")

        def internal(row: Column) -> Column:
            return row["explore_only"] | row["maintenance_id"].isNotNull()
        runs = self.keyed("runs").changes(batch_id)
        flows = self.keyed("flows").changes(batch_id)
        late_runs = waiting.filter("flow_name is null").select(*obs.RUN_KEYS)
        late_flows = waiting.filter("flow_name is not null").select(*KEYS["flows"])
        late = (runs.filter(old.isNotNull() & ~internal(old).eqNullSafe(internal(new))).select(*obs.RUN_KEYS)
                .union(flows.filter(old.isNotNull() & ~old["target"].eqNullSafe(new["target"])).select(*obs.RUN_KEYS))
                .union(runs.filter(old.isNull()).join(late_runs, obs.RUN_KEYS, "left_semi").select(*obs.RUN_KEYS))
                .union(flows.filter(old.isNull()).join(late_flows, KEYS["flows"], "left_semi").select(*obs.RUN_KEYS)))
        append_batch(late.distinct(), self.t.path("reissued"), batch_id)
        late = self.spark.read.parquet(os.path.join(self.t.path("reissued"), f"batch={batch_id}"))
        return None if late.isEmpty() else late

    def __call__(self, batch: DataFrame, stream_batch: int) -> None:
        ledger = BatchLedger(self.spark, self.t.path("_batches"))
        batch_id = ledger.begin(self.log, stream_batch)
        if batch_id is None:
            return
        if self.outputs - {"runs", "flows"}:
            # stored events are read again for each table, with the columns that it needs
            self._apply(obs.prepare_events(self._store_new(batch, batch_id), dedupe=False), batch_id)
        else:
            events = obs.prepare_events(batch, self.event_types(), dedupe=False).persist()
            try:
                self._apply(events, batch_id)
            finally:
                events.unpersist()
        ledger.finish(batch_id)

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        cu = events.filter(F.col("event_type") == "create_update").select(
            *obs.RUN_KEYS, "event_timestamp", "id", "maintenance_id",
            F.col("d.create_update.explore_only").alias("explore_only"),
            F.col("d.create_update.cause").alias("cause"))
        runs = self.keyed("runs")
        runs.upsert(cu, batch_id, merge_created_runs)
        fd = events.filter((F.col("event_type") == "flow_definition") & F.col("details_valid")).select(
            *obs.RUN_KEYS, "flow_name", "seq_num", "event_timestamp",
            F.col("d.flow_definition.output_dataset").alias("target"),
            F.col("d.flow_definition.schema_json").alias("table_schema_json"),
            F.col("d.flow_definition.spark_conf").alias("spark_conf"))
        flows = self.keyed("flows")
        flows.upsert(fd, batch_id, merge_flow_targets)
        if not (self.outputs - {"runs", "flows"}):
            return
        self._note_waiting(events, batch_id)
        late, again = self._reissue(batch_id), None
        if late is not None:
            again = obs.prepare_events(self.stored_events(batch_id), ev.BRONZE_EVENT_TYPES, dedupe=False).join(late, obs.RUN_KEYS, "left_semi")
            # the run's new events are in this batch, its earlier ones in the store
            events = events.unionByName(again)
        here = events.select(*obs.RUN_KEYS).distinct()
        standard = obs.build_standard_runs(created_runs_view(runs.read(only=here)))
        targets = flow_targets_view(flows.read(only=here), self.registry)
        bronze = obs.build_bronze_full(events, standard, targets, self.registry)
        if self.outputs - {"runs", "flows", "bronze"}:      # several tables are made of it
            bronze.persist()
        try:
            if "bronze" in self.outputs:
                out = with_comments(obs.bronze_columns(bronze), obs.BRONZE_COMMENTS)
                append_batch(out, self.t.path("bronze"), batch_id, cluster_by=obs.RUN_KEYS)
            if "errors" in self.outputs:
                append_batch(obs.build_events_errors(bronze), self.t.path("errors"), batch_id)
            if "warnings" in self.outputs:
                append_batch(obs.build_events_warnings(bronze), self.t.path("warnings"), batch_id)
            if "table_metrics" in self.outputs:
                append_batch(obs.build_events_table_metrics(bronze), self.t.path("table_metrics"), batch_id)
            if "expectations" in self.outputs:
                append_batch(obs.build_expectation_checks(bronze), self.t.path("expectations"), batch_id)
            for name, updates, columns in (("run_status", obs.run_status_updates, obs.RUN_STATUS_COLUMNS),
                                           ("table_status_per_run", obs.table_status_updates, obs.TABLE_STATUS_COLUMNS)):
                if name in self.outputs:
                    upd = latest_updates(updates(bronze), KEYS[name], "seq_order", columns)
                    self.keyed(name).upsert(upd, batch_id, merge_latest(KEYS[name], columns), replaced=late)
            if "pipeline_status" in self.outputs:
                self._update_pipeline_status(batch_id)
            first_seen = bronze
            if again is not None:
                before = obs.build_standard_runs(created_runs_view(runs.read(before=batch_id, only=late)))
                first_seen = bronze.join(again.join(before, obs.RUN_KEYS, "left_semi").select("id"), "id", "left_anti")
            self.after_batch(first_seen, batch_id)
        finally:
            bronze.unpersist()

    def _update_pipeline_status(self, batch_id: int) -> None:
        """Apply the run-status changes of the batch.

        They suffice unless a run withdraws what it stood for.  The next best run is then not among the changes, so the
        runs of that pipeline are read from the run-status table.
        """
        runs = self.keyed("run_status")
        changes = runs.changes(batch_id)
        updates, again = changes.filter("new is not null").select(*obs.RUN_KEYS, "new.*"), withdrawn(changes)
        again = None if again.isEmpty() else again
        if again is not None:
            updates = updates.join(again, "pipeline_id", "left_anti").unionByName(runs.read(only=again))
        columns = [*PIPELINE_STATUS_COLUMNS, *PIPELINE_RUN_COLUMNS]
        self.keyed("pipeline_status").upsert(pipeline_status_updates(updates, batch_id), batch_id,
                                             merge_latest(["pipeline_id"], columns), replaced=again)

    def after_batch(self, bronze: DataFrame, batch_id: int) -> None:
        """Hook for work on events that are new in bronze, once every table is updated (none here)."""


def created_runs_view(runs_state: DataFrame) -> DataFrame:
    """The created-runs table from the keyed runs state."""
    r = runs_state
    return r.select(*obs.RUN_KEYS, F.col("event_timestamp").alias("create_time"), "explore_only", "maintenance_id",
                    (F.col("explore_only") | F.col("maintenance_id").isNotNull()).alias("is_internal_run"), "cause")


def flow_targets_view(flows_state: DataFrame, registry: DataFrame) -> DataFrame:
    """Flow targets qualified with the pipeline's default catalog and schema."""
    j = flows_state.join(obs.registry_lookup(registry), "pipeline_id", "left")
    return j.select(*obs.RUN_KEYS, "flow_name",
                    ev.qualify_table_name(F.col("target"), F.col("default_catalog"), F.col("default_schema"))
                    .alias("table_name"), "table_schema_json", "spark_conf")


def run_event_log_pipeline(spark: SparkSession, log_folder: str, registry: DataFrame, tables: EventLogTables,
                           pattern: str = "*.parquet", outputs: tuple[str, ...] = ALL_OUTPUTS,
                           max_files_per_trigger: int | None = None,
                           handler: EventLogBatch | None = None,
                           max_bytes_per_trigger: int | None = BATCH_BYTES, log: str = DEFAULT_LOG) -> EventLogTables:
    """Process every event-log file not yet seen by this pipeline's checkpoint, then stop.

    ``log`` names the log; each name has its own checkpoint.
    """
    stream = event_log_stream(spark, log_folder, pattern, max_files_per_trigger, max_bytes_per_trigger)
    handler = handler or EventLogBatch(spark, tables, registry, outputs, log)
    run_available_now(stream.writeStream.foreachBatch(handler), tables.checkpoint_of(log), f"event_log_pipeline_{log}")
    return tables


def run_event_logs(spark: SparkSession, logs: dict[str, str], registry: DataFrame, tables: EventLogTables,
                   outputs: tuple[str, ...] = ALL_OUTPUTS, **options) -> EventLogTables:
    """Process what is new in several event logs, given as name and folder, into one set of tables.

    Logs may overlap and arrive in any order; an event counts once.  They are read one after the other, and one whose last
    batch was interrupted comes first.
    """
    if bad := [name for name in logs if not re.fullmatch(r"[\w-]+", name)]:
        raise ValueError(f"names of logs may hold letters, digits, _ and -: {bad}")
    interrupted = BatchLedger(spark, tables.path("_batches")).unfinished()
    for name in sorted(logs, key=lambda name: name != interrupted):
        run_event_log_pipeline(spark, logs[name], registry, tables, outputs=outputs, log=name, **options)
    return tables


# ---- readers of the kept tables --------------------------------------------------------------

def read_created_runs(spark: SparkSession, tables: EventLogTables) -> DataFrame:
    return created_runs_view(tables.keyed(spark, "runs").read())


def read_events_table(spark: SparkSession, tables: EventLogTables, name: str) -> DataFrame | None:
    """An append table without the rows of runs that a later batch processed again."""
    df = read_appended(spark, tables.path(name), with_batch=True)
    reissued = read_appended(spark, tables.path("reissued"), with_batch=True)
    if df is None or reissued is None:
        return df if df is None else df.drop("batch")
    last = reissued.groupBy(*obs.RUN_KEYS).agg(F.max("batch").alias("_reissued"))
    return (df.join(last, obs.RUN_KEYS, "left").filter("_reissued is null or batch >= _reissued")
            .select(*[c for c in df.columns if c != "batch"]))


def read_bronze(spark: SparkSession, tables: EventLogTables) -> DataFrame:
    return read_events_table(spark, tables, "bronze").select(*obs.BRONZE_COLUMNS)


def read_appended_table(spark: SparkSession, tables: EventLogTables, name: str, columns: list[str]) -> DataFrame:
    df = read_events_table(spark, tables, name)
    if df is None:
        raise ValueError(f"table {name!r} has no rows yet")
    return df.select(*columns)


def read_run_status(spark: SparkSession, tables: EventLogTables) -> DataFrame:
    df = without_seq(tables.keyed(spark, "run_status").read())
    return df.select(*obs.RUN_KEYS, *obs.RUN_STATUS_COLUMNS)


def read_table_status_per_run(spark: SparkSession, tables: EventLogTables) -> DataFrame:
    df = without_seq(tables.keyed(spark, "table_status_per_run").read())
    return df.select(*obs.RUN_KEYS, "table_name", *obs.TABLE_STATUS_COLUMNS)


def read_pipeline_status(spark: SparkSession, tables: EventLogTables) -> DataFrame:
    return tables.keyed(spark, "pipeline_status").read().select("pipeline_id", *PIPELINE_STATUS_COLUMNS)


def read_run_status_changes(spark: SparkSession, tables: EventLogTables, batch_id: int) -> DataFrame:
    """Change feed of the run-status table for one batch: new values with ``change_type``, old ones for dropped runs."""
    old, new = (F.struct(*[F.col(image)[c].alias(c) for c in obs.RUN_STATUS_COLUMNS]) for image in ("old", "new"))
    changes = tables.keyed(spark, "run_status").changes(batch_id)
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update_postimage")
    return changes.filter(~F.when(F.col("old").isNotNull(), old).eqNullSafe(F.when(F.col("new").isNotNull(), new))).select(
        *obs.RUN_KEYS, F.inline(F.array(F.when(F.col("new").isNull(), old).otherwise(new))), kind.alias("change_type"))


def refresh_monitoring(spark: SparkSession, logs: dict[str, str], registry: DataFrame, tables: EventLogTables) -> dict[str, DataFrame]:
    """Bring all monitoring tables up to date with what is new in ``logs``, and return them by name.

    Tables of events, runs and tables per run are updated from the new events alone.  The summaries are recomputed from
    those tables, which are far smaller than the logs, and written as the next version of each summary.
    """
    run_event_logs(spark, logs, registry, tables)
    events = {name: read_events_table(spark, tables, name) for name in ("bronze", "errors", "warnings", "table_metrics", "expectations")}
    per_run = read_table_status_per_run(spark, tables)
    hour = F.date_trunc("hour", "event_timestamp").alias("hour")
    errors = events["errors"].groupBy("pipeline_id", hour).agg(F.count("*").alias("num_errors"))
    hours = events["bronze"].select("pipeline_id", hour).distinct()
    summaries = {
        "monitored_registry": obs.build_monitored_registry(registry),
        "monitored_tables": obs.build_monitored_tables(events["bronze"]),
        "hourly_error_rate": hours.join(errors, same_values(hours, errors.select("pipeline_id", "hour")), "left")
                                  .select(hours["pipeline_id"], hours["hour"], F.coalesce("num_errors", F.lit(0)).alias("num_errors")),
        "status_summary": summarise_pipelines(tables.keyed(spark, "pipeline_status").read(), events["errors"], events["warnings"]),
        "table_status": obs.build_table_status(per_run, events["table_metrics"], events["errors"]),
    }
    for name, df in summaries.items():
        table = KeyedTable(spark, tables.path(name))
        last = table.latest_version()
        table.upsert(df, 0 if last is None else last + 1, lambda _, rows: rows)
        summaries[name] = table.read()
    return summaries | {
        "created_runs": read_created_runs(spark, tables), "event_logs_bronze": events["bronze"].select(*obs.BRONZE_COLUMNS),
        "run_status": read_run_status(spark, tables), "events_errors": events["errors"], "events_warnings": events["warnings"],
        "events_table_metrics": events["table_metrics"], "table_status_per_run": per_run, "expectation_checks": events["expectations"],
    }


# ---- jobs: (spark, data folder) -> DataFrame ---------------------------------------------------

def run_over_folder(spark: SparkSession, root: str, outputs: tuple[str, ...]) -> EventLogTables:
    """Run the pipeline over ``<root>/event_log.parquet`` into fresh tables under the shared work folder."""
    from tidewater.session import work_dir
    from tidewater.sources.tables import read_table
    tables = EventLogTables(work_dir(spark, "event_log_pipeline"))
    folder, pattern = table_files(spark, root, "event_log")
    return run_event_log_pipeline(spark, folder, read_table(spark, root, "pipeline_registry"), tables, pattern=pattern, outputs=outputs)


def created_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_created_runs(spark, run_over_folder(spark, root, ("runs", "flows")))


def event_logs_bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze(spark, run_over_folder(spark, root, ("runs", "flows", "bronze")))


def events_errors(spark: SparkSession, root: str) -> DataFrame:
    t = run_over_folder(spark, root, ("runs", "flows", "errors"))
    return read_appended_table(spark, t, "errors", obs.ERROR_COLUMNS)


def events_warnings(spark: SparkSession, root: str) -> DataFrame:
    t = run_over_folder(spark, root, ("runs", "flows", "warnings"))
    return read_appended_table(spark, t, "warnings", obs.WARNING_COLUMNS)


def events_table_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = run_over_folder(spark, root, ("runs", "flows", "table_metrics"))
    return read_events_table(spark, t, "table_metrics")


def run_status(spark: SparkSession, root: str) -> DataFrame:
    return read_run_status(spark, run_over_folder(spark, root, ("runs", "flows", "run_status")))


def table_status_per_run(spark: SparkSession, root: str) -> DataFrame:
    return read_table_status_per_run(spark, run_over_folder(spark, root, ("runs", "flows", "table_status_per_run")))


def pipeline_status_silver(spark: SparkSession, root: str) -> DataFrame:
    """One row per pipeline, kept current from the changes of the run-status table."""
    return read_pipeline_status(spark, run_over_folder(spark, root, ("pipeline_status",)))


def summarise_pipelines(pipelines: DataFrame, errors: DataFrame, warnings: DataFrame) -> DataFrame:
    """Pipeline summary from the pipeline-status table, with the errors and warnings of each newest run."""
    newest, done, failed = (F.col(c) for c in PIPELINE_RUN_COLUMNS)
    counted = [events.groupBy(*obs.RUN_KEYS).agg(F.count("*").alias(name)) for events, name in ((errors, "n_errors"), (warnings, "n_warnings"))]
    rows = pipelines.withColumn("pipeline_run_id", newest["pipeline_run_id"])
    for counts in counted:
        rows = rows.join(counts, obs.RUN_KEYS, "left")
    return rows.select(
        "pipeline_id", newest["pipeline_run_id"].alias("latest_pipeline_run_id"), newest["latest_state"].alias("latest_state"),
        newest["create_time"].alias("latest_create_time"), newest["end_time"].alias("latest_end_time"),
        done["pipeline_run_id"].alias("last_completed_run_id"), done["end_time"].alias("last_completed_end_time"),
        failed["pipeline_run_id"].alias("last_failed_run_id"), failed["end_time"].alias("last_failed_end_time"),
        failed["latest_error_message"].alias("last_failed_error_message"),
        F.coalesce("n_errors", F.lit(0)).alias("latest_pipeline_run_num_errors"),
        F.coalesce("n_warnings", F.lit(0)).alias("latest_pipeline_run_num_warnings"))


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline summary recomputed from the pipeline-status table, errors and warnings after each run."""
    t = run_over_folder(spark, root, ("errors", "warnings", "pipeline_status"))
    return summarise_pipelines(t.keyed(spark, "pipeline_status").read(), read_appended_table(spark, t, "errors", obs.ERROR_COLUMNS),
                               read_appended_table(spark, t, "warnings", obs.WARNING_COLUMNS))
