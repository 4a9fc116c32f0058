"""Pipeline observability: event log -> runs, flow targets, bronze, status tables.

Every table is a function from DataFrames to a DataFrame, so the same code serves batch runs
and micro-batches of a stream (see ``tidewater.streaming.observability``).  The event log is
read once per job with only the columns used; ``details`` is parsed once per row and reused;
ids are deduplicated because events can be delivered twice (copies are identical rows).

Scale notes: the log is the large side of every join.  Runs and flow targets are keyed
aggregates of it (one row per run / per run and flow), the registry is one row per pipeline
and is broadcast behind a size check.  Keyed latest-state tables use ``max_by`` aggregates,
which Spark combines on the map side, so a pipeline holding a large share of the events does
not put its rows into a single task.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import eventlog as ev
from tidewater.operators.joins import bounded_broadcast
from tidewater.operators.latest import change_feed, latest_non_null
from tidewater.sources.tables import read_table

RUN_KEYS = ["pipeline_id", "pipeline_run_id"]

BRONZE_COLUMNS = ["id", "seq_num", "pipeline_id", "pipeline_run_id", "pipeline_run_link", "table_name",
                  "flow_name", "batch_id", "event_timestamp", "message", "level", "error_message",
                  "error_code", "event_type", "details"]

# Column comments attached to the bronze table when it is written.
BRONZE_COMMENTS = {
    "id": "Event id, unique in the table",
    "seq_num": "Sequence number of the event inside its run",
    "pipeline_id": "Pipeline that logged the event",
    "pipeline_run_id": "Run (update) of the pipeline",
    "pipeline_run_link": "HTML link to the run page",
    "table_name": "Fully qualified table the event is about, when known",
    "flow_name": "Flow that logged the event",
    "batch_id": "Micro-batch id of the flow",
    "event_timestamp": "When the event was logged (UTC)",
    "message": "Human-readable message",
    "level": "INFO, WARN or ERROR",
    "error_message": "Message of the first exception, if any",
    "error_code": "Code in brackets at the start of the error message; empty when absent",
    "event_type": "Kind of event; names the top-level key of details",
    "details": "Event details as JSON text",
}


# ---------------------------------------------------------------------------------------------
# Shared preparation
# ---------------------------------------------------------------------------------------------

def prepare_events(log: DataFrame, event_types: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Flatten the fields the jobs read, parse details once, drop repeated ids.

    The event-type filter and the projection reach the parquet scan; deduplication then
    shuffles only the needed columns of the needed rows.  A repeated id is a repeated event,
    so it always carries the same event type: deduplicating on (id, event_type) counts each id
    once and lets a later event-type filter move below the deduplication into the scan.
    """
    src = log
    if event_types is not None:
        src = src.filter(F.col("event_type").isin(event_types))
    flat = src.select(
        "id",
        F.col("sequence.data_plane_id.seq_no").alias("seq_num"),
        F.col("origin.pipeline_id").alias("pipeline_id"),
        F.col("origin.update_id").alias("pipeline_run_id"),
        F.col("origin.table_name").alias("origin_table_name"),
        F.col("origin.dataset_name").alias("origin_dataset_name"),
        F.col("origin.flow_name").alias("flow_name"),
        F.col("origin.batch_id").alias("batch_id"),
        F.col("origin.maintenance_id").alias("maintenance_id"),
        F.col("timestamp").alias("event_timestamp"),
        "message", "level", "event_type", "details",
        ev.error_message(F.col("error")).alias("error_message"),
        ev.has_exceptions(F.col("error")).alias("has_exceptions"),
    )
    if dedupe:
        flat = flat.dropDuplicates(["id", "event_type"])
    parsed = ev.parse_details(F.col("details"))
    return (flat.withColumn("d", parsed)
            .withColumn("details_valid", ev.valid_details(F.col("d")))
            .withColumn("error_code", ev.error_code(F.col("error_message"))))


def registry_lookup(registry: DataFrame) -> DataFrame:
    """pipeline_id -> default catalog/schema and type; broadcast when small (it is one row per pipeline)."""
    return bounded_broadcast(registry.select("pipeline_id", "default_catalog", "default_schema", "pipeline_type"))


# ---------------------------------------------------------------------------------------------
# Runs
# ---------------------------------------------------------------------------------------------

def build_created_runs(events: DataFrame) -> DataFrame:
    """One row per run that has a create_update event, with the flags that mark internal runs.

    When a run has several create_update events the earliest (then smallest id) supplies the
    time and flags.  ``is_internal_run`` keeps SQL three-valued logic: unknown explore flag and
    no maintenance id give null.
    """
    cu = events.filter(F.col("event_type") == "create_update").select(
        *RUN_KEYS, "event_timestamp", "id", "maintenance_id",
        F.col("d.create_update.explore_only").alias("explore_only"),
        F.col("d.create_update.cause").alias("cause"))
    first = cu.groupBy(*RUN_KEYS).agg(
        F.min_by(F.struct("event_timestamp", "explore_only", "maintenance_id", "cause"),
                 F.struct("event_timestamp", "id")).alias("r"))
    return first.select(
        *RUN_KEYS,
        F.col("r.event_timestamp").alias("create_time"),
        F.col("r.explore_only").alias("explore_only"),
        F.col("r.maintenance_id").alias("maintenance_id"),
        (F.col("r.explore_only") | F.col("r.maintenance_id").isNotNull()).alias("is_internal_run"),
        F.col("r.cause").alias("cause"))


def build_standard_runs(created_runs: DataFrame) -> DataFrame:
    """Runs that are known not to be internal.  A null flag drops the run (never read as false)."""
    return created_runs.filter(~F.col("is_internal_run")).select(*RUN_KEYS, "create_time")


# ---------------------------------------------------------------------------------------------
# Flow targets and bronze
# ---------------------------------------------------------------------------------------------

def build_flow_targets(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Each flow of each run -> the qualified table it writes (from flow_definition events).

    A flow defined twice in a run keeps the definition with the highest sequence number, then
    the latest timestamp.  Invalid details texts are skipped.
    """
    fd = events.filter((F.col("event_type") == "flow_definition") & F.col("details_valid")).select(
        *RUN_KEYS, "flow_name", "seq_num", "event_timestamp",
        F.col("d.flow_definition.output_dataset").alias("target"),
        F.col("d.flow_definition.schema_json").alias("table_schema_json"),
        F.col("d.flow_definition.spark_conf").alias("spark_conf"))
    picked = fd.groupBy(*RUN_KEYS, "flow_name").agg(
        F.max_by(F.struct("target", "table_schema_json", "spark_conf"),
                 F.struct("seq_num", "event_timestamp")).alias("r"))
    reg = registry_lookup(registry)
    j = picked.join(reg, "pipeline_id", "left")
    return j.select(
        *RUN_KEYS, "flow_name",
        ev.qualify_table_name(F.col("r.target"), F.col("default_catalog"), F.col("default_schema"))
        .alias("table_name"),
        F.col("r.table_schema_json").alias("table_schema_json"),
        F.col("r.spark_conf").alias("spark_conf"))


def build_bronze_full(events: DataFrame, standard_runs: DataFrame, flow_targets: DataFrame,
                      registry: DataFrame) -> DataFrame:
    """Bronze rows plus the internal columns later tables need (parsed details, error flag)."""
    b = events.filter(F.col("event_type").isin(ev.BRONZE_EVENT_TYPES))
    b = b.join(registry_lookup(registry), "pipeline_id", "left")
    # the flows of a run come with the run, so that events are shuffled for one join and not for two
    flows = flow_targets.groupBy(*RUN_KEYS).agg(F.collect_set(F.struct("flow_name", "table_name")).alias("flows"))
    b = b.join(standard_runs.select(*RUN_KEYS).join(flows, RUN_KEYS, "left"), RUN_KEYS)
    cat, sch = F.col("default_catalog"), F.col("default_schema")
    table_name = F.coalesce(
        ev.qualify_table_name(F.col("origin_table_name"), cat, sch),
        ev.qualify_table_name(F.col("origin_dataset_name"), cat, sch),
        F.col("d.operation_progress.cdc_snapshot.table_name"),
        F.get(F.filter("flows", lambda flow: flow["flow_name"] == F.col("flow_name")), F.lit(0))["table_name"])
    return b.select(
        "id", "seq_num", *RUN_KEYS,
        ev.run_link(F.col("pipeline_id"), F.col("pipeline_run_id")).alias("pipeline_run_link"),
        table_name.alias("table_name"),
        "flow_name", "batch_id", "event_timestamp", "message", "level", "error_message", "error_code",
        "event_type", "details", "d", "details_valid", "has_exceptions", "pipeline_type",
        ev.is_error_event(F.col("level"), F.col("has_exceptions")).alias("is_error"))


def bronze_columns(bronze_full: DataFrame) -> DataFrame:
    return bronze_full.select(*BRONZE_COLUMNS)


def build_bronze_from_log(log: DataFrame, registry: DataFrame) -> DataFrame:
    """The full bronze chain from a raw event log and the registry.

    Runs and flow targets are min/max-by aggregates, which a repeated event cannot change, so
    they read only their own event types straight from the scan without a deduplication pass.
    """
    events = prepare_events(log, ev.BRONZE_EVENT_TYPES)
    runs = build_standard_runs(build_created_runs(prepare_events(log, ["create_update"], dedupe=False)))
    flows = build_flow_targets(prepare_events(log, ["flow_definition"], dedupe=False), registry)
    return build_bronze_full(events, runs, flows, registry)


# ---------------------------------------------------------------------------------------------
# Tables over bronze
# ---------------------------------------------------------------------------------------------

ERROR_COLUMNS = ["id", "pipeline_id", "pipeline_run_id", "pipeline_run_link", "table_name", "flow_name",
                 "event_timestamp", "message", "level", "error_message", "error_code"]
WARNING_COLUMNS = ["id", "pipeline_id", "pipeline_run_id", "pipeline_run_link", "table_name", "flow_name",
                   "event_timestamp", "message", "error_message", "error_code"]


def build_events_errors(bronze_full: DataFrame) -> DataFrame:
    """Error events: exceptions present or level exactly 'ERROR'."""
    return bronze_full.filter("is_error").select(*ERROR_COLUMNS)


def build_events_warnings(bronze_full: DataFrame) -> DataFrame:
    """Warning events: level exactly 'WARN' (may also appear among errors)."""
    return bronze_full.filter(F.col("level") == "WARN").select(*WARNING_COLUMNS)


def build_monitored_tables(bronze_full: DataFrame) -> DataFrame:
    return (bronze_full.filter(F.col("table_name").isNotNull())
            .select("pipeline_id", "table_name").distinct())


def build_hourly_error_rate(bronze_full: DataFrame) -> DataFrame:
    """Errors per pipeline and UTC hour, for every hour with any bronze row (0 when none failed)."""
    return (bronze_full.groupBy("pipeline_id", F.date_trunc("hour", "event_timestamp").alias("hour"))
            .agg(F.count_if(F.col("is_error")).alias("num_errors")))


RUN_STATUS_COLUMNS = ["pipeline_run_link", "latest_state", "state_color", "latest_state_level", "create_time",
                      "queued_time", "initialization_start_time", "running_start_time", "end_time",
                      "is_complete", "latest_error_message", "latest_error_code", "updated_at"]
TERMINAL_RUN_STATES = ["COMPLETED", "CANCELED", "FAILED"]


def event_order() -> Column:
    """Order of events inside a run: sequence number, then time and id to break rare ties.

    Null when the sequence number is null, so such rows never supply a latest value.
    """
    return F.when(F.col("seq_num").isNotNull(), F.struct("seq_num", "event_timestamp", "id"))


def run_status_updates(bronze_full: DataFrame) -> DataFrame:
    """Per-event column values feeding the run-status table (null = no update for that column)."""
    ts = F.col("event_timestamp")
    state = F.col("d.update_progress.state")
    return bronze_full.filter(F.col("event_type").isin("create_update", "update_progress")).select(
        *RUN_KEYS, event_order().alias("seq_order"), "pipeline_run_link",
        state.alias("latest_state"),
        ev.run_state_colour(state).alias("state_color"),
        ev.run_state_level(state).alias("latest_state_level"),
        F.when(F.col("event_type") == "create_update", ts).alias("create_time"),
        F.when(state == "WAITING_FOR_RESOURCES", ts).alias("queued_time"),
        F.when(state == "INITIALIZING", ts).alias("initialization_start_time"),
        F.when(state == "RUNNING", ts).alias("running_start_time"),
        F.when(state.isin(TERMINAL_RUN_STATES), ts).alias("end_time"),
        F.when(state.isin(TERMINAL_RUN_STATES), F.lit(True)).alias("is_complete"),
        F.col("error_message").alias("latest_error_message"),
        F.col("error_code").alias("latest_error_code"),
        ts.alias("updated_at"))


def build_run_status(bronze_full: DataFrame) -> DataFrame:
    """Latest status per standard run; each column from the highest-sequence row where it is set."""
    return latest_non_null(run_status_updates(bronze_full), RUN_KEYS, "seq_order", RUN_STATUS_COLUMNS)


def build_status_summary(run_status: DataFrame, errors: DataFrame, warnings: DataFrame) -> DataFrame:
    """Per pipeline: latest run, last completed and last failed run, error/warning counts of the latest run."""
    rs = run_status
    latest = rs.groupBy("pipeline_id").agg(F.max_by(
        F.struct(F.col("pipeline_run_id"), "latest_state", "create_time", "end_time"),
        F.struct("create_time", "updated_at", "pipeline_run_id")).alias("l"))
    completed = (rs.filter(F.col("latest_state") == "COMPLETED").groupBy("pipeline_id")
                 .agg(F.max_by(F.struct("pipeline_run_id", "end_time"),
                               F.struct("end_time", "pipeline_run_id")).alias("c")))
    failed = (rs.filter(F.col("latest_state") == "FAILED").groupBy("pipeline_id")
              .agg(F.max_by(F.struct("pipeline_run_id", "end_time", "latest_error_message"),
                            F.struct("end_time", "pipeline_run_id")).alias("f")))
    n_err = errors.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("n_err"))
    n_warn = warnings.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("n_warn"))
    j = (latest.join(completed, "pipeline_id", "left").join(failed, "pipeline_id", "left")
         .withColumn("pipeline_run_id", F.col("l.pipeline_run_id"))
         .join(n_err, RUN_KEYS, "left").join(n_warn, RUN_KEYS, "left"))
    return j.select(
        "pipeline_id",
        F.col("l.pipeline_run_id").alias("latest_pipeline_run_id"),
        F.col("l.latest_state").alias("latest_state"),
        F.col("l.create_time").alias("latest_create_time"),
        F.col("l.end_time").alias("latest_end_time"),
        F.col("c.pipeline_run_id").alias("last_completed_run_id"),
        F.col("c.end_time").alias("last_completed_end_time"),
        F.col("f.pipeline_run_id").alias("last_failed_run_id"),
        F.col("f.end_time").alias("last_failed_end_time"),
        F.col("f.latest_error_message").alias("last_failed_error_message"),
        F.coalesce("n_err", F.lit(0)).cast("bigint").alias("latest_pipeline_run_num_errors"),
        F.coalesce("n_warn", F.lit(0)).cast("bigint").alias("latest_pipeline_run_num_warnings"))


METRIC_NAMES = ["num_output_rows", "backlog_bytes", "backlog_records", "backlog_files", "backlog_seconds",
                "executor_time_ms", "executor_cpu_time_ms", "num_upserted_rows", "num_deleted_rows",
                "num_output_bytes"]


def build_events_table_metrics(bronze_full: DataFrame) -> DataFrame:
    """Per flow-progress event with a table: ten metrics, rows written, event-time range, dropped records."""
    fp = F.col("d.flow_progress")
    src = bronze_full.filter(
        (F.col("event_type") == "flow_progress") & F.col("table_name").isNotNull() & F.col("details_valid")
        & (fp["metrics"].isNotNull() | fp["streaming_metrics"].isNotNull() | fp["data_quality"].isNotNull()))
    m = fp["metrics"]
    out, ups, dele = m["num_output_rows"], m["num_upserted_rows"], m["num_deleted_rows"]
    written = F.when(out.isNull() & ups.isNull() & dele.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(out, F.lit(0)) + F.coalesce(ups, F.lit(0)) + F.coalesce(dele, F.lit(0)))
    et = fp["streaming_metrics"]["event_time"]
    return src.select(
        "id", *RUN_KEYS, "flow_name", "table_name", "event_timestamp",
        *[m[n].alias(n) for n in METRIC_NAMES],
        written.alias("num_written_rows"),
        F.expr("try_cast(d.flow_progress.streaming_metrics.event_time.min as timestamp)").alias("min_event_time"),
        F.expr("try_cast(d.flow_progress.streaming_metrics.event_time.max as timestamp)").alias("max_event_time"),
        fp["data_quality"]["dropped_records"].alias("num_expectation_dropped_records"))


TABLE_STATUS_COLUMNS = ["latest_state", "state_color", "latest_state_level", "latest_error_message",
                        "latest_error_code", "updated_at"]


def table_status_updates(bronze_full: DataFrame) -> DataFrame:
    """Per flow-progress event, the column values feeding the table-status table."""
    status = F.col("d.flow_progress.status")
    return bronze_full.filter((F.col("event_type") == "flow_progress") & F.col("table_name").isNotNull()).select(
        *RUN_KEYS, "table_name", event_order().alias("seq_order"),
        status.alias("latest_state"),
        ev.flow_state_colour(status).alias("state_color"),
        ev.flow_state_level(status).alias("latest_state_level"),
        F.when(F.col("is_error"), F.col("error_message")).alias("latest_error_message"),
        F.when(F.col("is_error"), F.col("error_code")).alias("latest_error_code"),
        F.when(status.isNotNull(), F.col("event_timestamp")).alias("updated_at"))


def build_table_status_per_run(bronze_full: DataFrame) -> DataFrame:
    """Latest flow state of each table in each run, by sequence number; errors only from error rows."""
    return latest_non_null(table_status_updates(bronze_full), [*RUN_KEYS, "table_name"], "seq_order",
                           TABLE_STATUS_COLUMNS)


def _latest_run_per_table(per_run: DataFrame) -> DataFrame:
    return per_run.groupBy("pipeline_id", "table_name").agg(F.max_by(
        F.struct("pipeline_run_id", "latest_state", "latest_state_level"),
        F.struct("updated_at", "pipeline_run_id")).alias("l")).select(
        "pipeline_id", "table_name",
        F.col("l.pipeline_run_id").alias("latest_pipeline_run_id"),
        F.col("l.latest_state").alias("latest_state"),
        F.col("l.latest_state_level").alias("latest_state_level"))


def build_table_status(per_run: DataFrame, metrics: DataFrame, errors: DataFrame) -> DataFrame:
    """Per pipeline and table: latest run's state, last data change, last error, rows written in latest run."""
    latest = _latest_run_per_table(per_run)
    keys = ["pipeline_id", "table_name"]
    changes = (metrics.filter(F.col("num_written_rows") > 0).groupBy(*keys)
               .agg(F.max("event_timestamp").alias("last_change_time")))
    errs = (errors.filter(F.col("table_name").isNotNull()).groupBy(*keys)
            .agg(F.max_by(F.struct("event_timestamp", "error_message"), F.struct("event_timestamp", "id"))
                 .alias("e")))
    written = (metrics.groupBy(*keys, F.col("pipeline_run_id").alias("latest_pipeline_run_id"))
               .agg(F.sum("num_written_rows").alias("latest_run_num_written_rows")))
    j = (latest.join(changes, keys, "left").join(errs, keys, "left")
         .join(written, [*keys, "latest_pipeline_run_id"], "left"))
    return j.select(*keys, "latest_pipeline_run_id", "latest_state", "latest_state_level", "last_change_time",
                    F.col("e.event_timestamp").alias("last_error_time"),
                    F.col("e.error_message").alias("last_error_message"),
                    F.col("latest_run_num_written_rows").cast("bigint").alias("latest_run_num_written_rows"))


def flow_type(flow_name: Column) -> Column:
    """'snapshot' / 'cdc' from the flow-name suffix, else null."""
    return (F.when(flow_name.endswith("_snapshot_flow"), F.lit("snapshot"))
            .when(flow_name.endswith("_cdc_flow"), F.lit("cdc")))


def build_cdc_table_status(per_run: DataFrame, metrics: DataFrame, registry: DataFrame) -> DataFrame:
    """Table status of gateway/ingestion pipelines with snapshot and CDC activity apart; staging tables excluded."""
    cdc_pipes = registry.filter(F.col("pipeline_type").isin("gateway", "ingestion")).select("pipeline_id")
    keep = ~F.col("table_name").endswith("_staging_table")
    pr = per_run.filter(keep).join(bounded_broadcast(cdc_pipes), "pipeline_id", "left_semi")
    latest = _latest_run_per_table(pr)
    keys = ["pipeline_id", "table_name"]
    m = metrics.filter(keep).withColumn("flow_type", flow_type(F.col("flow_name")))
    changed = F.col("num_written_rows") > 0
    times = m.groupBy(*keys).agg(
        F.max(F.when(changed & (F.col("flow_type") == "snapshot"), F.col("event_timestamp")))
        .alias("last_snapshot_change_time"),
        F.max(F.when(changed & (F.col("flow_type") == "cdc"), F.col("event_timestamp")))
        .alias("last_cdc_change_time"))
    per_run_rows = m.groupBy(*keys, F.col("pipeline_run_id").alias("latest_pipeline_run_id")).agg(
        F.sum(F.when(F.col("flow_type") == "snapshot", F.col("num_written_rows"))).alias("snap"),
        F.sum(F.when(F.col("flow_type") == "cdc", F.col("num_written_rows"))).alias("cdc"))
    j = latest.join(times, keys, "left").join(per_run_rows, [*keys, "latest_pipeline_run_id"], "left")
    return j.select(*keys, "latest_pipeline_run_id", "latest_state", "last_snapshot_change_time",
                    "last_cdc_change_time",
                    F.coalesce("snap", F.lit(0)).cast("bigint").alias("latest_run_snapshot_rows"),
                    F.coalesce("cdc", F.lit(0)).cast("bigint").alias("latest_run_cdc_rows"))


def build_expectation_checks(bronze_full: DataFrame) -> DataFrame:
    """One row per expectation result of flow-progress events, with failure percentage."""
    dq = F.col("d.flow_progress.data_quality")
    src = bronze_full.filter((F.col("event_type") == "flow_progress") & dq.isNotNull())
    x = src.select("id", *RUN_KEYS, "table_name", "flow_name", "event_timestamp",
                   F.explode(dq["expectations"]).alias("e"))
    passed = F.coalesce(F.col("e.passed_records"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("e.failed_records"), F.lit(0)).cast("bigint")
    return x.select("id", *RUN_KEYS, "table_name", "flow_name", "event_timestamp",
                    F.col("e.name").alias("expectation_name"), F.col("e.dataset").alias("expectation_dataset"),
                    passed.alias("num_passed"), failed.alias("num_failed"),
                    F.try_divide(F.lit(100.0) * failed, (failed + passed).cast("double")).alias("failure_pct"))


def build_status_colour_levels(run_status: DataFrame) -> DataFrame:
    """Runs per latest state with the state's colour and level (null state is its own group)."""
    return run_status.groupBy("latest_state").agg(F.count(F.lit(1)).alias("num_runs")).select(
        "latest_state", ev.run_state_colour(F.col("latest_state")).alias("state_color"),
        ev.run_state_level(F.col("latest_state")).alias("latest_state_level"), "num_runs")


def build_run_status_change_feed(log: DataFrame, registry: DataFrame, cut) -> DataFrame:
    """Change feed of run status between the log before ``cut`` and the whole log."""
    before = build_run_status(build_bronze_from_log(log.filter(F.col("timestamp") < F.lit(cut)), registry))
    after = build_run_status(build_bronze_from_log(log, registry))
    cols = RUN_STATUS_COLUMNS
    feed = change_feed(before, after, RUN_KEYS, cols)
    return feed.select(*RUN_KEYS, "latest_state", "end_time", "updated_at", "change_type")


# ---------------------------------------------------------------------------------------------
# Registry, tags, import
# ---------------------------------------------------------------------------------------------

def tags_entries(tags: Column) -> Column:
    """Tag array -> de-duplicated key/value structs: later duplicates of a key win, null value -> ''."""
    cleaned = F.filter(tags, lambda t: t["key"].isNotNull())
    last_wins = F.filter(cleaned, lambda t, i: ~F.exists(
        F.slice(cleaned, i + 2, F.greatest(F.size(cleaned), F.lit(1))), lambda u: u["key"] == t["key"]))
    return F.transform(F.coalesce(last_wins, F.array()),
                       lambda t: F.struct(t["key"].alias("key"), F.coalesce(t["value"], F.lit("")).alias("value")))


def build_monitored_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with tags as a map and as sorted distinct 'key:value' strings (never null)."""
    entries = tags_entries(F.col("tags"))
    with_e = registry.withColumn("_e", F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>")))
    return with_e.select(
        "pipeline_id", "pipeline_name", "pipeline_link", "pipeline_type", "default_catalog", "default_schema",
        "event_log_source",
        F.map_from_entries("_e").alias("tags_map"),
        F.array_sort(F.array_distinct(F.transform("_e", lambda e: F.concat(e["key"], F.lit(":"), e["value"]))))
        .alias("tags_array"))


def registry_tag_pairs(registry: DataFrame) -> DataFrame:
    """(pipeline_id, tag_key, tag_value) for every tag of every pipeline."""
    return registry.select("pipeline_id", F.explode(tags_entries(F.col("tags"))).alias("t")).select(
        "pipeline_id", F.col("t.key").alias("tag_key"), F.col("t.value").alias("tag_value"))


def build_tags_index(registry: DataFrame, as_of) -> DataFrame:
    """Inverted index: (tag key, tag value) -> sorted distinct pipeline ids."""
    return (registry_tag_pairs(registry).groupBy("tag_key", "tag_value")
            .agg(F.array_sort(F.collect_set("pipeline_id")).alias("pipeline_ids"))
            .withColumn("last_updated", F.lit(as_of).cast("timestamp")))


def parse_tag_expression(expr: str) -> list[list[tuple[str, str]]]:
    """'a:b,c;d' -> [[('a','b'),('c','')],[('d','')]]: ';' separates OR groups, ',' AND terms."""
    groups = []
    for g in (expr or "").split(";"):
        terms = []
        for t in g.split(","):
            t = t.strip()
            if not t:
                continue
            k, sep, v = t.partition(":")
            terms.append((k, v) if sep else (t, ""))
        if terms:
            groups.append(terms)
    return groups


def match_tags(spark: SparkSession, pairs: DataFrame, expr: str) -> DataFrame:
    """Ids whose tags match an expression: all terms of a group, in any group.

    ``pairs`` has ``tag_key``, ``tag_value`` and ``pipeline_id``.  The expression is a parameter of a few terms; these become
    a small frame that is joined to the pairs, so the matching itself runs in Spark.
    """
    groups = parse_tag_expression(expr)
    term_rows = [(gi, len(set(g)), k, v) for gi, g in enumerate(groups) for (k, v) in set(g)]
    terms = spark.createDataFrame(term_rows, "group_id int, n_terms int, tag_key string, tag_value string")
    return (pairs.join(F.broadcast(terms), ["tag_key", "tag_value"])
            .groupBy("group_id", "n_terms", "pipeline_id")
            .agg(F.count_distinct("tag_key", "tag_value").alias("hits"))
            .filter(F.col("hits") == F.col("n_terms")).select("pipeline_id").distinct())


def build_tags_lookup(spark: SparkSession, registry: DataFrame, expr: str, ids: list[str] | None = None) -> DataFrame:
    """Pipeline ids matching a tag expression (AND inside a group, OR between groups) or listed explicitly."""
    explicit = spark.createDataFrame([(i,) for i in (ids or [])], "pipeline_id string")
    listed = explicit.join(registry.select("pipeline_id"), "pipeline_id", "left_semi")
    return match_tags(spark, registry_tag_pairs(registry), expr).unionByName(listed).distinct()


def lookup_indexed_tags(spark: SparkSession, index: DataFrame, registry: DataFrame, expr: str, now: datetime,
                        max_age_hours: int = 24) -> DataFrame:
    """Pipeline ids that match a tag expression, and whether the ``index`` or the ``registry`` answered.

    The stored index answers while its age in whole hours is at most ``max_age_hours``.  Only the rows of the tags asked
    for are read then.  An older or empty index is not used.
    """
    age = F.floor((F.unix_seconds(F.lit(now).cast("timestamp")) - F.unix_seconds(F.max("last_updated"))) / 3600)
    hours = index.agg(age.alias("hours")).first()["hours"]
    if hours is None or hours > max_age_hours:
        return match_tags(spark, registry_tag_pairs(registry), expr).withColumn("source", F.lit("registry"))
    keys = sorted({key for group in parse_tag_expression(expr) for key, _ in group})
    asked = index.filter(F.col("tag_key").isin(keys)).select("tag_key", "tag_value", F.explode("pipeline_ids").alias("pipeline_id"))
    return match_tags(spark, asked, expr).withColumn("source", F.lit("index"))


IMPORT_COLUMNS = ["id", "timestamp", "event_type", "level", "message", "details"]
IMPORT_SCHEMA = "id string, timestamp timestamp, event_type string, level string, message string, details string"


def import_event_log(target: DataFrame, source: DataFrame) -> DataFrame:
    """Insert-only merge on id: the target plus source events whose id it does not hold yet."""
    from tidewater.operators.latest import insert_only_merge
    return target.unionByName(insert_only_merge(target, source, "id"))


# ---------------------------------------------------------------------------------------------
# Jobs: (spark, data folder) -> DataFrame
# ---------------------------------------------------------------------------------------------

def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return build_bronze_from_log(read_table(spark, root, "event_log"), read_table(spark, root, "pipeline_registry"))


def created_runs(spark: SparkSession, root: str) -> DataFrame:
    events = prepare_events(read_table(spark, root, "event_log"), ["create_update"], dedupe=False)
    return build_created_runs(events)


def standard_runs(spark: SparkSession, root: str) -> DataFrame:
    return build_standard_runs(created_runs(spark, root))


def flow_targets(spark: SparkSession, root: str) -> DataFrame:
    events = prepare_events(read_table(spark, root, "event_log"), ["flow_definition"], dedupe=False)
    return build_flow_targets(events, read_table(spark, root, "pipeline_registry"))


def event_logs_bronze(spark: SparkSession, root: str) -> DataFrame:
    return bronze_columns(_bronze(spark, root))


def monitored_tables(spark: SparkSession, root: str) -> DataFrame:
    return build_monitored_tables(_bronze(spark, root))


def events_errors(spark: SparkSession, root: str) -> DataFrame:
    return build_events_errors(_bronze(spark, root))


def events_warnings(spark: SparkSession, root: str) -> DataFrame:
    return build_events_warnings(_bronze(spark, root))


def hourly_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return build_hourly_error_rate(_bronze(spark, root))


def run_status(spark: SparkSession, root: str) -> DataFrame:
    return build_run_status(_bronze(spark, root))


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return build_status_summary(build_run_status(b), build_events_errors(b), build_events_warnings(b))


def events_table_metrics(spark: SparkSession, root: str) -> DataFrame:
    return build_events_table_metrics(_bronze(spark, root))


def table_status_per_run(spark: SparkSession, root: str) -> DataFrame:
    return build_table_status_per_run(_bronze(spark, root))


def table_status(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return build_table_status(build_table_status_per_run(b), build_events_table_metrics(b), build_events_errors(b))


def cdc_table_status(spark: SparkSession, root: str) -> DataFrame:
    b = _bronze(spark, root)
    return build_cdc_table_status(build_table_status_per_run(b), build_events_table_metrics(b),
                                  read_table(spark, root, "pipeline_registry"))


def expectation_checks(spark: SparkSession, root: str) -> DataFrame:
    return build_expectation_checks(_bronze(spark, root))


def status_colour_levels(spark: SparkSession, root: str) -> DataFrame:
    return build_status_colour_levels(run_status(spark, root))


def log_midpoint(log: DataFrame):
    """Midpoint between the first and last event time (a default processing point)."""
    r = log.agg(F.min("timestamp").alias("a"), F.max("timestamp").alias("b")).first()
    return r["a"] + (r["b"] - r["a"]) / 2


def run_status_change_feed(spark: SparkSession, root: str, cut=None) -> DataFrame:
    log = read_table(spark, root, "event_log")
    return build_run_status_change_feed(log, read_table(spark, root, "pipeline_registry"),
                                        cut if cut is not None else log_midpoint(log))


def monitored_registry(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Overwrite the monitored-pipelines table (``target``, else a folder under the checkpoint dir)."""
    from tidewater.session import work_dir
    from tidewater.sources.tables import overwrite_table
    target = target or work_dir(spark, "tables", "monitored_pipelines")
    return overwrite_table(build_monitored_registry(read_table(spark, root, "pipeline_registry")), target)


def tags_index(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Overwrite the tag index table; ``as_of`` defaults to the newest registry fetch time."""
    from tidewater.session import work_dir
    from tidewater.sources.tables import overwrite_table
    reg = read_table(spark, root, "pipeline_registry")
    if as_of is None:
        as_of = reg.agg(F.max("fetched_at")).first()[0]
    target = target or work_dir(spark, "tables", "pipeline_tags_index")
    return overwrite_table(build_tags_index(reg, as_of), target)


def tags_index_lookup(spark: SparkSession, root: str, expr: str = "Env:prod;tier:T0,sla:24h;owner",
                      as_of: datetime = datetime(2027, 1, 1, 0, 30),
                      lookups: tuple[datetime, ...] = (datetime(2027, 1, 2, 0, 30), datetime(2027, 1, 3, 0, 30)),
                      target: str | None = None) -> DataFrame:
    """Index the pipelines fetched before ``as_of``, then look an expression up at several times."""
    from tidewater.session import work_dir
    from tidewater.sources.tables import overwrite_table
    registry = read_table(spark, root, "pipeline_registry")
    known = build_tags_index(registry.filter(F.col("fetched_at") < F.lit(as_of).cast("timestamp")), as_of)
    index = overwrite_table(known.repartitionByRange("tag_key").sortWithinPartitions("tag_key", "tag_value"),
                            target or work_dir(spark, "tables", "pipeline_tags_index"))
    found = [lookup_indexed_tags(spark, index, registry, expr, now).select(F.lit(now).cast("timestamp").alias("lookup_time"), "pipeline_id", "source")
             for now in lookups]
    return reduce(DataFrame.unionByName, found)


def tags_lookup(spark: SparkSession, root: str, expr: str = "env:prod,tier:T0;team:growth",
                ids: list[str] | None = None) -> DataFrame:
    return build_tags_lookup(spark, read_table(spark, root, "pipeline_registry"), expr, ids)


def import_into_table(spark: SparkSession, path: str, source: DataFrame) -> DataFrame:
    """Insert-only merge of ``source`` events into the shared log table at ``path``.

    The table is created with the fixed import schema when it is missing.  Only events whose id
    is not in the table yet are appended (one row per id), so existing rows never change and
    a second import of the same source appends nothing.
    """
    from tidewater.streaming.core import path_exists
    if not path_exists(spark, path):
        spark.createDataFrame([], IMPORT_SCHEMA).write.parquet(path)
    current = spark.read.parquet(path)
    from tidewater.operators.latest import insert_only_merge
    insert_only_merge(current, source.select(*IMPORT_COLUMNS), "id").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def event_log_import(spark: SparkSession, root: str, cut=None, pipeline_id: str | None = None,
                     target: str | None = None) -> DataFrame:
    """Import one pipeline's events into a shared log table that holds the events before ``cut``.

    Defaults: ``cut`` is the midpoint of the log, ``pipeline_id`` the pipeline with most events,
    ``target`` a fresh folder under the checkpoint dir (seeded with the events before the cut).
    """
    from tidewater.session import work_dir
    from tidewater.streaming.core import path_exists
    log = read_table(spark, root, "event_log")
    if cut is None:
        cut = log_midpoint(log)
    if pipeline_id is None:
        pipeline_id = (log.groupBy(F.col("origin.pipeline_id").alias("p")).count()
                       .orderBy(F.desc("count"), "p").first()["p"])
    path = target or work_dir(spark, "tables", "shared_event_log")
    if not path_exists(spark, path):
        log.filter(F.col("timestamp") < F.lit(cut)).select(*IMPORT_COLUMNS).write.parquet(path)
    source = log.filter(F.col("origin.pipeline_id") == pipeline_id)
    return import_into_table(spark, path, source)


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

CREATED_RUNS_SQL = """
WITH cu AS (
  SELECT DISTINCT id, origin.pipeline_id AS pipeline_id, origin.update_id AS pipeline_run_id, timestamp,
         origin.maintenance_id AS maintenance_id, details
  FROM event_log WHERE event_type = 'create_update'),
firsts AS (
  SELECT pipeline_id, pipeline_run_id,
         arg_min(struct_pack(timestamp := timestamp, details := details, maintenance_id := maintenance_id),
                 struct_pack(t := timestamp, i := id)) AS r
  FROM cu GROUP BY 1, 2)
SELECT pipeline_id, pipeline_run_id, r.timestamp AS create_time,
       TRY_CAST(json_extract(TRY_CAST(r.details AS JSON), '$.create_update.explore_only') AS BOOLEAN) AS explore_only,
       r.maintenance_id AS maintenance_id,
       (TRY_CAST(json_extract(TRY_CAST(r.details AS JSON), '$.create_update.explore_only') AS BOOLEAN)
          OR r.maintenance_id IS NOT NULL) AS is_internal_run,
       json_extract_string(TRY_CAST(r.details AS JSON), '$.create_update.cause') AS cause
FROM firsts
"""

STANDARD_RUNS_SQL = f"""
SELECT pipeline_id, pipeline_run_id, create_time
FROM ({CREATED_RUNS_SQL}) created
WHERE NOT is_internal_run
"""

# Bronze rows: distinct events of the bronze types whose run is a standard run, with the table
# name taken from the origin, the CDC snapshot or the flow's target (in that order).
EVENT_LOGS_BRONZE_SQL = f"""
WITH ev AS (
  SELECT DISTINCT id, sequence.data_plane_id.seq_no AS seq_num, origin.pipeline_id AS pipeline_id,
         origin.update_id AS pipeline_run_id, origin.table_name AS origin_table, origin.dataset_name AS origin_dataset,
         origin.flow_name AS flow_name, origin.batch_id AS batch_id, timestamp AS event_timestamp, message, level,
         error.exceptions[1].message AS error_message, event_type, details
  FROM event_log
  WHERE event_type IN ('create_update', 'update_progress', 'flow_definition', 'dataset_definition',
                       'flow_progress', 'operation_progress')),
fd AS (
  SELECT DISTINCT id, origin.pipeline_id AS pipeline_id, origin.update_id AS pipeline_run_id,
         origin.flow_name AS flow_name, sequence.data_plane_id.seq_no AS seq_num, timestamp AS ts,
         json_extract_string(TRY_CAST(details AS JSON), '$.flow_definition.output_dataset') AS target
  FROM event_log
  WHERE event_type = 'flow_definition' AND TRY_CAST(details AS JSON) IS NOT NULL),
flows AS (
  SELECT fd.pipeline_id, pipeline_run_id, flow_name,
         CASE WHEN target IS NULL THEN NULL
              WHEN contains(target, '.') OR r.default_catalog IS NULL THEN target
              ELSE r.default_catalog || '.' || r.default_schema || '.' || target END AS flow_table
  FROM (SELECT pipeline_id, pipeline_run_id, flow_name,
               arg_max(target, struct_pack(s := seq_num, t := ts)) AS target
        FROM fd GROUP BY 1, 2, 3) fd
  LEFT JOIN pipeline_registry r ON r.pipeline_id = fd.pipeline_id),
std AS ({STANDARD_RUNS_SQL})
SELECT ev.id, ev.seq_num, ev.pipeline_id, ev.pipeline_run_id,
       '<a href="/pipelines/' || ev.pipeline_id || '/updates/' || ev.pipeline_run_id || '">'
         || ev.pipeline_run_id || '</a>' AS pipeline_run_link,
       coalesce(
         CASE WHEN origin_table IS NULL THEN NULL
              WHEN contains(origin_table, '.') OR r.default_catalog IS NULL THEN origin_table
              ELSE r.default_catalog || '.' || r.default_schema || '.' || origin_table END,
         CASE WHEN origin_dataset IS NULL THEN NULL
              WHEN contains(origin_dataset, '.') OR r.default_catalog IS NULL THEN origin_dataset
              ELSE r.default_catalog || '.' || r.default_schema || '.' || origin_dataset END,
         json_extract_string(TRY_CAST(details AS JSON), '$.operation_progress.cdc_snapshot.table_name'),
         flows.flow_table) AS table_name,
       ev.flow_name, batch_id, event_timestamp, message, level, error_message,
       regexp_extract(error_message, '^\\[([a-zA-Z.:0-9_]+)\\]', 1) AS error_code, event_type, details
FROM ev
JOIN std ON std.pipeline_id = ev.pipeline_id AND std.pipeline_run_id = ev.pipeline_run_id
LEFT JOIN pipeline_registry r ON r.pipeline_id = ev.pipeline_id
LEFT JOIN flows ON flows.pipeline_id = ev.pipeline_id AND flows.pipeline_run_id = ev.pipeline_run_id
               AND flows.flow_name = ev.flow_name
"""

# Error rows of bronze: exceptions present or level exactly 'ERROR'.
EVENTS_ERRORS_SQL = f"""
WITH b AS ({EVENT_LOGS_BRONZE_SQL}),
exc AS (SELECT DISTINCT id FROM event_log WHERE len(error.exceptions) > 0)
SELECT id, pipeline_id, pipeline_run_id, pipeline_run_link, table_name, flow_name, event_timestamp, message,
       level, error_message, error_code
FROM b
WHERE level = 'ERROR' OR id IN (SELECT id FROM exc)
"""

HOURLY_ERROR_RATE_SQL = f"""
WITH b AS ({EVENT_LOGS_BRONZE_SQL}),
exc AS (SELECT DISTINCT id FROM event_log WHERE len(error.exceptions) > 0)
SELECT pipeline_id, date_trunc('hour', event_timestamp) AS hour,
       count(*) FILTER (WHERE level = 'ERROR' OR id IN (SELECT id FROM exc)) AS num_errors
FROM b
GROUP BY 1, 2
"""

# Latest value per run and column: the highest (sequence, time, id) among rows where the value
# is set; state colour and level are set on every row.
RUN_STATUS_SQL = f"""
WITH b AS ({EVENT_LOGS_BRONZE_SQL}),
u AS (
  SELECT pipeline_id, pipeline_run_id, pipeline_run_link, event_type, event_timestamp AS ts, error_message,
         error_code, struct_pack(s := seq_num, t := event_timestamp, i := id) AS o,
         json_extract_string(TRY_CAST(details AS JSON), '$.update_progress.state') AS st
  FROM b WHERE event_type IN ('create_update', 'update_progress') AND seq_num IS NOT NULL),
v AS (
  SELECT *,
         CASE st WHEN 'FAILED' THEN 'red' WHEN 'COMPLETED' THEN 'green' WHEN 'RUNNING' THEN 'blue'
                 WHEN 'CANCELED' THEN 'gray' ELSE 'black' END AS color,
         CASE st WHEN 'FAILED' THEN 100 WHEN 'CANCELED' THEN 11 WHEN 'COMPLETED' THEN 10 WHEN 'STOPPING' THEN 8
                 WHEN 'RUNNING' THEN 7 WHEN 'SETTING_UP_TABLES' THEN 6 WHEN 'RESETTING' THEN 5
                 WHEN 'INITIALIZING' THEN 4 WHEN 'WAITING_FOR_RESOURCES' THEN 3 WHEN 'QUEUED' THEN 2
                 WHEN 'CREATED' THEN 1 ELSE 0 END AS lvl
  FROM u)
SELECT pipeline_id, pipeline_run_id,
       arg_max(pipeline_run_link, o) FILTER (WHERE pipeline_run_link IS NOT NULL) AS pipeline_run_link,
       arg_max(st, o) FILTER (WHERE st IS NOT NULL) AS latest_state,
       arg_max(color, o) AS state_color,
       arg_max(lvl, o) AS latest_state_level,
       arg_max(ts, o) FILTER (WHERE event_type = 'create_update' AND ts IS NOT NULL) AS create_time,
       arg_max(ts, o) FILTER (WHERE st = 'WAITING_FOR_RESOURCES' AND ts IS NOT NULL) AS queued_time,
       arg_max(ts, o) FILTER (WHERE st = 'INITIALIZING' AND ts IS NOT NULL) AS initialization_start_time,
       arg_max(ts, o) FILTER (WHERE st = 'RUNNING' AND ts IS NOT NULL) AS running_start_time,
       arg_max(ts, o) FILTER (WHERE st IN ('COMPLETED', 'CANCELED', 'FAILED') AND ts IS NOT NULL) AS end_time,
       CASE WHEN count(*) FILTER (WHERE st IN ('COMPLETED', 'CANCELED', 'FAILED')) > 0 THEN true END
         AS is_complete,
       arg_max(error_message, o) FILTER (WHERE error_message IS NOT NULL) AS latest_error_message,
       arg_max(error_code, o) FILTER (WHERE error_code IS NOT NULL) AS latest_error_code,
       arg_max(ts, o) FILTER (WHERE ts IS NOT NULL) AS updated_at
FROM v GROUP BY 1, 2
"""

TABLE_STATUS_PER_RUN_SQL = f"""
WITH b AS ({EVENT_LOGS_BRONZE_SQL}),
exc AS (SELECT DISTINCT id FROM event_log WHERE len(error.exceptions) > 0),
u AS (
  SELECT pipeline_id, pipeline_run_id, table_name, event_timestamp AS ts, error_message, error_code,
         (level = 'ERROR' OR id IN (SELECT id FROM exc)) AS is_error,
         struct_pack(s := seq_num, t := event_timestamp, i := id) AS o,
         json_extract_string(TRY_CAST(details AS JSON), '$.flow_progress.status') AS st
  FROM b WHERE event_type = 'flow_progress' AND table_name IS NOT NULL AND seq_num IS NOT NULL),
v AS (
  SELECT *,
         CASE WHEN st = 'FAILED' THEN 'red' WHEN st = 'COMPLETED' THEN 'green' WHEN st = 'RUNNING' THEN 'blue'
              WHEN st IN ('STOPPED', 'SKIPPED', 'EXCLUDED', 'IDLE') THEN 'gray' ELSE 'black' END AS color,
         CASE WHEN st = 'FAILED' THEN 100 WHEN st IN ('COMPLETED', 'STOPPED', 'SKIPPED', 'EXCLUDED', 'IDLE') THEN 10
              WHEN st = 'RUNNING' THEN 7 WHEN st IN ('QUEUED', 'STARTING') THEN 2 ELSE 0 END AS lvl
  FROM u)
SELECT pipeline_id, pipeline_run_id, table_name,
       arg_max(st, o) FILTER (WHERE st IS NOT NULL) AS latest_state,
       arg_max(color, o) AS state_color,
       arg_max(lvl, o) AS latest_state_level,
       arg_max(error_message, o) FILTER (WHERE is_error AND error_message IS NOT NULL) AS latest_error_message,
       arg_max(error_code, o) FILTER (WHERE is_error AND error_code IS NOT NULL) AS latest_error_code,
       arg_max(ts, o) FILTER (WHERE st IS NOT NULL AND ts IS NOT NULL) AS updated_at
FROM v GROUP BY 1, 2, 3
"""

EVENTS_TABLE_METRICS_SQL = f"""
WITH b AS ({EVENT_LOGS_BRONZE_SQL}),
x AS (SELECT *, TRY_CAST(details AS JSON) AS j FROM b
      WHERE event_type = 'flow_progress' AND table_name IS NOT NULL),
m AS (
  SELECT id, pipeline_id, pipeline_run_id, flow_name, table_name, event_timestamp, j,
         TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS num_output_rows,
         TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.backlog_bytes') AS BIGINT) AS backlog_bytes,
         TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.backlog_records') AS BIGINT) AS backlog_records,
         TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.backlog_files') AS BIGINT) AS backlog_files,
         TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.backlog_seconds') AS BIGINT) AS backlog_seconds,
         TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.executor_time_ms') AS BIGINT) AS executor_time_ms,
         TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.executor_cpu_time_ms') AS BIGINT)
           AS executor_cpu_time_ms,
         TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.num_upserted_rows') AS BIGINT) AS num_upserted_rows,
         TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.num_deleted_rows') AS BIGINT) AS num_deleted_rows,
         TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.num_output_bytes') AS BIGINT) AS num_output_bytes
  FROM x
  WHERE j IS NOT NULL AND (json_extract_string(j, '$.flow_progress.metrics') IS NOT NULL
                           OR json_extract_string(j, '$.flow_progress.streaming_metrics') IS NOT NULL
                           OR json_extract_string(j, '$.flow_progress.data_quality') IS NOT NULL))
SELECT id, pipeline_id, pipeline_run_id, flow_name, table_name, event_timestamp, num_output_rows, backlog_bytes,
       backlog_records, backlog_files, backlog_seconds, executor_time_ms, executor_cpu_time_ms, num_upserted_rows,
       num_deleted_rows, num_output_bytes,
       CASE WHEN num_output_rows IS NULL AND num_upserted_rows IS NULL AND num_deleted_rows IS NULL THEN NULL
            ELSE coalesce(num_output_rows, 0) + coalesce(num_upserted_rows, 0) + coalesce(num_deleted_rows, 0)
       END AS num_written_rows,
       TRY_CAST(json_extract_string(j, '$.flow_progress.streaming_metrics.event_time.min') AS TIMESTAMPTZ)
         AS min_event_time,
       TRY_CAST(json_extract_string(j, '$.flow_progress.streaming_metrics.event_time.max') AS TIMESTAMPTZ)
         AS max_event_time,
       TRY_CAST(json_extract_string(j, '$.flow_progress.data_quality.dropped_records') AS BIGINT)
         AS num_expectation_dropped_records
FROM m
"""

EXPECTATION_CHECKS_SQL = f"""
WITH b AS ({EVENT_LOGS_BRONZE_SQL}),
x AS (SELECT id, pipeline_id, pipeline_run_id, table_name, flow_name, event_timestamp,
             TRY_CAST(details AS JSON) AS j
      FROM b WHERE event_type = 'flow_progress'),
e AS (SELECT id, pipeline_id, pipeline_run_id, table_name, flow_name, event_timestamp,
             unnest(from_json(json_extract(j, '$.flow_progress.data_quality.expectations'),
                    '[{{"name": "VARCHAR", "dataset": "VARCHAR", "passed_records": "BIGINT",
                       "failed_records": "BIGINT"}}]')) AS r
      FROM x WHERE json_extract_string(j, '$.flow_progress.data_quality') IS NOT NULL),
c AS (SELECT *, coalesce(r.passed_records, 0) AS num_passed, coalesce(r.failed_records, 0) AS num_failed FROM e)
SELECT id, pipeline_id, pipeline_run_id, table_name, flow_name, event_timestamp, r.name AS expectation_name,
       r.dataset AS expectation_dataset, num_passed, num_failed,
       CASE WHEN num_failed + num_passed = 0 THEN NULL
            ELSE 100.0 * num_failed / (num_failed + num_passed) END AS failure_pct
FROM c
"""

TABLE_STATUS_SQL = f"""
WITH ps AS ({TABLE_STATUS_PER_RUN_SQL}),
m AS ({EVENTS_TABLE_METRICS_SQL}),
er AS ({EVENTS_ERRORS_SQL}),
latest AS (
  SELECT pipeline_id, table_name, pipeline_run_id AS latest_pipeline_run_id, latest_state, latest_state_level
  FROM ps
  QUALIFY row_number() OVER (PARTITION BY pipeline_id, table_name
                             ORDER BY updated_at DESC NULLS LAST, pipeline_run_id DESC) = 1),
ch AS (SELECT pipeline_id, table_name, max(event_timestamp) AS last_change_time
       FROM m WHERE num_written_rows > 0 GROUP BY 1, 2),
le AS (
  SELECT pipeline_id, table_name, event_timestamp AS last_error_time, error_message AS last_error_message
  FROM er WHERE table_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pipeline_id, table_name
                             ORDER BY event_timestamp DESC NULLS LAST, id DESC) = 1),
w AS (SELECT pipeline_id, table_name, pipeline_run_id, sum(num_written_rows) AS s FROM m GROUP BY 1, 2, 3)
SELECT l.pipeline_id, l.table_name, l.latest_pipeline_run_id, l.latest_state, l.latest_state_level,
       ch.last_change_time, le.last_error_time, le.last_error_message,
       CAST(w.s AS BIGINT) AS latest_run_num_written_rows
FROM latest l
LEFT JOIN ch ON ch.pipeline_id = l.pipeline_id AND ch.table_name = l.table_name
LEFT JOIN le ON le.pipeline_id = l.pipeline_id AND le.table_name = l.table_name
LEFT JOIN w ON w.pipeline_id = l.pipeline_id AND w.table_name = l.table_name
           AND w.pipeline_run_id = l.latest_pipeline_run_id
"""

STATUS_SUMMARY_SQL = f"""
WITH rs AS ({RUN_STATUS_SQL}),
er AS ({EVENTS_ERRORS_SQL}),
wa AS (SELECT pipeline_id, pipeline_run_id FROM ({EVENT_LOGS_BRONZE_SQL}) b WHERE level = 'WARN'),
latest AS (
  SELECT pipeline_id, pipeline_run_id, latest_state, create_time, end_time FROM rs
  QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY create_time DESC NULLS LAST,
                             updated_at DESC NULLS LAST, pipeline_run_id DESC) = 1),
comp AS (
  SELECT pipeline_id, pipeline_run_id, end_time FROM rs WHERE latest_state = 'COMPLETED'
  QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY end_time DESC NULLS LAST, pipeline_run_id DESC) = 1),
fail AS (
  SELECT pipeline_id, pipeline_run_id, end_time, latest_error_message FROM rs WHERE latest_state = 'FAILED'
  QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY end_time DESC NULLS LAST, pipeline_run_id DESC) = 1),
ne AS (SELECT pipeline_id, pipeline_run_id, count(*) AS n FROM er GROUP BY 1, 2),
nw AS (SELECT pipeline_id, pipeline_run_id, count(*) AS n FROM wa GROUP BY 1, 2)
SELECT l.pipeline_id, l.pipeline_run_id AS latest_pipeline_run_id, l.latest_state,
       l.create_time AS latest_create_time, l.end_time AS latest_end_time,
       c.pipeline_run_id AS last_completed_run_id, c.end_time AS last_completed_end_time,
       f.pipeline_run_id AS last_failed_run_id, f.end_time AS last_failed_end_time,
       f.latest_error_message AS last_failed_error_message,
       CAST(coalesce(ne.n, 0) AS BIGINT) AS latest_pipeline_run_num_errors,
       CAST(coalesce(nw.n, 0) AS BIGINT) AS latest_pipeline_run_num_warnings
FROM latest l
LEFT JOIN comp c ON c.pipeline_id = l.pipeline_id
LEFT JOIN fail f ON f.pipeline_id = l.pipeline_id
LEFT JOIN ne ON ne.pipeline_id = l.pipeline_id AND ne.pipeline_run_id = l.pipeline_run_id
LEFT JOIN nw ON nw.pipeline_id = l.pipeline_id AND nw.pipeline_run_id = l.pipeline_run_id
"""

PIPELINE_STATUS_SQL = f"""
WITH rs AS (
  SELECT *, struct_pack(t := updated_at, r := pipeline_run_id) AS o,
         coalesce(latest_error_message, '') AS message, coalesce(latest_error_code, '') AS code
  FROM ({RUN_STATUS_SQL}) s)
SELECT pipeline_id,
       arg_max(pipeline_run_id, o) AS latest_pipeline_run_id,
       arg_max(latest_state, o) FILTER (WHERE latest_state IS NOT NULL) AS latest_pipeline_run_state,
       arg_max(create_time, o) FILTER (WHERE create_time IS NOT NULL) AS latest_pipeline_run_create_time,
       arg_max(end_time, o) FILTER (WHERE end_time IS NOT NULL) AS latest_pipeline_run_end_time,
       arg_max(message, o) AS latest_error_message, arg_max(code, o) AS latest_error_code,
       arg_max(pipeline_run_id, o) FILTER (WHERE latest_state = 'COMPLETED') AS latest_successful_run_id,
       arg_max(end_time, o) FILTER (WHERE latest_state = 'COMPLETED' AND end_time IS NOT NULL) AS latest_successful_run_end_time,
       arg_max(pipeline_run_id, o) FILTER (WHERE latest_state = 'FAILED') AS latest_failed_run_id,
       arg_max(end_time, o) FILTER (WHERE latest_state = 'FAILED' AND end_time IS NOT NULL) AS latest_failed_run_end_time,
       arg_max(message, o) FILTER (WHERE latest_state = 'FAILED') AS latest_failed_run_error_message,
       max(updated_at) AS updated_at
FROM rs GROUP BY pipeline_id
"""

MONITORED_TABLES_SQL = f"""
SELECT DISTINCT pipeline_id, table_name FROM ({EVENT_LOGS_BRONZE_SQL}) b WHERE table_name IS NOT NULL
"""

STATUS_COLOUR_LEVELS_SQL = f"""
SELECT latest_state,
       CASE latest_state WHEN 'FAILED' THEN 'red' WHEN 'COMPLETED' THEN 'green' WHEN 'RUNNING' THEN 'blue'
                         WHEN 'CANCELED' THEN 'gray' ELSE 'black' END AS state_color,
       CASE latest_state WHEN 'FAILED' THEN 100 WHEN 'CANCELED' THEN 11 WHEN 'COMPLETED' THEN 10
                         WHEN 'STOPPING' THEN 8 WHEN 'RUNNING' THEN 7 WHEN 'SETTING_UP_TABLES' THEN 6
                         WHEN 'RESETTING' THEN 5 WHEN 'INITIALIZING' THEN 4 WHEN 'WAITING_FOR_RESOURCES' THEN 3
                         WHEN 'QUEUED' THEN 2 WHEN 'CREATED' THEN 1 ELSE 0 END AS latest_state_level,
       count(*) AS num_runs
FROM ({RUN_STATUS_SQL}) rs
GROUP BY latest_state
"""

CDC_TABLE_STATUS_SQL = f"""
WITH ps AS ({TABLE_STATUS_PER_RUN_SQL}),
m AS (SELECT *, CASE WHEN flow_name LIKE '%\\_snapshot\\_flow' ESCAPE '\\' THEN 'snapshot'
                     WHEN flow_name LIKE '%\\_cdc\\_flow' ESCAPE '\\' THEN 'cdc' END AS flow_type
      FROM ({EVENTS_TABLE_METRICS_SQL}) x WHERE NOT suffix(table_name, '_staging_table')),
latest AS (
  SELECT pipeline_id, table_name, pipeline_run_id AS latest_pipeline_run_id, latest_state
  FROM ps
  WHERE NOT suffix(table_name, '_staging_table')
    AND pipeline_id IN (SELECT pipeline_id FROM pipeline_registry WHERE pipeline_type IN ('gateway', 'ingestion'))
  QUALIFY row_number() OVER (PARTITION BY pipeline_id, table_name
                             ORDER BY updated_at DESC NULLS LAST, pipeline_run_id DESC) = 1),
t AS (SELECT pipeline_id, table_name,
             max(event_timestamp) FILTER (WHERE num_written_rows > 0 AND flow_type = 'snapshot') AS snap_t,
             max(event_timestamp) FILTER (WHERE num_written_rows > 0 AND flow_type = 'cdc') AS cdc_t
      FROM m GROUP BY 1, 2),
r AS (SELECT pipeline_id, table_name, pipeline_run_id,
             sum(num_written_rows) FILTER (WHERE flow_type = 'snapshot') AS snap_n,
             sum(num_written_rows) FILTER (WHERE flow_type = 'cdc') AS cdc_n
      FROM m GROUP BY 1, 2, 3)
SELECT l.pipeline_id, l.table_name, l.latest_pipeline_run_id, l.latest_state,
       t.snap_t AS last_snapshot_change_time, t.cdc_t AS last_cdc_change_time,
       CAST(coalesce(r.snap_n, 0) AS BIGINT) AS latest_run_snapshot_rows,
       CAST(coalesce(r.cdc_n, 0) AS BIGINT) AS latest_run_cdc_rows
FROM latest l
LEFT JOIN t ON t.pipeline_id = l.pipeline_id AND t.table_name = l.table_name
LEFT JOIN r ON r.pipeline_id = l.pipeline_id AND r.table_name = l.table_name
           AND r.pipeline_run_id = l.latest_pipeline_run_id
"""

FLOW_TARGETS_SQL = """
WITH fd AS (
  SELECT DISTINCT id, origin.pipeline_id AS pipeline_id, origin.update_id AS pipeline_run_id,
         origin.flow_name AS flow_name, sequence.data_plane_id.seq_no AS seq_num, timestamp AS ts,
         TRY_CAST(details AS JSON) AS j
  FROM event_log
  WHERE event_type = 'flow_definition' AND TRY_CAST(details AS JSON) IS NOT NULL),
picked AS (
  SELECT pipeline_id, pipeline_run_id, flow_name, arg_max(j, struct_pack(s := seq_num, t := ts)) AS j
  FROM fd GROUP BY 1, 2, 3),
v AS (
  SELECT pipeline_id, pipeline_run_id, flow_name,
         json_extract_string(j, '$.flow_definition.output_dataset') AS target,
         json_extract_string(j, '$.flow_definition.schema_json') AS table_schema_json,
         from_json(json_extract(j, '$.flow_definition.spark_conf'), '[{"key": "VARCHAR", "value": "VARCHAR"}]')
           AS spark_conf
  FROM picked)
SELECT v.pipeline_id, pipeline_run_id, flow_name,
       CASE WHEN target IS NULL THEN NULL
            WHEN contains(target, '.') OR r.default_catalog IS NULL THEN target
            ELSE r.default_catalog || '.' || r.default_schema || '.' || target END AS table_name,
       table_schema_json, spark_conf
FROM v LEFT JOIN pipeline_registry r ON r.pipeline_id = v.pipeline_id
"""

EVENTS_WARNINGS_SQL = f"""
SELECT id, pipeline_id, pipeline_run_id, pipeline_run_link, table_name, flow_name, event_timestamp, message,
       error_message, error_code
FROM ({EVENT_LOGS_BRONZE_SQL}) b
WHERE level = 'WARN'
"""

# Tag entries per pipeline after the map rules: entries with a key, the later of two equal
# keys wins, a null value becomes ''.
_TAG_ENTRIES_SQL = """
WITH pos AS (
  SELECT pipeline_id, tags, unnest(generate_series(1, len(tags))) AS i
  FROM pipeline_registry WHERE len(tags) > 0)
SELECT pipeline_id, i, tags[i].key AS k, coalesce(tags[i].value, '') AS v
FROM pos
WHERE tags[i].key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pipeline_id, tags[i].key ORDER BY i DESC) = 1
"""

MONITORED_REGISTRY_SQL = f"""
WITH e AS ({_TAG_ENTRIES_SQL}),
agg AS (
  SELECT pipeline_id, map_from_entries(list(struct_pack(key := k, value := v) ORDER BY i)) AS tags_map,
         list_sort(list_distinct(list(k || ':' || v))) AS tags_array
  FROM e GROUP BY 1)
SELECT r.pipeline_id, pipeline_name, pipeline_link, pipeline_type, default_catalog, default_schema,
       event_log_source, coalesce(agg.tags_map, MAP {{}}) AS tags_map,
       coalesce(agg.tags_array, []) AS tags_array
FROM pipeline_registry r LEFT JOIN agg ON agg.pipeline_id = r.pipeline_id
"""

TAGS_INDEX_SQL = f"""
WITH e AS ({_TAG_ENTRIES_SQL})
SELECT k AS tag_key, v AS tag_value, list_sort(list(DISTINCT pipeline_id)) AS pipeline_ids,
       (SELECT max(fetched_at) FROM pipeline_registry) AS last_updated
FROM e GROUP BY 1, 2
"""

# Pipelines selected by the default tag expression "env:prod,tier:T0;team:growth" (no listed ids).
TAGS_LOOKUP_SQL = f"""
WITH e AS ({_TAG_ENTRIES_SQL})
(SELECT pipeline_id FROM e WHERE k = 'env' AND v = 'prod'
 INTERSECT
 SELECT pipeline_id FROM e WHERE k = 'tier' AND v = 'T0')
UNION
SELECT pipeline_id FROM e WHERE k = 'team' AND v = 'growth'
"""

# The default lookups of tags_index_lookup: the first finds a fresh index, the second an old one.
TAGS_INDEX_LOOKUP_SQL = f"""
WITH e AS ({_TAG_ENTRIES_SQL}),
found AS (
  SELECT pipeline_id FROM e WHERE (k = 'Env' AND v = 'prod') OR (k = 'owner' AND v = '')
  UNION
  (SELECT pipeline_id FROM e WHERE k = 'tier' AND v = 'T0' INTERSECT SELECT pipeline_id FROM e WHERE k = 'sla' AND v = '24h'))
SELECT TIMESTAMP '2027-01-02 00:30:00' AS lookup_time, pipeline_id, 'index' AS source
FROM found JOIN pipeline_registry USING (pipeline_id) WHERE fetched_at < TIMESTAMP '2027-01-01 00:30:00'
UNION ALL
SELECT TIMESTAMP '2027-01-03 00:30:00', pipeline_id, 'registry' FROM found
"""
