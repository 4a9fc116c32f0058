"""Column expressions over pipeline event logs.

An event log row carries ``details``: a JSON text with one top-level key equal to the event
type.  It is parsed once with a partial schema (only the fields any job reads) plus a
corrupt-record column, so an invalid or truncated text is recognisable instead of silently
turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types that carry pipeline, run, table and flow state.
BRONZE_EVENT_TYPES = ["create_update", "update_progress", "flow_definition", "dataset_definition",
                      "flow_progress", "operation_progress"]

DETAILS_SCHEMA = """
create_update struct<explore_only: boolean, validate_only: boolean, cause: string>,
update_progress struct<state: string>,
flow_definition struct<output_dataset: string, flow_type: string, schema_json: string,
                       spark_conf: array<struct<key: string, value: string>>>,
flow_progress struct<status: string,
    metrics: struct<num_output_rows: bigint, num_upserted_rows: bigint, num_deleted_rows: bigint,
                    backlog_bytes: bigint, backlog_records: bigint, backlog_files: bigint,
                    backlog_seconds: bigint, executor_time_ms: bigint, executor_cpu_time_ms: bigint,
                    num_output_bytes: bigint>,
    streaming_metrics: struct<event_time: struct<min: string, max: string>>,
    data_quality: struct<dropped_records: bigint,
        expectations: array<struct<name: string, dataset: string, passed_records: bigint,
                                   failed_records: bigint>>>>,
operation_progress struct<type: string, status: string, cdc_snapshot: struct<table_name: string>>,
_corrupt_record string
"""

# Leading "[CODE]" of an error message: letters, digits, '.', ':' and '_'.
ERROR_CODE_PATTERN = r"^\[([a-zA-Z.:0-9_]+)\]"


def parse_details(details: Column) -> Column:
    """Parse the details text into a struct; ``valid_details`` tells whether it was valid JSON."""
    return F.from_json(details, DETAILS_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record",
                                                  "mode": "PERMISSIVE"})


def valid_details(parsed: Column) -> Column:
    """True when the details text parsed as JSON (false for truncated or non-JSON text)."""
    return parsed.isNotNull() & parsed["_corrupt_record"].isNull()


def error_message(error: Column) -> Column:
    """Message of the first exception of the error struct, null when it lists none."""
    return F.get(error["exceptions"], F.lit(0))["message"]


def error_code(message: Column) -> Column:
    """Code between a leading '[' and ']'; '' when there is none, null when message is null."""
    return F.regexp_extract(message, ERROR_CODE_PATTERN, 1)


def has_exceptions(error: Column) -> Column:
    """True when the error struct lists at least one exception."""
    return F.coalesce(F.size(error["exceptions"]) > 0, F.lit(False))


def is_error_event(level: Column, has_exc: Column) -> Column:
    """An event is an error when it carries exceptions or its level is exactly 'ERROR'."""
    return has_exc | F.coalesce(level == F.lit("ERROR"), F.lit(False))


def run_link(pipeline_id: Column, run_id: Column) -> Column:
    """HTML anchor to the run page of a pipeline."""
    return F.concat(F.lit('<a href="/pipelines/'), pipeline_id, F.lit("/updates/"), run_id,
                    F.lit('">'), run_id, F.lit("</a>"))


def qualify_table_name(name: Column, catalog: Column, schema: Column) -> Column:
    """Prefix ``catalog.schema.`` unless the name already has a dot or the catalog is null."""
    return (F.when(name.isNull(), F.lit(None))
            .when(name.contains(".") | catalog.isNull(), name)
            .otherwise(F.concat_ws(".", catalog, schema, name)))


def _case_map(value: Column, mapping: list[tuple[list[str], object]], default) -> Column:
    expr = None
    for keys, out in mapping:
        cond = value.isin(keys)
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    return expr.otherwise(F.lit(default))


# Pipeline-run state -> display colour and severity level.
RUN_STATE_COLOURS = [(["FAILED"], "red"), (["COMPLETED"], "green"), (["RUNNING"], "blue"),
                     (["CANCELED"], "gray")]
RUN_STATE_LEVELS = [(["FAILED"], 100), (["CANCELED"], 11), (["COMPLETED"], 10), (["STOPPING"], 8),
                    (["RUNNING"], 7), (["SETTING_UP_TABLES"], 6), (["RESETTING"], 5),
                    (["INITIALIZING"], 4), (["WAITING_FOR_RESOURCES"], 3), (["QUEUED"], 2),
                    (["CREATED"], 1)]
# Flow (table) state -> display colour and severity level.
FLOW_STATE_COLOURS = [(["FAILED"], "red"), (["COMPLETED"], "green"), (["RUNNING"], "blue"),
                      (["STOPPED", "SKIPPED", "EXCLUDED", "IDLE"], "gray")]
FLOW_STATE_LEVELS = [(["FAILED"], 100), (["COMPLETED", "STOPPED", "SKIPPED", "EXCLUDED", "IDLE"], 10),
                     (["RUNNING"], 7), (["QUEUED", "STARTING"], 2)]


def run_state_colour(state: Column) -> Column:
    return _case_map(state, RUN_STATE_COLOURS, "black")


def run_state_level(state: Column) -> Column:
    return _case_map(state, RUN_STATE_LEVELS, 0).cast("int")


def flow_state_colour(state: Column) -> Column:
    return _case_map(state, FLOW_STATE_COLOURS, "black")


def flow_state_level(state: Column) -> Column:
    return _case_map(state, FLOW_STATE_LEVELS, 0).cast("int")
