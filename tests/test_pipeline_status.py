"""Change tables and what is kept current from them: equal to a computation over the final rows."""

import datetime as dt
import os
import random

import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from tidewater.plans import observability as obs
from tidewater.streaming import core
from tidewater.streaming import observability as so


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_pipeline_status_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(so.pipeline_status_silver(spark, root), root, obs.PIPELINE_STATUS_SQL)


def test_change_table_feed_is_the_difference_of_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(core.ChangeTable, "COMPACT_AFTER", 2)
    table, rng = core.ChangeTable(spark, str(tmp_path), ["a", "b"]), random.Random(1)
    merge = lambda old, new: (new if old is None else old.unionByName(new)).groupBy("a", "b").agg(F.max("v").alias("v"))
    state = {}
    for batch in range(5):
        dropped = {rng.choice("xyz")} if batch else set()
        updates = [(rng.choice(["x", "y", "z", None]), rng.choice([1, 2, None]), rng.randrange(9)) for _ in range(4)]
        before, state = state, {k: v for k, v in state.items() if k[0] not in dropped}
        for a, b, v in updates:
            state[a, b] = max(state.get((a, b), v), v)
        for _ in range(2 if batch == 3 else 1):                     # a replayed batch changes nothing
            table.upsert(spark.createDataFrame(updates, "a string, b int, v int"), batch, merge,
                         replaced=spark.createDataFrame([(d,) for d in dropped], "a string") if dropped else None)
        assert {(r.a, r.b): r.v for r in table.read().collect()} == state
        changes = {(r.a, r.b): (r.old and r.old.v, r.new and r.new.v) for r in table.changes(batch).collect()}
        assert changes == {k: (before.get(k), state.get(k)) for k in before | state if before.get(k) != state.get(k)}
    assert os.path.exists(tmp_path / "base" / "batch=3")


def status_row(rng, run):
    """A made-up state of a run."""
    time = lambda: rng.choice([None, *(dt.datetime(2026, 10, 1, hour) for hour in range(1, 9))])
    return (f"p{run % 3}", f"r{run}", "link", rng.choice(["RUNNING", "COMPLETED", "FAILED", None]), "black", 1, time(), None, None, None, time(), None,
            rng.choice([None, "oops"]), None, time())


def test_pipeline_status_follows_any_change_of_its_runs(spark, tmp_path):
    """Runs that move back in time, lose values or are dropped: the table is as if computed from the last state alone."""
    tables, rng = so.EventLogTables(str(tmp_path)), random.Random(5)
    handler = so.EventLogBatch(spark, tables, None, ("pipeline_status",))
    schema = tables_schema(spark)
    for batch in range(4):
        rows = [status_row(rng, run) for run in rng.sample(range(9), 5)]
        tables.keyed(spark, "run_status").upsert(spark.createDataFrame(rows, schema), batch, lambda old, new: new)
        handler._update_pipeline_status(batch)
        final = tables.keyed(spark, "run_status").read()
        columns = [*so.PIPELINE_STATUS_COLUMNS, *so.PIPELINE_RUN_COLUMNS]
        expected = so.merge_latest(["pipeline_id"], columns)(None, so.pipeline_status_updates(final, 0)).select("pipeline_id", *columns)
        got = tables.keyed(spark, "pipeline_status").read().select("pipeline_id", *columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def tables_schema(spark):
    kinds = {"latest_state_level": "int", "is_complete": "boolean", "updated_at": "timestamp"}
    return ", ".join(f"{c} {kinds.get(c, 'timestamp' if c.endswith('_time') else 'string')}" for c in [*obs.RUN_KEYS, *obs.RUN_STATUS_COLUMNS])


def test_status_changes_of_a_batch(spark, tmp_path):
    tables = so.EventLogTables(str(tmp_path))
    rng = random.Random(2)
    first, second = status_row(rng, 1), status_row(rng, 2)
    changed = (*second[:3], "STOPPING", *second[4:])
    for batch, rows in enumerate(([first, second], [first, changed])):
        tables.keyed(spark, "run_status").upsert(spark.createDataFrame(rows, tables_schema(spark)), batch, lambda old, new: new)
    kinds = [[(r.pipeline_run_id, r.latest_state, r.change_type) for r in so.read_run_status_changes(spark, tables, n).collect()] for n in (0, 1)]
    assert sorted(k[::2] for k in kinds[0]) == [("r1", "insert"), ("r2", "insert")]
    assert kinds[1] == [("r2", "STOPPING", "update_postimage")]


def test_ledger_numbers_batches_of_all_streams(spark, tmp_path):
    ledger = core.BatchLedger(spark, str(tmp_path / "ledger"))
    assert ledger.begin("a", 0) == 0
    with pytest.raises(RuntimeError, match="'a' has an unfinished batch"):
        ledger.begin("b", 0)
    assert (ledger.begin("a", 0), ledger.unfinished()) == (0, "a")
    ledger.finish(0)
    assert (ledger.begin("b", 0), ledger.begin("a", 0)) == (1, None)
