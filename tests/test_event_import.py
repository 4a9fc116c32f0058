"""Event-log import: insert-only on id, prior rows unchanged, a second import adds nothing."""

import tempfile

from pyspark.sql import functions as F

from tidewater.plans import observability as obs
from tidewater.sources.tables import read_table


def test_import_inserts_only_new_ids_once(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="shared-log-") + "/log"
    log = read_table(spark, odd_dir, "event_log")
    cut = obs.log_midpoint(log)
    pipeline = log.select(F.col("origin.pipeline_id").alias("p")).filter("p is not null").first()["p"]
    before = log.filter(F.col("timestamp") < F.lit(cut)).select(*obs.IMPORT_COLUMNS)
    source_ids = {r[0] for r in log.filter(F.col("origin.pipeline_id") == pipeline).select("id").collect()}
    prior = before.collect()

    first = obs.event_log_import(spark, odd_dir, cut=cut, pipeline_id=pipeline, target=target).collect()
    prior_ids = {r["id"] for r in prior}
    assert len(first) == len(prior) + len(source_ids - prior_ids)
    kept = [tuple(r) for r in first if r["id"] in prior_ids]
    assert sorted(map(tuple, prior), key=str) == sorted(kept, key=str)
    second = obs.event_log_import(spark, odd_dir, cut=cut, pipeline_id=pipeline, target=target).collect()
    assert len(second) == len(first)


def test_import_creates_missing_table_with_fixed_schema(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="shared-log-") + "/empty"
    empty_source = read_table(spark, odd_dir, "event_log").limit(0)
    out = obs.import_into_table(spark, target, empty_source)
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == obs.IMPORT_COLUMNS
