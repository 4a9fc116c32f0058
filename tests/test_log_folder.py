"""Event-log jobs over a log that is stored as a folder of files."""

import os

import pytest

from tidewater.sources.tables import read_table
from tidewater.streaming import observability


@pytest.fixture(scope="module")
def roots(spark, sf_dir, tmp_path_factory):
    """The same tables twice: each as one file, and each as a folder of files."""
    whole = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    split = str(tmp_path_factory.mktemp("tables"))
    for name in ("event_log", "pipeline_registry"):
        read_table(spark, whole, name).repartition(3).write.parquet(os.path.join(split, f"{name}.parquet"))
    return whole, split


@pytest.mark.parametrize("job", [
    observability.created_runs,
    observability.events_errors,
    observability.event_logs_bronze,
    observability.events_table_metrics,
    observability.events_warnings,
    observability.pipeline_status_silver,
    observability.run_status,
    observability.status_summary,
    observability.table_status_per_run,
])
def test_same_rows_from_one_file_and_from_a_folder(spark, roots, job):
    whole, split = (sorted(map(repr, job(spark, root).collect())) for root in roots)
    assert whole and whole == split
