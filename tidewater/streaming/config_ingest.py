"""Config-driven ingest: one incremental stream per configured target.

A config row names the target, the file format (csv, json, parquet, avro; any case), the
source folder inside the landing area, reader options (unknown keys dropped, key case
ignored), schema hints (a DDL column list) and a schema evolution mode:

* ``rescue``          columns that the table lacks, and values that do not fit, go to ``rescued_data``
* ``addNewColumns``   like rescue for values that do not fit, and new columns are added on restart; this holds
                      where no mode is set
* ``failOnNewColumns`` a file with an unknown column fails the stream
* ``none``            unknown columns are ignored

Each format is read by Spark's own reader, with the options of the config.  Records that are not valid JSON, and CSV
lines longer than their header, are captured in ``corrupt_record``.  Avro needs the external spark-avro package and fails
with a clear message when it is missing.  A target whose folder has no file yet gets an empty table with the hinted columns
plus the rescue / corrupt-record columns, and the same stream picks up files that land later.

With ``archive_root`` the file source moves every file it has committed to
``<archive_root>/<target>/...`` (``cleanSource=archive``), so the landing area only holds
files not yet ingested (Spark moves the files of a run's last micro-batch when the next run
starts).  How long archived files are kept (one day) is a storage lifecycle
rule on that folder; ``archived_files`` lists them with the time they expire.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import files as fs
from tidewater.streaming.core import _fs, read_appended
from tidewater.streaming.ingest import has_files, ingest_files

ARCHIVE_RETENTION = "1 day"
SUMMARY_SCHEMA = "name string, format string, status string, message string, num_rows bigint, columns string"


def ingest_target(spark: SparkSession, cfg: dict, landing_root: str, tables_root: str,
                  archive_root: str | None = None) -> tuple[str, str | None]:
    """Run the stream of one target over all files available now; returns (status, message)."""
    name, fmt = cfg["name"], cfg["format"].lower()
    mode = cfg.get("schema_evolution_mode")
    hints = cfg.get("schema_hints")
    options = fs.merged_options(fmt, cfg.get("format_options"))
    folder = os.path.join(landing_root, cfg["source_path"].strip("/"))
    table = os.path.join(tables_root, name)
    archive = os.path.join(archive_root, name) if archive_root else None
    fs.check_format_available(spark, fmt)
    glob = {"json": "*.json", "csv": "*.csv", "parquet": "*.parquet", "avro": "*.avro"}[fmt]
    fsys, p = _fs(spark, folder)
    if not fsys.exists(p):
        fsys.mkdirs(p)
    status = "ok"
    if not has_files(spark, folder, glob) and read_appended(spark, table) is None:
        status = "empty"
        schema = fs.placeholder_schema(fmt, hints, mode)
        if not schema.fields:
            # Nothing to declare yet: the stream starts once a file or a hint gives it columns.
            return status, "no files and no schema hints yet"
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(table, "batch=-1"))
    ingest_files(spark, fmt, landing_root, cfg["source_path"], tables_root, name, hints, (mode or "addNewColumns").lower(), options, archive)
    return status, None


def ingest_all(spark: SparkSession, config: DataFrame, landing_root: str, tables_root: str,
               archive_root: str | None = None) -> DataFrame:
    """Ingest every configured target; one summary row per target (a failing target does not stop the others).

    The config is one row per target (a handful), so it is read on the driver to start one
    stream per target; the data itself is only touched by the streams.
    """
    rows = []
    for r in config.collect():
        cfg = r.asDict()
        try:
            status, message = ingest_target(spark, cfg, landing_root, tables_root, archive_root)
        except Exception as exc:
            lines = str(exc).splitlines() or [type(exc).__name__]
            # a failed stream reports the Python error inside its own message
            cause = next((ln for ln in reversed(lines) if re.match(r"[\w.]+(Error|Exception|Found): ", ln)), lines[0])
            status, message = "failed", cause.strip()[:500]
        table = read_target(spark, tables_root, cfg["name"])
        n = table.count() if table is not None else None
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields) if table is not None \
            else None
        rows.append((cfg["name"], cfg["format"].lower(), status, message, n, cols))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def read_target(spark: SparkSession, tables_root: str, name: str) -> DataFrame | None:
    """The rows of one target table; rows from before a column was added have it as null."""
    return read_appended(spark, os.path.join(tables_root, name), merge_schema=True)


def archived_files(spark: SparkSession, archive_root: str, retention: str = ARCHIVE_RETENTION) -> DataFrame:
    """Files moved to the archive: target, original path, archived path, when they expire."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(archive_root)
             .select("path", "modificationTime"))
    root = archive_root.rstrip("/")
    rel = F.regexp_replace("path", "^.*?" + root.replace(".", "\\."), "")
    target = F.split(rel, "/").getItem(1)
    original = F.regexp_replace(rel, "^/[^/]+", "")
    return files.select(target.alias("target"), original.alias("original_path"), F.col("path").alias("archived_path"),
                        F.col("modificationTime").alias("modification_time"),
                        (F.col("modificationTime") + F.expr(f"INTERVAL {retention}")).alias("expires_at"))

