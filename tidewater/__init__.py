"""tidewater: lakehouse data jobs written as plain Spark DataFrame functions.

Sub-packages:

* ``sources``   - table and file readers (parquet tables, binary files, config-driven ingest)
* ``functions`` - column expressions shared by many jobs (event-log fields, state maps)
* ``operators`` - reusable operators (latest-non-null upsert, change feed, SCD2, batching, kNN)
* ``plans``     - the jobs themselves, one function per output table
* ``streaming`` - Structured Streaming runners around the same transformations
"""

__version__ = "0.1.0"
