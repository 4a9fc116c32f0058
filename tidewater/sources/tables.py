"""Named parquet tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``.  Column pruning and filters reach the parquet scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the parquet table at ``path`` with ``df`` and return the table as written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def dev_or_prod(df: DataFrame, env: str, dev_rows: int = 10) -> DataFrame:
    """Source switch: in ``dev`` only ``dev_rows`` arbitrary rows, elsewhere the whole table."""
    return df.limit(dev_rows) if env == "dev" else df
