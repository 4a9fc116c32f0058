"""Declared data tests (not null, unique, accepted values, relationships, singular) and gating.

Row-level tests are folded into a single aggregation pass over the table (one ``count_if``
per test); uniqueness needs its own keyed aggregation.  Results are one row per test with the
number of failures, the severity and a pass/fail/warn status.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "test_name string, column_name string, severity string, failures bigint, status string"


@dataclass
class DataTest:
    """One declared test.  ``kind`` is not_null, unique, accepted_values, relationships or singular.

    * not_null: failing rows have ``column`` null
    * unique: failures = number of non-null values occurring more than once
    * accepted_values: failing rows have a non-null ``column`` outside ``values``
    * relationships / singular: failing rows satisfy ``failing`` (a boolean Column)
    """
    kind: str
    column: str
    severity: str = "error"
    values: list = field(default_factory=list)
    failing: Column | None = None
    name: str | None = None

    @property
    def test_name(self) -> str:
        return self.name or self.kind

    def failing_rows(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_values":
            return c.isNotNull() & ~c.isin(self.values)
        if self.failing is None:
            raise ValueError(f"test {self.test_name} on {self.column} needs a failing predicate")
        return F.coalesce(self.failing, F.lit(False))


def run_tests(df: DataFrame, tests: list[DataTest]) -> DataFrame:
    """Evaluate all tests; one result row per test."""
    spark: SparkSession = df.sparkSession
    row_tests = [t for t in tests if t.kind != "unique"]
    parts = []
    if row_tests:
        counts = df.agg(*[F.count_if(t.failing_rows()).alias(f"t{i}") for i, t in enumerate(row_tests)])
        meta = spark.createDataFrame([(i, t.test_name, t.column, t.severity) for i, t in enumerate(row_tests)],
                                     "i int, test_name string, column_name string, severity string")
        stacked = counts.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"t{i}").alias("failures"))
                                                    for i in range(len(row_tests))])).alias("r"))
        parts.append(stacked.select("r.*").join(F.broadcast(meta), "i").drop("i"))
    for t in tests:
        if t.kind == "unique":
            dup = (df.filter(F.col(t.column).isNotNull()).groupBy(t.column).count()
                   .filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("failures")))
            parts.append(dup.select(F.lit(t.test_name).alias("test_name"), F.lit(t.column).alias("column_name"),
                                    F.lit(t.severity).alias("severity"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == "error", F.lit("fail")).otherwise(F.lit("warn")))
    return out.select("test_name", "column_name", "severity", F.col("failures").cast("bigint"), status.alias("status"))


class DataTestFailure(Exception):
    """Raised by ``enforce`` when an error-severity test fails."""


def enforce(results: DataFrame) -> None:
    """Raise when any error-severity test failed (the results are a handful of rows)."""
    bad = results.filter(F.col("status") == "fail").collect()
    if bad:
        raise DataTestFailure(", ".join(f"{r.test_name}({r.column_name}): {r.failures}" for r in bad))
