"""Booking KPIs through a metric definition, status summaries and declared data tests.

``MetricView`` is a small definition object: a source frame, a fixed filter, named dimensions
and named measures.  A query picks dimensions and measures and adds a filter; the result is a
plain ``filter().groupBy().agg()`` that Catalyst optimises like any other aggregation.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.quality import DataTest, run_tests
from tidewater.sources.tables import read_table

BOOKING_STATUSES = ["confirmed", "cancelled", "pending", "completed"]


@dataclass
class MetricView:
    source: DataFrame
    filter: Column | None = None
    dimensions: dict[str, Column] = field(default_factory=dict)
    measures: dict[str, Column] = field(default_factory=dict)

    def query(self, dimensions: list[str] | None = None, measures: list[str] | None = None,
              where: Column | None = None) -> DataFrame:
        df = self.source
        if self.filter is not None:
            df = df.filter(self.filter)
        if where is not None:
            df = df.filter(where)
        dims = [self.dimensions[d].alias(d) for d in (dimensions or [])]
        meas = [self.measures[m].alias(m) for m in (measures or list(self.measures))]
        return df.groupBy(*dims).agg(*meas)


def bookings_metric_view(bookings: DataFrame) -> MetricView:
    """Booking KPIs over confirmed bookings (status exactly 'confirmed')."""
    return MetricView(
        source=bookings,
        filter=F.col("status") == "confirmed",
        dimensions={
            "check_in_date": F.col("check_in"),
            "check_in_month": F.trunc("check_in", "month"),
            "guests_count": F.col("guests_count"),
        },
        measures={
            "total_bookings": F.count(F.lit(1)),
            "total_revenue": F.sum("total_amount"),
            "avg_booking_value": F.avg("total_amount"),
            "total_guests": F.sum("guests_count").cast("bigint"),
        })


def build_bookings_kpis_monthly(bookings: DataFrame, from_month=None) -> DataFrame:
    where = F.trunc("check_in", "month") >= F.lit(from_month).cast("date") if from_month else None
    return bookings_metric_view(bookings).query(["check_in_month"], None, where)


def build_bookings_status_summary(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("status").agg(F.count(F.lit(1)).alias("num_bookings"),
                                          F.sum("total_amount").alias("total_amount"))


def booking_tests() -> list[DataTest]:
    """The declared tests of the bookings table."""
    return [
        DataTest("not_null", "booking_id"),
        DataTest("not_null", "check_in"),
        DataTest("not_null", "status"),
        DataTest("unique", "booking_id"),
        DataTest("accepted_values", "status", "warn", values=BOOKING_STATUSES),
        DataTest("relationships", "check_out", "warn", failing=F.col("check_out") < F.col("check_in")),
        DataTest("singular", "total_amount", "error", failing=F.col("total_amount") < 0,
                 name="no_negative_amounts"),
    ]


def build_data_quality_tests(bookings: DataFrame) -> DataFrame:
    return run_tests(bookings, booking_tests())


def publish_if_passing(candidate: DataFrame, tests: list[DataTest], table_path: str, findings_path: str) -> DataFrame:
    """Publish ``candidate`` at ``table_path`` only when no error-severity test fails.

    Findings are written on every run (overwrite).  On failure the old version stays (an
    empty table of the candidate's schema on the first run).  Returns one summary row.
    """
    spark = candidate.sparkSession
    results = run_tests(candidate, tests).persist()
    results.write.mode("overwrite").parquet(findings_path)
    counts = results.agg(F.count_if(F.col("status") == "fail").alias("e"),
                         F.count_if(F.col("status") == "warn").alias("w")).first()
    results.unpersist()
    published = counts["e"] == 0
    if published:
        candidate.write.mode("overwrite").parquet(table_path)
    elif not _exists(spark, table_path):
        spark.createDataFrame([], candidate.schema).write.mode("overwrite").parquet(table_path)
    n = spark.read.parquet(table_path).count()
    return spark.createDataFrame([(published, counts["e"], counts["w"], n)],
                                 "published boolean, num_error_failures bigint, num_warn_failures bigint, "
                                 "published_rows bigint")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def build_quality_branch(bookings: DataFrame, limit: int = 100) -> DataFrame:
    """Bad rows (null status, check-out before check-in, null amount) decide the downstream branch."""
    bad = (F.col("status").isNull() | F.coalesce(F.col("check_out") < F.col("check_in"), F.lit(False))
           | F.col("total_amount").isNull())
    return bookings.agg(F.count_if(bad).alias("bad_records")).select(
        "bad_records", F.when(F.col("bad_records") > limit, F.lit("cleanup")).otherwise(F.lit("publish")).alias("branch"))


# ---- jobs ------------------------------------------------------------------------------------

def bookings_kpis_monthly(spark, root, from_month=None):
    return build_bookings_kpis_monthly(read_table(spark, root, "bookings"), from_month)


def bookings_kpis_by_dimension(spark, root, dimensions=("check_in_date", "guests_count"), where=None):
    return bookings_metric_view(read_table(spark, root, "bookings")).query(list(dimensions), None, where)


def bookings_status_summary(spark, root):
    return build_bookings_status_summary(read_table(spark, root, "bookings"))


def data_quality_tests(spark, root):
    return build_data_quality_tests(read_table(spark, root, "bookings"))


def publish_bookings_if_passing(spark, root, target_dir: str | None = None):
    from tidewater.session import work_dir
    base = target_dir or work_dir(spark, "published")
    return publish_if_passing(read_table(spark, root, "bookings"), booking_tests(),
                              os.path.join(base, "bookings"), os.path.join(base, "bookings_findings"))


def quality_branch(spark, root):
    return build_quality_branch(read_table(spark, root, "bookings"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

BOOKINGS_KPIS_MONTHLY_SQL = """
SELECT date_trunc('month', check_in)::DATE AS check_in_month, count(*) AS total_bookings,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_booking_value, sum(guests_count) AS total_guests
FROM bookings WHERE status = 'confirmed' GROUP BY 1
"""

BOOKINGS_KPIS_BY_DIMENSION_SQL = """
SELECT check_in AS check_in_date, guests_count, count(*) AS total_bookings, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_booking_value, sum(guests_count) AS total_guests
FROM bookings WHERE status = 'confirmed' GROUP BY 1, 2
"""

BOOKINGS_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS num_bookings, sum(total_amount) AS total_amount FROM bookings GROUP BY status
"""

QUALITY_BRANCH_SQL = """
SELECT count(*) AS bad_records, CASE WHEN count(*) > 100 THEN 'cleanup' ELSE 'publish' END AS branch
FROM bookings WHERE status IS NULL OR check_out < check_in OR total_amount IS NULL
"""
