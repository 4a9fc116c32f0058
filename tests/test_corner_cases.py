"""Small hand-computed cases: refunds, empty days, empty exception lists, entities and ties."""

import datetime as dt

from pyspark.sql import functions as F
from tidewater.functions.eventlog import error_message
from tidewater.plans.relational import build_above_average_returns

TRIP = "tpep_pickup_datetime timestamp, fare_amount double"


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, 30)


def test_error_without_exceptions_has_no_message(spark):
    schema = "error struct<exceptions: array<struct<message: string>>>"
    rows = spark.createDataFrame([(([],),), (([("first",), ("second",)],),), ((None,),), (None,)], schema)
    assert [r[0] for r in rows.select(error_message(F.col("error"))).collect()] == [None, "first", None, None]


def test_returns_above_the_supplier_average(spark):
    day = dt.date(2000, 5, 1)
    lines = spark.createDataFrame([(1, 7, 100.0, "R", day), (2, 7, 10.0, "R", day), (3, 7, 10.0, "R", day), (1, None, 900.0, "R", day),
                                   (2, 8, 500.0, "A", day)],
                                  "l_orderkey long, l_suppkey long, l_extendedprice double, l_returnflag string, l_shipdate date")
    orders = spark.createDataFrame([(1, 11), (2, 12), (3, 13)], "o_orderkey long, o_custkey long")
    customers = spark.createDataFrame([(11, "a"), (12, "b"), (13, "c")], "c_custkey long, c_name string")
    assert [r.c_custkey for r in build_above_average_returns(lines, orders, customers, 2000).collect()] == [11]
