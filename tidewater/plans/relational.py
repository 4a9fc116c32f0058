"""Relational models over the order/customer star schema: summaries, joins, snapshots, tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import bounded_broadcast
from tidewater.operators.latest import scd2_merge
from tidewater.sources.tables import read_table


def build_customer_orders(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: order count, total (0 when none) and average amount (null when none)."""
    per = orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"), F.sum("o_totalprice").alias("s"),
                                          F.avg("o_totalprice").alias("a"))
    j = customer.join(per, customer.c_custkey == per.o_custkey, "left")
    return j.select("c_custkey", "c_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce("s", F.lit(0.0)).alias("total_amount"), F.col("a").alias("avg_amount"))


def build_customers_with_nation(customer: DataFrame, nation: DataFrame, region_key: int = 0) -> DataFrame:
    """Every customer paired with each nation of a filtered lookup list.

    The lookup (nations of one region) is small; it is broadcast after a size check and the
    pairing is a broadcast nested-loop over the customers, which stay where they are.
    """
    lookup = nation.filter(F.col("n_regionkey") == region_key).select("n_nationkey", "n_name")
    return customer.select("c_custkey", "c_name").crossJoin(bounded_broadcast(lookup, 10_000))


def build_orders_priority_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias("order_count"),
                                                 F.sum("o_totalprice").alias("total_price"))


def build_above_average_returns(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, year: int) -> DataFrame:
    """Customers whose returned value with a supplier exceeds 1.2x that supplier's average."""
    returns = (lineitem.filter((F.col("l_returnflag") == "R") & (F.year("l_shipdate") == year))
               .select("l_orderkey", "l_suppkey", "l_extendedprice"))
    ro = returns.join(orders.select("o_orderkey", "o_custkey"), returns.l_orderkey == orders.o_orderkey)
    ctr = ro.groupBy("o_custkey", "l_suppkey").agg(F.sum("l_extendedprice").alias("ctr"))
    average = ctr.groupBy("l_suppkey").agg(F.avg("ctr").alias("avg_ctr"))
    hits = ctr.join(average, "l_suppkey").filter(F.col("ctr") > F.col("avg_ctr") * 1.2).select("o_custkey").distinct()
    res = customer.select("c_custkey", "c_name").join(hits, customer.c_custkey == hits.o_custkey, "left_semi")
    return res.distinct().orderBy("c_custkey", "c_name").limit(100)


WEEKDAYS = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]


def week_seq(d) -> F.Column:
    """Whole weeks since Sunday 1970-01-04."""
    return F.floor(F.datediff(d, F.lit("1970-01-04").cast("date")) / 7).cast("int")


def build_weekly_sales_ratio(spark: SparkSession, orders: DataFrame, year: int) -> DataFrame:
    """Each weekday's order total in a week of ``year`` over the same weekday 53 weeks later."""
    d = F.to_date("o_orderdate")
    weekly = orders.groupBy(week_seq(d).alias("ws")).agg(
        *[F.sum(F.when(F.dayofweek(d) == i + 1, F.col("o_totalprice"))).alias(w) for i, w in enumerate(WEEKDAYS)])
    cal = spark.range(1).select(F.explode(F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                                                     F.make_date(F.lit(year + 1), F.lit(12), F.lit(31)))).alias("d"))
    weeks = cal.groupBy(week_seq(F.col("d")).alias("week_seq")).agg(
        F.max(F.when(F.year("d") == year, 1)).alias("in_y"), F.max(F.when(F.year("d") == year + 1, 1)).alias("in_y1"))
    this = weeks.filter(F.col("in_y") == 1).select("week_seq")
    nxt = weeks.filter(F.col("in_y1") == 1).select(F.col("week_seq").alias("next_ws"))
    y = this.join(weekly, this.week_seq == weekly.ws, "left").drop("ws")
    z = weekly.select(F.col("ws").alias("next_ws"), *[F.col(w).alias(f"z_{w}") for w in WEEKDAYS])
    z = nxt.join(z, "next_ws", "left")
    j = y.join(z, y.week_seq + 53 == z.next_ws, "left")
    ratios = [F.round(F.try_divide(F.col(w), F.when(F.col(f"z_{w}") != 0, F.col(f"z_{w}"))), 2).alias(f"{w}_ratio")
              for w in WEEKDAYS]
    return j.select("week_seq", *ratios).orderBy("week_seq")


def orders_two_states(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """State 1: orders before the median order date.  State 2: all orders, every tenth price raised by 1."""
    cols = ["o_orderkey", "o_orderstatus", "o_totalprice", "o_orderpriority"]
    micros = F.unix_micros(F.col("o_orderdate").cast("timestamp"))
    med = orders.agg(F.median(micros)).first()[0]
    s1 = orders.filter(micros < F.lit(med)).select(*cols)
    s2 = orders.select("o_orderkey", "o_orderstatus",
                       F.when(F.col("o_orderkey") % 10 == 0, F.col("o_totalprice") + 1)
                       .otherwise(F.col("o_totalprice")).alias("o_totalprice"), "o_orderpriority")
    return s1, s2


SNAPSHOT_CHECK_COLS = ["o_orderstatus", "o_totalprice", "o_orderpriority"]


def build_orders_snapshot_scd2(orders: DataFrame, t1, t2) -> DataFrame:
    s1, s2 = orders_two_states(orders)
    empty = s1.limit(0).select("o_orderkey", *SNAPSHOT_CHECK_COLS, F.lit(None).cast("timestamp").alias("valid_from"),
                               F.lit(None).cast("timestamp").alias("valid_to"))
    h1 = scd2_merge(empty, s1, ["o_orderkey"], SNAPSHOT_CHECK_COLS, F.lit(t1).cast("timestamp"))
    return scd2_merge(h1, s2, ["o_orderkey"], SNAPSHOT_CHECK_COLS, F.lit(t2).cast("timestamp"))


def build_referential_orphans(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Orders whose non-null customer key has no customer."""
    o = orders.filter(F.col("o_custkey").isNotNull()).select("o_orderkey", "o_custkey")
    return o.join(customer.select("c_custkey"), o.o_custkey == customer.c_custkey, "left_anti")


# ---- jobs ------------------------------------------------------------------------------------

def customer_orders(spark, root):
    return build_customer_orders(read_table(spark, root, "customer"), read_table(spark, root, "orders"))


def customers_with_nation(spark, root, region_key: int = 0):
    return build_customers_with_nation(read_table(spark, root, "customer"), read_table(spark, root, "nation"),
                                       region_key)


def orders_priority_summary(spark, root):
    return build_orders_priority_summary(read_table(spark, root, "orders"))


def above_average_returns(spark, root, year: int | None = None):
    li = read_table(spark, root, "lineitem")
    if year is None:
        year = li.agg(F.year(F.min("l_shipdate"))).first()[0]
    return build_above_average_returns(li, read_table(spark, root, "orders"), read_table(spark, root, "customer"), year)


def weekly_sales_ratio(spark, root, year: int | None = None, target: str | None = None):
    """Write the ratio table to ``target`` (replacing it) and return it in week order.

    Without a target the table goes to a fresh folder under ``spark.checkpoint.dir``.  The
    default year is the first year with orders.
    """
    from tidewater.session import work_dir
    orders = read_table(spark, root, "orders")
    if year is None:
        year = orders.agg(F.year(F.min("o_orderdate"))).first()[0]
    target = target or work_dir(spark, "tables", "weekly_sales_ratio")
    build_weekly_sales_ratio(spark, orders, year).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).orderBy("week_seq")


def orders_snapshot_scd2(spark, root, t1="2026-12-01 00:00:00", t2="2026-12-02 00:00:00"):
    return build_orders_snapshot_scd2(read_table(spark, root, "orders"), t1, t2)


def referential_orphans(spark, root):
    return build_referential_orphans(read_table(spark, root, "orders"), read_table(spark, root, "customer"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

CUSTOMER_ORDERS_SQL = """
SELECT c_custkey, c_name, count(o_orderkey) AS order_count, coalesce(sum(o_totalprice), 0) AS total_amount,
       avg(o_totalprice) AS avg_amount
FROM customer LEFT JOIN orders ON o_custkey = c_custkey GROUP BY c_custkey, c_name
"""

CUSTOMERS_WITH_NATION_SQL = """
SELECT c_custkey, c_name, n_nationkey, n_name FROM customer, nation WHERE n_regionkey = 0
"""

ORDERS_PRIORITY_SUMMARY_SQL = """
SELECT o_orderpriority, count(*) AS order_count, sum(o_totalprice) AS total_price FROM orders GROUP BY 1
"""

REFERENTIAL_ORPHANS_SQL = """
SELECT o_orderkey, o_custkey FROM orders
WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer)
"""

# Weekday totals of each week of the first order year over the same weekday 53 weeks later.
WEEKLY_SALES_RATIO_SQL = """
WITH w AS (
  SELECT CAST(floor(date_diff('day', DATE '1970-01-04', CAST(o_orderdate AS DATE)) / 7) AS INTEGER) AS ws,
         dayofweek(CAST(o_orderdate AS DATE)) AS dow, o_totalprice
  FROM orders),
t AS (
  SELECT ws, sum(o_totalprice) FILTER (WHERE dow = 0) AS sun, sum(o_totalprice) FILTER (WHERE dow = 1) AS mon,
         sum(o_totalprice) FILTER (WHERE dow = 2) AS tue, sum(o_totalprice) FILTER (WHERE dow = 3) AS wed,
         sum(o_totalprice) FILTER (WHERE dow = 4) AS thu, sum(o_totalprice) FILTER (WHERE dow = 5) AS fri,
         sum(o_totalprice) FILTER (WHERE dow = 6) AS sat
  FROM w GROUP BY ws),
y AS (SELECT year(min(o_orderdate)) AS y FROM orders),
cal AS (
  SELECT CAST(floor(date_diff('day', DATE '1970-01-04', d) / 7) AS INTEGER) AS ws, year(d) AS yr
  FROM (SELECT CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y + 1, 12, 31), INTERVAL 1 DAY)) AS DATE)
               AS d FROM y) days),
this AS (SELECT DISTINCT ws FROM cal WHERE yr = (SELECT y FROM y)),
nxt AS (SELECT t.* FROM t WHERE ws IN (SELECT ws FROM cal WHERE yr = (SELECT y FROM y) + 1))
SELECT this.ws AS week_seq,
       round(a.sun / nullif(b.sun, 0), 2) AS sun_ratio, round(a.mon / nullif(b.mon, 0), 2) AS mon_ratio,
       round(a.tue / nullif(b.tue, 0), 2) AS tue_ratio, round(a.wed / nullif(b.wed, 0), 2) AS wed_ratio,
       round(a.thu / nullif(b.thu, 0), 2) AS thu_ratio, round(a.fri / nullif(b.fri, 0), 2) AS fri_ratio,
       round(a.sat / nullif(b.sat, 0), 2) AS sat_ratio
FROM this
LEFT JOIN t a ON a.ws = this.ws
LEFT JOIN nxt b ON b.ws = this.ws + 53
ORDER BY week_seq
"""
