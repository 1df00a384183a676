"""How orders arrive and how customers return: delivery order of the files, and cohorts of customers.

Input: ``order_lines`` (``file, line_no, line, landed_at``), parsed as in
:mod:`batchlens.plans.customers`. Months are UTC months of the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.dates import utc_wall_clock
from batchlens.operators.ordering import highest_before, score_by_rank
from batchlens.plans.customers import INGEST_ORDERS_SQL, ORDERS, ingest_orders_of
from batchlens.session import stored
from batchlens.sources.lines import read_table

# DuckDB: timed lines of a file that landed before an earlier line did, and the largest such step back.
ORDER_ARRIVAL_DELAY_PROFILE_SQL = """
WITH t AS (
  SELECT file, epoch_us(landed_at) AS landed,
         max(epoch_us(landed_at)) OVER (PARTITION BY file ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM order_lines)
SELECT file, count(*)::BIGINT AS lines, count(landed)::BIGINT AS timed_lines,
       count(*) FILTER (WHERE before > landed)::BIGINT AS out_of_order,
       CASE WHEN count(landed) > 0 THEN count(*) FILTER (WHERE before > landed) / count(landed) END AS out_of_order_share,
       CASE WHEN count(landed) > 0 THEN coalesce(max(before - landed) FILTER (WHERE before > landed), 0) / 1e6 END AS max_backward_seconds
FROM t GROUP BY file
"""

# DuckDB: for each month of first orders, how many of its customers ordered in each later month.
CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH orders AS ({INGEST_ORDERS_SQL}),
m AS (SELECT DISTINCT cust_id, year(landed_at) * 12 + month(landed_at) - 1 AS month FROM orders WHERE landed_at IS NOT NULL),
c AS (SELECT cust_id, min(month) AS cohort FROM m GROUP BY cust_id),
size AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort),
grid AS (SELECT cohort, customers, unnest(range(cohort, (SELECT max(month) + 1 FROM m))) AS month FROM size),
seen AS (SELECT cohort, month, count(*) AS active FROM m JOIN c USING (cust_id) GROUP BY ALL)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort, (month - cohort)::INTEGER AS month_no, customers::BIGINT AS customers,
       coalesce(active, 0)::BIGINT AS active, coalesce(active, 0) / customers AS retention
FROM grid LEFT JOIN seen USING (cohort, month)
"""

# DuckDB: latest order, number of orders and spend of every customer, each with a score by the share of smaller values.
CUSTOMER_RFM_SCORES_SQL = f"""
WITH orders AS ({INGEST_ORDERS_SQL}),
c AS (SELECT cust_id, max(landed_at) AS last_order, count(*)::BIGINT AS orders, sum(amount)::DECIMAL(28,2) AS total_amount
      FROM orders WHERE landed_at IS NOT NULL GROUP BY cust_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INTEGER AS recency,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INTEGER AS monetary
FROM c
"""


def order_arrival_delay_profile_of(orders: DataFrame) -> DataFrame:
    """Per file: lines, lines with an arrival time, and how many of these landed before an earlier line did.

    ``max_backward_seconds`` is the largest step back in time. A line is
    compared with the latest arrival among all earlier lines, which is carried
    over blocks of lines, so a huge file is spread over many tasks.
    """
    timed = orders.select("file", "line_no", F.unix_micros("landed_at").alias("at"))
    seen = highest_before(timed, ["file"], "line_no", "at", out="latest")
    late = F.col("latest") > F.col("at")
    counts = seen.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("at").alias("timed_lines"),
        F.count_if(late).alias("out_of_order"),
        F.max(F.when(late, F.col("latest") - F.col("at"))).alias("_back"),
    )
    any_timed = F.col("timed_lines") > 0
    return counts.select(
        "file",
        "lines",
        "timed_lines",
        "out_of_order",
        F.when(any_timed, F.col("out_of_order") / F.col("timed_lines")).alias("out_of_order_share"),
        F.when(any_timed, F.coalesce("_back", F.lit(0)) / F.lit(1e6)).alias("max_backward_seconds"),
    )


def order_arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order file, the share of lines that arrive out of line order and the largest step back in time."""
    return order_arrival_delay_profile_of(read_table(spark, data_dir, ORDERS))


def customer_cohort_retention_of(orders: DataFrame) -> DataFrame:
    """``cohort, month_no, customers, active, retention`` for every month from a cohort's first to the last with any order.

    A customer belongs to the month of their earliest order. Orders are first
    reduced to the distinct months of each customer; what follows has one row
    for each cohort and month.
    """
    at = utc_wall_clock(F.col("landed_at"))
    ordered = ingest_orders_of(orders).where("landed_at is not null").select("cust_id", (F.year(at) * 12 + F.month(at) - 1).alias("month"))
    months = ordered.groupBy("cust_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = months.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    last = F.max(F.max("month")).over(Window.partitionBy())
    counted = F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("counted")
    cohorts = active.groupBy("cohort").agg(counted, last.alias("last"))
    every = cohorts.select("cohort", "counted", F.explode(F.sequence("cohort", "last")).alias("month"))
    customers, seen = F.col("counted")[F.col("cohort")], F.coalesce(F.try_element_at("counted", "month"), F.lit(0))
    return every.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("cohort")).alias("month_no"),
        customers.alias("customers"),
        seen.alias("active"),
        (seen / customers).alias("retention"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month come back in later months."""
    return customer_cohort_retention_of(read_table(spark, data_dir, ORDERS))


def customer_rfm_scores_of(orders: DataFrame) -> DataFrame:
    """``cust_id, last_order, orders, total_amount`` and the scores ``recency``, ``frequency`` and ``monetary``.

    Scores go from 1 (lowest fifth) to 5; equal values get equal scores.
    Orders without an arrival time are left out, refunds are not.
    """
    timed = ingest_orders_of(orders).where("landed_at is not null")
    customers = timed.groupBy("cust_id").agg(
        F.max("landed_at").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )
    customers = stored(customers.withColumn("at", F.unix_micros("last_order")), "customer-orders")
    scored = {"recency": "at", "frequency": "orders", "monetary": "total_amount"}
    return customers.withColumns({name: score_by_rank(customers, value) for name, value in scored.items()}).drop("at")


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer by how recently, how often and for how much they order."""
    return customer_rfm_scores_of(read_table(spark, data_dir, ORDERS))
