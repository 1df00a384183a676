"""Arrival order, cohorts and other summaries of made-up lines, with results worked out by hand."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from helpers import lines_frame, orders_frame, rows_of
from pyspark.sql import functions as F

from batchlens.operators.ordering import highest_before
from batchlens.plans import births, dated, order_flow, rain


def test_steps_back_in_arrival_time(spark):
    start = datetime(2025, 3, 1)
    landed = [start + timedelta(seconds=s) if s is not None else None for s in (10, 20, None, 15.5, 20, 12)]
    orders = orders_frame(spark, ["1\t1\t1", "", "bad", "x", "y", "y"], landed_at=landed)
    untimed = orders_frame(spark, ["1\t1\t1"], file="p.tsv")
    expected = [("o.tsv", 6, 5, 2, 0.4, 8.0), ("p.tsv", 1, 0, 0, None, None)]
    assert rows_of(order_flow.order_arrival_delay_profile_of(orders.union(untimed))) == Counter(expected)


def test_highest_before_is_carried_over_blocks(spark):
    values = [3, None, 9, 1, 4, 12, 2]
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "key string, at long, value int")
    for rows in (1, 2, 3, 100):
        found = highest_before(df, ["key"], "at", "value", bucket_rows=rows).orderBy("at").collect()
        assert [r["highest"] for r in found] == [None, 3, 3, 9, 9, 9, 12]


def test_months_without_orders_stay_in_a_cohort(spark):
    jan, march, april = datetime(2025, 1, 31, 23), datetime(2025, 3, 1), datetime(2025, 4, 2)
    lines = ["1\t7\t5", "2\t8\t-5", "3\t7\t1", "4\t9\t1", "5\t9\tN/A", "1\t9\t5", "6\t8\t1"]
    orders = orders_frame(spark, lines, landed_at=[jan, jan, march, march, april, april, None])
    expected = [("2025-01", 0, 2, 2, 1.0), ("2025-01", 1, 2, 0, 0.0), ("2025-01", 2, 2, 1, 0.5), ("2025-03", 0, 1, 1, 1.0)]
    assert rows_of(order_flow.customer_cohort_retention_of(orders)) == Counter(expected)
    assert order_flow.customer_cohort_retention_of(orders.where("false")).count() == 0


def test_scores_follow_the_share_of_smaller_values(spark):
    days = [datetime(2025, 1, day) for day in (1, 2, 3, 3, 5, 6)]
    lines = ["1\t1\t10", "2\t2\t-5", "3\t3\t7", "4\t4\t7", "5\t5\t100", "6\t5\t1"]
    found = order_flow.customer_rfm_scores_of(orders_frame(spark, lines, landed_at=days)).select("cust_id", "recency", "frequency", "monetary")
    # Five customers; two share a value, and none scores 4 there.
    assert rows_of(found) == Counter([(1, 1, 1, 4), (2, 2, 1, 1), (3, 3, 1, 2), (4, 3, 1, 2), (5, 5, 5, 5)])
    assert order_flow.customer_rfm_scores_of(orders_frame(spark, lines, landed_at=[None] * 6)).count() == 0


def test_a_dry_season_is_compared_with_other_years(spark):
    def season(year: int, amount: float, days: int = 25) -> list[str]:
        return [f"1 {year} {month} {day} 0 1 2 0 0 0 0 {amount} 0 0 0" for month in (12, 13, 14) for day in range(1, days + 1)]

    lines = [line.replace(f" {y} 13 ", f" {y + 1} 1 ").replace(f" {y} 14 ", f" {y + 1} 2 ") for y, a, d in ((1990, 2.0, 25), (1992, 0.5, 25), (1994, 2.0, 25), (1996, 0.1, 24)) for line in season(y, a, d)]
    found = rows_of(rain.drought_index_of(lines_frame(spark, lines)))
    assert found == Counter([("1", 1991, 2, 2.0, 3, 0.333333), ("1", 1993, 2, 0.5, 3, 0.0), ("1", 1995, 2, 2.0, 3, 0.333333)])


def test_names_for_half_of_the_births(spark):
    # 7 births: the first name has 3, which are not enough; of the four names with one birth each, one more is needed.
    odd = lines_frame(spark, ["Al,M,3", "Bo,M,1", "Cy,M,1", "Di,M,1", "Ed,M,1", "Fay,F,0"], file="names/R1/yob1990.txt")
    assert rows_of(births.name_diversity_by_year_of(odd)) == Counter([(1990, "M", 7, 5, 2, 0.428571), (1990, "F", 0, 1, 0, None)])


def test_trend_leaves_out_incomplete_years(spark):
    lines = [f"{2000 + y},{m},1,{10 + 2 * y}" for y in range(3) for m in range(1, 13)] + ["2009,1,1,99", "2000,1,2,10"]
    full = lines_frame(spark, lines, file="dated/a/x.csv").unionByName(lines_frame(spark, ["2001,5,5,5"], file="dated/b/x.csv"))
    found = rows_of(dated.station_temperature_trend_of(full.withColumn("landed_at", F.lit(None).cast("timestamp"))))
    assert found == Counter([("a", 3, 2000, 2002, 12.0, 20.0), ("b", 0, None, None, None, None)])


def test_only_the_exact_text_marks_a_missing_amount(spark):
    lines = [f"1 2000 1 {day} 0 1 2 0 0 0 0 {amount} 0 0 0" for day, amount in ((1, "999.9"), (2, "999.90"))]
    found = rain.ingest_rain_records_of(lines_frame(spark, lines)).select("amount_mm", "usable")
    assert rows_of(found) == Counter([(None, False), (999.9, True)])
