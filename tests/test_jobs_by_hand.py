"""Summaries and rankings over a few made-up lines, with results worked out by hand."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from helpers import lines_frame, orders_frame, rows_of

from batchlens.plans import births, connections, corpus, customers, dated, fixed, rain


def feeds(spark):
    """Two customers with equal spend, one without a priced order, and an order of an unknown one."""
    cust = lines_frame(spark, ["1\tAnn\tOak\t11", "2\tBo\tElm\t22", "3\tCy\tFir\t33"])
    lines = ["10\t1\t5", "11\t1\t5.00", "12\t2\t10", "13\t3\tN/A", "14\t9\t99"]
    landed = [datetime(2025, 1, 31), datetime(2025, 2, 1), datetime(2025, 1, 2), None, None]
    return orders_frame(spark, lines, landed_at=landed), cust


def test_customer_spend(spark):
    orders, cust = feeds(spark)
    ten = Decimal("10.00")
    assert rows_of(customers.customer_spend(orders, cust)) == Counter(
        [(1, "Ann", 2, 2, ten), (2, "Bo", 1, 1, ten), (3, "Cy", 1, 0, Decimal("0.00"))]
    )
    assert [tuple(r) for r in customers.top_customers_by_spend_of(orders, cust, 2).collect()] == [(1, 1, "Ann", ten), (2, 2, "Bo", ten)]
    assert rows_of(customers.customer_order_totals_by_month_of(orders, cust)) == Counter(
        [(1, "2025-01", "Ann", 1, 1, Decimal("5.00")), (1, "2025-02", "Ann", 1, 1, Decimal("5.00")), (2, "2025-01", "Bo", 1, 1, ten)]
    )


def test_repeated_order_lines(spark):
    orders = orders_frame(spark, ["2\t1\t5", "1\t1\t5", "1\t1\t5\r", "", ""])
    assert rows_of(customers.duplicate_order_lines_of(orders)) == Counter([("1\t1\t5", 2, "o.tsv", 1)])


def readings(spark):
    """One station: two readings on a day, a repeated line, a gap, another year and two bad lines."""
    lines = ["2020,1,1,10", "2020,01,01,+20", "2020,1,2,15", "2020,1,2,15", "2020,1,8,40", "2021,1,1,15", "2020,2,30,5", "2020,1,3"]
    landed = [datetime(2020, 1, 1, 12), datetime(2020, 1, 4), None, datetime(2020, 1, 2, 6), datetime(2020, 1, 8), datetime(2021, 1, 1), None, None]
    return orders_frame(spark, lines, file="dated/st/a.csv", landed_at=landed)


FIRST, SECOND, EIGHTH, NEXT_YEAR = date(2020, 1, 1), date(2020, 1, 2), date(2020, 1, 8), date(2021, 1, 1)


def test_daily_series_of_a_station(spark):
    lines = readings(spark)
    assert rows_of(dated.running_record_highs_of(lines)) == Counter([("st", FIRST, 20, None), ("st", EIGHTH, 40, 20)])
    # All January readings: 115 / 6.
    assert rows_of(dated.temperature_anomalies_of(lines)) == Counter([("st", EIGHTH, 40.0, 19.166667, 20.833333)])
    assert rows_of(dated.station_daily_moving_average_of(lines)) == Counter(
        [("st", FIRST, 15.0, 15.0, 1), ("st", SECOND, 15.0, 15.0, 2), ("st", EIGHTH, 40.0, 27.5, 2), ("st", NEXT_YEAR, 15.0, 15.0, 1)]
    )
    assert rows_of(dated.station_yearly_temperature_range_of(lines)) == Counter(
        [("st", 2020, FIRST, 15.0, EIGHTH, 40.0, 3), ("st", 2021, NEXT_YEAR, 15.0, NEXT_YEAR, 15.0, 1)]
    )


def test_monthly_and_arrival_reports_of_readings(spark):
    lines = readings(spark)
    assert rows_of(dated.monthly_top_readings_of(lines)) == Counter([(2020, 1, 1, 40), (2020, 1, 2, 20), (2020, 1, 3, 15), (2021, 1, 1, 15)])
    assert rows_of(dated.station_coverage_of(lines)) == Counter([("st", 2020, FIRST, EIGHTH, 3, 5), ("st", 2021, NEXT_YEAR, NEXT_YEAR, 1, 0)])
    assert rows_of(dated.late_reading_report_of(lines)) == Counter([("st", 6, 1, 1, 3.0)])
    assert rows_of(dated.distinct_dated_readings_of(lines).where("obs_date = '2020-01-02'")) == Counter(
        [("st", SECOND, 15, 2, datetime(2020, 1, 2, 6))]
    )


def test_name_rankings(spark):
    a = lines_frame(spark, ["Ida,F,5", "Una,F,5", "Ole,M,1"], file="names/R1/yob2001.txt")
    b = lines_frame(spark, ["Ida,F,2", "Una,F,2", "Eva,F,9", "Eva,F,"], file="names/R2/yob2001.txt")
    lines = a.union(b)
    assert rows_of(births.top_names_per_year_of(lines, 2)) == Counter([(2001, "F", 1, "Eva", 9), (2001, "F", 2, "Ida", 7), (2001, "M", 1, "Ole", 1)])
    ranks = {r["name"]: r["rank"] for r in births.name_rank_by_year_of(lines).collect()}
    assert ranks == {"Eva": 1, "Ida": 2, "Una": 2, "Ole": 1}
    assert rows_of(births.birth_totals_by_region_of(lines)) == Counter(
        [("R1", 2001, "F", 10, 2, "Ida"), ("R1", 2001, "M", 1, 1, "Ole"), ("R2", 2001, "F", 13, 3, "Eva")]
    )


def test_rain_reports_of_a_station(spark):
    amounts = {1: "2.0", 2: "0.0", 3: "4.0", 5: "4.0", 9: "999.9"}
    lines = lines_frame(spark, [f"7 2000 1 {d} 0 0 0 0 0 0 0 {mm} 0 0 0" for d, mm in amounts.items()])
    assert rows_of(rain.monthly_rainfall_means_of(lines)) == Counter([("7", 1, 2.5, 4, 3)])
    assert rows_of(rain.wettest_days_of(lines)) == Counter(
        [("7", 1, date(2000, 1, 3), 4.0), ("7", 2, date(2000, 1, 5), 4.0), ("7", 3, date(2000, 1, 1), 2.0)]
    )
    assert rows_of(rain.rain_station_reading_gaps_of(lines)) == Counter(
        [("7", date(2000, 1, 4), date(2000, 1, 4), 1), ("7", date(2000, 1, 6), date(2000, 1, 8), 3)]
    )


def test_yearly_stats_of_fixed_width_readings(spark):
    lines = lines_frame(spark, ["1999010112", "1999010208", "19990103-2", "1999130105"]).withColumnRenamed("line_no", "byte_offset")
    assert rows_of(fixed.yearly_temperature_stats_of(lines).drop("station")) == Counter([(1999, 3, -2, 12, 6.0)])


def test_word_profiles_of_files(spark):
    lines = lines_frame(spark, ["x y  x", ""], file="a").union(lines_frame(spark, ["y"], file="b"))
    assert rows_of(corpus.word_file_frequency_of(lines)) == Counter([("x", 1, 2), ("y", 2, 2)])
    assert rows_of(corpus.distinct_words_per_file_of(lines)) == Counter([("a", 2, 1, 3, 2), ("b", 1, 0, 1, 1)])


def test_connection_summaries(spark):
    def record(first, label):
        return ",".join([first, "tcp", "http", "SF", *["1"] * 37, label])

    lines = lines_frame(spark, [record("0", "ok."), record("0", "ok."), record("4", "bad."), "0,tcp"])
    assert rows_of(connections.protocol_service_counts_of(lines)) == Counter([("tcp", "http", "ok.", 2), ("tcp", "http", "bad.", 1)])
    stats = rows_of(connections.feature_stats_of(lines))
    # The first feature is 0, 0 and 4: its variance is 32 / 9.
    assert len(stats) == 38 and stats[(0, 3, 1.333333, 1.885618, 0.0, 4.0)] == 1 and stats[(37, 3, 1.0, 0.0, 1.0, 1.0)] == 1
    assert rows_of(connections.duplicate_connection_share_of(lines)) == Counter([("ok.", 2, 1, 0.5), ("bad.", 1, 1, 0.0)])
