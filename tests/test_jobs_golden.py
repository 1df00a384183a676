"""Hand-derived cases for each feed, small enough to check by reading."""

from __future__ import annotations

import os

from helpers import lines_frame, orders_frame
from pyspark.sql import functions as F

from batchlens.plans import births, connections, corpus, customers, dated, fixed, rain, streets
from batchlens.sources.lines import read_lines

# Oak five times, elm and fir three times, ash and yew twice, the rest once.
TOPK_LINE = "oak elm oak yew fir oak larch elm ash oak fir box yew elm fir oak ash"


def test_word_count_keeps_empty_words_and_orders_by_count(spark):
    lines = lines_frame(spark, ["to be  to", " be ", "", "   "])
    rows = [tuple(r) for r in corpus.word_count_of(lines).collect()]
    assert rows == [("", 3), ("be", 2), ("to", 2)]


def test_top_k_tie_rules(spark):
    lines = lines_frame(spark, [TOPK_LINE])
    desc = [r["word"] for r in corpus.top_k_words_of(lines, 4, word_descending=True).collect()]
    asc = [r["word"] for r in corpus.top_k_words_of(lines, 4, word_descending=False).collect()]
    assert desc == ["oak", "fir", "elm", "yew"]
    assert asc == ["oak", "elm", "fir", "ash"]


def test_top_k_is_a_prefix_of_the_full_order_and_plans_a_bounded_sort(spark):
    lines = lines_frame(spark, [TOPK_LINE])
    full = corpus.count_words(corpus.whitespace_words(lines)).orderBy(F.col("n").desc(), F.col("word").desc()).collect()
    for k in (0, 1, 4, 20):
        top = corpus.top_k_words_of(lines, k).collect()
        assert top == full[:k]
    plan = corpus.top_k_words_of(lines, 4)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_file_uses_consecutive_ranks(spark):
    lines = lines_frame(spark, ["b a a", "c c c b"], file="t/x.txt")
    rows = [tuple(r) for r in corpus.top_k_words_per_file_of(lines, 2).orderBy("rank").collect()]
    assert rows == [("t/x.txt", 1, "c", 3), ("t/x.txt", 2, "a", 2)]


def test_yearly_totals_from_whole_files_accept_crlf_lf_and_large_sums(spark, scratch):
    files = {"y1990.txt": "A,F,7\r\nB,M,5\r\n", "y1991.txt": "A,F,3\nB,M,1\n", "y1992.txt": "A,F,2147483647\r\nB,M,1"}
    for name, content in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write(content)
    lines = read_lines(spark, scratch, fmt="wholetext")
    rows = {r["year"]: r["total"] for r in births.yearly_birth_totals_of(lines).collect()}
    assert rows == {"1990": 12, "1991": 4, "1992": 2147483648}


def test_birth_rules(spark):
    lines = lines_frame(
        spark,
        ["Avenna,F,1,234", "Bo,f,3\r", "name,sex,count", "Cy,M,n/a", "Di,M,", ",F,2", "Bo,F,4", "Bo,F,8,"],
        file="names/R1/yob2001.txt",
    )
    assert births.yearly_birth_totals_of(lines).collect()[0]["total"] == 1 + 3 + 2 + 4 + 8
    typed = {(r["name"], r["sex"], r["count"]) for r in births.ingest_birth_records_of(lines).collect()}
    assert typed == {("Bo", "F", 3), ("Bo", "F", 4)}
    reasons = {r["line"]: r["reason"] for r in births.parse_births(lines).where("reason is not null").collect()}
    assert reasons == {"Avenna,F,1,234": "fields", "name,sex,count": "sex", "Cy,M,n/a": "count", "Di,M,": "count", ",F,2": "fields", "Bo,F,8,": "fields"}


def test_name_year_over_year_needs_the_previous_calendar_year(spark):
    a = lines_frame(spark, ["Al,M,5"], file="names/R/yob2000.txt")
    b = lines_frame(spark, ["Al,M,7"], file="names/R/yob2001.txt")
    c = lines_frame(spark, ["Al,M,9"], file="names/R/yob2003.txt")
    rows = {r["year"]: (r["prev_total"], r["change"]) for r in births.name_year_over_year_change_of(a.union(b).union(c)).collect()}
    assert rows == {2000: (None, None), 2001: (5, 2), 2003: (None, None)}


def test_annualized_rainfall_rules(spark):
    x = "x x x x x x x x x"
    lines = lines_frame(
        spark,
        [
            f"s 1990 {x} 1.0 x 0 x",
            f"s 1990 {x}  3.0 x 0 x",
            f"s 1990 {x}   8.0 x 0 x",
            f"s 1990 {x} 999.9 x 0 x",
            f"s 1990 {x} 5.0 x 9 x",
            f"s 1991 {x} 4.0 x 0 x",
            "s 1991 x",
        ],
    )
    rows = [tuple(r) for r in rain.annualized_rainfall_of(lines).collect()]
    assert rows == [("1991", 1460.0), ("1990", 730.0)]


def test_dry_spell_and_rolling_sum(spark):
    def rec(d, amt):
        return f"7 2000 1 {d} 0 0 0 0 0 0 0 {amt} 0 0 0"

    lines = lines_frame(spark, [rec(1, "0.0"), rec(2, "0.0"), rec(3, "1.5"), rec(4, "0.0"), rec(5, "0.0"), rec(6, "0.0"), rec(8, "0.0")])
    spell = rain.longest_dry_spell_of(lines).first()
    assert (str(spell["start_date"]), str(spell["end_date"]), spell["days"]) == ("2000-01-04", "2000-01-06", 3)
    last = rain.rainfall_rolling_of(lines, 30).orderBy(F.col("obs_date").desc()).first()
    assert (last["sum_30d"], last["days_30d"]) == (1.5, 7)


def test_later_record_for_a_date_wins_even_when_unusable(spark):
    lines = lines_frame(spark, ["7 2000 1 1 0 0 0 0 0 0 0 4.0 0 0 0", "7 2000 1 1 0 0 0 0 0 0 0 2.0 0 9 0"])
    assert rain.usable_days(lines).count() == 0


def test_yearly_max_handles_negative_years_and_bad_lines(spark):
    lines = lines_frame(
        spark, ["1987030431", "1987061208", "1987092047", "19900214-3", "19900215-17", "19910101", "19920101NA"]
    ).withColumnRenamed("line_no", "byte_offset")
    rows = [tuple(r) for r in fixed.yearly_max_temperature_of(lines).collect()]
    assert rows == [("1987", 47), ("1990", -3)]


def test_monthly_reading_orders(spark):
    lines = lines_frame(spark, ["2012,01,01,9", "2012,01,02,10", "2012,01,03,-3", "2012,01,04,-20", "2012,01,05,10", "2011,10,01,2", "2011,9,01,1"])
    numeric = [tuple(r) for r in dated.monthly_readings_numeric_of(lines).collect()]
    lexical = [tuple(r) for r in dated.monthly_readings_lexical_of(lines).collect()]
    assert numeric == [("2012-01", "10,10,9,-3,-20"), ("2011-9", "1"), ("2011-10", "2")]
    assert lexical == [("2012-01", "9,10,10,-3,-20"), ("2011-9", "1"), ("2011-10", "2")]


def test_cluster_and_sort_keeps_each_month_in_one_sorted_partition(spark):
    lines = lines_frame(spark, [f"2012,{m},0{d},{(d * 7) % 11}" for m in range(1, 7) for d in range(1, 9)])
    clustered = dated.cluster_and_sort_readings_of(lines, num_partitions=3)
    parts = clustered.rdd.glom().collect()
    seen = set()
    for part in parts:
        months = [r["year_month"] for r in part]
        blocks = [m for i, m in enumerate(months) if i == 0 or months[i - 1] != m]
        assert len(blocks) == len(set(blocks)), "a month is split inside a partition"
        assert not (set(blocks) & seen), "a month spans partitions"
        seen |= set(blocks)
        for m in blocks:
            readings = [r["reading"] for r in part if r["year_month"] == m]
            assert readings == sorted(readings, reverse=True)


def test_enrich_orders_golden_case(spark):
    cust = lines_frame(spark, ["2\tOld\tElm\t111", "2\tNew\tOak\t222", "10\tTen\tAsh\t333", "3\tShort\tFir\t"], file="c.tsv")
    orders = orders_frame(spark, ["7\t10\t5.50", "11\t2\t20", "9\t02\t30", "9\t02\t30", "8\t3\t1", "oops\t99\t1", "6\tbad"])
    rows = ["\t".join(str(v) for v in r) for r in customers.enrich_orders_of(orders, cust).collect()]
    assert rows == [
        "2\t9\t30\tNew\tOak\t222",
        "2\t9\t30\tNew\tOak\t222",
        "2\t11\t20\tNew\tOak\t222",
        "10\t7\t5.50\tTen\tAsh\t333",
    ]
    unmatched = {r["order_id"] for r in customers.unmatched_orders_of(orders, cust).collect()}
    assert unmatched == {8}


def test_enrich_broadcasts_a_checked_small_dimension(spark, sf001):
    plan = customers.enrich_orders(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_ingest_orders_keeps_first_valid_copy(spark):
    orders = orders_frame(spark, ["5\t1\tN/A", "5\t1\t2.005", "5\t1\t3", "6\t1\t1"])
    kept = {r["order_id"]: (r["line_no"], str(r["amount"])) for r in customers.ingest_orders_of(orders).collect()}
    assert kept == {5: (1, "2.01"), 6: (3, "1.00")}
    outcome = {r["line_no"]: r["outcome"] for r in customers.classify_orders(orders).collect()}
    assert outcome == {0: "quarantine", 1: "kept", 2: "duplicate", 3: "kept"}


def test_customer_history_skips_unchanged_repeats(spark):
    cust = lines_frame(spark, ["1\tA\tX\t1", "1\tA\tX\t1", "1\tB\tX\t1", "1\tA\tX\t1"], file="c.tsv")
    rows = [(r["version"], r["name"], r["from_line_no"], r["is_current"]) for r in customers.customer_history_of(cust).orderBy("version").collect()]
    assert rows == [(1, "A", 0, False), (2, "B", 2, False), (3, "A", 3, True)]


def test_typed_address_table(spark):
    lines = lines_frame(spark, ["4, Mill Lane ,extra", "n5,Bad", "6,\tElm\t", "7"])
    assert [tuple(r) for r in streets.typed_address_table_of(lines).collect()] == [(4, "Mill Lane"), (6, "Elm")]
    assert [f.nullable for f in streets.typed_address_table_of(lines).schema.fields] == [False, False]


def test_kmeans_recovers_planted_centres(spark):
    base = "a,b,c"
    rows = []
    for v in (0, 2, 100, 102):
        feats = [str(v)] * 37
        rows.append(",".join([str(v), base] + feats + ["ok." if v < 101 else "bad."]))
    lines = lines_frame(spark, rows)
    centres = connections.fitted_centres(lines, k=2)
    assert [round(c[0], 6) for c in centres] == [1.0, 101.0]
    mix = {(r["cluster"], r["label"]): r["n"] for r in connections.cluster_label_mix_of(lines, centres).collect()}
    assert mix == {(0, "ok."): 2, (1, "ok."): 1, (1, "bad."): 1}


def test_an_amount_with_too_many_digits_is_quarantined(spark):
    orders = orders_frame(spark, ["1\t5\t12.345", f"2\t5\t{'9' * 20}", "3\t5\tN/A"])
    outcome = {r["line_no"]: (r["outcome"], r["reason"]) for r in customers.classify_orders(orders).collect()}
    assert outcome == {0: ("kept", None), 1: ("quarantine", "amount"), 2: ("quarantine", "amount")}
    assert [str(r["amount"]) for r in customers.ingest_orders_of(orders).collect()] == ["12.35"]
