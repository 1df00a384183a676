"""Streaming jobs: several batches, stop and restart, and a replayed batch count once."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from helpers import assert_same, duck, rows_of, sql_rows
from pyspark.sql import functions as F

from batchlens.plans import births, connections, corpus, customers, dated, rain
from batchlens.streaming import jobs
from batchlens.streaming.changelog import all_rows, changelog_writer, current_rows
from batchlens.streaming.upsert import applied_batches, apply_batches, current_customers, upsert_files
from batchlens.sources.lines import read_table, stream_lines


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, returned in name order."""
    df.repartition(parts).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/*.parquet"))


def stage(files, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(inbox, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def forget_last_commit(ckpt):
    """Drop the newest commit record so the restarted query re-runs that batch."""
    commits = sorted(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return len(commits)


def test_word_count_stream_survives_restart_and_replay(spark, sf001, scratch):
    table = read_table(spark, sf001, corpus.TABLE)
    files = split_into_files(spark, table, f"{scratch}/parts", 5)
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"

    stage(files, inbox, 2)
    jobs.start_word_count(stream_lines(spark, inbox, table.schema, 1), out, ckpt)
    stage(files, inbox, 5)
    jobs.start_word_count(stream_lines(spark, inbox, table.schema, 1), out, ckpt)

    assert forget_last_commit(ckpt) >= 3
    jobs.start_word_count(stream_lines(spark, inbox, table.schema, 1), out, ckpt)

    result = current_rows(spark, out, ["word"]).select("word", "n")
    assert_same(rows_of(result), sql_rows(duck(sf001), corpus.WORD_COUNT_SQL))


def test_enrich_orders_stream_emits_each_line_once(spark, sf001, scratch):
    orders = read_table(spark, sf001, customers.ORDERS)
    files = split_into_files(spark, orders, f"{scratch}/parts", 4)
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    cust = read_table(spark, sf001, customers.CUSTOMERS)
    stage(files, inbox, 2)
    jobs.start_enrich_orders(stream_lines(spark, inbox, orders.schema, 1), cust, out, ckpt)
    stage(files, inbox, 4)
    forget_last_commit(ckpt)
    jobs.start_enrich_orders(stream_lines(spark, inbox, orders.schema, 1), cust, out, ckpt)
    assert_same(rows_of(all_rows(spark, out)), sql_rows(duck(sf001), customers.ENRICH_ORDERS_SQL))


def test_ingest_orders_stream_keeps_smallest_position_across_batches(spark, sf001, scratch):
    orders = read_table(spark, sf001, customers.ORDERS)
    # Later positions first: copies of an order id arrive in reverse order.
    files = split_into_files(spark, orders.orderBy(F.col("line_no").desc()), f"{scratch}/parts", 3)
    inbox, out, quarantine, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/q", f"{scratch}/ckpt"
    stage(files, inbox, 3)
    jobs.start_ingest_orders(stream_lines(spark, inbox, orders.schema, 1), out, quarantine, ckpt)
    result = current_rows(spark, out, ["order_id"]).select(*customers.ORDER_COLUMNS)
    assert_same(rows_of(result), sql_rows(duck(sf001), customers.INGEST_ORDERS_SQL))
    rejected = spark.read.parquet(quarantine).count()
    kept_or_dup = customers.parsed_orders(orders).where("numeric").count()
    non_empty = orders.where(F.regexp_replace("line", "\\r\\z", "") != "").count()
    assert rejected + kept_or_dup == non_empty


def test_yearly_birth_totals_stream_equals_batch(spark, sf001):
    assert_same(rows_of(jobs.yearly_birth_totals_stream(spark, sf001)), rows_of(births.yearly_birth_totals(spark, sf001)))


def test_customer_upsert_is_idempotent_and_resumes(spark, sf001, scratch):
    lines = read_table(spark, sf001, customers.CUSTOMERS)
    target = f"{scratch}/target"
    # Split the single customer file into three batches by position.
    batched = lines.withColumn("file", F.concat(F.col("file"), F.lit("#"), (F.col("line_no") % 3).cast("string")))
    assert applied_batches(spark, target).count() == 0
    upsert_files(spark, target, batched.where(F.col("file").endswith("#0")))
    assert applied_batches(spark, target).count() == 1
    first = sorted(glob.glob(f"{target}/batch=*/*.parquet"))
    upsert_files(spark, target, batched)
    assert applied_batches(spark, target).count() == 3
    stored = sorted(glob.glob(f"{target}/batch=*/*.parquet"))
    assert set(first) < set(stored), "an applied batch is not written again"
    before = rows_of(current_customers(spark, target))
    upsert_files(spark, target, batched)
    assert sorted(glob.glob(f"{target}/batch=*/*.parquet")) == stored
    apply_batches(target, batched.where(F.col("file").endswith("#1")))
    assert rows_of(current_customers(spark, target)) == before


def test_hourly_counts_accept_late_rows_within_twenty_days(spark, scratch):
    import datetime

    from batchlens.streaming.changelog import current_rows as current

    def batch(name, rows):
        df = spark.createDataFrame(rows, "file string, line_no bigint, line string, landed_at timestamp")
        df.coalesce(1).write.parquet(f"{scratch}/stage/{name}")
        src = glob.glob(f"{scratch}/stage/{name}/*.parquet")[0]
        os.makedirs(f"{scratch}/inbox", exist_ok=True)
        shutil.copy(src, f"{scratch}/inbox/{name}.parquet")

    day = datetime.datetime(2025, 3, 1, 10, 30)
    schema_df = spark.createDataFrame([], "file string, line_no bigint, line string, landed_at timestamp")
    batch("a", [("o", 0, "1\t5\t2.50", day + datetime.timedelta(days=30))])
    jobs.start_hourly_order_counts(stream_lines(spark, f"{scratch}/inbox", schema_df.schema, 1), f"{scratch}/out", f"{scratch}/ck")
    batch("b", [("o", 1, "2\t5\tN/A", day + datetime.timedelta(days=12)), ("o", 2, "", day + datetime.timedelta(days=12))])
    jobs.start_hourly_order_counts(stream_lines(spark, f"{scratch}/inbox", schema_df.schema, 1), f"{scratch}/out", f"{scratch}/ck")
    rows = {r["window_start"]: (r["lines"], r["orders"]) for r in current(spark, f"{scratch}/out", ["window_start"]).collect()}
    late_hour = (day + datetime.timedelta(days=12)).replace(minute=0)
    assert rows[late_hour] == (2, 1)


def test_monthly_max_sets_late_lines_aside(spark, sf001, scratch):
    from batchlens.plans import dated

    lines = read_table(spark, sf001, dated.TABLE)
    out, late, ckpt = f"{scratch}/out", f"{scratch}/late", f"{scratch}/ck"
    schema = lines.schema
    split_into_files(spark, lines, f"{scratch}/inbox", 3)
    jobs.start_monthly_max(stream_lines(spark, f"{scratch}/inbox", schema, 1), out, late, ckpt)
    on_time = sum(r["n"] for r in current_rows(spark, out, ["station", "year", "month"]).collect())
    assert on_time + spark.read.parquet(late).count() == dated.valid_readings(lines).count()


def test_changelog_keeps_a_bounded_number_of_partitions(spark, scratch):
    """Batch i sets key i % 5 to i; each batch is stored twice, as after a failure."""
    write = changelog_writer(f"{scratch}/log", ["k"], kept_batches=3)
    for i in range(11):
        rows = spark.createDataFrame([(i % 5, i)], "k int, v int")
        write(rows, i)
        write(rows, i)
        expected = {k: max(n for n in range(i + 1) if n % 5 == k) for k in range(min(i + 1, 5))}
        assert {r["k"]: r["v"] for r in current_rows(spark, f"{scratch}/log", ["k"]).collect()} == expected
        assert len(glob.glob(f"{scratch}/log/_slot=*")) <= 5


def run_in_batches(spark, scratch, start, batches, schema, ckpt):
    """Run a stream over the first batch, stop, run over the rest, lose the last commit and run again."""
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/made/{i}")
        shutil.copy(glob.glob(f"{scratch}/made/{i}/*.parquet")[0], f"{inbox}/{i}.parquet")
        if i in (0, len(batches) - 1):
            start(stream_lines(spark, inbox, spark.createDataFrame([], schema).schema, 1))
    assert forget_last_commit(ckpt) == len(batches)
    start(stream_lines(spark, inbox, spark.createDataFrame([], schema).schema, 1))


LINES = "file string, line_no bigint, line string"


def test_label_stream_counts_replayed_batches_once(spark, scratch):
    def record(label):
        return ",".join(["0", "tcp", "http", "SF", *["1"] * 37, label])

    batches = [[("c", 0, record("normal.")), ("c", 1, record("smurf."))], [("c", 2, record("normal."))], [("c", 3, record("normal.")), ("c", 4, record("back."))]]
    out, ckpt = f"{scratch}/out", f"{scratch}/ck"
    run_in_batches(spark, scratch, lambda s: jobs.start_label_distribution(s, out, ckpt), batches, LINES, ckpt)
    assert {r["label"]: r["n"] for r in current_rows(spark, out, ["label"]).collect()} == {"normal.": 3, "smurf.": 1, "back.": 1}


def test_rainfall_stream_sums_replayed_batches_once(spark, scratch):
    def record(year, amount):
        return f"s {year} x x x x x x x x x {amount} x 0 x"

    batches = [[("r", 0, record(1990, "1.5"))], [("r", 1, record(1990, "2.5")), ("r", 2, record(1991, "4.0"))], [("r", 3, record(1990, "999.9")), ("r", 4, record(1991, "6.0"))]]
    out, ckpt = f"{scratch}/out", f"{scratch}/ck"
    run_in_batches(spark, scratch, lambda s: jobs.start_annualized_rainfall(s, out, ckpt), batches, LINES, ckpt)
    sums = {r["year"]: (r["amount_sum"], r["records"]) for r in current_rows(spark, out, ["year"]).collect()}
    assert sums == {"1990": (4.0, 2), "1991": (10.0, 2)}


def test_birth_stream_sums_replayed_batches_once(spark, scratch):
    a, b = "names/R/yob2001.txt", "names/R/yob2002.txt"
    batches = [[(a, 0, "Ida,F,5")], [(a, 1, "Ole,M,2"), (b, 0, "Ida,F,7")], [(b, 1, "Ole,M,1")]]
    out, ckpt = f"{scratch}/out", f"{scratch}/ck"
    run_in_batches(spark, scratch, lambda s: jobs.start_yearly_birth_totals(s, out, ckpt), batches, LINES, ckpt)
    assert {r["year"]: r["total"] for r in current_rows(spark, out, ["year"]).collect()} == {"2001": 7, "2002": 8}


def test_customer_changes_yield_only_to_later_positions(spark, scratch):
    batches = [[("c", 5, "1\tNew\tOak\t9"), ("c", 0, "2\tTwo\tElm\t8")], [("c", 1, "1\tOld\tFir\t7")], [("c", 6, "2\tToo\tElm\t8"), ("c", 7, "x\tbad\tElm\t8")]]
    out, ckpt = f"{scratch}/out", f"{scratch}/ck"
    run_in_batches(spark, scratch, lambda s: jobs.start_customer_changes(s, out, ckpt), batches, LINES, ckpt)
    current = {r["cust_id"]: (r["name"], r["line_no"]) for r in current_rows(spark, out, ["cust_id"]).collect()}
    assert current == {1: ("New", 5), 2: ("Too", 6)}


def test_order_stream_keeps_one_row_per_order_after_a_replay(spark, scratch):
    batches = [[("o", 4, "7\t1\t2.50", None)], [("o", 1, "7\t1\t3.505", None), ("o", 2, "8\t1\tN/A", None)], [("o", 9, "7\t1\t9", None), ("o", 3, "bad", None)]]
    out, quarantine, ckpt = f"{scratch}/out", f"{scratch}/q", f"{scratch}/ck"
    start = lambda s: jobs.start_ingest_orders(s, out, quarantine, ckpt)
    run_in_batches(spark, scratch, start, batches, f"{LINES}, landed_at timestamp", f"{ckpt}/orders")
    assert {r["order_id"]: (r["line_no"], str(r["amount"])) for r in current_rows(spark, out, ["order_id"]).collect()} == {7: (1, "3.51")}
    assert {(r["line_no"], r["reason"]) for r in spark.read.parquet(quarantine).collect()} == {(2, "amount"), (3, "fields")}


def test_monthly_max_stream_after_a_replay(spark, scratch):
    import datetime

    def at(month, day):
        return datetime.datetime(2020, month, day)

    f = "dated/st1/a.csv"
    batches = [
        [(f, 0, "2020,1,5,10", at(1, 6))],
        [(f, 1, "2020,01,9,14", at(1, 10)), (f, 2, "2020,1,2,40", at(3, 1))],
        [(f, 3, "2020,1,7,-3", at(1, 8)), (f, 4, "2020,2,1,2", None)],
    ]
    out, late, ckpt = f"{scratch}/out", f"{scratch}/late", f"{scratch}/ck"
    start = lambda s: jobs.start_monthly_max(s, out, late, ckpt)
    run_in_batches(spark, scratch, start, batches, f"{LINES}, landed_at timestamp", f"{ckpt}/monthly")
    month = ["station", "year", "month"]
    assert [tuple(r) for r in current_rows(spark, out, month).select(*month, "max_reading", "n").collect()] == [("st1", 2020, 1, 14, 3)]
    assert {r["line_no"] for r in spark.read.parquet(late).collect()} == {2, 4}


@pytest.fixture(scope="module")
def empty_tables(spark, sf001):
    folder = tempfile.mkdtemp(prefix="batchlens-test-")
    for name in (corpus.TABLE, births.TABLE, connections.TABLE, rain.TABLE, dated.TABLE, customers.ORDERS, customers.CUSTOMERS):
        read_table(spark, sf001, name).limit(0).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", jobs.__all__)
def test_streams_over_empty_tables_have_no_rows(spark, empty_tables, name):
    result = getattr(jobs, name)(spark, empty_tables)
    assert result.columns and result.count() == 0
