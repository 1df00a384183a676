"""Streaming versions of the feed jobs, exactly once across restarts.

Every job has two layers. ``start_*`` takes a streaming line table and the
output and checkpoint locations and starts a Structured Streaming query; it
can run continuously or drain what exists (``available_now``) and be rerun
later. The ``(spark, data_dir)`` functions stream a stored table through that
query into fresh folders under the shared checkpoint location and return the
resulting table once the input is consumed.

Running aggregates live in Spark's state store (checkpointed with the query)
and reach the result table as changelog rows per batch; see
:mod:`batchlens.streaming.changelog`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import field, split_on, strip_cr, to_long
from batchlens.operators.joins import lookup_join
from batchlens.plans import births, connections, corpus, customers, dated, rain
from batchlens.session import fresh_dir
from batchlens.sources.lines import read_table, stream_table
from batchlens.streaming.changelog import all_rows, await_all, current_rows, run_append_files, run_to_table
from batchlens.streaming.upsert import customer_upsert

__all__ = [
    "annualized_rainfall_stream",
    "customer_changes_stream",
    "customer_upsert",
    "enrich_orders_stream",
    "hourly_order_counts_stream",
    "ingest_orders_stream",
    "label_distribution_stream",
    "monthly_max_stream",
    "word_count_stream",
    "yearly_birth_totals_stream",
]

# How far behind the latest arrival an order line may land and still count.
LATE_ORDER_LIMIT = "20 days"


def _locations(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


# Word counts -----------------------------------------------------------------


def start_word_count(lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Running single-space token counts."""
    counts = corpus.count_words(corpus.space_words(lines))
    return run_to_table(counts, table_path, checkpoint_path, available_now=available_now, keys=["word"])


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count kept current while corpus lines stream in."""
    table, ckpt = _locations(spark, "word-count")
    start_word_count(stream_table(spark, data_dir, corpus.TABLE), table, ckpt)
    return current_rows(spark, table, ["word"]).select("word", "n")


# Births ----------------------------------------------------------------------


def start_yearly_birth_totals(lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Running yearly totals of field 2 counts."""
    totals = births.yearly_birth_totals_of(lines)
    return run_to_table(totals, table_path, checkpoint_path, available_now=available_now, keys=["year"])


def yearly_birth_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly birth totals maintained as name-file lines stream in."""
    table, ckpt = _locations(spark, "birth-totals")
    start_yearly_birth_totals(stream_table(spark, data_dir, births.TABLE), table, ckpt)
    return current_rows(spark, table, ["year"]).select("year", "total")


# Connections -----------------------------------------------------------------


def start_label_distribution(lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Running record counts per label."""
    labels = connections.label_distribution_of(lines)
    return run_to_table(labels, table_path, checkpoint_path, available_now=available_now, keys=["label"])


def label_distribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per label, kept current while connection lines stream in."""
    table, ckpt = _locations(spark, "labels")
    start_label_distribution(stream_table(spark, data_dir, connections.TABLE), table, ckpt)
    return current_rows(spark, table, ["label"]).select("label", "n")


# Rainfall --------------------------------------------------------------------


def start_annualized_rainfall(lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Per-year sums and counts of clean amounts, kept in the state store."""
    sums = rain.clean_legacy_records(lines).groupBy("year").agg(
        F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("records")
    )
    return run_to_table(sums, table_path, checkpoint_path, available_now=available_now, keys=["year"])


def annualized_rainfall_stream(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Annualized yearly rainfall means kept current while station lines stream in."""
    table, ckpt = _locations(spark, "rain")
    start_annualized_rainfall(stream_table(spark, data_dir, rain.TABLE), table, ckpt)
    cur = current_rows(spark, table, ["year"])
    return cur.select("year", (F.col("amount_sum") / F.col("records") * F.lit(float(days))).alias("annualized"))


# Orders and customers --------------------------------------------------------


def start_enrich_orders(
    orders: DataFrame, customer_lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
):
    """Join each batch of order lines to the latest customers (a static lookup) and append.

    The lookup is computed once and checkpointed by the size-checked join, so
    each micro-batch joins against that copy instead of re-reading every
    customer line.
    """
    dim = customers.latest_customers(customer_lines).select("cust_id", "name", "address", "phone")
    enriched = lookup_join(customers.parsed_orders(orders), dim, ["cust_id"]).select(
        "cust_id", "order_id", "amount", "name", "address", "phone"
    )
    return run_to_table(enriched, table_path, checkpoint_path, output_mode="append", available_now=available_now)


def enrich_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming order lines with the latest customer fields."""
    table, ckpt = _locations(spark, "enrich")
    start_enrich_orders(stream_table(spark, data_dir, customers.ORDERS), read_table(spark, data_dir, customers.CUSTOMERS), table, ckpt)
    return all_rows(spark, table)


def start_hourly_order_counts(orders: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Rows, parsed orders and exact amounts per arrival hour, accepting 20-day-late rows.

    The watermark trails the latest arrival by 20 days, so hourly state older
    than that is dropped and the state stays bounded.
    """
    f = split_on(strip_cr("line"), "\t")
    rows = orders.where(F.col("landed_at").isNotNull()).select("landed_at", f.alias("f"))
    parsed = (F.size("f") >= 3) & to_long(field(F.col("f"), 0)).isNotNull() & to_long(field(F.col("f"), 1)).isNotNull()
    amount = F.when(parsed, customers.exact_amount(field(F.col("f"), 2)))
    hourly = (
        rows.withWatermark("landed_at", LATE_ORDER_LIMIT)
        .groupBy(F.window("landed_at", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(parsed, 1)).alias("orders"),
            F.sum(amount).alias("amount_sum"),
        )
        .select(F.col("window.start").alias("window_start"), "lines", "orders", "amount_sum")
    )
    return run_to_table(hourly, table_path, checkpoint_path, available_now=available_now, keys=["window_start"])


def hourly_order_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and amounts per arrival hour from the order stream, late lines included."""
    table, ckpt = _locations(spark, "hourly")
    start_hourly_order_counts(stream_table(spark, data_dir, customers.ORDERS), table, ckpt)
    cur = current_rows(spark, table, ["window_start"])
    return cur.select(
        "window_start",
        "lines",
        "orders",
        F.round(F.coalesce(F.col("amount_sum"), F.lit(0)), 2).cast("decimal(20,2)").alias("amount_total"),
    )


def start_ingest_orders(
    orders: DataFrame, table_path: str, quarantine_path: str, checkpoint_path: str, available_now: bool = True
):
    """Two queries over one order stream, run side by side: kept orders by id, and a quarantine.

    The kept line of an order id is the smallest ``(file, line_no)`` among its
    valid lines seen so far; the state store keeps it across batches, so a
    later copy in another batch never replaces it.
    """
    parsed = customers.parse_orders(orders).withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(customers.cents(F.col("amount")).isNull(), F.lit("amount")))
    )
    valid = parsed.where(F.col("reason").isNull()).withColumn("amount", customers.cents(F.col("amount")))
    position = F.struct("file", "line_no")
    kept = valid.groupBy("order_id").agg(F.min_by(F.struct("file", "line_no", "cust_id", "amount", "landed_at"), position).alias("k"))
    kept = kept.select("order_id", "k.file", "k.line_no", "k.cust_id", "k.amount", "k.landed_at")
    rejects = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    q1 = run_to_table(kept, table_path, f"{checkpoint_path}/orders", available_now=available_now, wait=False, keys=["order_id"])
    q2 = run_append_files(rejects, quarantine_path, f"{checkpoint_path}/quarantine", available_now=available_now, wait=False)
    await_all([q1, q2], available_now)
    return q1, q2


def ingest_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously ingest order lines into the typed orders table, with a quarantine."""
    table, ckpt = _locations(spark, "ingest-orders")
    quarantine = table.rsplit("/", 1)[0] + "/quarantine"
    start_ingest_orders(stream_table(spark, data_dir, customers.ORDERS), table, quarantine, ckpt)
    return current_rows(spark, table, ["order_id"]).select(*customers.ORDER_COLUMNS)


def start_customer_changes(lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Upsert streamed customer lines; a stored row yields only to a later position."""
    position = F.struct("file", "line_no")
    latest = customers.valid_customers(lines).groupBy("cust_id").agg(
        F.max_by(F.struct("name", "address", "phone", "file", "line_no"), position).alias("v")
    )
    latest = latest.select("cust_id", "v.name", "v.address", "v.phone", "v.file", "v.line_no")
    return run_to_table(latest, table_path, checkpoint_path, available_now=available_now, keys=["cust_id"])


def customer_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed customer lines as upserts to a current-customer table."""
    table, ckpt = _locations(spark, "customer-changes")
    start_customer_changes(stream_table(spark, data_dir, customers.CUSTOMERS), table, ckpt)
    return current_rows(spark, table, ["cust_id"]).select("cust_id", "name", "address", "phone", "file", "line_no")


# Dated readings --------------------------------------------------------------


def start_monthly_max(lines: DataFrame, table_path: str, late_path: str, checkpoint_path: str, available_now: bool = True):
    """Monthly maxima of on-time readings, with late lines written to a side table.

    A line is on time when it arrived within 31 days of its date's midnight UTC.
    """
    valid = dated.parse_dated_readings(lines).where(F.col("reason").isNull())
    deadline = F.timestamp_seconds((F.unix_date("obs_date").cast("bigint") + 31) * F.lit(86400))
    on_time = F.col("landed_at").isNotNull() & (F.col("landed_at") < deadline)
    monthly = (
        valid.where(on_time)
        .groupBy("station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
        .agg(F.max("reading").alias("max_reading"), F.count(F.lit(1)).alias("n"))
    )
    late = valid.where(~on_time).select(*dated.DATED_COLUMNS)
    month = ["station", "year", "month"]
    q1 = run_to_table(monthly, table_path, f"{checkpoint_path}/monthly", available_now=available_now, wait=False, keys=month)
    q2 = run_append_files(late, late_path, f"{checkpoint_path}/late", available_now=available_now, wait=False)
    await_all([q1, q2], available_now)
    return q1, q2


def monthly_max_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly maximum reading per station from streamed readings, late lines set aside."""
    table, ckpt = _locations(spark, "monthly-max")
    late = table.rsplit("/", 1)[0] + "/late"
    start_monthly_max(stream_table(spark, data_dir, dated.TABLE), table, late, ckpt)
    return current_rows(spark, table, ["station", "year", "month"]).select("station", "year", "month", "max_reading", "n")
