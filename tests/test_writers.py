"""Ingest writers: every line lands in exactly one output, and reruns replace."""

from __future__ import annotations

from pyspark.sql import functions as F

from batchlens.plans import births, connections, customers, dated, fixed, rain
from batchlens.sources.lines import read_table


def non_empty(lines):
    return lines.where(F.regexp_replace("line", "\\r\\z", "") != "").count()


def test_order_writer_splits_lines_three_ways_and_replaces(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, customers.ORDERS)
    paths = (f"{scratch}/orders", f"{scratch}/dups", f"{scratch}/quarantine")
    for _ in range(2):
        customers.write_orders(lines, *paths)
        counts = [spark.read.parquet(p).count() for p in paths]
        assert sum(counts) == non_empty(lines)
    kept = spark.read.parquet(paths[0])
    assert kept.select("order_id").distinct().count() == kept.count()
    reasons = {r["reason"] for r in spark.read.parquet(paths[2]).select("reason").distinct().collect()}
    assert reasons <= {"fields", "order id", "customer id", "amount"}


def test_partitioned_writers_cover_every_line(spark, odd_dir, scratch):
    cases = [
        (births.write_birth_records, births.TABLE, True, "year"),
        (dated.write_dated_readings, dated.TABLE, False, "year"),
        (rain.write_rain_records, rain.TABLE, False, "station"),
        (fixed.write_fixed_readings, fixed.TABLE, False, None),
        (connections.write_connections, connections.TABLE, False, None),
        (customers.write_customers, customers.CUSTOMERS, True, None),
    ]
    for write, table, skips_empty, part in cases:
        lines = read_table(spark, odd_dir, table)
        out, quarantine = f"{scratch}/{table}", f"{scratch}/{table}_q"
        write(lines, out, quarantine)
        write(lines, out, quarantine)
        typed = spark.read.parquet(out)
        total = typed.count() + spark.read.parquet(quarantine).count()
        assert total == (non_empty(lines) if skips_empty else lines.count()), table
        if part:
            assert part in typed.columns


def test_clustered_readings_put_each_month_in_one_sorted_file(spark, sf001, scratch):
    import glob

    from batchlens.plans import dated

    lines = read_table(spark, sf001, dated.TABLE)
    dated.write_clustered_readings(dated.cluster_and_sort_readings_of(lines, num_partitions=4), f"{scratch}/clustered")
    seen = {}
    total = 0
    for path in glob.glob(f"{scratch}/clustered/part-*"):
        rows = [line.rstrip("\n").split("\t") for line in open(path, encoding="utf-8")]
        total += len(rows)
        blocks = [r[0] for i, r in enumerate(rows) if i == 0 or rows[i - 1][0] != r[0]]
        assert len(blocks) == len(set(blocks))
        for month in blocks:
            assert month not in seen, "a month is split across files"
            seen[month] = path
            readings = [int(r[2]) for r in rows if r[0] == month]
            assert readings == sorted(readings, reverse=True)
    assert total == dated.cluster_and_sort_readings_of(lines).count()
