"""Command-line entry point: run one job from input locations to an output folder.

Examples::

    python -m batchlens.cli word_count --input hdfs:///corpus/ --output hdfs:///out/wc
    python -m batchlens.cli enrich_orders --input /data/orders --customers /data/customers --output /out/enriched
    python -m batchlens.cli ingest_orders --input /data/order_lines.parquet --format table --output /warehouse/orders

Streaming jobs watch a folder that Parquet line-table files are added to::

    python -m batchlens.cli stream word_count --input /landing/corpus --output /tables/word_counts \
        --checkpoint /checkpoints/word_counts [--once]

``--once`` drains what has arrived and stops; without it the query runs until
stopped. Rerunning with the same checkpoint resumes without double counting.

``--format text`` (the default) reads raw text files, one row per line;
``wholetext`` reads each file whole and splits it on CRLF or LF; ``table``
reads a stored Parquet line table. Result folders must not exist yet; typed
tables are replaced on rerun.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from batchlens.plans import births, connections, corpus, customers, dated, fixed, rain, streets
from batchlens.session import build_session
from batchlens.sources import files as listing
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import write_delimited_text, write_table, write_tuple_text


def _tuple(df, out):
    write_tuple_text(df, out)


def _tab(df, out):
    write_delimited_text(df, out, "\t")


def _space(df, out):
    write_delimited_text(df, out, " ")


def _parquet(df, out):
    write_table(df, out)


STREAM_JOBS = (
    "word_count",
    "yearly_birth_totals",
    "label_distribution",
    "annualized_rainfall",
    "enrich_orders",
    "hourly_order_counts",
    "ingest_orders",
    "customer_changes",
    "monthly_max",
)


def stream_main(argv: list[str]) -> None:
    """Start one streaming job on a folder of arriving Parquet line-table files."""
    from batchlens.sources.lines import stream_lines
    from batchlens.streaming import jobs

    parser = argparse.ArgumentParser(prog="batchlens stream")
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument("--input", required=True, help="folder that line-table Parquet files arrive in")
    parser.add_argument("--output", required=True, help="result table folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--customers", help="customer line table, for enrich_orders")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--once", action="store_true", help="drain the arrived files, then stop")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(f"batchlens-stream-{args.job}", master=args.master)
    schema = spark.read.parquet(args.input).schema
    lines = stream_lines(spark, args.input, schema, args.max_files_per_trigger)
    now = args.once
    out, ckpt = args.output, args.checkpoint
    if args.job == "word_count":
        started = [jobs.start_word_count(lines, out, ckpt, now)]
    elif args.job == "yearly_birth_totals":
        started = [jobs.start_yearly_birth_totals(lines, out, ckpt, now)]
    elif args.job == "label_distribution":
        started = [jobs.start_label_distribution(lines, out, ckpt, now)]
    elif args.job == "annualized_rainfall":
        started = [jobs.start_annualized_rainfall(lines, out, ckpt, now)]
    elif args.job == "enrich_orders":
        if not args.customers:
            parser.error("enrich_orders needs --customers")
        started = [jobs.start_enrich_orders(lines, spark.read.parquet(args.customers), out, ckpt, now)]
    elif args.job == "hourly_order_counts":
        started = [jobs.start_hourly_order_counts(lines, out, ckpt, now)]
    elif args.job == "ingest_orders":
        started = list(jobs.start_ingest_orders(lines, out, out + "_quarantine", ckpt, now))
    elif args.job == "customer_changes":
        started = [jobs.start_customer_changes(lines, out, ckpt, now)]
    else:
        started = list(jobs.start_monthly_max(lines, out, out + "_late", ckpt, now))
    if not now:
        for query in started:
            query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    import sys

    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] == "stream":
        stream_main(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="batchlens")
    parser.add_argument("job")
    parser.add_argument("--input", required=True, help="input file, folder or table")
    parser.add_argument("--output", required=True, help="output folder (or table folder)")
    parser.add_argument("--customers", help="customer lines, for jobs that join orders to customers")
    parser.add_argument("--format", default="text", choices=["text", "wholetext", "table"])
    parser.add_argument("--k", type=int, default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(f"batchlens-{args.job}", master=args.master)
    position = "byte_offset" if args.job in ("yearly_max_temperature", "ingest_fixed_readings") else "line_no"
    fmt = "wholetext" if args.job == "yearly_birth_totals" and args.format == "text" else args.format

    def lines():
        df = read_lines(spark, args.input, fmt, position)
        if "landed_at" not in df.columns:
            df = df.withColumn("landed_at", F.lit(None).cast("timestamp"))
        return df

    def cust():
        if not args.customers:
            parser.error(f"{args.job} needs --customers")
        return read_lines(spark, args.customers, args.format)

    k = args.k
    job = args.job
    out = args.output
    if job == "word_count":
        _tuple(corpus.word_count_of(lines()), out)
    elif job == "top_k_words":
        _tuple(corpus.top_k_words_of(lines(), k or 4, word_descending=True), out)
    elif job == "top_k_words_by_count":
        _tuple(corpus.top_k_words_of(lines(), k or 4, word_descending=False), out)
    elif job == "yearly_birth_totals":
        _tuple(births.yearly_birth_totals_of(lines()), out)
    elif job == "ingest_birth_records":
        births.write_birth_records(lines(), out, out + "_quarantine")
    elif job == "label_distribution":
        _tuple(connections.label_distribution_of(lines()), out)
    elif job == "cluster_connections":
        _tuple(connections.cluster_connections_of(spark, lines(), k or 2), out)
    elif job == "ingest_connections":
        connections.write_connections(lines(), out, out + "_quarantine")
    elif job == "typed_address_table":
        _parquet(streets.typed_address_table_of(lines()), out)
    elif job == "file_inventory":
        _tab(listing.file_inventory(spark, args.input), out)
    elif job == "directory_entries":
        _tab(listing.directory_entries(spark, args.input), out)
    elif job == "directory_size_totals":
        _tab(listing.directory_size_totals(spark, args.input), out)
    elif job == "enrich_orders":
        _tab(customers.enrich_orders_of(lines(), cust()), out)
    elif job == "ingest_orders":
        customers.write_orders(lines(), out, out + "_duplicates", out + "_quarantine")
    elif job == "ingest_customers":
        customers.write_customers(lines(), out, out + "_quarantine")
    elif job == "annualized_rainfall":
        _tuple(rain.annualized_rainfall_of(lines()), out)
    elif job == "ingest_rain_records":
        rain.write_rain_records(lines(), out, out + "_quarantine")
    elif job == "yearly_max_temperature":
        _tab(fixed.yearly_max_temperature_of(lines()), out)
    elif job == "ingest_fixed_readings":
        fixed.write_fixed_readings(lines(), out, out + "_quarantine")
    elif job == "monthly_readings_numeric":
        _tab(dated.monthly_readings_numeric_of(lines()), out)
    elif job == "monthly_readings_lexical":
        _space(dated.monthly_readings_lexical_of(lines()), out)
    elif job == "cluster_and_sort_readings":
        dated.write_clustered_readings(dated.cluster_and_sort_readings_of(lines()), out)
    elif job == "ingest_dated_readings":
        dated.write_dated_readings(lines(), out, out + "_quarantine")
    else:
        parser.error(f"unknown job {job!r}")


if __name__ == "__main__":
    main()
