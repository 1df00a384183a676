"""The command-line entry point, run in-process on small made-up files."""

from __future__ import annotations

import glob
import os

import pytest

from batchlens import cli


def read_parts(folder):
    return [line.rstrip("\n") for f in sorted(glob.glob(f"{folder}/part-*")) for line in open(f, encoding="utf-8")]


def test_word_count_from_text_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as fh:
        fh.write("to be  to\n be \n\n   \n")
    cli.main(["word_count", "--input", f"{scratch}/in", "--output", f"{scratch}/out"])
    assert read_parts(f"{scratch}/out") == ["(,3)", "(be,2)", "(to,2)"]
    with pytest.raises(Exception):
        cli.main(["word_count", "--input", f"{scratch}/in", "--output", f"{scratch}/out"])


def test_enrich_orders_from_text_files(spark, scratch):
    os.makedirs(f"{scratch}/c")
    os.makedirs(f"{scratch}/o")
    with open(f"{scratch}/c/c.tsv", "w") as fh:
        fh.write("2\tOld\tElm\t111\n2\tNew\tOak\t222\n10\tTen\tAsh\t333\n3\tShort\tFir\t\n")
    with open(f"{scratch}/o/o.tsv", "w") as fh:
        fh.write("7\t10\t5.50\n11\t2\t20\n9\t02\t30\n9\t02\t30\n8\t3\t1\noops\t99\t1\n6\tbad\n")
    cli.main(["enrich_orders", "--input", f"{scratch}/o", "--customers", f"{scratch}/c", "--output", f"{scratch}/out"])
    assert read_parts(f"{scratch}/out") == [
        "2\t9\t30\tNew\tOak\t222",
        "2\t9\t30\tNew\tOak\t222",
        "2\t11\t20\tNew\tOak\t222",
        "10\t7\t5.50\tTen\tAsh\t333",
    ]


def test_yearly_birth_totals_reads_whole_files(spark, scratch):
    os.makedirs(f"{scratch}/names")
    with open(f"{scratch}/names/yob1990.txt", "w", newline="") as fh:
        fh.write("A,F,7\r\nB,M,5\r\n")
    cli.main(["yearly_birth_totals", "--input", f"{scratch}/names", "--output", f"{scratch}/out"])
    assert read_parts(f"{scratch}/out") == ["(1990,12)"]


def test_stream_word_count_resumes_from_its_checkpoint(spark, scratch, sf001):
    from batchlens.streaming.changelog import current_rows

    table = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    table.repartition(3).write.parquet(f"{scratch}/parts")
    parts = sorted(glob.glob(f"{scratch}/parts/*.parquet"))
    os.makedirs(f"{scratch}/inbox")
    args = ["stream", "word_count", "--input", f"{scratch}/inbox", "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/ck", "--once"]
    os.link(parts[0], f"{scratch}/inbox/{os.path.basename(parts[0])}")
    cli.main(args)
    for p in parts[1:]:
        os.link(p, f"{scratch}/inbox/{os.path.basename(p)}")
    cli.main(args)
    counts = {r["word"]: r["n"] for r in current_rows(spark, f"{scratch}/out", ["word"]).collect()}
    from batchlens.plans import corpus

    assert counts == {r["word"]: r["n"] for r in corpus.word_count_of(table).collect()}
