"""Sources and sinks: file listings, text scans and unquoted text output."""

from __future__ import annotations

import glob
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from helpers import lines_frame

from batchlens.plans import corpus
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import write_delimited_text, write_tuple_text


def make_tree(root):
    os.makedirs(f"{root}/sub", exist_ok=True)
    for rel, content in {"a.txt": b"abc", "sub/b.txt": b"x", "zero.txt": b"", "_SUCCESS": b"ok"}.items():
        with open(f"{root}/{rel}", "wb") as fh:
            fh.write(content)


def test_text_lines_round_trip_through_the_tuple_writer(spark, scratch):
    counts = corpus.word_count_of(lines_frame(spark, ["b a a", "c"]))
    write_tuple_text(counts, f"{scratch}/out")
    written = [line.rstrip("\n") for f in sorted(glob.glob(f"{scratch}/out/part-*")) for line in open(f)]
    assert written == ["(a,2)", "(b,1)", "(c,1)"]
    back = read_lines(spark, f"{scratch}/out", fmt="text").orderBy("line_no")
    assert [r["line"] for r in back.collect()] == written


def test_delimited_writer_keeps_text_unquoted(spark, scratch):
    df = spark.createDataFrame([(1, ' a "b" ', None)], "x int, y string, z string")
    write_delimited_text(df, f"{scratch}/tsv")
    written = [line.rstrip("\n") for f in glob.glob(f"{scratch}/tsv/part-*") for line in open(f)]
    assert written == ['1\t a "b" \t']


words = st.lists(st.sampled_from(["a", "b", "", "Ä", "a,", "ku"]), min_size=0, max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(words.map(" ".join), min_size=1, max_size=12), st.integers(min_value=1, max_value=5))
def test_word_counts_do_not_depend_on_partitioning(spark, lines, parts):
    df = lines_frame(spark, lines)
    one = sorted(tuple(r) for r in corpus.word_count_of(df.coalesce(1)).collect())
    many = sorted(tuple(r) for r in corpus.word_count_of(df.repartition(parts)).collect())
    assert one == many
    tokens = sum(len(x.rstrip(" ").split(" ")) if x.strip(" ") else (1 if x == "" else 0) for x in lines)
    assert sum(n for _, n in one) == tokens


def test_text_positions_follow_line_order_across_splits(spark, scratch):
    from batchlens.sources.lines import scan_text_lines

    lines = [f"line {i:06d} " + "x" * (i % 37) for i in range(20000)]
    with open(f"{scratch}/big.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(f"{scratch}/small.txt", "w") as fh:
        fh.write("a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        df = scan_text_lines(spark, scratch)
        assert df.rdd.getNumPartitions() > 3
        rows = df.orderBy("file", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = [r["line"] for r in rows if r["file"].endswith("big.txt")]
    assert big == lines
    assert [r["line"] for r in rows if r["file"].endswith("small.txt")] == ["a", "b"]
