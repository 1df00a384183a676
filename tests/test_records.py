"""Generic record operators on small hand-made lines."""

from __future__ import annotations

import pytest
from helpers import lines_frame
from pyspark.sql import types as T

from batchlens.operators.latest import latest_by
from batchlens.operators.records import (
    filter_field_count,
    filter_sentinels,
    key_from_filename,
    labeled_features,
    parse_delimited,
    parse_fixed_width,
    parse_space_padded,
    tokenize,
)
from batchlens.sources.lines import table_from_records


def test_parse_delimited_picks_and_types_fields(spark):
    df = parse_delimited(lines_frame(spark, ["2012,01,07, 5\r", "x,1,2,NA,extra", "short"]), ",", {"y": (0, "string"), "m": (1, "int"), "r": (3, "int")})
    rows = [(r["y"], r["m"], r["r"], len(r["fields"])) for r in df.orderBy("line_no").collect()]
    assert rows == [("2012", 1, 5, 4), ("x", 1, None, 5), ("short", None, None, 1)]


def test_parse_fixed_width(spark):
    df = parse_fixed_width(lines_frame(spark, ["1987030431", "19900214-3", "19910101"]), {"year": (0, 4, "string"), "reading": (8, None, "int")})
    assert [(r["year"], r["reading"]) for r in df.orderBy("line_no").collect()] == [("1987", 31), ("1990", -3), ("1991", None)]


def test_space_padded_fields_and_filters(spark):
    x = "x x x x x x x x x"
    df = parse_space_padded(lines_frame(spark, [f"s 1990 {x} 1.0 x 0 x", f"s 1990 {x}   8.0 x 0 x", f"s 1990 {x} 999.9 x 0 x"]))
    kept = filter_field_count(df, exactly=15)
    assert kept.count() == 2
    with_amount = kept.selectExpr("*", "fields[11] AS amount")
    assert filter_sentinels(with_amount, {"amount": ["999.9"]}).count() == 1


def test_key_from_filename_and_tokenize(spark):
    df = key_from_filename(lines_frame(spark, ["a b", ""], file="names/R1/yob1990.txt"))
    assert {r["year"] for r in df.collect()} == {"1990"}
    assert sorted(r["word"] for r in tokenize(df).collect()) == ["", "a", "b"]
    assert sorted(r["word"] for r in tokenize(df, keep_empty=False).collect()) == ["a", "b"]


def test_labeled_features_drops_categorical_fields(spark):
    df = parse_delimited(lines_frame(spark, ["0,a,b,c,0,ok.", "2,a,b,c,2,ok."]), ",", {})
    out = labeled_features(df).orderBy("line_no").collect()
    assert [(r["label"], r["features"]) for r in out] == [("ok.", [0.0, 0.0]), ("ok.", [2.0, 2.0])]


def test_dedupe_last_wins(spark):
    df = spark.createDataFrame([(2, "Old", 0), (2, "New", 1), (10, "Ten", 2)], "id int, name string, pos int")
    assert sorted(tuple(r) for r in latest_by(df, ["id"], ["pos"], ["name"]).collect()) == [(2, "New"), (10, "Ten")]


def test_table_from_records_declares_nullability(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType(), False), T.StructField("street", T.StringType(), False)])
    df = table_from_records(spark, [(1, "Elm"), (2, "Oak")], schema)
    assert df.schema == schema and df.count() == 2
    with pytest.raises(Exception):
        table_from_records(spark, [(None, "Elm")], schema)


def test_bucketed_rank_and_previous_match_plain_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from batchlens.operators.ordering import previous_in_key, row_number_in_key

    # One hot key spread over many small buckets, plus a few other keys.
    rows = [("f1" if i < 40 else "f2", i, 1 if i % 5 else 2, f"v{i // 3}") for i in range(90)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, k int, v string")
    w = Window.partitionBy("k").orderBy("file", "line_no")
    expected = {(r["file"], r["line_no"]): (r["rn"], r["prev"]) for r in df.select(
        "file", "line_no", F.row_number().over(w).alias("rn"), F.lag(F.struct("v")).over(w).alias("prev")).collect()}
    ranked = row_number_in_key(df, ["k"], ["file", "line_no"], bucket_rows=7, total_as="total")
    prev = previous_in_key(df, ["k"], ["file", "line_no"], ["v"], bucket_rows=7)
    got_rank = {(r["file"], r["line_no"]): r["rank"] for r in ranked.collect()}
    got_prev = {(r["file"], r["line_no"]): r["previous"] for r in prev.collect()}
    assert got_rank == {key: v[0] for key, v in expected.items()}
    assert got_prev == {key: v[1] for key, v in expected.items()}
    totals = {r["k"]: r["total"] for r in ranked.select("k", "total").distinct().collect()}
    assert totals == {1: 72, 2: 18}
