"""Linked customers, phrases, the feed archive and forecasts, on made-up lines and by their laws."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pytest
from helpers import lines_frame, rows_of
from pyspark.sql import functions as F

from batchlens.operators.components import connected_components
from batchlens.plans import archive, dated, forecasts, households, phrases


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (300, 300), (None, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_customers_are_linked_over_old_and_new_phones(spark):
    # Made-up customers: 5 and 3 share a phone, 3's newer phone is that of 9; 1 and 2 have no digits.
    lines = ["5\tAnn\tx\t555-010-2000", "3\tBo\ty\t5550102000", "3\tBo\ty\t77 1", "9\tCy\tz\t(77)1", "1\tDi\tx\tn/a", "2\tEd\tx\tn/a", "bad"]
    found = households.linked_customers_of(lines_frame(spark, lines))
    assert rows_of(found) == Counter([(3, 3, 3), (5, 3, 3), (9, 3, 3), (1, 1, 1), (2, 2, 1)])
    assert households.linked_customers_of(lines_frame(spark, ["bad"])).count() == 0


def test_phrases_ignore_case_and_punctuation(spark):
    apart = [f"w{i} v{i}" for i in range(40)]
    lines = ["New, York!"] * 3 + ["new -- YORK"] * 3 + apart + ["", "alone", " new "]
    found = phrases.corpus_phrases_of(lines_frame(spark, lines)).collect()
    # Six of 46 pairs, whose words occur only together: the ratio is that of the shares alone.
    score = 2 * (6 * math.log(46 / 6) + 40 * math.log(46 / 40))
    assert [(r["first"], r["second"], r["n"]) for r in found] == [("new", "york", 6)]
    assert found[0]["score"] == pytest.approx(score)
    assert phrases.corpus_phrases_of(lines_frame(spark, [""])).count() == 0


def test_archived_files_come_back_byte_for_byte(spark, scratch):
    texts = ["b\r", "", "", " é ", "x"] * 2000  # several blocks
    other = lines_frame(spark, ["20000101-5", ""], file="f.txt").withColumnRenamed("line_no", "byte_offset")
    feeds = {"texts": lines_frame(spark, texts).orderBy(F.rand(1)), "fixed": other}
    manifest = archive.archive_lines(feeds, f"{scratch}/blocks", f"{scratch}/manifest")
    contents = {"texts": "".join(t + "\n" for t in texts).encode(), "fixed": b"20000101-5\n\n"}
    expected = [(feed, "f.txt", c.count(b"\n"), len(c), hashlib.sha256(c).hexdigest()) for feed, c in contents.items()]
    assert rows_of(manifest) == Counter(expected)
    blocks = spark.read.parquet(f"{scratch}/blocks")
    restored = archive.archived_lines(blocks.where("feed = 'texts'")).orderBy("block", "place").collect()
    assert [r["line"] for r in restored] == texts
    # A changed block and a missing file are both noticed; the damage is made up for the test.
    changed = blocks.withColumn("content", F.when(F.col("block") == 1, F.concat("content", F.lit(" "))).otherwise(F.col("content")))
    assert rows_of(archive.differing_files(changed, manifest)) == Counter([("texts", "f.txt")])
    assert rows_of(archive.differing_files(blocks.where("feed = 'texts'"), manifest)) == Counter([("fixed", "f.txt")])


def forecast(lines, folder):
    found = forecasts.write_forecasts(lines, f"{folder}/model", f"{folder}/predictions", f"{folder}/errors")
    return {(r["station"], r["obs_date"].isoformat()): r["predicted"] for r in found.collect()}


def test_forecasts_use_only_earlier_dates(spark, scratch):
    # Made-up weather: warm and cold spells of ten days around 10 degrees.
    days = [(year, month, day) for year in (2001, 2002, 2003) for month in range(1, 13) for day in range(1, 29)]
    lines = [f"{y},{m},{d},{10 + (6 if (i // 10) % 2 else -6)}" for i, (y, m, d) in enumerate(days)]
    changed = [line if days[i] < (2003, 6, 15) else f"{line}9" for i, line in enumerate(lines)]
    untimed = F.lit(None).cast("timestamp")
    late = lines_frame(spark, ["2003,3,3,40"], file="dated/new/x.csv")
    before, after = (forecast(lines_frame(spark, ls, file="dated/a/x.csv").union(late).withColumn("landed_at", untimed), f"{scratch}/{n}") for n, ls in enumerate((lines, changed)))
    assert len(before) == 12 * 28 + 1 and None not in before.values()
    assert {k: v for k, v in before.items() if k[1] <= "2003-06-15"} == pytest.approx({k: v for k, v in after.items() if k[1] <= "2003-06-15"})
    errors = spark.read.parquet(f"{scratch}/0/errors").collect()
    assert [(r["station"], r["days"]) for r in errors] == [("a", 336)]
    assert errors[0]["error"] < 0.8 * errors[0]["usual_error"]
    one_year = lines_frame(spark, lines[:300], file="dated/a/x.csv").withColumn("landed_at", untimed)
    assert forecast(one_year, f"{scratch}/one") == {} and forecast(one_year.where("false"), f"{scratch}/none") == {}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_are_no_worse_than_the_usual_temperature(spark, data_root, folder, scratch):
    forecast(spark.read.parquet(f"{data_root}/{folder}/{dated.TABLE}.parquet"), scratch)
    squares = [F.sqrt(F.sum(F.col("days") * F.col(c) ** 2) / F.sum("days")) for c in ("error", "usual_error")]
    error, usual = spark.read.parquet(f"{scratch}/errors").agg(*squares).first()
    assert error <= 1.05 * usual
