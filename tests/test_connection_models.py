"""The connection classifier and the shared cluster fit."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from helpers import lines_frame
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from batchlens.operators import clustering
from batchlens.plans import connection_models, connections
from batchlens.sources.lines import read_table


def nearest_mean_share(rows) -> float:
    """How often the label with the nearest standardised mean of the training features is right."""
    training = [r for r in rows if not r["held_out"]]
    columns = list(zip(*[r["features"] for r in training]))
    means = [sum(c) / len(c) for c in columns]
    spread = [math.sqrt(sum((x - m) ** 2 for x in c) / len(c)) for c, m in zip(columns, means)]

    def scaled(r):
        return [(x - m) / s for x, m, s in zip(r["features"], means, spread) if s]

    by_label = defaultdict(list)
    for r in training:
        by_label[r["label"]].append(scaled(r))
    centres = {label: [sum(c) / len(c) for c in zip(*found)] for label, found in by_label.items()}
    tested = [r for r in rows if r["held_out"]]
    return sum(min(centres, key=lambda label: math.dist(centres[label], scaled(r))) == r["label"] for r in tested) / len(tested)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_records_are_named_as_well_as_by_nearest_means(spark, data_root, scratch, folder):
    lines = read_table(spark, f"{data_root}/{folder}", connections.TABLE)
    paths = [f"{scratch}/{name}" for name in ("model", "predictions", "accuracy")]
    connection_models.write_connection_classifier(lines, *paths)
    valid = connections.valid_connections(lines).withColumn("record", connection_models.distinct_records()).collect()
    first: dict = {}
    for r in valid:
        first[r["record"]] = min(first.get(r["record"], (r["file"], r["line_no"])), (r["file"], r["line_no"]))
    rows = [{**r.asDict(), "held_out": first[r["record"]][1] % 5 == 0} for r in valid]
    found = spark.read.parquet(paths[1]).collect()
    assert Counter((r["file"], r["line_no"], r["label"]) for r in found) == Counter((r["file"], r["line_no"], r["label"]) for r in rows if r["held_out"])
    assert {r["predicted"] for r in found} <= {r["label"] for r in rows if not r["held_out"]}
    share = sum(r["predicted"] == r["label"] for r in found) / len(found)
    assert share >= nearest_mean_share(rows) - 0.05
    assert sum(r["records"] * r["right_share"] for r in spark.read.parquet(paths[2]).collect()) == pytest.approx(share * len(found))
    again = PipelineModel.load(paths[0]).transform(connection_models.with_inputs(connection_models.labelled_records(connections.valid_connections(lines))))
    named = {r["record"]: r["predicted"] for r in again.select("record", "predicted").collect()}
    places = {(r["file"], r["line_no"]): r["record"] for r in rows}
    assert all(named[places[r["file"], r["line_no"]]] == r["predicted"] for r in found)


def record(x: float, label: str) -> str:
    return ",".join([str(x), "tcp", "web", "ok", *["0"] * 37, label])


def test_one_label_and_no_training_records(spark, scratch):
    for name, lines in {"one": [record(i, "a.") for i in range(6)], "none": [record(1, "a.")], "empty": []}.items():
        df = lines_frame(spark, lines) if lines else lines_frame(spark, ["x"]).where("false")
        connection_models.write_connection_classifier(df, f"{scratch}/{name}/m", f"{scratch}/{name}/p", f"{scratch}/{name}/a")
        found = [r["predicted"] for r in spark.read.parquet(f"{scratch}/{name}/p").collect()]
        assert found == {"one": ["a.", "a."], "none": [None], "empty": []}[name]


def test_cluster_report_of_two_groups(spark, scratch):
    near = [record(x, label) for x, label in ((0, "b."), (2, "a."), (2, "a."), (100, "b."), (104, "a."))]
    report = connection_models.write_cluster_report(lines_frame(spark, [*near, "bad,x."]), scratch)
    found = sorted((r["cluster"], round(r["center"][0], 6), *r[2:]) for r in report.collect())
    assert [f[:5] for f in found] == [(0, round(4 / 3, 6), 3, "a.", 2 / 3), (1, 102.0, 2, "a.", 0.5)]
    assert [f[5] for f in found] == pytest.approx([8 / 9, 2]) and [f[6] for f in found] == pytest.approx([4 / 3, 2])
    records = spark.read.parquet(f"{scratch}/records").groupBy("cluster", "label").count()
    mix = spark.read.parquet(f"{scratch}/mix").select("cluster", "label", "n")
    assert Counter(records.collect()) == Counter(mix.collect())
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/labels").collect()} == {("a.", 3), ("b.", 2), ("x.", 1)}


def test_a_centre_without_records_moves(spark):
    df = clustering.prepare_records(spark.createDataFrame([([float(x)],) for x in (0, 1, 50)], "features array<double>"))
    assert clustering._farthest(df, "features", [[0.0], [10.0]]) == [50.0]
    assert df.select(F.sum("copies")).first()[0] == 3


def test_one_pattern_finds_the_lines_without_a_reason(spark, capsys):
    # Made-up lines: one numeric field, the label or the end of the line is unusual.
    fields = ["0", "tcp", "", "SF", *["1.5"] * 37, "normal."]
    numbers = ["+1.", "-.5e-3", "1e999", "007", "", ".", "1e", "1d", "NaN", " 1", "1 ", "--1", "1\r", "1\r\n", "1\n\n", "1 ", "١"]
    lines = [",".join([*fields[:at], n, *fields[at + 1 :]]) for n in numbers for at in (0, 4, 40)]
    whole = ",".join(fields)
    lines += [whole + end for end in ("", ",", ",,,", ",x", "\r", ",\r", "\r\r", "\n")] + [",".join(fields[:-1]) + end for end in ("", ",", ",\r", ", ")] + ["", ",", "x" + whole]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    parsed = connections.parse_connections(df).where("reason is null").withColumnRenamed("last_field", "label")
    found = connections.valid_connections(df)
    assert sorted(map(str, found.collect())) == sorted(map(str, parsed.select(found.columns).collect()))
    assert {r["line_no"] for r in found.collect()} >= {0, 1, 2, len(numbers) * 3}
    found.explain()
    assert "forall" not in capsys.readouterr().out
