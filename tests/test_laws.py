"""Queries without exact check SQL, checked against brute force and their stated laws."""

from __future__ import annotations

import bisect
from collections import Counter

import numpy as np
import pytest
from helpers import duck
from pyspark.sql import functions as F

from batchlens.operators.clustering import fit_kmeans
from batchlens.plans import births, connections, corpus, customers, dated, rain
from batchlens.sources.lines import read_table


@pytest.fixture(scope="module")
def conn_records(spark, sf001):
    rows = connections.valid_connections(read_table(spark, sf001, connections.TABLE)).select("file", "line_no", "label", "features").collect()
    feats = np.array([r["features"] for r in rows], dtype=float)
    return rows, feats


def nearest(feats, centres):
    c = np.array(centres)
    d2 = ((feats[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return d2.argmin(axis=1), np.sqrt(d2.min(axis=1))


def centres_of(df):
    rows = sorted((r["cluster"], r["dim"], r["value"]) for r in df.collect())
    k = max(r[0] for r in rows) + 1
    return [[v for c, _, v in rows if c == i] for i in range(k)]


def assert_fixed_point(feats, centres):
    assign, _ = nearest(feats, centres)
    assert set(assign) == set(range(len(centres))), "a cluster is empty"
    for i, c in enumerate(centres):
        mean = feats[assign == i].mean(axis=0)
        assert np.all(np.abs(mean - np.array(c)) <= np.maximum(1e-6, 1e-3 * np.abs(mean)))
    assert [list(c) for c in centres] == sorted(list(c) for c in centres)


def test_cluster_centres_are_means_of_their_nearest_records(spark, sf001, conn_records):
    _, feats = conn_records
    assert_fixed_point(feats, centres_of(connections.cluster_connections(spark, sf001)))


def test_normalized_centres_are_fixed_points_in_standard_units(spark, sf001, conn_records):
    _, feats = conn_records
    sd = feats.std(axis=0)
    scaled = np.where(sd == 0, 0.0, (feats - feats.mean(axis=0)) / np.where(sd == 0, 1.0, sd))
    assert_fixed_point(scaled, centres_of(connections.normalized_kmeans_centers(spark, sf001)))


def test_scores_and_label_mix_match_brute_force(spark, sf001, conn_records):
    rows, feats = conn_records
    lines = read_table(spark, sf001, connections.TABLE)
    centres = connections.fitted_centres(lines)
    assign, dist = nearest(feats, centres)
    expected = {(r["file"], r["line_no"]): (int(a), float(d)) for r, a, d in zip(rows, assign, dist)}
    got = {(r["file"], r["line_no"]): (r["cluster"], r["distance"]) for r in connections.scored_connections(lines, centres).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) <= 1e-6 * max(1.0, expected[k][1]) for k in got)
    mix = Counter((int(a), r["label"]) for r, a in zip(rows, assign))
    assert {(r["cluster"], r["label"]): r["n"] for r in connections.cluster_label_mix_of(lines, centres).collect()} == mix
    flagged = connections.connection_anomalies_of(lines, centres).collect()
    threshold = dist.mean() + 3 * dist.std()
    assert {(r["file"], r["line_no"]) for r in flagged} == {k for k, v in expected.items() if v[1] > threshold}


def test_kmeans_cost_by_k_reports_each_k(spark, sf001):
    rows = connections.kmeans_cost_by_k(spark, sf001).orderBy("k").collect()
    assert [r["k"] for r in rows] == [2, 3, 4, 5, 6]
    assert all(r["cost"] > 0 and r["mean_distance"] > 0 for r in rows)


def exact_distinct(con, sql):
    return {r[0]: r[1] for r in con.sql(sql).fetchall()}


def test_distinct_estimates_within_five_percent(spark, sf001):
    con = duck(sf001)
    words = exact_distinct(con, corpus._WS_TOKENS_SQL + "SELECT file, count(DISTINCT word) FROM w WHERE word <> '' GROUP BY ALL")
    words[None] = con.sql(corpus._WS_TOKENS_SQL + "SELECT count(DISTINCT word) FROM w WHERE word <> ''").fetchall()[0][0]
    approx = {r["file"]: r["approx_distinct"] for r in corpus.distinct_words_approx(spark, sf001).collect()}
    files = {r[0] for r in con.sql("SELECT DISTINCT file FROM corpus_lines").fetchall()}
    assert approx.keys() == files | {None}
    words.update({f: 0 for f in files if f not in words})
    for key, exact in words.items():
        assert abs(approx[key] - exact) <= 0.05 * exact
        if exact < 100:
            assert approx[key] == exact
    names = exact_distinct(con, births._PARSE_SQL + "SELECT year, count(DISTINCT name) FROM v GROUP BY year")
    got = {r["year"]: r["approx_names"] for r in births.distinct_names_approx(spark, sf001).collect()}
    assert got.keys() == names.keys() and all(abs(got[y] - n) <= 0.05 * n for y, n in names.items())
    custs = {r[0]: (r[1], r[2]) for r in con.sql(customers.DISTINCT_CUSTOMERS_EXACT_SQL).fetchall()}
    got = {r["month"]: (r["lines"], r["approx_customers"]) for r in customers.distinct_customers_approx(spark, sf001).collect()}
    assert got.keys() == custs.keys()
    assert all(got[m][0] == custs[m][0] and abs(got[m][1] - custs[m][1]) <= 0.05 * custs[m][1] for m in custs)


def test_files_without_words_get_a_zero_estimate(spark):
    from helpers import lines_frame

    lines = lines_frame(spark, ["a b a", "c"], file="t/one.txt").union(lines_frame(spark, ["", "   "], file="t/blank.txt"))
    got = {r["file"]: r["approx_distinct"] for r in corpus.distinct_words_approx_of(lines).collect()}
    assert got == {"t/one.txt": 3.0, "t/blank.txt": 0.0, None: 3.0}


def test_heavy_hitters_bounds(spark, sf001):
    con = duck(sf001)
    counts = dict(con.sql(corpus._WS_TOKENS_SQL + "SELECT word, count(*) FROM w WHERE word <> '' GROUP BY word").fetchall())
    total = sum(counts.values())
    got = {r["word"]: r["n_estimate"] for r in corpus.heavy_hitter_words_approx(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c >= 0.01 * total} <= got.keys()
    for w, est in got.items():
        assert counts[w] >= 0.005 * total
        assert counts[w] <= est <= counts[w] + 0.001 * total


def rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
    tol = max(1.0, 0.01 * n)
    return hi >= lo and not (hi < q * n - tol or lo > q * n + tol)


def test_quantiles_lie_within_the_rank_tolerance(spark, sf001):
    lines = read_table(spark, sf001, customers.ORDERS)
    priced = customers.parsed_orders(lines).where("numeric AND landed_at IS NOT NULL")
    groups: dict[str, list[float]] = {}
    for r in priced.select(F.date_format("landed_at", "yyyy-MM").alias("m"), F.trim("amount").cast("double").alias("a")).collect():
        groups.setdefault(r["m"], []).append(r["a"])
    for r in customers.order_amount_quantiles_approx(spark, sf001).collect():
        vals = groups[r["month"]]
        assert r["n"] == len(vals) and rank_ok(vals, r["p50"], 0.5) and rank_ok(vals, r["p95"], 0.95)

    wet: dict[str, list[float]] = {}
    for r in rain.usable_days(read_table(spark, sf001, rain.TABLE)).where("amount_mm > 0").collect():
        wet.setdefault(r["station"], []).append(r["amount_mm"])
    for r in rain.rainfall_quantiles_approx(spark, sf001).collect():
        vals = wet[r["station"]]
        assert r["wet_days"] == len(vals)
        assert all(rank_ok(vals, r[c], q) for c, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)))

    months: dict[tuple, list[int]] = {}
    for r in dated.valid_readings(read_table(spark, sf001, dated.TABLE)).collect():
        months.setdefault((r["obs_date"].year, r["obs_date"].month), []).append(r["reading"])
    for r in dated.monthly_median_approx(spark, sf001).collect():
        vals = months[(r["year"], r["month"])]
        assert r["n"] == len(vals) and rank_ok(vals, r["median"], 0.5)


def test_enriched_and_unmatched_orders_cover_every_parsed_line_once(spark, sf001):
    o, c = read_table(spark, sf001, customers.ORDERS), read_table(spark, sf001, customers.CUSTOMERS)
    parsed = customers.parsed_orders(o).count()
    assert customers.enrich_orders_of(o, c).count() + customers.unmatched_orders_of(o, c).count() == parsed


def test_totals_by_sex_never_exceed_yearly_totals(spark, sf001):
    by_year = {r["year"]: r["total"] for r in births.yearly_birth_totals(spark, sf001).collect()}
    by_sex: Counter = Counter()
    for r in births.yearly_birth_totals_by_sex(spark, sf001).collect():
        by_sex[str(r["year"])] += r["total"]
    assert all(by_sex[y] <= by_year[y] for y in by_sex)


def test_first_last_year_law(spark, sf001):
    rows = births.name_first_last_year(spark, sf001).collect()
    assert all(r["years"] <= r["last_year"] - r["first_year"] + 1 for r in rows)


def test_centres_do_not_depend_on_how_the_input_is_split(spark, sf001):
    records = connections.valid_connections(read_table(spark, sf001, connections.TABLE)).select("features")
    first, *others = [np.array(fit_kmeans(records.repartition(n), k=3)) for n in (4, 7, 8)]
    assert all(np.allclose(first, other, rtol=1e-9) for other in others)


def test_more_clusters_than_different_records_are_refused(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 5, "features array<double>")
    with pytest.raises(ValueError, match="different records"):
        fit_kmeans(same, k=2)
    with pytest.raises(ValueError, match="there are 0"):
        fit_kmeans(connections.standardized(same.limit(0)), k=2)
