"""Property tests: jobs agree with a plain-Python version on random odd inputs.

The generated lines are made up for the tests: ids with leading zeros,
spaces, signs and letters; empty and missing fields; repeated lines.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from batchlens.plans import births, customers

INT = re.compile(r"^[+-]?[0-9]+$")


def jsplit(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def trim(s: str) -> str:
    return s.strip("".join(chr(c) for c in range(0x21)))


def to_long(s):
    if s is None:
        return None
    t = trim(s)
    if not INT.match(t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


ids = st.sampled_from(["1", "01", " 2", "+3", "C4", "", "2"])
texts = st.sampled_from(["Ann", "Bo ", "", "Çé", "x y"])
customer_line = st.builds(lambda i, n, a, p: "\t".join([i, n, a, p]), ids, texts, texts, st.sampled_from(["555", "", "1\r"]))
order_line = st.builds(
    lambda o, c, a, extra: "\t".join([o, c, a] + extra),
    st.sampled_from(["10", "011", "ord-5", "12", " 13"]),
    ids,
    st.sampled_from(["12.30", "N/A", "", "-5", "7"]),
    st.sampled_from([[], ["x"], [""]]),
) | st.sampled_from(["", "6\tbad", "\t\t"])


def expected_enriched(cust_lines, order_lines):
    latest = {}
    for pos, line in enumerate(cust_lines):
        line = line[:-1] if line.endswith("\r") else line
        f = jsplit(line, "\t")
        cid = to_long(f[0]) if f else None
        if len(f) >= 4 and cid is not None:
            latest[cid] = (f[1], f[2], f[3])
    out = []
    for line in order_lines:
        line = line[:-1] if line.endswith("\r") else line
        f = jsplit(line, "\t")
        if len(f) < 3:
            continue
        oid, cid = to_long(f[0]), to_long(f[1])
        if oid is None or cid is None or cid not in latest:
            continue
        out.append((cid, oid, f[2], *latest[cid]))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(customer_line, max_size=8), st.lists(order_line, max_size=10), st.integers(1, 4))
def test_enrich_orders_matches_plain_python(spark, cust_lines, order_lines, parts):
    cust = spark.createDataFrame([("c.tsv", i, l) for i, l in enumerate(cust_lines)], "file string, line_no bigint, line string")
    orders = spark.createDataFrame(
        [("o.tsv", i, l, None) for i, l in enumerate(order_lines)], "file string, line_no bigint, line string, landed_at timestamp"
    )
    got = [tuple(r) for r in customers.enrich_orders_of(orders.repartition(parts), cust.repartition(parts)).collect()]
    assert sorted(got) == expected_enriched(cust_lines, order_lines)
    keys = [(r[0], r[1]) for r in got]
    assert keys == sorted(keys)


name_line = st.builds(
    lambda n, s, c, extra: ",".join([n, s, c] + extra),
    st.sampled_from(["Avenna", "Bo", "", "bo"]),
    st.sampled_from(["F", "M", " f", "X", ""]),
    st.sampled_from(["5", "0", "n/a", "", "1", "12"]),
    st.sampled_from([[], ["234"]]),
) | st.sampled_from(["", "name,sex,count", "Al,M,3\r"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["names/R1/yob1990.txt", "names/R2/yob1990.txt", "names/R1/yob1991.txt"]), name_line), max_size=12))
def test_births_by_sex_match_plain_python(spark, rows):
    df = spark.createDataFrame([(f, i, l) for i, (f, l) in enumerate(rows)], "file string, line_no bigint, line string")
    totals: dict = {}
    loose: dict = {}
    for f, line in rows:
        line = line[:-1] if line.endswith("\r") else line
        if line == "":
            continue
        p = line.split(",")
        year = f[-8:-4]
        if len(p) >= 3 and to_long(p[2]) is not None:
            loose[year] = loose.get(year, 0) + to_long(p[2])
        sex = trim(p[1]).upper() if len(p) > 1 else ""
        count = trim(p[2]) if len(p) > 2 else ""
        if len(p) == 3 and p[0] != "" and sex in ("F", "M") and re.match(r"^[0-9]+$", count):
            t, names = totals.get((int(year), sex), (0, set()))
            totals[(int(year), sex)] = (t + int(count), names | {p[0]})
    got = {(r["year"], r["sex"]): (r["total"], r["names"]) for r in births.yearly_birth_totals_by_sex_of(df.repartition(3)).collect()}
    assert got == {k: (t, len(n)) for k, (t, n) in totals.items()}
    assert {r["year"]: r["total"] for r in births.yearly_birth_totals_of(df).collect()} == loose


dated_line = st.builds(
    lambda y, m, d, r, tail: ",".join([y, m, d, r]) + tail,
    st.sampled_from(["2019", "2020", "x"]),
    st.sampled_from(["2", "02", "13", "12"]),
    st.sampled_from(["28", "29", "30", "7", "07"]),
    st.sampled_from(["5", "+5", " 3", "NA", "-12", "", "05"]),
    st.sampled_from(["", ",", "\r", ",extra"]),
) | st.sampled_from(["", "year,month,day,temp", "2019,3,7"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dated_line, max_size=14))
def test_monthly_reading_stats_match_plain_python(spark, lines):
    import datetime

    from batchlens.plans import dated

    df = spark.createDataFrame(
        [("dated/S1/a.csv", i, l, None) for i, l in enumerate(lines)], "file string, line_no bigint, line string, landed_at timestamp"
    )
    groups: dict = {}
    for line in lines:
        line = line[:-1] if line.endswith("\r") else line
        p = jsplit(line, ",")
        if len(p) != 4 or not all(re.match(r"^[0-9]+$", x) for x in p[:3]):
            continue
        try:
            day = datetime.date(int(p[0]), int(p[1]), int(p[2]))
        except ValueError:
            continue
        reading = trim(p[3])
        if not INT.match(reading):
            continue
        groups.setdefault((day.year, day.month), []).append(int(reading))
    got = {
        (r["year"], r["month"]): (r["n"], r["min_reading"], r["max_reading"], round(r["mean_reading"], 9))
        for r in dated.monthly_reading_stats_of(df.repartition(2)).collect()
    }
    assert got == {k: (len(v), min(v), max(v), round(sum(v) / len(v), 9)) for k, v in groups.items()}


rain_line = st.builds(
    lambda st_id, d, amt, flag, pad: f"{pad}{st_id} 2000 2 {d} 1 2 3 0 0 0 1 {amt} 0 {flag} 0",
    st.sampled_from(["7", "8", "x9"]),
    st.sampled_from(["1", "2", "29", "30"]),
    st.sampled_from(["0.0", "1.5", "999.9", "  2.0", "NA"]),
    st.sampled_from(["0", "9"]),
    st.sampled_from(["", "  ", "\t"]),
) | st.sampled_from(["", "7 2000 2 1 x", "7 2000 2 3 1 2 3 0 0 0 1 4.0 0 0 0 extra"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rain_line, max_size=12))
def test_station_yearly_rainfall_matches_plain_python(spark, lines):
    import datetime

    from batchlens.plans import rain

    df = spark.createDataFrame([("rain/a.dat", i, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")
    latest: dict = {}
    for pos, line in enumerate(lines):
        p = re.split(r"[ \t]+", trim(line)) if trim(line) else [""]
        if len(p) != 15 or not re.match(r"^[0-9]+$", p[0]) or not re.match(r"^-?[0-9]+(\.[0-9]+)?$", p[11]):
            continue
        try:
            day = datetime.date(int(p[1]), int(p[2]), int(p[3]))
        except ValueError:
            continue
        amount = float(p[11])
        latest[(p[0], day)] = (amount, not (amount == 999.9 or p[13] == "9"))
    expected: dict = {}
    for (station, day), (amount, usable) in latest.items():
        if usable:
            total, days = expected.get((station, day.year), (0.0, 0))
            expected[(station, day.year)] = (total + amount, days + 1)
    got = {(r["station"], r["year"]): (round(r["total_mm"], 9), r["days"]) for r in rain.station_yearly_rainfall_of(df.repartition(2)).collect()}
    assert got == {k: (round(t, 9), d) for k, (t, d) in expected.items()}
