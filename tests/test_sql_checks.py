"""Every job that has DuckDB check SQL returns the same multiset of rows as DuckDB.

The SQL reads the same raw line tables and parses them independently, so both
the parsing rules and the summaries are checked. Runs on the sf0.01 tables and
on the small table copy with nulls, repeats and odd rows.
"""

from __future__ import annotations

import pytest
from helpers import assert_same, duck, rows_of, sql_rows

from batchlens.plans import (
    archive,
    births,
    connections,
    corpus,
    customers,
    dated,
    feed_quality,
    fixed,
    households,
    order_flow,
    phrases,
    rain,
    search,
    streets,
    weather,
)

MODULES = [archive, births, connections, corpus, customers, dated, feed_quality, fixed, households, order_flow, phrases, rain, search, streets, weather]

CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[f"{m.__name__.rsplit('.', 1)[1]}.{j}" for m, j in CASES])
def test_job_matches_its_sql(spark, data_root, folder, module, job):
    data_dir = f"{data_root}/{folder}"
    actual = rows_of(getattr(module, job)(spark, data_dir))
    expected = sql_rows(duck(data_dir), getattr(module, job.upper() + "_SQL"))
    assert_same(actual, expected)


def test_most_jobs_have_check_sql():
    assert len(CASES) >= 50
