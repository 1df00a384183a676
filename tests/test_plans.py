"""Plan shapes: no Python in the tasks, parsing evaluated once, bounded per-group top-k."""

from __future__ import annotations

import pytest

from batchlens.plans import births, corpus, customers, dated, fixed, rain, streets
from batchlens.sources.lines import read_table

LAZY_JOBS = [
    (corpus, "word_count"),
    (corpus, "top_k_words_per_file"),
    (births, "yearly_birth_totals_by_sex"),
    (births, "name_year_over_year_change"),
    (customers, "customer_latest"),
    (customers, "duplicate_order_lines"),
    (customers, "ingest_orders"),
    (rain, "station_yearly_rainfall"),
    (rain, "longest_dry_spell"),
    (fixed, "yearly_temperature_stats"),
    (dated, "monthly_reading_stats"),
    (dated, "temperature_anomalies"),
    (streets, "typed_address_table"),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", LAZY_JOBS, ids=[j for _, j in LAZY_JOBS])
def test_plans_stay_in_the_jvm(spark, sf001, module, job):
    plan = plan_of(getattr(module, job)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_line_parse_is_not_copied_into_filters(spark, sf001):
    plan = plan_of(dated.valid_readings(read_table(spark, sf001, dated.TABLE)))
    assert plan.count("split(") == 1


@pytest.mark.parametrize(
    "fn", [births.top_names_per_year, corpus.top_k_words_per_file, dated.monthly_top3_readings, rain.wettest_days_per_station]
)
def test_per_group_top_k_limits_before_the_shuffle(spark, sf001, fn):
    assert "WindowGroupLimit" in plan_of(fn(spark, sf001))


def test_customer_totals_aggregate_before_the_join(spark, sf001):
    plan = plan_of(customers.customer_order_totals(spark, sf001))
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]
