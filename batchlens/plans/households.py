"""Customers that probably belong together: groups of ids that share phone numbers.

Input: ``customer_lines``, parsed as in :mod:`batchlens.plans.customers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.components import connected_components
from batchlens.plans.customers import CUSTOMERS, INGEST_CUSTOMERS_SQL, valid_customers
from batchlens.session import stored
from batchlens.sources.lines import read_table

# DuckDB: every customer id that can be reached over equal phone digits, step by step.
LINKED_CUSTOMERS_SQL = f"""
WITH RECURSIVE v AS ({INGEST_CUSTOMERS_SQL}),
p AS (SELECT DISTINCT cust_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM v),
links AS (SELECT DISTINCT a.cust_id, b.cust_id AS other FROM p a JOIN p b ON a.digits = b.digits WHERE a.digits <> ''),
reached AS (
  SELECT cust_id, cust_id AS other FROM p
  UNION
  SELECT r.cust_id, l.other FROM reached r JOIN links l ON l.cust_id = r.other)
SELECT cust_id, min(other) AS group_id, count(*)::BIGINT AS group_size FROM reached GROUP BY cust_id
"""


def linked_customers_of(customers: DataFrame) -> DataFrame:
    """``cust_id, group_id, group_size``: ids linked by a phone of any version, over any number of steps.

    Phones are compared by their digits. Each id is linked to the smallest id
    with the same phone, so a phone shared by very many customers costs one link
    for each of them, not one for each pair. A group is named by its smallest id.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    held = stored(valid_customers(customers).select("cust_id", digits.alias("digits")).distinct(), "customer-phones")
    phones = held.where("digits != ''")
    smallest = phones.groupBy("digits").agg(F.min("cust_id").alias("smallest"))
    groups = connected_components(phones.join(smallest, "digits"), "cust_id", "smallest").withColumnRenamed("node", "cust_id")
    named = held.select("cust_id").distinct().join(groups, "cust_id", "left")
    named = named.select("cust_id", F.coalesce("component", "cust_id").alias("group_id"))
    return named.join(named.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select("cust_id", "group_id", "group_size")


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that probably belong to one person or household."""
    return linked_customers_of(read_table(spark, data_dir, CUSTOMERS))
