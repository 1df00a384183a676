"""Current-customer table maintained by applying customer files as upsert batches.

The target is a merge-on-read table: each applied batch stores its winning
line per customer in its own partition (``batch=<file>``), written with
dynamic partition overwrite, so re-applying a batch rewrites identical rows
and leaves the table unchanged. The current table is the row of the latest
batch per customer. Applied batches are the partitions present, so a stopped
run resumes with the batches not yet stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.latest import latest_by
from batchlens.plans import customers
from batchlens.session import fresh_dir
from batchlens.sources.lines import read_table

BATCH = "batch"
# The batch name is also kept as a data column, so reading it back never
# depends on partition-value type inference.
BATCH_FILE = "batch_file"
STORED = f"cust_id bigint, name string, address string, phone string, file string, {BATCH_FILE} string"


def applied_batches(spark: SparkSession, path: str) -> DataFrame:
    """``batch_file`` of the batches stored in the target; no rows while there is no target."""
    schema = f"{BATCH_FILE} string"
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return stored.select(BATCH_FILE).distinct()


def apply_batches(path: str, lines: DataFrame) -> None:
    """Upsert every file of ``lines`` as a batch: its winning line per customer replaces any stored row.

    One aggregation and one partitioned write serve all files.
    """
    winners = latest_by(
        customers.valid_customers(lines), ["file", "cust_id"], ["line_no"], ["name", "address", "phone", "line_no"]
    )
    (
        winners.withColumn(BATCH_FILE, F.col("file"))
        .withColumn(BATCH, F.col("file"))
        .hint("rebalance", BATCH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def current_customers(spark: SparkSession, path: str) -> DataFrame:
    """One row per customer from the latest applied batch holding it."""
    stored = spark.read.schema(STORED).parquet(path)
    latest = stored.groupBy("cust_id").agg(
        F.max_by(F.struct("name", "address", "phone", "file"), F.col(BATCH_FILE)).alias("v")
    )
    return latest.select("cust_id", "v.name", "v.address", "v.phone", F.col("v.file").alias("updated_file"))


def upsert_files(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Apply the files of ``lines`` that the target doesn't hold yet.

    Where a customer is in several files, the greatest file name wins, whatever
    the order in which they are applied.
    """
    done = applied_batches(spark, path).withColumnRenamed(BATCH_FILE, "file")
    apply_batches(path, lines.join(done, "file", "left_anti"))


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a current-customer table by merging each customer file as an upsert batch."""
    path = fresh_dir(spark, "customer-upsert")
    upsert_files(spark, path, read_table(spark, data_dir, customers.CUSTOMERS))
    return current_customers(spark, path)
