"""Exactly-once result tables for Structured Streaming queries.

Each micro-batch is written by ``foreachBatch`` into one partition of a Parquet
table, with dynamic partition overwrite. A batch that is replayed after a
failure rewrites the same partition with the same rows, so nothing is counted
twice; progress is tracked by the query's checkpoint, so nothing is lost.

For aggregations in update mode the table is a changelog: the current value
of a key is its row from the latest batch. Because every aggregate used here
only moves in one direction (sums and counts grow, a max rises, a min falls),
the latest row is also the final one. The changelog has a fixed number of
partitions, which later batches reuse: before that, the latest row of every
key is folded into a base partition. For append streams the table simply holds
every emitted row once, with a partition for each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch"
SLOT_COLUMN = "_slot"
KEPT_BATCHES = 32  # batches stored apart before they are folded into the base


def batch_writer(path: str):
    """A ``foreachBatch`` function that writes each batch idempotently under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        if batch_id == 0:
            _first_partition(rows, BATCH_COLUMN, 0, path)
        _replace_partition(rows, BATCH_COLUMN, path)

    return write


def _first_partition(rows: DataFrame, column: str, value: int, path: str) -> None:
    """An empty partition for the first batch, so that a stream without any result has a table with columns."""
    rows.limit(0).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def _replace_partition(rows: DataFrame, column: str, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for every key."""
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN, SLOT_COLUMN)]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("_v"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    )
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values], BATCH_COLUMN)


def changelog_writer(path: str, keys: Sequence[str], kept_batches: int = KEPT_BATCHES):
    """A ``foreachBatch`` function that stores changed rows in ``kept_batches`` + 2 partitions.

    Batches take the partitions in turn. Before the first one is used again, the
    latest row of every key goes to one of two base partitions, in turn too, so
    that a complete base exists at any time. A replayed batch folds again only if
    its own rows were not stored yet.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        turn, slot = divmod(batch_id, kept_batches)
        rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).withColumn(SLOT_COLUMN, F.lit(slot))
        if batch_id == 0:
            _first_partition(rows, SLOT_COLUMN, slot, path)
        if turn and not slot:
            log = batch.sparkSession.read.schema(rows.schema).parquet(path)
            if log.where((F.col(SLOT_COLUMN) == 0) & (F.col(BATCH_COLUMN) == batch_id)).isEmpty():
                base = _latest(log, keys).withColumn(SLOT_COLUMN, F.lit(kept_batches + turn % 2))
                _replace_partition(base, SLOT_COLUMN, path)
        _replace_partition(rows, SLOT_COLUMN, path)

    return write


def run_to_table(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    output_mode: str = "update",
    available_now: bool = True,
    query_name: str | None = None,
    wait: bool = True,
    keys: Sequence[str] | None = None,
) -> StreamingQuery:
    """Start ``stream`` writing into a table; wait when draining.

    With ``keys`` the table is a changelog of rows by these keys, else every row is kept.

    With ``available_now`` the query consumes whatever input exists, in as many
    batches as the source options allow, then stops; rerunning it resumes from
    the checkpoint.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(changelog_writer(table_path, keys) if keys else batch_writer(table_path))
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now and wait:
        query.awaitTermination()
    return query


def run_append_files(
    stream: DataFrame, path: str, checkpoint_path: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Append ``stream`` to a Parquet file sink, whose commit log makes it exactly-once."""
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path).format("parquet")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(path)
    if available_now and wait:
        query.awaitTermination()
    return query


def await_all(queries, available_now: bool) -> None:
    """Wait for queries that drain their input; continuous ones keep running."""
    if available_now:
        for query in queries:
            query.awaitTermination()


def current_rows(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key in a changelog table."""
    return _latest(spark.read.parquet(table_path), keys).drop(BATCH_COLUMN)


def all_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """Every row of an append table, without the batch column."""
    return spark.read.parquet(table_path).drop(BATCH_COLUMN)
