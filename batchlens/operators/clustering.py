"""Euclidean k-means on array features, and scoring against the fitted centres.

The fit is ``pyspark.ml.clustering.KMeans``. Only the k centres (k times the
feature width, bounded by the parameters, not the data) reach the driver; they
go back into plans as literal arrays, so nearest-centre scoring is a built-in
array expression with no join and no Python in the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SEED = 20240517
PARTITIONS = 32  # of the records of a fit; more of them use more cores and give another, equally valid, start


def _squared_distance(features: Column, centre: list[float]) -> Column:
    lit = F.array(*[F.lit(float(x)) for x in centre])
    diffs = F.zip_with(features, lit, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_centre(features: Column, centres: list[list[float]]) -> Column:
    """``struct(squared_distance, cluster)`` of the nearest centre; ties go to the lower number."""
    candidates = [F.struct(_squared_distance(features, c).alias("sq"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]
    return F.array_min(F.array(*candidates))


def _means_of_nearest(records: DataFrame, features: str, centres: list[list[float]]) -> dict[int, list[float]]:
    """The mean of the records that each centre is nearest to; a centre without any is left out."""
    k, dim = len(centres), len(centres[0])

    def add_up(batches):
        sums = np.zeros((k, dim + 1))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            copies = batch.column(1).to_numpy(zero_copy_only=False)
            sq = np.stack([((x - c) ** 2).sum(axis=1) for c in np.array(centres)])
            nearest = np.where(np.isnan(sq), np.inf, sq).argmin(axis=0)
            for i in range(k):
                mine = nearest == i
                sums[i] += [copies[mine].sum(), *(copies[mine] @ x[mine])]
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], names=["sums"])

    # One row for each partition of the records.
    found = records.select(features, "copies").mapInArrow(add_up, "sums array<double>").collect()
    sums = np.sum([row["sums"] for row in found], axis=0).reshape(k, dim + 1)
    return {i: (row[1:] / row[0]).tolist() for i, row in enumerate(sums) if row[0]}


def _farthest(records: DataFrame, features: str, centres: list[list[float]]) -> list[float]:
    """The record that is farthest from its nearest centre, ties broken by its features."""
    place = F.struct(nearest_centre(F.col(features), centres)["sq"].alias("sq"), F.col(features).alias("features"))
    return list(records.agg(F.max(place).alias("far")).first()["far"]["features"])


def _close(a: list[float], b: list[float], rel: float = 1e-4, abs_tol: float = 1e-9) -> bool:
    return all(abs(x - y) <= max(abs_tol, rel * max(abs(x), abs(y))) for x, y in zip(a, b))


def prepare_records(records: DataFrame, features: str = "features", partitions: int = PARTITIONS) -> DataFrame:
    """Distinct feature arrays with their number of ``copies``, cached.

    A fit makes one pass per iteration. Each distinct array goes to one of a
    fixed number of partitions by its content and is sorted there, so a fit
    sees the same rows in the same places however the input was split.
    """
    counted = records.groupBy(F.col(features)).agg(F.count(F.lit(1)).cast("double").alias("copies"))
    placed = counted.repartition(partitions, features).sortWithinPartitions(features)
    return placed.select(features, "copies").persist(StorageLevel.MEMORY_AND_DISK)


def fit_kmeans(
    records: DataFrame,
    features: str = "features",
    k: int = 2,
    tol: float = 1e-4,
    seed: int = DEFAULT_SEED,
    settle: bool = True,
) -> list[list[float]]:
    """Fit k-means and return the centres sorted lexicographically.

    After the library fit, Lloyd steps (each one aggregation) go on until every
    centre is the mean of the records nearest to it; ``settle=False`` leaves
    them out. A centre that no record is nearest to moves to the record that is
    farthest from its own. Clusters are numbered by the sorted order. ``records`` may come from
    :func:`prepare_records`, which lets several fits share one cached copy.
    Fewer than ``k`` distinct records are a :class:`ValueError`.
    """
    owned = "copies" not in records.columns
    cached = prepare_records(records, features) if owned else records
    try:
        distinct = cached.count()
        if distinct < k:
            raise ValueError(f"{k} clusters need at least {k} different records; there are {distinct}")
        # The vectors are not cached here: the library then keeps them in its own form between iterations.
        vectors = cached.select("copies", array_to_vector(F.col(features)).alias("v"))
        model = KMeans(k=k, maxIter=20, tol=tol, seed=seed, featuresCol="v", weightCol="copies", initMode="k-means||").fit(vectors)
        centres = sorted([list(map(float, c)) for c in model.clusterCenters()])
        while settle:
            means = _means_of_nearest(cached, features, centres)
            updated = sorted(means.get(i) or _farthest(cached, features, centres) for i in range(k))
            settle = not all(_close(a, b) for a, b in zip(updated, centres))
            centres = updated
        return centres
    finally:
        if owned:
            cached.unpersist()


def centres_frame(spark: SparkSession, centres: list[list[float]]) -> DataFrame:
    """Centres as rows of ``cluster, dim, value``."""
    schema = T.StructType(
        [
            T.StructField("cluster", T.IntegerType(), False),
            T.StructField("dim", T.IntegerType(), False),
            T.StructField("value", T.DoubleType(), False),
        ]
    )
    rows = [(i, d, float(v)) for i, c in enumerate(centres) for d, v in enumerate(c)]
    return spark.createDataFrame(rows, schema)
