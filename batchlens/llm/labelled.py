"""Bounded training samples from labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(df: DataFrame, label: str, by: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, or all of them where there are fewer.

    Rows are picked by a hash of the column ``by``, so the same table always
    gives the same sample. Rows with a null label are left out.
    """
    labelled = df.where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return labelled
    limits = [F.when(F.col(label) == value, F.lit(int(1_000_000 * min(1.0, rows_per_label / n)))) for value, n in counts.items()]
    return labelled.where(F.pmod(F.xxhash64(by, F.lit("sample")), F.lit(1_000_000)) < F.coalesce(*limits))
