"""Column-wise Python over Arrow batches, for work that built-in functions can't express."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


BATCH_BYTES = 4 << 20  # of the rows that are computed at once
_TABLES: list[dict] = []
_LATEST: list[str] = []


def kept_table(table: dict) -> dict:
    """``table``, to be kept by a Python process between its tasks until a step of another module begins."""
    _TABLES.append(table)
    return table


def begin_step(module: str) -> None:
    """Empty the tables that steps of other modules left in this Python process, which Spark uses for many steps."""
    if _LATEST != [module]:
        for table in _TABLES:
            table.clear()
        _LATEST[:] = [module]


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of about ``BATCH_BYTES`` at most, or of one row."""
    rows = max(1, batch.num_rows * BATCH_BYTES // max(BATCH_BYTES, batch.nbytes))
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def quoted(name: str) -> str:
    """A column name that may hold dots or spaces, as a reference."""
    return "`" + name.replace("`", "``") + "`"


def add_columns(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[str],
    added: str,
    compute: Callable[..., Sequence[pa.Array]],
) -> DataFrame:
    """The ``keep`` columns of ``df``, then the columns declared in ``added``.

    ``compute`` gets one Arrow array for each of ``inputs`` and returns one for
    each added column, with as many rows. Only the named columns reach Python,
    and of these a few megabytes at a time. An added column takes the place of
    a kept one of the same name.
    """
    new = T._parse_datatype_string(added) if isinstance(added, str) else added
    taken = {f.name.lower() for f in new.fields}
    kept = [c for c in keep if c.lower() not in taken]
    picked = df.select(
        *[F.col(quoted(c)).alias(f"kept_{i}") for i, c in enumerate(kept)],
        *[F.col(quoted(c)).alias(f"input_{i}") for i, c in enumerate(inputs)],
    )
    schema = T.StructType([*picked.schema.fields[: len(kept)], *[T.StructField(f"new_{i}", f.dataType) for i, f in enumerate(new.fields)]])
    n, module = len(kept), compute.__module__

    def run(batches):
        begin_step(module)
        for batch in batches:
            for part in in_parts(batch):
                columns = compute(*part.columns[n:])
                yield pa.RecordBatch.from_arrays([*part.columns[:n], *columns], names=schema.names)

    return picked.mapInArrow(run, schema).toDF(*kept, *new.names)


def lists_of(flat, lengths, kind: pa.DataType) -> pa.Array:
    """A list array from flat values and the length of each row's list."""
    import numpy as np

    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=kind))
