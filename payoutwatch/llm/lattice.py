"""Embedding components as whole numbers, so that sums over any number of rows are exact."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Components become multiples of 1 / STEPS.
STEPS = 256
WHOLE, REAL = pa.decimal128(38, 0), pa.float64()


def whole_components(embeddings: DataFrame, limit: float = 2.0**62) -> DataFrame:
    """``vec_id`` and ``x``, the components times 256 rounded down, as longs.

    Rows whose vector is null, or has a component that is null, not finite or not below
    ``limit`` after the multiplication, are left out.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < limit / STEPS))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    return embeddings.where(F.col("embedding").isNotNull() & sound).select(F.col("vec_id").cast("long"), x.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def exact(x: np.ndarray, bound: int) -> np.ndarray:
    """``x`` ready for results up to ``bound``: as longs, or as Python's integers beyond them."""
    return x if bound < 1 << 63 else x.astype(object)


def largest(x: np.ndarray) -> int:
    return max(int(x.max(initial=0)), -int(x.min(initial=0)))


def summed(
    df: DataFrame, kind: pa.DataType, rows: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]
) -> dict[int, list]:
    """Sums of rows of numbers by their number, added up inside each task before the shuffle.

    ``rows`` gives numbered rows for a batch.  The driver gets one sum for each number and
    place, however long the table is.
    """
    schema = pa.schema([("number", pa.int64()), ("at", pa.int64()), ("value", kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict = {}
        for batch in batches:
            for number, row in rows(batch) if batch.num_rows else ():
                row = row.astype(object if kind == WHOLE else np.float64)
                total[number] = total[number] + row if number in total else row
        for number, row in total.items():
            columns = [number] * len(row), range(len(row)), row.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    parts = df.mapInArrow(run, from_arrow_schema(schema)).groupBy("number", "at").agg(F.sum("value"))
    found: dict[int, list] = {}
    for number, _, value in sorted(map(tuple, parts.collect())):
        found.setdefault(number, []).append(int(value) if kind == WHOLE else value)
    return found
