"""Helpers shared by the operators: Arrow tasks over texts and over sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Text bytes handled at once inside a task.  A single longer document is handled whole.
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch so that a slice holds about ``size`` bytes of a text column."""
    start = taken = 0
    for i, n in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
        taken += n or 0
        if taken >= size:
            yield batch.slice(start, i + 1 - start)
            start, taken = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_slices(df: DataFrame, schema, text: str, task: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply ``task`` to slices of bounded text size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield task(part)

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, schema: pa.Schema, text: str, task: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """As map_slices, for a task that returns columns by name under an Arrow schema."""
    return map_slices(
        df, from_arrow_schema(schema), text, lambda part: pa.RecordBatch.from_pydict(task(part), schema=schema)
    )


def replace_text(part: pa.RecordBatch, at: int, texts: list[str | None]) -> pa.RecordBatch:
    """The batch with another text column at position ``at``; ``n_chars`` follows it."""
    columns = list(part.columns)
    columns[at] = pa.array(texts, columns[at].type)
    names = part.schema.names
    if "n_chars" in names:
        n = names.index("n_chars")
        columns[n] = pa.compute.utf8_length(columns[at]).cast(columns[n].type)
    return pa.RecordBatch.from_arrays(columns, schema=part.schema)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches of rows sorted by an integer key so that no group is cut.

    Yields a table and the offsets at which its groups start, with the end appended.
    """
    waiting: list[pa.RecordBatch] = []
    last = None

    def cut() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        keys = table.column(key).to_numpy()
        return table, np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        start = int(changes[-1]) if len(changes) else 0
        if waiting and (len(changes) or keys[0] != last):
            waiting.append(batch.slice(0, start))
            yield cut()
            waiting = []
        elif start:
            waiting.append(batch.slice(0, start))
            yield cut()
            waiting = []
        waiting.append(batch.slice(start))
        last = keys[-1]
    if waiting:
        yield cut()


def numbered_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Add the running number of each run of equal integer ``keys`` as column ``group``."""
    last, number = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in keys], axis=1)
        changes = (rows != np.concatenate((rows[:1] if last is None else last, rows[:-1]))).any(axis=1)
        groups = number + np.cumsum(changes)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(groups)], names=[*batch.schema.names, "group"])
        last, number = rows[-1:], int(groups[-1])


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name based on ``wanted`` that ``df`` doesn't use."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
