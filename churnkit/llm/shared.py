"""Helpers that several corpus operators use."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnkit.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared folder and read it back.

    This cuts the lineage: what follows reads files that survive the loss of
    any executor, and values such as partition numbers stay as they were
    computed once.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` for use in tasks, giving back Arrow's spare memory when the
    task ends. The worker lives on, and other tasks need that memory."""

    def tidied(batches: Iterator) -> Iterator:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return tidied


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` does not have."""
    longest = max(df.columns, key=len, default="")
    return f"{longest}_"


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``keys`` where the keys change, so
    that no run of equal keys is spread over two tables. Only the last,
    possibly unfinished run is held back between batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, dtype=bool)
        for name in keys:
            values = batch.column(name).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
        first = tuple(batch.column(name)[0].as_py() for name in keys)
        change[0] = last is not None and first != last
        cuts = np.flatnonzero(change)
        last = tuple(batch.column(name)[batch.num_rows - 1].as_py() for name in keys)
        if not len(cuts):
            held.append(batch)
            continue
        done = [*held, batch.slice(0, cuts[-1])]
        held = [batch.slice(cuts[-1])]
        yield pa.Table.from_batches([b for b in done if b.num_rows])
    if held:
        yield pa.Table.from_batches(held)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """First row of every run of equal values, and the number of rows last."""
    change = np.zeros(len(columns[0]), dtype=bool)
    change[:1] = True
    for values in columns:
        change[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(change), len(change))
