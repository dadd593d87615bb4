"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

_remembered: dict[tuple, Any] = {}


def remembered(make: Callable, *args: Any) -> Any:
    """``make(*args)``, kept for later tasks of the same worker.

    A worker outlives its tasks and serves jobs of all kinds.  It keeps one object at
    a time, so that a tokenizer and its words make room for what the next job needs.
    """
    if (make, args) not in _remembered:
        _remembered.clear()
        release_memory()
        _remembered[make, args] = make(*args)
    return _remembered[make, args]


def release_memory() -> None:
    """Give what this process has freed back to the system.  Otherwise a worker stays
    as large as its largest task has made it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def lean(task: Callable) -> Callable:
    """``task``, for mapInArrow, so that its memory is released when it ends."""
    @functools.wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return run


def lean_group(task: Callable) -> Callable:
    """The same for a function of one group."""
    @functools.wraps(task)
    def run(group: Any) -> Any:
        found = task(group)
        release_memory()
        return found

    return run


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns an operator is about to add, so that an input
    column of the same name (in any case) is replaced instead of duplicated."""
    return df.drop(*names)


def text_slices(batch: pa.RecordBatch, column: str, rows: int = 64) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) for a few rows of an Arrow batch at a time; a null
    text counts as empty.  Keeps the Python copies of long texts small."""
    return slices(batch.column(batch.schema.get_field_index(column)), rows)


def slices(texts: pa.Array, rows: int = 64) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) for a few texts of an Arrow array at a time, null as empty."""
    for start in range(0, len(texts), rows):
        yield start, [text or "" for text in texts.slice(start, rows).to_pylist()]


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with one more column at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])
