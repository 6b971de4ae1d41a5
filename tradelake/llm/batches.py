"""Helpers for functions that run over Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from itertools import islice

import pyarrow as pa


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that working copies of long texts stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def forget_rarest(known: dict, memory: int) -> None:
    """Keep the first half of ``memory`` entries once there are more: frequent words are met, and so put in, first."""
    if len(known) > memory:
        for key in list(islice(known, memory // 2, None)):
            del known[key]


def texts_of(column: pa.Array) -> list[str]:
    """The texts of a column, NULL as the empty text."""
    return [text or "" for text in column.to_pylist()]


_memory: dict[Hashable, object] = {}


def process_memory(key: Hashable, make: Callable[[], object]) -> object:
    """What ``make`` gives, kept by the process from task to task until another operator asks for its own memory.

    Processes outlive the queries they work for, and a process that held the words of all operators would run out of memory.
    """
    if key not in _memory:
        _memory.clear()
        _memory[key] = make()
    return _memory[key]
