"""Keeps the Python workers of an executor small."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Hands freed memory back to the system; allocators keep hundreds of megabytes of it otherwise."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(work: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """`work` on the batches of a task, with the memory of earlier tasks released before and its own after.

    Spark uses a worker process for many tasks in turn, and several of them share an executor's memory.
    """

    def run(batches):
        release_memory()
        yield from work(batches)
        release_memory()

    return run
