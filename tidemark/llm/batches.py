"""Batches of rows on their way through a Python worker."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def lean(batches: Iterator) -> Iterator:
    """Passes batches on and gives the memory of each back once it is used.

    Arrow keeps freed memory for later batches.  An executor has several workers that
    mostly wait for their next task, and together they would hold much of its memory.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
