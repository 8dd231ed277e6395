"""Small parts of Arrow batches, so that a task holds little more than its input."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 256


def small_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in arrays of at most ROWS.

    After the last one, memory that Arrow keeps for more batches goes back to the system, as
    the Python worker waits for its next task while others need it.
    """
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch[start : start + ROWS]
    batch = None
    pa.default_memory_pool().release_unused()
