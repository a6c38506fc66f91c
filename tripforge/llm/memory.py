"""What a Python worker remembers while it runs a task.

Spark keeps workers for later tasks, and an idle worker still counts against
its executor's memory. So memories last for one task only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

_memories: list[dict] = []


def memory() -> dict:
    """A new dict that `forget` empties."""
    _memories.append({})
    return _memories[-1]


def forget() -> None:
    """Empty all memories and return what Arrow holds in reserve."""
    for known in _memories:
        known.clear()
    pa.default_memory_pool().release_unused()


def forgetful(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`task`, a function over the batches of a partition, with all memories emptied when it ends or fails."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            forget()

    return run
