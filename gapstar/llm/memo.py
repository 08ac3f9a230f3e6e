"""What a Python worker remembers from task to task, and how it lets go of it."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

#: Characters of text that are worked on together, so that memory does not grow with a batch.
CHUNK_CHARS = 1_000_000

#: Functions whose cached results are large.
_LARGE: list[Callable] = []


def large_cache(cached: Callable) -> Callable:
    """Mark a function under ``lru_cache`` as one whose results :func:`free_memory` lets go."""
    _LARGE.append(cached)
    return cached


def free_memory() -> None:
    """Give back the memory that finished tasks left with this Python worker.

    Spark uses its workers again for later steps, so without this a tokenizer that only one step needs
    stays in memory for all that follow.  Tasks of steps that need much memory themselves call it first.
    """
    if any(cached.cache_info().currsize for cached in _LARGE):
        for cached in _LARGE:
            cached.cache_clear()
        gc.collect()
    pa.default_memory_pool().release_unused()


class Memo(dict):
    """A mapping of bounded size that keeps what was used lately.

    ``learn(keys)`` makes every key available for the calls that follow; those not yet known are
    computed together.  When the mapping is full, what was not asked for since the last time it
    was full is forgotten, so memory stays bounded and results never depend on it.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 250_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def learn(self, keys: set) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()
        new = []
        for key in keys.difference(self):
            if key in self.older:
                self[key] = self.older[key]
            else:
                new.append(key)
        if new:
            self.update(zip(new, self.compute(new), strict=True))


def chunks(texts: Iterable[str | None], size: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Group texts, null read as empty, into lists of about ``size`` characters."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= size:
            yield group
            group, chars = [], 0
    if group:
        yield group
