"""What Python workers keep from task to task.

Spark uses its Python workers again, for other stages, too.  A compiled
vocabulary takes hundreds of megabytes, so it is kept only until the worker
begins other work.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa

_kept: list[Callable] = []


def kept_by_worker(make: Callable) -> Callable:
    """Let ``make`` (of a vocabulary's content) run once in each Python worker."""
    cached = lru_cache(maxsize=2)(make)
    _kept.append(cached)
    return cached


def release_kept() -> None:
    """Free what earlier stages left in this worker."""
    for cached in _kept:
        if cached.cache_info().currsize:
            cached.cache_clear()
            pa.default_memory_pool().release_unused()
