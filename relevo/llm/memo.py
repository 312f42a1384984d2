"""Bounded per-process caches for results that depend on one short string, and their release between operators."""

from __future__ import annotations

import gc
from collections.abc import Callable

import pyarrow as pa

# What empties each cache that outlives a task.
CACHES: list[Callable[[], None]] = []
_running = ""


def start_task(operator: str) -> None:
    """Tells that a task of an operator begins in this process.

    Spark reuses Python workers, so when the operator changes, the caches that the
    last one filled are emptied and the operators' memory does not add up.
    """
    global _running
    if operator != _running:
        for empty in CACHES:
            empty()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _running = operator


class Memo(dict):
    """Computes missing entries; forgets everything once it holds `limit` keys, so memory stays bounded.

    Keys longer than `longest` characters are computed anew each time.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 1_500_000, longest: int = 60):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
