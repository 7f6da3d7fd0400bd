"""Utilities for limiting executor off-heap memory usage.

Spark reuses Python workers, so memory retained by one operator adds to the footprint of the next.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import lru_cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from oddsmill.runtime.session import setting

Value = TypeVar("Value")

MAX_BATCH_BYTES = 4 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)
# Maps each cache to the ID of the stage that last used it.
_last_used_stages: dict[Any, int | None] = {}


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few MB within the context, unless a limit is already configured.

    The default batch is 10,000 rows or 64 MB. A task holds several copies: in the off-heap Arrow
    vectors and send buffer, and in the Python worker alongside the previous batch.
    """
    return setting(
        spark,
        _MAX_BATCH_BYTES_KEY,
        spark.conf.get(_MAX_BATCH_BYTES_KEY, None) or str(MAX_BATCH_BYTES),
    )


def held_while_used(load: Callable[..., Value]) -> Callable[..., Value]:
    """Cache a function's latest result per worker until `iter_with_cache_eviction` evicts it."""
    cached = lru_cache(maxsize=1)(load)
    _last_used_stages[cached] = None
    return cached


def iter_with_cache_eviction(results: Iterable[Value]) -> Iterator[Value]:
    """Yield a task's results, then clear the worker caches not used in the current stage.

    A task with no results evicts nothing, since it cannot tell which caches its stage needs.
    """
    initial_stats = {cache: cache.cache_info() for cache in _last_used_stages}
    has_results = False
    for result in results:
        has_results = True
        yield result
    stage_id = TaskContext.get().stageId()
    for cache, last_stage_id in _last_used_stages.items():
        if cache.cache_info() != initial_stats.get(cache):
            _last_used_stages[cache] = stage_id
        elif has_results and last_stage_id != stage_id:
            cache.cache_clear()


def release_free_memory() -> None:
    """Release unused pages from the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))
