"""What Python workers keep from task to task.

Spark reuses its Python workers for all operators of a session. If each
operator kept its model and what it remembers, they would add up in every
worker, so a worker keeps only what the last operator used.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def _return_memory() -> None:
    """Give freed memory back to the operating system; the allocators would hold on to it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What an earlier task made for ``key``; otherwise it is made now, and whatever else is kept goes first."""
    if key not in _kept:
        _kept.clear()
        _return_memory()
        _kept[key] = make()
    return _kept[key]
