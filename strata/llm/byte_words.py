"""Words of many texts at once, as NumPy arrays over Arrow's UTF-8 buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text that one set of arrays covers; a longer single text is taken whole.
SLICE_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_table(members: str) -> np.ndarray:
    """Which of the 256 byte values a character class of a pattern matches, as booleans."""
    import re

    inside = re.compile(members.encode("latin-1"))
    return np.array([bool(inside.fullmatch(bytes([b]))) for b in range(256)])


#: A number for each byte, the same for A-Z as for a-z.
_CODES = mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = tuple(
            np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size - 1, base, np.uint64))))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _powers[0][:n], _powers[1][:n]


def span_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any spans (starts, ends) of ``data``; equal bytes have equal hashes, as have A-Z and a-z."""
    powers, inverses = _powers_up_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[:-1], out=total[1:])
    return lambda starts, ends: mixed((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """``texts`` are the row numbers; text i has the words first[i] to first[i + 1] - 1."""

    texts: range
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for words that differ only in the case of A-Z."""
        return span_hashes(self.data)(self.starts, self.ends)


def slices(texts: pa.Array, in_word: np.ndarray, size: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a column of texts, in slices of about ``size`` bytes; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        own = offsets[begin : end + 1] - offsets[begin]
        part = data[offsets[begin] : offsets[end]]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = in_word[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        yield Words(range(begin, end), part, starts, ends, np.searchsorted(starts, own))
        begin = end
