"""Simple-8b: integers packed into 64-bit words, encoded and decoded many blocks at a time."""

from __future__ import annotations

import numpy as np

#: How many integers a word can hold, each in 60 // count bits. A selector, in the top 4 bits of a word, is a place in this list.
#: The last selector is an escape: the next word is one integer in full.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1])
BITS = 60 // COUNTS
ESCAPE = 15
#: Integers of a block. Each block begins with a new word.
BLOCK = 256


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """How many bits each integer needs; one more for some above 2**53, which a double rounds up."""
    exponents = values.astype(np.float64).view(np.int64) >> 52
    return np.maximum(exponents - 1022, 0).astype(np.uint8)


def _fitting_selectors(bits: np.ndarray) -> np.ndarray:
    """For each integer, the selector of a word that begins with it and holds as many as fit.

    Zeros follow the last integer of a block, so that its last word may stay partly empty.
    """
    blocks = -(-len(bits) // BLOCK)
    widest = {1: np.zeros((blocks, BLOCK + COUNTS[0]), np.uint8)}
    widest[1][:, :BLOCK] = np.pad(bits, (0, blocks * BLOCK - len(bits))).reshape(blocks, BLOCK)
    selectors = np.where(widest[1][:, :BLOCK] > 60, ESCAPE, 13).astype(np.uint8)
    held = 1
    for count in COUNTS[12::-1].tolist():
        # The widest of the next ``count`` integers, from that of fewer and that of the rest.
        size = BLOCK + COUNTS[0] - count + 1
        widest[count] = np.maximum(widest[held][:, :size], widest[count - held][:, held : held + size])
        selectors -= widest[count][:, :BLOCK] <= 60 // count
        held = count
    return selectors.reshape(-1)


def _cut(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and its selector. All blocks advance together, one word at a time."""
    fitting = _fitting_selectors(bits)
    at = np.arange(0, len(bits), BLOCK)
    ends = np.minimum(at + BLOCK, len(bits))
    begins = np.zeros(len(bits), bool)
    while len(at):
        begins[at] = True
        at = at + COUNTS[fitting[at]]
        inside = at < ends
        at, ends = at[inside], ends[inside]
    begins = np.flatnonzero(begins)
    return begins, fitting[begins].astype(np.int64)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of unsigned 64-bit integers, and where each block of them begins in the words."""
    total = len(values)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    begins, selectors = _cut(_bit_lengths(values))
    ends = np.minimum(np.minimum(begins + COUNTS[selectors], (begins // BLOCK + 1) * BLOCK), total)
    place = np.arange(len(begins)) + np.cumsum(selectors == ESCAPE) - (selectors == ESCAPE)
    words = np.zeros(len(begins) + int(np.count_nonzero(selectors == ESCAPE)), np.uint64)
    packed = selectors.astype(np.uint64) << np.uint64(60)
    open_ = np.flatnonzero(selectors != ESCAPE)
    k = 0
    while len(open_):
        packed[open_] |= values[begins[open_] + k] << (k * BITS[selectors[open_]]).astype(np.uint64)
        k += 1
        open_ = open_[begins[open_] + k < ends[open_]]
    words[place] = packed
    whole = selectors == ESCAPE
    words[place[whole] + 1] = values[begins[whole]]
    return words, place[np.searchsorted(begins, np.arange(0, total, BLOCK))]


def decode(words: np.ndarray, offsets: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` integers of ``words``; ``offsets`` are where the blocks begin."""
    values = np.zeros(total, np.uint64)
    if not total:
        return values
    selectors = (words >> np.uint64(60)).astype(np.int64)
    starts = np.ones(len(words), bool)
    for k in np.flatnonzero(selectors == ESCAPE):
        starts[k + 1 : k + 2] &= ~starts[k]
    heads = np.flatnonzero(starts)
    selectors, block = selectors[heads], np.searchsorted(offsets, heads, "right") - 1
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    begins = before - before[np.searchsorted(heads, offsets)][block] + block * BLOCK
    ends = np.minimum(np.minimum(begins + counts, (block + 1) * BLOCK), total)
    whole = selectors == ESCAPE
    values[begins[whole]] = words[heads[whole] + 1]
    for selector in np.unique(selectors[~whole]):
        own = np.flatnonzero(selectors == selector)
        bits, packed = int(BITS[selector]), words[heads[own]]
        for k in range(COUNTS[selector]):
            inside = begins[own] + k < ends[own]
            values[begins[own[inside]] + k] = (packed[inside] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return values
