"""Find benchmark passages in training texts with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.byte_words import byte_table, slices

#: ASCII letters and digits, and all other characters beyond ASCII.
WORD_BYTES = byte_table(r"[0-9A-Za-z\x80-\xFF]")
#: A passage counts from so many consecutive words on, or from a whole item that has fewer.
WINDOW = 10
#: Text of benchmark items that a task holds at once; a larger benchmark takes more passes.
BLOCK_BYTES = 32 << 20


class Items(NamedTuple):
    """Benchmark items as word numbers from 1 in one sequence, each item followed by a 0.

    A test suffix is where a passage can begin: ``begins`` in the sequence,
    which is word ``places`` of item ``of``, with ``lengths`` words to match.
    """

    names: list[str]
    vocabulary: np.ndarray
    sequence: np.ndarray
    begins: np.ndarray
    places: np.ndarray
    of: np.ndarray
    lengths: np.ndarray


def indexed_items(names: list[str], texts: list[str | None], window: int = WINDOW) -> Items:
    hashes = [np.zeros(0, np.uint64)]
    for words in slices(pa.array(texts, pa.large_string()), WORD_BYTES):
        own = words.hashes()
        hashes += [own[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    vocabulary = np.unique(np.concatenate(hashes))
    sequence, suffixes, at = [np.zeros(0, np.int64)], [], 0
    for item, own in enumerate(hashes[1:]):
        sequence += [np.searchsorted(vocabulary, own) + 1, np.zeros(1, np.int64)]
        if len(own):
            suffixes += [(at + k, k, item, min(window, len(own))) for k in range(max(1, len(own) - window + 1))]
        at += len(own) + 1
    columns = np.array(suffixes, np.int64).reshape(-1, 4).T
    return Items(names, vocabulary, np.concatenate([*sequence, np.zeros(window, np.int64)]), *columns)


def suffix_array(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes of a sequence begin, sorted by at least their first ``depth`` words."""
    rank, length = sequence, 1
    while length < depth:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:]
        rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + after, return_inverse=True)[1] + 1
        length *= 2
    return np.argsort(rank, kind="stable")


def _bisected(sequence: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray) -> np.ndarray:
    """For each suffix searched, the first place from low to high whose word at ``depth`` is not below its own."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        below = sequence[order[middle] + depth] < word[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def occurrences(sequence: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Each (test suffix, place in the sequence) where its passage occurs.

    All test suffixes are searched at once, word by word: the suffixes of the
    sequence that share the words so far are neighbours in the suffix array,
    and bisection narrows them to those that share the next word too.
    """
    depth = int(items.lengths.max(initial=0))
    order = suffix_array(sequence, depth)
    padded = np.concatenate((sequence, np.zeros(depth, np.int64)))
    suffix = np.arange(len(items.begins))
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
    found = []
    for k in range(depth + 1):
        done = (items.lengths[suffix] == k) & (low < high)
        found.append((suffix[done], low[done], high[done]))
        going = (items.lengths[suffix] > k) & (low < high)
        suffix, low, high = suffix[going], low[going], high[going]
        word = items.sequence[items.begins[suffix] + k]
        low = _bisected(padded, order, low, high, k, word)
        high = _bisected(padded, order, low, high, k, word + 1)
    suffix, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
    times = high - low
    within = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
    return np.repeat(suffix, times), order[np.repeat(low, times) + within]


def longest_matches(suffix: np.ndarray, place: np.ndarray, items: Items) -> np.ndarray:
    """Rows (item, its first word, place, number of words), joining passages that go on one word later in both texts."""
    of, own = items.of[suffix], items.places[suffix]
    order = np.lexsort((place, place - own, of))
    suffix, place, of, own = suffix[order], place[order], of[order], own[order]
    fresh = np.ones(len(place), bool)
    fresh[1:] = (of[1:] != of[:-1]) | (place[1:] - own[1:] != place[:-1] - own[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(place)) - 1 if len(first) else first
    return np.stack([of[first], own[first], place[first], place[last] - place[first] + items.lengths[suffix[last]]], 1)


_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())])


def _batch_matches(ids: pa.Array, texts: pa.Array, items: Items) -> pa.RecordBatch:
    """Rows (doc_id, n_words, matches) from one suffix array for the texts of a batch."""
    least = int(items.lengths.min(initial=WINDOW))
    counts, kept, at = [np.zeros(1, np.int64)], [np.zeros((0, 3), np.int64)], 0
    for words in slices(texts, WORD_BYTES):
        hashes = words.hashes()
        known, number = np.zeros(0, np.int64), np.searchsorted(items.vocabulary, hashes)
        if len(items.vocabulary):
            known = np.flatnonzero(items.vocabulary[np.minimum(number, len(items.vocabulary) - 1)] == hashes)
        text = np.searchsorted(words.first, known, "right")
        cut = np.flatnonzero((np.diff(known) != 1) | (np.diff(text) != 0)) + 1
        runs = np.diff(np.concatenate(([0], cut, [len(known)])))
        run = np.repeat(runs, runs) >= least
        kept.append(np.stack([number[known[run]] + 1, known[run] + at, text[run] + words.texts.start], 1))
        counts.append(np.diff(words.first))
        at += len(hashes)
    return _matched(ids, np.concatenate(counts), np.concatenate(kept), items)


def _searching(block):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch_matches(batch.column("doc_id"), batch.column("text"), block.value)

    return search


def _matched(ids: pa.Array, counts: np.ndarray, words: np.ndarray, items: Items) -> pa.RecordBatch:
    """``words``: number, place in the batch and text from 1 of the words in long enough runs of benchmark words."""
    gap = np.flatnonzero((np.diff(words[:, 1]) != 1) | (np.diff(words[:, 2]) != 0)) + 1
    words = np.insert(words, gap, 0, axis=0)
    found = longest_matches(*occurrences(words[:, 0], items), items) if len(words) else np.zeros((0, 4), np.int64)
    text = words[found[:, 2], 2] if len(found) else found[:, 0]
    order = np.argsort(text, kind="stable")
    found, text = found[order], text[order]
    place = words[found[:, 2], 1] - np.cumsum(counts)[text - 1] if len(found) else found[:, 0]
    names = pa.array(items.names, pa.string()).take(pa.array(found[:, 0]))
    matches = pa.StructArray.from_arrays([names, pa.array(found[:, 1]), pa.array(place), pa.array(found[:, 3])], fields=list(_MATCH))
    ends = np.searchsorted(text, np.arange(len(ids) + 1), "right")
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(counts[1:]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches)], ["doc_id", "n_words", "matches"]
    )


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    names, texts, size = [], [], 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        names.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield indexed_items(names, texts)
            names, texts, size = [], [], 0
    yield indexed_items(names, texts)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with the passages that it shares with ``benchmark`` (item_id, text).

    Texts are compared as words of letters and digits, A-Z in lower case.
    Columns: doc_id, n_words, n_hit (words inside a shared passage), n_items
    (items with such passages), items_sha256 (of their ids, sorted as strings
    and joined by commas), contaminated (n_hit > 0) and matches (item_id,
    item_word, doc_word, n_words: each longest verbatim match and where it
    begins). Null texts have no words; an item without an id counts as "".
    ``doc_id`` must be unique; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_words long, matches array<struct<item_id string, item_word long, doc_word long, n_words long>>"
    found = [docs.mapInArrow(_searching(docs.sparkSession.sparkContext.broadcast(items)), schema) for items in _blocks(benchmark)]
    rows = found[0]
    if len(found) > 1:
        for more in found[1:]:
            rows = rows.union(more)
        rows = rows.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m.doc_word.alias("begin"), (m.doc_word + m.n_words).alias("end"))))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    hit = F.aggregate(
        spans,
        none,
        lambda a, s: F.struct(F.greatest(a.end, s.end).alias("end"), (a.hit + F.greatest(s.end - F.greatest(a.end, s.begin), F.lit(0).cast("long"))).alias("hit")),
    ).hit
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return rows.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"), "matches",
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text shares no passage with the benchmark. Nothing is shuffled."""
    column = docs.columns.index("text")

    def clean(block):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(column)
                matches = _batch_matches(pa.nulls(len(texts)), texts, block.value).column("matches")
                yield batch.filter(pa.array(np.diff(matches.offsets.to_numpy()) == 0))

        return keep

    for items in _blocks(benchmark):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(items)), docs.schema)
    return docs
