"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

The hash range of all shingles is cut into segments. Two sets that are similar
enough differ in so few shingles that they agree in some segment, or differ
there by one shingle at most. Each set is therefore indexed under the content
of its segments, and only sets that share an index key are compared. Every
comparison uses the whole sets, so that no link is missed or wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, exp, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.byte_words import Words, byte_table, mixed, slices
from strata.llm.components import connected_components
from strata.llm.shared import SharedTables

#: Words are what white space separates.
WORD_BYTES = byte_table(r"[^\x20\x09-\x0D]")

#: Each size band ends at so many times its start.
BAND_GROWTH = 1.3
#: The cost model: the share of a text's shingles that occur in unrelated texts, and what comparing two sets costs in index keys.
COMMON_SHARE, COMPARE_COST = 0.02, 0.015
#: Shingles that one comparison task holds of each of its two blocks.
BLOCK_SHINGLES = 1_000_000


class Similarity(NamedTuple):
    """Sets are similar if ``whole`` * shared shingles >= ``part`` * all shingles of both."""

    part: int
    whole: int

    def most_apart(self, sizes: int | np.ndarray) -> int | np.ndarray:
        """In how many shingles two similar sets of together ``sizes`` shingles can differ."""
        return (self.whole - self.part) * sizes // (self.whole + self.part)

    def holds(self, x: np.ndarray, y: np.ndarray) -> bool:
        both = np.sort(np.concatenate((x, y)))
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return self.whole * shared >= self.part * (len(both) - shared)


class Band(NamedTuple):
    """How sets of a range of sizes are cut into segments.

    ``deletions``: a segment is also indexed without each one of its shingles,
    so that it still matches when the other set has one more or one less there.
    Such a segment stands for two of the others. Up to ``spare`` of them may be
    too empty to be worth a key.
    """

    low: int
    top: int
    segments: int
    deletions: bool
    spare: int


@cache
def bands(similar: Similarity, texts: int, size: int) -> list[Band]:
    """The size bands that a set of ``size`` shingles belongs to: its own, and higher ones with similar sets."""
    found, low = [], 1
    while low * similar.part <= size * similar.whole:
        top = max(low, int(low * BAND_GROWTH))
        if top >= size:
            found.append(allocated(similar, texts, low, top))
        low = top + 1
    return found


@cache
def allocated(similar: Similarity, texts: int, low: int, top: int) -> Band:
    """The cheaper way to cut the sets of a band: plain segments, or half as many with deletions.

    Plain segments need fewer keys. Those with deletions hold twice the
    shingles, so that fewer unrelated sets share a key, which matters more the
    more texts there are.
    """
    apart, size = similar.most_apart(2 * top), ceil(low * similar.part / similar.whole)
    spare = 0
    if apart:
        for _ in range(4):
            empty = (apart + 1 + spare) * exp(-size / (apart + 1 + spare))
            spare = ceil(empty + 3 * sqrt(empty))
    units, size = apart + 1 + spare, (low * top) ** 0.5
    plain = units + COMPARE_COST * texts * units * COMMON_SHARE ** (size / units)
    half = ceil(units / 2)
    deleted = size + half + COMPARE_COST * texts * half * COMMON_SHARE ** max(0, size / half - 1)
    return Band(low, top, half, True, spare) if apart and deleted < plain else Band(low, top, units, False, spare)


@cache
def _cuts(band: Band) -> tuple[np.ndarray, np.ndarray]:
    """Where the segments of a band begin in the hash range, and a number for each."""
    starts = np.array([(i << 64) // band.segments for i in range(1, band.segments)], np.uint64)
    return starts, mixed(np.arange(band.segments, dtype=np.uint64) + np.uint64(band.low << 32))


def segment_keys(shingles: np.ndarray, band: Band) -> np.ndarray:
    """The index keys of a sorted set within a band."""
    starts, names = _cuts(band)
    values = mixed(shingles ^ np.uint64(0xD6E8FEB86659FD93))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
    edges = np.concatenate(([0], np.searchsorted(shingles, starts), [len(shingles)]))
    content, counts = total[edges[1:]] - total[edges[:-1]], np.diff(edges)
    if not band.deletions:
        empty = counts == 0
        return mixed(content + names)[~empty | (np.count_nonzero(empty) > band.spare)]
    own = np.repeat(np.arange(band.segments), counts)
    more = counts[own] > 1
    keys = [mixed(content + names)[counts > 0], mixed(content[own] - values + names[own])[more]]
    if 2 * np.count_nonzero(counts < 2) > band.spare:
        keys.append(mixed(names)[counts < 2])
    return np.unique(np.concatenate(keys))


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words has one of them all."""
    hashes = words.hashes()
    joined = np.full(max(0, len(hashes) - length + 1), length, np.uint64)
    for k in range(length):
        joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(joined)])
    for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - begin >= length:
            own = np.sort(joined[begin : end - length + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif end > begin:
            one = np.full(1, end - begin, np.uint64)
            for h in hashes[begin:end]:
                one = mixed(one * np.uint64(0x9E3779B97F4A7C15) + h)
            yield one
        else:
            yield np.zeros(0, np.uint64)


def _digests(shingles: np.ndarray) -> list[int]:
    """128 bits that tell sets apart."""
    return [int(np.sum(mixed(shingles + np.uint64(k))).astype(np.int64)) for k in (1, 2)]


def _marked(similar: Similarity, length: int):
    """For each document: the size of its set, a digest of it, and its parity map."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column("text"), WORD_BYTES):
                sets = list(shingle_sets(words, length))
                digests = np.array([_digests(s) for s in sets]).T
                maps = [parity_map(s, map_bits(similar, len(s))).tobytes() for s in sets]
                ids = batch.column("doc_id")[words.texts.start : words.texts.stop]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, digests), pa.array(maps, pa.binary())],
                    ["doc_id", "n_shingles", "digest_1", "digest_2", "parity"],
                )

    return mark


def _indexed(similar: Similarity, texts: int, length: int):
    """Each index key of each set, with the first half of its digest."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column("text"), WORD_BYTES):
                keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for shingles in shingle_sets(words, length):
                    for band in bands(similar, texts, len(shingles)) if len(shingles) else []:
                        if band.segments > 1:
                            keys.append(segment_keys(shingles, band))
                            owners.append(np.full(len(keys[-1]), _digests(shingles)[0]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], ["key", "owner"])

    return index


def parity_map(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Whether an even or odd number of shingles falls on each of a power of two of bits.

    The maps of two sets differ in no more bits than the sets do in shingles.
    """
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.uint64)


def map_bits(similar: Similarity, size: int) -> int:
    return 1 << max(8, int(similar.most_apart(2 * size) * 8).bit_length())


def narrowed(parity: np.ndarray, words: int) -> np.ndarray:
    """The same map with fewer bits."""
    while len(parity) > words:
        parity = parity[: len(parity) // 2] ^ parity[len(parity) // 2 :]
    return parity


def near_pairs(sizes: np.ndarray, maps: np.ndarray, blocks: np.ndarray, similar: Similarity) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, in order of size, the earlier ones that sizes and parity maps allow to be similar, the nearest first.

    Of sets from two blocks, only those of the other block count.
    """
    across = blocks.min() != blocks.max()
    for row in range(1, len(sizes)):
        low = int(np.searchsorted(sizes, -(-int(sizes[row]) * similar.part // similar.whole)))
        apart = np.bitwise_count(maps[low:row] ^ maps[row]).sum(1, dtype=np.int64)
        near = apart <= similar.most_apart(sizes[low:row] + sizes[row])
        if across:
            near &= blocks[low:row] != blocks[row]
        near = np.flatnonzero(near)
        yield row, low + near[np.argsort(apart[near], kind="stable")]


def promising(sizes: list[int], maps: list[bytes], blocks: list[int], similar: Similarity) -> np.ndarray:
    """Which sets have a possible partner in their group."""
    order, found = np.argsort(sizes, kind="stable"), np.zeros(len(sizes), bool)
    views = [np.frombuffer(m, np.uint64) for m in maps]
    words = min(map(len, views))
    rows = np.stack([narrowed(views[i], words) for i in order])
    for row, near in near_pairs(np.array(sizes)[order], rows, np.array(blocks)[order], similar):
        found[order[near]] = True
        found[order[row]] |= len(near) > 0
    return found


def linked(ids: list[int], sets: list[np.ndarray], blocks: list[int], similar: Similarity) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect; of two blocks, only pairs across them.

    Pairs that are connected already are not compared.
    """
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    sizes = np.array([len(sets[i]) for i in order])
    bits = map_bits(similar, int(sizes[-1]))
    maps = np.stack([parity_map(sets[i], bits) for i in order])
    group, found = np.arange(len(order)), []
    for row, near in near_pairs(sizes, maps, np.array([blocks[i] for i in order]), similar):
        near = near[group[near] != group[row]]
        while len(near):
            other, near = near[0], near[1:]
            if similar.holds(sets[order[row]], sets[order[other]]):
                found.append((ids[order[row]], ids[order[other]]))
                group[group == group[other]] = group[row]
                near = near[group[near] != group[row]]
    return found


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (hub, left, right) group of a partition that is sorted by them."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if not len(rows):
            continue
        keys = [rows[c].to_numpy() for c in ("hub", "left", "right")]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        for begin, end in zip([0, *cuts[:-1]], cuts, strict=False):
            yield rows.slice(begin, end - begin)
        rest = rows.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None:
        yield rest


def _keeping(similar: Similarity):
    """The members of each group that have a possible partner there."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches):
            some = promising(*(rows[c].to_pylist() for c in ("n_shingles", "parity", "block")), similar)
            yield from rows.filter(pa.array(some)).drop_columns(["n_shingles", "parity"]).combine_chunks().to_batches()

    return keep


def _linking(similar: Similarity, length: int):
    """The links within each group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches):
            texts = rows["text"].combine_chunks()
            sets = [own for words in slices(texts, WORD_BYTES) for own in shingle_sets(words, length)]
            found = linked(rows["node"].to_pylist(), sets, rows["block"].to_pylist(), similar)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return link


def near_duplicate_groups(docs: DataFrame, similar: Similarity = Similarity(80, 100), length: int = 5) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per document of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that chains of similar documents
    reach. Words are compared with A-Z in lower case. A document without words,
    or with a null text, is linked with none, not even with another such one.
    Equal sets are joined first and then stand for one. Sets that share
    index keys with the same set, their hub, are compared with each other,
    in blocks of bounded size, so that a group of any size is spread over many
    tasks. Other columns of ``docs`` are ignored; ``doc_id`` must be unique.
    """
    tables = SharedTables(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, digest_1 long, digest_2 long, parity binary"
    marks = tables.keep("marks", docs.mapInArrow(_marked(similar, length), schema))
    digest = ["digest_1", "digest_2"]
    classes = marks.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("node"))
    keys = docs.mapInArrow(_indexed(similar, max(1, docs.count()), length), "key long, owner long")
    stars = keys.select("owner", F.min("owner").over(Window.partitionBy("key")).alias("hub")).where("owner != hub").distinct()
    node = classes.select(F.col("digest_1").alias("owner"), "node")
    hub = classes.select(F.col("digest_1").alias("hub"), F.col("node").alias("hub_node"))
    stars = tables.keep("stars", stars.join(node, "owner").join(hub, "hub").select("node", F.col("hub_node").alias("hub")))
    links = tables.keep("pairs", _links(docs, marks, stars, similar, length))
    tables.drop("stars")
    groups = connected_components(links, tables)
    named = classes.join(groups, "node", "left").select(*digest, F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, digest, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _links(docs: DataFrame, marks: DataFrame, stars: DataFrame, similar: Similarity, length: int) -> DataFrame:
    """Compare the sets around each hub, block by block.

    Parity maps, which are small, first rule out most sets; only the others'
    texts are fetched.
    """
    members = stars.union(stars.select("hub", "hub").distinct()).toDF("node", "hub")
    members = members.join(marks.select(F.col("doc_id").alias("node"), "n_shingles", "parity"), "node")
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    group = ["hub", "left", "right"]
    members = members.select(
        "hub", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "node", "block", "n_shingles", "parity"
    )
    members = members.repartition(*group).sortWithinPartitions(*group)
    members = members.mapInArrow(_keeping(similar), "hub long, left long, right long, node long, block long")
    texts = members.join(docs.withColumnRenamed("doc_id", "node"), "node")
    return texts.repartition(*group).sortWithinPartitions(*group).mapInArrow(_linking(similar, length), "a long, b long")
