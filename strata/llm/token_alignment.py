"""Align the tokens of two tokenizers by the bytes of text that they cover.

Both tokenizers split text before a single space that follows other text, and
mostly between letters and punctuation. So what stands between such places is
aligned by itself, and Python workers remember how.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import SharedTables
from strata.llm.token_files import PIECES, Letters
from strata.llm.worker import kept

#: Bytes of aligned words that a Python worker remembers, and what an entry takes besides its texts.
REMEMBERED_BYTES, ENTRY_BYTES = 160 << 20, 300
#: Characters of groups that one batch of results covers; a longer document has a batch of its own.
BATCH_CHARS = 8 << 20
#: Pairs with more than this share of all links are joined by broadcast, so these are at most so many.
COMMON_PAIRS = 100_000

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>"

_CUT = re.compile(r"(?<=\S)(?= )")


def common_ends(short: list[int], long: list[int]) -> list[tuple[int, int]]:
    """Places (in ``short``, in ``long``) of each number that both ascending lists have.

    The shorter list drives. From the last place in the longer one, the search
    doubles its step until it has passed the number, and then halves it.
    """
    found, low = [], 0
    for place, end in enumerate(short):
        step = 1
        while low + step < len(long) and long[low + step] < end:
            step *= 2
        low = bisect_left(long, end, low + step // 2, min(low + step + 1, len(long)))
        if low == len(long):
            break
        if long[low] == end:
            found.append((place, low))
    return found


class Group(NamedTuple):
    """Tokens of A and of B that together cover the same bytes, as ranges of places; each overlaps some of the others."""

    a: slice
    b: slice


def groups_of(a_ends: list[int], b_ends: list[int]) -> list[Group]:
    """The smallest groups of tokens that begin and end at the same bytes, in order."""
    if len(a_ends) <= len(b_ends):
        common = common_ends(a_ends, b_ends)
    else:
        common = [(a, b) for b, a in common_ends(b_ends, a_ends)]
    begins = [(0, 0), *((a + 1, b + 1) for a, b in common)]
    return [Group(slice(a, i + 1), slice(b, j + 1)) for (a, b), (i, j) in zip(begins, common)]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible ones for themselves, the rest counted from 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted({*range(256)} - {*visible})
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


#: Numbers of A's tokens, of B's and of groups; the groups as text like ``a1,a2|b1;a3|b2,b3``; and the links, which are 64-bit
#: pairs of ids with A's in the upper half.
Aligned = tuple[int, int, int, str, bytes]


def joined(found: list[Aligned | None]) -> Aligned | None:
    """Texts one after the other; None if one of them is."""
    if None in found:
        return None
    n_a, n_b, n_groups, groups, links = zip(*found, strict=True)
    return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)


def parts_of(word: str) -> list[str]:
    """Runs of letters and runs of punctuation; none if the word has anything else."""
    parts = PIECES.findall(word)
    return parts if sum(map(len, parts)) == len(word) else []


class Aligner(dict):
    """How each short text is aligned; None if the tokens of A or B do not spell it.

    A text begins with a space, or it is a part of a word, which stands apart
    from the part before.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        self.split, self.tokenize = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.letters = Letters(self.split)
        letters, names = byte_letters(), tokenizer.get_vocab()
        self.a_bytes = {i: bytes(letters[c] for c in name) for name, i in names.items() if all(c in letters for c in name)}
        b = self.model = SentencePieceProcessor(model_proto=model)
        pieces = [(i, b.id_to_piece(i)) for i in range(b.get_piece_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if b.is_byte(i) else x.replace("▁", " ").encode() for i, x in pieces]
        self.space, self.line_break = [b.piece_to_id("▁")], len(b.encode("\n"))
        texts = [x.lstrip("▁") for i, x in pieces if not (b.is_byte(i) or b.is_control(i) or b.is_unknown(i))]
        self.takes_words_apart = all(len(parts_of(x)) < 2 for x in texts)
        self.left = REMEMBERED_BYTES

    def b_ids(self, text: str) -> list[int]:
        """B adds a space to what it encodes; a part of a word is encoded after a line break, which joins nothing."""
        if text[0] == " ":
            return self.model.encode(text[1:]) if text != " " else self.space
        return self.model.encode("\n" + text)[self.line_break :]

    def aligned(self, text: str, whole: bool) -> Aligned | None:
        """``whole``: A does not split the text."""
        parts = [text.translate(self.letters)] if whole else [part for part, _ in self.split(text)]
        a, b = [token.id for part in parts for token in self.tokenize(part)], self.b_ids(text)
        spelled_a, spelled_b = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(spelled_a) == b"".join(spelled_b) == text.encode():
            return None
        groups = groups_of(list(accumulate(map(len, spelled_a))), list(accumulate(map(len, spelled_b))))
        names = ";".join([f"{','.join(map(str, a[g.a]))}|{','.join(map(str, b[g.b]))}" for g in groups])
        return len(a), len(b), len(groups), names, struct.pack(f"<{len(groups)}q", *[a[g.a.stop - 1] << 32 | b[g.b.stop - 1] for g in groups])

    def __missing__(self, text: str) -> Aligned | None:
        word = text[text[0] == " " :]
        parts = parts_of(word)
        if len(parts) > 1 and self.takes_words_apart:
            found = joined([self[text[: len(text) - len(word)] + parts[0]], *map(self.__getitem__, parts[1:])])
        else:
            found = self.aligned(text, len(parts) == 1)
        if self.left > 0:
            self[text] = found
            self.left -= ENTRY_BYTES + len(text) + (len(found[3]) + len(found[4]) if found else 0)
        return found

    def text(self, text: str | None) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """As ``Aligned``, with the different links and how often each occurs."""
        found = joined([self[word] for word in _CUT.split(" " + text)]) if text else None
        *counts, links = found or (0, 0, 0, "", b"")
        return *counts, *np.unique(np.frombuffer(links, "<i8"), return_counts=True)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    *plain, links, times = zip(*rows)
    lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]), pa.int32()), pa.array(np.concatenate(x))) for x in (links, times)]
    kinds = [pa.int64()] * 4 + [pa.string()]
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times"]
    return pa.RecordBatch.from_arrays([*(pa.array(x, kind) for x, kind in zip(plain, kinds, strict=True)), *lists], names)


def align_texts(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), how the tokens of A and B group over the text after one space.

    A is the byte-level tokenizer in the file ``byte_level``, B the
    SentencePiece model in ``pieces``; by default, byte_bpe_50k.json and
    piece_bpe_32k.model in the folder TOKENIZER_DIR. ``links`` are the
    different pairs of ids whose tokens end at the same byte, and ``times``
    how often each occurs. Names of special tokens are ordinary text. A null
    or empty text has no tokens, nor has one that A or B cannot spell. Other
    columns are ignored.
    """
    folder, context = os.environ.get("TOKENIZER_DIR", ""), docs.sparkSession.sparkContext
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        models = context.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept((Aligner, *map(hash, models.value)), lambda: Aligner(*models.value))
        for batch in batches:
            rows, chars = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                rows.append((doc_id, *aligner.text(text.as_py())))
                chars += len(rows[-1][4])
                if chars > BATCH_CHARS:
                    yield _batch(rows)
                    rows, chars = [], 0
            if rows:
                yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def score_links(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How common the links of each document are in the whole corpus.

    Rows (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256), one per row of ``docs``. A pair of ids counts how many
    links of the corpus have it; ``n_best`` are the document's links whose
    pair is the most common of its B token, and ``count_sum`` adds up all
    their counts.

    Links are stored once and read for the counts and the scores. The few
    pairs that make up most links are joined by broadcast: by definition they
    are at most ``COMMON_PAIRS``. All others are too rare to crowd a task.
    """
    tables = SharedTables(docs.sparkSession)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    texts = align_texts(docs, byte_level, pieces).select("doc_id", "n_a", "n_b", "n_groups", digest, "links", "times")
    texts = tables.keep("aligned", texts.withColumn("row", F.monotonically_increasing_id()))
    links = texts.select("row", F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("times"))))
    pairs = links.groupBy("link").agg(F.sum("times").alias("count"))
    pairs = tables.keep("pairs", pairs.withColumn("b", F.col("link").bitwiseAND(0xFFFFFFFF)))
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = tables.keep("counts", pairs.join(highest, "b").select("link", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    total = pairs.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") * COMMON_PAIRS >= total
    common = F.broadcast(pairs.where(is_common))
    score = [F.sum(F.col("times") * F.col(c)).alias(c) for c in ("best", "count")]
    rare = links.join(common.select("link"), "link", "left_anti").join(pairs.where(~is_common), "link")
    scores = links.join(common, "link").groupBy("row").agg(*score).unionByName(rare.groupBy("row").agg(*score))
    scores = scores.groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    scored = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return texts.join(scores, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), *scored, "groups_sha256")
