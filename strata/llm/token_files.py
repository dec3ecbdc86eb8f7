"""Token ids of a corpus in files of Simple-8b words, in a given order."""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import simple8b
from strata.llm.shared import SharedTables
from strata.llm.worker import kept

#: The end of a document.
END = 2
#: Text that one row of a file covers; a longer document has a row of its own.
ROW_BYTES = 4 << 20
#: Text whose words are looked up together; a longer document is taken whole.
LOOKUP_BYTES = 8 << 20
#: Bytes of words and their ids that a Python worker remembers.
REMEMBERED_BYTES = 80 << 20
#: Pieces that the tokenizer's model gets in one call.
PIECES_AT_ONCE = 1000

#: Each file of the table is a range of the order, and each row a run of whole documents. ``ends`` are the documents' ends in
#: ids from the start of the row, ``blocks`` the blocks' beginnings in words, and ``words`` are little-endian.
FILE_SCHEMA = "file int, row int, doc_ids array<long>, ends array<long>, blocks array<int>, words binary"

# A space after another white space and before a third, or at the end, can be part of a longer token.
_WHITE = r"[\s\v\x1c-\x1f\x{85}\pZ]"
_INNER_SPACE = rf"{_WHITE} (?:{_WHITE}|\z)"

#: What byte-level BPE always takes apart: Latin letters, punctuation without apostrophes, and a line break between others.
PIECES = re.compile(r"""[A-Za-zÀ-ÖØ-öø-ɏ]+|[!-&(-/:-@\[-`{-~]+|(?<=\S)\n(?=\S)""")


class Letters(dict):
    """How the tokenizer spells each letter before it looks for pieces, by code point."""

    def __init__(self, split) -> None:
        super().__init__()
        self.split = split

    def __missing__(self, code: int) -> str:
        self[code] = self.split(chr(code))[0][0]
        return self[code]


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers; each word but the first stands after a space.

    The tokenizer must split text before every single space, as byte-level BPE
    does, so that a word and the space before it always get the same ids. New
    words are split into pieces, and each different piece is encoded once, as
    words mostly differ in what surrounds their letters. Known words are Arrow arrays, which take a fraction of the memory of Python
    objects and are looked up many at a time. The tokenizer itself encodes texts
    that contain one of its added tokens.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.split, self.model = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model
        self.letters = Letters(self.split)
        # The model spells a space as a letter, so a plain space can stand between pieces.
        self.pieces = Tokenizer(self.model)
        self.pieces.pre_tokenizer = CharDelimiterSplit(" ")
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The worker's encoder, with the words that it remembers."""
        return kept((cls, definition), lambda: cls(definition))

    def parts(self, word: str) -> list[str]:
        """The parts of a word after a space that the tokenizer encodes one by one."""
        pieces = PIECES.findall(word)
        if not word or sum(map(len, pieces)) != len(word):
            return [f" {word}"[begin:end] for _, (begin, end) in self.split(f" {word}")]
        pieces[0] = " " + pieces[0]
        return pieces

    def encoded(self, words: list[str]) -> list[bytes]:
        """Ids of words after a space."""
        split = [self.parts(word) for word in words]
        ids = dict.fromkeys(chain.from_iterable(split))
        for pieces in batched(list(ids), PIECES_AT_ONCE):
            found = self.pieces.encode(" ".join([piece.translate(self.letters) for piece in pieces]), add_special_tokens=False)
            packed = np.array(found.ids, "<u4").tobytes()
            ends = np.searchsorted(found.word_ids, np.arange(len(pieces) + 1)) * 4
            ids |= zip(pieces, [packed[a:b] for a, b in pairwise(ends.tolist())], strict=True)
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def lookup(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Ids of different words, each after a space."""
        places = pc.index_in(words, self.words)
        new = words.filter(places.is_null())
        ids = pa.concat_arrays([self.ids, pa.array(self.encoded(new.to_pylist()), pa.large_binary())])
        places = places.to_numpy(zero_copy_only=False)
        missing = np.isnan(places) if places.dtype.kind == "f" else np.zeros(len(places), bool)
        places = np.where(missing, len(self.words) + np.cumsum(missing) - 1, places).astype(np.int64)
        if self.words.nbytes + self.ids.nbytes < REMEMBERED_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, new]), ids
        return ids.take(pa.array(places))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text. A word that the texts repeat is looked up once for all of them."""
        texts = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(texts, _INNER_SPACE)
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        begins = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        # No space stands before the first word of a text, so its ids are its own.
        first = self.tokenizer.encode_batch_fast(pc.if_else(whole, texts, pc.list_element(split, 0)).to_pylist(), add_special_tokens=False)
        places = words.indices.to_numpy().copy()
        places[begins[:-1]] = np.arange(len(words.dictionary), len(words.dictionary) + len(texts))
        ids = pa.concat_arrays([self.lookup(words.dictionary), pa.array([struct.pack(f"<{len(e.ids)}I", *e.ids) for e in first], pa.large_binary())])
        _, ends, data = ids.take(pa.array(places)).buffers()
        ends, data = np.frombuffer(ends, np.int64)[begins].tolist(), memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in pairwise(ends)]


def _spans(size: list[int], begin: int, end: int, most: int) -> Iterator[tuple[int, int]]:
    """Cuts the texts from ``begin`` to ``end`` into runs of up to ``most`` bytes; ``size`` has the bytes before each text."""
    while begin < end:
        stop = min(end, max(begin + 1, bisect_right(size, size[begin] + most) - 1))
        yield begin, stop
        begin = stop


def _encoding(definition):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, row = Encoder.of(definition.value), TaskContext.get().partitionId(), 0
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            size = [0, *pc.cumulative_sum(pc.binary_length(batch.column("text")).cast(pa.int64())).to_pylist()]
            for first, last in _spans(size, 0, len(batch), LOOKUP_BYTES):
                encoded = encoder.encode(batch.column("text")[first:last].to_pylist())
                for begin, stop in _spans(size, first, last, ROW_BYTES):
                    ids = [x + end for x in encoded[begin - first : stop - first]]
                    words, blocks = simple8b.encode(np.frombuffer(b"".join(ids), "<u4").astype(np.uint64))
                    columns = [[file], [row], [batch.column("doc_id")[begin:stop].to_pylist()], [list(accumulate(len(x) // 4 for x in ids))], [blocks], [words.astype("<u8").tobytes()]]
                    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["file", "row", "doc_ids", "ends", "blocks", "words"])
                    row += 1

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Write the token ids of ``docs`` (doc_id, text) below ``path``, range-sorted by the columns or SQL expressions of ``order``.

    ``tokenizer`` is the file of a byte-level BPE tokenizer, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names. A null text is
    empty; every document ends with the id 2.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    keys = [F.expr(c).alias(f"order_{k}") for k, c in enumerate(order)]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *keys)
    keys = [f"order_{k}" for k in range(len(order))]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    rows.mapInArrow(_encoding(definition), FILE_SCHEMA).write.parquet(path)


def read_ids(doc_ids: list[int], ends: list[int], blocks: list[int], words: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Each document of a stored row with its token ids."""
    ids = simple8b.decode(np.frombuffer(words, "<u8"), np.array(blocks), ends[-1])
    for doc_id, begin, end in zip(doc_ids, [0, *ends[:-1]], ends, strict=True):
        yield doc_id, ids[begin:end]


def _summing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            file, number, doc_ids, ends, blocks, words = (batch.column(k)[row] for k in range(batch.num_columns))
            ends = ends.values.to_numpy()
            begins = np.append(0, ends[:-1])
            ids = memoryview(simple8b.decode(np.frombuffer(words.as_buffer(), "<u8"), blocks.values.to_numpy(), int(ends[-1])).astype("<u4").tobytes())
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
            same = [pa.repeat(x, len(ends)) for x in (file, number)]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values, *same, pa.array(begins), pa.array(ends - begins), pa.array(sums, pa.int64())],
                ["doc_id", "file", "row", "begin", "n_tokens", "ids_crc32"],
            )


def read_token_summary(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) of the files below ``path``, decoded in full.

    ``start`` is the number of ids of all documents before. The rows' totals
    are added up within each file, and the files' totals over all files.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.select("file", "row", F.element_at("ends", -1).alias("total"))
    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    of_file = totals.groupBy("file").agg(F.sum("total").alias("total"))
    of_file = of_file.select("file", F.coalesce(F.sum("total").over(earlier("file")), F.lit(0)).alias("before_file"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    of_row = totals.select("file", "row", F.coalesce(F.sum("total").over(within), F.lit(0)).alias("before_row"))
    docs = files.mapInArrow(_summing, "doc_id long, file int, row int, begin long, n_tokens long, ids_crc32 long")
    docs = docs.join(of_row, ["file", "row"]).join(of_file, "file")
    return docs.select("doc_id", (F.col("before_file") + F.col("before_row") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def token_round_trip(docs: DataFrame, tokenizer: str | None = None, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and read their summary back."""
    path = f"{SharedTables(docs.sparkSession).folder}/tokens"
    write_token_files(docs, path, tokenizer, order)
    return read_token_summary(docs.sparkSession, path)
