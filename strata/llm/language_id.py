"""Identify languages by the probability of a text under all of its segmentations into vocabulary pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.byte_words import byte_table, slices, span_hashes
from strata.llm.worker import kept

#: About so many texts of each language are used for training, or all if there are fewer.
TRAINING_TEXTS = 1000
#: What each piece's count begins with.
PRIOR_COUNT = 0.5
#: Bytes of words, and words times languages, that are scored together.
TOGETHER_BYTES, TOGETHER = 1 << 18, 1 << 14
#: Bytes of word scores that a Python worker remembers.
REMEMBERED_BYTES = 32 << 20
#: The prediction for a text without letters.
UNDETERMINED = "und"

WORD_BYTES = byte_table(r"[^\x20\x09-\x0D]")
_NO_LETTERS = regex.compile(r"\P{L}+")
# Keeps products of piece probabilities within the range of a double until the next rescaling; it is the same for all languages.
_PER_BYTE = 32.0
_RESCALED_EVERY = 16


class Vocabulary(NamedTuple):
    """Sorted hashes of the pieces, which include every single byte, and the length of the longest in bytes.

    ``begins`` tells which first 20 bits any piece's hash has, so that most
    other strings need no search.
    """

    pieces: np.ndarray
    longest: int
    begins: np.ndarray

    @classmethod
    def of(cls, pieces: set[bytes]) -> Vocabulary:
        names = sorted(pieces | {bytes([b]) for b in range(256)})
        ends = np.cumsum([len(p) for p in names])
        hashes = np.unique(span_hashes(np.frombuffer(b"".join(names), np.uint8))(np.append(0, ends[:-1]), ends))
        begins = np.zeros(1 << 20, bool)
        begins[hashes >> np.uint64(44)] = True
        return cls(hashes, max(map(len, names)), begins)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each piece from 1; 0 for what is none."""
        found = np.zeros(len(hashes), np.int32)
        some = np.flatnonzero(self.begins[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.pieces, hashes[some]), len(self.pieces) - 1)
        found[some] = np.where(self.pieces[at] == hashes[some], at + 1, 0)
        return found


class LanguageModel(NamedTuple):
    """``weights``: a row for each piece number, with its probability in each language."""

    languages: list[str]
    vocabulary: Vocabulary
    weights: np.ndarray


def public_vocabulary(path: str | None = None) -> Vocabulary:
    """The lower-case letter pieces of a SentencePiece model, by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    names = (model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size()))
    return Vocabulary.of({p.encode() for p in names if p == p.lower() and p.strip() and not _NO_LETTERS.search(p.strip())})


class Spelled(NamedTuple):
    """Words as lower-case letters after a space, ordered by length; words without letters are left out.

    ``of`` is the place of each word in the list that it comes from.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    of: np.ndarray

    def numbers(self, vocabulary: Vocabulary, length: int) -> np.ndarray:
        """For each place in the data: the piece of this length that begins there."""
        starts = np.arange(max(0, len(self.data) - length + 1))
        return vocabulary.number(span_hashes(self.data)(starts, starts + length))

    def blocks(self, most: int) -> Iterator[Spelled]:
        """The words in blocks of at most so many, and of bounded size; a longer word has a block of its own."""
        ends, begin = self.starts + self.lengths, 0
        while begin < len(self.of):
            first = self.starts[begin]
            stop = min(begin + most, max(begin + 1, int(np.searchsorted(ends, first + TOGETHER_BYTES, "right"))))
            own = slice(begin, stop)
            yield Spelled(self.data[first : ends[stop - 1]], self.starts[own] - first, self.lengths[own], self.of[own])
            begin = stop


def letters_of(words: list[bytes]) -> Spelled:
    spelled = ((_NO_LETTERS.sub("", word.decode("utf-8", "replace").lower()), k) for k, word in enumerate(words))
    spelled = sorted(((f" {letters}".encode(), k) for letters, k in spelled if letters), key=lambda x: len(x[0]))
    lengths = np.array([len(p) for p, _ in spelled], np.int64)
    data = np.frombuffer(b"".join(p for p, _ in spelled), np.uint8)
    return Spelled(data, np.cumsum(lengths) - lengths, lengths, np.array([k for _, k in spelled], np.int64))


def _forward(words: Spelled, model: LanguageModel) -> np.ndarray:
    """Log probabilities of a block's words.

    Only the prefixes that a piece can still start from are held: as many as
    the longest piece has bytes, whatever the length of a word.
    """
    longest = min(model.vocabulary.longest, int(words.lengths[-1]))
    pieces = [words.numbers(model.vocabulary, n + 1) for n in range(longest)]
    prefix = np.zeros((longest + 1, len(words.of), len(model.languages)))
    prefix[0] = 1
    scale, scores = np.zeros(prefix.shape[1:]), np.zeros(prefix.shape[1:])
    for end in range(1, int(words.lengths[-1]) + 1):
        going, over = np.searchsorted(words.lengths, (end, end + 1)).tolist()
        now = prefix[end % (longest + 1)]
        now[going:] = 0
        for n in range(1, min(end, longest) + 1):
            number = pieces[n - 1][words.starts[going:] + end - n]
            some = np.flatnonzero(number)
            if len(some):
                now[going + some] += prefix[(end - n) % (longest + 1), going + some] * model.weights[number[some]] * _PER_BYTE**n
        scores[going:over] = np.log(now[going:over]) + scale[going:over]
        if end % _RESCALED_EVERY == 0 and over < len(now):
            by = now[over:].copy()
            prefix[:, over:] /= by
            scale[over:] += np.log(by)
    return scores


def word_scores(words: list[bytes], model: LanguageModel) -> np.ndarray:
    """Log probabilities (words, languages), each summed over all segmentations; 0 for words without letters.

    The forward algorithm: a prefix is as probable as all shorter prefixes,
    each times the piece that leads from there to its end. Words of similar
    length advance together, the fewer the more languages there are.
    """
    scores = np.zeros((len(words), len(model.languages)))
    if model.languages:
        for block in letters_of(words).blocks(max(1, TOGETHER // len(model.languages))):
            scores[block.of] = _forward(block, model)
    return scores


def _counting(vocabulary, languages: list[str]):
    """How often each piece occurs in the words of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: Vocabulary = vocabulary.value
        counts = np.zeros((len(pieces.pieces) + 1, len(languages)))
        for batch in batches:
            place = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for words in slices(batch.column("text"), WORD_BYTES):
                _, first, same = np.unique(words.hashes(), return_index=True, return_inverse=True)
                language = np.repeat(place[words.texts.start : words.texts.stop], np.diff(words.first))
                times = np.bincount(same * len(languages) + language, minlength=len(first) * len(languages)).reshape(-1, len(languages))
                parts = letters_of(_spelled(words, first))
                word = np.repeat(parts.of, parts.lengths)
                left = np.repeat(parts.starts + parts.lengths, parts.lengths) - np.arange(len(parts.data))
                for n in range(1, pieces.longest + 1):
                    number = parts.numbers(pieces, n)
                    some = np.flatnonzero((number > 0) & (left[: len(number)] >= n))
                    for k in range(len(languages)):
                        counts[:, k] += np.bincount(number[some], times[word[some], k], len(counts))
        number, language = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(language), pa.array(counts[number, language])], ["piece", "language", "times"]
        )

    return count


def _spelled(words, places: np.ndarray) -> list[bytes]:
    data = words.data.tobytes()
    return [data[a:b] for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist(), strict=True)]


def train(labelled: DataFrame, vocabulary: Vocabulary | None = None, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from the rows of ``labelled`` (doc_id, text, lang) that have both a text and a language.

    A piece's probability is its share of all occurrences of pieces in the
    language. A hash of doc_id picks about ``texts`` rows of each language.
    Spark adds up the counts; the driver receives one for each piece and
    language at most.
    """
    vocabulary = vocabulary or public_vocabulary()
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string")).where("text is not null and lang is not null")
    rows = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    weights = np.zeros((len(vocabulary.pieces) + 1, len(languages)))
    if not languages:
        return LanguageModel(languages, vocabulary, weights)
    share = F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, texts / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.try_element_at(share, "lang") * 1_000_000)
    shared = labelled.sparkSession.sparkContext.broadcast(vocabulary)
    counts = chosen.select("text", "lang").mapInArrow(_counting(shared, languages), "piece long, language long, times double")
    for piece, language, times in counts.groupBy("piece", "language").agg(F.sum("times")).toLocalIterator():
        weights[piece, language] = times
    weights[1:] += PRIOR_COUNT
    return LanguageModel(languages, vocabulary, weights / weights.sum(0))


class Scorer:
    """Scores words, and remembers them by their hashes."""

    @classmethod
    def of(cls, model: LanguageModel) -> Scorer:
        """The worker's scorer for this model, with the words that it remembers."""
        return kept((cls, id(model)), lambda: cls(model))

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.hashes = np.zeros(0, np.uint64)
        self.scores = np.zeros((0, len(model.languages)))

    def texts(self, words) -> np.ndarray:
        """Log probabilities (texts, languages); 0 for texts without letters."""
        hashes, first, same = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        scores = np.zeros((len(hashes), len(self.model.languages)))
        scores[known] = self.scores[at[known]]
        scores[~known] = word_scores(_spelled(words, first[~known]), self.model)
        if self.hashes.nbytes + self.scores.nbytes < REMEMBERED_BYTES and not known.all():
            place = np.searchsorted(self.hashes, hashes[~known])
            self.hashes = np.insert(self.hashes, place, hashes[~known])
            self.scores = np.insert(self.scores, place, scores[~known], axis=0)
        total = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores[same], axis=0)))
        return total[words.first[1:]] - total[words.first[:-1]]

    def best(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of each text's most probable language, or the number of languages if there is none, and its probability."""
        none = len(self.model.languages)
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for words in slices(texts, WORD_BYTES):
            logs = self.texts(words)
            some = logs.any(1)
            share = np.exp(logs - logs.max(1, keepdims=True)) if none else np.ones((len(logs), 1))
            best.append(np.where(some, share.argmax(1), none))
            score.append(np.where(some, 1 / share.sum(1), 0.0))
        return np.concatenate(best), np.concatenate(score)


def _predicting(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer.of(model.value)
        names = pa.array([*model.value.languages, UNDETERMINED], pa.string())
        for batch in batches:
            best, score = scorer.best(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows (doc_id, lang_pred, score), one per document of ``docs`` (doc_id, text).

    ``score`` is the probability of the predicted language if all are equally
    common. A null text and one without letters are "und" with score 0, as is
    every text if the model has learned no language. Only letters count, in
    lower case. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_predicting(shared), "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages with at least this probability."""
    shared, column, none = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text"), len(model.languages)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer.of(shared.value)
        for batch in batches:
            best, score = scorer.best(batch.column(column))
            yield batch.filter(pa.array((best < none) & (score >= least_score)))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the quarter that is never used for training."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Train on three quarters of the labelled documents, then predict all: (doc_id, held_out, lang_pred, score)."""
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
