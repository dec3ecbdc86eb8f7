"""Remove multi-line passages that documents share, in Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import let
from strata.llm.shared import SharedTables

#: Low bits of the rolling hash that are all zero where a chunk begins: one line in four.
CUT_BITS = 2


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column) -> Column:
    """A hash of each line, whose lowest bit tells blank lines."""
    return F.transform(_lines(text), lambda line: F.shiftleft(F.xxhash64(line), 1).bitwiseOR((F.trim(line) == "").cast("long")))


def _is_blank(line_hash: Column) -> Column:
    return line_hash.bitwiseAND(1) == 1


def line_chunks(hashes: Column) -> Column:
    """Chunks of two or more lines that are not all blank: an array of (hash, begin, size), in lines from 0.

    A chunk begins where the hash of the two lines before it says so. An
    insertion therefore moves no boundary but those next to it, and equal
    passages are cut alike wherever they stand.
    """

    def chunks(begins: Column) -> Column:
        sized = F.transform(begins, lambda b, k: F.struct(b.alias("begin"), (F.coalesce(F.get(begins, k + 1), F.size(hashes)) - b).alias("size")))
        sized = F.transform(F.filter(sized, lambda c: c["size"] > 1), lambda c: F.struct(c["begin"].alias("begin"), F.slice(hashes, c["begin"] + 1, c["size"]).alias("of")))
        some = F.filter(sized, lambda c: F.exists(c["of"], lambda h: ~_is_blank(h)))
        return F.transform(some, lambda c: F.struct(F.xxhash64(F.lit("chunk"), c["of"]).alias("hash"), c["begin"].alias("begin"), F.size(c["of"]).alias("size")))

    rolling = lambda i: F.xxhash64(F.get(hashes, i - 2), F.get(hashes, i - 1))
    begins = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: (i == 0) | (rolling(i).bitwiseAND((1 << CUT_BITS) - 1) == 0))
    return let(begins, chunks)


def line_pairs(hashes: Column, known: Column) -> Column:
    """Each two neighbouring lines that are not both blank, like ``line_chunks``, but for those that begin at the lines ``known``."""
    begins = F.filter(F.array_except(F.sequence(F.lit(0), F.size(hashes) - 1), known), lambda i: i < F.size(hashes) - 1)
    some = F.filter(begins, lambda i: ~_is_blank(F.get(hashes, i)) | ~_is_blank(F.get(hashes, i + 1)))
    return F.transform(some, lambda i: F.struct(F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1)).alias("hash"), i.alias("begin"), F.lit(2).alias("size")))


def _repeated(found: DataFrame) -> DataFrame:
    """The rows of ``found`` (doc_id, hash, begin, size) whose hash occurs again; ``stays`` marks the first of each."""
    place = F.struct("doc_id", "begin")
    again = found.groupBy("hash").agg(F.count("*").alias("times"), F.min(place).alias("first")).where("times > 1")
    # In a run of equal lines, the pair after the one that stays shares a line with it.
    overlaps = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("begin") > F.col("first.begin")) & (F.col("begin") < F.col("first.begin") + F.col("size"))
    return found.join(again, "hash").where(~overlaps).select("doc_id", "hash", "begin", "size", (place == F.col("first")).alias("stays"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, n_lines, n_removed), one per document of ``docs`` (doc_id, text).

    A passage is a run of two or more lines; blank lines alone are none. A
    passage goes where a document with a smaller doc_id, or the same text
    further up, has it. What is removed is thus always there in an earlier
    place, except for parts of it that are still earlier elsewhere: every line
    stays somewhere. A line that occurs again between other neighbours stays. A
    null text becomes empty. ``doc_id`` must be unique; other columns are
    ignored.

    Texts are cut into content-defined chunks of lines, and chunks that occur
    again are found first. Repeated passages also begin and end inside chunks,
    or are too short to hold one. So every two neighbouring lines outside the
    copies are looked up as well. Hashes decide which passages are candidates;
    only those whose bytes equal the ones that stay are removed. Counts are
    aggregated before the shuffle.
    """
    tables = SharedTables(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    hashes = tables.keep("hashes", docs.select("doc_id", line_hashes(F.col("text")).alias("hashes")))
    chunks = tables.keep("chunks", _repeated(hashes.select("doc_id", F.inline(line_chunks(F.col("hashes"))))))
    inside = F.flatten(F.collect_list(F.sequence(F.col("begin"), F.col("begin") + F.col("size") - 2)))
    copied = chunks.where("not stays").groupBy("doc_id").agg(inside.alias("known"))
    known = F.coalesce("known", F.array().cast("array<int>"))
    pairs = tables.keep("pairs", hashes.join(copied, "doc_id", "left").select("doc_id", F.inline(line_pairs(F.col("hashes"), known))))
    spans = chunks.unionByName(_repeated(pairs)).select("doc_id", F.struct("hash", "begin", "size", "stays").alias("span"))
    spans = spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    by_id = docs.repartition("doc_id")

    def passages(lines: Column) -> Column:
        return F.transform("spans", lambda s: F.struct(s["hash"], s["begin"], s["size"], s["stays"], F.array_join(F.slice(lines, s["begin"] + 1, s["size"]), "\n").alias("passage")))

    passage = tables.keep("passages", by_id.join(spans, "doc_id").select("doc_id", F.inline(let(_lines(F.col("text")), passages))))
    staying = passage.where("stays").select("hash", F.col("passage").alias("kept"))
    gone = passage.where("not stays").join(staying, "hash").where("passage = kept")
    gone = gone.groupBy("doc_id").agg(F.flatten(F.collect_list(F.sequence(F.col("begin"), F.col("begin") + F.col("size") - 1))).alias("gone"))

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("gone", F.array().cast("array<int>")))
        return F.struct(
            F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n").alias("text"),
            F.size(lines).alias("n_lines"), (F.size(lines) - F.size(left)).alias("n_removed"),
        )

    return by_id.join(gone, "doc_id", "left").select("doc_id", F.inline(F.array(let(_lines(F.col("text")), rest))))
