"""Order MinHash fingerprints, which follow edit distance, in Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.expressions import let
from strata.llm.shared import SharedTables, with_row_id

#: A fingerprint has one element for each bin that the k-mers' hashes fall into; this many bits of a hash name the bin.
BIN_BITS = 6
#: Words of a k-mer.
LENGTH = 2
#: Low bits of a packed k-mer that hold its place in the text.
PLACE_BITS = 26
_SPACES = " \t\n\x0b\x0c\r"


_PLACE, _HIGH = (1 << PLACE_BITS) - 1, ~((1 << PLACE_BITS) - 1)


def _hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit(_HIGH))


def _packed_kmer(hashed: Column, place: Column) -> Column:
    return _hash(hashed).bitwiseOR(place)


def _place(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit(_PLACE))


def _bin(kmer: Column) -> Column:
    return F.shiftrightunsigned(kmer, 64 - BIN_BITS)


def _repeats(kmers: Column, i: Column, x: Column) -> Column:
    """Whether the k-mer before it in the sorted array is the same."""
    return _hash(F.get(kmers, i - 1)).eqNullSafe(_hash(x))


def _numbered(again: Column) -> Column:
    """Hash each further occurrence of a k-mer with its number; the array is sorted."""
    begins = F.filter(F.transform(again, lambda x, i: F.when(~_repeats(again, i, x), i)), lambda i: i.isNotNull())

    def numbers(begins: Column) -> Column:
        return F.flatten(F.transform(begins, lambda b, k: F.sequence(F.lit(1), F.coalesce(F.get(begins, k + 1), F.size(again)) - b)))

    return let(let(begins, numbers), lambda n: F.transform(again, lambda x, i: _packed_kmer(F.xxhash64(_hash(x), F.get(n, i)), _place(x))))


def _smallest(kmers: Column) -> Column:
    """The two smallest k-mers of each bin of a sorted array."""
    return F.filter(kmers, lambda x, i: ~_bin(F.get(kmers, i - 2)).eqNullSafe(_bin(x)))


def _element(number: Column, x: Column, other: Column) -> Column:
    """The element of a bin: its number, and 16 bits of a hash of two k-mers in the order of the text."""
    one, two = _hash(x), _hash(other)
    both = F.when(_place(other) < _place(x), F.xxhash64(two, one)).otherwise(F.xxhash64(one, two))
    return number * (1 << 16) + both.bitwiseAND(F.lit(0xFFFF))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as elements separated by spaces; empty for a text without words.

    Each k-mer is packed as its hash and its place; further occurrences of a
    k-mer have hashes of their own. Sorting brings the k-mers of a bin
    together. The two smallest of each bin are put back into the order of the
    text and hashed together, so that an element changes when they change
    places. A bin with fewer than two takes the two smallest of the whole text
    in a hash order of its own. Only a text of a single k-mer has no pairs. An
    element is the bin, in two digits, and 16 bits of that hash.
    """
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACES)), r"[\x20\x09-\x0D]+")

    def sorted_kmers(words: Column) -> Column:
        kmers = F.transform(words, lambda w, i: _packed_kmer(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, LENGTH))), i.cast("long")))
        return F.sort_array(F.slice(kmers, 1, F.greatest(F.size(words) - (LENGTH - 1), F.lit(1))))

    def told_apart(kmers: Column) -> Column:
        again = F.filter(kmers, lambda x, i: _repeats(kmers, i, x))
        return F.struct(F.filter(kmers, lambda x, i: ~_repeats(kmers, i, x)).alias("first"), let(again, _numbered).alias("again"))

    def with_smallest(kmers: Column) -> Column:
        both = F.concat(_smallest(kmers["first"]), let(F.sort_array(kmers["again"]), _smallest))
        return F.struct(kmers["first"].alias("first"), kmers["again"].alias("again"), let(F.sort_array(both), _smallest).alias("smallest"))

    def elements(kmers: Column) -> Column:
        best = kmers["smallest"]
        paired = F.transform(best, lambda x, i: F.when(_bin(F.get(best, i - 1)) == _bin(x), _element(_bin(x), F.get(best, i - 1), x)))
        return let(F.filter(paired, lambda e: e.isNotNull()), lambda found: F.concat(found, others(kmers, found)))

    def others(kmers: Column, found: Column) -> Column:
        bins = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit((1 << BIN_BITS) - 1).cast("long")), F.transform(found, lambda e: F.shiftright(e, 16)))

        def filled(every: Column) -> Column:
            def own(number: Column) -> Column:
                order = F.sort_array(F.transform(every, lambda x: _packed_kmer(F.xxhash64(_hash(x), number), _place(x))))
                return let(order, lambda o: _element(number, F.get(o, F.lit(0)), F.get(o, F.lit(1))))

            return F.transform(bins, own)

        return F.when(F.size(found) == 1 << BIN_BITS, F.array().cast("array<bigint>")).otherwise(let(F.concat(kmers["first"], kmers["again"]), filled))

    def spelled(elements: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(elements), lambda e: F.substring(F.lower(F.hex(e + (1 << 24))), 2, 6)), " ")

    whole = spelled(let(let(let(let(words, sorted_kmers), told_apart), with_smallest), elements))
    return F.when(F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACES)) == "", F.lit("")).otherwise(whole)


def packed(fingerprint: Column) -> Column:
    """A fingerprint in half as many bytes, for shuffles."""
    return F.unhex(F.translate(fingerprint, " ", ""))


def unpacked(fingerprint: Column) -> Column:
    return F.rtrim(F.regexp_replace(F.lower(F.hex(fingerprint)), "(.{6})", "$1 "))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal elements among the bins that either fingerprint fills, from 0 to 1; two empty ones are equal."""

    def compared(both: Column) -> Column:
        left, right = both.left, both.right
        bins = F.size(F.array_union(F.transform(left, lambda e: F.substring(e, 1, 2)), F.transform(right, lambda e: F.substring(e, 1, 2))))
        return F.size(F.array_intersect(left, right)) / bins

    split = F.struct(F.split(one, " ").alias("left"), F.split(other, " ").alias("right"))
    return F.when(one == other, F.lit(1.0)).when((one == "") | (other == ""), F.lit(0.0)).otherwise(let(split, compared))


def with_next(docs: DataFrame, tables: SharedTables) -> DataFrame:
    """Rows (row_id, doc_id, next_id): the row_id of the following row by doc_id, and after the last one of the first.

    Null ids come last, and row_id orders rows that share a doc_id. Rows are
    range-sorted; each range finds its neighbours on its own, and its last row
    takes the first one of the next range.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_id")
    ids = tables.keep("ids", docs.repartitionByRange(F.col("doc_id").asc_nulls_last(), "row_id").select(place.alias("place"), F.spark_partition_id().alias("range")))
    firsts = ids.groupBy("range").agg(F.min("place").alias("first"))
    order = Window.orderBy("range")
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy())).alias("after"))
    following = F.lead("place").over(Window.partitionBy("range").orderBy("place"))
    ids = ids.withColumn("following", following).join(firsts, "range")
    return ids.select("place.row_id", "place.doc_id", F.coalesce("following", "after")["row_id"].alias("next_id"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each row of ``docs`` (doc_id, text), and its text after a large edit.

    The edit replaces the last half of the code points by as many from the
    start of the next document. Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (the likeness to
    the edited text and to the next document). A null text is empty. Rows with
    a null doc_id come last, and rows that share one follow each other in
    stored order; each gives one row. Other columns are ignored.
    """
    tables = SharedTables(docs.sparkSession)
    docs = with_row_id(docs).select("row_id", F.col("row.doc_id").cast("long").alias("doc_id"), F.coalesce("row.text", F.lit("")).alias("text"))
    pairs = tables.keep("pairs", with_next(docs.select("row_id", "doc_id"), tables))
    # Both joins read the same columns of this shuffle, so that Spark makes it once; doc_id comes with the pairs.
    marked = docs.select("row_id", "text", packed(fingerprint(F.col("text"))).alias("fingerprint")).repartition("row_id")
    after = marked.select(F.col("row_id").alias("next_id"), F.col("text").alias("next_text"), F.col("fingerprint").alias("next_fingerprint"))
    rows = marked.join(pairs, "row_id").join(after, "next_id")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
        *(unpacked(F.col(name)).alias(name) for name in ("fingerprint", "next_fingerprint")),
    )
    rows = rows.select("*", F.inline(F.array(let(F.col("edited"), lambda e: F.struct(F.sha2(e, 256).alias("edited_sha256"), fingerprint(e).alias("edited_fingerprint"))))))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
