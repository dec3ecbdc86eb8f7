"""Find passwords, keys and tokens in texts, with built-in functions only.

Rules find what has a telling name or form. Beyond that, two Markov models of
neighbouring characters, one of random strings and one of ordinary words and
identifiers, are compared on every long run of letters and digits.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import let, totals_before


class Rule(NamedTuple):
    """A match counts if this group of the pattern has at least so many characters."""

    kind: str
    pattern: str
    group: int
    least: int


# A greedy run of at least so many characters is the same as a run that is then measured, but fails sooner.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: The kind of a span that only the models find.
RANDOM = "random"
KINDS = (*(rule.kind for rule in RULES), RANDOM)

#: Characters that runs consist of; the models know each pair of them.
CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
_RUN = f"[{CHARACTERS}]"
#: Runs of at least so many characters are judged.
LEAST_RUN = 16
#: How many times likelier a run must be as a random string than as an ordinary one.
LEAST_RATIO = 1e6
#: About so many documents give the samples, or all if there are fewer.
SAMPLED_TEXTS = 2000
#: What the count of each pair of characters begins with.
PRIOR_COUNT = 0.5

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, rule: Rule) -> tuple[Column, Column]:
    """The lengths of what lies between a rule's matches, and the matches as (whole, length if it counts, else 0)."""
    found = [F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)) for group in (0, rule.group)]
    return F.split(text, rule.pattern, -1), F.zip_with(*found, lambda whole, part: F.struct(whole.alias("text"), (F.length(part) >= rule.least).alias("counts")))


def spans(text: Column, rule: Rule) -> Column:
    """Where the rule's matches lie in a text, leftmost first and without overlaps, as (start, kind, end) in code points."""

    def placed(between: Column, found: Column) -> Column:
        gaps = F.slice(F.transform(between, F.length), F.lit(1), F.size(found))
        starts = totals_before(F.zip_with(gaps, found, lambda gap, match: gap + F.length(match["text"])))
        places = F.zip_with(F.arrays_zip(gaps.alias("gap"), starts.alias("before")), found, lambda at, match: F.struct(
            (at["gap"] + at["before"]).cast("int").alias("start"), F.lit(KINDS.index(rule.kind)).alias("kind"),
            (at["gap"] + at["before"] + F.length(match["text"])).cast("int").alias("end"), match["counts"].alias("counts")))
        return F.filter(places, lambda x: x["counts"])

    some = let(F.struct(*(c.alias(name) for c, name in zip(_matches(text, rule), ("between", "found")))), lambda m: placed(m["between"], m["found"]))
    some = F.transform(some, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return F.when(text.rlike(rule.pattern), some.cast(SPANS)).otherwise(F.array().cast(SPANS))


def without_matches(text: Column, rule: Rule) -> Column:
    """The text with spaces in place of the rule's matches, so that all other characters keep their places."""

    def blanked(between: Column, found: Column) -> Column:
        blanks = F.transform(found, lambda x: F.when(x["counts"], F.repeat(F.lit(" "), F.length(x["text"]))).otherwise(x["text"]))
        return F.array_join(F.zip_with(between, blanks, lambda gap, blank: F.concat(gap, F.coalesce(blank, F.lit("")))), "")

    return let(F.struct(*(c.alias(name) for c, name in zip(_matches(text, rule), ("between", "found")))), lambda m: blanked(m["between"], m["found"]))


def ruled_texts(docs: DataFrame) -> DataFrame:
    """Each text, what the rules find in it, and the rest of it in its old place. Only texts with matches are rewritten."""
    found = docs.withColumn("ruled", F.concat(*(spans(F.col("text"), rule) for rule in RULES)))
    return found.withColumn("rest", F.when(F.size("ruled") == 0, F.col("text")).otherwise(reduce(without_matches, RULES, F.col("text"))))


def _pairs(run: Column) -> Column:
    """A number for each pair of neighbouring characters; others than ``CHARACTERS`` count as one."""
    codes = F.transform(F.split(run, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(CHARACTERS), c)))
    size = len(CHARACTERS) + 1
    return let(codes, lambda x: F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x)), lambda a, b: a * size + b))


def labelled_samples(docs: DataFrame, texts: int = SAMPLED_TEXTS) -> DataFrame:
    """Rows (value, random) to train on, from about ``texts`` of the documents, chosen by a hash.

    Random strings are what the rules find, and digests of the texts in
    common encodings. Ordinary ones are the words, names and numbers in the
    rest of the texts.
    """
    share = min(1.0, texts / max(1, docs.count()))
    text = F.coalesce("text", F.lit(""))
    chosen = docs.select(text.alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    found = [F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) for rule in RULES if rule.group == 0]
    digest = F.sha2("text", 256)
    encoded = F.array(digest, F.upper(digest), F.base64(F.unhex(digest)), F.base64(F.unhex(F.sha2(digest, 512))))
    ordinary = F.regexp_extract_all("rest", F.lit(_RUN + "{4,}"), F.lit(0))
    samples = [F.transform(values, lambda x: F.struct(x.alias("value"), F.lit(label).alias("random")))
               for values, label in ((F.concat(*found, encoded), True), (ordinary, False))]
    return ruled_texts(chosen).select(F.inline(F.concat(*samples)))


def train(samples: DataFrame) -> list[float]:
    """The log of how much likelier each pair of characters is in random strings, given its first one.

    ``samples`` has rows (value, random). Spark counts the pairs; the driver
    gets one count for each pair and label at most. Without samples of both
    labels, no run is likelier to be random.
    """
    size = len(CHARACTERS) + 1
    counts = {True: [[PRIOR_COUNT] * size for _ in range(size)], False: [[PRIOR_COUNT] * size for _ in range(size)]}
    pairs = samples.where("value is not null and random is not null").select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    for random, pair, times in pairs.groupBy("random", "pair").count().collect():
        counts[random][pair // size][pair % size] += times
    if any(sum(map(sum, table)) == PRIOR_COUNT * size * size for table in counts.values()):
        return [0.0] * (size * size)
    share = lambda row, k: row[k] / sum(row)
    return [math.log(share(a, k) / share(b, k)) for a, b in zip(counts[True], counts[False], strict=True) for k in range(size)]


def likelihood_ratio(run: Column, model: Sequence[float]) -> Column:
    """The log of how much likelier a string is as a random than as an ordinary one."""
    ratios = F.split(F.lit(" ".join(f"{x:.4f}" for x in model)), " ").cast("array<double>")
    return F.aggregate(_pairs(run), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))


def find_secrets(docs: DataFrame, model: Sequence[float]) -> DataFrame:
    """Rows (doc_id, spans), one per row of ``docs`` (doc_id, text), with ``spans`` by start and then by kind.

    A span is (start, kind, end) in code points, the end exclusive; kinds are
    places in ``KINDS``. Spans of different rules can overlap. Random runs lie
    outside of what rules find. A null text is empty. Other columns are ignored.
    """
    texts, rest = ruled_texts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))), F.col("rest")
    run = Rule(RANDOM, f"{_RUN}{{{LEAST_RUN},}}", 0, LEAST_RUN)
    random = F.filter(spans(rest, run), lambda x: likelihood_ratio(F.substring(rest, x["start"] + 1, x["end"] - x["start"]), model) >= math.log(LEAST_RATIO))
    return texts.select("doc_id", F.array_sort(F.concat("ruled", random)).alias("spans"))


def secrets_report(docs: DataFrame) -> DataFrame:
    """Secrets of each document, by models trained on a sample of ``docs``.

    Rows (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random).
    ``spans`` are written ``kind:start:end`` and joined by commas;
    ``base_sha256`` is the hash of those that rules find.
    """
    found = find_secrets(docs, train(labelled_samples(docs)))
    named = lambda some: F.array_join(F.transform(some, lambda x: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), x["kind"]), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    ruled = F.filter("spans", lambda x: x["kind"] < KINDS.index(RANDOM))
    return found.select("doc_id", *(count(rule.kind) for rule in RULES), F.sha2(named(ruled), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"), count(RANDOM))
