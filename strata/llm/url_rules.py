"""Judge URLs by nested rules for hosts and paths, in one sweep over sorted hosts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules that a task holds at once; more rules take more sweeps over the sorted URLs.
BLOCK_RULES = 200_000


class Rule(NamedTuple):
    """``host`` and its subdomains, if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Keep .com, but of example.com only www in English; drop Spanish and French pages of .net.
RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def canonical(host: str) -> str:
    """A host with its labels reversed; those of its subdomains begin with it and follow it in sorted order."""
    return ".".join(reversed(host.split("."))) + "."


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null URL or one without "://"; the host has A-Z in lower case."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


class Sweep:
    """The rules that hold at the current host of a sorted sequence of hosts.

    The stack holds the rules' hosts that the current one lies within, the
    widest first. A sweep can begin anywhere in the order.
    """

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.paths: dict[str, dict[str, Rule]] = {}
        for rule in rules:
            self.paths.setdefault(canonical(rule.host), {}).setdefault(rule.path, rule)
        self.hosts = sorted(self.paths)
        self.ahead, self.stack = None, []

    def _begin(self, key: str) -> None:
        ends = [i + 1 for i, c in enumerate(key) if c == "."]
        self.stack = [key[:e] for e in ends if (at := bisect_left(self.hosts, key[:e])) < len(self.hosts) and self.hosts[at] == key[:e]]
        self.ahead = bisect_right(self.hosts, key)

    def at(self, key: str, path: str) -> Rule | None:
        """The longest rule for a URL whose canonical host is ``key``: the narrowest host, then the longest path."""
        if self.ahead is None:
            self._begin(key)
        while self.ahead < len(self.hosts) and self.hosts[self.ahead] <= key:
            self._leave(self.hosts[self.ahead])
            self.stack.append(self.hosts[self.ahead])
            self.ahead += 1
        self._leave(key)
        for host in reversed(self.stack):
            fitting = [p for p in self._starts(host, path) if p in self.paths[host]]
            if fitting:
                return self.paths[host][fitting[0]]
        return None

    def _leave(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1]):
            self.stack.pop()

    def _starts(self, host: str, path: str) -> Iterator[str]:
        return (path[:n] for n in sorted({len(p) for p in self.paths[host]}, reverse=True) if n <= len(path))


def _sweeping(block):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = Sweep(block.value)
        for batch in batches:
            rows = batch.to_pydict()
            for k, (key, path) in enumerate(zip(rows["key"], rows["path"], strict=True)):
                found = rules.at(key, path)
                if found and (len(found.host), len(found.path)) > (rows["host_length"][k], rows["path_length"][k]):
                    rows["rule"][k], rows["verdict"][k] = found.host + found.path, found.verdict
                    rows["host_length"][k], rows["path_length"][k] = len(found.host), len(found.path)
            yield pa.RecordBatch.from_pydict(rows, schema=batch.schema)

    return sweep


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = RULES, default: str = "allow") -> DataFrame:
    """Rows (page_id, host, path, rule, verdict), one per row of ``pages`` (page_id, url).

    The longest rule that fits decides; where none does, ``rule`` is null and
    the verdict is ``default``. Of two equal rules the first counts. URLs are
    range-sorted by host and page, so that a hot host spreads over many tasks.
    Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.select(
        "*", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")).alias("key"),
        F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"),
        F.lit(-1).cast("long").alias("host_length"), F.lit(-1).cast("long").alias("path_length"),
    )
    rows = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key")
    for block in batched(rules, BLOCK_RULES):
        rows = rows.mapInArrow(_sweeping(pages.sparkSession.sparkContext.broadcast(block)), rows.schema)
    return rows.select("page_id", "host", "path", "rule", "verdict")
