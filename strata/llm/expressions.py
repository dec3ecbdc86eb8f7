"""Small helpers for nested column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def totals_before(values: Column) -> Column:
    """For each number of an array, the sum of all before it.

    Sums of stretches of about the square root of the array's size keep the
    work for very long arrays low.
    """

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)

    def by_stretches(x: Column, n: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), F.floor(F.size(x) / n).cast("int")), lambda k: total(F.slice(x, k * n + 1, n)))
        before = let(sums, lambda s: F.transform(s, lambda _, k: total(F.slice(s, F.lit(1), k))))
        return let(before, lambda b: F.transform(x, lambda _, i: F.get(b, F.floor(i / n).cast("int")) + total(F.slice(x, i - i % n + 1, i % n))))

    return let(values, lambda x: let(F.greatest(F.ceil(F.sqrt(F.size(x))).cast("int"), F.lit(1)), lambda n: by_stretches(x, n)))
