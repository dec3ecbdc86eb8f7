"""Repair rules for a sales line's amount and unit price.

Both rules read the raw amount, quantity and price, so they must be applied
in one projection: repairing the amount first and deriving the price from the
repaired value gives a different answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col


def _as_int(c: Column) -> Column:
    """A long value as int, NULL when it does not fit."""
    return c.try_cast("int")


def repaired_amount(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """quantity x |price| when the amount is NULL, not positive or inconsistent;
    otherwise the amount. A comparison with NULL is not true, so a positive
    amount survives a NULL quantity or price."""
    a = col(amount)
    expected = col(quantity).cast("long") * F.abs(col(price).cast("long"))
    bad = a.isNull() | (a <= 0) | (a != expected)
    return F.when(bad, _as_int(expected)).otherwise(a)


def derived_price(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """The raw amount divided by quantity, truncated toward zero, when the price
    is NULL or not positive (NULL when quantity is 0 or NULL); otherwise the price."""
    p = col(price)
    q = col(quantity).cast("long")
    a = col(amount).cast("long")
    # a % q takes the sign of a, so (a - a % q) is an exact multiple of q and
    # the quotient is the truncated one, exactly.
    truncated = F.when(q != 0, ((a - a % q) / q).cast("long"))
    return F.when(p.isNull() | (p <= 0), _as_int(truncated)).otherwise(p)
