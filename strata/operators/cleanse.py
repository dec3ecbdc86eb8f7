"""DataFrame-level cleansing operators.

Each takes a DataFrame plus column names and returns a DataFrame. They are
narrow transformations (no shuffle) built from built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import amounts, dates, text


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Removes rows with a NULL in any business-key column."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.where(cond)


def split_composite_key(df: DataFrame, column: str, prefix_col: str, prefix_len: int = 5, rest_from: int = 7) -> DataFrame:
    """Splits a composite key by position, not by delimiter.

    ``prefix_col`` gets the first ``prefix_len`` characters with '-' replaced
    by '_'; ``column`` keeps characters ``rest_from`` onward ('' if shorter).
    """
    c = F.col(column)
    return df.withColumns({
        prefix_col: F.translate(F.substring(c, 1, prefix_len), "-", "_"),
        column: F.substring(c, rest_from, 2**31 - 1),
    })
