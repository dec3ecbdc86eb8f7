"""Column expressions for text cleansing and key comparison.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

CR = "\r"
LF = "\n"
TAB = "\t"
NBSP = " "

# Code tables of the cleansing rules: raw code (after trimming and
# upper-casing) to its business value.
GENDER_CODES = {"F": "Female", "M": "Male"}
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Spellings accepted by the ERP gender rule, and the country codes the
# location rule standardises.
ERP_GENDER_SPELLINGS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_norm(c: str | Column) -> Column:
    """Comparison form of a text key: upper-cased, trailing spaces ignored.

    Joins and key checks compare on this form and output the original value,
    which gives case-insensitive, trailing-blank-insensitive equality.
    """
    return F.upper(F.rtrim(col(c)))


def trim_spaces(c: str | Column) -> Column:
    """Removes leading and trailing space characters only (not TAB, CR, NBSP)."""
    return F.trim(col(c))


def delete_chars(c: str | Column, chars: str) -> Column:
    """Deletes every occurrence of each character of ``chars``."""
    return F.translate(col(c), chars, "")


def decode(c: Column, mapping: Mapping[str, str], default: str | Column | None = NOT_AVAILABLE) -> Column:
    """Maps ``c`` through ``mapping``; anything else (NULL too) gives ``default``."""
    out = None
    for code, value in mapping.items():
        out = F.when(c == F.lit(code), F.lit(value)) if out is None else out.when(c == F.lit(code), F.lit(value))
    if default is None:
        return out
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def decode_code(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Trims spaces, upper-cases and decodes a one-letter code; unknown codes give 'n/a'."""
    return decode(F.upper(trim_spaces(c)), mapping)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Removes one leading ``prefix``, compared case-insensitively; no trimming."""
    c = col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == prefix.upper(), F.substring(c, n + 1, 2**31 - 1)).otherwise(c)


def normalize_erp_gender(c: str | Column) -> Column:
    """ERP gender: trim spaces, then delete CR, LF and NBSP (TAB stays), then decode.

    F/FEMALE give Female and M/MALE give Male, compared upper-cased with
    trailing spaces ignored; anything else, NULL and blank included, is 'n/a'.
    """
    cleaned = delete_chars(trim_spaces(c), CR + LF + NBSP)
    return decode(key_norm(cleaned), ERP_GENDER_SPELLINGS)


def country_match_key(c: str | Column) -> Column:
    """Matching form of a country: TAB, LF, CR, NBSP deleted, upper-cased,
    trailing spaces ignored and leading spaces kept."""
    return key_norm(delete_chars(c, TAB + LF + CR + NBSP))


def normalize_country(c: str | Column) -> Column:
    """Standardised country name.

    Codes DE, US and USA map to country names. Any other value keeps its text
    with NBSP deleted and outer spaces trimmed (CR or TAB may remain); NULL or
    blank gives 'n/a'.
    """
    fallback = trim_spaces(delete_chars(c, NBSP))
    return decode(
        country_match_key(c),
        COUNTRY_CODES,
        F.when(fallback.isNull() | (fallback == ""), F.lit(NOT_AVAILABLE)).otherwise(fallback),
    )


def bracketed_clean_country(c: str | Column) -> Column:
    """'[' + value with TAB, LF, CR, NBSP deleted and spaces trimmed + ']'; NULL stays NULL."""
    return F.concat(F.lit("["), trim_spaces(delete_chars(c, TAB + LF + CR + NBSP)), F.lit("]"))


def prefer_source(primary: str | Column, fallback: str | Column, sentinel: str = NOT_AVAILABLE) -> Column:
    """``primary`` unless it is NULL or the sentinel, then ``fallback``, then the sentinel."""
    return F.coalesce(F.nullif(col(primary), F.lit(sentinel)), col(fallback), F.lit(sentinel))


def has_outer_spaces(c: str | Column) -> Column:
    """True when a non-NULL value differs from itself with outer spaces removed."""
    c = col(c)
    return c.isNotNull() & (c != trim_spaces(c))
