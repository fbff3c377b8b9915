"""Column expressions that turn raw load text into typed values.

All are built-in Spark expressions, so they run inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow import schemas as S

# \z is the very end of the text; $ would also match before a final line break.
# Whole text month/day/year: one or two digit month and day, four digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# A price after '$' and ',' are removed: digits, optionally '.' and one or two digits.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
# A zip code that lost leading zeros or kept them: one to five ASCII digits.
ZIP_PATTERN = r"^[0-9]{1,5}\z"


def clean_date(text: Column) -> Column:
    """Parse month/day/year text into a date; anything else gives NULL.

    The calendar check (month lengths, leap years) is the parser's strict
    mode: ``2/30/1990`` and ``2/29/1900`` give NULL.
    """
    return F.when(
        text.rlike(DATE_PATTERN), F.try_to_date(text, "M/d/yyyy")
    )


def blank_to_null(text: Column) -> Column:
    """NULL for NULL, empty or all-space text; otherwise the text untouched."""
    return F.when(F.rtrim(text) != F.lit(""), text)


def _price_digits(text: Column) -> Column:
    return F.translate(text, "$,", "")


def price_valid(text: Column) -> Column:
    """True when the text is NULL, empty after cleaning, or a price below 10,000."""
    digits = _price_digits(text)
    value = F.regexp_replace(digits, r"^0+(?=[0-9])", "").try_cast("decimal(38,2)")
    return (
        text.isNull()
        | (digits == F.lit(""))
        | (
            digits.rlike(PRICE_PATTERN)
            & value.isNotNull()
            & (value < F.lit(S.PRICE_CEILING))
        )
    )


def clean_price(text: Column) -> Column:
    """Price text such as ``$1,200.00`` as decimal(6,2); NULL if empty or invalid."""
    digits = _price_digits(text)
    value = F.regexp_replace(digits, r"^0+(?=[0-9])", "").try_cast("decimal(38,2)")
    return F.when(
        (digits != F.lit("")) & price_valid(text), value.cast(S.PRICE)
    )


def zip_valid(text: Column) -> Column:
    """True when the zip is NULL, empty, or one to five ASCII digits."""
    return text.isNull() | (text == F.lit("")) | text.rlike(ZIP_PATTERN)


def clean_zip(text: Column) -> Column:
    """One to five digits left-padded to five; NULL otherwise (never cut)."""
    return F.when(text.rlike(ZIP_PATTERN), F.lpad(text, 5, "0"))


def too_long(text: Column, limit: int) -> Column:
    """True when the text has more than ``limit`` characters; NULL never fails."""
    return F.coalesce(F.length(text) > F.lit(limit), F.lit(False))
