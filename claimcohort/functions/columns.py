"""Column expressions shared by every operator.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of text dates in the normalized feed: four-digit year, two-digit
# month, two-digit day, nothing else.
ISO_DATE_FORMAT = "yyyy-MM-dd"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Placeholder text that the normalized feed uses for a missing value.
NULL_TEXT = "NULL"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def patient_key(
    tokens: Sequence[str | Column],
    zip_part: str | Column,
    *,
    trim_token: bool,
    trim_zip: bool,
) -> Column:
    """First non-NULL token followed directly by the ZIP prefix.

    ``concat`` propagates NULL, so a missing token or ZIP gives a NULL key;
    there is deliberately no separator between the two parts.
    """
    token = F.coalesce(*[col(t) for t in tokens]) if len(tokens) > 1 else col(tokens[0])
    zip_col = col(zip_part)
    if trim_token:
        token = F.trim(token)
    if trim_zip:
        zip_col = F.trim(zip_col)
    return F.concat(token, zip_col)


def clean_code(c: str | Column) -> Column:
    """Code with surrounding spaces removed, upper-cased and every '.' removed."""
    return F.replace(F.upper(F.trim(col(c))), F.lit("."), F.lit(""))


def year_month(d: str | Column) -> Column:
    """``yyyymm`` integer of a date, e.g. 201702."""
    d = col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_gap(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``.

    31 Jan to 1 Feb is 1 and 1 Jan to 31 Jan is 0; NULL if either is NULL.
    """
    s, e = col(start), col(end)
    return (12 * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def parse_iso_date(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to DATE; anything else (including padding) is NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, ISO_DATE_FORMAT))


def not_null_text(c: str | Column) -> Column:
    """The value unless it is exactly the placeholder text 'NULL'."""
    return F.nullif(col(c), F.lit(NULL_TEXT))


def is_blank(c: str | Column) -> Column:
    """Non-NULL text that is empty or only spaces."""
    return F.trim(col(c)) == F.lit("")


def is_null_text(c: str | Column) -> Column:
    """Non-NULL text that reads 'null' in any case once trimmed."""
    return F.upper(F.trim(col(c))) == F.lit(NULL_TEXT)
