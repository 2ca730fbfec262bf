"""Column helpers: patient keys, code cleanup, calendar arithmetic, text dates."""

from claimcohort.functions.columns import (
    ISO_DATE_FORMAT,
    NULL_TEXT,
    clean_code,
    is_blank,
    is_null_text,
    month_gap,
    not_null_text,
    parse_iso_date,
    patient_key,
    year_month,
)

__all__ = [
    "ISO_DATE_FORMAT",
    "NULL_TEXT",
    "clean_code",
    "is_blank",
    "is_null_text",
    "month_gap",
    "not_null_text",
    "parse_iso_date",
    "patient_key",
    "year_month",
]
