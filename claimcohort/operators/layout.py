"""How each feed spells the shared fields: patient key, claim date, provider.

The three feeds carry the same facts in different shapes. These helpers turn
each feed's columns into the shared names, following the options.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimcohort.functions import clean_code, not_null_text, parse_iso_date, patient_key
from claimcohort.options import DEFAULT, StudyOptions

WIDE = "wide"
HEADER = "header"
NORMALIZED = "normalized"


def wide_patient_id(opts: StudyOptions = DEFAULT) -> Column:
    """Trimmed ``patient_suffix`` followed by trimmed ``member_adr_zip``."""
    return patient_key(["patient_suffix"], "member_adr_zip", trim_token=True, trim_zip=True)


def header_patient_id(opts: StudyOptions = DEFAULT) -> Column:
    """``patientsuffix`` followed by ``patientzipcode``, untrimmed unless asked."""
    t = opts.trim_all_keys
    return patient_key(["patientsuffix"], "patientzipcode", trim_token=t, trim_zip=t)


def normalized_patient_id(opts: StudyOptions = DEFAULT) -> Column:
    """First non-NULL of key1, key2, key3 followed by trimmed ``zip3``."""
    return patient_key(
        ["key1", "key2", "key3"], "zip3", trim_token=opts.trim_all_keys, trim_zip=True
    )


def wide_claim_date() -> Column:
    return F.coalesce("statement_from", "admission_date", "statement_to")


def wide_npi() -> Column:
    return F.coalesce("attending_pr_npi", "billing_pr_npi", "referring_pr_npi")


def header_npi() -> Column:
    return F.coalesce("renderingprovidernpi", "billingprovnpi", "referringprovnpi")


def header_claim_date(line_date: str = "servicefromdate", claim_date: str = "createdate") -> Column:
    """Calendar date of the line's service date, else of the claim's creation."""
    return F.to_date(F.coalesce(F.col(line_date), F.col(claim_date)))


def normalized_claim_date(
    candidates: tuple[str, ...] = ("servicestart", "line_processdate", "processdate"),
    opts: StudyOptions = DEFAULT,
) -> Column:
    """Claim date of a normalized claim line from its text date candidates.

    By default the first candidate that is present and not the text 'NULL'
    is chosen and then parsed, so malformed text gives NULL even when a later
    candidate is valid. With ``parse_each_date`` each is parsed on its own.
    """
    if opts.parse_each_date:
        return F.coalesce(*[parse_iso_date(c) for c in candidates])
    return parse_iso_date(F.coalesce(*[not_null_text(c) for c in candidates]))


def normalized_code(c: str | Column, opts: StudyOptions = DEFAULT) -> Column:
    """Normalized-feed code as stored in its history: trimmed and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    value = clean_code(c) if opts.normalize_all_codes else F.upper(F.trim(c))
    if opts.drop_null_text:
        value = F.nullif(value, F.lit("NULL"))
    return value


def slot_code(c: str | Column, opts: StudyOptions = DEFAULT) -> Column:
    """Code of a wide or header slot as it enters the event log."""
    c = F.col(c) if isinstance(c, str) else c
    return clean_code(c) if opts.normalize_all_codes else c


def match_value(c: str | Column, opts: StudyOptions = DEFAULT) -> Column:
    """Value of a wide or header slot compared with upper-cased list codes."""
    c = F.col(c) if isinstance(c, str) else c
    return clean_code(c) if opts.normalize_all_codes else F.upper(c)
