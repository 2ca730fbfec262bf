"""Pulling the claim history of cohort patients from each feed.

Each pull is a left-semi join of the feed on the computed patient key, so a
cohort patient brings every claim, whatever its codes, and a NULL key never
matches. The cohort, one short row per patient, is the side held in memory,
and claims stream past it. They are not sorted, because a patient key that
holds a large share of the rows (the placeholder patient) would fill the
memory of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.operators.layout import (
    header_claim_date,
    header_npi,
    header_patient_id,
    normalized_claim_date,
    normalized_code,
    normalized_patient_id,
    wide_claim_date,
    wide_npi,
    wide_patient_id,
)
from claimcohort.options import DEFAULT, StudyOptions
from claimcohort.sources.schemas import (
    HEADER_DIAGNOSIS_SLOTS,
    WIDE_DIAGNOSIS_SLOTS,
    WIDE_PROCEDURE_SLOTS,
)

WIDE_HISTORY_COLUMNS = (
    "patient_id",
    "claim_number",
    "claim_date",
    "npi",
    "claim_type_code",
    *WIDE_DIAGNOSIS_SLOTS,
    *WIDE_PROCEDURE_SLOTS,
)
HEADER_PROCEDURES = ("procedure_1", "procedure_2")
HEADER_HISTORY_COLUMNS = (
    "patient_id",
    "claim_number",
    "claim_date",
    "npi",
    *HEADER_PROCEDURES,
    *HEADER_DIAGNOSIS_SLOTS,
)
NORMALIZED_HISTORY_COLUMNS = (
    "patient_id",
    "claim_number",
    "claim_date",
    "diagnosis_code_0",
    "ndc",
    "procedure_1",
)


def of_cohort(claims: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows of cohort patients; repeated rows stay repeated."""
    return claims.join(cohort.select("patient_id").hint("shuffle_hash"), "patient_id", "left_semi")


def wide_claims(claims: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """Wide-feed rows in history layout, for every patient."""
    return claims.select(
        wide_patient_id(opts).alias("patient_id"),
        "claim_number",
        wide_claim_date().alias("claim_date"),
        wide_npi().alias("npi"),
        "claim_type_code",
        *WIDE_DIAGNOSIS_SLOTS,
        *WIDE_PROCEDURE_SLOTS,
    )


def history_wide(claims: DataFrame, cohort: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """All wide-feed claims of cohort patients; repeated rows stay repeated."""
    return of_cohort(wide_claims(claims, opts), cohort)


def header_claims(headers: DataFrame, details: DataFrame, opts: StudyOptions = DEFAULT,
                  cohort: DataFrame | None = None) -> DataFrame:
    """Header claims paired with each of their service lines, in history layout.

    A header without lines survives once with NULL line fields; lines whose
    claim has no header are dropped. The cohort restriction, when given, is
    applied to headers before the lines are attached.
    """
    h = headers.select(
        header_patient_id(opts).alias("patient_id"),
        "entityid",
        "createdate",
        header_npi().alias("npi"),
        *HEADER_DIAGNOSIS_SLOTS,
    )
    if cohort is not None:
        h = of_cohort(h, cohort)
    lines = details.select(
        "entityid",
        "servicefromdate",
        F.col("stdchglinehcpcsprocedurecode").alias("procedure_1"),
        F.col("dmechglinehcpcsprocedurecode").alias("procedure_2"),
    )
    return h.join(lines, "entityid", "left").select(
        "patient_id",
        F.col("entityid").cast("string").alias("claim_number"),
        header_claim_date().alias("claim_date"),
        "npi",
        *HEADER_PROCEDURES,
        *HEADER_DIAGNOSIS_SLOTS,
    )


def history_header(headers: DataFrame, details: DataFrame, cohort: DataFrame,
                   opts: StudyOptions = DEFAULT) -> DataFrame:
    """All header-feed claims of cohort patients, one row per service line."""
    return header_claims(headers, details, opts, cohort=cohort)


def normalized_claim_lines(patients: DataFrame, lines: DataFrame, opts: StudyOptions = DEFAULT,
                           cohort: DataFrame | None = None) -> DataFrame:
    """Normalized claims, one row per service line, or one with NULL line fields.

    Claims are the distinct (patient, claim id, process date) rows that have
    all three. Copies are collapsed map-side before the deduplication
    shuffle, and the join is a planner-placed shuffle, so adaptive execution
    can split a claim id that holds a large share of the rows.
    """
    claims = patients.select(
        normalized_patient_id(opts).alias("patient_id"), "claimid", "processdate"
    ).where(
        F.col("claimid").isNotNull()
        & F.col("processdate").isNotNull()
        & F.col("patient_id").isNotNull()
    )
    if cohort is not None:
        claims = of_cohort(claims, cohort)
    sl = lines.select(
        "claimid",
        "servicestart",
        F.col("processdate").alias("line_processdate"),
        "drugcode",
        "procedurecode",
    )
    return claims.distinct().join(sl, "claimid", "left")


def normalized_claims(patients: DataFrame, diagnoses: DataFrame, lines: DataFrame,
                      opts: StudyOptions = DEFAULT, cohort: DataFrame | None = None) -> DataFrame:
    """Normalized claims crossed with their diagnoses and service lines.

    Each claim pairs with every diagnosis and every line of its claim id, so
    it yields max(1, diagnoses) x max(1, lines) rows.
    """
    dx = diagnoses.select("claimid", "diagnosiscode")
    crossed = normalized_claim_lines(patients, lines, opts, cohort).join(dx, "claimid", "left")
    return crossed.select(
        "patient_id",
        F.col("claimid").alias("claim_number"),
        normalized_claim_date(opts=opts).alias("claim_date"),
        normalized_code("diagnosiscode", opts).alias("diagnosis_code_0"),
        F.col("drugcode").alias("ndc"),
        normalized_code("procedurecode", opts).alias("procedure_1"),
    )


def history_normalized(patients: DataFrame, diagnoses: DataFrame, lines: DataFrame,
                       cohort: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """All normalized-feed claims of cohort patients, crossed with their child rows."""
    return normalized_claims(patients, diagnoses, lines, opts, cohort=cohort)
