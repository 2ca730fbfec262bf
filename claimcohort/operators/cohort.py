"""Finding the cohort: patients with a listed diagnosis code in each feed.

Matching a claim against the code list is an OR over every diagnosis slot.
Written literally that is a nested-loop join; here each claim's slots are
exploded into one value per row and semi-joined against the code list, an
equi-join. No side is force-broadcast: the planner broadcasts the code list
when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
(a code list is small, so it plans as a broadcast hash join) and adaptive
execution re-checks the real size at runtime; a list too large for that
falls back to a shuffle join instead of exhausting memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.functions import clean_code
from claimcohort.operators.layout import (
    HEADER,
    NORMALIZED,
    WIDE,
    header_patient_id,
    match_value,
    normalized_patient_id,
    wide_patient_id,
)
from claimcohort.options import DEFAULT, StudyOptions
from claimcohort.sources.schemas import HEADER_DIAGNOSIS_SLOTS, WIDE_DIAGNOSIS_SLOTS


def slot_match_codes(codes: DataFrame, with_group: bool = False) -> DataFrame:
    """Distinct upper-cased list codes, as ``match_code``."""
    cols = [F.upper("diag_code").alias("match_code")]
    if with_group:
        cols.append(F.col("aml_group"))
    return codes.select(*cols).distinct()


def cleaned_match_codes(codes: DataFrame, with_group: bool = False) -> DataFrame:
    """Distinct list codes as stored, as ``match_code``, for cleaned values."""
    cols = [F.col("diag_code").alias("match_code")]
    if with_group:
        cols.append(F.col("aml_group"))
    return codes.select(*cols).distinct()


def explode_slots(df: DataFrame, keep: list, slots: tuple[str, ...], value) -> DataFrame:
    """One row per non-NULL slot value, as ``match_code``, next to ``keep``."""
    values = F.array(*[value(s) for s in slots])
    return df.select(*keep, F.explode(values).alias("match_code")).where(
        F.col("match_code").isNotNull()
    )


def cohort_wide(claims: DataFrame, codes: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """Distinct patients of the wide feed with a listed code in any of its nine slots."""
    exploded = explode_slots(
        claims, [wide_patient_id(opts).alias("patient_id")], WIDE_DIAGNOSIS_SLOTS,
        lambda s: match_value(s, opts),
    )
    return exploded.join(slot_match_codes(codes), "match_code", "left_semi").select(
        "patient_id"
    ).distinct()


def cohort_header(headers: DataFrame, codes: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """Distinct patients of the header feed with a listed code in any of its eight slots."""
    exploded = explode_slots(
        headers, [header_patient_id(opts).alias("patient_id")], HEADER_DIAGNOSIS_SLOTS,
        lambda s: match_value(s, opts),
    )
    return exploded.join(slot_match_codes(codes), "match_code", "left_semi").select(
        "patient_id"
    ).distinct()


def matched_normalized_claims(diagnoses: DataFrame, codes: DataFrame) -> DataFrame:
    """Diagnosis rows whose trimmed, upper-cased, undotted code is a listed code."""
    return diagnoses.select("claimid", clean_code("diagnosiscode").alias("match_code")).join(
        cleaned_match_codes(codes), "match_code", "left_semi"
    )


def cohort_normalized(
    patients: DataFrame, diagnoses: DataFrame, codes: DataFrame, opts: StudyOptions = DEFAULT
) -> DataFrame:
    """Distinct patients of the normalized feed on a claim with a listed diagnosis.

    The process date is not looked at here, so a claim without one still
    brings its patient into the cohort.
    """
    claim_ids = matched_normalized_claims(diagnoses, codes).select("claimid").distinct()
    return (
        patients.where(F.col("claimid").isNotNull())
        .select(normalized_patient_id(opts).alias("patient_id"), "claimid")
        .join(claim_ids, "claimid", "left_semi")
        .select("patient_id")
        .distinct()
    )


def union_cohorts(*cohorts: DataFrame) -> DataFrame:
    """Distinct union of patient lists."""
    return reduce(DataFrame.unionByName, [c.select("patient_id") for c in cohorts]).distinct()


def cohort_combined(wide: DataFrame, header: DataFrame) -> DataFrame:
    """Patients of the wide or header cohort; the normalized cohort is left out."""
    return union_cohorts(wide, header)


def matched_claims_wide(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Every wide claim row with a listed code, with the number of matching slots.

    Rows keep their multiplicity: each input row gets its own id before its
    slots are exploded, and only matching slots are shuffled to be counted.
    """
    rows = claims.select(
        F.monotonically_increasing_id().alias("_row"),
        wide_patient_id().alias("patient_id"),
        "claim_number",
        *WIDE_DIAGNOSIS_SLOTS,
    )
    exploded = explode_slots(rows, ["_row", "patient_id", "claim_number"], WIDE_DIAGNOSIS_SLOTS, F.upper)
    return (
        exploded.join(slot_match_codes(codes), "match_code", "left_semi")
        .groupBy("_row")
        .agg(
            F.first("patient_id").alias("patient_id"),
            F.first("claim_number").alias("claim_number"),
            F.count(F.lit(1)).cast("int").alias("matched_slots"),
        )
        .drop("_row")
    )


def matched_claims_header(headers: DataFrame, codes: DataFrame) -> DataFrame:
    """Every header claim row with a listed code, with the number of matching slots."""
    rows = headers.select(
        F.monotonically_increasing_id().alias("_row"),
        "entityid",
        header_patient_id().alias("patient_id"),
        *HEADER_DIAGNOSIS_SLOTS,
    )
    exploded = explode_slots(rows, ["_row", "entityid", "patient_id"], HEADER_DIAGNOSIS_SLOTS, F.upper)
    return (
        exploded.join(slot_match_codes(codes), "match_code", "left_semi")
        .groupBy("_row")
        .agg(
            F.first("entityid").alias("entityid"),
            F.first("patient_id").alias("patient_id"),
            F.count(F.lit(1)).cast("int").alias("matched_slots"),
        )
        .drop("_row")
    )


def matched_claim_ids_normalized(diagnoses: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct claim ids with a matching diagnosis and the number of matching rows."""
    return (
        matched_normalized_claims(diagnoses, codes)
        .groupBy("claimid")
        .agg(F.count(F.lit(1)).alias("matching_rows"))
    )


def group_matches(feeds, codes: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """(aml_group, patient_id, source) for every diagnosis match in every feed."""
    slot_codes = slot_match_codes(codes, with_group=True)
    wide = explode_slots(
        feeds.claim_record, [wide_patient_id(opts).alias("patient_id")], WIDE_DIAGNOSIS_SLOTS, F.upper
    ).join(slot_codes, "match_code").select("aml_group", "patient_id", F.lit(WIDE).alias("source"))
    header = explode_slots(
        feeds.claims_header, [header_patient_id(opts).alias("patient_id")], HEADER_DIAGNOSIS_SLOTS, F.upper
    ).join(slot_codes, "match_code").select("aml_group", "patient_id", F.lit(HEADER).alias("source"))
    claim_groups = (
        feeds.claim_diagnosis.select("claimid", clean_code("diagnosiscode").alias("match_code"))
        .join(cleaned_match_codes(codes, with_group=True), "match_code")
        .select("claimid", "aml_group")
        .distinct()
    )
    normalized = (
        feeds.claim_patient.where(F.col("claimid").isNotNull())
        .select(normalized_patient_id(opts).alias("patient_id"), "claimid")
        .join(claim_groups, "claimid")
        .select("aml_group", "patient_id", F.lit(NORMALIZED).alias("source"))
    )
    return wide.unionByName(header).unionByName(normalized)


def multi_group_cohorts(feeds, codes: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """One cohort per code-list group over all feeds, with the feeds that matched."""
    matches = group_matches(feeds, codes, opts).where(F.col("patient_id").isNotNull()).distinct()
    return matches.groupBy("aml_group", "patient_id").agg(
        F.array_join(F.array_sort(F.collect_set("source")), "+").alias("sources")
    )
