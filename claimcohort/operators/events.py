"""Reshaping claims into one tagged, deduplicated event per code.

For the event log, each feed's history rows carry their codes in an array. The
three feeds are stacked, rows of the same claim are merged, and only then does
each distinct code get a row of its own and is looked up in the code list
(broadcast by the planner when its size allows), so that no event comes twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcohort.operators.history import HEADER_PROCEDURES, header_claims, normalized_claim_lines, wide_claims
from claimcohort.operators.layout import (
    HEADER,
    NORMALIZED,
    WIDE,
    normalized_claim_date,
    normalized_code,
    slot_code,
)
from claimcohort.options import DEFAULT, StudyOptions
from claimcohort.sources.schemas import (
    DETAIL_PROCEDURE_SLOTS,
    HEADER_DIAGNOSIS_SLOTS,
    WIDE_DIAGNOSIS_SLOTS,
    WIDE_PROCEDURE_SLOTS,
)

EVENT_KEYS = ("patient_id", "claim_number", "claim_date", "npi")
EVENT_COLUMNS = (*EVENT_KEYS, "source", "code_type", "code", "aml_group")
DIAG = "diag"
PROC = "proc"


def code_rows(
    history: DataFrame,
    ids: tuple[str, ...],
    diag_slots: tuple[str, ...],
    proc_slots: tuple[str, ...],
    code: callable = None,
    slot_names: dict[str, str] | None = None,
) -> DataFrame:
    """Unpivot slot columns to (ids..., code_type, slot, code), NULL codes dropped.

    ``code`` transforms each value before the NULL test; ``slot_names``
    renames slots in the output (e.g. back to their raw column names).
    """
    long = history.unpivot(list(ids), [*diag_slots, *proc_slots], "slot", "code")
    value = code(F.col("code")) if code is not None else F.col("code")
    slot: Column = F.col("slot")
    if slot_names:
        for old, new in slot_names.items():
            slot = F.when(F.col("slot") == old, F.lit(new)).otherwise(slot)
    return long.select(
        *ids,
        F.when(F.col("slot").isin(*diag_slots), F.lit(DIAG)).otherwise(F.lit(PROC)).alias("code_type"),
        slot.alias("slot"),
        value.alias("code"),
    ).where(F.col("code").isNotNull())


def wide_code_rows(history: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """One row per non-NULL slot value of wide claims in history layout."""
    return code_rows(
        history, EVENT_KEYS, WIDE_DIAGNOSIS_SLOTS, WIDE_PROCEDURE_SLOTS,
        code=lambda c: slot_code(c, opts),
    )


def header_code_rows(history: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """One row per non-NULL slot value of header claim lines in history layout.

    Procedure slots are reported under their raw service-line column names.
    """
    return code_rows(
        history, EVENT_KEYS, HEADER_DIAGNOSIS_SLOTS, HEADER_PROCEDURES,
        code=lambda c: slot_code(c, opts),
        slot_names=dict(zip(HEADER_PROCEDURES, DETAIL_PROCEDURE_SLOTS)),
    )


def normalized_code_rows(history: DataFrame) -> DataFrame:
    """One row per non-NULL diagnosis and procedure of crossed normalized claims."""
    return code_rows(
        history, ("patient_id", "claim_number", "claim_date"), ("diagnosis_code_0",), ("procedure_1",)
    ).drop("slot")


def normalized_claim_codes(patients: DataFrame, diagnoses: DataFrame, lines: DataFrame,
                           opts: StudyOptions = DEFAULT, cohort: DataFrame | None = None) -> DataFrame:
    """Codes of normalized claims, without pairing diagnoses with service lines.

    Holds the same distinct rows as ``normalized_code_rows`` over the crossed
    claims. Each line gives its procedure and its date; a claim's diagnoses
    are then attached to one line of each date. Lines are told apart in the
    order in which they are joined anyway, so a task holds no table of them.
    """
    dated = normalized_claim_lines(patients, lines, opts, cohort).select(
        "patient_id",
        F.col("claimid").alias("claim_number"),
        normalized_claim_date(opts=opts).alias("claim_date"),
        normalized_code("procedurecode", opts).alias("_px"),
    )
    same_date = Window.partitionBy("claim_number", "patient_id", "claim_date").orderBy("_px")
    rows = dated.select(
        "*", (F.row_number().over(same_date) == 1).alias("_first"), F.lag("_px").over(same_date).alias("_last_px")
    ).where(F.col("_first") | ~F.col("_px").eqNullSafe(F.col("_last_px")))
    dx = diagnoses.select("claimid", normalized_code("diagnosiscode", opts).alias("_dx"))
    attached = rows.join(dx, (rows["claim_number"] == dx["claimid"]) & rows["_first"], "left")
    kinds = F.array(*[F.struct(F.lit(kind).alias("code_type"), F.col(code).alias("code"))
                      for kind, code in ((PROC, "_px"), (DIAG, "_dx"))])
    return attached.select("patient_id", "claim_number", "claim_date", F.inline(kinds)).where(F.col("code").isNotNull())


def claims_with_codes(history: DataFrame, source: str, diag_slots: tuple[str, ...], proc_slots: tuple[str, ...],
                      opts: StudyOptions = DEFAULT) -> DataFrame:
    """Rows in history layout with all their codes in one array; rows without a code are left out.

    The first letter of each entry of ``codes`` is that of its code type.
    """
    marked = [F.concat(F.lit(kind[0]), slot_code(slot, opts))
              for kind, slots in ((DIAG, diag_slots), (PROC, proc_slots)) for slot in slots]
    return history.select(
        *EVENT_KEYS, F.lit(source).alias("source"), F.array_compact(F.array(*marked)).alias("codes")
    ).where(F.size("codes") > 0)


def wide_claim_codes(history: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """``claims_with_codes`` of the wide feed."""
    return claims_with_codes(history, WIDE, WIDE_DIAGNOSIS_SLOTS, WIDE_PROCEDURE_SLOTS, opts)


def feed_events(wide: DataFrame | None, header: DataFrame | None, normalized_codes: DataFrame | None,
                opts: StudyOptions = DEFAULT) -> DataFrame:
    """Claims with their codes, from the wide and header extracts and the normalized feed's code rows, stacked."""
    parts = []
    if wide is not None:
        parts.append(wide_claim_codes(wide, opts))
    if header is not None:
        parts.append(claims_with_codes(header, HEADER, HEADER_DIAGNOSIS_SLOTS, HEADER_PROCEDURES, opts))
    if normalized_codes is not None:
        marked = F.concat(F.substring("code_type", 1, 1), F.col("code"))
        parts.append(normalized_codes.select(
            "patient_id", "claim_number", "claim_date", F.lit("").alias("npi"), F.lit(NORMALIZED).alias("source"),
            F.array(marked).alias("codes"),
        ))
    return reduce(DataFrame.unionByName, parts)


def merge_claims(claims: DataFrame) -> DataFrame:
    """One row per patient, claim, date, provider and source, with the distinct codes of all its rows.

    Claims are dealt out whole, before anything is collected: one claim takes
    far less room than a row for each of its codes, in the shuffle as in
    memory, and no task that reads a feed has to hold what it has read.
    """
    keys = (*EVENT_KEYS, "source")
    merged = claims.repartition(*keys).groupBy(*keys).agg(F.collect_set("codes").alias("codes"))
    return merged.withColumn("codes", F.array_distinct(F.flatten("codes")))


def claim_code_events(claims: DataFrame) -> DataFrame:
    """Untagged events: one row per entry of ``codes``."""
    rows = claims.select(*EVENT_KEYS, "source", F.explode("codes").alias("_c"))
    return rows.select(
        *EVENT_KEYS, "source",
        F.when(F.substring("_c", 1, 1) == DIAG[0], DIAG).otherwise(PROC).alias("code_type"),
        F.expr("substring(_c, 2)").alias("code"),
    )


def tag_codes(events: DataFrame, codes: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """Attach the list group whose code equals the event code exactly, else NULL.

    Procedures are tagged too unless ``tag_diagnoses_only`` is set.
    """
    tags = codes.select(F.col("diag_code").alias("_tag_code"), "aml_group").distinct()
    cond = events["code"] == tags["_tag_code"]
    if opts.tag_diagnoses_only:
        cond = cond & (events["code_type"] == F.lit(DIAG))
    return events.join(tags, cond, "left").select(*EVENT_COLUMNS)


def timeline_order() -> list[Column]:
    return [
        F.asc_nulls_last("patient_id"),
        F.asc_nulls_last("claim_date"),
        F.asc_nulls_last("claim_number"),
    ]


def sort_events(events: DataFrame) -> DataFrame:
    """Events ordered by patient, claim date (NULL last) and claim number."""
    return events.orderBy(*timeline_order())


def build_events(wide, header, normalized_codes, codes: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """Deduplicated, tagged events of two history extracts and the normalized feed's code rows (unsorted)."""
    return tag_codes(claim_code_events(merge_claims(feed_events(wide, header, normalized_codes, opts))), codes, opts)


def population_events(feeds, codes: DataFrame, opts: StudyOptions = DEFAULT) -> DataFrame:
    """The tagged, deduplicated event log of every patient of all three feeds.

    Like the cohort event log but without a cohort restriction; rows whose
    patient key is NULL are left out.
    """
    known = F.col("patient_id").isNotNull()
    wide = wide_claims(feeds.claim_record, opts).where(known)
    header = header_claims(feeds.claims_header, feeds.claims_detail, opts).where(known)
    normalized = normalized_claim_codes(feeds.claim_patient, feeds.claim_diagnosis, feeds.service_line, opts)
    return build_events(wide, header, normalized, codes, opts)
