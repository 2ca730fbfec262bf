"""Per-patient profile of the event log: span, counts, group flags, first dates.

The profile is computed in two aggregation levels. The first groups events
by (patient_id, claim_number), which spreads a patient with very many claims
over many tasks; the second folds those per-claim rows into one row per
patient after map-side partial aggregation. Distinct claim counts thereby
need no ``Expand`` or extra shuffle, and no single task ever holds all the
raw events of one patient.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcohort.options import DEFAULT, StudyOptions


@dataclass(frozen=True)
class GroupFlag:
    """A profile flag and first-date column defined by a predicate on ``aml_group``."""

    flag: str
    first_date: str
    predicate: Callable[[Column], Column]


def study_flags(opts: StudyOptions = DEFAULT) -> tuple[GroupFlag, ...]:
    """The seven flags of the AML study, in output order."""
    broad = "AML%" if opts.aml_prefix else "AML"
    return (
        GroupFlag("ml_any", "ml_any_init_date", lambda g: g.isNotNull()),
        GroupFlag("aml_any", "aml_any_init_date", lambda g: g.ilike(broad)),
        GroupFlag("aml", "aml_init_date", lambda g: g == F.lit("AML")),
        GroupFlag("aml_abn", "aml_abn_init_date", lambda g: g == F.lit("AML_ABN")),
        GroupFlag("aml_dysp", "aml_init_dysp_date", lambda g: g == F.lit("AML_DYSP")),
        GroupFlag("other_ml", "other_ml_init_date", lambda g: g == F.lit("OTHER_ML")),
        GroupFlag("unspec_ml", "unspec_ml_init_date", lambda g: g == F.lit("UNSPEC_ML")),
    )


def profile_columns(flags: tuple[GroupFlag, ...]) -> list[str]:
    cols = ["patient_id", "first_claim_date", "last_claim_date", "claim_count",
            "dx_claim_count", "px_claim_count"]
    for f in flags:
        cols += [f.flag, f.first_date]
    return cols


def per_claim_summary(events: DataFrame, flags: tuple[GroupFlag, ...]) -> DataFrame:
    """One row per (patient_id, claim_number) with everything the profile needs."""
    group, date = F.col("aml_group"), F.col("claim_date")
    code_type = F.upper("code_type")
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.min(date).alias("_first"),
        F.max(date).alias("_last"),
        F.max(F.when(code_type == "DIAG", F.lit(1))).alias("_dx"),
        F.max(F.when(code_type == "PROC", F.lit(1))).alias("_px"),
    ]
    for i, f in enumerate(flags):
        aggs.append(F.max(F.when(f.predicate(group), F.lit(1))).alias(f"_m{i}"))
        aggs.append(F.min(F.when(f.predicate(group), date)).alias(f"_d{i}"))
    return events.groupBy("patient_id", "claim_number").agg(*aggs)


def patient_profile(events: DataFrame, flags: tuple[GroupFlag, ...] | None = None) -> DataFrame:
    """One row per patient with events.

    claim_count counts event rows; dx/px_claim_count count distinct non-NULL
    claim numbers with a diagnosis / procedure event (0 if none). A flag is
    1 when a matching event has a claim number, else NULL; its first date is
    the earliest matching event date, claim number or not.
    """
    flags = flags or study_flags()
    claims = per_claim_summary(events, flags)
    has_number = F.col("claim_number").isNotNull()
    aggs = [
        F.min("_first").alias("first_claim_date"),
        F.max("_last").alias("last_claim_date"),
        F.sum("_n").cast("bigint").alias("claim_count"),
        F.count(F.when(has_number & (F.col("_dx") == 1), F.lit(1))).alias("dx_claim_count"),
        F.count(F.when(has_number & (F.col("_px") == 1), F.lit(1))).alias("px_claim_count"),
    ]
    for i, f in enumerate(flags):
        aggs.append(F.max(F.when(has_number & (F.col(f"_m{i}") == 1), F.lit(1))).cast("int").alias(f.flag))
        aggs.append(F.min(f"_d{i}").alias(f.first_date))
    return claims.groupBy("patient_id").agg(*aggs).select(*profile_columns(flags))
