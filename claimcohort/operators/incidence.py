"""Newly diagnosed patients per month, after a washout of prior observation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.functions import month_gap, year_month
from claimcohort.operators.profile import GroupFlag, study_flags


def washout_filter(profile: DataFrame, flag: str = "aml_any", index_date: str = "aml_any_init_date",
                   months: int = 1) -> DataFrame:
    """Flagged patients first seen at least ``months`` calendar months before the index date.

    A NULL first or index date fails.
    """
    return profile.where(
        (F.col(flag) == 1) & (month_gap("first_claim_date", index_date) >= F.lit(months))
    )


def count_by_month(patients: DataFrame, date: str) -> DataFrame:
    """Distinct patients per ``yyyymm`` of ``date``; months without patients have no row."""
    return patients.groupBy(year_month(date).alias("month")).agg(
        F.count_distinct("patient_id").alias("pat_count")
    )


def monthly_incidence(profile: DataFrame, flag: str = "aml_any", index_date: str = "aml_any_init_date",
                      months: int = 1) -> DataFrame:
    """Patients per month of index date after the washout, ordered by month."""
    return count_by_month(washout_filter(profile, flag, index_date, months), index_date).orderBy("month")


def incident_patients(profile: DataFrame, months: int = 1) -> DataFrame:
    """Patient-level rows behind the monthly report, with index date and lead time."""
    return washout_filter(profile, months=months).select(
        "patient_id",
        "first_claim_date",
        F.col("aml_any_init_date").alias("index_date"),
        month_gap("first_claim_date", "aml_any_init_date").alias("month_gap"),
        year_month("aml_any_init_date").alias("index_month"),
    )


def incidence_washout_sweep(profile: DataFrame, max_months: int = 12) -> DataFrame:
    """Monthly incidence for every washout length from 0 to ``max_months``.

    Each patient's gap is computed once; a patient with gap g counts for
    every washout W <= g, so the sweep is one pass over the profile.
    """
    gaps = profile.where(F.col("aml_any") == 1).select(
        "patient_id",
        year_month("aml_any_init_date").alias("month"),
        month_gap("first_claim_date", "aml_any_init_date").alias("_gap"),
    ).where(F.col("_gap").isNotNull() & F.col("month").isNotNull())
    washouts = F.sequence(F.lit(0), F.least(F.col("_gap"), F.lit(max_months)))
    return (
        gaps.where(F.col("_gap") >= 0)
        .select("patient_id", "month", F.explode(washouts).alias("washout_months"))
        .groupBy(F.col("washout_months").cast("int").alias("washout_months"), "month")
        .agg(F.count_distinct("patient_id").alias("pat_count"))
    )


def incidence_by_flag(profile: DataFrame, flags: tuple[GroupFlag, ...] | None = None,
                      months: int = 1) -> DataFrame:
    """Monthly new patients for each group flag with the same washout."""
    flags = flags or study_flags()
    stacked = F.array(
        *[
            F.struct(F.lit(f.flag).alias("flag"), F.col(f.flag).alias("on"), F.col(f.first_date).alias("d"))
            for f in flags
        ]
    )
    per_flag = profile.select("patient_id", "first_claim_date", F.explode(stacked).alias("f")).select(
        "patient_id", "first_claim_date", "f.flag", "f.on", "f.d"
    )
    return (
        per_flag.where((F.col("on") == 1) & (month_gap("first_claim_date", "d") >= F.lit(months)))
        .groupBy("flag", year_month("d").alias("month"))
        .agg(F.count_distinct("patient_id").alias("pat_count"))
    )


def time_to_index(profile: DataFrame) -> DataFrame:
    """Number of AML patients per calendar-month gap from first claim to index."""
    return (
        profile.where(
            (F.col("aml_any") == 1)
            & F.col("first_claim_date").isNotNull()
            & F.col("aml_any_init_date").isNotNull()
        )
        .groupBy(month_gap("first_claim_date", "aml_any_init_date").alias("month_gap"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )
