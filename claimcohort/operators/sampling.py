"""Reproducible stratified samples of claims for manual chart audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.functions import year_month
from claimcohort.operators.layout import wide_claim_date, wide_npi, wide_patient_id

UNIT = 2**62


def stratified_sample(rows: DataFrame, stratum: str, per_stratum: int, seed: int,
                      hashed: list[str] | None = None) -> DataFrame:
    """About ``per_stratum`` rows of every stratum, chosen by a seeded hash of the row.

    Each stratum's size is counted once (a small aggregate) and its rows are
    kept when their hash falls below ``per_stratum / size``; every row of a
    stratum smaller than the target is kept. The choice depends only on the
    row's content and the seed, so a rerun draws the same sample, and no
    stratum is ever gathered into one task. ``sample_weight`` is the inverse
    inclusion rate, for estimating totals from the sample.
    """
    sizes = rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("_size"))
    rate = F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("_size"))
    cols = hashed or rows.columns
    unit = (F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])) % UNIT) / F.lit(float(UNIT))
    return (
        rows.withColumn("_unit", unit)
        .join(sizes, rows[stratum].eqNullSafe(sizes[stratum]))
        .drop(sizes[stratum])
        .where(F.col("_unit") < rate)
        .drop("_unit")
        .withColumn("sample_weight", 1.0 / rate)
        .drop("_size")
    )


def sampled_claim_audit(claims: DataFrame, per_month: int = 25, seed: int = 2017) -> DataFrame:
    """A reproducible per-month sample of wide-feed claims with their resolved fields."""
    resolved = claims.select(
        F.xxhash64(*claims.columns).alias("_row"),
        year_month(wide_claim_date()).alias("month"),
        wide_patient_id().alias("patient_id"),
        "claim_number",
        wide_claim_date().alias("claim_date"),
        wide_npi().alias("npi"),
        "claim_type_code",
        "primary_diagnosis",
        "principal_procedure",
    )
    return stratified_sample(resolved, "month", per_month, seed, hashed=["_row"]).drop("_row")
