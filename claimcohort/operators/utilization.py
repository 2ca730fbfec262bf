"""Hospital stays and periods of drug use, put together from single claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcohort.operators.layout import wide_patient_id
from claimcohort.options import DEFAULT, StudyOptions


def hospital_stays(claims: DataFrame, cohort: DataFrame, readmission_days: int = 30,
                   opts: StudyOptions = DEFAULT) -> DataFrame:
    """Inpatient stays of cohort patients, merged from wide-feed claims with an admission date.

    Claims that share a day or lie on adjoining days are one stay, also when
    only other claims link them. A claim without a later end covers its
    admission day. Claims are first reduced to one row per patient and
    admission day, so no window holds more rows than the calendar has days.
    """
    inpatient = claims.where(F.col("admission_date").isNotNull()).select(
        wide_patient_id(opts).alias("patient_id"),
        F.col("admission_date").alias("_from"),
        F.greatest("admission_date", "statement_to").alias("_to"),
        "claim_number",
    ).join(cohort.select("patient_id"), "patient_id", "left_semi")

    in_order = Window.partitionBy("patient_id").orderBy("_from")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    days = inpatient.groupBy("patient_id", "_from").agg(F.max("_to").alias("_to"))
    opens = F.coalesce(F.col("_from") > F.date_add(F.max("_to").over(earlier), 1), F.lit(True))
    numbered = days.withColumn("_opens", opens.cast("int")).withColumn("stay_no", F.sum("_opens").over(in_order).cast("int"))

    numbers = inpatient.select("patient_id", "_from", "claim_number").distinct()
    stays = (
        numbers.join(numbered, ["patient_id", "_from"])
        .groupBy("patient_id", "stay_no")
        .agg(
            F.min("_from").alias("admit_date"),
            F.max("_to").alias("discharge_date"),
            F.count_distinct("claim_number").alias("claims"),
        )
    )
    following = F.lead("admit_date").over(Window.partitionBy("patient_id").orderBy("stay_no"))
    stays = stays.withColumn("days_to_next", F.date_diff(following, "discharge_date"))
    return stays.withColumn("readmitted", F.coalesce(F.col("days_to_next") <= readmission_days, F.lit(False)))


def drug_eras(history: DataFrame, profile: DataFrame, gap_days: int = 30) -> DataFrame:
    """Periods in which a patient's claims for one drug lie at most ``gap_days`` apart.

    ``days_from_index`` places the start relative to the patient's first AML
    code; it is NULL for patients without one.
    """
    dated = F.col("ndc").isNotNull() & F.col("claim_date").isNotNull()
    days = history.where(dated).select("patient_id", "ndc", "claim_date").distinct()
    in_order = Window.partitionBy("patient_id", "ndc").orderBy("claim_date")
    gap = F.date_diff("claim_date", F.lag("claim_date").over(in_order))
    opens = F.coalesce(gap > gap_days, F.lit(True)).cast("int")
    eras = (
        days.withColumn("_opens", opens)
        .withColumn("era_no", F.sum("_opens").over(in_order).cast("int"))
        .groupBy("patient_id", "ndc", "era_no")
        .agg(
            F.min("claim_date").alias("start_date"),
            F.max("claim_date").alias("end_date"),
            F.count("*").alias("drug_days"),
        )
    )
    index = profile.select("patient_id", F.col("aml_any_init_date").alias("_index"))
    return eras.join(index, "patient_id", "left").select(
        *eras.columns, F.date_diff("start_date", "_index").alias("days_from_index")
    )
