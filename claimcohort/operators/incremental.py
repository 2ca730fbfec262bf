"""Bringing a stored patient profile up to date from a new load of feed rows.

A patient's profile depends only on that patient's own rows in the three
feeds, and cohort membership only grows as rows are appended. So a new load
changes exactly the patients whose keys it touches: patients on new rows,
plus the patients behind older claims that new child rows (service lines,
diagnoses) attach to. Those patients are recomputed from all their rows,
old and new, and merged into the stored profile by patient_id; every other
profile row is carried over untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.operators.layout import header_patient_id, normalized_patient_id, wide_patient_id
from claimcohort.options import DEFAULT, StudyOptions
from claimcohort.sources.feeds import Feeds

FEED_NAMES = ("claim_record", "claims_header", "claims_detail", "claim_patient", "claim_diagnosis", "service_line")


def union_feeds(a: Feeds, b: Feeds) -> Feeds:
    """Rows of both loads, feed by feed."""
    return Feeds(**{n: a.table(n).unionByName(b.table(n)) for n in FEED_NAMES})


def touched_patients(all_rows: Feeds, delta: Feeds, opts: StudyOptions = DEFAULT) -> DataFrame:
    """Distinct non-NULL patient keys whose rows a new load adds to or attaches to."""
    wide = delta.claim_record.select(wide_patient_id(opts).alias("patient_id"))
    detail_claims = delta.claims_detail.select("entityid").distinct()
    header = delta.claims_header.select(header_patient_id(opts).alias("patient_id")).unionByName(
        all_rows.claims_header.join(detail_claims, "entityid", "left_semi").select(
            header_patient_id(opts).alias("patient_id")
        )
    )
    child_claims = (
        delta.claim_diagnosis.select("claimid").unionByName(delta.service_line.select("claimid")).distinct()
    )
    normalized = delta.claim_patient.select(normalized_patient_id(opts).alias("patient_id")).unionByName(
        all_rows.claim_patient.join(child_claims, "claimid", "left_semi").select(
            normalized_patient_id(opts).alias("patient_id")
        )
    )
    return reduce(DataFrame.unionByName, [wide, header, normalized]).where(
        F.col("patient_id").isNotNull()
    ).distinct()


def restrict_to_patients(feeds: Feeds, patients: DataFrame, opts: StudyOptions = DEFAULT) -> Feeds:
    """All rows of the given patients in every feed, child rows included."""
    ids = patients.select("patient_id")
    wide = feeds.claim_record.join(ids, wide_patient_id(opts) == ids["patient_id"], "left_semi")
    headers = feeds.claims_header.join(ids, header_patient_id(opts) == ids["patient_id"], "left_semi")
    details = feeds.claims_detail.join(headers.select("entityid").distinct(), "entityid", "left_semi")
    claims = feeds.claim_patient.join(ids, normalized_patient_id(opts) == ids["patient_id"], "left_semi")
    claim_ids = claims.select("claimid").where(F.col("claimid").isNotNull()).distinct()
    return Feeds(
        claim_record=wide,
        claims_header=headers,
        claims_detail=details,
        claim_patient=claims,
        claim_diagnosis=feeds.claim_diagnosis.join(claim_ids, "claimid", "left_semi"),
        service_line=feeds.service_line.join(claim_ids, "claimid", "left_semi"),
    )


def merge_by_patient(stored: DataFrame, touched: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: stored rows of untouched patients, plus fresh rows of touched ones."""
    kept = stored.join(touched.select("patient_id"), "patient_id", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))
