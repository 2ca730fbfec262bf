"""Incremental upkeep of the stored patient profile."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimcohort.operators.incremental import (
    FEED_NAMES,
    merge_by_patient,
    restrict_to_patients,
    touched_patients,
    union_feeds,
)
from claimcohort.options import DEFAULT, StudyOptions
from claimcohort.plans.study import build_study
from claimcohort.sources.feeds import Feeds
from claimcohort.sources.store import TableStore, written


def merge_profile(stored_profile: DataFrame, earlier: Feeds, later: Feeds, codes: DataFrame,
                  opts: StudyOptions = DEFAULT) -> DataFrame:
    """The stored profile merged with a later load; equals a full recompute.

    Only patients touched by the later load are recomputed, from all their
    rows in both loads; the other stored rows are carried over unchanged. Their
    ids and rows are written first: the study reads them many times, and with
    their selection repeated each time one task would hold dozens of joins.
    """
    all_rows = union_feeds(earlier, later)
    touched = written(touched_patients(all_rows, later, opts))
    rows = restrict_to_patients(all_rows, touched, opts)
    rows = Feeds(**{name: written(rows.table(name)) for name in FEED_NAMES})
    fresh = build_study(rows, codes, opts).patient_profile
    return merge_by_patient(stored_profile, touched, fresh)


def merge_into_store(store: TableStore, earlier: Feeds, later: Feeds, codes: DataFrame,
                     opts: StudyOptions = DEFAULT, name: str = "patient_profile") -> DataFrame:
    """Merge a later load into the stored profile table, replacing it whole."""
    stored = store.read(name)
    if stored is None:
        merged = build_study(union_feeds(earlier, later), codes, opts).patient_profile
    else:
        merged = merge_profile(stored, earlier, later, codes, opts)
    return store.write(name, merged)
