"""Patient-cohort analytics over medical-claims feeds, built on Spark DataFrames."""

from claimcohort.options import ALL_FIXES, DEFAULT, StudyOptions

__all__ = ["ALL_FIXES", "DEFAULT", "StudyOptions"]
