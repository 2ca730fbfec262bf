"""Ready-to-run jobs: each takes a Spark session and a folder of feed tables.

The folder holds one ``<table>.parquet`` entry per feed (claim_record,
claims_header, claims_detail, claim_patient, claim_diagnosis, service_line)
and the code list ``dx_code_list``. Every job returns a lazy DataFrame; the
caller decides whether to collect, write or stream it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcohort.operators import analytics as A
from claimcohort.operators import cohort as C
from claimcohort.operators import events as E
from claimcohort.operators import graph as G
from claimcohort.operators import history as H
from claimcohort.operators import incidence as I
from claimcohort.operators import learning as L
from claimcohort.operators import sampling as SA
from claimcohort.operators import quality as DQ
from claimcohort.operators import utilization as U
from claimcohort.operators.profile import patient_profile as _profile
from claimcohort.operators.profile import study_flags
from claimcohort.options import ALL_FIXES, DEFAULT, StudyOptions
from claimcohort.plans.study import STORED_TABLES, build_study, input_fingerprint, run_study
from claimcohort.sources.feeds import Feeds, load_code_list, read_code_table, read_feeds
from claimcohort.sources.store import TableStore, checkpointed, written


def _inputs(spark: SparkSession, base: str) -> tuple[Feeds, DataFrame]:
    return read_feeds(spark, base), load_code_list(read_code_table(spark, base))


def _study(spark: SparkSession, base: str, opts: StudyOptions = DEFAULT):
    feeds, codes = _inputs(spark, base)
    return build_study(feeds, codes, opts)


def _study_reusing_events(spark: SparkSession, base: str):
    """The study with its event log computed once, for reports that read it repeatedly."""
    feeds, codes = _inputs(spark, base)
    return build_study(feeds, codes, DEFAULT, reuse_events=True)


# -- the study, stage by stage -------------------------------------------


def load_code_list_job(spark: SparkSession, base: str) -> DataFrame:
    """The code list as text, without repeated rows (aml_group, code_system, diag_code)."""
    return load_code_list(read_code_table(spark, base))


def cohort_wide(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base).cohort_wide


def cohort_header(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base).cohort_header


def cohort_normalized(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base).cohort_normalized


def cohort_combined(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base).cohort_combined


def history_wide(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base).history_wide


def history_header(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base).history_header


def history_normalized(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base).history_normalized


def claim_events(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base).claim_events


def patient_profile(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base).patient_profile


def monthly_incidence(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base).monthly_incidence


def aml_study(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole study into the shared store and return the monthly report."""
    feeds, codes = _inputs(spark, base)
    store = TableStore.under_checkpoint_dir(spark, "aml_study")
    return run_study(feeds, codes, store).report


def aml_study_restart(spark: SparkSession, base: str) -> DataFrame:
    """Run or resume the study under a run id derived from its inputs.

    A run stopped at any stage and started again on the same inputs reuses
    the tables it already committed and recomputes the rest.
    """
    feeds, codes = _inputs(spark, base)
    store = TableStore.under_checkpoint_dir(spark, "aml_study")
    run_id = "inputs-" + input_fingerprint(feeds, codes, DEFAULT)
    return run_study(feeds, codes, store, run_id=run_id, resume=True).report


def publish_study_tables(spark: SparkSession, base: str) -> DataFrame:
    """Store the seven result tables and report the rows read back from each."""
    feeds, codes = _inputs(spark, base)
    store = TableStore.under_checkpoint_dir(spark, "aml_study")
    run = run_study(feeds, codes, store)
    return DQ.row_counts({name: run.tables[name] for name in STORED_TABLES})


# -- option variants -------------------------------------------------------


def incidence_link_all_feeds(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base, DEFAULT.but(link_all_feeds=True)).monthly_incidence


def incidence_trimmed_keys(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base, DEFAULT.but(trim_all_keys=True)).monthly_incidence


def incidence_normalized_codes(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base, DEFAULT.but(normalize_all_codes=True)).monthly_incidence


def incidence_aml_prefix(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base, DEFAULT.but(aml_prefix=True)).monthly_incidence


def incidence_all_fixes(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base, ALL_FIXES).monthly_incidence


def events_drop_null_text(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base, DEFAULT.but(drop_null_text=True)).claim_events


def events_parse_each_date(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base, DEFAULT.but(parse_each_date=True)).claim_events


def events_diagnoses_tagged_only(spark: SparkSession, base: str) -> DataFrame:
    return _study(spark, base, DEFAULT.but(tag_diagnoses_only=True)).claim_events


def incidence_washout_sweep(spark: SparkSession, base: str) -> DataFrame:
    return I.incidence_washout_sweep(_study(spark, base).patient_profile)


def incidence_by_flag(spark: SparkSession, base: str) -> DataFrame:
    return I.incidence_by_flag(_study(spark, base).patient_profile)


def incident_patients(spark: SparkSession, base: str) -> DataFrame:
    return I.incident_patients(_study(spark, base).patient_profile)


def time_to_index(spark: SparkSession, base: str) -> DataFrame:
    return I.time_to_index(_study(spark, base).patient_profile)


# -- matching building blocks ---------------------------------------------


def matched_claims_wide(spark: SparkSession, base: str) -> DataFrame:
    feeds, codes = _inputs(spark, base)
    return C.matched_claims_wide(feeds.claim_record, codes)


def matched_claims_header(spark: SparkSession, base: str) -> DataFrame:
    feeds, codes = _inputs(spark, base)
    return C.matched_claims_header(feeds.claims_header, codes)


def matched_claim_ids_normalized(spark: SparkSession, base: str) -> DataFrame:
    feeds, codes = _inputs(spark, base)
    return C.matched_claim_ids_normalized(feeds.claim_diagnosis, codes)


def multi_group_cohorts(spark: SparkSession, base: str) -> DataFrame:
    feeds, codes = _inputs(spark, base)
    return C.multi_group_cohorts(feeds, codes)


# -- whole-population reshaping ------------------------------------------


def wide_code_rows(spark: SparkSession, base: str) -> DataFrame:
    feeds = read_feeds(spark, base)
    return E.wide_code_rows(H.wide_claims(feeds.claim_record)).select(
        "patient_id", "claim_number", "claim_date", "npi", "code_type", "slot", "code"
    )


def header_code_rows(spark: SparkSession, base: str) -> DataFrame:
    feeds = read_feeds(spark, base)
    return E.header_code_rows(H.header_claims(feeds.claims_header, feeds.claims_detail)).select(
        "patient_id", "claim_number", "claim_date", "npi", "code_type", "slot", "code"
    )


def normalized_code_rows(spark: SparkSession, base: str) -> DataFrame:
    feeds = read_feeds(spark, base)
    return E.normalized_code_rows(
        H.normalized_claims(feeds.claim_patient, feeds.claim_diagnosis, feeds.service_line)
    ).select("patient_id", "claim_number", "claim_date", "code_type", "code")


def _population_events(spark: SparkSession, base: str, feeds: Feeds | None = None,
                       codes: DataFrame | None = None) -> DataFrame:
    if feeds is None:
        feeds, codes = _inputs(spark, base)
    return E.population_events(feeds, codes)


def population_events(spark: SparkSession, base: str) -> DataFrame:
    return _population_events(spark, base)


def population_profile(spark: SparkSession, base: str) -> DataFrame:
    return _profile(_population_events(spark, base), study_flags())


# -- reports over the cohort event log and profile ------------------------

def code_frequency(spark: SparkSession, base: str) -> DataFrame:
    return A.code_frequency(_study(spark, base).events)


def provider_patient_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.provider_patient_counts(_study(spark, base).events)


def top_providers(spark: SparkSession, base: str) -> DataFrame:
    return A.top_providers(_study(spark, base).events)


def care_episodes(spark: SparkSession, base: str) -> DataFrame:
    return A.care_episodes(_study(spark, base).events)


def index_event_codes(spark: SparkSession, base: str) -> DataFrame:
    s = _study_reusing_events(spark, base)
    return A.index_event_codes(s.patient_profile, s.events)


def provider_episode_load(spark: SparkSession, base: str) -> DataFrame:
    """Care episodes, patients and events per provider and month."""
    return A.provider_episode_load(_study_reusing_events(spark, base).events)


def index_code_system_mix(spark: SparkSession, base: str) -> DataFrame:
    """Incident patients per month by the coding system of their index AML codes."""
    feeds, codes = _inputs(spark, base)
    s = build_study(feeds, codes, DEFAULT, reuse_events=True)
    return A.index_code_system_mix(s.patient_profile, s.events, codes)


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Incident patients still observed 3, 6 and 12 months after their index month."""
    study = _study_reusing_events(spark, base)
    return A.cohort_retention(study.patient_profile, study.events)


def treatment_after_index(spark: SparkSession, base: str) -> DataFrame:
    """Procedures billed to incident patients within 90 days after their index date."""
    study = _study_reusing_events(spark, base)
    return A.treatment_after_index(study.patient_profile, study.events)


def washout_sensitivity_by_feed(spark: SparkSession, base: str) -> DataFrame:
    """How much each feed's shorter history inflates incidence."""
    study = _study_reusing_events(spark, base)
    return A.washout_sensitivity_by_feed(study.patient_profile, study.events)


def feed_overlap(spark: SparkSession, base: str) -> DataFrame:
    return A.feed_overlap(_study(spark, base).events)


def incidence_by_index_source(spark: SparkSession, base: str) -> DataFrame:
    s = _study_reusing_events(spark, base)
    return A.incidence_by_index_source(s.patient_profile, s.events)


def monthly_prevalence(spark: SparkSession, base: str) -> DataFrame:
    return A.monthly_prevalence(_study(spark, base).events)


def group_transitions(spark: SparkSession, base: str) -> DataFrame:
    return A.group_transitions(_study(spark, base).patient_profile)


def diagnosis_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return A.diagnosis_cooccurrence(_study(spark, base).events)


def cross_feed_claim_collisions(spark: SparkSession, base: str) -> DataFrame:
    return A.cross_feed_claim_collisions(_study(spark, base).events)


def cohort_without_events(spark: SparkSession, base: str) -> DataFrame:
    s = _study(spark, base)
    return A.cohort_without_events(s.cohort_combined, s.cohort_normalized, s.patient_profile)


def patient_timeline(spark: SparkSession, base: str) -> DataFrame:
    return A.patient_timeline(_study_reusing_events(spark, base).events)


def cohort_attrition(spark: SparkSession, base: str) -> DataFrame:
    """Rows at each study stage, from per-feed cohorts to incident patients."""
    s = _study_reusing_events(spark, base)
    counts = DQ.row_counts(
        {
            "cohort_wide": s.cohort_wide,
            "cohort_header": s.cohort_header,
            "cohort_normalized": s.cohort_normalized,
            "cohort_combined": s.cohort_combined,
            "history_wide": s.history_wide,
            "history_header": s.history_header,
            "history_normalized": s.history_normalized,
            "claim_events": s.events,
            "patient_profile": s.patient_profile,
            "ml_any": s.patient_profile.where(F.col("ml_any") == 1),
            "aml_any": s.patient_profile.where(F.col("aml_any") == 1),
        }
    )
    incident = s.monthly_incidence.agg(
        F.coalesce(F.sum("pat_count"), F.lit(0)).cast("bigint").alias("row_count")
    ).select(F.lit("incident").alias("table_name"), "row_count")
    return counts.unionByName(incident).withColumnRenamed("table_name", "stage")


# -- whole-population reports ---------------------------------------------


def monthly_active_patients(spark: SparkSession, base: str) -> DataFrame:
    return A.monthly_active_patients(_population_events(spark, base))


def approx_monthly_active_patients(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_monthly_active_patients(_population_events(spark, base))


def approx_top_codes(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_top_codes(_population_events(spark, base))


# -- outcomes, against everyone observed -----------------------------------


def _population(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Profile and event log of all patients; the log is computed once."""
    events = written(_population_events(spark, base))
    return _profile(events, study_flags()), events


def hospital_stays(spark: SparkSession, base: str) -> DataFrame:
    """Hospital stays of the cohort, with readmissions within 30 days."""
    feeds, codes = _inputs(spark, base)
    return U.hospital_stays(feeds.claim_record, build_study(feeds, codes).cohort_combined)


def drug_eras(spark: SparkSession, base: str) -> DataFrame:
    """Periods of continuous use of each drug, relative to the first AML code."""
    study = _study(spark, base)
    return U.drug_eras(study.history_normalized, study.patient_profile)


# -- raw feed quality ------------------------------------------------------

FEED_TABLES = ("claim_record", "claims_header", "claims_detail", "claim_patient", "claim_diagnosis", "service_line")


def _feed_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    feeds = read_feeds(spark, base)
    return {name: feeds.table(name) for name in FEED_TABLES}


def _text_date_columns(feeds: Feeds):
    return [
        ("claim_patient", feeds.claim_patient, "processdate"),
        ("service_line", feeds.service_line, "servicestart"),
        ("service_line", feeds.service_line, "processdate"),
    ]


def feed_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return DQ.feed_null_profile(_feed_tables(spark, base))


def text_date_validation(spark: SparkSession, base: str) -> DataFrame:
    """Counts per text date column; invalid values are quarantined to the store."""
    feeds = read_feeds(spark, base)
    columns = _text_date_columns(feeds)
    store = TableStore.under_checkpoint_dir(spark, "feed_quality")
    store.write("invalid_text_dates", DQ.invalid_date_rows(columns))
    return DQ.text_date_validation(columns)


def duplicate_row_report(spark: SparkSession, base: str) -> DataFrame:
    return DQ.duplicate_row_report(_feed_tables(spark, base))


def orphan_child_rows(spark: SparkSession, base: str) -> DataFrame:
    """Orphan counts per child table; the orphan rows are quarantined to the store."""
    feeds = read_feeds(spark, base)
    store = TableStore.under_checkpoint_dir(spark, "feed_quality")
    for name, child, key, parent, parent_key in DQ.orphan_relations(feeds):
        store.write(f"orphan_{name}", DQ.orphans(child, key, parent, parent_key))
    return DQ.orphan_child_rows(feeds)


def claim_number_versions(spark: SparkSession, base: str) -> DataFrame:
    return DQ.claim_number_versions(read_feeds(spark, base).claim_record)


def code_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    feeds, codes = _inputs(spark, base)
    return DQ.code_spelling_variants(feeds, codes)


def patient_key_index(spark: SparkSession, base: str) -> DataFrame:
    return DQ.patient_key_index(read_feeds(spark, base))


def hot_patient_keys(spark: SparkSession, base: str) -> DataFrame:
    return DQ.hot_patient_keys(read_feeds(spark, base))


def monthly_claim_volume(spark: SparkSession, base: str) -> DataFrame:
    return DQ.monthly_claim_volume(read_feeds(spark, base))


def processing_lag(spark: SparkSession, base: str) -> DataFrame:
    return DQ.processing_lag(read_feeds(spark, base).service_line)


def approx_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return DQ.approx_lag_quantiles(read_feeds(spark, base).service_line)


def approx_provider_reach(spark: SparkSession, base: str) -> DataFrame:
    return DQ.approx_provider_reach(read_feeds(spark, base).claim_record)


# -- graph jobs --------------------------------------------------------------


def identity_components(spark: SparkSession, base: str) -> DataFrame:
    return G.identity_components(read_feeds(spark, base).claim_patient)


def provider_communities(spark: SparkSession, base: str) -> DataFrame:
    return G.provider_communities(_study(spark, base).events)


def provider_referral_rank(spark: SparkSession, base: str) -> DataFrame:
    return G.provider_referral_rank(read_feeds(spark, base).claim_record)


# -- streaming jobs ------------------------------------------------------------


# -- models and samples ------------------------------------------------------


def aml_onset_model(spark: SparkSession, base: str) -> DataFrame:
    s = _study(spark, base)
    scored, _ = L.aml_onset_model(s.patient_profile, s.events)
    return scored


def patient_code_clusters(spark: SparkSession, base: str) -> DataFrame:
    return L.patient_code_clusters(_study(spark, base).events)


def sampled_claim_audit(spark: SparkSession, base: str) -> DataFrame:
    return SA.sampled_claim_audit(read_feeds(spark, base).claim_record)
