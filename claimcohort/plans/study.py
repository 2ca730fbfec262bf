"""The cohort study as one plan: cohorts, histories, events, profile, report.

``build_study`` composes the stages lazily, so Catalyst sees the whole plan
and reuses shared exchanges. ``run_study`` runs the same stages one by one,
storing each result table whole and reading it back for the next stage;
that cuts lineage between stages, lets a failed or stopped run resume, and
leaves every stored table either at its earlier or at its new version.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.operators.cohort import (
    cohort_combined,
    cohort_header,
    cohort_normalized,
    cohort_wide,
    union_cohorts,
)
from claimcohort.operators.events import build_events, normalized_claim_codes, normalized_code_rows, sort_events
from claimcohort.operators.history import history_header, history_normalized, history_wide
from claimcohort.operators.incidence import monthly_incidence
from claimcohort.operators.profile import patient_profile, study_flags
from claimcohort.options import DEFAULT, StudyOptions
from claimcohort.sources.feeds import Feeds
from claimcohort.sources.store import TableStore, checkpointed, written

# Result tables kept after a run, in the order they are produced.
STORED_TABLES = (
    "cohort_normalized",
    "cohort_combined",
    "history_wide",
    "history_header",
    "history_normalized",
    "claim_events",
    "patient_profile",
)
# Per-feed cohorts that only feed the combined cohort and are dropped afterwards.
INTERMEDIATE_TABLES = ("cohort_wide", "cohort_header")


@dataclass(frozen=True)
class Study:
    """Every table of one study, as DataFrames."""

    cohort_wide: DataFrame
    cohort_header: DataFrame
    cohort_normalized: DataFrame
    cohort_combined: DataFrame
    history_wide: DataFrame
    history_header: DataFrame
    history_normalized: DataFrame
    events: DataFrame
    patient_profile: DataFrame
    monthly_incidence: DataFrame

    @property
    def claim_events(self) -> DataFrame:
        """The event log in timeline order, as it is stored."""
        return sort_events(self.events)


def _pull_cohorts(cw: DataFrame, ch: DataFrame, cn: DataFrame, combined: DataFrame,
                  opts: StudyOptions) -> tuple[DataFrame, DataFrame]:
    """Cohorts selecting (wide and header history, normalized history)."""
    if opts.link_all_feeds:
        linked = union_cohorts(cw, ch, cn)
        return linked, linked
    return combined, cn


def build_study(feeds: Feeds, codes: DataFrame, opts: StudyOptions = DEFAULT,
                reuse_events: bool = False) -> Study:
    """All study tables as one lazy plan.

    With ``reuse_events`` the cohorts and the event log are computed once and
    written, and all later tables are built on the written copies: for
    reports that read them more than once, so the feeds are matched and
    reshaped once instead of once per use.
    """
    cw = cohort_wide(feeds.claim_record, codes, opts)
    ch = cohort_header(feeds.claims_header, codes, opts)
    cn = cohort_normalized(feeds.claim_patient, feeds.claim_diagnosis, codes, opts)
    if reuse_events:
        cw, ch, cn = checkpointed(cw), checkpointed(ch), checkpointed(cn)
    combined = cohort_combined(cw, ch)
    pull_main, pull_normalized = _pull_cohorts(cw, ch, cn, combined, opts)
    hw = history_wide(feeds.claim_record, pull_main, opts)
    hh = history_header(feeds.claims_header, feeds.claims_detail, pull_main, opts)
    hn = history_normalized(
        feeds.claim_patient, feeds.claim_diagnosis, feeds.service_line, pull_normalized, opts
    )
    normalized_codes = normalized_claim_codes(
        feeds.claim_patient, feeds.claim_diagnosis, feeds.service_line, opts, pull_normalized
    )
    events = build_events(hw, hh, normalized_codes, codes, opts)
    if reuse_events:
        events = written(events)
    profile = patient_profile(events, study_flags(opts))
    report = monthly_incidence(profile, months=opts.washout_months)
    return Study(cw, ch, cn, combined, hw, hh, hn, events, profile, report)


# Raise this when a change to the study's logic makes stored tables stale.
STUDY_VERSION = 2


class StudyStopped(RuntimeError):
    """Raised by ``run_study`` when asked to stop after a stage."""


def input_fingerprint(feeds: Feeds, codes: DataFrame, opts: StudyOptions) -> str:
    """Stable id of a study's inputs: the files it reads, their sizes and times, its options and its logic.

    Spark lists the files without opening them and reduces the list to one
    row, so only their names reach the driver.
    """
    files: list[str] = []
    for name in ("claim_record", "claims_header", "claims_detail", "claim_patient",
                 "claim_diagnosis", "service_line"):
        files += sorted(feeds.table(name).inputFiles())
    files += sorted(codes.inputFiles())
    listed = codes.sparkSession.read.format("binaryFile").load([unquote(f) for f in files])
    state = listed.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    digest = hashlib.sha256(repr((STUDY_VERSION, tuple(state), opts)).encode()).hexdigest()
    return digest[:24]


@dataclass(frozen=True)
class StudyRun:
    """Outcome of a stored run: the report and the tables read back from the store."""

    run_id: str
    report: DataFrame
    tables: dict[str, DataFrame]


def run_study(
    feeds: Feeds,
    codes: DataFrame,
    store: TableStore,
    opts: StudyOptions = DEFAULT,
    run_id: str | None = None,
    resume: bool = False,
    stop_after: str | None = None,
) -> StudyRun:
    """Run the study stage by stage, replacing each stored table whole.

    With ``resume`` a stage whose table was already committed by the same
    ``run_id`` is read back instead of recomputed, so a run stopped at any
    point can be started again and ends with the same tables as a clean run.
    ``stop_after`` names a stage after which to stop (for drills).
    """
    run_id = run_id or uuid.uuid4().hex
    done: dict[str, DataFrame] = {}

    def stage(name: str, compute) -> DataFrame:
        if resume and store.committed_run(name) == run_id:
            done[name] = store.read(name)
        else:
            done[name] = store.write(name, compute(), run_id=run_id)
        if stop_after == name:
            raise StudyStopped(name)
        return done[name]

    # The per-feed wide and header cohorts only feed the combined cohort and
    # are not kept, so they stay lazy inside the combined cohort's plan.
    cw = cohort_wide(feeds.claim_record, codes, opts)
    ch = cohort_header(feeds.claims_header, codes, opts)
    cn = stage(
        "cohort_normalized",
        lambda: cohort_normalized(feeds.claim_patient, feeds.claim_diagnosis, codes, opts),
    )
    combined = stage("cohort_combined", lambda: cohort_combined(cw, ch))
    if opts.link_all_feeds:
        pull_main = pull_normalized = stage("cohort_linked", lambda: union_cohorts(combined, cn))
    else:
        pull_main, pull_normalized = combined, cn
    hw = stage("history_wide", lambda: history_wide(feeds.claim_record, pull_main, opts))
    hh = stage(
        "history_header",
        lambda: history_header(feeds.claims_header, feeds.claims_detail, pull_main, opts),
    )
    hn = stage(
        "history_normalized",
        lambda: history_normalized(
            feeds.claim_patient, feeds.claim_diagnosis, feeds.service_line, pull_normalized, opts
        ),
    )
    events = stage("claim_events", lambda: sort_events(build_events(hw, hh, normalized_code_rows(hn), codes, opts)))
    profile = stage("patient_profile", lambda: patient_profile(events, study_flags(opts)))
    for name in INTERMEDIATE_TABLES:
        store.drop(name)
    report = monthly_incidence(profile, months=opts.washout_months)
    return StudyRun(run_id, report, {name: done[name] for name in STORED_TABLES})
