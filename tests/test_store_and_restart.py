"""Stored tables are replaced whole, dropped safely, and a stopped study resumes cleanly."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from claimcohort.plans import queries as Q
from claimcohort.plans.queries import _inputs
from claimcohort.plans.study import STORED_TABLES, StudyStopped, build_study, run_study
from claimcohort.sources.store import TableStore
from compare import as_bag, rows_of_spark


def _store(spark, label):
    return TableStore(spark, tempfile.mkdtemp(prefix=f"claimcohort-{label}-"))


def test_replace_and_drop(spark):
    store = _store(spark, "store")
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert store.drop("t") is True
    assert store.read("t") is None
    assert store.drop("t") is False
    assert store.drop("never_written") is False


def test_rerun_replaces_every_table(spark, sf0001):
    feeds, codes = _inputs(spark, sf0001)
    store = _store(spark, "rerun")
    first = run_study(feeds, codes, store)
    counts = {n: first.tables[n].count() for n in STORED_TABLES}
    second = run_study(feeds, codes, store)
    assert {n: store.read(n).count() for n in STORED_TABLES} == counts
    assert as_bag(rows_of_spark(second.report)) == as_bag(rows_of_spark(first.report))
    assert store.read("cohort_wide") is None and store.read("cohort_header") is None
    assert sorted(store.tables()) == sorted(STORED_TABLES)


@pytest.mark.parametrize("stage", ["cohort_normalized", "history_header", "claim_events"])
def test_resume_after_stop_equals_clean_run(spark, sf0001, stage):
    feeds, codes = _inputs(spark, sf0001)
    clean = build_study(feeds, codes)
    store = _store(spark, "resume")
    with pytest.raises(StudyStopped):
        run_study(feeds, codes, store, run_id="r1", resume=True, stop_after=stage)
    run = run_study(feeds, codes, store, run_id="r1", resume=True)
    again = run_study(feeds, codes, store, run_id="r1", resume=True)
    expected = {
        "cohort_normalized": clean.cohort_normalized,
        "cohort_combined": clean.cohort_combined,
        "history_wide": clean.history_wide,
        "history_header": clean.history_header,
        "history_normalized": clean.history_normalized,
        "claim_events": clean.events,
        "patient_profile": clean.patient_profile,
    }
    for name, df in expected.items():
        assert as_bag(rows_of_spark(store.read(name))) == as_bag(rows_of_spark(df)), name
    assert rows_of_spark(run.report) == rows_of_spark(clean.monthly_incidence)
    assert rows_of_spark(again.report) == rows_of_spark(clean.monthly_incidence)


def test_replaced_input_files_give_a_new_report(spark, sf0001, sf001):
    folder = tempfile.mkdtemp(prefix="claimcohort-inputs-")
    for source in (sf0001, sf001):
        for table in os.listdir(source):
            if table.startswith(("claim", "service", "dx")):
                shutil.copyfile(os.path.join(source, table), os.path.join(folder, table))
        spark.catalog.refreshByPath(folder)
        got = rows_of_spark(Q.aml_study_restart(spark, folder))
        assert as_bag(got) == as_bag(rows_of_spark(Q.monthly_incidence(spark, source)))
