"""Physical plans stay on the fast path: no nested loops, no Python, pruned scans."""

from __future__ import annotations

import pytest

from claimcohort.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["cohort_wide", "cohort_header", "cohort_normalized", "history_normalized", "claim_events",
     "patient_profile", "monthly_incidence", "population_events", "provider_patient_counts",
     "patient_timeline", "care_episodes", "diagnosis_cooccurrence", "feed_null_profile",
     "provider_episode_load", "cohort_retention", "index_code_system_mix"],
)
def test_no_nested_loop_or_python(spark, sf0001, name):
    plan = _plan(getattr(Q, name)(spark, sf0001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_cohort_match_is_broadcast_hash_join(spark, sf0001):
    plan = _plan(Q.cohort_wide(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_unpivot_scans_each_feed_once(spark, sf0001):
    plan = _plan(Q.wide_code_rows(spark, sf0001))
    assert plan.count("claim_record.parquet") == 1
    assert "Expand" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(Q.approx_provider_reach(spark, sf0001))
    scan = [line for line in plan.splitlines() if "claim_record.parquet" in line or "ReadSchema" in line]
    text = " ".join(scan)
    assert "billing_pr_npi" in text and "primary_diagnosis" not in text
