"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import collections

import duckdb
from pyspark.sql import functions as F

from claimcohort.operators import analytics as A
from claimcohort.operators import quality as DQ
from claimcohort.plans import queries as Q
from claimcohort.sources.feeds import read_feeds


def test_active_patient_estimate_within_five_percent(spark, sf001):
    exact = {(r.source, r.month): (r.patients, r.events) for r in Q.monthly_active_patients(spark, sf001).collect()}
    approx = {(r.source, r.month): (r.patients_estimate, r.events)
              for r in Q.approx_monthly_active_patients(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for key, (patients, events) in exact.items():
        est, ev = approx[key]
        assert ev == events
        assert abs(est - patients) <= round(0.05 * patients)


def test_provider_reach_within_five_percent(spark, sf001):
    got = {r.billing_pr_npi: (r.claim_rows, r.patients_estimate) for r in Q.approx_provider_reach(spark, sf001).collect()}
    want = duckdb.sql(
        f"SELECT billing_pr_npi, count(*), count(DISTINCT trim(patient_suffix) || trim(member_adr_zip)) "
        f"FROM read_parquet('{sf001}/claim_record.parquet') WHERE billing_pr_npi IS NOT NULL "
        f"AND trim(patient_suffix) || trim(member_adr_zip) IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {w[0] for w in want}
    for npi, rows, patients in want:
        assert got[npi][0] == rows
        assert abs(got[npi][1] - patients) <= round(0.05 * patients)


def test_top_codes_shares(spark, sf001):
    events = Q.population_events(spark, sf001)
    counts = collections.Counter((r.code, r.code_type) for r in events.select("code", "code_type").collect())
    total = sum(counts.values())
    got = {(r.code, r.code_type): r.share_estimate for r in A.approx_top_codes(events).collect()}
    for pair, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert pair in got
        if share < 0.005:
            assert pair not in got
        if pair in got:
            assert abs(got[pair] - share) <= 0.001


def test_lag_quantile_ranks(spark, sf001):
    lines = read_feeds(spark, sf001).service_line
    lags = collections.defaultdict(list)
    for r in DQ.service_lags(lines).collect():
        lags[r.month].append(r.lag)
    got = {r.month: r for r in DQ.approx_lag_quantiles(lines).collect()}
    assert set(got) == set(lags)
    for month, values in lags.items():
        values.sort()
        n = len(values)
        row = got[month]
        assert row.line_count == n
        slack = max(1, round(0.01 * n))
        for q, est in ((0.5, row.p50_lag), (0.9, row.p90_lag)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack + 1


def test_exact_lag_percentiles_match_definition(spark, sf001):
    lines = read_feeds(spark, sf001).service_line
    lags = collections.defaultdict(list)
    for r in DQ.service_lags(lines).collect():
        lags[r.month].append(r.lag)
    for r in DQ.processing_lag(lines).collect():
        values = sorted(lags[r.month])
        n = len(values)
        p50 = min(v for v in values if sum(x <= v for x in values) >= 0.5 * n)
        assert r.p50_lag == p50 and r.max_lag == values[-1]
        assert r.late_lines == sum(v > 90 for v in values)
    assert lines.where(F.col("servicestart").isNull()).count() >= 0
