"""Laws the study must obey whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimcohort.functions import month_gap, parse_iso_date
from claimcohort.operators import analytics as A
from claimcohort.operators.events import normalized_claim_codes, normalized_code_rows
from claimcohort.operators.history import normalized_claims
from claimcohort.operators.incidence import incidence_washout_sweep, monthly_incidence
from claimcohort.options import ALL_FIXES, DEFAULT
from claimcohort.plans.queries import _inputs
from claimcohort.plans.study import build_study
from compare import as_bag, rows_of_spark


def test_month_gap_counts_calendar_boundaries(spark):
    df = spark.createDataFrame([("2017-01-31", "2017-02-01"), ("2017-01-01", "2017-01-31"), ("2016-12-31", "2017-01-01")],
                               "a string, b string")
    got = [r[0] for r in df.select(month_gap(F.to_date("a"), F.to_date("b"))).collect()]
    assert got == [1, 0, 1]


def test_iso_dates_are_strict(spark):
    # Made-up date texts in the layouts and dirt the normalized feed carries.
    texts = ["2017-03-05", "2016-02-30", "03/05/2017", "20170305", " 2017-03-05", "2017-3-5", "NULL", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date("t")).collect()]
    assert got[0] is not None and all(v is None for v in got[1:])


def test_repeated_and_shuffled_input_changes_nothing(spark, sf0001):
    feeds, codes = _inputs(spark, sf0001)
    base = build_study(feeds, codes)
    doubled = feeds.with_tables(
        **{n: feeds.table(n).unionByName(feeds.table(n)).orderBy(F.rand(7))
           for n in ("claim_record", "claims_header", "claims_detail", "claim_patient", "claim_diagnosis", "service_line")}
    )
    twice = build_study(doubled, codes.unionByName(codes))
    assert as_bag(rows_of_spark(twice.events)) == as_bag(rows_of_spark(base.events))
    assert as_bag(rows_of_spark(twice.patient_profile)) == as_bag(rows_of_spark(base.patient_profile))
    assert rows_of_spark(twice.monthly_incidence) == rows_of_spark(base.monthly_incidence)


def test_profile_laws(spark, sf0001):
    feeds, codes = _inputs(spark, sf0001)
    s = build_study(feeds, codes)
    total = s.patient_profile.agg(F.sum("claim_count")).first()[0]
    assert total == s.events.count()
    bad = s.patient_profile.where(
        (F.col("first_claim_date") > F.col("aml_any_init_date"))
        | (F.col("aml_any_init_date") > F.col("last_claim_date"))
    ).count()
    assert bad == 0


def test_longer_washout_never_raises_counts(spark, sf0001):
    feeds, codes = _inputs(spark, sf0001)
    profile = build_study(feeds, codes).patient_profile
    sweep = {(r.washout_months, r.month): r.pat_count for r in incidence_washout_sweep(profile).collect()}
    for (w, m), n in sweep.items():
        if w > 0:
            assert sweep.get((w - 1, m), 0) >= n
    one = {r.month: r.pat_count for r in monthly_incidence(profile).collect()}
    assert one == {m: n for (w, m), n in sweep.items() if w == 1}


def test_timeline_is_numbered_without_gaps(spark, sf0001):
    feeds, codes = _inputs(spark, sf0001)
    timeline = A.patient_timeline(build_study(feeds, codes).events)
    per = timeline.groupBy("patient_id").agg(F.count("*").alias("n"), F.min("seq").alias("lo"),
                                             F.max("seq").alias("hi"), F.count_distinct("seq").alias("d"))
    assert per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
    rows = timeline.select("patient_id", "seq").collect()
    assert rows == sorted(rows, key=lambda r: (r.patient_id, r.seq))


def test_claim_events_stored_order(spark, sf0001):
    feeds, codes = _inputs(spark, sf0001)
    rows = build_study(feeds, codes).claim_events.select("patient_id", "claim_date", "claim_number").collect()
    keys = [(r.patient_id, r.claim_date is None, str(r.claim_date), r.claim_number is None, r.claim_number or "")
            for r in rows]
    assert keys == sorted(keys)


def test_episode_laws(spark, sf0001):
    feeds, codes = _inputs(spark, sf0001)
    events = build_study(feeds, codes).events
    episodes = A.care_episodes(events)
    dated = events.where(F.col("claim_date").isNotNull()).count()
    assert episodes.agg(F.sum("events")).first()[0] == dated
    rows = sorted(episodes.collect(), key=lambda r: (r.patient_id, r.episode_no))
    for prev, cur in zip(rows, rows[1:]):
        if prev.patient_id == cur.patient_id:
            assert (cur.start_date - prev.end_date).days > 30


@pytest.mark.parametrize("opts", [DEFAULT, ALL_FIXES])
def test_normalized_codes_equal_those_of_crossed_claims(spark, sf0001, opts):
    feeds, _ = _inputs(spark, sf0001)
    tables = (feeds.claim_patient, feeds.claim_diagnosis, feeds.service_line, opts)
    columns = ["patient_id", "claim_number", "claim_date", "code_type", "code"]
    crossed = normalized_code_rows(normalized_claims(*tables)).select(columns).distinct()
    direct = normalized_claim_codes(*tables).select(columns).distinct()
    assert as_bag(rows_of_spark(direct)) == as_bag(rows_of_spark(crossed))
