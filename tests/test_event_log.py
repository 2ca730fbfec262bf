"""How the event log is built, stored and read: whole claims are shuffled, and large tables are written once."""

from __future__ import annotations

import datetime

from claimcohort.operators.events import DIAG, PROC, claim_code_events, merge_claims, normalized_claim_codes
from claimcohort.operators.history import of_cohort
from claimcohort.operators.incremental import FEED_NAMES
from claimcohort.plans.incremental import merge_profile
from claimcohort.plans.queries import _inputs, _population, _population_events, _study_reusing_events
from claimcohort.plans.study import build_study
from claimcohort.sources.feeds import Feeds

CLAIMS = "patient_id string, claim_number string, claim_date date, npi string, source string, codes array<string>"


def plan(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_rows_of_a_claim_are_merged_and_null_keys_stay(spark):
    day = datetime.date(2020, 1, 2)
    rows = [
        ("A", "1", day, "9", "wide", ["dX", "pX"]), ("A", "1", day, "9", "wide", ["dX", "dY", "dY"]),
        ("A", "1", day, "9", "header", ["dX"]), ("A", None, None, None, "wide", ["d"]), ("A", None, None, None, "wide", ["d"]),
    ]
    events = claim_code_events(merge_claims(spark.createDataFrame(rows, CLAIMS))).collect()
    assert sorted((r.source, r.claim_number or "", r.code_type, r.code) for r in events) == [
        ("header", "1", DIAG, "X"), ("wide", "", DIAG, ""), ("wide", "1", DIAG, "X"), ("wide", "1", DIAG, "Y"), ("wide", "1", PROC, "X"),
    ]


def test_codes_get_rows_of_their_own_only_after_the_shuffle(spark, sf0001):
    lines = plan(_population_events(spark, sf0001))
    dealt = next(i for i, line in enumerate(lines) if "RepartitionByExpression" in line)
    # A plan lists later steps first.
    assert any("Generate explode" in line for line in lines[:dealt])
    assert not any("Expand" in line for line in lines[dealt:])


def test_claims_are_not_sorted_to_find_those_of_the_cohort(spark):
    claims = spark.createDataFrame([("A", "1"), ("A", "1"), ("B", "2"), (None, "3")], "patient_id string, claim_number string")
    cohort = spark.createDataFrame([("A",), (None,), ("C",)], "patient_id string")
    # Too large to be broadcast, as a cohort of millions is.
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = of_cohort(claims, cohort)
        assert [tuple(r) for r in found.collect()] == [("A", "1"), ("A", "1")]
        assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_event_logs_that_are_read_again_are_compressed_files(spark, sf0001):
    profile, events = _population(spark, sf0001)
    assert events.inputFiles() and profile.inputFiles()
    assert _study_reusing_events(spark, sf0001).events.inputFiles()


def test_merging_a_load_reads_the_touched_rows_from_files(spark, sf0001):
    feeds, codes = _inputs(spark, sf0001)
    none = Feeds(**{name: feeds.table(name).limit(0) for name in FEED_NAMES})
    stored = build_study(none, codes).patient_profile
    merged, whole = plan(merge_profile(stored, none, feeds, codes)), plan(build_study(feeds, codes).patient_profile)
    assert sum("Join" in line for line in merged) <= 2 * sum("Join" in line for line in whole) + 1


def test_normalized_codes_are_told_apart_without_a_table_in_memory(spark):
    # Made-up claim: two lines of one day share a procedure, a third is of another day.
    patients = spark.createDataFrame([("K", None, None, "1", "C", "2017-01-01")] * 2,
                                     "key1 string, key2 string, key3 string, zip3 string, claimid string, processdate string")
    diagnoses = spark.createDataFrame([("C", "x"), ("C", "y")], "claimid string, diagnosiscode string")
    lines = spark.createDataFrame(
        [("C", "2017-01-02", None, None, "p"), ("C", "2017-01-02", None, None, "p"), ("C", "2017-01-03", None, None, None)],
        "claimid string, servicestart string, processdate string, drugcode string, procedurecode string")
    found = normalized_claim_codes(patients, diagnoses, lines)
    assert {(r.claim_date.day, r.code_type, r.code) for r in found.collect()} == {
        (2, PROC, "P"), (2, DIAG, "X"), (2, DIAG, "Y"), (3, DIAG, "X"), (3, DIAG, "Y")}
    # Only the claims themselves are made distinct by a table; their lines and codes are not.
    assert sum(line.strip(" :+-").startswith("Aggregate") for line in plan(found)) == 1
