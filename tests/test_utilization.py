"""Hospital stays and drug eras on hand-worked claims."""

from __future__ import annotations

import datetime as dt

from claimcohort.operators import utilization as U


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def test_nested_adjoining_and_chained_claims_are_one_stay(spark):
    rows = [
        ("A ", "1", "c1", "2020-01-01", "2020-01-20"),
        ("A", "1", "c2", "2020-01-03", "2020-01-05"),  # nested
        ("A", " 1", "c3", "2020-01-21", None),  # adjoins the first, not the nested one
        ("A", "1", "c4", "2020-01-22", "2020-01-02"),  # an end before its start covers one day
        ("A", "1", "c4", "2020-01-22", "2020-01-02"),
        ("A", "1", None, "2020-01-24", "2020-01-25"),  # one day free in between
        ("A", "1", "c6", "2020-03-01", "2020-03-02"),
        ("A", "1", "c7", None, "2020-03-03"),
        ("B", "1", "c8", "2020-01-01", None),
        ("C", "1", "c9", "2020-01-01", None),
        (None, "1", "c0", "2020-01-01", None),
    ]
    schema = "patient_suffix string, member_adr_zip string, claim_number string, admission_date date, statement_to date"
    claims = spark.createDataFrame([(*r[:3], *map(d, r[3:])) for r in rows], schema)
    cohort = spark.createDataFrame([("A1",), ("B1",), (None,)], "patient_id string")
    assert sorted(map(tuple, U.hospital_stays(claims, cohort).collect())) == [
        ("A1", 1, d("2020-01-01"), d("2020-01-22"), 4, 2, True),
        ("A1", 2, d("2020-01-24"), d("2020-01-25"), 0, 36, False),
        ("A1", 3, d("2020-03-01"), d("2020-03-02"), 1, None, False),
        ("B1", 1, d("2020-01-01"), d("2020-01-01"), 1, None, False),
    ]


def test_drug_eras_split_after_thirty_days(spark):
    rows = [
        ("A", "n1", "2020-01-01"), ("A", "n1", "2020-01-31"), ("A", "n1", "2020-01-31"), ("A", "n1", "2020-03-02"),
        ("A", " n1", "2020-01-02"), ("A", None, "2020-01-02"), ("A", "n1", None), ("B", "n1", "2020-01-02"),
    ]
    history = spark.createDataFrame([(p, n, d(t)) for p, n, t in rows], "patient_id string, ndc string, claim_date date")
    profile = spark.createDataFrame([("A", d("2020-02-01"))], "patient_id string, aml_any_init_date date")
    assert sorted(map(tuple, U.drug_eras(history, profile).collect())) == [
        ("A", " n1", 1, d("2020-01-02"), d("2020-01-02"), 1, -30),
        ("A", "n1", 1, d("2020-01-01"), d("2020-01-31"), 2, -31),
        ("A", "n1", 2, d("2020-03-02"), d("2020-03-02"), 1, 30),
        ("B", "n1", 1, d("2020-01-02"), d("2020-01-02"), 1, None),
    ]
