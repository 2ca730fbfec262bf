"""Episode load per provider, retention after the index month, and index coding systems.

Each report is checked on a few hand-built rows whose answer is worked out
by hand; the rows include NULL dates, empty and NULL providers, a code used
twice on one day and an episode that crosses a month boundary.
"""

from __future__ import annotations

import datetime as dt

from claimcohort.operators import analytics as A
from compare import as_bag, rows_of_spark

EVENTS = (
    "patient_id string, claim_number string, claim_date date, npi string, "
    "source string, code_type string, code string, aml_group string"
)
PROFILE = (
    "patient_id string, aml_any int, first_claim_date date, aml_any_init_date date, last_claim_date date"
)
CODES = "aml_group string, code_system string, diag_code string"


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def test_provider_episode_load_by_hand(spark):
    rows = [
        ("P1", "c1", "2020-01-01", "A", "wide", "diag", "X1", None),
        ("P1", "c1", "2020-01-01", "A", "wide", "diag", "X2", None),
        ("P1", "c2", "2020-01-20", "A", "wide", "diag", "X1", "AML"),
        ("P1", "c3", "2020-03-15", "A", "header", "diag", "X1", None),
        ("P1", "c4", "2020-03-15", "B", "header", "proc", "Y1", None),
        ("P1", "c5", "2020-03-16", "", "header", "diag", "X1", None),
        ("P1", "c6", None, "A", "wide", "diag", "X1", None),
        ("P2", "c7", "2020-01-31", "A", "wide", "diag", "X1", None),
        ("P2", "c8", "2020-02-01", "A", "wide", "diag", "X1", None),
        ("P2", "c9", "2020-02-01", None, "wide", "diag", "X3", None),
    ]
    events = spark.createDataFrame([(*r[:2], d(r[2]), *r[3:]) for r in rows], EVENTS)
    got = rows_of_spark(A.provider_episode_load(events))
    # npi, month, episodes, patients, events
    assert as_bag(got) == as_bag(
        [
            ("A", 202001, 2, 2, 4),
            ("A", 202002, 1, 1, 1),
            ("A", 202003, 1, 1, 1),
            ("B", 202003, 1, 1, 1),
        ]
    )


def test_cohort_retention_by_hand(spark):
    rows = [
        ("X1", 1, "2019-01-10", "2019-03-05", "2019-09-30"),
        ("X2", 1, "2019-03-01", "2019-03-20", "2019-03-20"),
        ("X3", 1, "2018-12-01", "2019-03-01", "2020-03-01"),
        ("X4", None, "2018-01-01", None, "2020-06-30"),
        ("X5", 1, "2020-01-01", "2020-02-10", "2020-06-01"),
        ("X6", 1, None, "2020-02-10", "2020-06-01"),
    ]
    profile = spark.createDataFrame([(r[0], r[1], *[d(x) for x in r[2:]]) for r in rows], PROFILE)
    dates = [(r[0], None, x, None, "wide", "diag", "X1", None) for r in rows for x in (r[2], r[4]) if x]
    dates.append(("X2", None, "2099-12-31", None, "wide", "diag", "X1", None))  # a placeholder date
    events = spark.createDataFrame([(*r[:2], d(r[2]), *r[3:]) for r in dates], EVENTS)
    got = rows_of_spark(A.cohort_retention(profile, events, as_of=d("2021-01-01")))
    # index_month, horizon_months, patients, retained, retained_share, followup_complete
    assert as_bag(got) == as_bag(
        [
            (201903, 3, 2, 2, 1.0, True),
            (201903, 6, 2, 2, 1.0, True),
            (201903, 12, 2, 1, 0.5, True),
            (202002, 3, 1, 1, 1.0, True),
            (202002, 6, 1, 0, 0.0, False),
            (202002, 12, 1, 0, 0.0, False),
        ]
    )


def test_index_code_system_mix_by_hand(spark):
    profile = spark.createDataFrame(
        [
            ("Y1", 1, d("2020-01-01"), d("2020-05-03"), d("2020-06-01")),
            ("Y2", 1, d("2019-12-01"), d("2020-05-10"), d("2020-05-10")),
            ("Y3", 1, d("2020-05-01"), d("2020-05-12"), d("2020-05-12")),
        ],
        PROFILE,
    )
    events = spark.createDataFrame(
        [
            ("Y1", "a", d("2020-05-03"), "N", "wide", "diag", "C9200", "AML"),
            ("Y1", "b", d("2020-05-03"), "N", "header", "diag", "20500", "AML"),
            ("Y1", "c", d("2020-05-03"), "N", "header", "diag", "20500", "AML"),
            ("Y2", "d", d("2020-05-10"), "N", "wide", "diag", "C9200", "AML"),
            ("Y2", "e", d("2020-04-01"), "N", "wide", "diag", "20500", "AML"),
            ("Y2", "f", d("2020-05-10"), "N", "wide", "diag", "C9400", "OTHER_ML"),
            ("Y3", "g", d("2020-05-12"), "N", "wide", "diag", "C9200", "AML"),
        ],
        EVENTS,
    )
    codes = spark.createDataFrame(
        [("AML", "ICD10", "C9200"), ("AML", "ICD9", "20500"), ("OTHER_ML", "ICD10", "C9400")], CODES
    )
    got = rows_of_spark(A.index_code_system_mix(profile, events, codes))
    assert as_bag(got) == as_bag([(202005, "ICD10", 2), (202005, "ICD9", 1)])


def test_treatment_after_index_by_hand(spark):
    profile = spark.createDataFrame(
        [
            ("Z1", 1, d("2020-01-01"), d("2020-05-03"), d("2020-09-01")),
            ("Z2", 1, d("2020-01-01"), d("2020-05-10"), d("2020-09-10")),
            ("Z3", 1, d("2020-05-01"), d("2020-05-12"), d("2020-06-12")),
        ],
        PROFILE,
    )
    rows = [
        ("Z1", "2020-05-03", "proc", "J1"),
        ("Z1", "2020-05-04", "proc", " j1 "),
        ("Z1", "2020-08-01", "proc", "J1"),
        ("Z2", "2020-08-08", "proc", "J1"),
        ("Z2", "2020-08-09", "proc", "J2"),
        ("Z2", "2020-05-11", "diag", "J3"),
        ("Z2", "2020-05-11", "proc", "null"),
        ("Z2", "2020-05-11", "proc", "J4"),
        ("Z3", "2020-05-13", "proc", "J4"),
        ("Z1", None, "proc", "J4"),
    ]
    events = spark.createDataFrame([(p, "c", x and d(x), "N", "wide", t, c, None) for p, x, t, c in rows], EVENTS)
    got = rows_of_spark(A.treatment_after_index(profile, events))
    assert as_bag(got) == as_bag([(202005, "J1", 2, 1.0), (202005, "J4", 1, 0.5)])


def test_washout_sensitivity_by_feed_by_hand(spark):
    profile = spark.createDataFrame(
        [
            ("Z1", 1, d("2020-01-31"), d("2020-04-01"), d("2020-09-01")),
            ("Z2", 1, d("2019-01-01"), d("2020-04-10"), d("2020-09-10")),
            ("Z3", None, d("2019-01-01"), None, d("2020-06-12")),
        ],
        PROFILE,
    )
    rows = [("Z1", "2020-01-31", "wide"), ("Z1", "2020-01-31", "header"), ("Z1", "2020-02-01", "normalized"),
            ("Z2", "2019-01-01", "wide"), ("Z2", "2019-01-01", "wide"), ("Z3", "2019-01-01", "wide")]
    events = spark.createDataFrame([(p, "c", d(x), "N", f, "diag", "X", None) for p, x, f in rows], EVENTS)
    got = rows_of_spark(A.washout_sensitivity_by_feed(profile, events))
    want = [(1, "wide", 202004, 2), (1, "header", 202004, 1), (3, "wide", 202004, 2), (3, "header", 202004, 1),
            (6, "wide", 202004, 1), (12, "wide", 202004, 1)]
    assert as_bag(got) == as_bag(want)
