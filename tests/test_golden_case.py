"""A hand-built study with every intermediate and final result spelled out.

All claim rows here are made up for the test; each one exercises one rule
(trimming, fan-out, sentinels, washout boundaries, untagged spellings).
"""

from __future__ import annotations

import datetime as dt

import pytest

from claimcohort.operators.cohort import cohort_combined, cohort_header, cohort_normalized, cohort_wide
from claimcohort.plans.study import build_study
from claimcohort.sources import schemas as S
from claimcohort.sources.feeds import Feeds, load_code_list, read_code_csv

# The study's diagnosis code list as shipped with the original analysis:
# group, coding system, code; four ICD-10 codes are listed twice.
CODE_LIST_CSV = """\
"aml_group","code_type","code"
"AML","ICD9","2050"
"AML","ICD9","20500"
"AML","ICD9","20501"
"AML","ICD9","20502"
"AML","ICD10","C925"
"AML","ICD10","C9250"
"AML","ICD10","C9251"
"AML","ICD10","C9252"
"AML_ABN","ICD10","C926"
"AML_ABN","ICD10","C9260"
"AML_ABN","ICD10","C9261"
"AML_ABN","ICD10","C9262"
"AML_DYSP","ICD10","C92A"
"AML_DYSP","ICD10","C92A0"
"AML_DYSP","ICD10","C92A1"
"AML_DYSP","ICD10","C92A2"
"OTHER_ML","ICD9","2058"
"OTHER_ML","ICD9","20580"
"OTHER_ML","ICD9","20581"
"OTHER_ML","ICD9","20582"
"OTHER_ML","ICD10","C92Z"
"OTHER_ML","ICD10","C92Z0"
"OTHER_ML","ICD10","C92Z1"
"OTHER_ML","ICD10","C92Z2"
"UNSPEC_ML","ICD9","2059"
"UNSPEC_ML","ICD9","20590"
"UNSPEC_ML","ICD9","20591"
"UNSPEC_ML","ICD9","20592"
"UNSPEC_ML","ICD10","C929"
"UNSPEC_ML","ICD10","C9290"
"UNSPEC_ML","ICD10","C9291"
"UNSPEC_ML","ICD10","C9292"
"AML","ICD10","C9240"
"AML","ICD10","C9200"
"AML","ICD10","C9240"
"AML","ICD10","C9250"
"AML","ICD10","C9211"
"AML","ICD10","C9212"
"AML","ICD10","C9202"
"AML","ICD10","C9242"
"AML","ICD10","C9252"
"AML","ICD10","C9201"
"AML","ICD10","C9241"
"AML","ICD10","C9242"
"""

D = dt.date
T = dt.datetime


def _wide(claim_number, suffix, zip_, dates=(None, None, None), npis=(None, None, None), dx=None, px=None):
    dx = dx or {}
    px = px or {}
    return (
        suffix, zip_, claim_number, None, *dates, *npis,
        *[dx.get(s) for s in S.WIDE_DIAGNOSIS_SLOTS],
        *[px.get(s) for s in S.WIDE_PROCEDURE_SLOTS],
    )


def _header(entityid, suffix, zip_, created, rendering, dx1, dx2=None):
    return (entityid, suffix, zip_, created, rendering, None, None, dx1, dx2, None, None, None, None, None, None)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    csv = tmp_path_factory.mktemp("codes") / "code_list.csv"
    csv.write_text(CODE_LIST_CSV)
    codes = load_code_list(read_code_csv(spark, str(csv)))
    wide = [
        _wide("2", " A ", "100", (D(2017, 1, 31), None, None), ("N1", None, None), {"primary_diagnosis": "Z01"}),
        _wide("W2", "A", "100", (None, D(2017, 2, 1), None), (None, "N2", None),
              {"admit_diagnosis": "C9250", "primary_diagnosis": "C9250"}, {"principal_procedure": "P01"}),
        _wide("W3", "B", "200", (D(2017, 3, 1), None, None), dx={"diagnosis_code_8": "c9250"}),
        _wide("W4", "B", "200", (None, None, D(2017, 4, 10)), (None, None, "N3"), px={"other_proc_code_10": "20500"}),
        _wide("W5", "C", "300", (D(2017, 1, 5), None, None), dx={"primary_diagnosis": "C92.50"}),
        _wide("W6", "X", None, (D(2017, 1, 5), None, None), dx={"primary_diagnosis": "C9250"}),
        _wide("W7", "D", "400", (D(2016, 12, 15), None, None)),
        _wide("W8", "F", "600", (D(2016, 6, 1), None, None), dx={"primary_diagnosis": "Z01"}),
        _wide(None, "J", "900", (D(2017, 7, 1), None, None), dx={"primary_diagnosis": "C92Z"}),
    ]
    header = [
        _header(1, "D", "400", T(2017, 3, 1), "N4", "2050"),
        _header(2, "A", "100", T(2017, 5, 1), None, "C926"),
        _header(3, "E ", "500", T(2017, 6, 1), None, "C92A", "2058"),
        _header(4, "E", "500", T(2017, 1, 1), None, "Z01"),
        _header(5, "G", "700", T(2017, 1, 10), None, "Z01"),
        _header(6, "G", "700", T(2017, 2, 20), None, "C9261", "C929"),
    ]
    detail = [(1, T(2017, 3, 2), "P02", None), (1, T(2017, 3, 30), None, "E01")]
    patient = [
        ("V1", None, "F", None, " 600", "2017-01-15"),
        ("V2", "F", None, None, "600", "2017-03-20"),
        ("V3", "C", None, None, "300", "2017-04-01"),
        ("V4", None, None, "H", "800", None),
        ("V5", "A", None, None, "100", "2016-01-01"),
    ]
    diagnosis = [("V1", "Z01"), ("V2", " c9200 "), ("V2", "null"), ("V3", "C92.50"), ("V4", "2059"), ("V5", "Z01")]
    lines = [
        ("V2", "2017-02-10", "NULL", "DRUG1", "p03"),
        ("V2", "NULL", "2017-03-05", None, None),
        ("V3", "junk", "2017-04-02", None, None),
    ]
    feeds = Feeds(
        claim_record=spark.createDataFrame(wide, S.CLAIM_RECORD),
        claims_header=spark.createDataFrame(header, S.CLAIMS_HEADER),
        claims_detail=spark.createDataFrame(detail, S.CLAIMS_DETAIL),
        claim_patient=spark.createDataFrame(patient, S.CLAIM_PATIENT),
        claim_diagnosis=spark.createDataFrame(diagnosis, S.CLAIM_DIAGNOSIS),
        service_line=spark.createDataFrame(lines, S.SERVICE_LINE),
    )
    return feeds, codes, build_study(feeds, codes)


def _ids(df):
    return sorted((r.patient_id for r in df.collect()), key=lambda x: (x is None, x))


def test_code_list_loads_without_repeats(golden):
    _, codes, _ = golden
    rows = codes.collect()
    assert len(rows) == 40
    assert {r.aml_group for r in rows} == {"AML", "AML_ABN", "AML_DYSP", "OTHER_ML", "UNSPEC_ML"}
    assert all(isinstance(r.diag_code, str) for r in rows)


def test_cohorts(golden):
    feeds, codes, study = golden
    assert _ids(study.cohort_wide) == ["A100", "B200", "J900", None]
    assert _ids(study.cohort_header) == ["A100", "D400", "E 500", "G700"]
    assert _ids(study.cohort_normalized) == ["C300", "F600", "H800"]
    assert _ids(study.cohort_combined) == ["A100", "B200", "D400", "E 500", "G700", "J900", None]
    direct = cohort_combined(cohort_wide(feeds.claim_record, codes), cohort_header(feeds.claims_header, codes))
    assert _ids(direct) == _ids(study.cohort_combined)
    assert _ids(cohort_normalized(feeds.claim_patient, feeds.claim_diagnosis, codes)) == ["C300", "F600", "H800"]


def test_histories(golden):
    _, _, study = golden
    assert study.history_wide.count() == 6
    assert study.history_header.count() == 6
    assert study.history_normalized.count() == 6


EXPECTED_EVENTS = [
    ("A100", "2", D(2017, 1, 31), "N1", "wide", "diag", "Z01", None),
    ("A100", "W2", D(2017, 2, 1), "N2", "wide", "diag", "C9250", "AML"),
    ("A100", "W2", D(2017, 2, 1), "N2", "wide", "proc", "P01", None),
    ("A100", "2", D(2017, 5, 1), None, "header", "diag", "C926", "AML_ABN"),
    ("B200", "W3", D(2017, 3, 1), None, "wide", "diag", "c9250", None),
    ("B200", "W4", D(2017, 4, 10), "N3", "wide", "proc", "20500", "AML"),
    ("C300", "V3", None, "", "normalized", "diag", "C92.50", None),
    ("D400", "1", D(2017, 3, 2), "N4", "header", "diag", "2050", "AML"),
    ("D400", "1", D(2017, 3, 2), "N4", "header", "proc", "P02", None),
    ("D400", "1", D(2017, 3, 30), "N4", "header", "diag", "2050", "AML"),
    ("D400", "1", D(2017, 3, 30), "N4", "header", "proc", "E01", None),
    ("E 500", "3", D(2017, 6, 1), None, "header", "diag", "2058", "OTHER_ML"),
    ("E 500", "3", D(2017, 6, 1), None, "header", "diag", "C92A", "AML_DYSP"),
    ("F600", "V1", D(2017, 1, 15), "", "normalized", "diag", "Z01", None),
    ("F600", "V2", D(2017, 2, 10), "", "normalized", "diag", "C9200", "AML"),
    ("F600", "V2", D(2017, 2, 10), "", "normalized", "diag", "NULL", None),
    ("F600", "V2", D(2017, 2, 10), "", "normalized", "proc", "P03", None),
    ("F600", "V2", D(2017, 3, 5), "", "normalized", "diag", "C9200", "AML"),
    ("F600", "V2", D(2017, 3, 5), "", "normalized", "diag", "NULL", None),
    ("G700", "5", D(2017, 1, 10), None, "header", "diag", "Z01", None),
    ("G700", "6", D(2017, 2, 20), None, "header", "diag", "C9261", "AML_ABN"),
    ("G700", "6", D(2017, 2, 20), None, "header", "diag", "C929", "UNSPEC_ML"),
    ("J900", None, D(2017, 7, 1), None, "wide", "diag", "C92Z", "OTHER_ML"),
]


def test_claim_events(golden):
    _, _, study = golden
    got = [tuple(r) for r in study.claim_events.collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED_EVENTS, key=repr)
    # Stored order: patient, then date with NULL last, then claim number.
    keys = [(r[0], r[2] is None, r[2] or D(1, 1, 1), r[1] is None, r[1] or "") for r in got]
    assert keys == sorted(keys)


def test_patient_profile(golden):
    _, _, study = golden
    prof = {r.patient_id: r.asDict() for r in study.patient_profile.collect()}
    assert len(prof) == 8
    a = prof["A100"]
    assert (a["first_claim_date"], a["last_claim_date"]) == (D(2017, 1, 31), D(2017, 5, 1))
    assert (a["claim_count"], a["dx_claim_count"], a["px_claim_count"]) == (4, 2, 1)
    assert (a["ml_any"], a["aml_any"], a["aml"], a["aml_abn"]) == (1, 1, 1, 1)
    assert a["aml_any_init_date"] == D(2017, 2, 1) and a["aml_abn_init_date"] == D(2017, 5, 1)
    assert a["aml_dysp"] is None and a["other_ml"] is None
    c = prof["C300"]
    assert (c["first_claim_date"], c["claim_count"], c["dx_claim_count"], c["px_claim_count"]) == (None, 1, 1, 0)
    assert c["ml_any"] is None
    d = prof["D400"]
    assert (d["claim_count"], d["dx_claim_count"], d["px_claim_count"]) == (4, 1, 1)
    assert d["aml_any_init_date"] == D(2017, 3, 2)
    e = prof["E 500"]
    assert (e["ml_any"], e["aml_dysp"], e["other_ml"], e["aml_any"]) == (1, 1, 1, None)
    assert e["aml_init_dysp_date"] == D(2017, 6, 1)
    f = prof["F600"]
    assert (f["first_claim_date"], f["last_claim_date"], f["claim_count"]) == (D(2017, 1, 15), D(2017, 3, 5), 6)
    assert (f["dx_claim_count"], f["px_claim_count"], f["aml_any_init_date"]) == (2, 1, D(2017, 2, 10))
    g = prof["G700"]
    assert (g["claim_count"], g["dx_claim_count"], g["aml_abn"], g["unspec_ml"], g["aml_any"]) == (3, 2, 1, 1, None)
    j = prof["J900"]
    assert (j["claim_count"], j["dx_claim_count"], j["ml_any"], j["other_ml"]) == (1, 0, None, None)
    assert j["ml_any_init_date"] == D(2017, 7, 1) and j["other_ml_init_date"] == D(2017, 7, 1)


def test_monthly_incidence(golden):
    _, _, study = golden
    assert [tuple(r) for r in study.monthly_incidence.collect()] == [(201702, 2), (201704, 1)]
