"""Declared schemas of the six claim feeds and the diagnosis code list.

Feeds are always read with these schemas: codes, ids and text dates stay
strings and are never inferred as numbers. Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
L = T.LongType()

# Diagnosis and procedure slot columns of each feed, in storage order.
WIDE_DIAGNOSIS_SLOTS = (
    "admit_diagnosis",
    "primary_diagnosis",
    "diagnosis_code_2",
    "diagnosis_code_3",
    "diagnosis_code_4",
    "diagnosis_code_5",
    "diagnosis_code_6",
    "diagnosis_code_7",
    "diagnosis_code_8",
)
WIDE_PROCEDURE_SLOTS = (
    "principal_procedure",
    "other_proc_code_2",
    "other_proc_code_3",
    "other_proc_code_4",
    "other_proc_code_5",
    "other_proc_code_6",
    "other_proc_code_7",
    "other_proc_code_8",
    "other_proc_code_9",
    "other_proc_code_10",
)
HEADER_DIAGNOSIS_SLOTS = tuple(f"diagnosiscode_{i}" for i in range(1, 9))
DETAIL_PROCEDURE_SLOTS = ("stdchglinehcpcsprocedurecode", "dmechglinehcpcsprocedurecode")


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CLAIM_RECORD = _struct(
    [
        ("patient_suffix", S),
        ("member_adr_zip", S),
        ("claim_number", S),
        ("claim_type_code", S),
        ("statement_from", D),
        ("admission_date", D),
        ("statement_to", D),
        ("attending_pr_npi", S),
        ("billing_pr_npi", S),
        ("referring_pr_npi", S),
        *[(c, S) for c in WIDE_DIAGNOSIS_SLOTS],
        *[(c, S) for c in WIDE_PROCEDURE_SLOTS],
    ]
)

CLAIMS_HEADER = _struct(
    [
        ("entityid", L),
        ("patientsuffix", S),
        ("patientzipcode", S),
        ("createdate", TS),
        ("renderingprovidernpi", S),
        ("billingprovnpi", S),
        ("referringprovnpi", S),
        *[(c, S) for c in HEADER_DIAGNOSIS_SLOTS],
    ]
)

CLAIMS_DETAIL = _struct(
    [
        ("entityid", L),
        ("servicefromdate", TS),
        *[(c, S) for c in DETAIL_PROCEDURE_SLOTS],
    ]
)

CLAIM_PATIENT = _struct(
    [("claimid", S), ("key1", S), ("key2", S), ("key3", S), ("zip3", S), ("processdate", S)]
)

CLAIM_DIAGNOSIS = _struct([("claimid", S), ("diagnosiscode", S)])

SERVICE_LINE = _struct(
    [
        ("claimid", S),
        ("servicestart", S),
        ("processdate", S),
        ("drugcode", S),
        ("procedurecode", S),
    ]
)

DX_CODE_LIST = _struct([("aml_group", S), ("code_type", S), ("code", S)])

# Table name -> declared schema, for the six feeds and the code list.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "claim_record": CLAIM_RECORD,
    "claims_header": CLAIMS_HEADER,
    "claims_detail": CLAIMS_DETAIL,
    "claim_patient": CLAIM_PATIENT,
    "claim_diagnosis": CLAIM_DIAGNOSIS,
    "service_line": SERVICE_LINE,
}
CODE_LIST_SCHEMA = DX_CODE_LIST
