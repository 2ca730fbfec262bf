"""Models and samples: held-out quality, nearest-center assignment, reproducible strata."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import functions as F

from claimcohort.operators import learning as L
from claimcohort.operators.sampling import sampled_claim_audit
from claimcohort.plans.queries import _inputs
from claimcohort.plans.study import build_study
from claimcohort.sources.feeds import read_feeds


PROFILE = "patient_id string, first_claim_date date, aml_any int, aml_any_init_date date"
EVENTS = "patient_id string, claim_date date, code_type string, code string"
START = datetime.date(2016, 1, 1)


def _day(n: int) -> datetime.date:
    return START + datetime.timedelta(days=n)


def test_onset_examples_share_one_window(spark):
    profile = [
        ("later", START, 1, _day(90)),
        ("inside", START, 1, _day(89)),
        ("never", START, None, None),
        ("undated_onset", START, 1, None),
        ("undated_claims", None, None, None),
        ("no_early_codes", START, None, None),
    ]
    events = [
        ("later", _day(0), "diag", "A"), ("later", _day(89), "proc", "A"), ("later", _day(90), "diag", "AML"),
        ("never", _day(5), "diag", "B"), ("never", _day(5), "diag", "B"), ("never", _day(300), "diag", "C"),
        ("never", None, "diag", "D"), ("inside", _day(1), "diag", "A"),
    ]
    rows = L.onset_examples(spark.createDataFrame(profile, PROFILE), spark.createDataFrame(events, EVENTS)).collect()
    assert {r.patient_id: (r.label, sorted(r.codes)) for r in rows} == {
        "later": (1.0, ["diag:A", "proc:A"]),
        "never": (0.0, ["diag:B"]),
        "no_early_codes": (0.0, []),
    }


def test_onset_model_learns_an_early_sign(spark):
    # Invented patients: three in four of those who get AML later have the code SIGN early, one in ten others.
    draw = random.Random(1)
    profile, events = [], []
    for i in range(800):
        ill = i % 4 == 0
        profile.append((f"p{i}", START, 1 if ill else None, _day(200) if ill else None))
        events += [(f"p{i}", _day(draw.randrange(90)), "diag", f"C{draw.randrange(30)}") for _ in range(5)]
        if draw.random() < (0.75 if ill else 0.1):
            events.append((f"p{i}", _day(10), "diag", "SIGN"))
    scored, auc = L.aml_onset_model(spark.createDataFrame(profile, PROFILE), spark.createDataFrame(events, EVENTS))
    assert auc > 0.7
    assert 100 < scored.count() < 300


def test_onset_model_without_patients(spark):
    scored, auc = L.aml_onset_model(spark.createDataFrame([], PROFILE), spark.createDataFrame([], EVENTS))
    assert scored.count() == 0 and math.isnan(auc)


def test_clusters_assign_the_nearest_center(spark, sf0001):
    feeds, codes = _inputs(spark, sf0001)
    rows = L.patient_code_clusters(build_study(feeds, codes).events).collect()
    centers = {r.cluster: r.center for r in rows}
    for r in rows:
        dist = {c: sum((a - b) ** 2 for a, b in zip(r.features, v)) for c, v in centers.items()}
        assert dist[r.cluster] <= min(dist.values()) + 1e-9


def test_audit_sample_is_reproducible_and_stratified(spark, sf001):
    claims = read_feeds(spark, sf001).claim_record
    first = sampled_claim_audit(claims, per_month=20, seed=3)
    again = sampled_claim_audit(claims.repartition(7), per_month=20, seed=3)
    key = ["patient_id", "claim_number", "claim_date", "npi", "month"]
    assert sorted(map(tuple, first.select(key).collect()), key=repr) == sorted(
        map(tuple, again.select(key).collect()), key=repr
    )
    sizes = {r.month: r["count"] for r in claims.groupBy(
        (F.year(F.coalesce("statement_from", "admission_date", "statement_to")) * 100
         + F.month(F.coalesce("statement_from", "admission_date", "statement_to"))).cast("int").alias("month")
    ).count().collect()}
    drawn = {r.month: r["count"] for r in first.groupBy("month").count().collect()}
    for month, n in sizes.items():
        if n <= 20:
            assert drawn.get(month, 0) == n
        else:
            assert 0 < drawn.get(month, 0) <= 60
    other = sampled_claim_audit(claims, per_month=20, seed=4)
    assert other.select(key).collect() != first.select(key).collect()
