"""Reports over the event log and the patient profile.

Every report aggregates in stages that survive skewed keys: counts per
(provider, patient) or (patient, day) come first and are folded into the
final groups only after map-side partial aggregation, so one provider or
one patient holding a large share of the rows is spread over many tasks.
Top-k reports use ``orderBy().limit()``, which Spark runs as a per-partition
top-k merged at the end, never as a single-task window over all rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcohort.functions import month_gap, year_month
from claimcohort.operators.incidence import washout_filter
from claimcohort.sources.store import checkpointed


def _aml(col: str = "aml_group") -> Column:
    return F.col(col).ilike("AML")


def _has_provider() -> Column:
    return F.col("npi").isNotNull() & (F.col("npi") != F.lit(""))


def code_frequency(events: DataFrame) -> DataFrame:
    """Use of each (code, code_type): its group, events, patients and claims."""
    return events.groupBy("code", "code_type").agg(
        F.min("aml_group").alias("aml_group"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("source", "claim_number").alias("claims"),
    )


def provider_patient_counts(events: DataFrame) -> DataFrame:
    """Per provider: patients seen, patients with tagged and with AML events, events."""
    per_patient = (
        events.where(_has_provider())
        .groupBy("npi", "patient_id")
        .agg(
            F.count(F.lit(1)).alias("_events"),
            F.max(F.when(F.col("aml_group").isNotNull(), F.lit(1)).otherwise(F.lit(0))).alias("_ml"),
            F.max(F.when(_aml(), F.lit(1)).otherwise(F.lit(0))).alias("_aml"),
        )
    )
    return per_patient.groupBy("npi").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("_ml").cast("bigint").alias("ml_patients"),
        F.sum("_aml").cast("bigint").alias("aml_patients"),
        F.sum("_events").cast("bigint").alias("events"),
    )


def top_providers(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` providers with the most AML patients (ties by npi)."""
    per_npi = (
        events.where(_has_provider() & _aml())
        .groupBy("npi", "patient_id")
        .agg(F.count(F.lit(1)).alias("_events"))
        .groupBy("npi")
        .agg(F.count(F.lit(1)).alias("aml_patients"), F.sum("_events").cast("bigint").alias("events"))
    )
    order = [F.desc("aml_patients"), F.asc("npi")]
    top = per_npi.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("provider_rank"),
        "npi",
        "aml_patients",
        "events",
    )


def episode_days(events: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each dated (patient, day) with its events and its episode number.

    Events are first reduced to one row per (patient, day), so the window
    that finds the gaps holds at most one row per calendar day of a patient.
    A new episode starts at a patient's first day and after any gap of more
    than ``gap_days`` days.
    """
    days = (
        events.where(F.col("claim_date").isNotNull())
        .groupBy("patient_id", "claim_date")
        .agg(
            F.count(F.lit(1)).alias("_events"),
            F.count(F.col("aml_group")).alias("_ml"),
        )
    )
    by_day = Window.partitionBy("patient_id").orderBy("claim_date")
    gap = F.datediff("claim_date", F.lag("claim_date").over(by_day))
    starts = days.withColumn(
        "_start", F.when(gap.isNull() | (gap > gap_days), F.lit(1)).otherwise(F.lit(0))
    )
    return starts.withColumn(
        "episode_no",
        F.sum("_start").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    ).drop("_start")


def care_episodes(events: DataFrame, gap_days: int = 30) -> DataFrame:
    """Episodes of care per patient, split where dated events are > ``gap_days`` apart."""
    return episode_days(events, gap_days).groupBy("patient_id", "episode_no").agg(
        F.min("claim_date").alias("start_date"),
        F.max("claim_date").alias("end_date"),
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_ml").cast("bigint").alias("ml_events"),
    )


def provider_episode_load(events: DataFrame, gap_days: int = 30) -> DataFrame:
    """Care episodes each provider took part in, per month of the provider's events.

    An episode counts for a provider in every month in which that provider
    has a dated event of it, so one long episode can count in several months
    and for several providers. Events are reduced to (provider, patient, day)
    before they meet the episode numbering, and the report folds
    (provider, month, patient, episode) rows, so a provider or patient with
    a large share of the events is spread over many tasks.
    """
    days = episode_days(events, gap_days).select("patient_id", "claim_date", "episode_no")
    visits = (
        events.where(F.col("claim_date").isNotNull() & _has_provider())
        .groupBy("npi", "patient_id", "claim_date")
        .agg(F.count(F.lit(1)).alias("_events"))
    )
    per_episode = (
        visits.join(days, ["patient_id", "claim_date"])
        .groupBy("npi", year_month("claim_date").alias("month"), "patient_id", "episode_no")
        .agg(F.sum("_events").alias("_events"))
    )
    return per_episode.groupBy("npi", "month").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("_events").cast("bigint").alias("events"),
    )


def index_event_codes(profile: DataFrame, events: DataFrame) -> DataFrame:
    """AML codes by feed recorded on each patient's index date."""
    index = profile.where(F.col("aml_any_init_date").isNotNull()).select(
        "patient_id", F.col("aml_any_init_date").alias("index_date")
    )
    aml_events = events.where(_aml()).select("patient_id", "claim_date", "source", "code", "claim_number")
    on_index = aml_events.join(
        index,
        (aml_events["patient_id"] == index["patient_id"]) & (aml_events["claim_date"] == index["index_date"]),
    ).select(aml_events["patient_id"], "source", "code", "index_date", "claim_number")
    return on_index.groupBy("patient_id", "source", "code", "index_date").agg(
        F.count_distinct("claim_number").alias("claims")
    )


def index_code_system_mix(profile: DataFrame, events: DataFrame, codes: DataFrame,
                          months: int = 1) -> DataFrame:
    """Incident patients per index month and coding system of their index AML codes.

    The coding system (e.g. ICD9, ICD10) of an event code is that of the
    equal code in the list. A patient whose index-day AML events carry codes
    of both systems counts once under each, so the rows of one month can
    add up to more than that month's incidence.
    """
    incident = washout_filter(profile, months=months).select(
        F.col("patient_id").alias("_pid"), F.col("aml_any_init_date").alias("_index_date")
    )
    on_index = events.where(_aml()).join(
        incident,
        (F.col("patient_id") == F.col("_pid")) & (F.col("claim_date") == F.col("_index_date")),
    )
    systems = codes.select(F.col("diag_code").alias("_code"), "code_system").distinct()
    return (
        on_index.join(systems, F.col("code") == F.col("_code"))
        .groupBy(year_month("_index_date").alias("month"), "code_system")
        .agg(F.count_distinct("patient_id").alias("patients"))
    )


def cohort_retention(profile: DataFrame, events: DataFrame, horizons: tuple[int, ...] = (3, 6, 12),
                     months: int = 1, as_of: date | None = None) -> DataFrame:
    """Share of incident patients still observed some months after their index month.

    A patient is retained at horizon k when their last dated event falls k or
    more calendar months after the index month. ``followup_complete`` tells
    whether the index month plus k months is no later than the month of the
    latest event; for later horizons the share is a lower bound, since the
    data end before the follow-up does. Events after ``as_of`` (default:
    today) carry placeholder dates and count for neither.
    """
    today = F.current_date() if as_of is None else F.lit(as_of)
    last = events.where(F.col("claim_date") <= today).groupBy("patient_id").agg(F.max("claim_date").alias("_last"))
    end_date = last.agg(F.max("_last")).scalar()
    incident = washout_filter(profile, months=months).where(F.col("aml_any_init_date") <= today)
    incident = incident.join(last, "patient_id").select(
        year_month("aml_any_init_date").alias("index_month"),
        month_gap("aml_any_init_date", "_last").alias("_seen"),
        month_gap("aml_any_init_date", end_date).alias("_room"),
        F.explode(F.array(*[F.lit(k) for k in horizons])).alias("horizon_months"),
    )
    return (
        incident.groupBy("index_month", "horizon_months")
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.count(F.when(F.col("_seen") >= F.col("horizon_months"), F.lit(1))).alias("retained"),
            F.max("_room").alias("_room"),
        )
        .select(
            "index_month",
            F.col("horizon_months").cast("int").alias("horizon_months"),
            "patients",
            "retained",
            (F.col("retained") / F.col("patients")).alias("retained_share"),
            (F.col("_room") >= F.col("horizon_months")).alias("followup_complete"),
        )
    )


def treatment_after_index(profile: DataFrame, events: DataFrame, days: int = 90, months: int = 1) -> DataFrame:
    """Procedures that incident patients received in the days after their index date.

    One row per index month and code, trimmed and upper-cased, with the
    distinct patients and their share of the month's incident patients. The
    index date itself does not count: its procedures belong to the diagnosis.
    """
    incident = washout_filter(profile, months=months).select(
        "patient_id",
        F.col("aml_any_init_date").alias("_index_date"),
        year_month("aml_any_init_date").alias("index_month"),
    )
    code = F.upper(F.trim("code"))
    billed = events.where((F.col("code_type") == "proc") & (code != "") & (code != "NULL"))
    after = F.date_diff("claim_date", "_index_date")
    treated = (
        billed.select("patient_id", "claim_date", code.alias("code"))
        .join(incident, "patient_id")
        .where(after.between(1, days))
        .groupBy("index_month", "code")
        .agg(F.count_distinct("patient_id").alias("patients"))
    )
    whole = incident.groupBy("index_month").agg(F.count_distinct("patient_id").alias("_all"))
    return treated.join(whole, "index_month").select(
        "index_month", "code", "patients", (F.col("patients") / F.col("_all")).alias("share")
    )


def washout_sensitivity_by_feed(
    profile: DataFrame, events: DataFrame, washouts: tuple[int, ...] = (1, 3, 6, 12)
) -> DataFrame:
    """Incident patients per month and washout, split by the feeds of the patient's first claim.

    A patient whose first day has claims in several feeds counts under each.
    """
    first = profile.where(F.col("aml_any") == 1).select(
        "patient_id",
        F.col("first_claim_date").alias("_first"),
        year_month("aml_any_init_date").alias("month"),
        month_gap("first_claim_date", "aml_any_init_date").alias("_gap"),
    )
    starts = events.select("patient_id", F.col("claim_date").alias("_first"), "source").distinct()
    return (
        first.join(starts, ["patient_id", "_first"])
        .withColumn("washout_months", F.explode(F.array(*[F.lit(w) for w in washouts])))
        .where(F.col("_gap") >= F.col("washout_months"))
        .groupBy("washout_months", "source", "month")
        .agg(F.count_distinct("patient_id").alias("pat_count"))
    )


def feed_overlap(events: DataFrame) -> DataFrame:
    """Patients per combination of feeds that carried their events."""
    per_patient = events.groupBy("patient_id").agg(
        F.array_join(F.array_sort(F.collect_set("source")), "+").alias("sources"),
        F.max(F.when(_aml(), F.lit(1)).otherwise(F.lit(0))).alias("_aml"),
    )
    return per_patient.groupBy("sources").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("_aml").cast("bigint").alias("aml_patients"),
    )


def incidence_by_index_source(profile: DataFrame, events: DataFrame, months: int = 1) -> DataFrame:
    """Incident patients per month split by the feed carrying the index AML event."""
    counted = washout_filter(profile, months=months).select(
        "patient_id", F.col("aml_any_init_date").alias("index_date")
    )
    aml_events = events.where(_aml()).select("patient_id", "claim_date", "source")
    joined = aml_events.join(
        counted,
        (aml_events["patient_id"] == counted["patient_id"]) & (aml_events["claim_date"] == counted["index_date"]),
    ).select(aml_events["patient_id"], "source", "index_date")
    return joined.groupBy(year_month("index_date").alias("month"), "source").agg(
        F.count_distinct("patient_id").alias("pat_count")
    )


def monthly_prevalence(events: DataFrame) -> DataFrame:
    """Per month: patients with any tagged event and with an AML event."""
    per_patient = (
        events.where(F.col("claim_date").isNotNull() & F.col("aml_group").isNotNull())
        .groupBy(year_month("claim_date").alias("month"), "patient_id")
        .agg(F.max(F.when(_aml(), F.lit(1)).otherwise(F.lit(0))).alias("_aml"))
    )
    return per_patient.groupBy("month").agg(
        F.count(F.lit(1)).alias("ml_patients"),
        F.sum("_aml").cast("bigint").alias("aml_patients"),
    )


# First-date column of each code-list group in the profile.
GROUP_FIRST_DATES = (
    ("AML", "aml_init_date"),
    ("AML_ABN", "aml_abn_init_date"),
    ("AML_DYSP", "aml_init_dysp_date"),
    ("OTHER_ML", "other_ml_init_date"),
    ("UNSPEC_ML", "unspec_ml_init_date"),
)


def group_transitions(profile: DataFrame) -> DataFrame:
    """Patients whose first code of one group strictly precedes that of another.

    The five (group, first date) pairs of a patient are crossed within the
    row, so at most twenty ordered pairs per patient are produced.
    """
    firsts = F.filter(
        F.array(*[F.struct(F.lit(g).alias("g"), F.col(c).alias("d")) for g, c in GROUP_FIRST_DATES]),
        lambda x: x["d"].isNotNull(),
    )
    pairs = F.flatten(F.transform(firsts, lambda a: F.transform(firsts, lambda b: F.struct(a.alias("a"), b.alias("b")))))
    exploded = profile.select(F.explode(pairs).alias("p")).where(F.col("p.a.d") < F.col("p.b.d"))
    return exploded.groupBy(
        F.col("p.a.g").alias("from_group"), F.col("p.b.g").alias("to_group")
    ).agg(F.count(F.lit(1)).alias("patients"))


def diagnosis_cooccurrence(events: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` diagnosis code pairs found together on the most claims.

    A claim's distinct diagnosis codes are bounded by its slots in the wide
    and header feeds and by its diagnosis rows in the normalized feed, so the
    pairs of one claim are few; pairs are counted with partial aggregation.
    """
    per_claim = (
        events.where((F.col("code_type") == "diag") & F.col("claim_number").isNotNull())
        .groupBy("patient_id", "source", "claim_number")
        .agg(F.array_sort(F.collect_set("code")).alias("_codes"))
    )
    pairs = F.flatten(
        F.transform(
            "_codes",
            lambda a, i: F.transform(
                F.slice("_codes", i + 2, F.greatest(F.size("_codes") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("code_a"), b.alias("code_b")),
            ),
        )
    )
    counted = (
        per_claim.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.code_a").alias("code_a"), F.col("p.code_b").alias("code_b"))
        .agg(F.count(F.lit(1)).alias("claims"))
    )
    order = [F.desc("claims"), F.asc("code_a"), F.asc("code_b")]
    return counted.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pair_rank"),
        "code_a",
        "code_b",
        "claims",
    )


def cross_feed_claim_collisions(events: DataFrame) -> DataFrame:
    """(patient, claim number) pairs that occur in more than one feed."""
    return (
        events.where(F.col("claim_number").isNotNull())
        .groupBy("patient_id", "claim_number")
        .agg(F.count_distinct("source").alias("sources"), F.count(F.lit(1)).alias("events"))
        .where(F.col("sources") >= 2)
    )


def cohort_without_events(combined: DataFrame, normalized: DataFrame, profile: DataFrame) -> DataFrame:
    """Cohort patients that end with no event and so no profile row."""
    members = (
        combined.select("patient_id", F.lit(True).alias("c"), F.lit(False).alias("n"))
        .unionByName(normalized.select("patient_id", F.lit(False).alias("c"), F.lit(True).alias("n")))
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.max("c").alias("in_combined"), F.max("n").alias("in_normalized"))
    )
    return members.join(profile.select("patient_id"), "patient_id", "left_anti")


TIMELINE_TIEBREAK = ("source", "code_type", "code", "npi", "aml_group")


def patient_timeline(events: DataFrame) -> DataFrame:
    """Events numbered 1..n per patient in time order, sorted by patient and seq.

    Numbering one patient's events with a single window would put all of a
    very large patient into one task. Instead the position is assembled from
    offsets: events per (patient, day) give day offsets, events per (patient,
    day, claim) give claim offsets within the day, and only the events of one
    claim are numbered by a window. Each window therefore holds at most one
    row per day, one row per claim of a day, or the events of one claim.
    """
    p, d, c = "patient_id", "claim_date", "claim_number"
    per_claim = events.groupBy(p, d, c).agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_claim.groupBy(p, d).agg(F.sum("_n").alias("_day_n"))
    day_order = Window.partitionBy(p).orderBy(F.asc_nulls_last(d)).rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = per_day.select(p, d, F.coalesce(F.sum("_day_n").over(day_order), F.lit(0)).alias("_day_off"))
    claim_order = (
        Window.partitionBy(p, d).orderBy(F.asc_nulls_last(c)).rowsBetween(Window.unboundedPreceding, -1)
    )
    claims_in_day = per_claim.alias("c").join(
        day_offsets.alias("o"),
        (F.col("c.patient_id") == F.col("o.patient_id")) & F.col("c.claim_date").eqNullSafe(F.col("o.claim_date")),
    ).select("c.patient_id", "c.claim_date", "c.claim_number", "c._n", "o._day_off")
    claim_offsets = claims_in_day.select(
        p, d, c, (F.col("_day_off") + F.coalesce(F.sum("_n").over(claim_order), F.lit(0))).alias("_off")
    )
    e = events.alias("e")
    o = claim_offsets.alias("o")
    joined = e.join(
        o,
        (F.col("e.patient_id") == F.col("o.patient_id"))
        & F.col("e.claim_date").eqNullSafe(F.col("o.claim_date"))
        & F.col("e.claim_number").eqNullSafe(F.col("o.claim_number")),
    ).select("e.*", "o._off")
    in_claim = Window.partitionBy(p, d, c).orderBy(*[F.asc_nulls_last(x) for x in TIMELINE_TIEBREAK])
    numbered = joined.withColumn("seq", (F.col("_off") + F.row_number().over(in_claim)).cast("bigint"))
    return numbered.select(
        p, "seq", c, d, "npi", "source", "code_type", "code", "aml_group"
    ).orderBy(p, "seq")


def monthly_active_patients(events: DataFrame) -> DataFrame:
    """Distinct patients and events per (source, month) of dated events."""
    return (
        events.where(F.col("claim_date").isNotNull())
        .groupBy("source", year_month("claim_date").alias("month"))
        .agg(F.count_distinct("patient_id").alias("patients"), F.count(F.lit(1)).alias("events"))
    )


def approx_monthly_active_patients(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``monthly_active_patients`` with a HyperLogLog++ patient estimate."""
    return (
        events.where(F.col("claim_date").isNotNull())
        .groupBy("source", year_month("claim_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("patient_id", rsd).alias("patients_estimate"),
        )
    )


def approx_top_codes(events: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Heavy-hitter (code, code_type) pairs with their share of all events.

    Counting per code is a map-side partial aggregation whose shuffle is
    bounded by the number of distinct codes per task, so the shares reported
    are exact; only pairs at or above ``min_share`` are kept.
    """
    # Written once, so that the total does not read the events again.
    counts = checkpointed(events.groupBy("code", "code_type").agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).scalar()
    shares = counts.select("code", "code_type", (F.col("_n") / total).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= F.lit(min_share))
