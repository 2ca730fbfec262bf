"""Models over the profiled cohort: AML onset prediction and care-pattern clusters.

Features are built with Spark's own functions and stay JVM-side until
``pyspark.ml`` fits the model; each code is a feature of its own.
Train and test patients are split by a hash of patient_id, which makes the
split reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.sources.store import checkpointed

GROUPS = ("AML", "AML_ABN", "AML_DYSP", "OTHER_ML", "UNSPEC_ML")


def _in_test_split(test_share: int, seed: int):
    return F.abs(F.xxhash64(F.lit(seed), F.col("patient_id"))) % 100 < test_share


def onset_examples(profile: DataFrame, events: DataFrame, window_days: int = 90) -> DataFrame:
    """One row per patient still free of AML after a first window: label and codes of that window.

    Every patient's window is the first ``window_days`` days from the first
    claim, so its length tells nothing about the label. label is 1 for
    patients whose first AML event comes after the window. Patients with AML
    inside it or without a date are left out, and so are patients without a
    dated claim.
    ``codes`` holds the distinct codes of the window, each marked as
    diagnosis or procedure, so however many events a patient has, the array
    is bounded by the coding systems.
    """
    labels = profile.select(
        "patient_id",
        F.date_add("first_claim_date", window_days).alias("_end"),
        F.col("aml_any_init_date").alias("_onset"),
        F.col("aml_any").isNotNull().alias("_aml"),
    ).where(F.when(F.col("_aml") | F.col("_onset").isNotNull(), F.col("_onset") >= F.col("_end")).otherwise(
        F.col("_end").isNotNull()
    ))
    early = (
        events.join(labels.select("patient_id", "_end"), "patient_id")
        .where(F.col("claim_date") < F.col("_end"))
        .groupBy("patient_id")
        .agg(F.collect_set(F.concat_ws(":", "code_type", "code")).alias("codes"))
    )
    return labels.join(early, "patient_id", "left").select(
        "patient_id",
        F.col("_onset").isNotNull().cast("double").alias("label"),
        F.coalesce("codes", F.array().cast("array<string>")).alias("codes"),
    )


def aml_onset_model(profile: DataFrame, events: DataFrame, test_share: int = 25, seed: int = 11,
                    window_days: int = 90, min_patients: int = 5) -> tuple[DataFrame, float]:
    """Predict later AML from early codes: fit on training patients, score held-out patients.

    Each code that at least ``min_patients`` training patients have is a
    feature of its own. Returns the held-out rows (patient_id, label, score,
    prediction, heldout_auc) and the held-out area under the ROC curve, NaN
    if all held-out patients have one label. Without training patients there
    is nothing to learn, and no row is returned.
    """
    # The examples are written once; fitting, scoring and checking read that copy.
    examples = checkpointed(onset_examples(profile, events, window_days))
    test = _in_test_split(test_share, seed)
    train = examples.where(~test)
    if train.isEmpty():
        none = "patient_id string, label int, score double, prediction int, heldout_auc double"
        return examples.sparkSession.createDataFrame([], none), float("nan")
    # An entry that every patient has keeps the vocabulary from being empty.
    terms = F.array_append("codes", F.lit(""))
    vocabulary = (
        train.select(F.explode("codes").alias("code")).groupBy("code").count().where(F.col("count") >= min_patients)
    )
    known = [r.code for r in vocabulary.select("code").orderBy("code").collect()]
    encoder = CountVectorizerModel.from_vocabulary(["", *known], inputCol="terms", outputCol="features")
    encoded = encoder.transform(examples.withColumn("terms", terms))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(encoded.where(~test))
    scored = model.transform(encoded.where(test))
    classes = scored.agg(F.count_distinct("label")).first()[0]
    auc = BinaryClassificationEvaluator().evaluate(scored) if classes == 2 else float("nan")
    out = scored.select(
        "patient_id",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
        F.col("prediction").cast("int").alias("prediction"),
        F.lit(auc).alias("heldout_auc"),
    )
    return out, auc


def care_pattern_features(events: DataFrame) -> DataFrame:
    """Per patient: share of events in each code-list group, procedure share, log event count."""
    per = events.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.when(F.col("aml_group") == g, F.lit(1))).alias(f"_{g}") for g in GROUPS],
        F.count(F.when(F.col("code_type") == "proc", F.lit(1))).alias("_proc"),
    )
    parts = [F.col(f"_{g}") / F.col("_n") for g in GROUPS] + [F.col("_proc") / F.col("_n"), F.log1p("_n") / 10]
    return per.select("patient_id", array_to_vector(F.array(*parts)).alias("features"))


def patient_code_clusters(events: DataFrame, k: int = 6, seed: int = 5) -> DataFrame:
    """K-means clusters of patients by their mix of code groups and procedures.

    Each row carries the patient's features and its cluster's center (the
    k centers are a model parameter of fixed size).
    """
    features = checkpointed(care_pattern_features(events))
    model = KMeans(k=k, seed=seed, maxIter=40).fit(features)
    spark = events.sparkSession
    centers = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, center array<double>"
    )
    assigned = model.transform(features).select(
        "patient_id",
        F.col("prediction").cast("int").alias("cluster"),
        vector_to_array("features").alias("features"),
    )
    return assigned.join(F.broadcast(centers), "cluster").select("patient_id", "cluster", "features", "center")
