"""Ready-to-run corpus jobs: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcohort.llm import (
    alignment,
    decontaminate,
    embeddings,
    filters,
    language,
    mixing,
    recompression,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
    urls,
)
from claimcohort.sources.store import checkpointed


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items and hit words of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, _table(spark, folder, "benchmark"), length=10)
    return found.select(
        "doc_id",
        "leak.n_words",
        "leak.n_hit",
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leak.items"), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, equal texts together, with every row's place in its shard."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    dealt = sharding.assign_shards(checkpointed(rows), 16, F.col("size"), F.col("text_hash"))
    return sharding.number_slots(dealt.drop("text_hash")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def temperature_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every appearance of a document in a mixture that repeats no source more than twice."""
    docs = _table(spark, folder, "documents")
    rows = docs.select("doc_id", "source", mixing.count_tokens(F.col("text")).alias("tokens"))
    mixed = mixing.mix(checkpointed(rows), max_repeats=2.0, size=F.col("tokens"))
    return mixed.select("doc_id", "source", "tokens", "mix.*")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document's id falls into the fold kept from training."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is kept from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~_held_out(3, 1)))
    guess = docs.select("doc_id", language.language_of(docs, model).alias("guess"))
    return guess.select(
        "doc_id", _held_out(3, 1).alias("held_out"), F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled documents is kept from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels")
    scored = toxicity.score(docs, labels.where(~_held_out(5, 0))).withColumnRenamed("id", "doc_id")
    scored = scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


URL_RULES = (
    ("org/", urls.ALLOW),
    ("example.org/es/", urls.BLOCK),
    ("example.org/en/1", urls.BLOCK),
    ("com/fr/", urls.ALLOW),
    ("com/de/", urls.BLOCK),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return urls.judge(pages, URL_RULES).select("page_id", "judged.*")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by shape and by randomness."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ratios = secrets.train(secrets.labelled_tokens(docs, sample_rows=20_000))
    found = secrets.find_secrets(docs, ratios)
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    names = F.array(*[F.lit(k) for k in secrets.KINDS])
    label = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(F.array_join(F.transform(base, label), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", label), ",").alias("spans"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    found = embeddings.near_duplicates(_table(spark, folder, "embeddings"), min_cosine=0.95)
    kept = F.col("id") == F.col("component_id")
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", kept.alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), length=200)
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 35-word sequences that occur elsewhere."""
    found = recompression.remove_repeated_words(_table(spark, folder, "documents"), length=35)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove at every step of each of their 120 orders, by language."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return filters.audit_orders(docs, _table(spark, folder, "labels"))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document.

    ``tokenizers`` is the folder of both vocabulary files, by default the one
    that the environment variable TOKENIZER_DIR names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    model = alignment.Alignment(f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    docs = model.align(_table(spark, folder, "documents").select("doc_id", "text"))
    text = F.col("aligned.groups")
    rows = checkpointed(
        docs.select(
            "doc_id",
            "aligned.n_a",
            "aligned.n_b",
            "aligned.n_groups",
            F.when(text == "", "").otherwise(F.sha2(text, 256)).alias("groups_sha256"),
            "aligned.links",
        )
    )
    scored = model.score_links(rows, model.count_links(rows))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.size("links").cast("long").alias("n_links"),
        "support.n_best",
        "support.count_sum",
        "groups_sha256",
    )
