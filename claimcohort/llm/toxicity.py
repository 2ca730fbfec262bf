"""Toxicity scores from two Kneser-Ney character models, one per class.

Both models spell words character by character. Counts of the longest
character sequences are kept for each class and come from every labelled
document but a bounded few; where they are thin, both fall back on the same
continuation counts, taken over the words of all documents, so an expression
that neither class has seen speaks for neither. That lets the models recognise
the inflected forms of a toxic word they were never shown. The counts are
tables that grow with the collection, and words get their likelihoods by joins
with them.

A document's evidence is the difference of its words' log-likelihoods under
the two models, normalised by length in three ways: over the whole text, as
the log of the mean likelihood ratio, and over its most toxic hundredth of
words, which the rest of a long text would otherwise drown. A logistic curve
fitted on labelled documents that were not counted turns them into a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcohort.llm.texts import RollingHash, byte_class, distinct, shared, text_udf, words
from claimcohort.sources.store import checkpointed

CURVE_DOCUMENTS = 6_000
COMMON_WORDS = 1 << 18
LETTERS = byte_class(rb"[a-z\x80-\xff]")
ORDERS = (10, 6, 4, 2, 1)
DISCOUNT = 0.75
TOP_SHARE = 0.01
RIDGE = 0.01
SLICE = 8 << 20
EVIDENCE = pa.struct(
    {
        "words": pa.int64(),
        "total": pa.float64(),
        "likelihood": pa.float64(),
        "most": pa.list_(pa.float64()),
        "rare": pa.list_(pa.int64()),
    }
)


def _word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, toxic, ordinary): occurrences of each word of ``docs`` (text, toxic), in all and by class."""

    def count(batches):
        for batch in batches:
            found = words(batch.column("text"), LETTERS)
            label = batch.column("toxic").fill_null(-1).to_numpy()[found.text]
            number, first = distinct(found.data, found.start, found.end)
            spelled = [found.data[found.start[i] : found.end[i]].tobytes() for i in first]
            n = [np.bincount(number, weights=w, minlength=len(first)).astype(np.int64) for w in (label > -2, label == 1, label == 0)]
            yield pa.record_batch({"word": pa.array(spelled, pa.binary()), "n": n[0], "toxic": n[1], "ordinary": n[2]})

    counts = docs.mapInArrow(count, "word binary, n long, toxic long, ordinary long")
    return counts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "toxic", "ordinary")])


def _letters(counts: DataFrame) -> DataFrame:
    """(key, gram, toxic, ordinary): each letter of each word and the space behind it, with the letters before it."""

    def spell(batches):
        for batch in batches:
            spelled = batch.column("word").to_pylist()
            data = np.frombuffer(b" " + b" ".join([*spelled, b""]), dtype=np.uint8)
            size = np.array([len(w) + 1 for w in spelled], dtype=np.int64)
            start = np.cumsum(size) - size + 1
            owner = np.repeat(np.arange(len(size)), size)
            at = np.arange(1, len(owner) + 1)
            begin = np.maximum(start[owner] - 1, at - ORDERS[0] + 1)
            whole = data.tobytes()
            grams = [whole[i:j] for i, j in zip(begin.tolist(), (at + 1).tolist(), strict=True)]
            out = {"key": RollingHash(data)(start, start + size - 1)[owner].view(np.int64), "gram": pa.array(grams, pa.binary())}
            yield pa.record_batch(out | {c: batch.column(c).to_numpy()[owner] for c in ("toxic", "ordinary")})

    rows = counts.select("word", "toxic", "ordinary")
    return rows.mapInArrow(spell, "key long, gram binary, toxic long, ordinary long")


def word_ratios(counts: DataFrame) -> DataFrame:
    """(key, ratio): log-likelihood of counted words under the toxic model less that under the ordinary one.

    Words that both models find equally likely throughout have no row.
    """
    letters = _letters(counts)
    longest = checkpointed(letters.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    ending = lambda order: F.substring("gram", -order, order).alias("gram")
    same = Window.partitionBy(F.expr("substring(gram, 1, octet_length(gram) - 1)"))
    levels = [longest]
    for order in ORDERS[1:]:
        levels.append(checkpointed(levels[-1].groupBy(ending(order)).agg(F.count("*").alias("n"))))
    shorter = levels[-1].withColumn("p", F.lit(1 / 256))
    for i in range(len(ORDERS) - 1, 0, -1):
        spread = DISCOUNT * F.count("*").over(same) * F.col("p")
        p = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + spread) / F.sum("n").over(same)
        known = shorter.select(F.col("gram").alias("end"), p.alias("p"))
        rows = levels[i - 1].withColumn("end", ending(ORDERS[i]))
        if i == 1:
            for name in ("toxic", "ordinary"):
                rows = rows.withColumn(f"{name}_all", F.sum(name).over(same))
                rows = rows.withColumn(f"{name}_kinds", F.count_if(F.col(name) > 0).over(same))
            rows = rows.where("toxic_all > 0 OR ordinary_all > 0")
        shorter = rows.join(known, "end").drop("end")

    def log_likelihood(name: str) -> Column:
        total, spread = F.col(f"{name}_all"), DISCOUNT * F.col(f"{name}_kinds") * F.col("p")
        own = (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) + spread) / total
        return F.log(F.when(total > 0, own).otherwise(F.col("p")))

    ratio = log_likelihood("toxic") - log_likelihood("ordinary")
    by_letter = shorter.select("gram", ratio.alias("ratio"))
    return letters.select("key", "gram").join(by_letter, "gram").groupBy("key").agg(F.sum("ratio").alias("ratio"))


def _gather(texts: pa.Array, keys: np.ndarray, ratios: np.ndarray) -> pa.Array:
    """What the common words say of each text, and the keys of its other words."""
    found = words(texts, LETTERS)
    key = RollingHash(found.data)(found.start, found.end).view(np.int64)
    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    common = keys[at] == key
    ratio, text = ratios[at[common]], found.text[common]
    size = np.bincount(found.text, minlength=len(texts))
    order = np.lexsort((-ratio, text))
    begin = np.searchsorted(text, np.arange(len(texts)))
    top = order[np.arange(len(order)) - begin[text] < np.ceil(size * TOP_SHARE)[text]]

    def lists(values: np.ndarray, owner: np.ndarray) -> pa.Array:
        ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    columns = [
        pa.array(size.astype(np.int64)),
        pa.array(np.bincount(text, weights=ratio, minlength=len(texts)).astype(float)),
        pa.array(np.bincount(text, weights=np.exp(np.minimum(ratio, 20)), minlength=len(texts)).astype(float)),
        lists(ratio[top], text[top]),
        lists(key[~common], found.text[~common]),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(EVIDENCE))


def _evidence(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(id, x): mean log ratio of the words of each text, log of their mean ratio, mean of the most toxic ones.

    The ``COMMON_WORDS`` most frequent words, nearly all of any text, are
    looked up where the text is read; the others are joined.
    """
    ratios = checkpointed(word_ratios(counts))
    often = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
    head = _letters(often).select("key").distinct().join(ratios, "key", "left").fillna(0.0).toPandas().sort_values("key")
    loaded = shared(docs.sparkSession, (head["key"].to_numpy(), head["ratio"].to_numpy()))

    def make():
        keys, values = loaded()
        return lambda texts: _gather(texts, keys, values)

    kind = "struct<words:long,total:double,likelihood:double,most:array<double>,rare:array<long>>"
    rows = docs.select("id", F.monotonically_increasing_id().alias("row"), text_udf(make, kind, SLICE)("text").alias("e"))
    rows = checkpointed(rows.select("id", "row", "e.*"))
    rare = rows.select("row", F.explode("rare").alias("key")).join(ratios, "key", "left").fillna(0.0, "ratio")
    rare = rare.groupBy("row").agg(F.collect_list("ratio").alias("others"))
    others = F.coalesce("others", F.array().cast("array<double>"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    size = F.col("words")
    top = F.slice(F.sort_array(F.concat("most", others), asc=False), 1, F.ceil(size * TOP_SHARE).cast("int"))
    likelihood = total(F.transform(others, lambda r: F.exp(F.least(r, F.lit(20.0)))))
    x = F.array(
        (F.col("total") + total(others)) / size,
        F.log((F.col("likelihood") + likelihood) / size),
        total(top) / F.size(top),
    )
    none = F.array(*[F.lit(0.0)] * 3)
    return rows.join(rare, "row", "left").select("id", F.when(size > 0, x).otherwise(none).alias("x"))


def _curve(x: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset of the logistic curve that fits the evidence best."""
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.column_stack(((x - middle) / spread, np.ones(len(x))))
    curve = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (p - toxic) + RIDGE * curve
        bend = (x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(x.shape[1])
        curve -= np.linalg.solve(bend, slope)
    slopes = curve[:-1] / spread
    return slopes, float(curve[-1] - slopes @ middle)


def score(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, score) for every row of ``docs``: from 0 to 1, higher is likelier toxic.

    The models learn from all ``docs`` that ``labels`` marks 0 or 1. At most a
    quarter of those and ``CURVE_DOCUMENTS``, half of them from each class and
    chosen by a hash of their ids, are not counted but give the logistic
    curve. Null and empty texts score as texts without any evidence. Unless
    both classes have a word to count and there is a text for the curve, every
    score is 0.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    kept = labels.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0)
    picked = [kept.where(F.col("toxic") == k).orderBy(F.xxhash64("id")).limit(CURVE_DOCUMENTS // 2) for k in (0, 1)]
    held = checkpointed(picked[0].unionByName(picked[1]))
    counted = labels.join(F.broadcast(held.select("id")), "id", "left_anti")
    counts = checkpointed(_word_counts(docs.join(counted, "id", "left").select("text", "toxic")))
    seen = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not all(seen):
        return docs.select("id", F.lit(0.0).alias("score"))
    found = checkpointed(_evidence(docs, counts))
    sample = found.join(F.broadcast(held), "id").select("x", "toxic").toPandas()
    if sample.empty:
        return docs.select("id", F.lit(0.0).alias("score"))
    slopes, offset = _curve(np.array(sample["x"].tolist()), sample["toxic"].to_numpy())
    power = sum((F.col("x")[i] * float(s) for i, s in enumerate(slopes)), F.lit(offset))
    return found.select("id", (1 / (1 + F.exp(-F.greatest(F.least(power, F.lit(30.0)), F.lit(-30.0))))).alias("score"))
