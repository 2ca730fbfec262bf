"""Audit how quality filters interact: what each removes in every order they can run in.

Every document becomes one mask of the filters it fails, so the corpus shrinks
to a few counted cells for each part. A recursive query then grows the orders
filter by filter. It carries the filters applied so far as bits, and each level
gives the figures of one more step from the cells alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcohort.sources.store import checkpointed

WORD_BREAK = r"[\x20\x09-\x0D]+"
COPY = "E"

# {filters}: one row (letter, bit) for each filter; {cells}: one row for each
# part with its cells (mask, n, good, toxic). Both are broadcast, or every level
# would multiply the number of partitions: there are as many filters as letters,
# and the limit on rows of a recursion bounds the parts.
ORDERS_SQL = """
WITH RECURSIVE steps (part, prefix, applied, step, letter, figures) AS (
  SELECT part, '', 0, 0, '', named_struct(
      'kept', 0L, 'removed', 0L, 'redundant', 0L, 'unique_fails', 0L, 'good_lost', 0L, 'toxic_lost', 0L)
  FROM {cells}
  UNION ALL
  SELECT /*+ BROADCAST(c), BROADCAST(f) */ s.part, concat(s.prefix, f.letter), s.applied | f.bit, s.step + 1, f.letter,
    aggregate(
      c.cells,
      named_struct('kept', 0L, 'removed', 0L, 'redundant', 0L, 'unique_fails', 0L, 'good_lost', 0L, 'toxic_lost', 0L),
      (sum, x) -> named_struct(
        'kept', sum.kept + if(x.mask & (s.applied | f.bit) = 0, x.n, 0L),
        'removed', sum.removed + if(x.mask & s.applied = 0 AND x.mask & f.bit > 0, x.n, 0L),
        'redundant', sum.redundant + if(x.mask & s.applied > 0 AND x.mask & f.bit > 0, x.n, 0L),
        'unique_fails', sum.unique_fails + if(x.mask = f.bit, x.n, 0L),
        'good_lost', sum.good_lost + if(x.mask & s.applied = 0 AND x.mask & f.bit > 0, x.good, 0L),
        'toxic_lost', sum.toxic_lost + if(x.mask & s.applied = 0 AND x.mask & f.bit > 0, x.toxic, 0L)))
  FROM steps s
  JOIN {cells} c ON c.part = s.part
  JOIN {filters} f ON s.applied & f.bit = 0
)
SELECT part, prefix, step, letter, figures.* FROM steps WHERE step > 0
"""


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: too short, repetitive, too many capitals, markup signs."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": capitals * 100 > F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def mask_cells(docs: DataFrame, labels: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """(part, mask, n, good, toxic): documents of every part by the filters they fail.

    Bit i of the mask stands for the i-th condition and the last bit for being
    a copy of a text with a smaller id. Copies are counted before they meet, so
    a text that a third of all documents share is one row by then.
    """
    bits = [F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    kind = ["digest", "part", "mask", "good", "toxic"]
    per_id = rows.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    known = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    no_id = F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0))
    kinds = per_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(known).alias("first"), no_id.alias("no_id"))
    # One row of each kind at most, so a digest gathers no more rows than there are parts and labels.
    texts = kinds.groupBy("digest").agg(F.min("first.doc_id").alias("least"), F.collect_list(F.struct(*kind[1:], "n", "first", "no_id")).alias("k"))
    k = texts.select("least", F.explode("k").alias("k")).select("least", "k.*")
    originals = F.col("no_id") + F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    copy_bit = 1 << len(conditions)
    split = F.array(
        F.struct(F.col("mask"), originals.alias("n")),
        F.struct(F.col("mask").bitwiseOR(F.lit(copy_bit)).alias("mask"), (F.col("n") - originals).alias("n")),
    )
    cells = k.select("part", "good", "toxic", F.explode(split).alias("c")).where("c.n > 0")
    count = lambda label: F.sum(F.when(F.col(label) == 1, F.col("c.n")).otherwise(0)).alias(label)
    return cells.groupBy("part", "c.mask").agg(F.sum("c.n").alias("n"), count("good"), count("toxic"))


def audit_orders(docs: DataFrame, labels: DataFrame, conditions: Mapping[str, Column] | None = None) -> DataFrame:
    """What every filter does at every step of every order, for each part of the corpus.

    ``docs`` holds doc_id, text and lang, ``labels`` doc_id, quality and toxic;
    ``conditions`` maps one letter to each failure condition, by default those
    of ``text_filters``, and "E" is added for copies of a text with a smaller
    id. Gives (part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley), all as counts of rows.

    Null texts count as empty, null languages as the empty part. Repeated rows
    count each time and are no copies of each other; neither is a row without
    an id. A document labelled twice has a label if one of the rows says so.
    An empty table gives no rows. Over some 3,000 parts, Spark asks to raise
    ``spark.sql.cteRecursionRowLimit``.
    """
    conditions = conditions or text_filters(F.coalesce("text", F.lit("")))
    letters = [*conditions, COPY]
    spark = docs.sparkSession
    cells = mask_cells(docs, labels, conditions)
    cells = checkpointed(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")))
    filters = spark.createDataFrame([(x, 1 << i) for i, x in enumerate(letters)], "letter string, bit int")
    steps = checkpointed(spark.sql(ORDERS_SQL, cells=cells, filters=filters))

    full = steps.where(F.col("step") == len(letters)).select("part", F.col("prefix").alias("filter_order"))
    taken = full.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    taken = taken.withColumn("prefix", F.substring("filter_order", F.lit(1), F.col("step")))
    orders = taken.join(steps.drop("step"), ["part", "prefix"])
    shares = orders.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return orders.join(shares, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
