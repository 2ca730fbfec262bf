"""Mix sources by temperature and lay the mixture out in balanced, shuffled blocks.

A source that holds the share p of all tokens gets a weight in proportion to
p ** t. With t = 1 the mixture is the corpus as it is; smaller exponents lift
small sources by repeating them. Bisection finds the smallest exponent that
keeps the repetitions within their limit and, if one is given, the entropy of
the weights at or below its target.

The total budget is the smallest at which every document appears at least
once. A source fills its budget with whole shuffled passes over its documents
and the start of one more. Each pass orders the documents by a hash, so where
a document falls in the pass is known from its own row: only the hash at
which the last pass ends must be looked up. All sources run through the
blocks at an even pace, so every block holds them in about their weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcohort.sources.store import checkpointed

BLOCK_TOKENS = 1 << 20
BROADCAST_SOURCES = 10_000
HALVINGS = 30


def count_tokens(text: Column) -> Column:
    """Whitespace-separated words plus one for the end of the text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def _entropy(sources: DataFrame, total: int, t: float) -> float:
    """Entropy in nats of the weights p ** t over their sum."""
    log_p = F.log(F.col("tokens") / F.lit(float(total)))
    z, m = sources.agg(F.sum(F.exp(t * log_p)), F.sum(F.exp(t * log_p) * log_p)).first()
    return math.log(z) - t * m / z


def find_exponent(sources: DataFrame, max_repeats: float, target_entropy: float | None = None) -> float:
    """The exponent for ``sources``, which has one row with its ``tokens`` for each source."""
    total, most, least = sources.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()

    def fits(t: float) -> bool:
        repeats = (most / least) ** (1 - t)
        return repeats <= max_repeats and (target_entropy is None or _entropy(sources, total, t) <= target_entropy)

    if total is None or fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def _place(row_hash: Column | str, number: Column) -> Column:
    """Where a row falls in a pass: 63 random bits as a long."""
    return F.shiftrightunsigned(F.xxhash64(row_hash, number), 1)


def _ends(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """(source, end): the place in the last, partial pass at which the source's budget is used up.

    A first sum over 256 stretches of the pass finds the stretch, and only its
    rows are put in order.
    """
    last = rows.join(plan, rows["source"].eqNullSafe(plan["plan_source"])).select(
        "source", "size", _place("row_hash", F.col("whole")).alias("place"), "left"
    )
    last = last.withColumn("stretch", F.shiftright("place", 55))
    sums = last.groupBy("source", "left", "stretch").agg(F.sum("size").alias("sum"))
    upto = Window.partitionBy("source").orderBy("stretch")
    sums = sums.withColumn("before", F.sum("sum").over(upto) - F.col("sum"))
    edge = sums.where((F.col("before") < F.col("left")) & (F.col("before") + F.col("sum") >= F.col("left")))
    edge = edge.select(F.col("source").alias("edge_source"), F.col("stretch").alias("edge_stretch"), "before")
    inside = last.join(
        edge, last["source"].eqNullSafe(edge["edge_source"]) & (last["stretch"] == edge["edge_stretch"])
    )
    order = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    inside = inside.withColumn("start", start).where(F.col("start") < F.col("left"))
    return inside.groupBy(F.col("source").alias("end_source")).agg(F.max("place").alias("end"))


def mix(
    docs: DataFrame,
    max_repeats: float,
    target_entropy: float | None = None,
    size: Column | None = None,
    source_col: str = "source",
    block_tokens: int = BLOCK_TOKENS,
    into: str = "mix",
) -> DataFrame:
    """One row for every appearance of a document in the mixture.

    Columns: those of ``docs`` and a struct ``into`` with ``weight``, the
    source's share of the mixture; ``pass``, from 0; ``block``, from 0; and
    ``place``, by which the rows of a block are ordered. ``size`` counts a
    row's tokens, by default the words of its ``text`` plus one.

    Rows without a source form one source together. Each repeated row counts
    and appears as a row of its own. An empty table gives an empty mixture.
    """
    size = count_tokens(F.col("text")) if size is None else size
    columns = [c for c in docs.columns if c != into]
    hashable = [c for c, kind in docs.dtypes if c in columns and "map<" not in kind]
    row_hash = F.xxhash64(*hashable)
    rows = checkpointed(
        docs.select(F.col(source_col).alias("source"), size.cast("long").alias("size"), row_hash.alias("row_hash"))
    )
    sources = checkpointed(rows.groupBy("source").agg(F.sum("size").alias("tokens")))
    t = find_exponent(sources, max_repeats, target_entropy)
    count, most = sources.agg(F.count("*"), F.max("tokens")).first()
    repeats = F.pow(F.lit(float(most or 1)) / F.col("tokens"), F.lit(1 - t))
    plan = sources.select(
        F.col("source").alias("plan_source"), "tokens", repeats.alias("repeats"), F.floor(repeats).alias("whole")
    ).withColumn("left", (F.col("repeats") - F.col("whole")) * F.col("tokens"))
    budget = plan.agg(F.sum(F.col("repeats") * F.col("tokens"))).first()[0] or 1.0
    ends = _ends(rows, _small(plan, count))
    plan = checkpointed(plan.join(ends, F.col("plan_source").eqNullSafe(F.col("end_source")), "left"))
    blocks = math.ceil(budget / block_tokens)

    wide = docs.select(F.struct(*columns).alias("row"), F.col(source_col).alias("source"), row_hash.alias("row_hash"))
    wide = wide.join(_small(plan, count), F.col("source").eqNullSafe(F.col("plan_source")))
    wide = wide.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("whole"))))
    wide = wide.withColumn("place", _place("row_hash", F.col("pass")))
    wide = wide.where((F.col("pass") < F.col("whole")) | (F.col("place") <= F.col("end")))
    whole_pass = (F.col("pass") + F.col("place") / F.lit(2.0**63)) / F.col("repeats")
    block = F.least(F.floor(whole_pass * blocks), F.lit(blocks - 1))
    weight = F.col("repeats") * F.col("tokens") / budget
    made = F.struct(weight.alias("weight"), "pass", block.alias("block"), _place("place", F.lit(-1)).alias("place"))
    return wide.select("row.*", made.alias(into))


def _small(plan: DataFrame, count: int) -> DataFrame:
    """The plan, broadcast only if it has few sources."""
    return F.broadcast(plan) if count <= BROADCAST_SOURCES else plan


def in_blocks(docs: DataFrame, max_repeats: float, target_entropy: float | None = None) -> DataFrame:
    """The mixture in the columns of ``docs``, its rows dealt and sorted by block and place."""
    mixed = mix(docs, max_repeats, target_entropy, into="__mix")
    return mixed.repartitionByRange("__mix.block").sortWithinPartitions("__mix.block", "__mix.place").select(docs.columns)
