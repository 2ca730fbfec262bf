"""Laws of mixtures and shards."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimcohort.llm import mixing, sharding


@pytest.fixture(scope="module")
def skewed(spark):
    """One source with most rows, one group of copies with a third of them, and ties."""
    text = F.when(F.col("id") % 3 == 0, "the same text").otherwise(F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")))
    source = F.when(F.col("id") % 10 < 7, "large").when(F.col("id") % 10 < 9, "small")
    return spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"))


def test_mixture_meets_its_weights(skewed):
    rows = mixing.mix(skewed, max_repeats=2.5, block_tokens=2000).withColumn("n", mixing.count_tokens(F.col("text"))).collect()
    assert {r.doc_id for r in rows} == set(range(3000))
    tokens, weight, passes = defaultdict(int), {}, defaultdict(set)
    for r in rows:
        tokens[r.source] += r.n
        weight[r.source] = r.mix.weight
        passes[r.doc_id].add(r.mix["pass"])
    total = sum(tokens.values())
    assert set(weight) == {"large", "small", None} and sum(weight.values()) == pytest.approx(1)
    for source, share in weight.items():
        assert tokens[source] / total == pytest.approx(share, abs=0.005)
    assert sum(map(len, passes.values())) == len(rows) and max(map(len, passes.values())) <= 3


def test_exponent_meets_entropy_and_limit(spark):
    sources = spark.createDataFrame([(8,), (2,), (1,)], "tokens long")
    t = mixing.find_exponent(sources, max_repeats=2.0)
    assert 8 ** (1 - t) == pytest.approx(2.0, abs=1e-6)
    t = mixing.find_exponent(sources, max_repeats=100, target_entropy=1.0)
    assert mixing._entropy(sources, 11, t) == pytest.approx(1.0, abs=1e-6)


def test_shards_are_balanced_and_keep_copies_together(skewed):
    text_size = F.octet_length("text") + 1
    rows = sharding.number_slots(sharding.assign_shards(skewed, 4)).withColumn("n", text_size).collect()
    size, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += r.n
        slots[r.shard].append(r.slot)
        where[r.text].add(r.shard)
    assert len(rows) == 3000
    assert max(size.values()) - min(size.values()) <= 0.01 * sum(size.values()) / 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    heavy = {t for t in where if sum(r.n for r in rows if r.text == t) > sum(size.values()) / 4}
    assert all(len(s) == 1 for t, s in where.items() if t not in heavy)


def test_differencing_beats_largest_first():
    parts = sharding.difference([[(w, w)] for w in (8, 7, 6, 5, 4)], 2)
    assert sorted(sum(p) for p in parts) == [14, 16]


def test_odd_rows(odd_docs, no_docs):
    columns = [c for c in odd_docs.columns if c != "shard"]
    dealt = sharding.assign_shards(odd_docs, 3)
    assert dealt.columns == [*columns, "shard"] and dealt.count() == odd_docs.count()
    mixed = mixing.in_blocks(odd_docs, max_repeats=2.0)
    assert mixed.columns == odd_docs.columns and mixed.exceptAll(mixed.intersectAll(odd_docs)).count() < odd_docs.count()
    assert odd_docs.exceptAll(mixed).count() == 0
    assert sharding.assign_shards(no_docs, 3).count() == mixing.in_blocks(no_docs, 2.0).count() == 0
