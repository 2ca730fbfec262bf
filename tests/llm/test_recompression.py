"""Removal of repeated word sequences against a plain loop over all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimcohort.llm import recompression


def plain(texts: list[str | None], length: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = [[tuple(w[i : i + length]) for i in range(len(w) - length + 1)] for w in words]
    count = Counter(x for own in windows for x in own)
    out = []
    for w, own in zip(words, windows):
        gone = {i + j for i, x in enumerate(own) if count[x] > 1 for j in range(length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("length", [1, 8, 35])
def test_equals_a_loop_over_all_windows(spark, odd_docs, length):
    rng = random.Random(5)
    # Made-up texts of few words, so that runs, cycles and chance repeats are common.
    few = [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 90))) for _ in range(30)]
    few += ["z " * 100, "y " * length, "x " * (length + 1), "p q r " * 40, "q r p " * 30, "é\x85é\xa0 é\x1cé \x00 \x00x"]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(None if i == 3 else 1000 + i, t) for i, t in enumerate(few)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("other")).repartition(3)
    found = recompression.remove_repeated_words(docs, length).collect()
    wanted = [(i, *own) for (i, _), own in zip(rows, plain([t for _, t in rows], length))]
    assert Counter(map(tuple, found)) == Counter(wanted)
    assert any(r.n_removed for r in found) and (length == 1 or any(r.kept for r in found))


def test_an_empty_table_has_no_rows(no_docs):
    assert recompression.remove_repeated_words(no_docs).collect() == []


def test_equal_passages_share_symbols_and_unique_ones_clear_most_windows():
    rng = np.random.default_rng(1)
    words = rng.integers(1, 1 << 62, 20_000).astype(np.uint64)
    words[12_000:12_200] = words[3_000:3_200]
    between = np.zeros(len(words), dtype=bool)
    name, left, right = recompression.long_symbols(words, between, 35)
    count = Counter(name.tolist())
    shared = np.array([count[n] > 1 for n in name.tolist()])
    inside = ((left >= 3_000) & (right <= 3_200)) | ((left >= 12_000) & (right <= 12_200))
    assert shared[inside].all() and not shared[~inside].any()
    cleared = np.zeros(len(words), dtype=bool)
    for a, b in zip(left[~shared], right[~shared]):
        cleared[max(0, b - 35) : a + 1] = True
    assert cleared.mean() > 0.9


def test_texts_are_shuffled_once(spark, odd_docs, tmp_path, monkeypatch):
    odd_docs.write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    plans, written = [], recompression.written

    def watched(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df)

    monkeypatch.setattr(recompression, "written", watched)
    assert recompression.remove_repeated_words(docs).count() == docs.count()
    assert ["ReusedExchange" in plan for plan in plans] == [True]
