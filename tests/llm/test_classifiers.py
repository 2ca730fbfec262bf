"""Models by held-out accuracy on made-up text, patterns against Python's own matcher."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimcohort.llm import language, secrets, toxicity, urls

SYLLABLES = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ein", "ung", "er"], "zz": ["é", "aux", "oi", "que"]}


def made_up(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_gradients_equal_small_differences():
    model = language.ByteTagger(["a", "b", "c"], hidden=3)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    steps, target = np.array([[97, 98], [99, 97], [98, 98]], dtype=np.uint8), np.array([0, 2])
    _, grads = model.gradients(steps, target)
    for name, at in (("in_ahead", (97, 4)), ("in_back", (98, 1)), ("state_ahead", (1, 7)), ("state_back", (2, 2)), ("out", (1, 1))):
        loss = []
        for shift in (1e-3, -1e-3):
            model.weights[name][at] += shift
            loss.append(model.gradients(steps, target)[0])
            model.weights[name][at] -= shift
        assert grads[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-3, abs=1e-4)


def test_language_of_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(5)
    rows = [(i, made_up(rng, lang, 12), lang) for i, lang in enumerate(list(SYLLABLES) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 200"))
    guess = docs.where("doc_id >= 200").withColumn("g", language.language_of(docs, model)).collect()
    assert sum(r.g.lang == r.lang for r in guess) >= 0.98 * len(guess)
    odd = odd_docs.withColumn("g", language.language_of(odd_docs, model)).collect()
    assert all((r.g.lang == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)
    assert language.train(no_docs) is None
    assert no_docs.withColumn("g", language.language_of(no_docs, None)).count() == 0
    assert language.keep_known_languages(odd_docs).columns == odd_docs.columns


def test_rare_languages_are_learned_from_large_tables(spark):
    """Made-up words; one document in 60,000 is in the rare language."""
    rare = F.col("id") == 31_234
    text = F.when(rare, "aux oique queoi").otherwise("kalo mitu lomi")
    docs = spark.range(60_000).select(text.alias("text"), F.when(rare, "zz").otherwise("xx").alias("lang"))
    assert language.train(docs).languages == ["xx", "zz"]


def test_unclear_languages_go_and_missing_ones_are_filled(spark):
    """All words are made up; the unclear texts mix three languages evenly."""
    rng = random.Random(9)
    rows = [(i, made_up(rng, lang, 30), lang) for i, lang in enumerate(list(SYLLABLES) * 200)]
    rows += [(1000 + i, made_up(rng, lang, 30), None) for i, lang in enumerate(list(SYLLABLES) * 5)]
    rows += [(2000 + i, " ".join(made_up(rng, lang, 10) for lang in SYLLABLES), None) for i in range(15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in language.keep_known_languages(docs).collect()}
    assert kept == {i: lang or list(SYLLABLES)[i % 1000 % 3] for i, _, lang in rows if i < 2000}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.keep_known_languages(unlabelled).count() == len(rows)


def test_lowest_score_is_that_of_all_labelled_texts(spark, monkeypatch):
    """All words are made up; one text in 400 mixes the languages."""
    monkeypatch.setattr(language, "LANGUAGE_DOCUMENTS", 20)
    rng = random.Random(3)
    rows = [(made_up(rng, lang, 20), lang) for lang in list(SYLLABLES) * 133]
    mixed = " ".join(made_up(rng, lang, 10) for lang in SYLLABLES)
    docs = spark.createDataFrame([*rows, (mixed, "xx")], "text string, lang string")
    model = language.train(docs)
    scores = [r.g.score for r in docs.select(language.language_of(docs, model).alias("g")).collect()]
    assert min(scores) == scores[-1]
    assert language.lowest_score(docs, model) == pytest.approx(scores[-1])


@pytest.mark.parametrize("common", [1 << 18, 20])
def test_toxicity_of_held_out_texts(spark, odd_docs, no_docs, common, monkeypatch):
    """The insults are made up; held-out texts inflect them in new ways."""
    monkeypatch.setattr(toxicity, "COMMON_WORDS", common)
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = made_up(rng, "xx", 40).split()
        if i % 3 == 0:
            words[rng.randrange(40)] = "grobnik" + rng.choice(SYLLABLES["xx"]) + rng.choice(SYLLABLES["yy"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    odd = odd_docs.select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text")
    found = toxicity.score(docs.select("doc_id", "text").unionByName(odd), labels.where("doc_id < 400")).collect()
    scored = [r for r in found if 400 <= r.id < 600]
    assert len(scored) == 200 and len(found) == 600 + odd_docs.count()
    assert sum((r.score >= 0.5) == rows[r.id][2] for r in scored) >= 0.97 * len(scored)
    assert all(0 <= r.score <= 1 for r in found)
    assert toxicity.score(no_docs, labels).count() == 0
    assert {r.score for r in toxicity.score(odd_docs, labels.limit(0)).collect()} == {0.0}


def test_every_labelled_text_teaches_toxic_words(spark, monkeypatch):
    """Each made-up insult stands in few texts, far more of them than the curve is fitted on."""
    monkeypatch.setattr(toxicity, "CURVE_DOCUMENTS", 40)
    rng = random.Random(8)
    insults = ["".join(rng.choices("bdfghjnprvwz", k=9)) for _ in range(150)]
    rows = []
    for i in range(1200):
        insult = [insults[i // 2 % 150]] if i % 2 else []
        rows.append((i, " ".join([*made_up(rng, "xx", 20).split(), *insult]), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score(docs, docs.where("doc_id < 900")).where("id >= 900").collect()
    assert len(found) == 300
    assert sum((r.score >= 0.5) == rows[r.id][2] for r in found) >= 0.97 * len(found)


def test_secrets(spark, odd_docs):
    """All credentials are made up for the test."""
    rng = random.Random(7)
    token = "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789", k=40))
    samples = [("".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789", k=32)), True) for _ in range(300)]
    samples += [(made_up(rng, "xx", 1) * 5, False) for _ in range(300)] + [(None, True), ("", False), ("é", True)]
    ratios = secrets.train(spark.createDataFrame(samples, "value string, is_random boolean"))
    texts = [
        'é API_KEY = "abc.def-1" secret=token:abcdefgh PassWd:x token = ab',
        f"AKIA{'Q' * 16} AKIA{'Q' * 15} {'0af' * 8} {'0af' * 7} password={'ab12' * 6}",
        f"a plain line with {token} inside and {'kalomitu' * 4}",
        None,
        "",
        "x" * 50_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.secrets for r in secrets.find_secrets(docs, ratios).collect()}
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts):
        want = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "") if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [(s.start, s.kind, s.end) for s in got[i] if s.kind < 3] == sorted(want)
    assert [s.value for s in got[2]] == [token]
    assert secrets.find_secrets(odd_docs, ratios).columns == [*odd_docs.columns, "secrets"]


def test_url_rules_and_trees(spark):
    rules = [("org/", "allow"), ("bad.org/x/", "block"), ("com/", "block")]
    cases = {
        "http://A.BAD.org/x/1?q=http://y.com/": ("a.bad.org", "/x/1", "bad.org/x/"),
        "http://notbad.org/x/1": ("notbad.org", "/x/1", "org/"),
        "http://bad.org": ("bad.org", "", None),
        "http://h.com/p#f?g": ("h.com", "/p", "com/"),
        "ftp.com/no-scheme": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        "x://?a/b": ("", "", None),
    }
    pages = spark.createDataFrame([(u, "h") for u in cases], "url string, host string")
    rows = urls.judge(pages, rules).collect()
    assert len(rows) == len(cases)
    for r in rows:
        assert (r.judged.host, r.judged.path, r.judged.rule) == cases[r.url]
        assert r.judged.verdict == dict(rules).get(r.judged.rule, r.judged.verdict) in ("allow", "block")
    site = F.when(F.col("id") % 2 == 0, F.concat(F.lit("http://shop-4711-"), "id", F.lit(".biz/a?x=1&y=2&z=3")))
    made = spark.range(800).select("id", F.coalesce(site, F.concat(F.lit("http://lib.edu/books/"), "id")).alias("url"))
    labelled = made.where("id < 400").select("url", (F.col("id") % 2 == 0).cast("int").alias("blocked"))
    judged = urls.judge(made.where("id >= 400"), [], labelled).collect()
    assert sum((r.judged.verdict == "block") == (r.id % 2 == 0) for r in judged) >= 0.98 * len(judged)
    assert urls.judge(made.limit(0), []).count() == 0
