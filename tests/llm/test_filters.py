"""The audit of filter orders against a plain loop that runs every order over all rows."""

from __future__ import annotations

import itertools
import re

import pytest

from claimcohort.llm import filters

NOTE = " ".join(f"word{i}" for i in range(120))
# Made-up texts that fail none, one or several of the filters.
TEXTS = [NOTE, NOTE, NOTE, f"{NOTE} $", NOTE.upper(), "short", "short", "a b " * 90, "SHOUT & " * 30, "", None, None, " \t\x0b", f"　{NOTE} é"]


def fails(text: str, doc_id, smallest: dict[str, int]) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and smallest.get(text, doc_id) < doc_id,
    }
    return "".join(k for k, v in tests.items() if v)


def every_order(rows: list[tuple], good: set, toxic: set) -> dict[tuple, tuple]:
    smallest: dict[str, int] = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    parts: dict[str, list] = {}
    for i, text, lang in rows:
        parts.setdefault(lang or "", []).append((i, fails(text or "", i, smallest)))
    out, total = {}, {}
    for part, docs in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                redundant = sum(f in d[1] for d in docs) - len(gone)
                left = [d for d in left if f not in d[1]]
                total[part, f] = total.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), redundant, sum(d[1] == f for d in docs),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                )
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.fixture(scope="module")
def rows():
    langs = ["en", None, "", "de"]
    rows = [(100 - i, t, langs[i % 4]) for i, t in enumerate(TEXTS * 3)]
    return [*rows, rows[0], rows[0], rows[5], (None, NOTE, "en"), (None, NOTE, "en")]


def test_audit_equals_a_loop_over_all_orders(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, part string, n int")
    labels = [(i, i % 2, int(i % 3 == 0), "x") for i in range(60, 100)] + [(99, 1, 1, "x"), (98, None, None, "x"), (None, 1, 1, "x")]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string")
    good = {i for i, q, _, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t, _ in labels if t == 1 and i is not None}
    found = filters.audit_orders(docs.repartition(3), marks).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found}
    assert len(got) == len(found) == 3 * 600
    assert got == every_order(rows, good, toxic)


def test_no_documents_give_no_orders(spark, no_docs):
    marks = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert filters.audit_orders(no_docs, marks).count() == 0
