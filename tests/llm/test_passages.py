"""Benchmark passages and repeated strings against plain loops over all windows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from claimcohort.llm import decontaminate, repeats


def words(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    passage = " ".join(texts[-8].split()[2:25]).title()
    items = [(1, passage), (2, "  "), (3, None), (None, passage), (12, "x"), (2, "no such words here"), (1, passage)]
    return spark.createDataFrame([*items, (40, " ".join(texts[7].split()[:12]))], "item_id long, text string")


@pytest.mark.parametrize("part_bytes", [1 << 25, 100])
def test_leaks_equal_a_loop_over_all_windows(odd_docs, benchmark, part_bytes):
    owners: dict[tuple, set] = {}
    for item, text in benchmark.collect():
        w = words(text)
        for i in range(max(1, len(w) - 9)) if w else ():
            owners.setdefault(tuple(w[i : i + 10]), set()).add(item)
    found = decontaminate.find_leaks(odd_docs, benchmark, part_bytes=part_bytes)
    assert found.columns == [*odd_docs.columns, "leak"]
    rows = found.collect()
    assert len(rows) == odd_docs.count() and any(r.leak.n_hit for r in rows)
    for r in rows:
        w, hit, items = words(r.text), set(), set()
        for window, own in owners.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= own
        listed = sorted(str(i) for i in items if i is not None)
        assert (r.leak.n_words, r.leak.n_hit, r.leak["items"]) == (len(w), len(hit), listed)
        assert {i for s in r.leak.spans for i in range(s.start, s.stop)} == hit


def test_spans_and_documents_are_removed(odd_docs, no_docs, benchmark):
    clean = decontaminate.remove_spans(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    before = {r.doc_id: r.leak for r in decontaminate.find_leaks(odd_docs, benchmark).collect()}
    for r in clean.collect():
        assert len(words(r.text)) == before[r.doc_id].n_words - before[r.doc_id].n_hit
    left = decontaminate.remove_documents(odd_docs, benchmark)
    assert {r.doc_id for r in left.collect()} == {i for i, leak in before.items() if not leak.n_hit}
    assert decontaminate.remove_documents(no_docs, benchmark).count() == 0


@pytest.mark.parametrize("length", [20, 60])
def test_repeats_equal_a_loop_over_all_windows(odd_docs, no_docs, length):
    rows = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    often = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    want = []
    for doc, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if often[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        want.append((doc, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    got = [(r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(odd_docs, length).collect()]
    assert sorted(got) == sorted(want)
    assert repeats.remove_repeats(no_docs, length).count() == 0
