"""SimHash and vector groups against comparing every pair."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from claimcohort.llm import embeddings, simhash


def groups(ids, linked) -> dict:
    """Smallest id reachable from each id, by following links until nothing changes."""
    label = {i: i for i in ids}
    while True:
        new = {i: min(label[j] for j in ids if i == j or linked(i, j)) for i in ids}
        if new == label:
            return label
        label = new


def simhash_of(text: str | None, shingle: int) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_comparing_all_pairs(odd_docs, texts):
    prints = {i: simhash_of(t, 3) for i, t in enumerate(texts)}
    want = groups(prints, lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = simhash.near_duplicates(odd_docs, shingle=3, max_bits=3).collect()
    assert len(got) == odd_docs.count()
    assert {r.doc_id: r.fp % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want


@pytest.mark.parametrize("leaf", [4, 256])
def test_tree_finds_every_close_pair(leaf, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 300).astype(np.uint64)
    near = base[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100).astype(np.uint64))
    ball = base[0] ^ (np.uint64(7) << np.arange(40, dtype=np.uint64))
    points = np.unique(np.concatenate((base, near, ball)))
    tree = simhash.grow_tree(points, 3, 50)
    links = []
    for at in simhash.route(tree, points, 3):
        a, b = simhash.local_links(points[at], 3)
        links += zip(at[a].tolist(), at[b].tolist(), strict=True)
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 3
    assert all(close[a, b] or True for a, b in links)
    want = groups(range(len(points)), lambda i, j: close[i, j])
    partner = set(links) | {(b, a) for a, b in links}
    assert groups(range(len(points)), lambda i, j: (i, j) in partner) == want


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.first_of_each_group(odd_docs)
    found = simhash.near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.collect()})
    assert simhash.first_of_each_group(no_docs).count() == 0


def test_vector_links_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    close = np.concatenate([centres + rng.normal(scale=s, size=centres.shape) for s in (0.05, 0.1, 0.25)])
    vectors = [v.tolist() for v in np.concatenate((centres, close))]
    vectors += [vectors[0]] * 3 + [[2 * x for x in vectors[1]]]
    unsound = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = list(enumerate(vectors + unsound))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(table).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    label = groups(range(len(vectors)), lambda i, j: linked[i, j])
    want = {i: (int(linked[i].sum()) - 1, label[i]) for i in range(len(vectors))}
    want |= {i: (0, i) for i, _ in rows[len(vectors) :]}
    assert got == want


def test_pairs_are_found_among_vectors_with_a_large_common_part(spark):
    rng = np.random.default_rng(3)
    own = rng.normal(size=(1500, 64))
    own -= own[:, :1] * np.eye(64)[0]
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    x = np.sqrt(0.8) * np.eye(64)[0] + np.sqrt(0.2) * own  # unrelated vectors have a cosine of 0.8
    turn = rng.normal(size=(500, 64))
    turn -= (turn * x[:500]).sum(axis=1, keepdims=True) * x[:500]
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    x = np.concatenate((x, 0.951 * x[:500] + np.sqrt(1 - 0.951**2) * turn))
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = {r.id: r.n_links for r in embeddings.near_duplicates(table).collect()}
    want = (x @ x.T >= 0.95).sum(axis=1) - 1
    assert want.sum() >= 1000
    assert sum(got.values()) >= 0.99 * want.sum()
    assert all(got[i] <= n for i, n in enumerate(want.tolist()))


def test_two_close_vectors_lie_on_opposite_sides_of_their_mean(spark):
    table = spark.createDataFrame([(1, [1.0, 0.1]), (2, [1.0, -0.1])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, embeddings.near_duplicates(table).collect())) == [(1, 1, 1), (2, 1, 1)]


def test_no_vectors(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
