"""Graph jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

import collections

import duckdb
import numpy as np

from claimcohort.operators.graph import connected_components
from claimcohort.plans import queries as Q


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    members = collections.defaultdict(list)
    for n, c in comp.items():
        members[c].append(n)
    return {n: (min(members[c]), len(members[c])) for n, c in comp.items()}


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(f"a{i}", f"a{i + 1}") for i in range(30)] + [("hub", f"s{i}") for i in range(20)] + [("x", "x")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in ("lonely", "x")], "node string")
    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert all(got[f"a{i}"] == "a0" for i in range(31))
    assert got["hub"] == "hub" and all(got[f"s{i}"] == "hub" for i in range(20))
    assert got["lonely"] == "lonely" and got["x"] == "x"


def test_identity_components_match_union_find(spark, sf0001):
    got = {r.key_value: (r.component_id, r.component_size) for r in Q.identity_components(spark, sf0001).collect()}
    rows = duckdb.sql(f"SELECT key1, key2, key3 FROM read_parquet('{sf0001}/claim_patient.parquet')").fetchall()
    pairs, nodes = [], set()
    for r in rows:
        ks = [k.strip() for k in r if k is not None and k.strip() != ""]
        nodes.update(ks)
        pairs += [(ks[i], ks[j]) for i in range(len(ks)) for j in range(i + 1, len(ks))]
    assert got == union_find(pairs, nodes)


def test_provider_communities_match_union_find(spark, sf0001):
    got = {r.npi: (r.component_id, r.component_size) for r in Q.provider_communities(spark, sf0001).collect()}
    ev = Q.claim_events(spark, sf0001).where("npi IS NOT NULL AND npi <> ''").select("npi", "patient_id").collect()
    pairs = [("0" + r.npi, "1" + r.patient_id) for r in ev]
    comps = union_find(pairs, {x for p in pairs for x in p})
    providers = {n[1:]: c for n, (c, _) in comps.items() if n[0] == "0"}
    sizes = collections.Counter(providers.values())
    assert got == {k: (v[1:], sizes[v]) for k, v in providers.items()}


def test_referral_rank_matches_dense_solve(spark, sf0001):
    got = {r.npi: r.rank for r in Q.provider_referral_rank(spark, sf0001).collect()}
    edges = duckdb.sql(
        f"SELECT referring_pr_npi, attending_pr_npi, count(DISTINCT claim_number) "
        f"FROM read_parquet('{sf0001}/claim_record.parquet') WHERE referring_pr_npi IS NOT NULL "
        f"AND attending_pr_npi IS NOT NULL AND referring_pr_npi <> attending_pr_npi "
        f"AND claim_number IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    names = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = collections.Counter()
    for a, _, w in edges:
        out[a] += w
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w / out[a]
    dangling = np.array([1.0 if out[x] == 0 else 0.0 for x in names])
    r = np.ones(n) / n
    for _ in range(5000):
        r = 0.15 / n + 0.85 * (m @ r + dangling @ r / n)
    assert set(got) == set(names)
    assert all(abs(got[x] - r[idx[x]]) / r[idx[x]] < 1e-4 for x in names)
    assert abs(sum(got.values()) - 1.0) < 1e-9
