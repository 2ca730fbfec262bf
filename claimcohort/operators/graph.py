"""Graph jobs over claims: identity groups, provider communities, referral rank.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", 2014): every
round is a group-by and a join over the edge list, the number of rounds grows
with the log of the component size, and each node ends pointing at the
smallest node of its component. Groups of related values are never expanded
into all their pairs: providers sharing a patient are linked through the
patient node of a provider-patient graph instead.

Iterative jobs checkpoint their state into ``spark.checkpoint.dir`` every
few rounds, which cuts the lineage and lets a lost executor's work be
recomputed from the last checkpoint rather than from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.sources.store import checkpointed

MAX_ROUNDS = 200


def _checkpointed(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = e.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _undirected(out.select(F.col("u").alias("src"), F.col("v").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = e.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    out = (
        smaller.join(m, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .unionByName(m.select(F.col("u").alias("src"), F.col("m").alias("dst")))
    )
    return _undirected(out)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    ``edges`` has string columns src and dst; ``nodes`` (column node) adds
    nodes without edges, each forming a component of its own.
    """
    e = _checkpointed(_undirected(edges))
    for _ in range(MAX_ROUNDS):
        nxt = _checkpointed(_small_star(_large_star(e)))
        unchanged = nxt.count() == e.count() and nxt.exceptAll(e).isEmpty()
        e = nxt
        if unchanged:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component")).withColumnRenamed("u", "node")
    if nodes is None:
        return labels
    isolated = nodes.select("node").distinct().join(labels, "node", "left_anti").withColumn(
        "component", F.col("node")
    )
    return labels.unionByName(isolated)


def with_component_size(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")


def identity_components(patients: DataFrame) -> DataFrame:
    """Identity groups of the normalized feed's alternative patient identifiers.

    Values of key1..key3, trimmed, non-empty; values on one row are linked.
    """
    keys = [F.nullif(F.trim(c), F.lit("")) for c in ("key1", "key2", "key3")]
    rows = patients.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)])
    pairs = [("k0", "k1"), ("k0", "k2"), ("k1", "k2")]
    edges = None
    for a, b in pairs:
        part = rows.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
            F.col(a).alias("src"), F.col(b).alias("dst")
        )
        edges = part if edges is None else edges.unionByName(part)
    nodes = rows.select(F.explode(F.array("k0", "k1", "k2")).alias("node")).where(F.col("node").isNotNull())
    labels = with_component_size(connected_components(edges.distinct(), nodes))
    return labels.select(
        F.col("node").alias("key_value"), F.col("component").alias("component_id"), "component_size"
    )


def provider_communities(events: DataFrame) -> DataFrame:
    """Providers grouped into communities linked by shared patients.

    Components are found on the provider-patient graph; provider labels sort
    before patient labels, so each component's smallest node is a provider.
    """
    pairs = events.where(F.col("npi").isNotNull() & (F.col("npi") != F.lit(""))).select(
        F.concat(F.lit("0"), F.col("npi")).alias("src"), F.concat(F.lit("1"), F.col("patient_id")).alias("dst")
    ).distinct()
    nodes = pairs.select(F.col("src").alias("node"))
    labels = connected_components(pairs, nodes).where(F.substring("node", 1, 1) == F.lit("0"))
    labels = with_component_size(labels)
    return labels.select(
        F.expr("substring(node, 2)").alias("npi"),
        F.expr("substring(component, 2)").alias("component_id"),
        "component_size",
    )


def referral_edges(claims: DataFrame) -> DataFrame:
    """Weighted referral edges u -> v: distinct claim numbers per provider pair."""
    return (
        claims.where(
            F.col("referring_pr_npi").isNotNull()
            & F.col("attending_pr_npi").isNotNull()
            & (F.col("referring_pr_npi") != F.col("attending_pr_npi"))
            & F.col("claim_number").isNotNull()
        )
        .groupBy(F.col("referring_pr_npi").alias("src"), F.col("attending_pr_npi").alias("dst"))
        .agg(F.count_distinct("claim_number").alias("w"))
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_iter: int = 1000, checkpoint_every: int = 10) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    ``edges`` has src, dst and a positive weight w. Each round joins the
    current ranks once with a fixed plan of rows: the weighted links, one row
    per dangling node carrying its rank into the shared pool, and one row per
    node carrying its old rank forward. A single aggregation then yields the
    incoming contributions, the pooled dangling mass (one number, read by the
    driver) and the previous rank for the convergence test. Iteration stops
    when no rank changes by more than ``tol`` relative in one round; ranks
    that have not settled after ``max_iter`` rounds raise an error.
    """
    spark = edges.sparkSession
    edges = _checkpointed(edges)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("_out")), "node", "left")
        .select("node", F.col("_out").isNull().alias("dangling"))
    )
    nodes = _checkpointed(nodes)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "npi string, rank double")
    link_rows = edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("_W")).alias("p"), F.lit(0).alias("kind")
    )
    pool_rows = nodes.where("dangling").select(
        F.col("node").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(1.0).alias("p"), F.lit(1).alias("kind")
    )
    self_rows = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"),
                             F.lit(2).alias("kind"))
    plan = _checkpointed(link_rows.unionByName(pool_rows).unionByName(self_rows))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    previous = None
    for i in range(1, max_iter + 1):
        kind, rank = F.col("kind"), F.col("rank")
        agg = (
            plan.join(ranks, plan["src"] == ranks["node"])
            .groupBy("dst")
            .agg(
                F.sum(F.when(kind == 0, rank * F.col("p"))).alias("_c"),
                F.sum(F.when(kind == 1, rank)).alias("_d"),
                F.max(F.when(kind == 2, rank)).alias("_old"),
            )
            .cache()
        )
        pooled = agg.where(F.col("dst").isNull()).select("_d").first()
        pooled = pooled[0] if pooled is not None and pooled[0] is not None else 0.0
        new = agg.where(F.col("dst").isNotNull()).select(
            F.col("dst").alias("node"),
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_c", F.lit(0.0)) + F.lit(pooled / n))).alias(
                "rank"
            ),
            "_old",
        )
        if previous is not None:
            previous.unpersist()
        previous = agg
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).first()[0]
        ranks = new.select("node", "rank")
        if i % checkpoint_every == 0:
            ranks = _checkpointed(ranks)
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_iter} rounds")
    ranks = _checkpointed(ranks)
    if previous is not None:
        previous.unpersist()
    return ranks.select(F.col("node").alias("npi"), "rank")


def provider_referral_rank(claims: DataFrame) -> DataFrame:
    return pagerank(referral_edges(claims))
