"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Unit vectors are turned by a learned rotation so that their signs make
balanced binary codes that keep angles. Each code is cut into substrings, one
table per substring, and vectors that agree in any substring become
candidates; their cosine from the original vectors decides. Several rotations,
learned from different starts, give as many tables as it takes to miss a pair
at the cosine threshold with a probability of at most ``MISS``. Codes see the
vectors from their mean, where a pair lies at a wider angle the more all
vectors have in common; the tables are planned for that angle, so such data
take more of them. Substrings grow with the logarithm of the number of
vectors, so the buckets of a table do not. Vectors of exactly one direction
collapse to one before the search.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.llm.texts import shared
from claimcohort.operators.graph import connected_components
from claimcohort.sources.store import checkpointed

SAMPLE_VECTORS = 10_000
ROUNDS = 40
MISS = 1e-5
MAX_CODE = 62
NEAR_MEAN = 0.01
WIDEST = -0.999


def learn_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Rotation that brings ``vectors`` close to the corners of a cube, by alternating minimisation."""
    n = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(n, n)))[0]
    for _ in range(ROUNDS):
        codes = np.where(vectors @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ vectors)
        rotation = (left @ right).T
    return rotation


def angle_from_mean(sample: np.ndarray, middle: np.ndarray, min_cosine: float) -> float:
    """Angle at which unit vectors with cosine ``min_cosine`` are seen from ``middle``.

    It is widest for vectors near the mean; that of the nearest hundredth holds for all.
    """
    reach = np.quantile(((sample - middle) ** 2).sum(axis=1), NEAR_MEAN)
    return math.acos(max(WIDEST, 1 - (1 - min_cosine) / reach)) if reach > 0 else math.acos(WIDEST)


def table_plan(rows: int, dimensions: int, angle: float) -> tuple[int, int]:
    """Bits of a substring and the number of tables that find pairs at ``angle`` with the fewest rows.

    Each table holds every vector once, and a pair for each two unrelated
    vectors that meet by chance. Where all vectors lie close together, or are
    few, that is one table without any bits, in which all of them meet.
    """

    def tables(bits: int) -> int:
        agree = (1 - angle / math.pi) ** bits
        return math.ceil(math.log(MISS) / math.log1p(-agree)) if agree < 1 else 1

    bits = min(range(min(dimensions, MAX_CODE) + 1), key=lambda b: tables(b) * (1 + rows / 2 ** (b + 1)))
    return bits, tables(bits)


def unit_vector(parts: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it has no direction."""
    v = np.array([] if parts is None else parts, dtype=np.float64)
    if not np.isfinite(v).all() or not v.any():
        return None
    v /= np.abs(v).max()
    return v / np.sqrt(v @ v) + 0.0


def _directions(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) with unit vectors; v is null for vectors that link with nothing."""

    def units(column: pd.Series) -> pd.Series:
        return column.map(unit_vector, na_action=None).astype(object)

    unit = F.pandas_udf(units, "array<double>").asNondeterministic()
    return vectors.select(F.col(id_col).alias("id"), unit(vector_col).alias("v"))


def candidates(units: DataFrame, min_cosine: float) -> DataFrame:
    """Pairs a < b of ``units`` (node, v) of one dimension that share a substring of their codes."""
    rows = units.count()
    sample = units.orderBy(F.xxhash64("node")).limit(SAMPLE_VECTORS).select("v").toPandas()["v"]
    sample = np.array(sample.tolist())
    dimensions = sample.shape[1]
    middle = sample.mean(axis=0)
    bits, tables = table_plan(rows, dimensions, angle_from_mean(sample, middle, min_cosine))
    per_code = dimensions // max(bits, 1)
    rotations = [learn_rotation(sample - middle, seed) for seed in range(math.ceil(tables / per_code))]
    loaded = shared(units.sparkSession, (middle, rotations))

    def encode(frames):
        middle, rotations = loaded()
        weights = 1 << np.arange(bits, dtype=np.int64)
        for frame in frames:
            if frame.empty:
                continue
            x = np.array(frame["v"].tolist()) - middle
            keys = []
            for rotation in rotations:
                code = x @ rotation >= 0
                keys += [code[:, i * bits : (i + 1) * bits] @ weights for i in range(per_code)]
            yield pd.DataFrame({"node": frame["node"], "keys": np.column_stack(keys[:tables]).tolist()})

    coded = units.mapInPandas(encode, "node long, keys array<long>")
    entries = checkpointed(coded.select("node", F.posexplode("keys").alias("table", "key")))
    left, right = entries.withColumnRenamed("node", "a"), entries.withColumnRenamed("node", "b")
    return left.join(right, ["table", "key"]).where("a < b").select("a", "b").distinct()


def _cosine(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(id, n_links, component_id): how many other vectors each one links to, and its group.

    Two vectors of one dimension link if their cosine is at least
    ``min_cosine``. Vectors that are null, zero, empty, or hold null or
    non-finite parts link with nothing and are groups of their own.
    ``component_id`` is the smallest id reachable over links. Repeated rows
    count as vectors of their own. Rows with a null id are not compared; they
    are returned with no links and a null component.
    """
    rows = checkpointed(_directions(vectors, id_col, vector_col))
    alone = (F.col("v").isNull()) | F.col("id").isNull()
    nodes = rows.where(~alone).groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    nodes = checkpointed(nodes)
    links = None
    for (size,) in nodes.select(F.size("v")).distinct().collect():
        units = nodes.where(F.size("v") == size)
        pairs = candidates(units.select("node", "v"), min_cosine)
        a, b = (units.select(F.col("node").alias(n), F.col("v").alias(f"v{n}"), F.col("copies").alias(f"n{n}")) for n in "ab")
        found = pairs.join(a, "a").join(b, "b").where(_cosine("va", "vb") >= min_cosine).select("a", "b", "na", "nb")
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    links = checkpointed(links)
    both = links.select(F.col("a").alias("node"), F.col("nb").alias("n")).unionByName(
        links.select(F.col("b").alias("node"), F.col("na").alias("n"))
    )
    linked = both.groupBy("node").agg(F.sum("n").alias("others"))
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    facts = nodes.join(linked, "node", "left").join(groups, "node", "left").select(
        "v",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    joined = rows.where(~alone).join(facts, "v").select("id", "n_links", "component_id")
    return joined.unionByName(rows.where(alone).select("id", F.lit(0).cast("long"), "id").toDF(*joined.columns))
