"""Near-duplicate texts by SimHash fingerprints searched with vantage-point trees.

A text's fingerprint sums the bits of its shingle hashes. Equal fingerprints
collapse to one node first, so groups of copies cost one node each. A small
vantage-point tree, grown on the driver from a bounded sample of
fingerprints, deals the nodes to shards. At every vantage point those within
the median distance go to the near side and those beyond it to the far side;
near ones so close to the boundary that the triangle inequality allows a
partner beyond it go to both. Every pair within the radius therefore meets in
some shard, where the same rule goes on down to leaves that are compared in
full. Shards report each local group as links to its first member, never as
all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.llm.texts import byte_class, text_udf, words
from claimcohort.operators.graph import connected_components
from claimcohort.sources.store import checkpointed

SEED = 42
# The five multipliers that define XXH64.
PRIMES = (
    11400714785074694791,
    14029467366897019727,
    1609587929392839161,
    9650029242287828579,
    2870177450012600261,
)
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LEAF = 256
SHARD_NODES = 65_536
SAMPLE_NODES = 20_000


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """XXH64 of many stretches of a byte buffer at once.

    Stretches under 32 bytes, nearly all shingles, take the hash's short path
    here for all of them together; longer ones go through the xxhash library.
    """
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in PRIMES)
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    four = np.ndarray(len(data) + 1, dtype="<u4", buffer=padded, strides=(1,))
    h = np.uint64(SEED) + p5 + size.astype(np.uint64)
    at, left = start.copy(), size.copy()
    for _ in range(3):
        on = np.flatnonzero(left >= 8)
        lane = _rotate(eight[at[on]] * p2, 31) * p1
        h[on] = _rotate(h[on] ^ lane, 27) * p1 + p4
        at[on] += 8
        left[on] -= 8
    on = np.flatnonzero((left >= 4) & (left < 8))
    h[on] = _rotate(h[on] ^ (four[at[on]].astype(np.uint64) * p1), 23) * p2 + p3
    at[on] += 4
    left[on] -= 4
    for _ in range(3):
        on = np.flatnonzero((left > 0) & (left < 8))
        h[on] = _rotate(h[on] ^ (padded[at[on]].astype(np.uint64) * p5), 11) * p1
        at[on] += 1
        left[on] -= 1
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(size >= 32):
        h[i] = xxhash.xxh64_intdigest(data[start[i] : start[i] + size[i]], SEED)
    return h


def simhashes(texts: pa.Array, shingle: int) -> np.ndarray:
    """64-bit SimHash of each text's shingles of whitespace-separated words; 0 without words."""
    found = words(texts, NOT_SPACE)
    first = found.runs(shingle)
    last = first + shingle - 1
    count = np.bincount(found.text, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < shingle))
    if len(short):
        begin = np.searchsorted(found.text, short)
        first, last = np.concatenate((first, begin)), np.concatenate((last, begin + count[short] - 1))
        order = np.argsort(first, kind="stable")
        first, last = first[order], last[order]
    start = found.start[first]
    hashes = xxh64(found.data, start, found.end[last] - start)
    out = np.zeros(len(texts), dtype=np.uint64)
    owner = found.text[first]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i in np.flatnonzero(bounds[1:] > bounds[:-1]):
        own = hashes[bounds[i] : bounds[i + 1]]
        bits = np.unpackbits(own.astype(">u8").view(np.uint8)).reshape(-1, 64)
        out[i] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(own)).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp) with the fingerprint as a signed long."""

    def make():
        return lambda texts: pa.array(simhashes(texts, shingle).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), text_udf(make, "long")(F.col(text_col)).alias("fp"))


def _split(distance: np.ndarray, radius: int) -> tuple[int, np.ndarray, np.ndarray]:
    middle = int(np.median(distance))
    return middle, distance <= middle, distance > middle - radius


def grow_tree(sample: np.ndarray, radius: int, size: float) -> list:
    """Nested [vantage, middle, near, far] until a part holds at most ``size`` of the sample.

    A part that its vantage point cannot thin out stays whole as a leaf, None.
    """
    if len(sample) <= max(size, 2):
        return None
    vantage = sample[len(sample) // 2]
    middle, near, far = _split(np.bitwise_count(sample ^ vantage), radius)
    if max(near.sum(), far.sum()) > 0.95 * len(sample):
        return None
    return [vantage, middle, grow_tree(sample[near], radius, size), grow_tree(sample[far], radius, size)]


def route(tree: list | None, fps: np.ndarray, radius: int) -> list[np.ndarray]:
    """For each leaf of the tree, the positions of the fingerprints that belong there."""
    out: list[np.ndarray] = []

    def down(node, at):
        if node is None:
            out.append(at)
            return
        vantage, middle, near, far = node
        distance = np.bitwise_count(fps[at] ^ vantage)
        down(near, at[distance <= middle])
        down(far, at[distance > middle - radius])

    down(tree, np.arange(len(fps)))
    return out


def _leaf_links(x: np.ndarray, radius: int) -> np.ndarray:
    """Smallest position reachable within a small part, by comparing all of it."""
    close = np.bitwise_count(x[:, None] ^ x[None, :]) <= radius
    label = np.arange(len(x))
    if close.sum() == len(x):
        return label
    while True:
        least = np.where(close, label[None, :], len(x)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def _dense_links(x: np.ndarray, radius: int) -> np.ndarray:
    """The same for a part of any size that no vantage point thins out, in linear memory."""
    label, left = np.arange(len(x)), np.arange(len(x))
    while len(left):
        root, left = left[0], left[1:]
        frontier = np.array([root])
        while len(frontier) and len(left):
            hit = np.zeros(len(left), dtype=bool)
            for f in frontier:
                rest = np.flatnonzero(~hit)
                if not len(rest):
                    break
                hit[rest] = np.bitwise_count(x[left[rest]] ^ x[f]) <= radius
            frontier, left = left[hit], left[~hit]
            label[frontier] = root
    return label


def local_links(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) by position that connect exactly the groups of close fingerprints."""
    found = [(np.empty(0, dtype=np.int64),) * 2]
    parts = [np.arange(len(fps))]
    while parts:
        at = parts.pop()
        x = fps[at]
        if len(at) > LEAF:
            _, near, far = _split(np.bitwise_count(x ^ x[len(x) // 2]), radius)
            if max(near.sum(), far.sum()) <= 0.95 * len(at):
                parts += [at[near], at[far]]
                continue
            label = _dense_links(x, radius)
        else:
            label = _leaf_links(x, radius)
        moved = label != np.arange(len(at))
        found.append((at[moved], at[label[moved]]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def close_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all nodes (node, fp) whose fingerprints differ in at most ``radius`` bits."""
    total = nodes.count()
    sample = nodes.orderBy(F.xxhash64("fp")).limit(SAMPLE_NODES).select("fp").toPandas()["fp"]
    sample = sample.to_numpy(dtype=np.int64).view(np.uint64)
    tree = grow_tree(sample, radius, SHARD_NODES * len(sample) / max(total, 1))

    def deal(frames):
        for frame in frames:
            leaves = route(tree, frame["fp"].to_numpy().view(np.uint64), radius)
            for shard, at in enumerate(leaves):
                yield frame.iloc[at].assign(shard=shard)

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        a, b = local_links(frame["fp"].to_numpy().view(np.uint64), radius)
        node = frame["node"].to_numpy()
        return pd.DataFrame({"src": node[a], "dst": node[b]})

    dealt = nodes.select("node", "fp").mapInPandas(deal, "node long, fp long, shard int")
    return dealt.groupBy("shard").applyInPandas(link, "src long, dst long").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fp, component_id): texts linked by fingerprints at most ``max_bits`` apart.

    ``component_id`` is the smallest id reachable over links. Null, empty and
    blank texts all have fingerprint 0 and are linked like any other. Repeated
    rows are kept and share a component; a row whose id is null gets its
    fingerprint but never names a component: with only such rows in a
    component its id is null. An empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    nodes = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("node")))
    links = close_links(nodes.where(F.col("node").isNotNull()), max_bits)
    groups = connected_components(links).where(F.col("node") != F.col("component"))
    component = nodes.join(groups, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(component, "fp").select("doc_id", "fp", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group, in the same columns.

    Of repeated rows with that id one stays. Rows without an id cannot be
    told apart from their copies and stay as they are.
    """
    kept = near_duplicates(docs, shingle, max_bits).where(F.col("doc_id") == F.col("component_id"))
    kept = kept.select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").select(docs.columns)
    return named.dropDuplicates(["doc_id"]).unionByName(docs.where(F.col("doc_id").isNull()))
