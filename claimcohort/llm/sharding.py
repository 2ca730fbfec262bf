"""Deal documents to shards of near-equal bytes by Karmarkar-Karp differencing.

Rows with equal text form a group that stays together. Differencing starts
with one partial partition per group and keeps joining the two whose shares
differ most, the heaviest share of one with the lightest of the other. That
runs at two levels: each bucket of groups is differenced in its own task, and
the driver then differences the buckets' partial partitions, of which there
are ``MAX_BUCKETS`` at most. Only a group that alone outweighs a whole shard
is dealt in parts, since no other way could balance the shards.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcohort.sources.store import checkpointed

BUCKET_GROUPS = 10_000
MAX_BUCKETS = 2_048
STRETCHES = 64


def difference(weights: list[list[tuple[int, object]]], shares: int) -> list[list[object]]:
    """Combine partial partitions into one; returns the members of each share.

    Each partial partition is a list of (weight, member) with at most
    ``shares`` entries.
    """
    heap = []
    for number, partial in enumerate(weights):
        full = sorted(((w, [m]) for w, m in partial), key=lambda x: -x[0])
        full += [(0, []) for _ in range(shares - len(full))]
        heap.append((full[-1][0] - full[0][0], number, full))
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        joined = []
        for (w, x), (v, y) in zip(a, reversed(b), strict=True):
            small, large = (x, y) if len(x) < len(y) else (y, x)
            large.extend(small)
            joined.append((w + v, large))
        joined.sort(key=lambda x: -x[0])
        heapq.heappush(heap, (joined[-1][0] - joined[0][0], number, joined))
        number += 1
    return [members for _, members in heap[0][2]] if heap else [[] for _ in range(shares)]


def _difference_bucket(shares: int):
    def run(units: pd.DataFrame) -> pd.DataFrame:
        units = units.sort_values(["bytes", "group", "part"], ascending=[False, True, True], ignore_index=True)
        parts = difference([[(w, i)] for i, w in enumerate(units["bytes"].tolist())], shares)
        for share, members in enumerate(parts):
            units.loc[members, "share"] = share
        return units.astype({"share": "int32"})

    return run


def assign_shards(
    docs: DataFrame, n_shards: int, size: Column | None = None, group: Column | None = None, into: str = "shard"
) -> DataFrame:
    """``docs`` with the column ``into``, the shard of each row, counted from 0.

    ``size`` is what a row weighs, by default the UTF-8 bytes of its ``text``
    plus one; rows with an equal ``group``, by default those with equal texts,
    stay together. A null text counts as empty. Repeated rows are kept, and
    an empty table stays empty. Of the columns of ``docs`` only one already
    named like ``into`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit("")) if size is None or group is None else None
    columns = [c for c in docs.columns if c != into]
    hashable = [c for c, kind in docs.dtypes if c in columns and "map<" not in kind]
    rows = docs.select(
        F.struct(*columns).alias("row"),
        (F.octet_length(text) + 1 if size is None else size).cast("long").alias("size"),
        F.xxhash64(text if group is None else group).alias("group"),
        F.xxhash64(*hashable).alias("mix"),
    )
    groups = checkpointed(rows.groupBy("group").agg(F.sum("size").alias("bytes")))
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    share = max(1, total // n_shards)
    # Fewer than n_shards + 1 groups can outweigh a shard, so this table is small enough to broadcast.
    heavy = groups.where(F.col("bytes") > share).select("group", F.ceil(F.col("bytes") * 8 / share).alias("parts"))
    rows = rows.join(F.broadcast(heavy), "group", "left").withColumn(
        "part", F.coalesce(F.pmod("mix", "parts"), F.lit(0).cast("long"))
    )
    light = groups.where(F.col("bytes") <= share).select("group", F.lit(0).cast("long").alias("part"), "bytes")
    split = rows.where("parts IS NOT NULL").groupBy("group", "part").agg(F.sum("size").alias("bytes"))
    buckets = min(MAX_BUCKETS, count // BUCKET_GROUPS + 1)
    units = light.unionByName(split).withColumn("bucket", F.pmod(F.xxhash64("group", "part"), F.lit(buckets)))
    shares = checkpointed(
        units.groupBy("bucket").applyInPandas(
            _difference_bucket(n_shards), "group long, part long, bytes long, bucket long, share int"
        )
    )
    sums: dict[int, list] = {}
    for r in shares.groupBy("bucket", "share").agg(F.sum("bytes").alias("bytes")).orderBy("bucket", "share").collect():
        sums.setdefault(r.bucket, []).append((r.bytes, (r.bucket, r.share)))
    final = difference(list(sums.values()), n_shards)
    table = [(bucket, part, shard) for shard, members in enumerate(final) for bucket, part in members]
    target = docs.sparkSession.createDataFrame(table, "bucket long, share int, shard int")
    units = shares.join(F.broadcast(target), ["bucket", "share"]).select("group", "part", "shard")
    return rows.join(units, ["group", "part"]).select("row.*", F.col("shard").alias(into))


def number_slots(sharded: DataFrame, shard: str = "shard", into: str = "slot") -> DataFrame:
    """``sharded`` with ``into``: the place of each row in its shard, from 0 without gaps.

    Each shard is numbered in stretches, so that no task sorts all of it.
    """
    columns = [c for c in sharded.columns if c != into]
    hashable = [c for c, kind in sharded.dtypes if c in columns and "map<" not in kind]
    rows = sharded.select(F.struct(*columns).alias("row"), F.col(shard).alias("shard"), F.xxhash64(*hashable).alias("mix"))
    rows = checkpointed(rows.withColumn("stretch", F.pmod("mix", F.lit(STRETCHES))))
    sizes = rows.groupBy("shard", "stretch").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("mix"))
    numbered = rows.withColumn("place", place).join(offsets, ["shard", "stretch"])
    return numbered.select("row.*", (F.col("offset") + F.col("place") - 1).alias(into))
