"""Remove long byte strings that occur more than once in a corpus, exactly.

Every window of ``length`` bytes picks an anchor, the short gram with the
smallest hash inside it. Equal windows pick equal anchors at equal places, so
only windows with a common anchor need comparing. Neighbouring windows mostly
share their anchor and are handled together as one segment.

Segments are first counted by the hash of their bytes: one that occurs twice
is repeated in full wherever it stands, be that in a third of all documents.
Segments that occur once but share their anchor with others lie at the edges
of repeated passages. Only for those are the bytes fetched and their windows
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcohort.llm.texts import RollingHash, as_bytes, text_udf
from claimcohort.sources.store import checkpointed

GRAM = 24
PLACE_BITS = 32
BINS = 1024
SLICE = 2 << 20
SEGMENT = pa.struct({"anchor": pa.int64(), "hash": pa.int64(), "start": pa.int32(), "windows": pa.int32()})


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, dtype=x.dtype)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, anchor hash, hash of the bytes, start and number of windows."""
    gram = min(GRAM, length)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begin = np.cumsum(sizes) - sizes
    if len(data) < length:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    rolling = RollingHash(data)
    at = np.arange(len(data) - gram + 1)
    grams = rolling(at, at + gram)
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = _sliding_least((grams & ~place) | at.astype(np.uint64), length - gram + 1)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    long = sizes >= length
    inside[begin[long]] += 1
    inside[(begin + sizes - length + 1)[long]] -= 1
    start = np.flatnonzero(np.cumsum(inside[: len(least)]))
    anchor = (least[start] & place).astype(np.int64)
    text = np.repeat(np.flatnonzero(long), (sizes - length + 1)[long])
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(start)))
    s = start[first]
    whole = rolling(s, s + windows + length - 1)
    return text[first], grams[anchor[first]].view(np.int64), whole.view(np.int64), s - begin[text[first]], windows


def _segments_of(docs: DataFrame, text: Column, length: int) -> DataFrame:
    def make():
        def work(texts: pa.Array) -> pa.Array:
            owner, *fields = segments(as_bytes(texts), length)
            kinds = [f.type for f in SEGMENT]
            rows = pa.StructArray.from_arrays([pa.array(f).cast(k) for f, k in zip(fields, kinds, strict=True)], fields=list(SEGMENT))
            ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), rows)

        return work

    found = text_udf(make, "array<struct<anchor:long,hash:long,start:int,windows:int>>", SLICE)
    return docs.select("key", F.explode(found(text)).alias("s")).select("key", "s.*")


def _compare(length: int):
    """For segments that occur once: the stretches covered by windows that other segments hold too."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [bytes(b) for b in frame["bytes"]]
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        sizes = np.array([len(p) for p in parts])
        begin, windows = np.cumsum(sizes) - sizes, sizes - length + 1
        owner = np.repeat(np.arange(len(parts)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = begin[owner] + offset
        number, _ = pd.factorize(RollingHash(data)(start, start + length))
        often = np.bincount(number, weights=frame["n"].to_numpy()[owner])[number] > 1
        hit = np.flatnonzero(often & (frame["n"].to_numpy()[owner] == 1))
        cut = np.ones(len(hit), dtype=bool)
        cut[1:] = (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)
        first = np.flatnonzero(cut)
        last = np.append(first[1:], len(hit))[: len(first)] - 1
        own = frame.iloc[owner[hit[first]]]
        return pd.DataFrame(
            {
                "key": own["key"].to_numpy(),
                "start": own["start"].to_numpy() + offset[hit[first]],
                "stop": own["start"].to_numpy() + offset[hit[last]] + length,
            }
        )

    return run


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        out = []
        for text, own in zip(as_bytes(texts), spans.to_pylist(), strict=True):
            kept, at, removed, runs = [], 0, 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in own or ()):
                if start > at or not runs:
                    kept.append(text[at:start])
                    runs += 1
                    at = start
                if stop > at:
                    removed += stop - at
                    at = stop
            rest = b"".join([*kept, text[at:]])
            out.append({"n_bytes": len(text), "n_removed": removed, "n_spans": runs, "kept": rest})
        yield pa.array(out, pa.struct({"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): what is left of each text.

    Every byte goes that lies in a string of ``length`` bytes which also
    starts at another place in the corpus, in the same text or another.
    ``n_spans`` counts maximal removed runs; ``kept`` holds the bytes left and
    may end within a character. Null counts as empty, and texts under
    ``length`` bytes stay whole. Repeated rows are texts that repeat each
    other, and ids may be null.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("key"))
    found = _segments_of(rows, F.col("text"), length)
    # Equal bytes have equal anchors, so the hash alone tells segments apart.
    one = F.min(F.struct("key", "start", "windows", "anchor")).alias("one")
    kinds = found.groupBy("hash").agg(F.count("*").alias("n"), one).select("hash", "n", "one.*")
    same = Window.partitionBy("anchor")
    kinds = kinds.withColumn("kinds", F.count("*").over(same)).withColumn("least", F.min("n").over(same))
    kinds = checkpointed(kinds.where("n > 1 OR kinds > 1"))

    stop = (F.col("start") + F.col("windows") + length - 1).alias("stop")
    whole = found.drop("anchor").join(kinds.where("n > 1").select("hash"), "hash").select("key", "start", stop)

    edges = kinds.where("kinds > 1 AND least = 1").withColumn("size", F.col("windows") + length - 1)
    asked = edges.groupBy("key").agg(F.collect_list(F.struct("anchor", "n", "start", "size")).alias("asked"))
    # Both joins with the texts read all of ``rows``, so one shuffle of the texts serves both.
    fetched = rows.join(asked, "key").select("id", "key", F.encode("text", "UTF-8").alias("bytes"), F.explode("asked").alias("a"))
    part = F.expr("substring(bytes, a.start + 1, a.size)").alias("bytes")
    bins = F.pmod(F.xxhash64("a.anchor"), F.lit(BINS)).alias("bin")
    parts = fetched.select("id", "key", "a.n", "a.start", part, bins).groupBy("bin")
    partly = parts.applyInPandas(_compare(length), "key long, start int, stop int")

    spans = whole.unionByName(partly).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    cut = F.arrow_udf(_cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>").asNondeterministic()
    return rows.join(spans, "key", "left").select("id", cut("text", "spans").alias("left")).select("id", "left.*")
