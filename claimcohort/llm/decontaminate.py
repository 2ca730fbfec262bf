"""Find benchmark passages in training documents by hashed word windows.

Every benchmark item becomes windows of consecutive words. The windows are
hashed into a table that is broadcast to the tasks, which slide over all
windows of every document, look each one up, and compare the words behind a
hit byte by byte before they count it. Benchmarks over ``PART_BYTES`` of text
are split, and each part is broadcast and scanned in its own pass, so that no
task ever holds more than one part.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcohort.llm.texts import RollingHash, Words, byte_class, shared, text_udf, words
from claimcohort.sources.store import checkpointed

PART_BYTES = 32 << 20
WORD = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
FILTER_BITS = 22

FOUND = "n_words bigint, words array<int>, items array<string>, spans array<struct<start:int,stop:int>>"


class WindowTable:
    """The distinct windows of some benchmark items, found again by a rolling hash."""

    def __init__(self, item_ids: list, texts: list, length: int) -> None:
        self.ids = item_ids
        found = words(pa.array(texts, pa.string()), WORD)
        count = np.bincount(found.text, minlength=len(texts))
        first = np.searchsorted(found.text, np.arange(len(texts)))
        owners: dict[bytes, set[int]] = {}
        sizes: dict[bytes, int] = {}
        for item, (begin, n) in enumerate(zip(first, count, strict=True)):
            size = min(length, int(n))
            for w in range(begin, begin + n - size + 1) if n else ():
                window = found.data[found.start[w] : found.end[w + size - 1]].tobytes()
                owners.setdefault(window, set()).add(item)
                sizes[window] = size
        self.windows = list(owners)
        self.owners = [sorted(x) for x in owners.values()]
        self.by_size = {}
        for size in sorted(set(sizes.values())):
            at = [i for i, w in enumerate(self.windows) if sizes[w] == size]
            start = np.cumsum([0] + [len(self.windows[i]) + 1 for i in at])
            data = np.frombuffer(b" ".join([*(self.windows[i] for i in at), b""]), dtype=np.uint8)
            hashes = RollingHash(data)(start[:-1], start[1:] - 1)
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << FILTER_BITS, dtype=bool)
            seen[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.by_size[size] = (hashes[order], np.array(at)[order], seen)

    def hits(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, size and window number of every occurrence of a window."""
        first, size, window = [], [], []
        rolling = RollingHash(found.data)
        for n, (hashes, at, seen) in self.by_size.items():
            w = found.runs(n)
            start, end = found.start[w], found.end[w + n - 1]
            h = rolling(start, end)
            maybe = np.flatnonzero(seen[h >> np.uint64(64 - FILTER_BITS)])
            left = np.searchsorted(hashes, h[maybe], "left")
            right = np.searchsorted(hashes, h[maybe], "right")
            for i, a, b in zip(maybe[right > left], left[right > left], right[right > left], strict=True):
                text = found.data[start[i] : end[i]].tobytes()
                for k in at[a:b]:
                    if self.windows[k] == text:
                        first.append(w[i])
                        size.append(n)
                        window.append(k)
        return np.array(first, dtype=np.int64), np.array(size, dtype=np.int64), np.array(window, dtype=np.int64)


def _scan(texts: pa.Array, table: WindowTable) -> pa.Array:
    """For each text: its number of words, the hit word positions, items and stretches of words."""
    found = words(texts, WORD)
    n_words = np.bincount(found.text, minlength=len(texts))
    begin = np.concatenate(([0], np.cumsum(n_words)))
    out = [{"n_words": int(n), "words": [], "items": [], "spans": []} for n in n_words]
    first, size, window = table.hits(found)
    mark = np.zeros(len(found.text) + 1, dtype=np.int64)
    np.add.at(mark, first, 1)
    np.add.at(mark, first + size, -1)
    hit = np.flatnonzero(np.cumsum(mark[:-1]) > 0)
    for i in np.unique(found.text[first]) if len(first) else ():
        own = hit[np.searchsorted(hit, begin[i]) : np.searchsorted(hit, begin[i + 1])] - begin[i]
        items = {k for w in np.unique(window[found.text[first] == i]) for k in table.owners[w]}
        cuts = np.flatnonzero(np.diff(own) > 1)
        starts, stops = own[np.concatenate(([0], cuts + 1))], own[np.concatenate((cuts, [len(own) - 1]))] + 1
        out[i] |= {
            "words": own.tolist(),
            "items": sorted({str(table.ids[k]) for k in items if table.ids[k] is not None}),
            "spans": [{"start": int(a), "stop": int(b)} for a, b in zip(starts, stops, strict=True)],
        }
    return pa.array(out, RESULT)


RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "words": pa.list_(pa.int32()),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)


def _tables(spark: SparkSession, benchmark: DataFrame, length: int, item_col: str, text_col: str, part_bytes: int):
    """The benchmark in broadcast parts of about ``part_bytes`` of text each."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / part_bytes))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield shared(spark, WindowTable([r.item for r in rows], [r.text for r in rows], length))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    into: str = "leak",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``into`` that tells where benchmark windows occur.

    A window is ``length`` consecutive words of an item, or the whole item if
    it has fewer. Fields: ``n_words``; ``n_hit``, words inside any occurrence;
    ``items``, ids (as text, sorted, each once) of the items with an occurring
    window; ``spans``, the hit stretches as word positions, stop exclusive.

    Null and empty texts have no words and no hits, items without words match
    nothing, and items without an id count as hits but are not listed. All
    rows and columns of ``docs`` are kept as they are, repeated ones too;
    only a column already named like ``into`` is replaced.
    """
    passes = []
    for table in _tables(docs.sparkSession, benchmark, length, item_col, item_text_col, part_bytes):
        scan = text_udf(lambda table=table: partial(_scan, table=table()), FOUND)
        if passes:
            docs = checkpointed(docs)
        passes.append(f"__pass{len(passes)}")
        docs = docs.withColumn(passes[-1], scan(F.col(text_col)))
    if len(passes) == 1:
        p = F.col(passes[0])
        fields = [p.n_words.alias("n_words"), F.size(p.words).cast("long").alias("n_hit"), p["items"].alias("items")]
        return docs.withColumn(into, F.struct(*fields, p.spans.alias("spans"))).drop(*passes)
    both = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p).words for p in passes]))))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p)["items"] for p in passes]))))
    joined = F.udf(_stretches, "array<struct<start:int,stop:int>>")(both)
    fields = [F.col(passes[0]).n_words.alias("n_words"), F.size(both).cast("long").alias("n_hit"), items.alias("items")]
    return docs.withColumn(into, F.struct(*fields, joined.alias("spans"))).drop(*passes)


def _stretches(positions: list[int]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for p in positions:
        if out and out[-1][1] == p:
            out[-1][1] = p + 1
        else:
            out.append([p, p + 1])
    return [tuple(x) for x in out]


def _without(text: str | None, spans: list | None) -> str | None:
    if not text or not spans:
        return text
    raw = text.encode()
    found = words(pa.array([text]), WORD)
    inside = WORD[np.frombuffer(raw.lower(), dtype=np.uint8)].astype(np.int8)
    edge = np.diff(np.concatenate(([0], inside, [0])))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    assert len(begin) == len(found.start)
    kept, at = [], 0
    for s in spans:
        kept.append(raw[at : begin[s["start"]]])
        at = end[s["stop"] - 1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_spans(docs: DataFrame, benchmark: DataFrame, length: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` with the hit stretches of words cut out of their texts; the rest of each text stays as it is."""
    columns = docs.columns
    found = find_leaks(docs, benchmark, length, text_col, into="__leak")
    cut = F.udf(_without, "string")(F.col(text_col), F.col("__leak.spans"))
    text = F.when(F.col("__leak.n_hit") > 0, cut).otherwise(F.col(text_col))
    return found.withColumn(text_col, text).select(columns)


def remove_documents(docs: DataFrame, benchmark: DataFrame, length: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold any window of the benchmark, in the same columns."""
    found = find_leaks(docs, benchmark, length, text_col, into="__leak")
    return found.where(F.col("__leak.n_hit") == 0).select(docs.columns)
