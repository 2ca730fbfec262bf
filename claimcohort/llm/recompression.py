"""Remove word sequences that occur more than once, by recompressing the corpus.

Every round names runs of one symbol, then pairs of neighbouring symbols. A
name depends on what it stands for alone, so equal passages get equal symbols
inside, wherever they stand. Each symbol also carries the words its naming
looked at: whoever repeats those words repeats the symbol.

A symbol that the corpus holds once thus clears every window around those
words. The few windows left are compared by a digest of their own words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcohort.llm.texts import RollingHash, as_bytes, slices, text_udf
from claimcohort.sources.store import written

ROUNDS = 10
# Words from which a symbol tells passages apart; its parts are shorter.
LONG = 5
SLICE = 1 << 20
PAIR, RUN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return names ^ (names >> np.uint64(29))


class Symbols:
    """Symbols of one round in text order.

    ``start`` and ``stop`` bound the words a symbol stands for, ``left`` and
    ``right`` the words that its naming depends on. Words of no text part the
    texts from each other and join nothing.
    """

    def __init__(self, words: np.ndarray, between: np.ndarray) -> None:
        place = np.arange(len(words))
        self.words, self.name, self.wall = words, words, between
        self.start, self.stop, self.left, self.right = place, place + 1, place, place + 1

    def _keep(self, first: np.ndarray, last: np.ndarray, name: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Join the symbols from each ``first`` to its ``last``; tells which results just became long."""
        longest = np.maximum.reduceat(self.stop - self.start, first)
        self.start, self.stop = self.start[first], self.stop[last]
        self.left, self.right = np.minimum.reduceat(left, first), np.maximum.reduceat(right, first)
        self.name, self.wall = name, self.wall[first]
        return (self.stop - self.start >= LONG) & (longest < LONG)

    def name_runs(self) -> np.ndarray:
        """Name every run of one symbol by that symbol and its length."""
        edge = np.ones(len(self.name), dtype=bool)
        edge[1:] = (self.name[1:] != self.name[:-1]) | self.wall[1:] | self.wall[:-1]
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(edge)) - 1
        size = last - first + 1
        name = np.where(size > 1, _mix(self.name[first] * RUN + size.astype(np.uint64)), self.name[first])
        left, right = self.left.copy(), self.right.copy()
        # A run ends where its neighbour differs. The nearest word shows that, or else the whole neighbour.
        x = first[1:]
        word_before = self.words[self.stop[x - 1] - 1] != self.words[self.stop[x] - 1]
        word_after = self.words[self.start[x]] != self.words[self.start[x - 1]]
        left[x] = np.minimum(left[x], np.where(word_before, self.start[x] - 1, self.left[x - 1]))
        right[x - 1] = np.maximum(right[x - 1], np.where(word_after, self.start[x] + 1, self.right[x]))
        return self._keep(first, last, name, left, right)

    def name_pairs(self) -> np.ndarray:
        """Name every pair of an opening and a closing symbol; a bit of its name makes a symbol either."""
        closes = (_mix(self.name + PAIR) >> np.uint64(63)).astype(bool)
        joined = ~closes[:-1] & closes[1:] & ~self.wall[:-1] & ~self.wall[1:]
        opens_pair, closes_pair = np.append(joined, False), np.append(False, joined)
        left, right = self.left.copy(), self.right.copy()
        # A symbol stays alone because of the neighbour it could have joined.
        x = np.flatnonzero(closes[1:] & ~joined) + 1
        left[x] = np.minimum(left[x], self.left[x - 1])
        x = np.flatnonzero(~closes[:-1] & ~joined)
        right[x] = np.maximum(right[x], self.right[x + 1])
        first = np.flatnonzero(~closes_pair)
        last = first + opens_pair[first]
        name = np.where(last > first, _mix(self.name[first] * PAIR + _mix(self.name[last])), self.name[first])
        return self._keep(first, last, name, left, right)


def long_symbols(words: np.ndarray, between: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, left, right) of every symbol when it first spans several words, if a window can hold its reasons."""
    symbols, found = Symbols(words, between), []
    for _ in range(ROUNDS):
        for step in (symbols.name_runs, symbols.name_pairs):
            new = step()
            new &= symbols.right - symbols.left <= length
            found.append((symbols.name[new], symbols.left[new], symbols.right[new]))
    return tuple(np.concatenate(x) for x in zip(*found))


class Text:
    """Words of several texts in one buffer, a line end before, between and after the texts."""

    def __init__(self, texts: pa.Array) -> None:
        each = [t.split() for t in as_bytes(texts)]
        flat = [b"\n", *(w for own in each for w in (*own, b"\n"))]
        self.data = b" ".join(flat)
        size = np.fromiter(map(len, flat), np.int64, len(flat))
        self.stop = np.cumsum(size + 1) - 1
        self.start = self.stop - size
        self.count = np.array([len(own) for own in each], dtype=np.int64)
        self.first = np.cumsum([1, *(self.count + 1)])
        self.between = np.zeros(len(flat), dtype=bool)
        self.between[self.first - 1] = True

    def hashes(self) -> np.ndarray:
        return RollingHash(np.frombuffer(self.data, dtype=np.uint8))(self.start, self.stop)


def _lists(fields: dict[str, np.ndarray], size: np.ndarray) -> pa.Array:
    """Lists of structs with ``size`` entries each."""
    ends = np.append(0, np.cumsum(size)).astype(np.int32)
    entries = pa.StructArray.from_arrays([*map(pa.array, fields.values())], names=[*fields])
    return pa.ListArray.from_arrays(pa.array(ends), entries)


def _symbols_of(length: int) -> Callable[[pa.Array], pa.Array]:
    def find(texts: pa.Array) -> pa.Array:
        words = Text(texts)
        name, left, right = long_symbols(words.hashes(), words.between, length)
        text = np.searchsorted(words.first, left, "right") - 1
        # Reasons that reach over the end of a text fit no window.
        inside = (text >= 0) & ~words.between[left]
        inside[inside] = right[inside] <= words.first[text[inside]] + words.count[text[inside]]
        order = np.flatnonzero(inside)
        order = order[np.argsort(text[order], kind="stable")]
        own = text[order]
        left, right = ((x[order] - words.first[own]).astype(np.int32) for x in (left, right))
        found = {"name": name[order].view(np.int64), "left": left, "right": right}
        return _lists(found, np.bincount(own, minlength=len(texts)))

    return find


def _uncleared(count: int, length: int, unique: list[dict] | None) -> np.ndarray:
    """First words of the windows of a text that hold no unique symbol's reasons."""
    windows = max(0, count - length + 1)
    cleared = np.zeros(windows + 1, dtype=np.int64)
    if unique and windows:
        left, right = (np.array([s[k] for s in unique]) for k in ("left", "right"))
        np.add.at(cleared, np.clip(right - length, 0, windows), 1)
        np.add.at(cleared, np.clip(left + 1, 0, windows), -1)
    return np.flatnonzero(np.cumsum(cleared)[:-1] == 0)


def _split(length: int) -> Callable:
    """Words of each text, joined by one space, and the runs of windows that no unique symbol clears."""

    def split(texts: pa.Array, unique: list[list[dict] | None]) -> pa.Array:
        out = []
        for text, own in zip(as_bytes(texts), unique):
            words = text.split()
            at = _uncleared(len(words), length, own)
            edge = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            runs = zip(at[edge].tolist(), (np.append(edge[1:], len(at))[: len(edge)] - edge).tolist())
            out.append({"n_words": len(words), "words": b" ".join(words).decode(), "open": [{"first": a, "n": n} for a, n in runs]})
        runs = pa.list_(pa.struct({"first": pa.int32(), "n": pa.int32()}))
        return pa.array(out, pa.struct({"n_words": pa.int64(), "words": pa.string(), "open": runs}))

    return split


def _windows(runs: list[dict]) -> np.ndarray:
    """First words of all windows in ``runs``."""
    return np.concatenate([np.arange(r["first"], r["first"] + r["n"]) for r in runs])


def _open_windows(length: int) -> Callable:
    """Digests of the windows that no unique symbol clears."""

    def find(texts: pa.Array, runs: list[list[dict]]) -> pa.Array:
        words, digests, places = Text(texts), [], [np.empty(0, dtype=np.int64)]
        for first, own in zip(words.first, runs):
            at = _windows(own)
            spans = zip(words.start[first + at].tolist(), words.stop[first + at + length - 1].tolist())
            digests += [hashlib.blake2b(words.data[a:b], digest_size=16).digest() for a, b in spans]
            places.append(at)
        halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
        found = {"at": np.concatenate(places).astype(np.int32), "high": halves[:, 0], "low": halves[:, 1]}
        return _lists(found, np.array([len(at) for at in places[1:]], dtype=np.int64))

    return find


def _cut(length: int) -> Callable:
    """What is left of texts without their open windows, but for those that turned out to stand alone."""

    def cut(texts: pa.Array, known: list[dict]) -> pa.Array:
        out = []
        for text, own in zip(as_bytes(texts), known):
            words = text.split()
            at = np.setdiff1d(_windows(own["open"]), own["alone"] or [], assume_unique=True)
            cover = np.zeros(len(words) + 1, dtype=np.int64)
            cover[at] += 1
            cover[at + length] -= 1
            kept = [words[i] for i in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(out, pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}))

    return cut


def _with_known(work: Callable, returns: str) -> Callable:
    """A column function over texts and what is known of each, in slices of bounded size."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, own in batches:
            at = 0
            for some in slices(texts, SLICE):
                yield work(some, own.slice(at, len(some)).to_pylist())
                at += len(some)

    return F.arrow_udf(run, returns).asNondeterministic()


def remove_repeated_words(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept): what is left of each text.

    Every word goes that lies in a sequence of ``length`` words which also
    starts at another place in the corpus, in the same text or another. Words
    part at ASCII white space; ``kept`` joins those left by one space. Null
    counts as empty, and texts under ``length`` words keep all words. Repeated
    rows are texts that repeat each other, and ids may be null.
    """
    text = F.coalesce(text_col, F.lit(""))
    # Half of the digest tells texts apart as surely as the digests of windows do.
    key = F.unhex(F.substring(F.sha2(text, 256), 1, 32))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), key.alias("key"))
    # Equal texts lose the same words, so each is searched once.
    one = F.first(F.struct("text", "id")).alias("one")
    texts = rows.groupBy("key").agg(one, F.count("*").alias("copies"))

    symbol = text_udf(lambda: _symbols_of(length), "array<struct<name:long,left:int,right:int>>", SLICE)
    # Every text has a copy at least. Asking for it makes both readers of ``texts`` alike, so one shuffle serves both.
    symbols = texts.where("copies > 0").select("key", F.explode(symbol("one.text")).alias("s")).select("key", "s.*")
    once = symbols.groupBy("name").agg(F.count("*").alias("n"), F.min(F.struct("key", "left", "right")).alias("one"))
    unique = once.where("n = 1").groupBy("one.key").agg(F.collect_list(F.struct("one.left", "one.right")).alias("unique"))
    split = _with_known(_split(length), "struct<n_words:long,words:string,open:array<struct<first:int,n:int>>>")
    found = texts.where("copies > 0").join(unique, "key", "left").select("key", "one.id", "copies", split("one.text", "unique").alias("s"))
    found = written(found.select("key", "id", "copies", "s.*").withColumn("number", F.monotonically_increasing_id()))

    is_open = F.size("open") > 0
    window = _with_known(_open_windows(length), "array<struct<at:int,high:long,low:long>>")
    windows = found.where(is_open).select("number", F.explode(window("words", "open")).alias("w")).select("number", "w.*")
    seen = windows.groupBy("high", "low").agg(F.count("*").alias("n"), F.min("number").alias("number"), F.min("at").alias("at"))
    alone = seen.where("n = 1").groupBy("number").agg(F.collect_list("at").alias("alone"))

    single = found.where("copies = 1")
    whole = single.where(~is_open).select("id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("words").alias("kept"))
    cut = _with_known(_cut(length), "struct<n_words:long,n_removed:long,kept:string>")
    partly = single.where(is_open).join(alone, "number", "left")
    partly = partly.select("id", cut("words", F.struct("open", "alone")).alias("left")).select("id", "left.*")
    # A text with copies repeats all its windows, and these hold all its words.
    long = F.col("n_words") >= length
    removed, kept = F.when(long, F.col("n_words")).otherwise(0), F.when(long, "").otherwise(F.col("words"))
    copied = found.where("copies > 1").select("key", "n_words", removed.alias("n_removed"), kept.alias("kept"))
    copied = rows.select("id", "key").join(copied, "key").drop("key")
    return whole.unionByName(partly).unionByName(copied)
