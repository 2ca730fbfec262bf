"""Run numpy code over columns of long texts in slices of bounded size."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of at most ``limit`` bytes; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def text_udf(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str, limit: int = SLICE_BYTES):
    """A column function over texts.

    ``make`` runs once in each task and returns the function that turns a
    slice of texts (with nulls) into an array of as many results. Results
    leave the task slice by slice, so it never holds those of a whole batch.
    The function counts as nondeterministic so that the optimizer never
    evaluates it twice for one row.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            yield from map(work, slices(batch, limit))

    return F.arrow_udf(run, returns).asNondeterministic()


def shared(spark: SparkSession, model: object) -> Callable[[], object]:
    """Broadcast ``model``, classes of this package included; call the result in a task to get it."""
    data = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(data.value)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; null counts as empty."""
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


class Words(NamedTuple):
    """Words of a slice of texts, one separator byte after each, all in one buffer."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def runs(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` words that lie within one text."""
        n = len(self.text) - length + 1
        return np.flatnonzero(self.text[:n] == self.text[length - 1 :]) if n > 0 else np.empty(0, dtype=np.int64)


def byte_class(pattern: bytes) -> np.ndarray:
    """Which of the 256 byte values a one-byte pattern matches."""
    return np.array([re.fullmatch(pattern, bytes([b])) is not None for b in range(256)])


def words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` in the texts after lower-casing A to Z."""
    parts = as_bytes(texts)
    raw = np.frombuffer(b"\n".join([*parts, b""]).lower(), dtype=np.uint8)
    text_end = np.cumsum([len(p) + 1 for p in parts]) - 1
    inside = word_bytes[raw]
    after = np.zeros_like(inside)
    after[1:] = inside[:-1] & ~inside[1:]
    keep = inside | after
    data = raw[keep]
    end = np.flatnonzero(after[keep])
    data[end] = ord(" ")
    start = np.concatenate(([0], end[:-1] + 1)) if len(end) else end
    return Words(data, start, end, np.searchsorted(text_end, np.flatnonzero(after)))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class RollingHash:
    """64-bit hashes of stretches of one buffer; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), out=self.sums[1:])
        self.back = _powers(pow(BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        h ^= h >> np.uint64(32)
        return h * np.uint64(0xD6E8FEB86659FD93)


def distinct(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct stretches: the number of each one, and where each number first stands."""
    number, seen = pd.factorize(RollingHash(data)(start, end))
    first = np.empty(len(seen), dtype=np.int64)
    first[number[::-1]] = np.arange(len(number))[::-1]
    return number, first
