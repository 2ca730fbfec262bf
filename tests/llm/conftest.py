"""Rows that corpora have and code forgets: nulls, blanks, repeats, clashing names, a very long text."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size long, row string, key string, shard int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts with copies, near copies and shared passages."""
    rng = random.Random(3)
    shared = sentence(rng, 30)
    out = [sentence(rng, rng.randint(1, 80)) for _ in range(40)]
    out += [f"{sentence(rng, 10)} {shared} {sentence(rng, 12)}" for _ in range(6)]
    long = sentence(rng, 6000)
    out += [out[3], out[3], out[5] + " end", long, long.replace("a b", "a c", 1), shared.upper()]
    return [*out, None, "", "  \n\t", "!?", "x", None]


@pytest.fixture(scope="session")
def odd_docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, 1, "r", None, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], rows[2]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
