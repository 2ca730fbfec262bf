"""Running numpy code over columns of texts."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from claimcohort.llm.texts import text_udf


def test_results_leave_slice_by_slice(spark):
    sizes = text_udf(lambda: pc.binary_length, "int", 10)
    batch = pa.array(["a" * 8, None, "b" * 8, "", "c" * 30])
    assert [x.to_pylist() for x in sizes.func(iter([batch]))] == [[8, None], [8, 0], [30]]


def test_every_row_gets_its_own_result(spark):
    rows = [(i, "x" * (i % 7)) for i in range(500)]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(3)
    found = docs.select("id", text_udf(lambda: pc.binary_length, "int", 10)("text")).collect()
    assert sorted(map(tuple, found)) == [(i, len(t)) for i, t in rows]
