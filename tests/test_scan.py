"""Chunked running aggregates against a plain Python running total."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pledgeflow.operators.scan import running


@pytest.mark.parametrize("how, inclusive", [("sum", True), ("sum", False), ("max", True), ("max", False)])
def test_running_matches_python(spark, how, inclusive):
    rng = random.Random(5)
    # One large group and a few small ones, with gaps in the order column and nulls.
    rows = [("big", i * 3, rng.choice([None, rng.randint(-5, 9)])) for i in range(200)]
    rows += [(f"g{j}", i, rng.randint(0, 3)) for j in range(3) for i in range(j + 1)]
    df = spark.createDataFrame(rows, "g string, o bigint, v int").repartition(4)
    got = {(r.g, r.o): r.out for r in running(df, "g", "o", F.col("v"), "out", how, inclusive, chunk=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        acc = None
        for _, o, v in sorted(r for r in rows if r[0] == g):
            if not inclusive:
                expected[(g, o)] = acc if (acc is not None or how == "max") else 0
            if v is not None:
                acc = v if acc is None else (acc + v if how == "sum" else max(acc, v))
            if inclusive:
                expected[(g, o)] = acc if (acc is not None or how == "max") else 0
    assert got == expected
