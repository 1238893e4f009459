"""Drift and similar texts against plain versions, on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pledgeflow.operators.drift import drift
from pledgeflow.plans import monitoring

SCHEMA = "country string, goal int, text string"


def _found(old, new) -> dict:
    return {r.feature: r.drift for r in drift(old, new, ["country"], ["goal"], "text").collect()}


def test_drift_equals_a_plain_version(spark):
    draw = random.Random(1)
    sides = [
        [(draw.choice(["US", "us", None, "DE"]), draw.choice([-1, 0, 5, 70_000, 2**31 - 1, -(2**31)]), f"word{draw.randrange(9)} The other") for _ in range(n)]
        for n in (40, 23)
    ]
    old, new = sides
    values = {v for side in sides for _, v, _ in side}
    shares = [Counter(c for c, _, _ in side) for side in sides]
    words = {t.split()[0] for _, _, t in old}
    want = {
        "country": sum(abs(shares[0][c] / 40 - shares[1][c] / 23) for c in shares[0] | shares[1]) / 2,
        "goal": max(abs(sum(v <= x for _, v, _ in old) / 40 - sum(v <= x for _, v, _ in new) / 23) for x in values),
        "text": sum(t.split()[0] not in words for _, _, t in new) / 23,
    }
    assert _found(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)) == pytest.approx(want)


def test_drift_of_equal_shares_and_empty_tables(spark):
    rows = spark.createDataFrame([("US", 1, "one"), (None, 2, None), (None, 2, "two")], SCHEMA)
    assert _found(rows, rows.union(rows).union(rows)) == {"country": 0, "goal": 0, "text": 0}
    nothing = {"country": None, "goal": None, "text": None}
    assert _found(rows.limit(0), rows) == _found(rows, rows.limit(0)) == nothing


def _plain_similarities(texts: dict, others: dict) -> dict:
    counts = {i: Counter(t.split()) for i, t in others.items() if t}
    df = Counter(w for c in counts.values() for w in c)

    def weights(text: str | None) -> dict:
        raw = {w: n * math.log((len(others) + 1) / (df[w] + 1)) for w, n in Counter((text or "").split()).items()}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        return {w: x / norm for w, x in raw.items() if norm}

    there = {i: weights(t) for i, t in others.items()}
    return {(i, o): sum(x * v.get(w, 0) for w, x in weights(t).items()) for i, t in texts.items() for o, v in there.items()}


def test_comparable_campaigns(spark, small_dir):
    rows = monitoring.comparable_campaigns(spark, small_dir)
    assert rows.count() and rows.where(~F.col("rank").between(1, 10) | ~F.col("similarity").between(0, 1 + 1e-9)).count() == 0
    assert {r.feature for r in monitoring.scoring_drift(spark, small_dir).collect()} == {"country", "currency", "text", "days_campaign", "days_prepa", "goal"}
