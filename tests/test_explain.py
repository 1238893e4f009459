"""Reasons for scores and corrected probabilities against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pledgeflow.operators import model as ML
from pledgeflow.operators.explain import explain, fit_calibration
from pledgeflow.plans import monitoring

ROWS = "project_id string, text string, country2 string, currency2 string, days_campaign int, hours_prepa int, goal int, final_status int"


def test_effects_add_up_and_the_greatest_come_first(spark):
    draw = random.Random(4)
    rows = [
        (f"p{i}", " ".join(draw.choices("red blue green gold grey".split(), k=i % 6)) if i % 7 else None, draw.choice("AB"), "USD", i % 9, None, draw.randrange(99), draw.randrange(2))
        for i in range(60)
    ]
    table = spark.createDataFrame(rows, ROWS)
    model = ML.fit(table, ML.ClassifierSettings(reg_param=0.1))
    every, best = defaultdict(list), defaultdict(list)
    for k, found in ((100, every), (3, best)):
        for r in explain(model, table, table.where("goal > 20"), ["project_id"], k).orderBy("project_id", "rank").collect():
            found[r.project_id].append(r)
    average = {math.log(rs[0].probability / (1 - rs[0].probability)) - sum(r.effect for r in rs) for rs in every.values()}
    assert len(every) == sum(r[6] > 20 for r in rows) and max(average) - min(average) < 1e-9
    weights = dict(zip(ML.feature_names(model), ML.classifier(model).coefficients.toArray()))
    for key, rs in every.items():
        sizes = [abs(r.effect) for r in rs]
        assert sizes == sorted(sizes, reverse=True) and 0 not in sizes
        assert len({r.feature for r in rs}) == len(rs) and all(weights[r.feature] for r in rs)
        assert [abs(r.effect) for r in best[key]] == pytest.approx(sizes[:3])


def _pooled(outcomes: dict[float, list[int]]) -> dict[float, float]:
    """Pool neighbours until the shares never fall."""
    blocks: list[list] = []
    for p in sorted(outcomes):
        blocks.append([[p], sum(outcomes[p]), len(outcomes[p])])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            ps, hits, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + ps, blocks[-1][1] + hits, blocks[-1][2] + n]
    return {p: hits / n for ps, hits, n in blocks for p in ps}


def test_calibration_equals_pooling_of_neighbours(spark):
    draw = random.Random(5)
    rows = [(p, int(draw.random() < p)) for p in (draw.randrange(100) / 100 for _ in range(400))]
    outcomes = defaultdict(list)
    for p, label in rows:
        outcomes[p].append(label)
    table = spark.createDataFrame(rows, "probability double, final_status int").repartition(5)
    calibration = fit_calibration(table)
    found = {r.probability: r.calibrated for r in calibration.transform(table).collect()}
    assert found == pytest.approx(_pooled(outcomes))
    outside = calibration.transform(spark.createDataFrame([(-1.0,), (2.0,)], "probability double")).collect()
    assert [r.calibrated for r in outside] == pytest.approx([found[min(found)], found[max(found)]])


def test_open_campaigns_are_explained_and_held_out_ones_calibrated(spark, small_dir):
    reasons = monitoring.explain_scores(spark, small_dir)
    assert reasons.columns == ["project_id", "probability", "rank", "feature", "value", "effect"]
    assert reasons.count() and reasons.where(~F.col("rank").between(1, 5) | (F.col("effect") == 0)).count() == 0
    rows = monitoring.calibrate_probabilities(spark, small_dir)
    assert rows.columns == ["project_id", "final_status", "probability", "calibrated"]
    shares = rows.groupBy(F.round("calibrated", 9).alias("c")).agg(F.avg("final_status").alias("share")).collect()
    assert shares and all(r.share == pytest.approx(r.c, abs=1e-6) for r in shares)
