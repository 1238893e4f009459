"""Launch-day reports against plain versions, on the tables and on small made-up rows."""

from __future__ import annotations

import os
import random

import pytest

from pledgeflow.operators.timeline import known_at_launch
from pledgeflow.plans import timeline, timeline_sql
from tests.conftest import duck, duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_launch_features_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert rows_of(timeline.launch_features(spark, data_dir)) == duck_rows(duck(data_dir), timeline_sql.LAUNCH_FEATURES)


def test_known_at_launch_with_campaigns_of_several_rows(spark):
    draw = random.Random(3)
    time = [None, *range(100_000, 1_000_000, 90_000)]
    rows = [
        (f"p{draw.randrange(12)}", draw.choice("AB"), draw.choice(time), draw.choice(time), draw.choice(time), draw.choice([None, 0, 1, 2]))
        for _ in range(60)
    ]
    want = []
    for own, country, t, *_ in rows:
        if t is None:
            want.append((own, None, None, None, None))
            continue
        live = {p for p, _, start, end, _, _ in rows if p != own and None not in (start, end) and start <= t < end}
        before = {(p, s) for p, c, _, _, done, s in rows if p != own and c == country and s in (0, 1) and done is not None and done < t}
        want.append((own, t, len(live), len({p for p, _ in before}), len({p for p, s in before if s == 1})))
    columns = "project_id string, country string, launched_at bigint, deadline bigint, state_changed_at bigint, final_status int"
    table = spark.createDataFrame(rows, columns)
    assert rows_of(known_at_launch(table, table)) == sorted(want, key=repr)
    assert known_at_launch(table.limit(0), table).count() == 0
    assert {r.decided for r in known_at_launch(table, table.limit(0)).collect()} <= {0, None}


def test_goals_in_dollars_at_the_latest_known_rate(spark):
    day = 86400
    raw = spark.createDataFrame(
        [
            ("early", "10", "EUR", str(2 * day)),
            ("same day", "10.0", "EUR", str(3 * day + 5)),
            ("later", "10", "EUR", str(9 * day)),
            ("later", "10", "EUR", str(9 * day)),
            ("dollars", "7", "USD", None),
            ("no goal", "n/a", "EUR", str(4 * day)),
            ("no launch", "10", "EUR", None),
            ("no currency", "10", None, str(9 * day)),
            ("other", "10", "GBP", str(9 * day)),
        ],
        "project_id string, goal string, currency string, launched_at string",
    )
    rates = spark.createDataFrame([("EUR", 3, 1.5), ("EUR", 8, 2.0), ("EUR", 10, 9.0), ("USD", 1, 5.0)], "currency string, day bigint, rate double")
    found = {r.project_id: (r.rate_day, r.rate, r.goal_usd) for r in timeline.goals_in_dollars(raw, rates).collect()}
    none = (None, None, None)
    assert found == {
        "early": none,
        "same day": (3, 1.5, 15.0),
        "later": (8, 2.0, 20.0),
        "dollars": (None, 1.0, 7.0),
        "no goal": (3, 1.5, None),
        "no launch": none,
        "no currency": none,
        "other": none,
    }
    assert timeline.goals_in_dollars(raw, rates).count() == raw.count()
