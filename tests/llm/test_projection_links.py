"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from pledgeflow.llm.projection_links import vector_links

SCHEMA = "vec_id bigint, embedding array<float>, node string, list int"


def test_equals_all_pairs_in_whole_and_split_lists(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 32))
    noise = rng.standard_normal((260, 32)) * 0.08
    vectors = np.concatenate([rng.standard_normal((150, 32)), centres[rng.integers(0, 6, 260)] + noise]).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[-40:], vectors[-40:-20] * 4])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    reach = near
    while (more := reach @ near).sum() > reach.sum():
        reach = more
    expected = {i: (int(near[i].sum()) - 1, int(np.argmax(reach[i]))) for i in range(len(vectors))}
    rows = spark.createDataFrame([(i, v.tolist(), "x", i) for i, v in enumerate(vectors)], SCHEMA)
    for block in (2048, 50):
        found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(rows, block=block).collect()}
        assert {i: f[1] for i, f in found.items()} == {i: e[1] for i, e in expected.items()}
        assert all(f[0] <= expected[i][0] for i, f in found.items())
        assert sum(f[0] for f in found.values()) >= 0.98 * sum(e[0] for e in expected.values())


def test_odd_vectors(spark):
    odd = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0]]
    rows = [(i, v, None, None) for i, v in enumerate(odd)]
    rows += [(8, [1.0, 2.0], None, None), (7, [2.0, 4.0], None, None), (9, [1.0, 2.0], None, None), (None, [1.0, 2.0], None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in vector_links(table).collect())
    assert found == [(i, 0, i, True) for i in range(7)] + [(7, 2, 7, True), (8, 2, 7, False), (9, 2, 7, False)]
    assert vector_links(table.limit(0)).count() == 0
