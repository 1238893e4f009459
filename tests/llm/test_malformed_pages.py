"""Pages that break the rules of HTML, read as browsers read them, and graph search among nearly equal vectors."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgeflow.llm.graph_search import nearest_neighbours
from pledgeflow.llm.page_trees import parse_page, text_blocks


def _texts(html: str) -> list[str]:
    nodes = parse_page(html)
    return text_blocks(nodes, [True] * len(nodes))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p title=it's>first</p><p>it isn't last</p>", ["first", "it isn't last"]),
        ('<a href="x"">first</a>', ["first"]),
        ("<p alt='a>b' class = \"c>d\">x</p>", ["x"]),
        ("<div><button>Menu</div><p>article</p>", ["article"]),
        ("<div>a<button><div>Menu</div> more</button>b</div>", ["ab"]),
        ("<div><template><div>x</div></div>y</template>z</div>", ["z"]),
        ("<select><option>1<option>2</select>text", ["text"]),
        ("text <a href='x", ["text"]),
        ("1 < 2 <3", ["1 < 2 <3"]),
    ],
)
def test_malformed_markup(html, texts):
    assert _texts(html) == texts


@pytest.mark.parametrize("piece", ["<a ", "<b>", "<div>", "<!", "</i>", "<li>", "<p", '<a b="', "<button>", "<b></i>"])
def test_long_malformed_pages_take_linear_time(piece):
    started = time.perf_counter()
    _texts(piece * (250_000 // len(piece)))
    assert time.perf_counter() - started < 5


def test_finds_the_nearest_among_nearly_parallel_vectors(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal(16)
    vectors = np.concatenate([base + rng.standard_normal((60, 16)) * 1e-5, rng.standard_normal((200, 16))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(rows, F.col("vec_id") < 60).collect()
    want = {i: set(sorted((j for j in range(260) if j != i), key=lambda j: -unit[i] @ unit[j])[:5]) for i in range(60)}
    assert sum(r.vec_id in want[r.query_id] for r in found) >= 0.9 * 300
