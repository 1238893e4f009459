"""The main text of web pages, by gradient-boosted trees over the elements of a page.

The trees give every element the chance that its text belongs to the article. The choice
is then made from the leaves up: an element is kept whole, dropped whole, or left to its
children, whichever fits the chances best. So no element is dropped inside a kept one, or
kept inside a dropped one, without a reason that outweighs the change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.llm.page_layouts import labelled_pages
from pledgeflow.llm.page_trees import Element, features, parse_page, text_blocks
from pledgeflow.sources.tables import read_table

TRAINING_PAGES = 400
TREES, TREE_DEPTH = 12, 5
#: What it costs, in log odds, to treat an element differently from the one around it.
CHANGE_COST = 1.0

#: (feature, threshold, left, right, value) of all tree nodes, and the weighted roots.
Forest = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _forest(model: GBTClassificationModel) -> Forest:
    """The fitted trees as arrays, which tasks can walk for many elements at once."""
    rows: list[list[float]] = []

    def add(node) -> int:
        at = len(rows)
        rows.append([0, np.inf, at, at, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            rows[at][:2] = split.featureIndex(), split.threshold()
            rows[at][2:4] = add(node.leftChild()), add(node.rightChild())
        return at

    roots = [add(tree._call_java("rootNode")) for tree in model.trees]
    feature, threshold, left, right, value = np.array(rows, float).T
    return feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), np.array(model.treeWeights)


def log_odds(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """How strongly each element looks like main text; positive for more likely than not."""
    feature, threshold, left, right, value, roots, weights = forest
    at = np.tile(roots, (len(rows), 1))
    places = np.arange(len(rows))[:, None]
    for _ in range(TREE_DEPTH):
        at = np.where(rows[places, feature[at]] <= threshold[at], left[at], right[at])
    return 2 * value[at] @ weights


def train_page_model(spark: SparkSession, pages: int = TRAINING_PAGES) -> Forest:
    """Fit the trees on made-up pages of many layouts."""
    rows = []
    for html in labelled_pages(pages):
        nodes = parse_page(html)
        kinds = [False] * len(nodes)
        for i, (node, row) in enumerate(zip(nodes, features(nodes), strict=True)):
            marked = "data-kind" in node.attributes
            kinds[i] = 'data-kind="main"' in node.attributes if marked else i > 0 and kinds[node.parent]
            if node.chars:
                rows.append((float(kinds[i]), Vectors.dense([float(x) for x in row])))
    data = spark.createDataFrame(rows, ["label", "features"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=1).fit(data)
    data.unpersist()
    return _forest(model)


def choose(nodes: list[Element], odds: list[float]) -> list[bool]:
    """Which elements belong to the main text, from the log odds of each."""
    # The best total below each element if it is kept, and if it is dropped.
    kept, dropped = [0.0] * len(nodes), [0.0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        if node.chars:
            kept[i] += odds[i] / 2
            dropped[i] -= odds[i] / 2
        if i:
            kept[node.parent] += max(kept[i], dropped[i] - CHANGE_COST)
            dropped[node.parent] += max(dropped[i], kept[i] - CHANGE_COST)
    out = [kept[0] > dropped[0]] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        change = -CHANGE_COST if out[node.parent] else CHANGE_COST
        out[i] = kept[i] - dropped[i] > change
    return out


def _texts(pages: list[str | None], forest: Forest) -> list[str]:
    trees = [parse_page(html or "") for html in pages]
    odds = log_odds(forest, np.array([row for nodes in trees for row in features(nodes)], float)).tolist()
    out, at = [], 0
    for nodes in trees:
        out.append("\n".join(text_blocks(nodes, choose(nodes, odds[at : at + len(nodes)]))))
        at += len(nodes)
    return out


def main_text(html: Column, forest: Forest) -> Column:
    """The article of each page, one line per block; empty for null, empty and textless pages."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            texts = [text for at in range(0, len(pages), 64) for text in _texts(pages[at : at + 64].to_pylist(), forest)]
            yield pa.array(texts, pa.string())

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page and its length."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), train_page_model(spark)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
