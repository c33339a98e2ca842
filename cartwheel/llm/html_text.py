"""The main text of web pages, without menus, notices, adverts, comments and the like.

Gradient-boosted trees judge every block element by its text and link density,
its names, its depth and its siblings. The tree of the page then decides as a
whole: an element counts as main text only together with all elements around it,
so no choice contradicts another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.dom import Node, Segment, parse
from cartwheel.llm.page_layouts import MAIN_TEXT, layout

#: Made-up pages that the trees are trained on.
LAYOUTS = 3_000
TREES = 20
DEPTH = 5
_PAGES_AT_ONCE = 500

_TAGS = {
    tag: kind
    for kind, tags in enumerate(
        ("article main", "section", "p", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table thead tbody tfoot tr td th caption",
         "form fieldset button label", "nav", "header", "footer", "aside", "div center", "blockquote pre figure figcaption")
    )
    for tag in tags.split()
}
_N_TAGS = 14
#: What parts of class names, ids and roles say about an element.
_NAMES = {
    name: group
    for group, names in enumerate(
        ("article content post entry story text main articlebody", "nav menu navbar navigation breadcrumb breadcrumbs topnav tabs",
         "header masthead banner logo branding", "footer bottom copyright legal colophon contentinfo",
         "sidebar aside related widget rail recommended trending complementary", "notice cookie cookies consent alert popup modal gdpr newsletter subscribe paywall",
         "ad ads advert adverts advertisement sponsor sponsored promo", "form search login signup contact",
         "comment comments reply replies disqus discussion respond", "share social follow tags meta")
    )
    for name in names.split()
}
_N_NAMES = 10


def node_features(pages: list[tuple[list[Node], list[Segment]]]) -> tuple[np.ndarray, np.ndarray]:
    """A row for every node of the pages, one page after another, and where each page begins."""
    first = np.concatenate(([0], np.cumsum([len(nodes) for nodes, _ in pages])))
    total = int(first[-1])
    parent, depth = np.zeros(total, np.int64), np.zeros(total)
    kinds = np.zeros((total, _N_TAGS + _N_NAMES), np.float32)
    own = np.zeros((total, 4))  # characters, linked characters, sentence ends, segments
    row = 0
    for start, (nodes, segments) in zip(first.tolist(), pages):
        for node in nodes:
            parent[row], depth[row] = start + max(node.parent, 0), node.depth
            if node.tag in _TAGS:
                kinds[row, _TAGS[node.tag]] = 1
            for name in node.names:
                if name in _NAMES:
                    kinds[row, _N_TAGS + _NAMES[name]] = 1
            row += 1
        for node, text, linked in segments:
            own[start + node] += (len(text), linked, text.count(". ") + text.endswith("."), 1)
    around, subtree, size, children, place = kinds.copy(), own.copy(), np.ones(total), np.zeros(total), np.zeros(total)
    root = np.zeros(total, bool)
    root[first[:-1]] = True
    for node in np.flatnonzero(~root).tolist():
        above = parent[node]
        place[node] = children[above]
        children[above] += 1
    deepest = int(depth.max()) if total else 0
    levels = [np.flatnonzero(depth == level) for level in range(deepest + 1)]
    for level in levels[1:]:
        around[level] = np.maximum(around[level], around[parent[level]])
    for level in levels[:0:-1]:
        np.add.at(subtree, parent[level], subtree[level])
        np.add.at(size, parent[level], size[level])
    text = np.maximum(subtree[:, 0], 1)
    page = np.repeat(text[first[:-1]], np.diff(first))
    numbers = (
        np.log1p(subtree[:, 0]), subtree[:, 1] / text, 100 * subtree[:, 2] / text, np.log1p(subtree[:, 0] / np.maximum(subtree[:, 3], 1)),
        np.log1p(100 * size / text), subtree[:, 0] / page, subtree[:, 0] / text[parent], depth, np.log1p(children[parent]),
        place / np.maximum(children[parent], 1), np.log1p(children), own[:, 0] / text,
    )
    return np.hstack((kinds, around, np.stack(numbers, 1))).astype(np.float32), first


class Trees(NamedTuple):
    """Boosted trees as arrays, one row per tree; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weights: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for feature, threshold, left, right, value, weight in zip(*self):
            place = np.zeros(len(features), np.int64)
            for _ in range(DEPTH):
                place = np.where(features[rows, feature[place]] <= threshold[place], left[place], right[place])
            total += weight * value[place]
        return 2 * total


def _unfold(root) -> list[tuple[int, float, int, int, float]]:
    """The nodes of a fitted tree: feature, threshold, children and value."""
    rows: list = []

    def visit(node) -> int:
        index = len(rows)
        rows.append((0, 0.0, index, index, node.prediction()))
        if node.subtreeDepth():
            split = node.split()
            rows[index] = (split.featureIndex(), split.threshold(), visit(node.leftChild()), visit(node.rightChild()), 0.0)
        return index

    visit(root)
    return rows


@lru_cache(maxsize=4)
def train(spark: SparkSession, layouts: int = LAYOUTS, seed: int = 3) -> Trees:
    """Fit the trees on made-up pages. An element is main text if any text inside it is."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [parse(layout(seed * 1_000_003 + number)) for number in batch["id"].to_pylist()]
            features, first = node_features(pages)
            label = np.zeros(len(features))
            for start, (nodes, segments) in zip(first.tolist(), pages):
                for segment in segments:
                    node = segment.node if MAIN_TEXT in segment.text else -1
                    while node >= 0:
                        label[start + node] = 1
                        node = nodes[node].parent
            offsets = pa.array(np.arange(len(features) + 1, dtype=np.int32) * features.shape[1])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(features.ravel())), pa.array(label)], ["features", "label"])

    rows = spark.range(0, layouts, 1, 4).mapInArrow(examples, "features array<float>, label double")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(rows.select(array_to_vector("features").alias("features"), "label"))
    trees = [_unfold(tree._call_java("rootNode")) for tree in model.trees]
    longest = max(map(len, trees))
    padded = [rows + [(0, 0.0, 0, 0, 0.0)] * (longest - len(rows)) for rows in trees]
    columns = [np.array([[row[column] for row in rows] for rows in padded]) for column in range(5)]
    return Trees(*columns, np.array(model.treeWeights))


def choose(nodes: list[Node], log_odds: list[float]) -> list[bool]:
    """Which nodes are main text, given the log-odds of each.

    Of all choices in which a chosen node's parent is chosen too, the most
    likely one: a subtree is taken if its best choice beats leaving it out.
    """
    gain = list(log_odds)
    for node in range(len(nodes) - 1, 0, -1):
        if gain[node] > 0:
            gain[nodes[node].parent] += gain[node]
    chosen = [True] * len(nodes)
    for node in range(1, len(nodes)):
        chosen[node] = chosen[nodes[node].parent] and gain[node] > 0
    return chosen


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every page (page_id, url, html).

    Blocks of main text follow each other in page order, one line each. A page
    without html or without main text has an empty text.
    """
    trees = pages.sparkSession.sparkContext.broadcast(tuple(train(pages.sparkSession)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Trees(*trees.value)
        for whole in batches:
            for start in range(0, whole.num_rows, _PAGES_AT_ONCE):
                batch = whole.slice(start, _PAGES_AT_ONCE)
                parsed = [parse(html or "") for html in batch["html"].to_pylist()]
                features, first = node_features(parsed)
                odds = model.log_odds(features).tolist()
                texts = []
                for begin, (nodes, segments) in zip(first.tolist(), parsed):
                    chosen = choose(nodes, odds[begin : begin + len(nodes)])
                    texts.append("\n".join(segment.text for segment in segments if chosen[segment.node]))
                yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string"), "html").mapInArrow(work, f"page_id {kind}, url string, text string")
