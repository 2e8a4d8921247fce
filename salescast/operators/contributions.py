"""How far each input raised or lowered the predictions of a saved forest: Shapley values.

With only some inputs known, a tree's value for a row follows the row at splits
on known inputs and averages both branches at others, weighted by the training
rows that reached them. An input's value is what knowing it changes, averaged
over all orders in which the inputs can become known.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE = ["treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold", "nodeData.split.numCategories"]


def contributions(x: np.ndarray, trees: list[dict]) -> tuple[float, np.ndarray]:
    """The value with no input known, and each row's Shapley value per input, summed over the trees.

    ``trees`` maps node ids to their (prediction, training rows, left, right, input, split, categories).
    Inputs are few: a table over all their subsets is made for every leaf.
    """
    k = x.shape[1]
    subsets = np.arange(1 << k)
    known = (subsets[:, None] >> np.arange(k)) & 1 == 1
    orders = np.array([1 / (k * comb(k - 1, n)) for n in range(k)])  # share of the orders in which an input comes after n given ones
    size = known.sum(1)[:, None]
    change = np.where(known, orders[size - 1], -orders[np.minimum(size, k - 1)])
    within = (subsets[None] & ~subsets[:, None] == 0).astype(float)
    base, values = 0.0, np.zeros(x.shape)
    for nodes in trees:
        # Per node: on which inputs each row follows the path to it, and the weight of the path by what is known.
        open_nodes = [(0, np.full(len(x), subsets.size - 1), np.ones(subsets.size))]
        while open_nodes:
            node, follows, weight = open_nodes.pop()
            prediction, rows, left, right, i, split, categories = nodes[node]
            if left < 0:
                base += prediction * weight[0]
                values += (within @ (prediction * weight[:, None] * change))[follows]
                continue
            goes_left = x[:, i] <= split[0] if categories < 0 else np.isin(x[:, i], split)
            for child, goes in ((left, goes_left), (right, ~goes_left)):
                share = np.where(known[:, i], weight, weight * nodes[child][1] / rows)
                open_nodes.append((child, np.where(goes, follows, follows & ~(1 << i)), share))
    return base, values


def explained(rows: DataFrame, nodes: DataFrame, inputs: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``base`` and one ``by_<input>`` each; base and these sum to the forest's prediction.

    ``nodes`` is the node table in a saved forest's ``data`` folder. Its size is set by the
    number and depth of the trees, not by the data, so every task gets all of it.
    """
    trees: dict[int, dict] = {}
    for tree, node, *rest in nodes.select(*NODE).collect():
        trees.setdefault(tree, {})[node] = rest
    shared = rows.sparkSession.sparkContext.broadcast(list(trees.values()))
    schema = rows.select(*keep).schema.add("base", "double")
    for name in inputs:
        schema = schema.add(f"by_{name}", "double")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base, values = contributions(batch[[f"_{c}" for c in inputs]].to_numpy(float), shared.value)
            found = batch[keep].assign(base=base / len(shared.value))
            yield found.assign(**{f"by_{c}": values[:, i] / len(shared.value) for i, c in enumerate(inputs)})

    return rows.select(*keep, *[F.col(c).cast("double").alias(f"_{c}") for c in inputs]).mapInPandas(run, schema)
