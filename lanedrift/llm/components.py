"""Connected components of a graph given as a table of links, by union-find in tasks and contraction between them."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanedrift.llm.shared import written


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of each batch: one link per node instead of all."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        links = [(node, root(node)) for node in list(parent)]
        yield pd.DataFrame([x for x in links if x[0] != x[1]], columns=["a", "b"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every linked node of ``links(a, b)``; a component's name is its smallest node.

    In each round every node joins the first of its neighbours and itself in a
    random order, and links are drawn anew between the joined nodes, until none
    is left. The order changes with the round, so that long chains shrink by
    about half each time, too.
    """
    edges = written(links.select("a", "b").mapInPandas(_forest, "a bigint, b bigint").distinct(), "links")
    labels = None
    for step in itertools.count():
        ends = edges.union(edges.select("b", "a"))
        order = lambda node: F.struct(F.xxhash64(node, F.lit(step)).alias("order"), F.col(node).alias("node"))
        first = F.least(F.min(order("b")), F.first(order("a")))
        parents = written(ends.groupBy("a").agg(first["node"].alias("parent")), "parents")
        up = lambda name: parents.select(F.col("a").alias(name), F.col("parent").alias(f"{name}_parent"))
        labels = parents.select(F.col("a").alias("node"), F.col("parent").alias("root")) if labels is None else labels.join(
            up("root"), "root", "left"
        ).select("node", F.coalesce("root_parent", "root").alias("root"))
        edges = written(
            edges.join(up("a"), "a").join(up("b"), "b").select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b")).where("a != b").distinct(),
            "links",
        )
        if edges.isEmpty():
            break
    names = labels.groupBy("root").agg(F.min("node").alias("component"))
    return written(labels.join(names, "root").select("node", "component"), "components")
