"""Connected components: in memory for one group of links, on Spark for all of them."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, functions as F

from claimstream.llm.tables import materialize


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``n`` nodes and links ``left[i] - right[i]``, the smallest node each one reaches."""
    label = np.arange(n)
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (shorter := label[label]).tobytes() != label.tobytes():
            label = shorter


def connected(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (columns ``a``, ``b``), as ``node``, ``component``.

    Each round maps every node to its smallest neighbour and keeps the links
    between the mapped nodes, until none is left; the maps are then chained.
    Aggregates combine before the shuffle, so a node with very many links
    costs one row per task.
    """
    maps = []
    links = materialize(links.where("a <> b").select("a", "b").distinct())
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                           .select("node", F.least("node", "least").alias("to")))
        maps.append(step)
        one = links.join(step.toDF("a", "to_a"), "a").select("to_a", "b")
        two = one.join(step.toDF("b", "to_b"), "b").where("to_a <> to_b")
        links = materialize(two.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                            .distinct())
    if not maps:
        return links.toDF("node", "component")

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        return (found.join(step.toDF("component", "to"), "component", "left")
                .select("node", F.coalesce("to", "component").alias("component")))

    return reduce(follow, maps[1:], maps[0].toDF("node", "component"))
