"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import settled


def roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that isn't its own root.

    ``links`` has two columns of one sortable type. Every round first links each node's larger
    neighbours to its smallest neighbour, then its smaller ones, which shortens chains to their
    logarithm. Minima are taken before the joins, so a node with very many links makes no large group.
    """
    a, b = links.columns
    links = settled(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .filter("node != root").distinct())
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first()) != before:
        before = now
        both = links.unionAll(links.select(F.col("root"), F.col("node")))
        least = both.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("least"))
        larger = links.join(least, "root").select("node", F.least("root", "least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").filter("root != least").select(F.col("root").alias("node"), "least")
        links = settled(smaller.unionAll(least).toDF("node", "root").distinct())
    return links


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked places ``a`` and ``b``; ``group`` holds for each place the first place of its group."""
    while True:
        one, two = group[a], group[b]
        if (same := one == two).all():
            return group
        a, b = a[~same], b[~same]
        one, two = one[~same], two[~same]
        np.minimum.at(group, np.maximum(one, two), np.minimum(one, two))
        while ((first := group[group]) != group).any():
            group = first
