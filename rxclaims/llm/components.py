"""Connected components of links between rows, in Spark and within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.session import checkpoint_root


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n numbered rows and links (a[k], b[k]), the smallest row that each row reaches."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root = root[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node, component``.

    ``links`` has two long columns, ``a`` and ``b``; repeated links and links of a node to itself
    do no harm, and an empty table gives an empty one. Each pass connects the neighbours of every
    node to the smallest of them, first the larger neighbours and then the smaller ones, until the
    links form stars; the number of passes grows with the logarithm of the longest chain. A node
    with very many links is only ever joined or aggregated in parts.
    """
    checkpoint_root(links.sparkSession)
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = links.select(high.alias("a"), low.alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == before or not seen[0]:
            roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node") + 0)
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = seen
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        # A node's larger neighbours move to the smallest node around it.
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then its smaller neighbours do, and the node itself.
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        links = moved.union(least).distinct().checkpoint()
