"""Exact near-duplicates among embeddings, with cover trees.

Equal vectors are collapsed first, by two hashes of their components. The rest is dealt into blocks of
bounded size, a cover tree is built for each, and every two trees are traversed together. In high
dimensions no bound spares comparing two large blocks at all, so the number of block pairs grows with
the square of the number of blocks; what the trees spare is the work within a pair, and the pairs
of large groups of near copies, which are linked node by node and never listed.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.components import connected_components
from rxclaims.llm.cover_tree import CoverTree, close_pairs
from rxclaims.session import checkpoint_root

BLOCK_BYTES = 1 << 22  # of vectors in a block: larger ones are copied less, but their trees tell less apart


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    return F.coalesce(
        vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length one; those with fewer than ``width`` components are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    x = np.zeros((len(sizes), width))
    x[np.arange(x.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def embedding_components(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with at least ``cosine``, in double precision, and
    ``component_id`` is the smallest ``vec_id`` reachable over such links, itself included;
    ``kept`` marks the vector that has it. Vectors that are null, empty, zero or hold null or
    non-finite components are linked with nothing, and shorter vectors count as filled up with
    zeros. Rows are expected to have different ``vec_id``; other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    fit = usable(F.col("embedding")) & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    same = [F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2")]
    distinct = vectors.where(fit).groupBy(*same).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min_by("embedding", "vec_id").alias("embedding")
    ).checkpoint()
    count, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = max(1, -(-count * 8 * (width or 1) // BLOCK_BYTES))
    finest = float(np.sqrt(2 - 2 * cosine)) / 8

    def planted(rows: pa.Table) -> pa.Table:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        tree = CoverTree(unit_rows(rows["embedding"].combine_chunks(), width), finest)
        data = pickle.dumps((tree, ids[tree.order], copies[tree.order]))
        return pa.table({"block": rows["block"][:1], "tree": pa.array([data], pa.binary())})

    def traversed(rows: pa.Table) -> pa.Table:
        trees = [pickle.loads(t.as_py()) for t in rows["tree"]]
        (a, a_ids, a_copies), (b, b_ids, b_copies) = trees[0], trees[-1]
        links, root = close_pairs(a, b, a_copies, b_copies, cosine)
        ids = a_ids if a is b else np.concatenate([a_ids, b_ids])
        found = np.flatnonzero(links > 0)
        return pa.table({"id": ids[found], "n": np.rint(links[found]).astype(np.int64), "root": ids[root[found]]})

    trees = (
        distinct.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .groupBy("block").applyInArrow(planted, "block int, tree binary")
    )
    pairs = trees.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "tree"
    )
    found = pairs.groupBy("i", "j").applyInArrow(traversed, "id long, n long, root long").checkpoint()
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(component, F.col("id") == F.col("node"), "left")
        .select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = vectors.where(fit).select("vec_id", *same).join(classes, ["h1", "h2"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"), (F.col("vec_id") + 0).alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
