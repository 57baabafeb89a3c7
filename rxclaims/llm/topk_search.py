"""Exact search for the largest inner products, longest vectors first.

A rotation by the singular vectors of all rows moves most of every vector's length into its
first components. Vectors are gone through by descending length. Once a query has k results,
the Cauchy-Schwarz inequality bounds what any later vector can reach: first by the product of
the lengths, then by the inner product of the leading components plus the product of the
lengths of the rest. Only vectors that may still enter the best k get their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxclaims.llm.embedding_dedup import usable
from rxclaims.session import checkpoint_root

BLOCK = 4_096  # vectors of a block
QUERIES = 1_024  # queries compared at once
STEP = 1_024  # vectors compared between two looks at the bounds
EXACT = 2.0**52  # up to here sums of integers are exact in floating point
NONE = np.iinfo(np.int64).min + 1


def matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    column = rows["vector"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy()
    x = np.zeros((len(sizes), width))
    x[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return x


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, from sums of products of their components."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch, width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total))], ["i", "row"])

    sums = vectors.select("vector").mapInArrow(products, "i long, row array<double>").select("i", F.posexplode("row"))
    gram = np.zeros((width, width))
    for i, j, total in sums.groupBy("i", "pos").agg(F.sum("col")).collect():  # width * width rows
        gram[i, j] = total
    return np.linalg.eigh(gram)[1][:, ::-1]


class BestScores:
    """The k best (score, smallest id first) of each query so far."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores, self.ids = np.full((n, k), NONE), np.full((n, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Single results: query numbers with a score and an id each."""
        rows, own = np.unique(query, return_inverse=True)
        all_query = np.concatenate([own, np.repeat(np.arange(len(rows)), self.k)])
        all_scores = np.concatenate([scores, self.scores[rows].ravel()])
        all_ids = np.concatenate([ids, self.ids[rows].ravel()])
        order = np.lexsort((all_ids, -all_scores, all_query))
        starts = np.searchsorted(all_query[order], np.arange(len(rows)))
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[rows], self.ids[rows] = all_scores[best], all_ids[best]


def best_of_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, turn: np.ndarray, k: int) -> BestScores:
    """The k best of one block of vectors for each query, itself excluded."""
    lead = max(1, x.shape[1] // 2)
    length = np.sqrt(np.einsum("ij,ij->i", x, x))
    order = np.lexsort((ids, -length))
    ids, x, length = ids[order], x[order], length[order]
    xr, qr = x @ turn, q @ turn
    x_rest, q_rest = (np.sqrt(np.einsum("ij,ij->i", r[:, lead:], r[:, lead:])) for r in (xr, qr))
    q_length = np.sqrt(np.einsum("ij,ij->i", q, q))
    whole = len(length) and len(q) and length[0] * q_length.max() >= EXACT
    xi, qi = (x.astype(np.int64), q.astype(np.int64)) if whole else (x, q)
    best = BestScores(len(q), k)
    for at in range(0, len(x), STEP):
        part = slice(at, at + STEP)
        needed = best.scores[:, -1]
        live = np.flatnonzero(q_length * length[at] * (1 + 1e-9) + 1e-6 >= needed)
        if not len(live):
            break
        bound = qr[live, :lead] @ xr[part, :lead].T
        bound += np.outer(q_rest[live], x_rest[part])
        a, b = np.nonzero(bound * (1 + 1e-9) + 1e-3 >= needed[live, None])
        if len(a) * 8 > bound.size and not whole:  # the bound spares little: score all in one product
            scores = q[live] @ x[part].T
            a, b = np.nonzero(scores >= needed[live, None])
            scores = scores[a, b].astype(np.int64)
        else:
            scores = np.einsum("ij,ij->i", qi[live[a]], xi[at + b]).astype(np.int64)
        keep = (scores >= needed[live[a]]) & (query_ids[live[a]] != ids[at + b])
        if keep.any():
            best.add(live[a[keep]], scores[keep], ids[at + b[keep]])
    return best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product: ``query_id, rank, vec_id, score``.

    Components are turned into the integers ``floor(scale * x)``, so scores are exact as long as they fit
    64 bits. Queries are
    the rows for which ``is_query`` holds; a query never finds itself. Equal scores go by the
    smaller ``vec_id``. Vectors that are null, empty or hold null or non-finite components take no
    part; shorter vectors count as filled up with zeros. Fewer than ``k`` others give fewer rows.
    Rows are expected to have different ``vec_id``; other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    own = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
    count, width = own.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(1, -(-count // BLOCK)) if count else 1
    turn = rotation(own, width or 1) if count else np.eye(1)
    width = width or 1

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block in turn its vectors and then, a bounded number at a time, the queries."""
        number, held, waiting = None, [], []

        def results() -> Iterator[pa.RecordBatch]:
            if not waiting or not held:
                return
            query_ids, q = map(np.concatenate, zip(*waiting))
            ids, x = map(np.concatenate, zip(*held))
            held[:], waiting[:] = [(ids, x)], []
            best = best_of_block(ids, x, query_ids, q, turn, k)
            row, rank = np.nonzero(best.scores > NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[row]), pa.array(best.ids[row, rank]), pa.array(best.scores[row, rank])],
                ["query_id", "vec_id", "score"],
            )

        for batch in batches:
            block, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            ids, x = batch["vec_id"].to_numpy(), matrix(batch, width)
            for own_block in np.unique(block):
                if own_block != number:
                    yield from results()
                    number, held, waiting = own_block, [], []
                for kind, rows in ((held, ~asks), (waiting, asks)):
                    rows = np.flatnonzero(rows & (block == own_block))
                    for part in (rows[at : at + QUERIES] for at in range(0, len(rows), QUERIES)):
                        kind.append((ids[part], x[part]))
                        if kind is waiting and sum(len(w[0]) for w in waiting) >= QUERIES:
                            yield from results()
        yield from results()

    placed = own.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = own.where("is_query").select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector"
    )
    found = (
        placed.union(asked).repartition("block").sortWithinPartitions("block", "asks")
        .mapInArrow(searched, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
