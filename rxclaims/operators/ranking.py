"""Distributed top-n with ties: ``rank() <= n``, without ranking every row in one task.

``rank().over(Window.orderBy(...))`` with no partition moves the whole input into a single
task, and ``partitionBy(group)`` does the same for each group, so one hot group lands on one
executor. The rank of a row depends only on how many rows hold a strictly larger value, so the
work can be done on the distinct values instead:

1. count the rows per distinct value (partially aggregated, one row per value);
2. keep the ``n`` largest distinct values: globally a distributed ``orderBy().limit(n)``;
   per group a salted two-level cut, where each (group, bucket) keeps its ``n`` largest
   values and each group then keeps the ``n`` largest of those, at most ``buckets * n`` rows;
3. rank those at most ``n`` values per group with a running count of the larger ones;
4. join the ranks back on (group, value). A row whose value is not among them ranks above
   ``n``, because its value comes after at least ``n`` larger distinct values.

Only steps 2 to 4 touch a bounded number of rows per group (``n`` or ``buckets * n``), so
neither the number of rows nor the number of distinct values per group is ever in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_COUNT = "_rows_at_value"
_BUCKET = "_value_bucket"
_POS = "_value_position"


def _ranked_values(values: DataFrame, value: str, n: int, by: Sequence[str], rank_col: str,
                   buckets: int) -> DataFrame:
    order = F.col(value).desc_nulls_last()
    if by:
        local = Window.partitionBy(*by, _BUCKET).orderBy(order)
        group = Window.partitionBy(*by).orderBy(order)
        bucketed = values.withColumn(_BUCKET, F.pmod(F.xxhash64(value), F.lit(buckets)))
        cut = bucketed.withColumn(_POS, F.row_number().over(local)).where(F.col(_POS) <= n)
        top = cut.withColumn(_POS, F.row_number().over(group)).where(F.col(_POS) <= n)
        before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    else:
        # orderBy + limit plans as a per-partition top-n merged in one task: n rows at most.
        top = values.orderBy(order).limit(n)
        before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    larger = F.coalesce(F.sum(_COUNT).over(before), F.lit(0))
    ranked = top.withColumn(rank_col, (larger + 1).cast("int"))
    return ranked.where(F.col(rank_col) <= n).select(*by, value, rank_col)


def top_n_with_ties(
    df: DataFrame,
    value: str,
    n: int,
    by: Sequence[str] = (),
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """Rows of ``df`` whose rank by ``value`` (largest first, NULL last) within ``by`` is at
    most ``n``, with that rank in ``rank_col``; the same rows and ranks as filtering
    ``rank().over(partitionBy(*by).orderBy(desc_nulls_last(value))) <= n``."""
    if n <= 0:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("int"))
    values = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias(_COUNT))
    ranks = _ranked_values(values, value, n, list(by), rank_col, buckets)
    keys = [*by, value]
    renamed = ranks.select(*[F.col(k).alias(f"_r_{k}") for k in keys], rank_col)
    if not by:
        # At most n rows by construction, so broadcasting them is bounded.
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])
