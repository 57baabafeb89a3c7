"""Running totals and previous rows inside groups of any size.

A window partitioned by a group puts the whole group into one task. Here the rows are range-sorted
instead, so a hot group lies in many partitions. A window then sees only a group's rows of one
partition, and what earlier partitions of the group hold is carried over from a small table with a
row per partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxclaims.session import checkpoint_root

PART, PLACE = "_part", "_place"


def in_order(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` sorted by ``order``, with the number of each row's partition and its place in it.

    The layout is checkpointed, because the next steps must see the same one each time.
    """
    checkpoint_root(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return ranged.withColumn(PART, F.spark_partition_id()).withColumn(PLACE, F.monotonically_increasing_id()).checkpoint()


def _with_earlier_parts(placed: DataFrame, keys: Sequence[str], summary: Column, carried: Column, name: str) -> DataFrame:
    """``placed`` with ``name``: the ``summary`` of each part of a group, ``carried`` over the earlier parts."""
    parts = placed.groupBy(PART, *keys).agg(summary.alias("_summary"))
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(parts.select(PART, *keys, carried.over(earlier).alias(name)), [PART, *keys])


def running_total(placed: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over a group's rows up to each one. No key may be NULL."""
    so_far = Window.partitionBy(PART, *keys).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, 0)
    out = _with_earlier_parts(placed, keys, F.sum(value), F.sum("_summary"), "_before")
    return out.withColumn(name, F.sum(value).over(so_far) + F.coalesce("_before", F.lit(0))).drop("_before")


def previous_row(placed: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: ``value`` of the row before each one in its group, NULL for the first. No key
    may be NULL, nor ``value`` itself, though it may be a struct with NULL fields."""
    out = _with_earlier_parts(placed, keys, F.max_by(value, PLACE), F.last("_summary", ignorenulls=True), "_before")
    here = F.lag(value).over(Window.partitionBy(PART, *keys).orderBy(PLACE))
    return out.withColumn(name, F.coalesce(here, "_before")).drop("_before")
