"""Approximate distinct member counts for very large claims tables.

Exact distinct counts shuffle every distinct member ID; HyperLogLog++ sketches
(``approx_count_distinct``) are merged instead, a few kilobytes per group whatever the table
size. A relative standard deviation of 1% keeps the estimate well within 5% of the exact count
(five standard deviations); small counts are estimated almost exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.operators.analytics import month_start

RELATIVE_SD = 0.01


def approx_distinct_members(df: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """One row: an estimate of the number of distinct non-NULL member IDs."""
    return df.agg(F.approx_count_distinct("member_id", rsd).cast("long").alias("approx_members"))


def approx_distinct_members_by_month(df: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Per dispensing month: an estimate of the distinct non-NULL member IDs."""
    return df.groupBy(month_start().alias("month_start")).agg(
        F.approx_count_distinct("member_id", rsd).cast("long").alias("approx_members")
    )
