"""Exact numbers of distinct members for any selection, from a table of bitmaps.

Every member gets a number, and every combination of plan, tier, state and month keeps a bitmap of
its members' numbers, cut into buckets. Bitmaps of several combinations are joined with OR, so a
member who occurs in many of them still counts once, and no claim is read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.operators.analytics import month_start, with_totals
from rxclaims.operators.ordered import PART, PLACE, in_order

AXES = ["plan_type", "drug_tier", "member_state", "month_start"]
_PLACES_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def member_numbers(claims: DataFrame) -> DataFrame:
    """``member_id, number``: numbers from 1 without gaps, members of one state and plan in a row.

    A bucket of numbers then belongs to few combinations, which keeps the bitmaps few and dense.
    """
    members = claims.where("member_id is not null").groupBy("member_id").agg(F.min("member_state").alias("state"), F.min("plan_type").alias("plan"))
    placed = in_order(members, ["state", "plan", "member_id"])
    place = F.col(PLACE).bitwiseAND((1 << _PLACES_BITS) - 1)
    sizes = placed.groupBy(PART).agg(F.count("*").alias("size"))
    # One row per partition.
    starts = sizes.alias("a").join(F.broadcast(sizes.alias("b")), F.expr(f"b.{PART} < a.{PART}"), "left").groupBy(f"a.{PART}").agg(
        F.coalesce(F.sum("b.size"), F.lit(0)).alias("start")
    )
    return placed.join(F.broadcast(starts), PART).select("member_id", (F.col("start") + place + 1).alias("number"))


def write_member_bitmaps(claims: DataFrame, path: str) -> None:
    """Write the table of bitmaps, one row per combination of :data:`AXES` and bucket of members."""
    rows = claims.select("plan_type", "drug_tier", "member_state", month_start().alias("month_start"), "member_id").distinct()
    numbered = rows.join(member_numbers(claims), "member_id", "left")
    bucket = F.coalesce(F.bitmap_bucket_number("number"), F.lit(1)).alias("bucket")
    bitmaps = numbered.groupBy(*AXES, bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))
    bitmaps.write.parquet(path)


def count_members(bitmaps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact distinct members per value of the columns ``by``, or in all. Filter ``bitmaps`` first to
    count a selection of plans, tiers, states or months."""
    merged = bitmaps.groupBy(*by, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("members"))
    return merged.groupBy(*by).agg(F.coalesce(F.sum("members"), F.lit(0)).alias("member_count"))


def member_count_cube(spark: SparkSession, path: str) -> DataFrame:
    """The count for every value of each of the 16 selections of the axes, from the table at ``path``."""
    bitmaps = spark.read.parquet(path)
    cube = None
    for size in range(len(AXES) + 1):
        for by in combinations(AXES, size):
            shown = [F.col(a) if a in by else F.lit(None).cast(bitmaps.schema[a].dataType).alias(a) for a in AXES]
            part = count_members(bitmaps, by).select(F.lit(",".join(by)).alias("grouped_by"), *shown, "member_count")
            cube = part if cube is None else cube.union(part)
    return cube
