"""Quantiles of paid amounts per drug over any span of months, from one small summary per month.

A summary cuts a drug's amounts of a month, in order, into at most ``BLOCKS`` blocks of equal size and
keeps each block's greatest amount and its number of rows. Counting whole blocks places an amount
wrongly by less than one block of each month, so by less than 1 / ``BLOCKS`` of the rows of any span
(and exactly where a month has no more rows than blocks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxclaims.operators.analytics import month_start
from rxclaims.schema import MONEY

BLOCKS = 128


def write_monthly_summaries(claims: DataFrame, path: str) -> None:
    """Write ``drug_name, month, points``: the blocks of each drug and month as ``(amount, rows)``.

    Equal amounts are counted before they are ordered, so a popular drug costs no more than it has prices.
    """
    rows = claims.where("paid_amount is not null and dispensing_date is not null")
    prices = rows.groupBy("drug_name", month_start().alias("month"), "paid_amount").agg(F.count("*").alias("rows"))
    group = Window.partitionBy("drug_name", "month")
    before = F.sum("rows").over(group.orderBy("paid_amount").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    size = F.ceil(F.sum("rows").over(group) / BLOCKS)
    blocks = prices.select("*", F.floor(before / size).alias("block")).groupBy("drug_name", "month", "block").agg(
        F.max("paid_amount").alias("amount"), F.sum("rows").alias("rows")
    )
    blocks.groupBy("drug_name", "month").agg(F.sort_array(F.collect_list(F.struct("amount", "rows"))).alias("points")).write.parquet(path)


def _quantile(points: Column, least_rows: Column) -> Column:
    """The first amount of the sorted ``points`` up to which there are ``least_rows`` rows."""
    start = F.struct(F.lit(0).cast("long").alias("rows"), F.lit(None).cast(MONEY).alias("amount"))
    step = lambda s, p: F.when(s["rows"] >= least_rows, s).otherwise(F.struct((s["rows"] + p["rows"]).alias("rows"), p["amount"].alias("amount")))
    return F.aggregate(points, start, step, lambda s: s["amount"])


def paid_quantiles_by_drug(spark: SparkSession, path: str) -> DataFrame:
    """Rows, median and 95th percentile of every drug over every span of its months, from the summaries
    at ``path``. A span's summaries lie in one row, whose size depends on the months, not on the claims."""
    months = spark.read.parquet(path)
    all_months = months.groupBy("drug_name").agg(F.sort_array(F.collect_list(F.struct("month", "points"))).alias("months"))
    # One row per first month, spread anew, since few drugs would keep few tasks busy.
    begun = all_months.select("drug_name", "months", F.posexplode("months.month").alias("begin", "first_month")).repartition("drug_name", "first_month")
    spans = begun.select("drug_name", "first_month", F.expr("slice(months, begin + 1, size(months))").alias("months")).select(
        "drug_name", "first_month", "months", F.posexplode("months.month").alias("end", "last_month")
    )
    points = F.sort_array(F.flatten(F.expr("slice(months, 1, end + 1)")["points"]))
    count = F.aggregate("points", F.lit(0).cast("long"), lambda n, p: n + p["rows"])
    share = lambda percent: F.ceil(F.col("claim_count") * percent / 100)
    return spans.select("drug_name", "first_month", "last_month", points.alias("points")).withColumn("claim_count", count).select(
        "drug_name", "first_month", "last_month", "claim_count",
        _quantile(F.col("points"), share(50)).alias("median_paid"), _quantile(F.col("points"), share(95)).alias("p95_paid"),
    )
