"""How long members were supplied with their drugs: adherence, and drugs taken at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxclaims.functions import measures as M
from rxclaims.operators.analytics import with_totals
from rxclaims.operators.outcomes import VALID_NDC

DRUG = ["member_id", "ndc_code"]
BUCKET_DAYS = 128


def daily_fills(claims: DataFrame) -> DataFrame:
    """Paid fills with a supply, one row per member, drug and day: ``day`` (days since 1970) and the
    greatest ``supply``. A member's rows are then bounded by the number of days."""
    paid = claims.where(
        f"claim_status = 'Paid' and member_id is not null and dispensing_date is not null and days_supply >= 1 and {VALID_NDC}"
    )
    return paid.groupBy(*DRUG, F.unix_date("dispensing_date").cast("long").alias("day")).agg(F.max("days_supply").cast("long").alias("supply"))


def _date(day: str) -> Column:
    return F.date_from_unix_date(F.col(day).cast("int"))


def days_covered(claims: DataFrame) -> DataFrame:
    """The share of days on which a member had supply of a drug, early refills carried forward.

    A fill starts to count when all earlier ones have run out. With running totals of the supply,
    the end of each fill is the total so far plus the greatest delay that any fill so far brought,
    so that two windows over one sort replace a loop over the fills.
    """
    fills = daily_fills(claims)
    so_far = Window.partitionBy(DRUG).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    ends = fills.withColumn("total", F.sum("supply").over(so_far)).withColumn(
        "until", F.col("total") + F.max(F.col("day") - F.col("total") + F.col("supply")).over(so_far)
    )
    last = fills.agg((F.max("day") + 1).alias("after"))
    covered = F.least("until", "after") - F.least(F.col("until") - F.col("supply"), F.col("after"))
    periods = with_totals(ends, last).groupBy(DRUG).agg(
        F.min("day").alias("first"), F.max("after").alias("after"), F.sum(covered).alias("covered")
    ).withColumn("period", F.col("after") - F.col("first"))
    return periods.select(
        *DRUG, _date("first").alias("first_fill_date"), F.col("period").cast("int").alias("period_days"),
        F.col("covered").cast("int").alias("covered_days"), M.ratio_half_up("covered", "period", 2).alias("covered_pct"),
    )


def supply_spans(claims: DataFrame) -> DataFrame:
    """The longest spans of days on which a member was supplied with a drug: ``first`` day and ``after``, the day
    after the last. Spans of one drug neither overlap nor touch."""
    ordered = Window.partitionBy(DRUG).orderBy("day")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    until = F.col("day") + F.col("supply")
    fills = daily_fills(claims).withColumn("gap", F.coalesce(F.col("day") > F.max(until).over(before), F.lit(True)).cast("int"))
    numbered = fills.withColumn("span", F.sum("gap").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*DRUG, "span").agg(F.min("day").alias("first"), F.max(until).alias("after")).drop("span")


def concurrent_therapy(claims: DataFrame) -> DataFrame:
    """Pairs of different drugs that a member was supplied with on the same days.

    Spans meet in buckets of days, so a busy member is spread over many tasks. Two spans may share
    several buckets; the one in which the later of them begins reports the pair.
    """
    spans = supply_spans(claims)
    bucket = F.explode(F.sequence(F.floor(F.col("first") / BUCKET_DAYS), F.floor((F.col("after") - 1) / BUCKET_DAYS)))
    a = spans.select("member_id", F.col("ndc_code").alias("ndc_code_a"), F.col("first").alias("first_a"), F.col("after").alias("after_a"), bucket.alias("bucket"))
    b = a.toDF("member_id", "ndc_code_b", "first_b", "after_b", "bucket")
    first, after = F.greatest("first_a", "first_b"), F.least("after_a", "after_b")
    both = a.join(b, ["member_id", "bucket"]).where(
        (F.col("ndc_code_a") < F.col("ndc_code_b")) & (first < after) & (F.floor(first / BUCKET_DAYS) == F.col("bucket"))
    ).select("member_id", "ndc_code_a", "ndc_code_b", first.alias("first"), after.alias("after"))
    return both.groupBy("member_id", "ndc_code_a", "ndc_code_b").agg(
        F.sum(F.col("after") - F.col("first")).cast("int").alias("overlap_days"),
        F.date_from_unix_date(F.min("first").cast("int")).alias("first_overlap_date"),
        F.date_from_unix_date((F.max("after") - 1).cast("int")).alias("last_overlap_date"),
    )
