"""Reports on single fills: early refills, prices outside the catalog, and prescriber totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REFILL_COLUMNS = ["claim_id", "member_id", "ndc_code", "pharmacy_id", "dispensing_date", "paid_amount"]


def early_refills(claims: DataFrame) -> DataFrame:
    """Paid claims whose member still had supply of the same drug from an earlier day.

    ``supply_left_days`` is the most that any earlier fill had left. Fills are first reduced to
    one row per member, drug and day, so that the running maximum sees at most as many rows of a
    member as there are days, however many claims the member has.
    """
    paid = claims.where(
        "claim_status = 'Paid' and member_id is not null and dispensing_date is not null "
        "and ndc_code rlike '^[0-9]{11}\\\\z'"
    ).select(*REFILL_COLUMNS, "days_supply")
    key = ["member_id", "ndc_code", "dispensing_date"]
    days = paid.groupBy(key).agg(F.max("days_supply").alias("supply"))
    earlier = Window.partitionBy("member_id", "ndc_code").orderBy("dispensing_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lasts = F.max(F.date_add("dispensing_date", F.col("supply"))).over(earlier)
    early = days.withColumn("supply_left_days", F.datediff(lasts, "dispensing_date")).where("supply_left_days >= 1")
    return paid.join(early.drop("supply"), key).select(*REFILL_COLUMNS, "supply_left_days")


def claim_price_outliers(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Paid claims whose amount lies outside the catalog's cost range of their drug code."""
    ranges = catalog.groupBy("ndc_code").agg(
        F.min(F.least("low_cost", "high_cost")).alias("range_low"),
        F.max(F.greatest("low_cost", "high_cost")).alias("range_high"),
    )
    paid = F.col("paid_amount")
    outside = F.when(paid > F.col("range_high"), paid - F.col("range_high")).when(
        paid < F.col("range_low"), paid - F.col("range_low")
    )
    return (
        claims.where("claim_status = 'Paid' and paid_amount is not null")
        .select("claim_id", "pharmacy_id", "drug_name", "ndc_code", "paid_amount")
        .join(ranges, "ndc_code").withColumn("outside_amount", outside.cast("decimal(13,2)"))
        .where("outside_amount is not null")
        .select("claim_id", "pharmacy_id", "drug_name", "ndc_code", "paid_amount", "range_low", "range_high", "outside_amount")
    )


def prescriber_report(claims: DataFrame) -> DataFrame:
    """Claims, members, rejections and payments per prescriber; claims without a prescriber ID
    form one row with a NULL ID.

    Rows are first reduced per prescriber and member, which spreads a busy prescriber, and the
    claims without one, over many tasks.
    """
    npi = F.when(F.trim("prescriber_npi") != "", F.col("prescriber_npi")).alias("prescriber_npi")
    members = claims.groupBy(npi, "member_id").agg(
        F.count("claim_id").alias("claim_count"),
        F.count(F.when(F.col("claim_status") == "Rejected", F.col("claim_id"))).alias("rejected_count"),
        F.sum("paid_amount").alias("total_paid"),
        F.sum("plan_paid_amount").alias("total_plan_paid"),
    )
    return members.groupBy("prescriber_npi").agg(
        F.sum("claim_count").alias("claim_count"),
        F.count("member_id").alias("member_count"),
        F.sum("rejected_count").alias("rejected_count"),
        F.sum("total_paid").cast("decimal(22,2)").alias("total_paid"),
        F.sum("total_plan_paid").cast("decimal(22,2)").alias("total_plan_paid"),
    )
