"""What became of claims: reversals and the payments they cancel, rejections and the payments that
followed, and payments that the plan should get back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxclaims.functions.rules import formulary_conflict
from rxclaims.operators.ordered import in_order, previous_row, running_total
from rxclaims.schema import DUPLICATE_KEY

PLACEHOLDER_SUBMISSION = "2099-12-31"
VALID_NDC = "ndc_code rlike '^[0-9]{11}\\\\z'"


def submitted() -> Column:
    """The submission date; NULL where it is only a placeholder."""
    return F.when(F.col("claim_submission_date") != F.lit(PLACEHOLDER_SUBMISSION).cast("date"), F.col("claim_submission_date"))


def reversal_matching(claims: DataFrame) -> DataFrame:
    """One row per reversed claim, with the one paid claim that it cancels, if any.

    Within a fill (member, drug code and dispensing date) each reversal cancels the latest payment
    before it that is still open, as a closing bracket ends the last open one. So a payment and
    its reversal are neighbours among the fill's claims at one nesting depth, and the depth is a
    running total of payments less reversals. Only fills with a reversal are sorted, and a fill
    with very many claims is spread over many tasks.
    """
    rows = claims.where(F.col("claim_status").isin("Paid", "Reversed")).select(
        "claim_id", "claim_status", *DUPLICATE_KEY, submitted().alias("submitted")
    ).dropna()
    each = rows.groupBy("claim_id", "claim_status", *DUPLICATE_KEY).agg(F.min("submitted").alias("submitted"))
    reversed_fills = rows.where("claim_status = 'Reversed'").select(*DUPLICATE_KEY).distinct()
    moves = each.join(reversed_fills, DUPLICATE_KEY, "left_semi")
    # 'Paid' sorts before 'Reversed', as claims of one day must.
    placed = in_order(moves, [*DUPLICATE_KEY, "submitted", "claim_status", "claim_id"])
    paid = F.col("claim_status") == "Paid"
    nested = running_total(placed, DUPLICATE_KEY, F.when(paid, 1).otherwise(-1), "open")
    nested = nested.withColumn("depth", F.col("open") - paid.cast("int"))
    matched = previous_row(nested, [*DUPLICATE_KEY, "depth"], F.struct("claim_status", "claim_id", "submitted"), "before")
    cancels = F.col("before.claim_status") == "Paid"
    return matched.where(~paid).select(
        "claim_id", *DUPLICATE_KEY, F.when(cancels, F.col("before.claim_id")).alias("paid_claim_id"),
        F.when(cancels, F.datediff("submitted", "before.submitted")).alias("days_to_reversal"),
    )


def rejection_outcomes(claims: DataFrame) -> DataFrame:
    """Every rejected row with the next payment for the same member and drug, and the days until it.

    Claims are first reduced to one row per member, drug and submission date, so that the search
    for the next payment sees at most as many rows of a member and drug as there are days.
    """
    rows = claims.where(F.col("claim_status").isin("Paid", "Rejected")).withColumn("submitted", submitted())
    key = ["member_id", "ndc_code", "submitted"]
    usable = F.expr(f"member_id is not null and submitted is not null and coalesce({VALID_NDC}, false)")
    paid = F.col("claim_status") == "Paid"
    days = rows.where(usable).groupBy(key).agg(
        F.bool_or(paid).alias("has_payment"), F.bool_or(~paid).alias("has_rejection"),
        F.min(F.when(paid, F.col("claim_id"))).alias("first_id"),
    )
    onwards = Window.partitionBy("member_id", "ndc_code").orderBy(F.desc("submitted")).rowsBetween(Window.unboundedPreceding, 0)
    payment = F.when(F.col("has_payment"), F.struct("first_id", "submitted"))
    following = days.withColumn("next", F.last(payment, ignorenulls=True).over(onwards)).where("has_rejection and next is not null")
    rejected = rows.where(~paid).select("claim_id", *key, "rejection_code")
    known = rejected.where(usable).join(following.select(*key, "next"), key, "left")
    # Rows that no payment can follow stay out of the join, where they would all share one key.
    unknown = rejected.where(~usable).withColumn("next", F.lit(None).cast(known.schema["next"].dataType))
    return known.unionByName(unknown).select(
        "claim_id", "member_id", "ndc_code", "rejection_code", F.col("next.first_id").alias("paid_claim_id"),
        F.col("next.submitted").alias("paid_submission_date"), F.datediff("next.submitted", "submitted").alias("days_to_payment"),
    )


def improper_payment_recovery(claims: DataFrame) -> DataFrame:
    """One row per paid claim that the plan should get back: off-formulary without authorization,
    or a further payment for a fill that was already paid. Reversed payments are left out."""
    cancelled = reversal_matching(claims).where("paid_claim_id is not null").select(F.col("paid_claim_id").alias("claim_id")).distinct()
    rows = claims.where("claim_status = 'Paid' and claim_id is not null").join(cancelled, "claim_id", "left_anti")
    fills = rows.select("claim_id", *DUPLICATE_KEY).dropna()
    first = fills.groupBy(DUPLICATE_KEY).agg(F.min("claim_id").alias("first_id"), F.max("claim_id").alias("last_id"))
    again = fills.join(first.where("first_id < last_id"), DUPLICATE_KEY).where("claim_id > first_id").select("claim_id").distinct()
    each = rows.groupBy("claim_id").agg(
        F.min("pharmacy_id").alias("pharmacy_id"),
        F.coalesce(F.bool_or(formulary_conflict()), F.lit(False)).alias("formulary_conflict"),
        F.min("plan_paid_amount").alias("recover_amount"),
    )
    return each.join(again.withColumn("again", F.lit(True)), "claim_id", "left").select(
        "claim_id", "pharmacy_id", "formulary_conflict", F.coalesce("again", F.lit(False)).alias("paid_again"), "recover_amount"
    ).where("formulary_conflict or paid_again")
