"""Analytical summaries of a claims table: rejections, spend, trends, label shares, grades.

All summaries are grouped aggregations, planned by Spark as a partial aggregate before the
shuffle and a final aggregate after it, so a hot key (a mail-order pharmacy, a heavy member)
is reduced on each executor before any data moves. Shares of a total take the total from the
grouped rows, not from a second scan, and attach it as a one-row broadcast table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxclaims.functions import measures as M
from rxclaims.functions.rules import formulary_conflict, is_flagged, is_labelled_error
from rxclaims.schema import MONEY_SUM


def with_totals(grouped: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the single row of ``totals`` to every row of ``grouped``.

    ``totals`` is a global aggregate, so it has exactly one row; it is broadcast and joined on
    a constant key.
    """
    one = F.lit(1)
    return grouped.withColumn("_one", one).join(
        F.broadcast(totals.withColumn("_one", one)), "_one"
    ).drop("_one")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL, keeping one copy of each key column."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def month_start(col: str = "dispensing_date") -> Column:
    """First day of the month of a date; NULL for a NULL date."""
    return F.trunc(F.col(col), "month")


def rejection_code_distribution(
    df: DataFrame, by: Sequence[str] = (), ordered: bool = True
) -> DataFrame:
    """Count and share of each rejection code among rejected claims (within ``by`` groups)."""
    rejected = df.where(F.col("claim_status") == "Rejected")
    grouped = rejected.groupBy(*by, "rejection_code").agg(
        F.count("claim_id").alias("rejection_count")
    )
    if by:
        totals = grouped.groupBy(*by).agg(F.sum("rejection_count").alias("_total"))
        joined = null_safe_join(grouped, totals, list(by))
        pct_name = "pct_of_plan_rejections"
    else:
        joined = with_totals(grouped, grouped.agg(F.sum("rejection_count").alias("_total")))
        pct_name = "pct_of_rejections"
    out = joined.select(
        *by, "rejection_code", "rejection_count",
        M.ratio_half_up("rejection_count", "_total", 2).alias(pct_name),
    )
    if ordered and not by:
        out = out.orderBy(F.col("rejection_count").desc(), F.col("rejection_code").asc_nulls_first())
    return out


def drug_tier_spend_summary(
    df: DataFrame, by: Sequence[str] = ("drug_tier",), ordered: bool = True
) -> DataFrame:
    """Claim count, exact total paid and average paid per group, over all statuses."""
    grouped = df.groupBy(*by).agg(
        F.count("claim_id").alias("claim_count"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("total_paid"),
        F.count("paid_amount").alias("_n_paid"),
    )
    out = grouped.select(
        *by, "claim_count", "total_paid",
        M.quotient_half_away("total_paid", "_n_paid", 2).alias("avg_paid_per_claim"),
    )
    return out.orderBy(F.col("total_paid").desc()) if ordered else out


def monthly_volume_trend(
    df: DataFrame, date_col: str = "dispensing_date", ordered: bool = True
) -> DataFrame:
    """Claim count and exact total paid per calendar year and month of ``date_col``."""
    out = df.groupBy(
        F.year(date_col).alias("claim_year"), F.month(date_col).alias("claim_month")
    ).agg(
        F.count("claim_id").alias("claim_count"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("total_paid"),
    )
    return out.orderBy("claim_year", "claim_month") if ordered else out


def quality_flag_summary(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Rows per label (CLEAN and NULL included) beside the table and flagged totals."""
    grouped = df.groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("claim_count"))
    totals = grouped.agg(
        F.sum("claim_count").alias("total_records"),
        F.coalesce(
            F.sum(F.when(is_flagged(), F.col("claim_count"))), F.lit(0)
        ).cast("long").alias("flagged_records"),
    )
    out = with_totals(grouped, totals).select(
        "data_quality_flag", "claim_count", "total_records", "flagged_records",
        M.ratio_half_up("flagged_records", "total_records", 1, precision=4).alias("flagged_pct"),
    )
    return out.orderBy(F.col("claim_count").desc()) if ordered else out


def defect_share_by_type(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Each defect label's count and its share of all rows, as the published findings give."""
    grouped = df.groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("claim_count"))
    totals = grouped.agg(F.sum("claim_count").alias("_total"))
    out = (
        with_totals(grouped, totals)
        .where(is_labelled_error())
        .select(
            "data_quality_flag", "claim_count",
            M.ratio_half_up("claim_count", "_total", 2).alias("pct_of_claims"),
        )
    )
    return out.orderBy(F.col("claim_count").desc()) if ordered else out


def tier_spend_concentration(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Each tier's share of claim volume beside its share of plan-paid dollars."""
    grouped = df.groupBy("drug_tier").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("plan_paid_amount").cast(MONEY_SUM).alias("total_plan_paid"),
    )
    totals = grouped.agg(
        F.sum("claim_count").alias("_rows"),
        F.sum("total_plan_paid").alias("_plan_paid"),
    )
    out = with_totals(grouped, totals).select(
        "drug_tier", "claim_count", "total_plan_paid",
        M.ratio_half_up("claim_count", "_rows", 2).alias("pct_of_claims"),
        M.money_share_half_away("total_plan_paid", "_plan_paid", 2, precision=5).alias(
            "pct_of_plan_paid"
        ),
    )
    return out.orderBy(F.col("pct_of_plan_paid").desc()) if ordered else out


def tier_spend_by_plan(df: DataFrame) -> DataFrame:
    """Claim count, total paid and average paid per plan type and drug tier."""
    return drug_tier_spend_summary(df, by=("plan_type", "drug_tier"), ordered=False)


def rejection_code_distribution_by_plan(df: DataFrame) -> DataFrame:
    """Rejection-code counts and shares within each plan type's rejected claims."""
    return rejection_code_distribution(df, by=("plan_type",), ordered=False)


def quality_grade_by(
    df: DataFrame, by: Sequence[str | Column], extra: Sequence[Column] = ()
) -> DataFrame:
    """The executive grade per group: records, labelled errors, percentage and letter."""
    grouped = df.groupBy(*by).agg(
        F.count("claim_id").alias("total_records"),
        F.count_if(is_labelled_error()).alias("total_errors"),
        *extra,
    )
    pct = M.ratio_half_up("total_errors", "total_records", 2)
    keys = grouped.columns[: len(by)]
    extras = grouped.columns[len(by) + 2:]
    return grouped.select(
        *keys, "total_records", "total_errors",
        pct.alias("error_rate_pct"), M.quality_grade(pct).alias("data_quality_grade"), *extras,
    )


def quality_grade_by_plan(df: DataFrame) -> DataFrame:
    """The executive quality grade computed separately for each plan type."""
    return quality_grade_by(df, ["plan_type"])


def quality_grade_by_month(df: DataFrame) -> DataFrame:
    """The executive quality grade per dispensing year and month."""
    return quality_grade_by(
        df,
        [F.year("dispensing_date").alias("claim_year"),
         F.month("dispensing_date").alias("claim_month")],
    )


def pharmacy_quality_scorecard(df: DataFrame) -> DataFrame:
    """Quality grade and paid total for every dispensing pharmacy."""
    return quality_grade_by(
        df, ["pharmacy_id"], [F.sum("paid_amount").cast(MONEY_SUM).alias("total_paid")]
    )


def formulary_conflict_exposure_by_plan(df: DataFrame) -> DataFrame:
    """Per plan: conflict claims, their paid total and share of the plan's paid dollars."""
    conflict = formulary_conflict()
    grouped = df.groupBy("plan_type").agg(
        F.count_if(conflict).alias("conflict_claims"),
        F.coalesce(
            F.sum(F.when(conflict, F.col("paid_amount"))), F.lit(0).cast(MONEY_SUM)
        ).cast(MONEY_SUM).alias("conflict_paid"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("plan_paid"),
    )
    return grouped.select(
        "plan_type", "conflict_claims", "conflict_paid", "plan_paid",
        M.money_share_half_away("conflict_paid", "plan_paid", 2, precision=7).alias(
            "pct_of_plan_paid"
        ),
    )


def label_counts(df: DataFrame) -> DataFrame:
    """Rows per label value, CLEAN and NULL included (the generator's label summary)."""
    return df.groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("claim_count"))


__all__ = [
    "defect_share_by_type",
    "drug_tier_spend_summary",
    "formulary_conflict_exposure_by_plan",
    "label_counts",
    "monthly_volume_trend",
    "pharmacy_quality_scorecard",
    "quality_flag_summary",
    "quality_grade_by",
    "quality_grade_by_month",
    "quality_grade_by_plan",
    "rejection_code_distribution",
    "rejection_code_distribution_by_plan",
    "tier_spend_by_plan",
    "tier_spend_concentration",
]


LATE_SUBMISSION_DAYS = 30


def late_submission_report(df: DataFrame, late_after_days: int = LATE_SUBMISSION_DAYS) -> DataFrame:
    """Per pharmacy and dispensing month: claims, claims submitted more than
    ``late_after_days`` days after dispensing, their share (2 places) and their paid total.

    Late claims distort month-end reporting; this ranks where they come from. Rows with either
    date NULL count as claims but never as late.
    """
    late = F.coalesce(
        F.datediff("claim_submission_date", "dispensing_date") > F.lit(late_after_days), F.lit(False)
    )
    grouped = df.groupBy("pharmacy_id", month_start().alias("month_start")).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("paid_amount"))), F.lit(0).cast(MONEY_SUM))
        .cast(MONEY_SUM).alias("late_paid"),
    )
    return grouped.select(
        "pharmacy_id", "month_start", "claim_rows", "late_rows",
        M.ratio_half_up("late_rows", "claim_rows", 2, precision=5).alias("late_pct"),
        "late_paid",
    )


def member_profile_conflicts(df: DataFrame) -> DataFrame:
    """Members whose birth date, state or plan type differ across their claims.

    One row per non-NULL member ID with more than one distinct non-NULL value in any of the
    three fields: the claim rows and the number of distinct values of each field. Equal profiles
    of a member are counted together first, so the distinct values are taken from few rows.
    """
    profile = ["member_id", "member_dob", "member_state", "plan_type"]
    profiles = df.where(F.col("member_id").isNotNull()).groupBy(*profile).agg(F.count(F.lit(1)).alias("rows"))
    grouped = profiles.groupBy("member_id").agg(
        F.sum("rows").alias("claim_rows"),
        F.count_distinct("member_dob").alias("dob_values"),
        F.count_distinct("member_state").alias("state_values"),
        F.count_distinct("plan_type").alias("plan_values"),
    )
    return grouped.where(
        (F.col("dob_values") > 1) | (F.col("state_values") > 1) | (F.col("plan_values") > 1)
    )
