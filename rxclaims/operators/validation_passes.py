"""The validation run's result sets computed in a few shared passes over the claims.

Each function here produces, in one scan, what several separate checks would each scan the
table for: the global audit counts, the rows failing the row-level checks, and the grouped
summaries. The ``*_from`` helpers then cut each result set out of the shared result, which is
small next to the claims table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxclaims.functions import measures as M
from rxclaims.functions.rules import (
    copay_exceeds_paid, formulary_conflict, is_labelled_error, ndc_status, npi_missing,
    submitted_before_dispensed,
)
from rxclaims.operators import analytics as A
from rxclaims.operators.checks import COMPLETENESS_FIELDS
from rxclaims.schema import MONEY_SUM

RESULT_SET = "result_set"


# --- pass 1: global audit aggregate ------------------------------------------------------

def audit_aggregate(claims: DataFrame) -> DataFrame:
    """One row: the record audit, the completeness counts and the executive counts."""
    completeness = [
        F.count_if(npi_missing(col) if col == "prescriber_npi" else F.col(col).isNull()).alias(name)
        for col, name in COMPLETENESS_FIELDS
    ]
    return claims.agg(
        F.count("claim_id").alias("total_records"),
        F.count_distinct("member_id").alias("distinct_members"),
        F.min("dispensing_date").alias("earliest_dispensing_date"),
        F.max("dispensing_date").alias("latest_dispensing_date"),
        F.min("claim_submission_date").alias("earliest_submission_date"),
        F.max("claim_submission_date").alias("latest_submission_date"),
        *completeness,
        F.count_if(is_labelled_error()).alias("total_errors"),
    )


def audit_record_counts(audit: DataFrame) -> DataFrame:
    return audit.select(
        "total_records", "distinct_members", "earliest_dispensing_date", "latest_dispensing_date",
        "earliest_submission_date", "latest_submission_date",
    )


def audit_completeness(audit: DataFrame) -> DataFrame:
    return audit.select(*[name for _, name in COMPLETENESS_FIELDS])


def audit_executive_summary(audit: DataFrame) -> DataFrame:
    pct = M.ratio_half_up("total_errors", "total_records", 2)
    return audit.select(
        "total_records", "total_errors", pct.alias("error_rate_pct"),
        M.quality_grade(pct).alias("data_quality_grade"),
    )


# --- pass 2: rows failing the row-level checks ---------------------------------------------

LIST_COLUMNS = {
    "ndc_format_validation": ["claim_id", "ndc_code", "ndc_validation_status"],
    "date_integrity_check": ["claim_id", "member_id", "dispensing_date", "claim_submission_date",
                             "days_between"],
    "copay_logic_check": ["claim_id", "member_id", "paid_amount", "copay_amount",
                          "plan_paid_amount", "overage_amount"],
    "formulary_conflict_check": ["claim_id", "member_id", "drug_name", "formulary_status",
                                 "prior_auth_flag", "claim_status", "paid_amount"],
}


def violation_lists(claims: DataFrame) -> DataFrame:
    """Every row failing the drug-code, date, copay or formulary check, tagged with the result
    set it belongs to, in one scan. A row failing several checks appears once per check."""
    status = ndc_status()
    computed = {
        "ndc_validation_status": status,
        "days_between": F.datediff("claim_submission_date", "dispensing_date"),
        "overage_amount": (F.col("copay_amount") - F.col("paid_amount")).cast("decimal(13,2)"),
    }
    fields = list(dict.fromkeys(c for cols in LIST_COLUMNS.values() for c in cols))
    conditions = {
        "ndc_format_validation": status != F.lit("VALID"),
        "date_integrity_check": submitted_before_dispensed(),
        "copay_logic_check": copay_exceeds_paid(),
        "formulary_conflict_check": formulary_conflict(),
    }
    values = [computed.get(f, F.col(f)).alias(f) for f in fields]
    entries = [
        F.when(cond, F.struct(F.lit(name).alias(RESULT_SET), *values))
        for name, cond in conditions.items()
    ]
    return claims.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_e")) \
        .select("_e.*")


def violation_list(lists: DataFrame, name: str) -> DataFrame:
    """One result set's rows, with its own columns, from :func:`violation_lists`."""
    return lists.where(F.col(RESULT_SET) == name).select(*LIST_COLUMNS[name])


# --- pass 4: grouped summaries -----------------------------------------------------------

SUMMARIES = ["rejection_code_distribution", "drug_tier_spend_summary", "monthly_volume_trend"]


def summary_cube(claims: DataFrame) -> DataFrame:
    """Claim counts and paid sums per rejection code (rejected rows), tier and month."""
    def entry(axis, code=None, tier=None, year=None, month=None):
        return F.struct(
            F.lit(axis).alias("axis"),
            (code if code is not None else F.lit(None).cast("string")).alias("rejection_code"),
            (tier if tier is not None else F.lit(None).cast("string")).alias("drug_tier"),
            (year if year is not None else F.lit(None).cast(T.IntegerType())).alias("claim_year"),
            (month if month is not None else F.lit(None).cast(T.IntegerType())).alias("claim_month"),
        )
    entries = F.array(
        F.when(F.col("claim_status") == F.lit("Rejected"), entry("rejection", code=F.col("rejection_code"))),
        entry("tier", tier=F.col("drug_tier")),
        entry("month", year=F.year("dispensing_date"), month=F.month("dispensing_date")),
    )
    expanded = claims.select(F.explode(entries).alias("_e"), "claim_id", "paid_amount") \
        .where(F.col("_e").isNotNull())
    return expanded.groupBy("_e.axis", "_e.rejection_code", "_e.drug_tier", "_e.claim_year",
                            "_e.claim_month").agg(
        F.count("claim_id").alias("claim_count"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("total_paid"),
        F.count("paid_amount").alias("n_paid"),
    )


def summary_from_cube(cube: DataFrame, name: str) -> DataFrame:
    """One grouped summary cut out of :func:`summary_cube`."""
    if name == "rejection_code_distribution":
        grouped = cube.where(F.col("axis") == "rejection").select(
            "rejection_code", F.col("claim_count").alias("rejection_count")
        )
        total = grouped.agg(F.sum("rejection_count").alias("_total"))
        return A.with_totals(grouped, total).select(
            "rejection_code", "rejection_count",
            M.ratio_half_up("rejection_count", "_total", 2).alias("pct_of_rejections"),
        )
    if name == "drug_tier_spend_summary":
        return cube.where(F.col("axis") == "tier").select(
            "drug_tier", "claim_count", "total_paid",
            M.quotient_half_away("total_paid", "n_paid", 2).alias("avg_paid_per_claim"),
        )
    if name == "monthly_volume_trend":
        return cube.where(F.col("axis") == "month").select(
            "claim_year", "claim_month", "claim_count", "total_paid"
        )
    raise ValueError(f"unknown summary {name!r}")
