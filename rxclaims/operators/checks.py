"""The claims validation checks and the executive quality summary.

Every function takes a claims ``DataFrame`` and returns a lazy ``DataFrame``. Row-listing
checks return their rows in the documented presentation order when ``ordered`` is true (the
default); pass ``ordered=False`` when the result is written or aggregated further, to skip the
global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxclaims.functions import measures as M
from rxclaims.functions.rules import (
    copay_exceeds_paid,
    formulary_conflict,
    is_labelled_error,
    ndc_status,
    npi_missing,
    submitted_before_dispensed,
)
from rxclaims.operators.numbering import (
    ROW_ID, number_within_groups, rows_alone_in_group, rows_in_repeated_groups, with_row_id,
)
from rxclaims.schema import CLAIMS_COLUMNS, DUPLICATE_KEY, MONEY_SUM

# Tie-break order inside a repeat group for jobs whose result depends on whole rows: claim ID
# first, then every other column in schema order.
CANONICAL_ORDER = ["claim_id", *[c for c in CLAIMS_COLUMNS if c != "claim_id"]]


def record_count_audit(df: DataFrame) -> DataFrame:
    """One row: non-NULL claim IDs, distinct members, and the range of both claim dates."""
    return df.agg(
        F.count("claim_id").alias("total_records"),
        F.count_distinct("member_id").alias("distinct_members"),
        F.min("dispensing_date").alias("earliest_dispensing_date"),
        F.max("dispensing_date").alias("latest_dispensing_date"),
        F.min("claim_submission_date").alias("earliest_submission_date"),
        F.max("claim_submission_date").alias("latest_submission_date"),
    )


# Required fields and the name of their missing-value count, in report order. The prescriber
# ID also counts blanks; every other field counts NULLs only.
COMPLETENESS_FIELDS = [
    ("claim_id", "null_claim_id"),
    ("member_id", "null_member_id"),
    ("member_dob", "null_member_dob"),
    ("plan_type", "null_plan_type"),
    ("ndc_code", "null_ndc_code"),
    ("drug_tier", "null_drug_tier"),
    ("prescriber_npi", "missing_prescriber_npi"),
    ("dispensing_date", "null_dispensing_date"),
    ("claim_submission_date", "null_submission_date"),
    ("paid_amount", "null_paid_amount"),
    ("copay_amount", "null_copay_amount"),
    ("plan_paid_amount", "null_plan_paid_amount"),
]


def completeness_check(
    df: DataFrame,
    required: Sequence[tuple[str, str]] = COMPLETENESS_FIELDS,
    blank_is_missing: Sequence[str] = ("prescriber_npi",),
) -> DataFrame:
    """One row of missing-value counts, one column per required field."""
    aggs = []
    for col, alias in required:
        missing = npi_missing(col) if col in blank_is_missing else F.col(col).isNull()
        aggs.append(F.count_if(missing).alias(alias))
    return df.agg(*aggs)


def ndc_format_validation(
    df: DataFrame, col: str = "ndc_code", length: int = 11, ordered: bool = True
) -> DataFrame:
    """Claims whose drug code is not ``length`` ASCII digits, with the first failing reason."""
    out = df.select(
        "claim_id", F.col(col).alias("ndc_code"), ndc_status(col, length).alias("ndc_validation_status")
    ).where(F.col("ndc_validation_status") != "VALID")
    return out.orderBy(F.col("claim_id").asc_nulls_first()) if ordered else out


def ndc_status_counts(df: DataFrame, col: str = "ndc_code") -> DataFrame:
    """Number of rows per drug-code status, VALID included."""
    return (
        df.select(ndc_status(col).alias("ndc_validation_status"))
        .groupBy("ndc_validation_status")
        .agg(F.count(F.lit(1)).alias("claim_count"))
    )


def date_integrity_check(
    df: DataFrame,
    earlier: str = "dispensing_date",
    later: str = "claim_submission_date",
    ordered: bool = True,
) -> DataFrame:
    """Claims submitted strictly before dispensing; ``days_between`` is negative."""
    out = df.where(submitted_before_dispensed(earlier, later)).select(
        "claim_id",
        "member_id",
        F.col(earlier).alias("dispensing_date"),
        F.col(later).alias("claim_submission_date"),
        F.datediff(F.col(later), F.col(earlier)).alias("days_between"),
    )
    return out.orderBy(F.col("claim_id").asc_nulls_first()) if ordered else out


def copay_logic_check(
    df: DataFrame, part: str = "copay_amount", total: str = "paid_amount", ordered: bool = True
) -> DataFrame:
    """Claims whose copay is strictly above the paid amount, with the overage."""
    out = df.where(copay_exceeds_paid(part, total)).select(
        "claim_id",
        "member_id",
        F.col(total).alias("paid_amount"),
        F.col(part).alias("copay_amount"),
        "plan_paid_amount",
        (F.col(part) - F.col(total)).cast("decimal(13,2)").alias("overage_amount"),
    )
    return out.orderBy(F.col("overage_amount").desc()) if ordered else out


def formulary_conflict_check(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Claims paid for an off-formulary drug without prior authorization."""
    out = df.where(formulary_conflict(as_filter=True)).select(
        "claim_id", "member_id", "drug_name", "formulary_status", "prior_auth_flag",
        "claim_status", "paid_amount",
    )
    return out.orderBy(F.col("paid_amount").desc()) if ordered else out


def duplicate_claim_detection(
    df: DataFrame,
    keys: Sequence[str] = DUPLICATE_KEY,
    order_by: Sequence[str] = ("claim_id", "paid_amount"),
    ordered: bool = True,
) -> DataFrame:
    """Repeat submissions: the second and later rows of each group in claim-ID order.

    Only rows of groups with two or more rows are numbered; the row IDs that break full ties
    are taken from the input scan before that filter.
    """
    cols = list(dict.fromkeys(["claim_id", *keys, "paid_amount", *order_by]))
    repeated = rows_in_repeated_groups(with_row_id(df.select(*cols)), keys)
    numbered = number_within_groups(repeated, keys, order_by, name="occurrence_number")
    out = numbered.where(F.col("occurrence_number") > 1).select(
        "claim_id", "member_id", "ndc_code", "dispensing_date", "paid_amount", "occurrence_number"
    )
    return out.orderBy(*keys) if ordered else out


def duplicate_claim_groups(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Groups of two or more rows sharing the repeat key, with their size and paid total."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.count_distinct("claim_id").alias("distinct_claim_ids"),
            F.sum("paid_amount").cast(MONEY_SUM).alias("total_paid"),
        )
        .where(F.col("claim_count") >= 2)
    )


def first_occurrence_claims(
    df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY, order: Sequence[str] = CANONICAL_ORDER
) -> DataFrame:
    """One row per repeat group, all columns: the first in ``order`` (claim ID, NULL first).

    Rows alone in their group pass through; for groups of two or more rows the first is a
    partially aggregated ``min`` over a struct of the row, so even a very large group is
    reduced before the shuffle.
    """
    cols = list(df.columns)
    order = [c for c in order if c in cols]
    rest = [c for c in cols if c not in order and c not in keys]
    repeated = rows_in_repeated_groups(df, keys)
    best = repeated.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    firsts = best.select(*[F.col(k) if k in keys else F.col(f"_first.{k}") for k in cols])
    return rows_alone_in_group(df, keys).select(*cols).unionByName(firsts)


def executive_summary(df: DataFrame, error: Column | None = None) -> DataFrame:
    """One row: records, labelled errors, error percentage (2 places) and letter grade.

    ``error`` overrides the error predicate, for tables without an upstream label.
    """
    err = is_labelled_error() if error is None else error
    counts = df.agg(
        F.count("claim_id").alias("total_records"), F.count_if(err).alias("total_errors")
    )
    pct = M.ratio_half_up("total_errors", "total_records", places=2)
    return counts.select(
        "total_records",
        "total_errors",
        pct.alias("error_rate_pct"),
        M.quality_grade(pct).alias("data_quality_grade"),
    )


def resubmission_status_changes(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Repeat submissions whose claim status differs from the first submission's.

    The first row of each repeat group is the smallest claim ID (NULL first), ties broken by
    status. Every later row whose status is not the first's (NULL compared as a value) is
    returned with the first's claim ID and status. Only groups of two or more rows are
    examined; their first rows come from a partially aggregated ``min`` per group, joined
    back on the group key and matched on a row ID.
    """
    tagged = rows_in_repeated_groups(with_row_id(df.select(*keys, "claim_id", "claim_status")), keys)
    first = tagged.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.min(F.struct("claim_id", "claim_status", ROW_ID)).alias("_first")
    )
    cond = None
    for k in keys:
        term = tagged[k].eqNullSafe(first[f"_k_{k}"])
        cond = term if cond is None else cond & term
    joined = tagged.join(first, cond, "inner")
    changed = (F.col(ROW_ID) != F.col(f"_first.{ROW_ID}")) & ~F.col("claim_status").eqNullSafe(
        F.col("_first.claim_status")
    )
    return joined.where(changed).select(
        "claim_id", *[k for k in keys], "claim_status",
        F.col("_first.claim_id").alias("first_claim_id"),
        F.col("_first.claim_status").alias("first_claim_status"),
    )
