"""Rule violations across all checks: register, exposure, recall, label agreement, quarantine.

The five row-level rules are plain predicates over one row. The sixth, ``duplicate_claim``,
marks every row of a (member, drug code, dispensing date) group except the first in claim-ID
order; it is computed with :func:`rxclaims.operators.numbering.flag_repeats`, whose shuffles
stay balanced even when one group is very large.

Rows sharing the group's smallest claim ID (repeated rows, same-ID corrections) are
interchangeable for the rule; each report breaks that tie by the columns its output depends
on, which keeps the shuffled sort key narrow where it can: the label for the register, the
paid amount for the exposure summary, and every column for the label cross-count (whether the
first row fails another check matters there) and the quarantine split, whose output is whole
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxclaims.functions import measures as M
from rxclaims.functions.rules import row_check_predicates
from rxclaims.operators.checks import CANONICAL_ORDER
from rxclaims.operators.numbering import ROW_ID, flag_repeats, repeat_rows
from rxclaims.schema import (
    ALL_CHECKS, CHECK_FOR_LABEL, CLAIMS_COLUMNS, DUPLICATE_KEY, MONEY_SUM,
)

FAILED_CHECKS = "failed_checks"


# Tie-break orders among rows that share a repeat group's smallest claim ID.
BY_LABEL = ["claim_id", "data_quality_flag"]
BY_PAID = ["claim_id", "paid_amount"]


def with_check_flags(
    df: DataFrame, duplicates: bool = True, order: Sequence[str] = CANONICAL_ORDER
) -> DataFrame:
    """Add one boolean column per check (named after it) and ``failed_checks``, an array of
    the names of the checks the row fails, in report order. ``order`` ranks the rows of a
    repeat group; the first one is not a repeat."""
    flagged = df
    names = list(row_check_predicates())
    if duplicates:
        order = [c for c in order if c in df.columns]
        flagged = flag_repeats(flagged, DUPLICATE_KEY, order, flag="duplicate_claim").drop(ROW_ID)
        names.append("duplicate_claim")
    flagged = flagged.withColumns(row_check_predicates())
    failed = F.filter(
        F.array(*[F.when(F.col(n), F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    return flagged.withColumn(FAILED_CHECKS, failed)


def _violations(df: DataFrame, columns: Sequence[str], order: Sequence[str], duplicates: bool = True) -> DataFrame:
    """``columns`` and ``check_name``, one row per row and failed check. Repeats are added as rows
    of their own, so nothing is joined back to the claims that pass."""
    flagged = with_check_flags(df, duplicates=False)
    long = flagged.select(*columns, F.explode(FAILED_CHECKS).alias("check_name"))
    if not duplicates:
        return long
    narrow = df.select(*dict.fromkeys([*DUPLICATE_KEY, *order, *columns]))
    return long.union(repeat_rows(narrow, DUPLICATE_KEY, order).select(*columns, F.lit("duplicate_claim")))


def claim_violation_register(df: DataFrame, duplicates: bool = True) -> DataFrame:
    """One row per input row and check it fails: claim, member, check name and label."""
    long = _violations(df, ["claim_id", "member_id", "data_quality_flag"], BY_LABEL, duplicates)
    return long.select("claim_id", "member_id", "check_name", "data_quality_flag")


def _checks_dimension(df: DataFrame) -> DataFrame:
    """The six check names as a small table, so every check reports a row."""
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(ALL_CHECKS)],
                                           "check_name string, _order int")


def violation_exposure_summary(df: DataFrame) -> DataFrame:
    """Per check: violating rows, distinct claims among them and their paid total."""
    long = _violations(df, ["claim_id", "paid_amount"], BY_PAID)
    per_check = long.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("violating_rows"),
        F.count_distinct("claim_id").alias("distinct_claims"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("paid_at_stake"),
    )
    dims = _checks_dimension(df)
    joined = dims.join(F.broadcast(per_check), "check_name", "left")
    return joined.select(
        "check_name",
        F.coalesce("violating_rows", F.lit(0)).cast("long").alias("violating_rows"),
        F.coalesce("distinct_claims", F.lit(0)).cast("long").alias("distinct_claims"),
        F.coalesce("paid_at_stake", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("paid_at_stake"),
    )


def planted_defect_recall(df: DataFrame) -> DataFrame:
    """For each defect label: rows so labelled, how many its rule catches, and the rule's
    hits among rows with any other label. One scan and a global aggregate."""
    preds = row_check_predicates()
    label = F.col("data_quality_flag")
    aggs: list[Column] = []
    for i, (lab, check) in enumerate(CHECK_FOR_LABEL.items()):
        hit = preds[check]
        is_lab = label.eqNullSafe(F.lit(lab))
        aggs += [
            F.count_if(is_lab).alias(f"l{i}"),
            F.count_if(is_lab & hit).alias(f"c{i}"),
            F.count_if(~is_lab & hit).alias(f"o{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(lab).alias("data_quality_flag"),
            F.col(f"l{i}").alias("labelled_rows"),
            F.col(f"c{i}").alias("caught_rows"),
            F.col(f"o{i}").alias("other_flagged_rows"),
        )
        for i, lab in enumerate(CHECK_FOR_LABEL)
    ])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    return long.select(
        "data_quality_flag", "labelled_rows", "caught_rows",
        M.ratio_half_up("caught_rows", "labelled_rows", 2).alias("recall_pct"),
        "other_flagged_rows",
    )


def label_check_confusion(df: DataFrame) -> DataFrame:
    """Rows per (check, label), with 'none' for rows that fail no check.

    Every row is counted by its own fields first. A repeat then counts for ``duplicate_claim``, and
    against 'none' if it had failed nothing else, so only rows of repeated groups are moved.
    """
    label = "data_quality_flag"
    claims = df.select(*CLAIMS_COLUMNS)
    failed, passes = F.col(FAILED_CHECKS), F.size(FAILED_CHECKS) == 0
    counted = with_check_flags(claims, duplicates=False).select(
        F.explode(F.when(passes, F.array(F.lit("none"))).otherwise(failed)).alias("check_name"), label, F.lit(1).alias("change")
    )
    again = F.struct(F.lit("duplicate_claim").alias("check_name"), F.lit(1).alias("change"))
    not_clean = F.struct(F.lit("none").alias("check_name"), F.lit(-1).alias("change"))
    repeats = with_check_flags(repeat_rows(claims, DUPLICATE_KEY, CANONICAL_ORDER), duplicates=False).select(
        F.explode(F.when(passes, F.array(again, not_clean)).otherwise(F.array(again))).alias("moved"), label
    )
    changes = counted.unionByName(repeats.select("moved.check_name", label, "moved.change"))
    return changes.groupBy("check_name", label).agg(F.sum("change").alias("row_count")).where("row_count > 0")


def split_failed_claims(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing, quarantine): rows that fail no check with their 22 columns, and every failing
    row with its 22 columns and the ``failed_checks`` array. Together they are the input."""
    flagged = with_check_flags(df.select(*CLAIMS_COLUMNS))
    passing = flagged.where(F.size(FAILED_CHECKS) == 0).select(*CLAIMS_COLUMNS)
    quarantine = flagged.where(F.size(FAILED_CHECKS) > 0).select(*CLAIMS_COLUMNS, FAILED_CHECKS)
    return passing, quarantine


def passing_claims(df: DataFrame) -> DataFrame:
    """The rows of the claims table that pass every check."""
    return split_failed_claims(df)[0]
