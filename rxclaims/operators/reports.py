"""Datasets behind the three-page claims dashboard, and the report measures as tables.

Each visual of the dashboard is the Spark query that yields its data: a filter for the shared
plan-type slicer, a ``groupBy`` for the visual's axis and the report measures as aggregates.
Every dataset function accepts ``plan_types``; a non-empty selection keeps only claims whose
plan type equals one of the values exactly, an empty one keeps every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxclaims.functions import measures as M
from rxclaims.functions.rules import is_flagged
from rxclaims.operators.analytics import month_start
from rxclaims.operators.ranking import top_n_with_ties
from rxclaims.schema import DRUG_TIERS, MONEY_SUM

FLAGGED_RECORD_COLUMNS = [
    "claim_id", "member_id", "plan_type", "drug_name", "data_quality_flag",
    "dispensing_date", "paid_amount", "copay_amount",
]


def slice_by_plan(df: DataFrame, plan_types: Sequence[str] | None = None) -> DataFrame:
    """The plan-type slicer: rows whose plan type is one of ``plan_types``; none keeps all."""
    if not plan_types:
        return df
    return df.where(F.col("plan_type").isin(list(plan_types)))


def _kpi_aggs() -> list[Column]:
    return [
        M.total_claims().alias("total_claims"),
        M.total_members().alias("total_members"),
        M.total_paid().alias("total_paid"),
        M.total_plan_paid().alias("total_plan_paid"),
        M.error_rate().alias("error_rate"),
    ]


def kpi_cards(df: DataFrame, plan_types: Sequence[str] | None = None) -> DataFrame:
    """One row for the KPI cards: claims, members, paid, plan paid, error rate and band."""
    cards = slice_by_plan(df, plan_types).agg(*_kpi_aggs())
    return cards.withColumn("error_rate_band", M.error_rate_band("error_rate"))


def kpi_cards_by_plan(df: DataFrame) -> DataFrame:
    """The KPI card values under every single-plan slicer choice at once."""
    cards = df.groupBy("plan_type").agg(*_kpi_aggs())
    return cards.withColumn("error_rate_band", M.error_rate_band("error_rate"))


def claims_by_status(df: DataFrame, plan_types: Sequence[str] | None = None) -> DataFrame:
    """Donut dataset: claim count per claim status."""
    return (
        slice_by_plan(df, plan_types)
        .groupBy("claim_status")
        .agg(M.claim_count().alias("claim_count"))
    )


def monthly_trend(
    df: DataFrame, plan_types: Sequence[str] | None = None, ordered: bool = True
) -> DataFrame:
    """Trend-line dataset: claim count and total paid per dispensing month."""
    out = (
        slice_by_plan(df, plan_types)
        .groupBy(month_start().alias("month_start"))
        .agg(M.claim_count().alias("claim_count"), M.total_paid().alias("total_paid"))
    )
    return out.orderBy(F.col("month_start").asc_nulls_first()) if ordered else out


def monthly_trend_by_plan(df: DataFrame) -> DataFrame:
    """Monthly claim count and paid total for each plan type."""
    return df.groupBy("plan_type", month_start().alias("month_start")).agg(
        M.claim_count().alias("claim_count"), M.total_paid().alias("total_paid")
    )


def flagged_records(df: DataFrame, plan_types: Sequence[str] | None = None) -> DataFrame:
    """Audit-page triage table: every row whose label is not exactly CLEAN."""
    return slice_by_plan(df, plan_types).where(is_flagged()).select(*FLAGGED_RECORD_COLUMNS)


def drill_through_status(
    df: DataFrame, status: str, plan_types: Sequence[str] | None = None
) -> DataFrame:
    """Flagged records limited to one claim status, keeping the plan selection."""
    return flagged_records(df.where(F.col("claim_status") == status), plan_types)


def error_type_distribution(
    df: DataFrame, plan_types: Sequence[str] | None = None, ordered: bool = True
) -> DataFrame:
    """Bar dataset: claim count per defect label other than CLEAN, largest first."""
    out = (
        slice_by_plan(df, plan_types)
        .where(is_flagged())
        .groupBy("data_quality_flag")
        .agg(M.claim_count().alias("claim_count"))
    )
    if ordered:
        out = out.orderBy(F.col("claim_count").desc(), F.col("data_quality_flag").asc_nulls_first())
    return out


def error_type_distribution_by_plan(df: DataFrame) -> DataFrame:
    """Defect-label counts (CLEAN left out) within each plan type."""
    return (
        df.where(is_flagged())
        .groupBy("plan_type", "data_quality_flag")
        .agg(M.claim_count().alias("claim_count"))
    )


def error_rate_by_plan(df: DataFrame, plan_types: Sequence[str] | None = None) -> DataFrame:
    """Bar dataset: rows, flagged rows and unrounded error rate per plan type."""
    return slice_by_plan(df, plan_types).groupBy("plan_type").agg(
        M.total_claims().alias("total_claims"),
        M.flagged_claims_count().alias("flagged_claims"),
        M.error_rate().alias("error_rate"),
    )


def tier_order(col: str = "drug_tier") -> Column:
    """Business order of the drug tiers: Tier 1 to Tier 4, then Specialty, then anything else."""
    expr = None
    for i, tier in enumerate(DRUG_TIERS, start=1):
        cond = F.col(col) == F.lit(tier)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(DRUG_TIERS) + 1))


def volume_by_tier(
    df: DataFrame, plan_types: Sequence[str] | None = None, ordered: bool = True
) -> DataFrame:
    """Bar dataset: claim count per drug tier, in business tier order."""
    out = (
        slice_by_plan(df, plan_types)
        .groupBy("drug_tier")
        .agg(M.claim_count().alias("claim_count"))
        .select("drug_tier", tier_order().alias("tier_order"), "claim_count")
    )
    return out.orderBy("tier_order", F.col("drug_tier").asc_nulls_first()) if ordered else out


def _paid_by_drug(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by, "drug_name").agg(M.total_paid().alias("total_paid"))


def top_drugs_by_paid(
    df: DataFrame,
    n: int = 10,
    with_ties: bool = True,
    plan_types: Sequence[str] | None = None,
    ordered: bool = True,
) -> DataFrame:
    """The top ``n`` drugs by total paid, largest first; NULL totals rank last.

    With ties (the default) every drug whose rank is at most ``n`` is kept, so more than ``n``
    rows can return; ``paid_rank`` is 1 plus the number of drugs with a larger total. Without
    ties exactly the first ``n`` are kept, ties broken by drug name, numbered ``position``.
    Both plans are distributed: the tied cut ranks distinct totals (see
    :func:`top_n_with_ties`) and the exact cut limits each partition before one task numbers
    the ``n`` survivors.
    """
    grouped = _paid_by_drug(slice_by_plan(df, plan_types))
    if with_ties:
        out = top_n_with_ties(grouped, "total_paid", n, rank_col="paid_rank")
        out = out.select("drug_name", "total_paid", "paid_rank")
        if ordered:
            out = out.orderBy("paid_rank", F.col("drug_name").asc_nulls_last())
        return out
    order = [F.col("total_paid").desc_nulls_last(), F.col("drug_name").asc_nulls_last()]
    top = grouped.orderBy(*order).limit(n)
    out = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out.orderBy("position") if ordered else out


def top_drugs_by_paid_per_plan(df: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` drugs by total paid within each plan type, keeping ties.

    Ranked per plan on salted distinct totals, so a plan with most of the drugs is not ranked
    in one task.
    """
    grouped = _paid_by_drug(df, by=("plan_type",))
    out = top_n_with_ties(grouped, "total_paid", n, by=("plan_type",), rank_col="paid_rank")
    return out.select("plan_type", "drug_name", "total_paid", "paid_rank")


def formulary_breakdown(df: DataFrame, plan_types: Sequence[str] | None = None) -> DataFrame:
    """Stacked-bar dataset: claim count per formulary status and prior-authorization flag."""
    return (
        slice_by_plan(df, plan_types)
        .groupBy("formulary_status", "prior_auth_flag")
        .agg(M.claim_count().alias("claim_count"))
    )


def tooltip_axes() -> list[tuple[str, Column]]:
    """Each bar or line visual and the text of its axis value for a row (NULL when unset)."""
    formulary = F.concat(
        F.coalesce(F.col("formulary_status"), F.lit("")), F.lit("|"),
        F.coalesce(F.col("prior_auth_flag"), F.lit("")),
    )
    return [
        ("monthly_trend", F.date_format("dispensing_date", "yyyy-MM")),
        ("error_type", F.col("data_quality_flag")),
        ("error_rate_by_plan", F.col("plan_type")),
        ("volume_by_tier", F.col("drug_tier")),
        ("top_drugs", F.col("drug_name")),
        ("formulary", formulary),
    ]


def tooltip_metrics(df: DataFrame, plan_types: Sequence[str] | None = None) -> DataFrame:
    """Claim count and paid total behind every axis value of every bar and line visual.

    One scan: each row is expanded to one (visual, axis value) entry per visual, and a single
    partially aggregated ``groupBy`` counts them all.
    """
    entries = []
    for visual, axis in tooltip_axes():
        entry = F.struct(F.lit(visual).alias("visual"), axis.alias("axis_value"))
        if visual == "error_type":
            entry = F.when(is_flagged(), entry)
        entries.append(entry)
    expanded = slice_by_plan(df, plan_types).select(
        F.explode(F.array(*entries)).alias("_e"), "claim_id", "paid_amount"
    ).where(F.col("_e").isNotNull())
    return expanded.groupBy(
        F.col("_e.visual").alias("visual"), F.col("_e.axis_value").alias("axis_value")
    ).agg(M.claim_count().alias("claim_count"), M.total_paid().alias("total_paid"))


def date_dimension(
    df: DataFrame, date_col: str = "dispensing_date", plan_types: Sequence[str] | None = None
) -> DataFrame:
    """One calendar row per day from the first to the last dispensing date, with activity.

    The calendar's size is the span of days, not the number of claims; daily totals are a
    partially aggregated ``groupBy`` joined to it, and days without claims show 0.
    """
    claims = slice_by_plan(df, plan_types).where(F.col(date_col).isNotNull())
    bounds = claims.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    calendar = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("calendar_date")
    )
    daily = claims.groupBy(F.col(date_col).alias("_day")).agg(
        M.claim_count().alias("_count"), M.total_paid().alias("_paid")
    )
    joined = calendar.join(daily, calendar["calendar_date"] == daily["_day"], "left")
    return joined.select(
        "calendar_date",
        F.year("calendar_date").alias("claim_year"),
        F.month("calendar_date").alias("claim_month"),
        (F.weekday("calendar_date") + 1).alias("day_of_week"),
        F.coalesce("_count", F.lit(0)).cast("long").alias("claim_count"),
        F.coalesce("_paid", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_paid"),
    )


# --- the report measures, each as a one-row table --------------------------------------


def claim_error_flag(df: DataFrame) -> DataFrame:
    """Per-row 1/0 error indicator from the label: the calculated column behind the measures."""
    return df.select("claim_id", "data_quality_flag", M.is_error().alias("is_error"))


def measure_table(df: DataFrame, name: str, measure: Column) -> DataFrame:
    """One row holding one measure over the whole table."""
    return df.agg(measure.alias(name))


def error_rate_with_band(df: DataFrame) -> DataFrame:
    """One row: the unrounded error rate and its traffic-light band."""
    return df.agg(M.error_rate().alias("error_rate")).withColumn(
        "error_rate_band", M.error_rate_band("error_rate")
    )


def formatted_kpi_values(df: DataFrame) -> DataFrame:
    """Display strings: error rate as a one-place percentage, money as two-place currency."""
    sums = df.agg(
        M.total_claims().alias("_n"),
        M.flagged_claims_count().alias("_flagged"),
        F.sum("paid_amount").alias("_paid"),
        F.sum("plan_paid_amount").alias("_plan_paid"),
    )
    zero = F.lit(0).cast("decimal(4,1)")
    rate = F.coalesce(M.ratio_half_up("_flagged", "_n", places=1, precision=4), zero)
    avg = F.coalesce(M.quotient_half_away("_paid", "_n", 2, precision=24), F.lit(0).cast("decimal(24,2)"))
    plan = F.coalesce(F.col("_plan_paid"), F.lit(0).cast(MONEY_SUM))
    return sums.select(
        M.format_percent(rate).alias("error_rate_text"),
        M.format_currency(avg).alias("avg_paid_text"),
        M.format_currency(plan).alias("total_plan_paid_text"),
    )


def measures_by_group(df: DataFrame) -> DataFrame:
    """The report measures per plan type and dispensing month, as a sliced visual shows them."""
    return M.evaluate_measures(
        df, M.report_measures(), by=["plan_type", month_start().alias("month_start")]
    )
