"""All grouped dashboard datasets from one scan and one shuffle.

Refreshing the dashboard one visual at a time scans the claims table once per visual. Here
each row is expanded into one entry per axis it belongs to (its status, its month, its
label, its plan, its tier, its drug, its formulary pair and its day), and a single partially
aggregated ``groupBy(axis, key)`` computes every count and sum at once. The result, the cube,
has one row per distinct axis value, a size set by the value domains rather than by the
number of claims, so every dataset is then a cheap selection from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxclaims.functions import measures as M
from rxclaims.functions.rules import is_flagged
from rxclaims.operators.analytics import month_start
from rxclaims.operators.ranking import top_n_with_ties
from rxclaims.operators.reports import tier_order
from rxclaims.schema import MONEY_SUM

# The key fields of the cube; each axis fills some of them and leaves the rest NULL.
KEY_FIELDS = [
    ("claim_status", T.StringType()),
    ("month_start", T.DateType()),
    ("data_quality_flag", T.StringType()),
    ("plan_type", T.StringType()),
    ("drug_tier", T.StringType()),
    ("drug_name", T.StringType()),
    ("formulary_status", T.StringType()),
    ("prior_auth_flag", T.StringType()),
    ("calendar_date", T.DateType()),
]


def axes() -> dict[str, list[tuple[str, Column]]]:
    """Each axis of the cube and the key fields it fills, with their values for a row."""
    return {
        "status": [("claim_status", F.col("claim_status"))],
        "month": [("month_start", month_start())],
        "error_type": [("data_quality_flag", F.col("data_quality_flag"))],
        "plan": [("plan_type", F.col("plan_type"))],
        "tier": [("drug_tier", F.col("drug_tier"))],
        "drug": [("drug_name", F.col("drug_name"))],
        "formulary": [("formulary_status", F.col("formulary_status")),
                      ("prior_auth_flag", F.col("prior_auth_flag"))],
        "day": [("calendar_date", F.col("dispensing_date"))],
    }


def _entry(axis: str, fields: list[tuple[str, Column]]) -> Column:
    given = dict(fields)
    parts = [F.lit(axis).alias("axis")]
    for name, dtype in KEY_FIELDS:
        parts.append((given[name] if name in given else F.lit(None).cast(dtype)).alias(name))
    entry = F.struct(*parts)
    if axis == "error_type":
        entry = F.when(is_flagged(), entry)
    if axis == "day":
        entry = F.when(F.col("dispensing_date").isNotNull(), entry)
    return entry


def dashboard_cube(claims: DataFrame) -> DataFrame:
    """Rows, claim count, flagged rows and money sums per (axis, key) for every axis."""
    entries = F.array(*[_entry(a, f) for a, f in axes().items()])
    expanded = claims.select(
        F.explode(entries).alias("_e"), "claim_id", "paid_amount", "plan_paid_amount",
        is_flagged().alias("_flagged"),
    ).where(F.col("_e").isNotNull())
    return expanded.groupBy(
        F.col("_e.axis").alias("axis"), *[F.col(f"_e.{n}").alias(n) for n, _ in KEY_FIELDS]
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("claim_id").alias("claim_count"),
        F.count_if("_flagged").alias("flagged"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("total_paid"),
        F.sum("plan_paid_amount").cast(MONEY_SUM).alias("total_plan_paid"),
    )


def _axis(cube: DataFrame, axis: str) -> DataFrame:
    return cube.where(F.col("axis") == axis)


def datasets_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """The grouped dashboard datasets, each a selection from the cube."""
    rate = F.coalesce(F.try_divide(F.col("flagged").cast("double"), F.col("rows").cast("double")),
                      F.lit(0.0))
    drugs = _axis(cube, "drug").select("drug_name", "total_paid")
    ranked = top_n_with_ties(drugs, "total_paid", 10, rank_col="paid_rank")
    days = _axis(cube, "day")
    bounds = days.agg(F.min("calendar_date").alias("_lo"), F.max("calendar_date").alias("_hi"))
    calendar = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("calendar_date")
    )
    daily = days.select(F.col("calendar_date").alias("_day"), "claim_count", "total_paid")
    joined = calendar.join(daily, calendar["calendar_date"] == daily["_day"], "left")
    tooltip_axes = {
        "monthly_trend": ("month", F.date_format("month_start", "yyyy-MM")),
        "error_type": ("error_type", F.col("data_quality_flag")),
        "error_rate_by_plan": ("plan", F.col("plan_type")),
        "volume_by_tier": ("tier", F.col("drug_tier")),
        "top_drugs": ("drug", F.col("drug_name")),
        "formulary": ("formulary", F.concat(
            F.coalesce(F.col("formulary_status"), F.lit("")), F.lit("|"),
            F.coalesce(F.col("prior_auth_flag"), F.lit("")))),
    }
    tooltips = None
    for visual, (axis, text) in tooltip_axes.items():
        part = _axis(cube, axis).select(
            F.lit(visual).alias("visual"), text.alias("axis_value"), "claim_count", "total_paid"
        )
        tooltips = part if tooltips is None else tooltips.unionByName(part)
    # Distinct keys can share a text (a NULL and an empty flag both write as empty), so the
    # tooltip rows are summed once more by their text.
    tooltips = tooltips.groupBy("visual", "axis_value").agg(
        F.sum("claim_count").cast("long").alias("claim_count"),
        F.sum("total_paid").cast(MONEY_SUM).alias("total_paid"),
    )
    return {
        "claims_by_status": _axis(cube, "status").select("claim_status", "claim_count"),
        "monthly_trend": _axis(cube, "month").select("month_start", "claim_count", "total_paid"),
        "error_type_distribution": _axis(cube, "error_type").select("data_quality_flag", "claim_count"),
        "error_rate_by_plan": _axis(cube, "plan").select(
            "plan_type", F.col("rows").alias("total_claims"),
            F.col("flagged").alias("flagged_claims"), rate.alias("error_rate"),
        ),
        "volume_by_tier": _axis(cube, "tier").select(
            "drug_tier", tier_order().alias("tier_order"), "claim_count"
        ),
        "top_drugs_by_paid": ranked,
        "formulary_breakdown": _axis(cube, "formulary").select(
            "formulary_status", "prior_auth_flag", "claim_count"
        ),
        "tooltip_metrics": tooltips,
        "date_dimension": joined.select(
            "calendar_date",
            F.year("calendar_date").alias("claim_year"),
            F.month("calendar_date").alias("claim_month"),
            (F.weekday("calendar_date") + 1).alias("day_of_week"),
            F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"),
            F.coalesce("total_paid", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_paid"),
        ),
    }


def kpi_from_measures(claims: DataFrame) -> DataFrame:
    """The KPI cards (they need an exact distinct count, so they are not taken from the cube)."""
    cards = claims.agg(
        M.total_claims().alias("total_claims"),
        M.total_members().alias("total_members"),
        M.total_paid().alias("total_paid"),
        M.total_plan_paid().alias("total_plan_paid"),
        M.error_rate().alias("error_rate"),
    )
    return cards.withColumn("error_rate_band", M.error_rate_band("error_rate"))
