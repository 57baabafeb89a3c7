"""Reproducible synthetic claims and labelled defects, generated in parallel by Spark.

Every random choice is a uniform draw ``u`` in [0, 1) computed from a hash of the seed, the
row's key and a per-column salt (:func:`uniform`). No random state is shared between rows, so
the same parameters give the same rows on any cluster and under any partitioning, and a lost
task recomputes exactly the rows it had.

:func:`generate_claims` builds ``n`` clean claims from ``spark.range``; the 30-row drug
catalog is broadcast. :func:`inject_defects` plants labelled defects in exactly
``round_half_even(n * rate)`` rows: the rows with the smallest hash of (seed, claim ID). That
cut-off is found in one pass over the claim IDs (:func:`kth_smallest`), never by sorting the table
or sending it through one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.schema import (
    BAD_NDC_CODES, CLAIM_STATUS_WEIGHTS, CLAIM_STATUSES, CLAIMS_COLUMNS, CLEAN, DEFECT_LABELS,
    MONEY, PLAN_TYPE_WEIGHTS, PLAN_TYPES, REJECTION_CODES, US_STATES,
)

# Date ranges of a generated claim; each upper bound is excluded.
DOB_START, DOB_END = dt.date(1935, 1, 1), dt.date(2006, 12, 31)
DISPENSE_START, DISPENSE_END = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
MAX_SUBMISSION_DELAY_DAYS = 3
DAYS_SUPPLY = [30, 60, 90]
QUANTITY_MULTIPLIERS = [1, 2, 3]
QUANTITY_DIVISORS = [1, 1, 2]
PLAN_SHARE_LOW, PLAN_SHARE_HIGH = 0.65, 0.92
OFF_FORMULARY_RATE = 0.18
PRIOR_AUTH_RATE_HIGH_TIER, PRIOR_AUTH_RATE_OTHER = 0.73, 0.10
HIGH_TIERS = ["Tier 4", "Specialty"]
MEMBER_BASE = 100000
PHARMACY_LOW, PHARMACY_HIGH = 1000, 9999  # pharmacy numbers PH1000..PH9998
DEFAULT_MEMBER_SHARE = 0.65

_U_BITS = 53


def uniform(seed: int, key: Column, salt: str) -> Column:
    """A uniform draw in [0, 1) from the hash of (seed, key, salt)."""
    h = F.xxhash64(F.lit(seed), key, F.lit(salt))
    return h.bitwiseAND(F.lit((1 << _U_BITS) - 1)).cast("double") / F.lit(float(1 << _U_BITS))


def uniform_int(u: Column, low: int, high: int) -> Column:
    """An integer in [low, high) from a uniform draw."""
    return (F.lit(low) + F.floor(u * F.lit(high - low))).cast("int")


def weighted_choice(u: Column, values: Sequence, weights: Sequence[float] | None = None) -> Column:
    """A categorical draw: the value whose cumulative-weight slot holds ``u``."""
    if weights is None:
        return F.element_at(F.array(*[F.lit(v) for v in values]), uniform_int(u, 0, len(values)) + 1)
    total = float(sum(weights))
    expr, acc = None, 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        acc += weight / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def _days_after(start: dt.date, u: Column, span: int) -> Column:
    return F.date_add(F.lit(start), F.floor(u * F.lit(span)).cast("int"))


def _cents(c: Column) -> Column:
    """A whole number of cents as a money amount."""
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def default_members(n: int) -> int:
    """Default member count: 65% of the claims, rounded half to even."""
    return int(Decimal(n * DEFAULT_MEMBER_SHARE).quantize(Decimal(1), ROUND_HALF_EVEN))


def assign_identifiers(rows: DataFrame, n: int, n_members: int, seed: int) -> DataFrame:
    """Claim ID (zero-padded row number), member, prescriber and pharmacy IDs.

    The claim ID is padded to the width of ``n``, so string order equals number order.
    """
    key, width = F.col("id"), len(str(max(n, 1)))

    def npi_half(salt: str) -> Column:
        return F.lpad(uniform_int(uniform(seed, key, salt), 0, 100000).cast("string"), 5, "0")

    return rows.withColumns({
        "claim_id": F.concat(F.lit("CLM"), F.lpad(key.cast("string"), width, "0")),
        "member_id": F.concat(F.lit("M"), (F.lit(MEMBER_BASE) + uniform_int(
            uniform(seed, key, "member"), 1, n_members + 1)).cast("string")),
        "prescriber_npi": F.concat(npi_half("npi_hi"), npi_half("npi_lo")),
        "pharmacy_id": F.concat(F.lit("PH"), uniform_int(
            uniform(seed, key, "pharmacy"), PHARMACY_LOW, PHARMACY_HIGH).cast("string")),
    })


def assign_member_profile(rows: DataFrame, seed: int) -> DataFrame:
    """Birth date, state and plan, drawn for each claim."""
    key = F.col("id")
    return rows.withColumns({
        "member_dob": _days_after(DOB_START, uniform(seed, key, "dob"), (DOB_END - DOB_START).days),
        "member_state": weighted_choice(uniform(seed, key, "state"), US_STATES),
        "plan_type": weighted_choice(uniform(seed, key, "plan"), PLAN_TYPES, PLAN_TYPE_WEIGHTS),
    })


def assign_drugs(rows: DataFrame, catalog: DataFrame, n_drugs: int, seed: int) -> DataFrame:
    """A uniform catalog drug per claim, bringing its name, code, tier and cost range.

    Spark broadcasts the catalog if it is small enough.
    """
    picked = rows.withColumn("_drug", uniform_int(uniform(seed, F.col("id"), "drug"), 0, n_drugs))
    drugs = catalog.select(
        F.col("drug_index").alias("_drug"), "drug_name", "ndc_code", "drug_tier",
        (F.col("low_cost") * 100).cast("long").alias("_low"),
        (F.col("high_cost") * 100).cast("long").alias("_high"),
    )
    return picked.join(drugs, "_drug").drop("_drug")


def assign_dates(rows: DataFrame, seed: int) -> DataFrame:
    """Dispensing date in the year, and submission 0 to 3 days later."""
    key = F.col("id")
    dispensed = _days_after(DISPENSE_START, uniform(seed, key, "dispensed"),
                            (DISPENSE_END - DISPENSE_START).days)
    delay = uniform_int(uniform(seed, key, "delay"), 0, MAX_SUBMISSION_DELAY_DAYS + 1)
    return rows.withColumn("dispensing_date", dispensed).withColumn(
        "claim_submission_date", F.date_add("dispensing_date", delay)
    )


def assign_quantity(rows: DataFrame, seed: int) -> DataFrame:
    """Days of supply, and quantity ``max(days, floor(days * m / d))``."""
    key = F.col("id")
    days = weighted_choice(uniform(seed, key, "days"), DAYS_SUPPLY)
    mult = weighted_choice(uniform(seed, key, "qty_mult"), QUANTITY_MULTIPLIERS)
    div = weighted_choice(uniform(seed, key, "qty_div"), QUANTITY_DIVISORS)
    with_days = rows.withColumn("days_supply", days.cast("int"))
    quantity = F.greatest(F.col("days_supply"), F.floor(F.col("days_supply") * mult / div).cast("int"))
    return with_days.withColumn("quantity_dispensed", quantity.cast("int"))


def assign_costs(rows: DataFrame, seed: int) -> DataFrame:
    """Base cost in the drug's range; the plan pays 65% to 92% and the copay the rest.

    Computed in whole cents, so paid equals plan paid plus copay exactly.
    """
    key = F.col("id")
    base = F.col("_low") + F.floor(uniform(seed, key, "cost") * (F.col("_high") - F.col("_low") + 1))
    share = F.lit(PLAN_SHARE_LOW) + uniform(seed, key, "share") * F.lit(PLAN_SHARE_HIGH - PLAN_SHARE_LOW)
    with_base = rows.withColumn("_base", base.cast("long"))
    plan = F.floor(F.col("_base") * share + F.lit(0.5)).cast("long")
    return with_base.withColumn("_plan", plan).withColumns({
        "paid_amount": _cents(F.col("_base")),
        "copay_amount": _cents(F.col("_base") - F.col("_plan")),
        "plan_paid_amount": _cents(F.col("_plan")),
    }).drop("_base", "_plan", "_low", "_high")


def assign_adjudication(rows: DataFrame, seed: int) -> DataFrame:
    """Formulary status, prior authorization (more often for high tiers), claim status and a
    rejection code on rejected claims only."""
    key = F.col("id")
    pa_rate = F.when(F.col("drug_tier").isin(HIGH_TIERS), F.lit(PRIOR_AUTH_RATE_HIGH_TIER)) \
        .otherwise(F.lit(PRIOR_AUTH_RATE_OTHER))
    status = weighted_choice(uniform(seed, key, "status"), CLAIM_STATUSES, CLAIM_STATUS_WEIGHTS)
    with_status = rows.withColumn("claim_status", status)
    return with_status.withColumns({
        "formulary_status": F.when(uniform(seed, key, "formulary") < F.lit(OFF_FORMULARY_RATE),
                                   F.lit("Off-Formulary")).otherwise(F.lit("On-Formulary")),
        "prior_auth_flag": F.when(uniform(seed, key, "prior_auth") < pa_rate, F.lit("Y"))
        .otherwise(F.lit("N")),
        "rejection_code": F.when(F.col("claim_status") == "Rejected",
                                 weighted_choice(uniform(seed, key, "rejection"), REJECTION_CODES)),
        "data_quality_flag": F.lit(CLEAN),
    })


def generate_claims(
    spark: SparkSession,
    catalog: DataFrame,
    n: int = 400,
    seed: int = 42,
    n_members: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic claims with the 22 claims columns, every row labelled CLEAN."""
    members = default_members(n) if n_members is None else n_members
    n_drugs = catalog.count()
    if n_drugs == 0:
        raise ValueError("the drug catalog holds no drugs")
    parts = partitions or max(spark.sparkContext.defaultParallelism, n // 2_000_000 + 1)
    rows = spark.range(1, n + 1, numPartitions=parts)
    rows = assign_identifiers(rows, n, members, seed)
    rows = assign_member_profile(rows, seed)
    rows = assign_drugs(rows, catalog, n_drugs, seed)
    rows = assign_dates(rows, seed)
    rows = assign_quantity(rows, seed)
    rows = assign_costs(rows, seed)
    rows = assign_adjudication(rows, seed)
    return rows.select(*CLAIMS_COLUMNS)


# --- exact-size sampling -----------------------------------------------------------------

_HASH_BITS = 63


def sample_hash(seed: int, key: Column, salt: str = "sample") -> Column:
    """A non-negative 63-bit hash of (seed, key, salt) used to rank rows for sampling."""
    return F.xxhash64(F.lit(seed), key, F.lit(salt)).bitwiseAND(F.lit((1 << _HASH_BITS) - 1))


def kth_smallest(df: DataFrame, hash_col: str, key: str, k: int, n: int) -> tuple[int, str]:
    """The (hash, key) of row ``k`` of ``n`` in that order.

    Hashes are spread evenly, so the one wanted lies within a few standard deviations of k / n. One
    pass counts the rows below that range and collects those inside, some multiple of the square root
    of ``n``. Should the row lie outside after all, a wider range is searched.
    """
    share, width = k / n, 6 * (k / n * (1 - k / n) / n) ** 0.5 + 1 / n
    while True:
        low, high = (min((1 << _HASH_BITS) - 1, int(max(0.0, edge) * (1 << _HASH_BITS))) for edge in (share - width, share + width))
        inside = F.col(hash_col) >= low
        found = df.where(F.col(hash_col) <= high).groupBy(F.when(inside, F.col(hash_col)).alias("h"), F.when(inside, F.col(key)).alias("k")).count().collect()
        below = sum(r["count"] for r in found if r["h"] is None)
        near = sorted((r["h"], r["k"]) for r in found if r["h"] is not None)
        if below < k <= below + len(near):
            return near[k - below - 1]
        width *= 8


def round_half_even(x: float) -> int:
    """``x`` rounded to an integer, ties to even."""
    return int(Decimal(repr(x)).quantize(Decimal(1), ROUND_HALF_EVEN))


def choose_exactly(df: DataFrame, k: int, seed: int, key: str = "claim_id") -> DataFrame:
    """Add boolean ``_chosen``: true on exactly ``k`` rows (or all, if fewer), those with the
    smallest (hash, key). Keys must be unique."""
    n = df.count()
    if k <= 0 or k >= n:
        return df.withColumn("_chosen", F.lit(k > 0))
    own = sample_hash(seed, F.col(key))
    last, last_key = kth_smallest(df.select(key, own.alias("_h")), "_h", key, k, n)
    return df.withColumn("_chosen", (own < last) | ((own == last) & (F.col(key) <= last_key)))


# --- defects -----------------------------------------------------------------------------

def inject_invalid_ndc(df: DataFrame, where: Column, seed: int, key: str = "claim_id") -> DataFrame:
    """Replace the drug code of the ``where`` rows with one of the planted bad codes."""
    bad = weighted_choice(uniform(seed, F.col(key), "bad_ndc"), BAD_NDC_CODES)
    return df.withColumn("ndc_code", F.when(where, bad).otherwise(F.col("ndc_code")))


def inject_missing_npi(df: DataFrame, where: Column) -> DataFrame:
    """Blank the prescriber ID of the ``where`` rows."""
    return df.withColumn("prescriber_npi", F.when(where, F.lit("")).otherwise(F.col("prescriber_npi")))


def inject_date_mismatch(df: DataFrame, where: Column, seed: int, key: str = "claim_id") -> DataFrame:
    """Move the submission of the ``where`` rows to 1 to 9 days before dispensing."""
    early = F.date_sub("dispensing_date", uniform_int(uniform(seed, F.col(key), "early"), 1, 10))
    return df.withColumn(
        "claim_submission_date", F.when(where, early).otherwise(F.col("claim_submission_date"))
    )


def inject_copay_excess(df: DataFrame, where: Column, seed: int, key: str = "claim_id") -> DataFrame:
    """Set the copay of the ``where`` rows to the paid amount plus 5.00 to 50.00; the other
    amounts stay, so they no longer add up."""
    cents = uniform_int(uniform(seed, F.col(key), "copay_excess"), 500, 5001)
    inflated = (F.col("paid_amount") + cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
    return df.withColumn("copay_amount", F.when(where, inflated).otherwise(F.col("copay_amount")))


def inject_formulary_conflict(df: DataFrame, where: Column) -> DataFrame:
    """Make the ``where`` rows off-formulary, paid and without prior authorization."""
    return df.withColumns({
        "formulary_status": F.when(where, F.lit("Off-Formulary")).otherwise(F.col("formulary_status")),
        "prior_auth_flag": F.when(where, F.lit("N")).otherwise(F.col("prior_auth_flag")),
        "claim_status": F.when(where, F.lit("Paid")).otherwise(F.col("claim_status")),
        "rejection_code": F.when(where, F.lit(None).cast("string")).otherwise(F.col("rejection_code")),
    })


def inject_defects(
    df: DataFrame, rate: float = 0.15, seed: int = 42, weights: Sequence[float] | None = None,
    key: str = "claim_id",
) -> DataFrame:
    """Plant labelled defects in exactly ``round_half_even(n * rate)`` distinct rows.

    Each chosen row gets one defect type, drawn independently (equal weights by default), and
    its label. Other rows and columns are unchanged. ``key`` must identify rows uniquely.
    """
    n = df.count()
    k = round_half_even(n * rate)
    marked = choose_exactly(df, k, seed, key)
    defect = weighted_choice(uniform(seed, F.col(key), "defect_type"), DEFECT_LABELS,
                             weights or [1.0] * len(DEFECT_LABELS))
    marked = marked.withColumn("_defect", F.when(F.col("_chosen"), defect))
    d = F.col("_defect")
    out = inject_invalid_ndc(marked, d == "INVALID_NDC", seed, key)
    out = inject_missing_npi(out, d == "MISSING_NPI")
    out = inject_date_mismatch(out, d == "DATE_MISMATCH", seed, key)
    out = inject_copay_excess(out, d == "COPAY_EXCEEDS_PAID", seed, key)
    out = inject_formulary_conflict(out, d == "FORMULARY_CONFLICT")
    out = out.withColumn("data_quality_flag", F.coalesce(d, F.col("data_quality_flag")))
    return out.select(*CLAIMS_COLUMNS)
