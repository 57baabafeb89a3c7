"""The claims data model: column order, Spark types and the business value domains.

Every claims table handled by this library has these 22 columns in this order. All of them
are nullable, because the completeness checks must be able to see missing values. Money is
``decimal(12,2)`` dollars; dates are calendar dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
#: Exact sums of money: 10 more integer digits than one amount, as Spark's ``sum`` gives.
MONEY_SUM = T.DecimalType(22, 2)

CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("member_dob", T.DateType()),
        T.StructField("member_state", T.StringType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("drug_name", T.StringType()),
        T.StructField("ndc_code", T.StringType()),
        T.StructField("drug_tier", T.StringType()),
        T.StructField("days_supply", T.IntegerType()),
        T.StructField("quantity_dispensed", T.IntegerType()),
        T.StructField("prescriber_npi", T.StringType()),
        T.StructField("pharmacy_id", T.StringType()),
        T.StructField("dispensing_date", T.DateType()),
        T.StructField("claim_submission_date", T.DateType()),
        T.StructField("paid_amount", MONEY),
        T.StructField("copay_amount", MONEY),
        T.StructField("plan_paid_amount", MONEY),
        T.StructField("formulary_status", T.StringType()),
        T.StructField("prior_auth_flag", T.StringType()),
        T.StructField("claim_status", T.StringType()),
        T.StructField("rejection_code", T.StringType()),
        T.StructField("data_quality_flag", T.StringType()),
    ]
)

CLAIMS_COLUMNS: list[str] = [f.name for f in CLAIMS_SCHEMA.fields]

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("drug_index", T.IntegerType()),
        T.StructField("drug_name", T.StringType()),
        T.StructField("ndc_code", T.StringType()),
        T.StructField("drug_tier", T.StringType()),
        T.StructField("low_cost", MONEY),
        T.StructField("high_cost", MONEY),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# A line of the later feed, with the time at which it arrived.
ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

# Group key of a repeat submission: the same member, drug code and dispensing date.
DUPLICATE_KEY = ["member_id", "ndc_code", "dispensing_date"]

# Value domains of a well-formed claim, in business order.
PLAN_TYPES = ["Commercial", "Medicare Part D", "Medicaid"]
PLAN_TYPE_WEIGHTS = [0.55, 0.30, 0.15]
US_STATES = [
    "CA", "TX", "FL", "NY", "PA", "IL", "OH", "GA", "NC", "MI",
    "AZ", "WA", "MA", "VA", "NJ", "CO", "TN", "MO", "IN", "WI",
]
DRUG_TIERS = ["Tier 1", "Tier 2", "Tier 3", "Tier 4", "Specialty"]
FORMULARY_STATUSES = ["On-Formulary", "Off-Formulary"]
CLAIM_STATUSES = ["Paid", "Rejected", "Reversed"]
CLAIM_STATUS_WEIGHTS = [0.82, 0.13, 0.05]
REJECTION_CODES = [
    "NDC_NOT_COVERED", "PA_REQUIRED", "REFILL_TOO_SOON",
    "MEMBER_NOT_ELIGIBLE", "QTY_LIMIT_EXCEEDED", "DUPLICATE_CLAIM",
]
# Upstream defect labels; every other row is labelled CLEAN.
DEFECT_LABELS = [
    "INVALID_NDC", "MISSING_NPI", "DATE_MISMATCH", "COPAY_EXCEEDS_PAID", "FORMULARY_CONFLICT",
]
CLEAN = "CLEAN"
# Replacement drug codes planted by the INVALID_NDC defect.
BAD_NDC_CODES = ["INVALID", "00012-XYZ", "123", "ABCDE12345", "00000000000"]

# Rule checks, in the order reports list them, and the defect label each one mirrors.
ROW_CHECKS = ["ndc_format", "missing_npi", "date_integrity", "copay_logic", "formulary_conflict"]
ALL_CHECKS = [*ROW_CHECKS, "duplicate_claim"]
CHECK_FOR_LABEL = {
    "INVALID_NDC": "ndc_format",
    "MISSING_NPI": "missing_npi",
    "DATE_MISMATCH": "date_integrity",
    "COPAY_EXCEEDS_PAID": "copay_logic",
    "FORMULARY_CONFLICT": "formulary_conflict",
}
