"""Every query of the library as a function of (spark, base_dir) over a folder of tables.

``base_dir`` holds the tables as ``<name>.parquet`` (see :mod:`rxclaims.sources.tables`). Each
function reads what it needs with the declared schema and returns a lazy ``DataFrame``; no
function collects rows. These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxclaims.functions import measures as M
from rxclaims.operators import analytics as A
from rxclaims.operators import approx as X
from rxclaims.operators import checks as C
from rxclaims.operators import error_shifts
from rxclaims.operators import fills
from rxclaims.operators import label_model as L
from rxclaims.operators import likely_repeats, member_counts, outcomes, paid_quantiles
from rxclaims.operators import reports as R
from rxclaims.operators import standardize as Z
from rxclaims.operators import therapy
from rxclaims.operators import violations as V
from rxclaims.plans import csv_exchange as X_csv
from rxclaims.plans import suites as S
from rxclaims.session import fresh_folder
from rxclaims.sources.tables import (
    read_arrivals, read_catalog, read_claims, read_csv_lines, stream_arrivals,
)
from rxclaims.streaming import header_alarms, pending

# Selections used by the example slicer and drill-through queries.
EXAMPLE_PLAN_SELECTION = ["Medicare Part D", "Medicaid"]
EXAMPLE_DRILL_STATUS = "Rejected"


def _claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_claims(spark, base_dir)


# --- validation checks -------------------------------------------------------------------

def record_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row audit: records, distinct members, dispensing and submission date ranges."""
    return C.record_count_audit(_claims(spark, base_dir))


def completeness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing-value counts of the twelve required fields."""
    return C.completeness_check(_claims(spark, base_dir))


def ndc_format_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims whose drug code is not eleven ASCII digits, with the failing reason."""
    return C.ndc_format_validation(_claims(spark, base_dir))


def ndc_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per drug-code status, valid codes included."""
    return C.ndc_status_counts(_claims(spark, base_dir))


def date_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims submitted before they were dispensed."""
    return C.date_integrity_check(_claims(spark, base_dir))


def copay_logic_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims whose copay exceeds the paid amount."""
    return C.copay_logic_check(_claims(spark, base_dir))


def formulary_conflict_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Off-formulary claims paid without prior authorization."""
    return C.formulary_conflict_check(_claims(spark, base_dir))


def duplicate_claim_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second and later claims per member, drug code and dispensing date."""
    return C.duplicate_claim_detection(_claims(spark, base_dir))


def duplicate_claim_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of repeat submissions with their size and paid total."""
    return C.duplicate_claim_groups(_claims(spark, base_dir))


def first_occurrence_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """One claim per member, drug code and dispensing date: the first by claim ID."""
    return C.first_occurrence_claims(_claims(spark, base_dir))


def resubmission_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeat submissions whose status differs from the first submission's."""
    return C.resubmission_status_changes(_claims(spark, base_dir))


def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, labelled errors, error percentage and the letter grade."""
    return C.executive_summary(_claims(spark, base_dir))


# --- analytical summaries ----------------------------------------------------------------

def rejection_code_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each rejection code among rejected claims."""
    return A.rejection_code_distribution(_claims(spark, base_dir))


def rejection_code_distribution_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejection-code counts and shares within each plan type."""
    return A.rejection_code_distribution_by_plan(_claims(spark, base_dir))


def drug_tier_spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count, total and average paid per drug tier."""
    return A.drug_tier_spend_summary(_claims(spark, base_dir))


def tier_spend_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count, total and average paid per plan type and drug tier."""
    return A.tier_spend_by_plan(_claims(spark, base_dir))


def monthly_volume_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count and total paid per dispensing year and month."""
    return A.monthly_volume_trend(_claims(spark, base_dir))


def quality_flag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per defect label with the flagged share."""
    return A.quality_flag_summary(_claims(spark, base_dir))


def defect_share_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each defect label's share of all claims."""
    return A.defect_share_by_type(_claims(spark, base_dir))


def tier_spend_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tier's share of volume beside its share of plan-paid dollars."""
    return A.tier_spend_concentration(_claims(spark, base_dir))


def quality_grade_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The executive grade per plan type."""
    return A.quality_grade_by_plan(_claims(spark, base_dir))


def quality_grade_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The executive grade per dispensing month."""
    return A.quality_grade_by_month(_claims(spark, base_dir))


def pharmacy_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade and paid total of every pharmacy."""
    return A.pharmacy_quality_scorecard(_claims(spark, base_dir))


def formulary_conflict_exposure_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Improper-payment exposure from formulary conflicts per plan type."""
    return A.formulary_conflict_exposure_by_plan(_claims(spark, base_dir))


def late_submission_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late submissions (over 30 days) per pharmacy and dispensing month."""
    return A.late_submission_report(_claims(spark, base_dir))


def member_profile_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members whose birth date, state or plan differ across their claims."""
    return A.member_profile_conflicts(_claims(spark, base_dir))


# --- violations across checks ------------------------------------------------------------

def claim_violation_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per claim row and failed check."""
    return V.claim_violation_register(_claims(spark, base_dir))


def violation_exposure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct claims and paid dollars per check."""
    return V.violation_exposure_summary(_claims(spark, base_dir))


def planted_defect_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows with each defect label the matching rule catches."""
    return V.planted_defect_recall(_claims(spark, base_dir))


def label_check_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (check, label), showing where labels and rules disagree."""
    return V.label_check_confusion(_claims(spark, base_dir))


def quarantine_failed_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean and quarantine tables to a fresh folder; the rows that pass every check."""
    run = S.split_and_write_quarantine(spark, _claims(spark, base_dir), fresh_folder(spark, "quarantine"))
    return run.headline


# --- report measures ---------------------------------------------------------------------

def claim_error_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-row 1/0 error indicator."""
    return R.claim_error_flag(_claims(spark, base_dir))


def total_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of claim rows."""
    return R.measure_table(_claims(spark, base_dir), "total_claims", M.total_claims())


def flagged_claims_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose label is not CLEAN."""
    return R.measure_table(
        _claims(spark, base_dir), "flagged_claims_count", M.flagged_claims_count()
    )


def error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged rows as a fraction of all rows."""
    return R.measure_table(_claims(spark, base_dir), "error_rate", M.error_rate())


def avg_paid_per_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total paid over all rows."""
    return R.measure_table(_claims(spark, base_dir), "avg_paid_per_claim", M.avg_paid_per_claim())


def total_plan_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the plan's share."""
    return R.measure_table(_claims(spark, base_dir), "total_plan_paid", M.total_plan_paid())


def total_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct members."""
    return R.measure_table(_claims(spark, base_dir), "total_members", M.total_members())


def total_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the paid amount."""
    return R.measure_table(_claims(spark, base_dir), "total_paid", M.total_paid())


def error_rate_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """The error rate and its traffic-light band."""
    return R.error_rate_with_band(_claims(spark, base_dir))


def formatted_kpi_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display strings for the error rate, average paid and plan-paid total."""
    return R.formatted_kpi_values(_claims(spark, base_dir))


def measures_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report measures per plan type and dispensing month."""
    return R.measures_by_group(_claims(spark, base_dir))


def approx_distinct_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct members (HyperLogLog++, well within 5%)."""
    return X.approx_distinct_members(_claims(spark, base_dir))


def approx_distinct_members_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct members per dispensing month."""
    return X.approx_distinct_members_by_month(_claims(spark, base_dir))


def defect_label_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit a decision tree of the defect label on the training split of the labelled claims;
    every claim row with its split, label, predicted label and confidence."""
    return L.classify_defect_labels(_claims(spark, base_dir))


# --- dashboard datasets ------------------------------------------------------------------

def slice_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims of the example plan selection (Medicare Part D and Medicaid)."""
    return R.slice_by_plan(_claims(spark, base_dir), EXAMPLE_PLAN_SELECTION)


def drill_through_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged records of rejected claims."""
    return R.drill_through_status(_claims(spark, base_dir), EXAMPLE_DRILL_STATUS)


def tooltip_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and paid total behind every axis value of every bar and line visual."""
    return R.tooltip_metrics(_claims(spark, base_dir))


def date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar of the dispensing span with daily activity."""
    return R.date_dimension(_claims(spark, base_dir))


def kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI card values."""
    return R.kpi_cards(_claims(spark, base_dir))


def kpi_cards_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI card values per plan type."""
    return R.kpi_cards_by_plan(_claims(spark, base_dir))


def claims_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count per status."""
    return R.claims_by_status(_claims(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count and paid total per dispensing month."""
    return R.monthly_trend(_claims(spark, base_dir))


def monthly_trend_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly trend per plan type."""
    return R.monthly_trend_by_plan(_claims(spark, base_dir))


def flagged_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row whose label is not CLEAN."""
    return R.flagged_records(_claims(spark, base_dir))


def error_type_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count per defect label."""
    return R.error_type_distribution(_claims(spark, base_dir))


def error_type_distribution_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count per defect label within each plan type."""
    return R.error_type_distribution_by_plan(_claims(spark, base_dir))


def error_rate_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error rate per plan type."""
    return R.error_rate_by_plan(_claims(spark, base_dir))


def volume_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count per drug tier in business order."""
    return R.volume_by_tier(_claims(spark, base_dir))


def top_drugs_by_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 drugs by total paid, keeping ties."""
    return R.top_drugs_by_paid(_claims(spark, base_dir))


def top_drugs_by_paid_no_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly the first 10 drugs by total paid."""
    return R.top_drugs_by_paid(_claims(spark, base_dir), with_ties=False)


def top_drugs_by_paid_per_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 drugs by total paid within each plan type."""
    return R.top_drugs_by_paid_per_plan(_claims(spark, base_dir))


def formulary_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count per formulary status and prior-authorization flag."""
    return R.formulary_breakdown(_claims(spark, base_dir))


# --- CSV exchange ------------------------------------------------------------------------

def load_claims_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the incoming claim CSV files into a claims table, quarantining what fails; the
    loaded rows."""
    out = fresh_folder(spark, "claims-load")
    return X_csv.ingest_claim_lines(spark, read_csv_lines(spark, base_dir), f"{out}/claims", f"{out}/quarantine")


def merge_claim_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The claims book after merging a feed of claim files: new claims added, corrected ones
    replaced."""
    out = fresh_folder(spark, "claims-merge")
    book, feed = _claims(spark, base_dir), read_arrivals(spark, base_dir)
    return X_csv.merge_claim_feed(spark, book, feed, f"{out}/claims", f"{out}/quarantine")


def claim_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every claim, from the book and a feed of claim files, with the time it held."""
    book, feed = _claims(spark, base_dir), read_arrivals(spark, base_dir)
    return X_csv.write_claim_history(spark, book, feed, fresh_folder(spark, "claim-history"))


def missing_header_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms for arriving claim files that had no header 24 hours after their first line."""
    out = fresh_folder(spark, "header-alarms")
    query = header_alarms.start_header_alarms(stream_arrivals(spark, base_dir), f"{out}/alarms", f"{out}/progress")
    query.awaitTermination()
    return header_alarms.read_alarms(spark, f"{out}/alarms")


def pending_claim_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of arriving claim files whose header has not arrived yet, with their age."""
    out = fresh_folder(spark, "claim-arrivals")
    pending.start_arrivals(stream_arrivals(spark, base_dir), f"{out}/lines", f"{out}/progress").awaitTermination()
    return pending.pending_lines(spark, f"{out}/lines")


def export_claims_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the claims table as CSV files to a fresh folder; the data line of each row."""
    return X_csv.export_claims_csv(_claims(spark, base_dir), fresh_folder(spark, "claims-export"))


def claims_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The claims table written as CSV and read back with the declared schema."""
    return X_csv.claims_csv_round_trip(spark, _claims(spark, base_dir))


def standardize_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """The claims with codes and categories in their standard spellings; every change is
    recorded in a table beside them."""
    out = fresh_folder(spark, "claims-standard")
    compared = Z.with_standard_values(_claims(spark, base_dir), read_catalog(spark, base_dir))
    Z.value_changes(compared).write.parquet(f"{out}/changes")
    standard = Z.standardized(compared)
    standard.write.parquet(f"{out}/claims")
    return spark.read.schema(standard.schema).parquet(f"{out}/claims")


# --- single fills ------------------------------------------------------------------------

def early_refills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid claims whose member still had supply of the drug from an earlier fill."""
    return fills.early_refills(_claims(spark, base_dir))


def claim_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid claims outside the drug's cost range in the catalog."""
    return fills.claim_price_outliers(_claims(spark, base_dir), read_catalog(spark, base_dir))


def prescriber_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims, members, rejections and payments of every prescriber."""
    return fills.prescriber_report(_claims(spark, base_dir))


# --- what became of claims ---------------------------------------------------------------

def reversal_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reversed claim with the one paid claim that it cancels, if any."""
    return outcomes.reversal_matching(_claims(spark, base_dir))


def rejection_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected claim with the next payment for the same member and drug."""
    return outcomes.rejection_outcomes(_claims(spark, base_dir))


def improper_payment_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments that the plan should get back, less what was already reversed."""
    return outcomes.improper_payment_recovery(_claims(spark, base_dir))


def likely_repeat_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of claims that are probably one claim sent again with a slip."""
    return likely_repeats.likely_repeat_claims(_claims(spark, base_dir))


# --- members, drugs and pharmacies -------------------------------------------------------

def days_covered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of days on which a member had supply of a drug, early refills carried forward."""
    return therapy.days_covered(_claims(spark, base_dir))


def concurrent_therapy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of drugs that a member was supplied with on the same days."""
    return therapy.concurrent_therapy(_claims(spark, base_dir))


def member_count_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct members for every selection of plan, tier, state and month, from a table of
    bitmaps that also answers any other selection."""
    path = fresh_folder(spark, "member-bitmaps")
    member_counts.write_member_bitmaps(_claims(spark, base_dir), path)
    return member_counts.member_count_cube(spark, path)


def paid_quantiles_by_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 95th percentile paid per drug and span of months, from one summary per month."""
    path = fresh_folder(spark, "paid-summaries")
    paid_quantiles.write_monthly_summaries(_claims(spark, base_dir), path)
    return paid_quantiles.paid_quantiles_by_drug(spark, path)


def pharmacy_error_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which a pharmacy's error rate moved to a new level."""
    return error_shifts.pharmacy_error_shifts(_claims(spark, base_dir))


# --- end-to-end runs ---------------------------------------------------------------------

def claims_validation_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the eleven validation result sets to a fresh folder; the graded summary."""
    run = S.run_validation_suite(spark, _claims(spark, base_dir), fresh_folder(spark, "validation"))
    return run.headline


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every dashboard dataset (no plan selection) to a fresh folder; the KPI cards."""
    run = S.refresh_dashboard(spark, _claims(spark, base_dir), fresh_folder(spark, "dashboard"))
    return run.headline


def claims_intake_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the incoming files, validate and report on their claims; one graded row per file."""
    return S.run_intake(spark, read_csv_lines(spark, base_dir), fresh_folder(spark, "intake")).headline
