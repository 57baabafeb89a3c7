"""Sixteen hand-built claims with known answers: NULLs, boundaries, ties and repeats.

All rows are made up for the test. Unless overridden, a row is a CLEAN, Paid, On-Formulary,
Commercial, Tier 1 claim with drug code 00000000101, both dates 2025-01-10, paid 10.00,
copay 2.00, plan paid 8.00, prior authorization N and no rejection code.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rxclaims.functions import measures as M
from rxclaims.operators import analytics as A
from rxclaims.operators import checks as C
from rxclaims.operators import reports as R
from rxclaims.operators import violations as V
from rxclaims.schema import CLAIMS_COLUMNS, CLAIMS_SCHEMA

D = Decimal
JAN10 = dt.date(2025, 1, 10)

BASE = {
    "claim_id": None, "member_id": None, "member_dob": dt.date(1970, 1, 1),
    "member_state": "CA", "plan_type": "Commercial", "drug_name": "Drug A",
    "ndc_code": "00000000101", "drug_tier": "Tier 1", "days_supply": 30,
    "quantity_dispensed": 30, "prescriber_npi": "0123456789", "pharmacy_id": "PH1000",
    "dispensing_date": JAN10, "claim_submission_date": JAN10, "paid_amount": D("10.00"),
    "copay_amount": D("2.00"), "plan_paid_amount": D("8.00"),
    "formulary_status": "On-Formulary", "prior_auth_flag": "N", "claim_status": "Paid",
    "rejection_code": None, "data_quality_flag": "CLEAN",
}

OVERRIDES = [
    ("C01", "M01", {}),
    ("C02", "M01", {}),
    ("C03", "M01", {"claim_status": "Reversed"}),
    ("C04", "M02", {"ndc_code": "123", "data_quality_flag": "INVALID_NDC"}),
    ("C05", "M03", {"ndc_code": "00000000000", "data_quality_flag": "INVALID_NDC"}),
    ("C06", "M04", {"ndc_code": "0000000010X"}),
    ("C07", "M05", {"ndc_code": None, "data_quality_flag": None}),
    ("C08", "M06", {"prescriber_npi": "", "data_quality_flag": "MISSING_NPI"}),
    ("C09", "M07", {"claim_submission_date": dt.date(2025, 1, 7),
                    "data_quality_flag": "DATE_MISMATCH"}),
    ("C10", "M08", {"copay_amount": D("15.50"), "data_quality_flag": "COPAY_EXCEEDS_PAID"}),
    ("C11", "M09", {"copay_amount": D("10.00"), "plan_paid_amount": D("0.00")}),
    ("C12", "M10", {"formulary_status": "Off-Formulary", "drug_tier": "Specialty",
                    "paid_amount": D("5000.00"), "copay_amount": D("1000.00"),
                    "plan_paid_amount": D("4000.00"), "dispensing_date": dt.date(2025, 3, 5),
                    "claim_submission_date": dt.date(2025, 3, 5),
                    "data_quality_flag": "FORMULARY_CONFLICT"}),
    ("C13", "M11", {"formulary_status": "Off-Formulary"}),
    ("C14", "M12", {"formulary_status": "Off-Formulary", "claim_status": "Rejected",
                    "rejection_code": "PA_REQUIRED"}),
    ("C15", "M13", {"claim_status": "Rejected", "rejection_code": "PA_REQUIRED"}),
    ("C16", "M14", {"claim_status": "Rejected", "rejection_code": None}),
]


def claim(claim_id, member_id, **over):
    row = dict(BASE, claim_id=claim_id, member_id=member_id)
    row.update(over)
    return tuple(row[c] for c in CLAIMS_COLUMNS)


@pytest.fixture(scope="module")
def edge(spark):
    rows = [claim(c, m, **o) for c, m, o in OVERRIDES]
    return spark.createDataFrame(rows, CLAIMS_SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], CLAIMS_SCHEMA)


def test_record_count_audit(edge):
    (r,) = C.record_count_audit(edge).collect()
    assert tuple(r) == (16, 14, JAN10, dt.date(2025, 3, 5), dt.date(2025, 1, 7), dt.date(2025, 3, 5))


def test_completeness(edge):
    (r,) = C.completeness_check(edge).collect()
    d = r.asDict()
    assert d.pop("null_ndc_code") == 1 and d.pop("missing_prescriber_npi") == 1
    assert set(d.values()) == {0}


def test_ndc_validation_and_order(edge):
    rows = [tuple(r) for r in C.ndc_format_validation(edge).collect()]
    assert rows == [("C04", "123", "INVALID_LENGTH"), ("C06", "0000000010X", "NON_NUMERIC"),
                    ("C07", None, "MISSING")]


def test_ndc_edge_values(spark):
    codes = ["", "0000000010 ", "00000000101\n", "   ", "１２３４５６７８９０１", "00000000101  "]
    rows = [claim(f"N{i}", "M1", ndc_code=c) for i, c in enumerate(codes)]
    got = {r.claim_id: r.ndc_validation_status
           for r in C.ndc_format_validation(spark.createDataFrame(rows, CLAIMS_SCHEMA)).collect()}
    # A newline is not trimmed, so it counts in the length; trailing spaces are trimmed for
    # the length but still fail the digit test.
    assert got == {"N0": "INVALID_LENGTH", "N1": "INVALID_LENGTH", "N2": "INVALID_LENGTH",
                   "N3": "INVALID_LENGTH", "N4": "NON_NUMERIC", "N5": "NON_NUMERIC"}


def test_date_copay_formulary(edge):
    assert [tuple(r) for r in C.date_integrity_check(edge).collect()] == [
        ("C09", "M07", JAN10, dt.date(2025, 1, 7), -3)]
    (r,) = C.copay_logic_check(edge).collect()
    assert (r.claim_id, r.overage_amount) == ("C10", D("5.50"))
    assert [r.claim_id for r in C.formulary_conflict_check(edge).collect()] == ["C12", "C13"]


def test_duplicates_ignore_status(edge):
    rows = sorted((r.claim_id, r.occurrence_number)
                  for r in C.duplicate_claim_detection(edge).collect())
    assert rows == [("C02", 2), ("C03", 3)]
    firsts = {r.claim_id for r in C.first_occurrence_claims(edge).collect()}
    assert "C01" in firsts and "C02" not in firsts and len(firsts) == 14


def test_executive_summary(edge, empty):
    assert tuple(C.executive_summary(edge).collect()[0]) == (16, 6, D("37.50"), "D")
    assert tuple(C.executive_summary(empty).collect()[0]) == (0, 0, None, "D")


def test_rejections_spend_trend(edge):
    rej = {r.rejection_code: (r.rejection_count, r.pct_of_rejections)
           for r in A.rejection_code_distribution(edge).collect()}
    assert rej == {"PA_REQUIRED": (2, D("66.67")), None: (1, D("33.33"))}
    tiers = [tuple(r) for r in A.drug_tier_spend_summary(edge).collect()]
    assert tiers == [("Specialty", 1, D("5000.00"), D("5000.00")),
                     ("Tier 1", 15, D("150.00"), D("10.00"))]
    months = [tuple(r) for r in A.monthly_volume_trend(edge).collect()]
    assert months == [(2025, 1, 15, D("150.00")), (2025, 3, 1, D("5000.00"))]


def test_measures(edge, empty):
    aggs = [M.flagged_claims_count(), M.error_rate(), M.avg_paid_per_claim(),
            M.total_plan_paid(), M.total_paid()]
    assert tuple(edge.agg(*aggs).collect()[0]) == (7, 0.4375, 321.875, D("4112.00"), D("5150.00"))
    assert tuple(empty.agg(*aggs).collect()[0]) == (0, 0.0, 0.0, None, None)
    assert tuple(R.kpi_cards(empty).collect()[0]) == (0, 0, None, None, 0.0, "green")


@pytest.mark.parametrize(
    "errors,total,pct,grade",
    [(5, 100, "5.00", "A"), (10, 100, "10.00", "B"), (20, 100, "20.00", "C"),
     (5004, 100000, "5.00", "A"), (5005, 100000, "5.01", "B"), (2001, 10000, "20.01", "D")],
)
def test_grade_boundaries(spark, errors, total, pct, grade):
    rows = [(errors, total)]
    df = spark.createDataFrame(rows, "e long, t long")
    p = M.ratio_half_up("e", "t")
    (r,) = df.select(p.alias("p"), M.quality_grade(p).alias("g")).collect()
    assert (r.p, r.g) == (D(pct), grade)


@pytest.mark.parametrize("rate,band", [(0.05, "green"), (0.05001, "yellow"), (0.1, "yellow"),
                                       (0.10001, "red")])
def test_bands(spark, rate, band):
    (r,) = spark.createDataFrame([(rate,)], "r double").select(M.error_rate_band("r")).collect()
    assert r[0] == band


def test_half_away_quotients(spark):
    df = spark.createDataFrame([(D("-0.05"), 2), (D("0.05"), 2), (D("100.00"), 20001)],
                               "s decimal(22,2), n long")
    got = [r[0] for r in df.select(M.quotient_half_away("s", "n")).collect()]
    assert got == [D("-0.03"), D("0.03"), D("0.00")]


def test_currency_format(spark):
    df = spark.createDataFrame([(D("1234.5"),), (D("-0.05"),), (D("0"),)], "v decimal(24,2)")
    assert [r[0] for r in df.select(M.format_currency("v")).collect()] == [
        "$1,234.50", "-$0.05", "$0.00"]


def test_top_drugs_tie_at_tenth(spark):
    rows = [claim(f"T{i}", "M1", drug_name=f"Drug {i:02d}", paid_amount=D(100 - i))
            for i in range(9)]
    rows += [claim("T9", "M1", drug_name="Drug 09", paid_amount=D("50")),
             claim("T10", "M1", drug_name="Drug 10", paid_amount=D("50")),
             claim("T11", "M1", drug_name="Drug 11", paid_amount=None)]
    df = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    ties = R.top_drugs_by_paid(df).collect()
    assert len(ties) == 11 and ties[-1].paid_rank == 10 and ties[-2].paid_rank == 10
    no_ties = R.top_drugs_by_paid(df, with_ties=False).collect()
    assert [r.position for r in no_ties] == list(range(1, 11))
    assert no_ties[-1].drug_name == "Drug 09"


def test_volume_by_tier_order(edge):
    assert [r.drug_tier for r in R.volume_by_tier(edge).collect()] == ["Tier 1", "Specialty"]


def test_violation_register_and_quarantine(edge):
    reg = sorted((r.claim_id, r.check_name) for r in V.claim_violation_register(edge).collect())
    assert reg == sorted([
        ("C02", "duplicate_claim"), ("C03", "duplicate_claim"), ("C04", "ndc_format"),
        ("C06", "ndc_format"), ("C07", "ndc_format"), ("C08", "missing_npi"),
        ("C09", "date_integrity"), ("C10", "copay_logic"), ("C12", "formulary_conflict"),
        ("C13", "formulary_conflict"),
    ])
    passing, quarantine = V.split_failed_claims(edge)
    assert passing.count() + quarantine.count() == 16
    assert {r.claim_id for r in quarantine.collect()} == {c for c, _ in reg}


def test_recall_counts_labels_not_findings(edge):
    got = {r.data_quality_flag: (r.labelled_rows, r.caught_rows, r.other_flagged_rows)
           for r in V.planted_defect_recall(edge).collect()}
    assert got["INVALID_NDC"] == (2, 1, 2)
    assert got["FORMULARY_CONFLICT"] == (1, 1, 1)


def test_date_dimension_fills_gaps(edge):
    rows = R.date_dimension(edge).collect()
    assert len(rows) == (dt.date(2025, 3, 5) - JAN10).days + 1
    feb = [r for r in rows if r.claim_month == 2]
    assert feb and all(r.claim_count == 0 and r.total_paid == D("0.00") for r in feb)
    assert rows[0].day_of_week == JAN10.isoweekday()
