"""Generator properties: exact sizes and defect counts, value domains, reproducibility."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxclaims.functions.rules import row_check_predicates
from rxclaims.schema import (
    CLAIM_STATUSES, CLAIMS_SCHEMA, DEFECT_LABELS, DRUG_TIERS, PLAN_TYPES, US_STATES,
)
from rxclaims.sources.tables import read_catalog
from rxclaims.synth.dataset import generate_claims_dataset
from rxclaims.synth.generator import (
    choose_exactly, generate_claims, inject_defects, kth_smallest, round_half_even, sample_hash,
)


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    return read_catalog(spark, os.path.join(data_root, "sf0.001")).cache()


@pytest.fixture(scope="module")
def clean400(spark, catalog):
    return generate_claims(spark, catalog, n=400, seed=42)


def test_shape_and_domains(clean400, catalog):
    rows = clean400.collect()
    assert [(f.name, f.dataType) for f in clean400.schema] == [
        (f.name, f.dataType) for f in CLAIMS_SCHEMA]
    assert len(rows) == 400 and len({r.claim_id for r in rows}) == 400
    assert rows[0].claim_id == "CLM001" and max(r.claim_id for r in rows) == "CLM400"
    members = {int(r.member_id[1:]) for r in rows}
    assert min(members) > 100000 and max(members) <= 100000 + 260
    drugs = {(r.drug_name, r.ndc_code, r.drug_tier) for r in catalog.collect()}
    for r in rows:
        assert (r.drug_name, r.ndc_code, r.drug_tier) in drugs
        assert r.member_state in US_STATES and r.plan_type in PLAN_TYPES
        assert r.drug_tier in DRUG_TIERS and r.claim_status in CLAIM_STATUSES
        assert dt.date(1935, 1, 1) <= r.member_dob <= dt.date(2006, 12, 30)
        assert dt.date(2025, 1, 1) <= r.dispensing_date <= dt.date(2025, 12, 30)
        assert 0 <= (r.claim_submission_date - r.dispensing_date).days <= 3
        assert r.days_supply in (30, 60, 90) and r.quantity_dispensed >= r.days_supply
        assert len(r.prescriber_npi) == 10 and r.prescriber_npi.isdigit()
        assert 1000 <= int(r.pharmacy_id[2:]) <= 9998
        assert r.paid_amount == r.plan_paid_amount + r.copay_amount
        assert (r.rejection_code is not None) == (r.claim_status == "Rejected")
        assert r.data_quality_flag == "CLEAN"


def test_same_rows_under_any_partitioning(spark, catalog):
    a = generate_claims(spark, catalog, n=1000, seed=7, partitions=1)
    b = generate_claims(spark, catalog, n=1000, seed=7, partitions=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_claims(spark, catalog, n=1000, seed=8)
    assert a.exceptAll(c).count() > 0


def test_inject_exact_count_and_labels(clean400):
    dirty = inject_defects(clean400, rate=0.15, seed=42).collect()
    labels = Counter(r.data_quality_flag for r in dirty)
    assert sum(v for k, v in labels.items() if k != "CLEAN") == 60
    assert set(labels) <= {"CLEAN", *DEFECT_LABELS}
    clean = {r.claim_id: r for r in clean400.collect()}
    for r in dirty:
        before = clean[r.claim_id]
        changed = {f for f in r.asDict() if r[f] != before[f]}
        if r.data_quality_flag == "CLEAN":
            assert not changed
        elif r.data_quality_flag == "INVALID_NDC":
            assert r.ndc_code in ("INVALID", "00012-XYZ", "123", "ABCDE12345", "00000000000")
        elif r.data_quality_flag == "MISSING_NPI":
            assert r.prescriber_npi == ""
        elif r.data_quality_flag == "DATE_MISMATCH":
            assert 1 <= (r.dispensing_date - r.claim_submission_date).days <= 9
        elif r.data_quality_flag == "COPAY_EXCEEDS_PAID":
            assert Decimal("5.00") <= r.copay_amount - r.paid_amount <= Decimal("50.00")
            assert changed == {"copay_amount", "data_quality_flag"}
        else:
            assert (r.formulary_status, r.prior_auth_flag, r.claim_status, r.rejection_code) == (
                "Off-Formulary", "N", "Paid", None)


def test_planted_defects_are_caught_except_all_zero_ndc(spark, clean400):
    dirty = inject_defects(clean400, rate=0.5, seed=3)
    preds = row_check_predicates()
    check = {"INVALID_NDC": "ndc_format", "MISSING_NPI": "missing_npi",
             "DATE_MISMATCH": "date_integrity", "COPAY_EXCEEDS_PAID": "copay_logic",
             "FORMULARY_CONFLICT": "formulary_conflict"}
    for label, name in check.items():
        missed = dirty.where((F.col("data_quality_flag") == label) & ~preds[name])
        if label == "INVALID_NDC":
            assert {r.ndc_code for r in missed.collect()} <= {"00000000000"}
        else:
            assert missed.count() == 0


@pytest.mark.parametrize("n,rate", [(0, 0.15), (7, 0.5), (1000, 0.15), (1000, 1.0), (999, 0.0015)])
def test_choose_exactly(spark, n, rate):
    df = spark.range(n).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("claim_id"))
    k = round_half_even(n * rate)
    assert choose_exactly(df, k, seed=5).where("_chosen").count() == min(k, n)


def test_kth_smallest_matches_sorting(spark):
    df = spark.range(5000).select(F.col("id").alias("key"), sample_hash(11, F.col("id")).alias("h"))
    ranked = sorted((r.h, r.key) for r in df.collect())
    for k in (1, 17, 2500, 5000):
        assert kth_smallest(df, "h", "key", k, 5000) == ranked[k - 1]
    # Hashes that are not spread at all: equal ones go by their key.
    assert kth_smallest(df.withColumn("h", F.lit(3)), "h", "key", 700, 5000) == (3, 699)


def test_shares_of_generated_values(spark, catalog):
    claims = generate_claims(spark, catalog, n=100_000)
    counts = claims.agg(*(F.avg(F.expr(f"int({test})")).alias(name) for name, test in {
        "commercial": "plan_type = 'Commercial'", "medicare": "plan_type = 'Medicare Part D'", "medicaid": "plan_type = 'Medicaid'",
        "paid": "claim_status = 'Paid'", "rejected": "claim_status = 'Rejected'", "reversed": "claim_status = 'Reversed'",
        "off": "formulary_status = 'Off-Formulary'", "month": "days_supply = 30", "texas": "member_state = 'TX'",
    }.items())).first()
    expected = {"commercial": 0.55, "medicare": 0.3, "medicaid": 0.15, "paid": 0.82, "rejected": 0.13, "reversed": 0.05, "off": 0.18, "month": 1 / 3, "texas": 0.05}
    assert counts.asDict() == pytest.approx(expected, abs=0.008)
    reasons = {r[0]: r[1] for r in claims.where("claim_status = 'Rejected'").groupBy("rejection_code").count().collect()}
    assert len(reasons) == 6 and max(reasons.values()) < 1.2 * min(reasons.values())


def test_round_half_even():
    assert [round_half_even(x) for x in (0.5, 1.5, 2.5, 60.0, 59.5)] == [0, 2, 2, 60, 60]


def test_dataset_written_and_read_back(spark, catalog, tmp_path):
    out = generate_claims_dataset(spark, catalog, str(tmp_path / "claims"), n=400)
    rows = out.claims.collect()
    assert len(rows) == 400
    summary = out.summary.collect()
    assert {(r.total_rows, r.flagged_rows, r.flagged_pct) for r in summary} == {
        (400, 60, Decimal("15.0"))}
    assert sum(r.label_count for r in summary) == 400
    text = "".join(p.read_text() for p in (tmp_path / "claims").glob("*.csv"))
    assert text.startswith("claim_id,member_id,member_dob")
    # Blank NPIs are written as empty fields and come back NULL.
    assert all(r.prescriber_npi is None for r in rows if r.data_quality_flag == "MISSING_NPI")
