"""The defect label model: held-out accuracy, whole-table scoring, fixed splits, streaming.

A learned model has no SQL statement of its result, so it is checked by accuracy on rows it
never saw, against hand-built rows whose label follows from one field, and by scoring a stream
exactly as the batch table is scored.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxclaims.operators import label_model as L
from rxclaims.schema import CLAIMS_COLUMNS, CLAIMS_SCHEMA
from rxclaims.sources.tables import read_claims
from rxclaims.streaming import jobs as J

# Labels a single field decides; off-formulary payments without prior authorization are
# labelled CLEAN as often as FORMULARY_CONFLICT in the tables, so no model can separate them.
SEPARABLE = ["INVALID_NDC", "MISSING_NPI", "DATE_MISMATCH", "COPAY_EXCEEDS_PAID"]


@pytest.fixture(scope="module")
def sf001_predictions(spark, data_root):
    claims = read_claims(spark, os.path.join(data_root, "sf0.01"))
    return claims, L.classify_defect_labels(claims).cache()


def test_every_row_scored_once(sf001_predictions):
    claims, pred = sf001_predictions
    assert Counter(r[0] for r in pred.select("claim_id").collect()) == Counter(
        r[0] for r in claims.select("claim_id").collect()
    )
    assert pred.where(F.col(L.PREDICTED).isNull()).count() == 0
    assert pred.where((F.col(L.CONFIDENCE) <= 0) | (F.col(L.CONFIDENCE) > 1)).count() == 0


def test_holdout_accuracy(sf001_predictions):
    _, pred = sf001_predictions
    report = {
        (r["split"], r["data_quality_flag"]): r
        for r in L.label_model_report(pred).collect()
    }
    holdout = report[(L.HOLDOUT, "ALL")]
    majority = report[(L.HOLDOUT, "CLEAN")]["rows"] / holdout["rows"]
    assert holdout["recall"] >= 0.95
    assert holdout["recall"] > majority + 0.08
    for label in SEPARABLE:
        assert report[(L.HOLDOUT, label)]["recall"] >= 0.95, label
    # No overfitting: held-out accuracy is within two points of training accuracy.
    assert abs(report[(L.TRAIN, "ALL")]["recall"] - holdout["recall"]) < 0.02


def test_split_fixed_by_row_fields(spark, data_root):
    claims = read_claims(spark, os.path.join(data_root, "odd"))
    tagged = claims.withColumn(L.SPLIT, L.split_column())
    fields = [c for c in CLAIMS_COLUMNS if c != "data_quality_flag"]
    # Rows equal in every field but the label fall on the same side.
    sides = tagged.where(F.col(L.SPLIT) != L.UNLABELLED).groupBy(*fields).agg(
        F.countDistinct(L.SPLIT).alias("sides")
    )
    assert sides.where(F.col("sides") > 1).count() == 0
    counts = {r[0]: r[1] for r in tagged.groupBy(L.SPLIT).count().collect()}
    assert counts[L.UNLABELLED] == claims.where(F.col("data_quality_flag").isNull()).count()
    share = counts[L.HOLDOUT] / (counts[L.HOLDOUT] + counts[L.TRAIN])
    assert 0.17 < share < 0.23


def _row(i, **change):
    base = {
        "claim_id": f"CLM{i:06d}", "member_id": f"MBR{i % 50:05d}",
        "member_dob": dt.date(1960, 1, 1) + dt.timedelta(days=i % 9000),
        "member_state": "TX", "plan_type": ["Commercial", "Medicaid"][i % 2],
        "drug_name": "Drug", "ndc_code": f"{10000000000 + i * 7919:011d}"[-11:],
        "drug_tier": ["Tier 1", "Tier 2", "Specialty"][i % 3], "days_supply": 30,
        "quantity_dispensed": 30 + i % 5, "prescriber_npi": f"{1000000000 + i:010d}",
        "pharmacy_id": "PH0001", "dispensing_date": dt.date(2024, 1, 1) + dt.timedelta(i % 300),
        "claim_submission_date": dt.date(2024, 1, 3) + dt.timedelta(i % 300),
        "paid_amount": Decimal(f"{40 + i % 200}.25"), "copay_amount": Decimal("10.00"),
        "plan_paid_amount": Decimal(f"{30 + i % 200}.25"),
        "formulary_status": "On-Formulary", "prior_auth_flag": "N",
        "claim_status": ["Paid", "Rejected", "Reversed"][i % 3], "rejection_code": None,
        "data_quality_flag": "CLEAN",
    }
    base.update(change)
    return tuple(base[c] for c in CLAIMS_COLUMNS)


def _defect(i, label):
    """A made-up claim with one defect whose field decides the label."""
    if label == "INVALID_NDC":
        return _row(i, ndc_code=["ABC", "123", None][i % 3], data_quality_flag=label)
    if label == "MISSING_NPI":
        return _row(i, prescriber_npi=[None, "", "   "][i % 3], data_quality_flag=label)
    if label == "DATE_MISMATCH":
        return _row(i, claim_submission_date=dt.date(2023, 12, 1), data_quality_flag=label)
    if label == "COPAY_EXCEEDS_PAID":
        return _row(i, copay_amount=Decimal("900.00"), data_quality_flag=label)
    return _row(i)


def test_hand_built_rows(spark):
    labels = ["CLEAN", *SEPARABLE]
    train = [_defect(i, labels[i % 5]) for i in range(1000)]
    # Odd rows: no label (scored, never trained on) and folded category spellings.
    train += [_row(5000 + i, data_quality_flag=None) for i in range(20)]
    train += [_row(6000 + i, claim_status=" PAID ", formulary_status="on formulary")
              for i in range(20)]
    model = L.train_label_model(spark.createDataFrame(train, CLAIMS_SCHEMA))
    unseen = [_defect(20000 + i, labels[i % 5]) for i in range(100)]
    unseen.append(_row(30000, claim_status="paid", plan_type="MEDICAID"))
    scored = L.predict_labels(model, spark.createDataFrame(unseen, CLAIMS_SCHEMA))
    got = {r["claim_id"]: r[L.PREDICTED] for r in scored.collect()}
    want = {r[0]: r[-1] for r in unseen}
    assert got == want


def test_stream_scored_like_table(spark, data_root, tmp_path):
    claims = read_claims(spark, os.path.join(data_root, "sf0.001"))
    model = L.train_label_model(claims)
    landing, out, ck = (str(tmp_path / d) for d in ("landing", "out", "ck"))
    tagged = claims.withColumn("_part", F.pmod(F.xxhash64(*claims.columns), F.lit(3)))
    for part in range(3):
        tagged.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode(
            "append").parquet(landing)
        J.run_to_end(J.start_label_predictions(
            J.claims_stream(spark, landing, max_files=1), model, out, ck))
    cols = ["claim_id", "member_id", "data_quality_flag", L.PREDICTED, L.CONFIDENCE]
    streamed = Counter(tuple(r) for r in spark.read.parquet(out).select(*cols).collect())
    batch = Counter(tuple(r) for r in L.predict_labels(model, claims).select(*cols).collect())
    assert streamed == batch
