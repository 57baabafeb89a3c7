"""Report datasets and measures of a small table, with values worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rows import claim, claims, day

from rxclaims.functions import measures as M
from rxclaims.operators import analytics as A
from rxclaims.operators import reports as R


@pytest.fixture(scope="module")
def table(spark):
    """Eight rows: three plans and one without, labels of all kinds, a row without a claim ID."""
    def row(claim_id, plan, label, status, dispensed, paid, plan_paid, tier, member, formulary="On-Formulary", auth="N", drug="A"):
        return claim(
            claim_id, dispensed, status=status, plan_type=plan, data_quality_flag=label, paid_amount=paid and Decimal(paid), plan_paid_amount=plan_paid and Decimal(plan_paid),
            drug_tier=tier, member_id=member, formulary_status=formulary, prior_auth_flag=auth, drug_name=drug,
        )

    return claims(
        spark,
        row("c1", "Commercial", "CLEAN", "Paid", 1, "100.00", "80.00", "Tier 1", "M1"),
        row("c2", "Commercial", "MISSING_NPI", "Paid", 1, "50.50", "40.00", "Tier 1", "M1", drug="B"),
        row("c3", "Medicaid", "CLEAN", "Rejected", 3, "10.00", "10.00", "Tier 2", "M2", "Off-Formulary", "Y"),
        row("c4", "Medicaid", "INVALID_NDC", "Rejected", 33, "20.00", None, "Tier 2", "M3", "Off-Formulary"),
        row(None, "Medicaid", "MISSING_NPI", "Paid", 33, "7.00", "5.00", "Specialty", "M3"),
        row("c6", None, None, "Reversed", 34, "-20.00", "-15.00", "Specialty", None, None, None),
        row("c7", "Medicare Part D", "CLEAN", "Paid", 34, None, None, None, "M4", drug=None),
        row("c7", "Medicare Part D", "CLEAN", "Paid", 34, None, None, None, "M4", drug=None),
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def same(df, *expected):
    assert rows(df) == sorted(expected, key=str)


def test_label_summaries(table):
    same(
        A.quality_flag_summary(table), ("CLEAN", 4, 8, 4, Decimal("50.0")), ("MISSING_NPI", 2, 8, 4, Decimal("50.0")),
        ("INVALID_NDC", 1, 8, 4, Decimal("50.0")), (None, 1, 8, 4, Decimal("50.0")),
    )
    same(A.defect_share_by_type(table), ("MISSING_NPI", 2, Decimal("25.00")), ("INVALID_NDC", 1, Decimal("12.50")))


def test_tiers_by_claims_and_spend(table):
    # 120.00 paid by plans in all: 80 + 40 + 10 + 5 - 15.
    same(
        A.tier_spend_concentration(table), ("Tier 1", 2, Decimal("120.00"), Decimal("25.00"), Decimal("100.00")), ("Tier 2", 2, Decimal("10.00"), Decimal("25.00"), Decimal("8.33")),
        ("Specialty", 2, Decimal("-10.00"), Decimal("25.00"), Decimal("-8.33")), (None, 2, None, Decimal("25.00"), None),
    )


def test_measures(table):
    assert [r[0] for r in table.select(M.is_error()).collect()] == [0, 1, 0, 1, 1, 1, 0, 0]
    assert table.agg(M.total_members()).first()[0] == 4
    by_plan = M.evaluate_measures(table, M.report_measures(), by=["plan_type"], filters=F.col("claim_status") == "Paid")
    same(
        by_plan, ("Commercial", 2, 1, 0.5, Decimal("150.50"), Decimal("120.00"), 75.25, 1), ("Medicaid", 1, 1, 1.0, Decimal("7.00"), Decimal("5.00"), 7.0, 1),
        ("Medicare Part D", 2, 0, 0.0, None, None, 0.0, 1),
    )


@pytest.mark.parametrize("value, kind, text", [
    ("0.1505", "percent", "15.1%"), ("0", "percent", "0.0%"), ("1234.495", "currency", "$1,234.50"), ("-2.005", "currency", "-$2.01"), (None, "currency", None),
])
def test_display_texts(spark, value, kind, text):
    shown = spark.range(1).select(M.format_measure(F.lit(value).cast("decimal(20,6)"), kind))
    assert shown.first()[0] == text


def test_unknown_display_kind():
    with pytest.raises(ValueError):
        M.format_measure(F.lit(1), "weight")


def test_cards(table):
    same(R.kpi_cards(table), (8, 4, Decimal("167.50"), Decimal("120.00"), 0.5, "red"))
    same(R.kpi_cards(table, ["Medicare Part D"]), (2, 1, None, None, 0.0, "green"))


def test_charts(table):
    same(R.claims_by_status(table), ("Paid", 4), ("Rejected", 2), ("Reversed", 1))
    same(R.monthly_trend(table), (date(2024, 1, 1), 3, Decimal("160.50")), (date(2024, 2, 1), 4, Decimal("7.00")))
    assert [tuple(r) for r in R.error_type_distribution(table).collect()] == [(None, 1), ("INVALID_NDC", 1), ("MISSING_NPI", 1)]
    same(R.error_rate_by_plan(table), ("Commercial", 2, 1, 0.5), ("Medicaid", 3, 2, 2 / 3), ("Medicare Part D", 2, 0, 0.0), (None, 1, 1, 1.0))
    same(R.formulary_breakdown(table), ("On-Formulary", "N", 4), ("Off-Formulary", "Y", 1), ("Off-Formulary", "N", 1), (None, None, 1))


def test_tables_and_selections(table):
    assert [r.claim_id for r in R.slice_by_plan(table, ["Medicaid", "Commercial"]).collect()] == ["c1", "c2", "c3", "c4", None]
    assert R.slice_by_plan(table).count() == R.slice_by_plan(table, []).count() == 8
    assert [r.claim_id for r in R.flagged_records(table).collect()] == ["c2", "c4", None, "c6"]
    assert [r.claim_id for r in R.drill_through_status(table, "Rejected").collect()] == ["c4"]
    assert R.drill_through_status(table, "Rejected", ["Commercial"]).count() == 0


def test_tooltips(table):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in R.tooltip_metrics(table).collect()}
    assert {k: v for k, v in got.items() if k[0] == "error_type"} == {
        ("error_type", "MISSING_NPI"): (1, Decimal("57.50")), ("error_type", "INVALID_NDC"): (1, Decimal("20.00")), ("error_type", None): (1, Decimal("-20.00")),
    }
    assert got["monthly_trend", "2024-02"] == (4, Decimal("7.00")) and got["formulary", "Off-Formulary|Y"] == (1, Decimal("10.00"))
    assert got["formulary", "|"] == (1, Decimal("-20.00")) and got["top_drugs", None] == (2, None) and got["volume_by_tier", "Specialty"] == (1, Decimal("-13.00"))


def test_calendar_counts_claim_ids_and_sums_all_rows(table):
    got = R.date_dimension(table).sort("calendar_date").collect()
    assert len(got) == 34 and tuple(got[0]) == (day(1), 2024, 1, 1, 2, Decimal("150.50")) and tuple(got[1]) == (day(2), 2024, 1, 2, 0, Decimal("0.00"))
    assert tuple(got[32]) == (day(33), 2024, 2, 5, 1, Decimal("27.00")) and tuple(got[33])[4:] == (3, Decimal("-20.00"))
