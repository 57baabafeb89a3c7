"""Expected values, written by hand, for the fill reports, standard spellings and pending lines."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from rxclaims.operators import fills
from rxclaims.operators import standardize as Z
from rxclaims.schema import ARRIVALS_SCHEMA, CATALOG_SCHEMA, CLAIMS_SCHEMA
from rxclaims.streaming import pending

NDC = "12345678901"


def claims(spark, *rows):
    names = CLAIMS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CLAIMS_SCHEMA)


def catalog(spark, *rows):
    return spark.createDataFrame(
        [(i, name, ndc, "Tier 1", Decimal(low), Decimal(high)) for i, (name, ndc, low, high) in enumerate(rows)], CATALOG_SCHEMA
    )


def fill(claim_id, day, supply, **more):
    return {"claim_id": claim_id, "member_id": "M1", "ndc_code": NDC, "claim_status": "Paid",
            "dispensing_date": date(2024, 1, day), "days_supply": supply, **more}


def test_early_refills_count_any_earlier_day(spark):
    df = claims(
        spark, fill("a", 1, 20), fill("b", 5, 3), fill("c", 10, 30), fill("c", 10, 30), fill("d", 31, None),
        fill("other drug", 11, 30, ndc_code="12345678902"), fill("rejected", 12, 30, claim_status="Rejected"),
        fill("no member", 12, 30, member_id=None), fill("bad code", 12, 30, ndc_code=NDC + "\n"),
    )
    got = sorted((r.claim_id, r.supply_left_days) for r in fills.early_refills(df).collect())
    assert got == [("b", 16), ("c", 11), ("c", 11), ("d", 9)]


def test_a_fill_on_the_day_the_supply_ends_is_not_early(spark):
    assert fills.early_refills(claims(spark, fill("a", 1, 20), fill("b", 21, 30))).count() == 0


def test_price_outliers_keep_the_ends_of_the_range_inside(spark):
    drugs = catalog(spark, ("Drug", NDC, "20.00", "10.00"), ("Drug again", NDC, "12.00", "30.00"))
    rows = [{"claim_id": p, "ndc_code": NDC, "claim_status": "Paid", "paid_amount": Decimal(p)} for p in ("9.99", "10.00", "30.00", "31.50")]
    got = {r.claim_id: r.outside_amount for r in fills.claim_price_outliers(claims(spark, *rows), drugs).collect()}
    assert got == {"9.99": Decimal("-0.01"), "31.50": Decimal("1.50")}


def test_prescriber_report_gathers_claims_without_prescriber(spark):
    def row(npi, claim, member, status="Paid", paid=None):
        return {"prescriber_npi": npi, "claim_id": claim, "member_id": member, "claim_status": status, "paid_amount": paid}

    df = claims(
        spark, row("1", "a", "M1", paid=Decimal("1.10")), row("1", "b", "M1", "Rejected", Decimal("2.20")), row("1", None, "M2"),
        row(None, "c", "M1"), row("", "d", None), row("  ", None, "M3", "Rejected"),
    )
    got = {r.prescriber_npi: tuple(r)[1:] for r in fills.prescriber_report(df).collect()}
    assert got == {"1": (2, 2, 1, Decimal("3.30"), None), None: (2, 2, 0, None, None)}


def test_standard_spellings_and_their_record(spark):
    drugs = catalog(spark, ("Drug A-1", NDC, "1", "2"), ("Twin x", "1", "1", "2"), ("TWIN X", "2", "1", "2"))
    df = claims(
        spark,
        {"claim_id": "a", "ndc_code": "12345-6789-01", "plan_type": "medicare  part d", "drug_name": "DRUG A1 ", "prior_auth_flag": "y"},
        {"claim_id": "b", "ndc_code": "123", "plan_type": "Other", "drug_name": "twin x", "prior_auth_flag": ""},
        {"claim_id": "c", "ndc_code": "".join(chr(0xFF10 + int(d)) for d in NDC), "plan_type": None},
    )
    compared = Z.with_standard_values(df, drugs)
    rows = {r.claim_id: r for r in Z.standardized(compared).collect()}
    assert (rows["a"].ndc_code, rows["a"].plan_type, rows["a"].drug_name, rows["a"].prior_auth_flag) == (NDC, "Medicare Part D", "Drug A-1", "Y")
    assert (rows["b"].ndc_code, rows["b"].plan_type, rows["b"].drug_name, rows["b"].prior_auth_flag) == ("123", "Other", "twin x", "")
    assert (rows["c"].ndc_code, rows["c"].plan_type) == (NDC, None)
    changes = {(r.claim_id, r.column_name) for r in Z.value_changes(compared).collect()}
    assert changes == {("a", "ndc_code"), ("a", "plan_type"), ("a", "drug_name"), ("a", "prior_auth_flag"), ("c", "ndc_code")}
    assert Z.value_changes(Z.with_standard_values(Z.standardized(compared), drugs)).count() == 0


def test_lines_wait_until_their_header_arrives(spark, tmp_path):
    source, out, progress = (str(tmp_path / n) for n in ("source", "lines", "progress"))

    def arrive(*rows):
        spark.createDataFrame(rows, ARRIVALS_SCHEMA).write.mode("append").parquet(source)
        stream = spark.readStream.schema(ARRIVALS_SCHEMA).parquet(source)
        pending.start_arrivals(stream, out, progress).awaitTermination()
        return sorted((r.file_name, r.line_number, r.age_seconds) for r in pending.pending_lines(spark, out).collect())

    start = datetime(2026, 1, 1)
    assert arrive(("a", 2, "x\r", start), ("b", 2, "y", start)) == [("a", 2, 0), ("b", 2, 0)]
    assert arrive(("a", 1, "any header", datetime(2026, 1, 1, 0, 1, 30, 999999))) == [("b", 2, 90)]
