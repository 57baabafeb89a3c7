"""End-to-end runs write the same result sets as the one-query-per-dataset definitions."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from rxclaims.plans import suites as S
from rxclaims.sources.tables import read_claims


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("plans", [None, ["Medicaid", "Medicare Part D"]])
def test_dashboard_refresh_matches_each_dataset(spark, data_root, tmp_path, plans):
    claims = read_claims(spark, os.path.join(data_root, "odd"))
    run = S.refresh_dashboard(spark, claims, str(tmp_path / "dash"), plan_types=plans)
    expected = S.dashboard_sets(claims, plans)
    assert set(run.tables) == set(expected)
    for name, make in expected.items():
        got = spark.read.parquet(run.tables[name])
        want = make()
        assert got.columns == want.columns, name
        assert _rows(got) == _rows(want), name


def test_validation_suite_matches_each_result_set(spark, data_root, tmp_path):
    claims = read_claims(spark, os.path.join(data_root, "odd"))
    run = S.run_validation_suite(spark, claims, str(tmp_path / "val"))
    expected = S.validation_sets(claims)
    assert list(run.tables) == list(expected)
    for name, make in expected.items():
        got = spark.read.parquet(run.tables[name])
        want = make()
        assert got.columns == want.columns, name
        assert _rows(got) == _rows(want), name


def test_quarantine_split_is_whole(spark, data_root, tmp_path):
    claims = read_claims(spark, os.path.join(data_root, "odd"))
    run = S.split_and_write_quarantine(spark, claims, str(tmp_path / "q"))
    clean = spark.read.parquet(run.tables["clean"])
    quarantine = spark.read.parquet(run.tables["quarantine"])
    assert clean.count() + quarantine.count() == claims.count()
    assert quarantine.where("size(failed_checks) = 0").count() == 0


def test_runs_keep_filters_and_accept_tables_without_findings(spark, data_root, tmp_path):
    claims = read_claims(spark, os.path.join(data_root, "sf0.001"))
    some = claims.where("plan_type = 'Medicaid'")
    assert S.refresh_dashboard(spark, some, str(tmp_path / "some")).headline.first()[0] == some.count()
    none = claims.where("claim_id = 'none'")
    row = S.run_validation_suite(spark, none, str(tmp_path / "none")).headline.first()
    assert tuple(row) == (0, 0, None, "D")
    split = S.split_and_write_quarantine(spark, none, str(tmp_path / "split"))
    assert split.headline.count() == 0 and split.headline.columns == claims.columns


def test_intake_grades_every_file_and_loads_once(spark, tmp_path):
    from rxclaims.plans.csv_exchange import ingest_claim_lines
    from rxclaims.schema import CSV_LINES_SCHEMA
    from rxclaims.sources.csv_lines import HEADER

    def data(claim, flag):
        return ",".join([claim, *[""] * 20, flag])

    lines = spark.createDataFrame([
        ("good", 1, HEADER), ("good", 2, data("c1", "CLEAN")), ("good", 3, data("c2", "INVALID_NDC")), ("good", 4, "too,few"),
        ("good", 5, data("", '"' + "long" * 25_000 + '"')), ("bad", 1, "other header"), ("bad", 2, data("c3", "CLEAN")),
    ], CSV_LINES_SCHEMA)
    run = S.run_intake(spark, lines, str(tmp_path / "run"))
    got = {r.file_name: (r.total_records, r.total_errors, str(r.error_rate_pct), r.data_quality_grade) for r in run.headline.collect()}
    assert got == {"good": (2, 2, "100.00", "D"), "bad": (0, 0, "None", "D")}
    reasons = {(r.file_name, r.line_number): r.reason for r in spark.read.parquet(run.tables["quarantine"]).collect()}
    assert reasons == {("good", 4): "field_count", ("bad", 1): "bad_header", ("bad", 2): "bad_header"}
    again = ingest_claim_lines(spark, lines, run.tables["claims"], run.tables["quarantine"])
    assert again.count() == 3 and spark.read.parquet(run.tables["quarantine"]).count() == 3
