"""Streaming jobs count every row exactly once across a stop and restart.

Each test lays a small claims table out as arrival files, runs a job over the first half,
stops it, adds the second half and restarts it from the same checkpoint; the final result must
equal the batch computation over the whole table.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxclaims.operators import checks as C
from rxclaims.operators import reports as R
from rxclaims.operators.analytics import monthly_volume_trend
from rxclaims.sources.csv_lines import load_claim_lines
from rxclaims.sources.tables import read_claims, read_csv_lines
from rxclaims.streaming import jobs as J

PARTS = 4


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def claims(spark, data_root):
    return read_claims(spark, os.path.join(data_root, "odd")).cache()


def _arrive(df, folder, part_col, parts, which):
    """Write the given parts (0-based) of ``df`` to ``folder`` as separate files."""
    for p in which:
        df.where(F.col(part_col) == p).drop(part_col).coalesce(1).write.mode("append").parquet(folder)


def _run_twice(spark, tmp_path, df, start, read):
    landing = str(tmp_path / "landing")
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % PARTS)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _arrive(tagged, landing, "_part", PARTS, range(PARTS // 2))
    for q in start(landing, out, ck):
        J.run_to_end(q)
    _arrive(tagged, landing, "_part", PARTS, range(PARTS // 2, PARTS))
    for q in start(landing, out, ck):
        J.run_to_end(q)
    return read(out)


def _claims_job(spark, starter):
    def start(landing, out, ck):
        q = starter(J.claims_stream(spark, landing, max_files=1), out, ck)
        return q if isinstance(q, list) else [q]
    return start


def test_quality_summary_restart(spark, tmp_path, claims):
    got = _run_twice(spark, tmp_path, claims, _claims_job(spark, J.start_quality_summary),
                     lambda out: J.read_snapshot(spark, out))
    assert _rows(got) == _rows(C.executive_summary(claims))


def test_monthly_trend_restart(spark, tmp_path, claims):
    got = _run_twice(spark, tmp_path, claims, _claims_job(spark, J.start_monthly_trend),
                     lambda out: J.read_snapshot(spark, out))
    assert _rows(got) == _rows(monthly_volume_trend(claims, ordered=False))


def test_kpi_cards_restart(spark, tmp_path, claims):
    got = _run_twice(spark, tmp_path, claims, _claims_job(spark, J.start_kpi_cards),
                     lambda out: J.read_kpi_cards(spark, out))
    assert _rows(got) == _rows(R.kpi_cards(claims))


def test_alerts_restart(spark, tmp_path, claims):
    got = _run_twice(spark, tmp_path, claims, _claims_job(spark, J.start_violation_alerts),
                     lambda out: spark.read.parquet(out))
    assert _rows(got) == _rows(J.violation_alerts(claims))


def test_duplicates_restart(spark, tmp_path, claims):
    got = _run_twice(spark, tmp_path, claims, _claims_job(spark, J.start_duplicate_counts),
                     lambda out: J.read_duplicates(spark, out, chunk=3))
    assert _rows(got) == _rows(J.batch_duplicates(claims))


def test_csv_ingest_restart_with_lines_before_headers(spark, tmp_path, data_root):
    lines = read_csv_lines(spark, os.path.join(data_root, "sf0.001"))

    def start(landing, out, ck):
        return [J.start_csv_ingest(spark, J.csv_lines_stream(spark, landing, max_files=1), out, ck)]

    got = _run_twice(spark, tmp_path, lines, start, lambda out: J.read_ingested(spark, out))
    assert _rows(got) == _rows(load_claim_lines(lines))
