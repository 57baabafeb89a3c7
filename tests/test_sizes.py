"""Large catalogs, many categories and tables without labels; bounded files."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from rxclaims.operators.label_model import classify_defect_labels
from rxclaims.sources.csv_files import read_claims_csv, write_claims_csv
from rxclaims.sources.tables import read_catalog, read_claims
from rxclaims.synth.dataset import generate_claims_dataset
from rxclaims.synth.generator import generate_claims


def test_generator_takes_a_large_catalog(spark):
    catalog = spark.range(20_000).select(
        F.col("id").cast("int").alias("drug_index"), F.concat(F.lit("Drug "), "id").alias("drug_name"),
        F.lpad(F.col("id").cast("string"), 11, "0").alias("ndc_code"), F.lit("Tier 1").alias("drug_tier"),
        F.lit(Decimal("5.00")).cast("decimal(12,2)").alias("low_cost"), F.lit(Decimal("9.00")).cast("decimal(12,2)").alias("high_cost"),
    )
    claims = generate_claims(spark, catalog, n=2_000)
    assert claims.count() == 2_000 and claims.select("ndc_code").distinct().count() > 1_800


def test_label_model_takes_many_plans_and_no_labels(spark, data_root):
    claims = read_claims(spark, os.path.join(data_root, "sf0.001"))
    plans = claims.withColumn("plan_type", F.concat(F.lit("Plan "), F.pmod(F.xxhash64("claim_id"), F.lit(80))))
    assert classify_defect_labels(plans).where("predicted_flag is not null").count() == claims.count()
    none = classify_defect_labels(claims.withColumn("data_quality_flag", F.lit(None).cast("string")))
    assert none.count() == none.where("predicted_flag is null and split = 'unlabelled'").count() == claims.count()
    assert classify_defect_labels(claims.where("false")).count() == 0


def test_dataset_reports_its_labels(spark, data_root, tmp_path):
    out = generate_claims_dataset(spark, read_catalog(spark, os.path.join(data_root, "sf0.001")), str(tmp_path / "claims"))
    rows = spark.read.parquet(out.summary_path).collect()
    assert {(r.total_rows, r.flagged_rows, r.flagged_pct) for r in rows} == {(400, 60, Decimal("15.0"))}
    assert sum(r.label_count for r in rows) == 400 and {r.data_quality_flag: r.label_count for r in rows}["CLEAN"] == 340


def test_exported_files_are_bounded_and_can_be_split(spark, data_root, tmp_path):
    claims = read_claims(spark, os.path.join(data_root, "sf0.001")).limit(1_000)
    path = str(tmp_path / "csv")
    write_claims_csv(claims, path, rows_per_file=300)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) >= 4
    assert read_claims_csv(spark, path, multi_line=False).count() == read_claims_csv(spark, path).count() == 1_000
