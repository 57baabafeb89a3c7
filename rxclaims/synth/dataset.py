"""The generator end to end: clean claims, planted defects, one CSV folder and a label summary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxclaims.functions import measures as M
from rxclaims.sources.csv_files import read_claims_csv, write_claims_csv
from rxclaims.synth.generator import generate_claims, inject_defects


@dataclass
class GeneratedDataset:
    """The claims as read back from the written CSV folder, and the label summary as read back
    from the table beside it."""

    path: str
    summary_path: str
    claims: DataFrame
    summary: DataFrame


def label_summary(claims: DataFrame) -> DataFrame:
    """Row count, flagged count and percentage (one place), and the count of each label."""
    per_label = claims.groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("label_count"))
    totals = claims.agg(
        M.total_claims().alias("total_rows"), M.flagged_claims_count().alias("flagged_rows")
    )
    one = F.lit(1)
    return (
        per_label.withColumn("_one", one)
        .join(F.broadcast(totals.withColumn("_one", one)), "_one")
        .select(
            "total_rows", "flagged_rows",
            M.ratio_half_up("flagged_rows", "total_rows", 1, precision=4).alias("flagged_pct"),
            "data_quality_flag", "label_count",
        )
    )


def generate_claims_dataset(
    spark: SparkSession,
    catalog: DataFrame,
    path: str,
    n: int = 400,
    seed: int = 42,
    rate: float = 0.15,
    n_members: int | None = None,
) -> GeneratedDataset:
    """Generate ``n`` claims, plant defects in ``rate`` of them, write one CSV folder at
    ``path`` and read it back with the declared schema (empty strings come back NULL). The label
    summary is written as a table at ``path`` with ``-labels`` appended."""
    claims = inject_defects(generate_claims(spark, catalog, n, seed, n_members), rate, seed)
    write_claims_csv(claims, path)
    back = read_claims_csv(spark, path)
    summary, summary_path = label_summary(back), f"{path.rstrip('/')}-labels"
    summary.write.parquet(summary_path)
    return GeneratedDataset(path, summary_path, back, spark.read.schema(summary.schema).parquet(summary_path))
