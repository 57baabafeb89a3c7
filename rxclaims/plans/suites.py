"""End-to-end batch runs: the validation suite, the dashboard refresh and the quarantine split.

Each run works on the claims as given, filters included. A DataFrame read from a path keeps the
list of files that it found then, so all result sets see the same rows even if the table grows.
Result sets are written as Parquet tables under one output folder, one sub-folder each. Every
result set is its own Spark job over the narrow set of columns it needs; no run caches the
claims table, so a run's memory needs do not grow with the table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rxclaims.functions import measures as M
from rxclaims.operators import analytics as A
from rxclaims.operators import checks as C
from rxclaims.operators import reports as R
from rxclaims.operators import validation_passes as V
from rxclaims.operators.dashboard_cube import dashboard_cube, datasets_from_cube, kpi_from_measures
from rxclaims.operators.violations import FAILED_CHECKS, with_check_flags
from rxclaims.plans.csv_exchange import ingest_claim_lines
from rxclaims.schema import CLAIMS_COLUMNS, CLAIMS_SCHEMA, CLEAN


@dataclass
class RunResult:
    """Where a run wrote its result sets, and the headline result it returns."""

    output: str
    tables: dict[str, str] = field(default_factory=dict)
    headline: DataFrame | None = None


def _write_all(
    sets: dict[str, Callable[[], DataFrame]], output: str, mode: str
) -> dict[str, str]:
    written = {}
    for name, make in sets.items():
        path = os.path.join(output, name)
        make().write.mode(mode).parquet(path)
        written[name] = path
    return written


def validation_sets(claims: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The eleven audit and summary result sets of the validation run, in run order."""
    return {
        "record_count_audit": lambda: C.record_count_audit(claims),
        "completeness_check": lambda: C.completeness_check(claims),
        "ndc_format_validation": lambda: C.ndc_format_validation(claims, ordered=False),
        "date_integrity_check": lambda: C.date_integrity_check(claims, ordered=False),
        "copay_logic_check": lambda: C.copay_logic_check(claims, ordered=False),
        "formulary_conflict_check": lambda: C.formulary_conflict_check(claims, ordered=False),
        "duplicate_claim_detection": lambda: C.duplicate_claim_detection(claims, ordered=False),
        "rejection_code_distribution": lambda: A.rejection_code_distribution(claims, ordered=False),
        "drug_tier_spend_summary": lambda: A.drug_tier_spend_summary(claims, ordered=False),
        "monthly_volume_trend": lambda: A.monthly_volume_trend(claims, ordered=False),
        "executive_summary": lambda: C.executive_summary(claims),
    }


def run_validation_suite(
    spark: SparkSession, claims: DataFrame, output: str, mode: str = "errorifexists"
) -> RunResult:
    """Write the eleven result sets of the validation run; return the graded summary.

    Four passes over the claims instead of eleven: one global aggregate for the record
    audit, completeness counts and executive summary; one scan that lists the rows failing
    the drug-code, date, copay and formulary checks; the repeat-submission numbering; and one
    grouped pass for the rejection, tier and month summaries. :func:`validation_sets` gives
    the same result sets one query each.
    """
    stage = os.path.join(output, "_stage")
    tables: dict[str, str] = {}

    audit_path = os.path.join(stage, "audit")
    V.audit_aggregate(claims).write.mode(mode).parquet(audit_path)
    audit = spark.read.parquet(audit_path)
    lists_path = os.path.join(stage, "violation_lists")
    found = V.violation_lists(claims)
    found.write.mode(mode).partitionBy(V.RESULT_SET).parquet(lists_path)
    lists = spark.read.schema(found.schema).parquet(lists_path)
    summary_path = os.path.join(stage, "summaries")
    V.summary_cube(claims).write.mode(mode).parquet(summary_path)
    summaries = spark.read.parquet(summary_path)

    sets: dict[str, Callable[[], DataFrame]] = {
        "record_count_audit": lambda: V.audit_record_counts(audit),
        "completeness_check": lambda: V.audit_completeness(audit),
        **{name: (lambda n=name: V.violation_list(lists, n)) for name in V.LIST_COLUMNS},
        "duplicate_claim_detection": lambda: C.duplicate_claim_detection(claims, ordered=False),
        **{name: (lambda n=name: V.summary_from_cube(summaries, n)) for name in V.SUMMARIES},
        "executive_summary": lambda: V.audit_executive_summary(audit),
    }
    order = list(validation_sets(claims))
    tables = _write_all({name: sets[name] for name in order}, output, mode)
    headline = spark.read.parquet(tables["executive_summary"])
    return RunResult(output, tables, headline)


def dashboard_sets(
    claims: DataFrame, plan_types: Sequence[str] | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Every dataset behind the three dashboard pages, under one plan selection."""
    sel = R.slice_by_plan(claims, plan_types)
    return {
        # executive page
        "kpi_cards": lambda: R.kpi_cards(sel),
        "claims_by_status": lambda: R.claims_by_status(sel),
        "monthly_trend": lambda: R.monthly_trend(sel, ordered=False),
        # data quality page
        "flagged_records": lambda: R.flagged_records(sel),
        "error_type_distribution": lambda: R.error_type_distribution(sel, ordered=False),
        "error_rate_by_plan": lambda: R.error_rate_by_plan(sel),
        # spend and drug page
        "volume_by_tier": lambda: R.volume_by_tier(sel, ordered=False),
        "top_drugs_by_paid": lambda: R.top_drugs_by_paid(sel, ordered=False),
        "formulary_breakdown": lambda: R.formulary_breakdown(sel),
        # tooltips and calendar
        "tooltip_metrics": lambda: R.tooltip_metrics(sel),
        "date_dimension": lambda: R.date_dimension(sel),
    }


def refresh_dashboard(
    spark: SparkSession,
    claims: DataFrame,
    output: str,
    plan_types: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> RunResult:
    """Write every dashboard dataset under one plan selection; return the KPI cards.

    Three passes over the claims, whatever the number of visuals: the cube behind all grouped
    datasets (written once under ``_cube`` and read back), the KPI cards, and the flagged
    records table. :func:`dashboard_sets` gives the same datasets one query each.
    """
    sel = R.slice_by_plan(claims, plan_types)
    cube_path = os.path.join(output, "_cube")
    dashboard_cube(sel).write.mode(mode).parquet(cube_path)
    from_cube = datasets_from_cube(spark.read.parquet(cube_path))
    sets: dict[str, Callable[[], DataFrame]] = {
        "kpi_cards": lambda: kpi_from_measures(sel),
        "flagged_records": lambda: R.flagged_records(sel),
    }
    sets.update({name: (lambda d=d: d) for name, d in from_cube.items()})
    tables = _write_all(sets, output, mode)
    return RunResult(output, tables, spark.read.parquet(tables["kpi_cards"]))


def split_and_write_quarantine(
    spark: SparkSession, claims: DataFrame, output: str, mode: str = "errorifexists"
) -> RunResult:
    """Write the passing rows as the clean claims table and the failing rows, with their
    failed check names, as the quarantine table. Each row is written once: the two tables are the two
    partitions of one write."""
    flagged = with_check_flags(claims.select(*CLAIMS_COLUMNS)).select(*CLAIMS_COLUMNS, FAILED_CHECKS)
    table = F.when(F.size("failed_checks") == 0, "clean").otherwise("quarantine")
    flagged.withColumn("table", table).write.mode(mode).partitionBy("table").parquet(output)
    tables = {name: os.path.join(output, f"table={name}") for name in ("clean", "quarantine")}
    for path in tables.values():
        try:
            spark.read.schema(flagged.schema).parquet(path)
        except AnalysisException:  # no row belongs to this table
            flagged.limit(0).write.parquet(path)
    return RunResult(output, tables, spark.read.schema(CLAIMS_SCHEMA).parquet(tables["clean"]))


def run_intake(spark: SparkSession, lines: DataFrame, output: str) -> RunResult:
    """Load incoming claim files, validate and report on the loaded claims, and grade every file.

    Writes the loaded claims, the quarantine, the eleven validation result sets and the dashboard
    datasets under ``output``; returns one graded row per file, rejected files included.
    """
    tables = {name: os.path.join(output, name) for name in ("claims", "quarantine")}
    loaded = ingest_claim_lines(spark, lines, tables["claims"], tables["quarantine"])
    claims = loaded.select(*CLAIMS_COLUMNS)
    tables |= run_validation_suite(spark, claims, os.path.join(output, "validation")).tables
    tables |= refresh_dashboard(spark, claims, os.path.join(output, "dashboard")).tables
    flag = F.col("data_quality_flag")
    counts = loaded.groupBy("file_name").agg(
        F.count("claim_id").alias("records"), F.count(F.when(flag != CLEAN, flag)).alias("errors")
    )
    files = lines.select("file_name").distinct().join(counts, "file_name", "left").fillna(0, ["records", "errors"])
    rate = M.ratio_half_up("errors", "records", places=2, precision=12)
    graded = files.select(
        "file_name", F.col("records").alias("total_records"), F.col("errors").alias("total_errors"),
        rate.alias("error_rate_pct"), M.quality_grade(rate).alias("data_quality_grade"),
    )
    return RunResult(output, tables, graded)
