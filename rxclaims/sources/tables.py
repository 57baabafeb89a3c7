"""Readers for the stored tables: the typed claims book, raw claim CSV lines, the drug catalog.

Tables are Parquet at rest and are always read with the declared schema, never inferred, so a
file written with a drifting schema fails loudly instead of silently retyping a column.
Column pruning and filter pushdown reach the Parquet scan, because every operator downstream
is a lazy DataFrame expression.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rxclaims.schema import ARRIVALS_SCHEMA, CATALOG_SCHEMA, CLAIMS_SCHEMA, CSV_LINES_SCHEMA

CLAIMS_TABLE = "pharmacy_claims"
CSV_LINES_TABLE = "claim_csv_lines"
ARRIVALS_TABLE = "claim_line_arrivals"
CATALOG_TABLE = "drug_catalog"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def scan_claims(spark: SparkSession, source: str) -> DataFrame:
    """The claims table at a Parquet path, or a catalog table name, with the declared schema."""
    if source.endswith(".parquet") or os.sep in source:
        return spark.read.schema(CLAIMS_SCHEMA).parquet(source)
    return spark.table(source).select(*CLAIMS_SCHEMA.fieldNames())


def read_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``pharmacy_claims`` table of a folder of Parquet tables."""
    return scan_claims(spark, table_path(base_dir, CLAIMS_TABLE))


def read_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``claim_csv_lines`` table: one row per physical line of incoming claim files."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(base_dir, CSV_LINES_TABLE))


def read_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``drug_catalog`` table (30 drugs; it does not grow with the claims)."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(table_path(base_dir, CATALOG_TABLE))


def read_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``claim_line_arrivals`` table: lines of a later feed, with their arrival times."""
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(table_path(base_dir, ARRIVALS_TABLE))


def stream_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same table as a stream of its files. A stream takes a folder or a pattern, not a single
    file; the pattern matches the table in either form."""
    path = table_path(base_dir, ARRIVALS_TABLE)
    return spark.readStream.schema(ARRIVALS_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")
