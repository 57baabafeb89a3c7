"""rxclaims: a Spark-native library for validating and reporting on pharmacy-benefit claims.

Subpackages:

* ``rxclaims.sources``   - typed readers and writers: Parquet tables, claim CSV files and lines
* ``rxclaims.functions`` - validation rules, report measures and display formats as Columns
* ``rxclaims.operators`` - checks, analytics, violation reports and report datasets
* ``rxclaims.plans``     - end-to-end jobs: validation run, dashboard refresh, quarantine, ingest
* ``rxclaims.streaming`` - Structured Streaming versions of ingest, summaries and alerts
* ``rxclaims.synth``     - reproducible synthetic claims with labelled defects
"""

from rxclaims.schema import CLAIMS_COLUMNS, CLAIMS_SCHEMA

__all__ = ["CLAIMS_COLUMNS", "CLAIMS_SCHEMA"]
