"""CSV exchange jobs: export the claims book, check a round trip, ingest incoming files.

* :func:`export_claims_csv` writes the claims table as a folder of CSV files.
* :func:`claims_csv_round_trip` writes the table to a fresh folder and reads it back with the
  declared schema and header check.
* :func:`ingest_claim_lines` loads raw lines of incoming files into a claims table and a
  quarantine table. It appends only lines whose (file, line number) the target does not hold
  yet, so running it again over files already loaded adds nothing.
* :func:`merge_claim_feed` brings the claims book up to date from a feed of such lines.
* :func:`write_claim_history` keeps every version of every claim instead, with the time it held.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rxclaims.operators.ordered import in_order, previous_row
from rxclaims.schema import CLAIMS_COLUMNS, CLAIMS_SCHEMA
from rxclaims.session import fresh_folder
from rxclaims.sources.csv_files import claims_csv_lines, read_claims_csv, write_claims_csv
from rxclaims.sources.csv_lines import classify_lines, rejected_lines, typed_claims

LINE_KEY = ["file_name", "line_number"]
FILE_BUCKET = "file_bucket"
FILE_BUCKETS = 256
REASON_NO_CLAIM_ID = "missing_claim_id"


def export_claims_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV files under ``path``; return the data line written for each row."""
    write_claims_csv(df, path)
    return claims_csv_lines(df)


def claims_csv_round_trip(spark: SparkSession, df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as CSV to a fresh folder and read it back with the declared schema."""
    folder = path or fresh_folder(spark, "claims-csv")
    write_claims_csv(df, folder)
    return read_claims_csv(spark, folder)


def _bucketed(rows: DataFrame) -> DataFrame:
    return rows.withColumn(FILE_BUCKET, F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int"))


def _append_new(spark: SparkSession, rows: DataFrame, path: str, buckets: list[int]) -> None:
    """Append ``rows`` to the Parquet table at ``path``, leaving out (file, line) keys that it
    already holds. The table is partitioned by a bucket of the file name, so only the ``buckets``
    of the incoming files are read."""
    rows = _bucketed(rows)
    try:
        existing = spark.read.schema(rows.schema).parquet(path)
    except AnalysisException:  # the table does not exist yet
        existing = None
    if existing is not None:
        held = existing.where(F.col(FILE_BUCKET).isin(buckets)).select(FILE_BUCKET, *LINE_KEY)
        rows = rows.join(held, [FILE_BUCKET, *LINE_KEY], "left_anti").select(*rows.columns)
    rows.write.mode("append").partitionBy(FILE_BUCKET).parquet(path)


def ingest_claim_lines(
    spark: SparkSession, lines: DataFrame, claims_path: str, quarantine_path: str
) -> DataFrame:
    """Load incoming CSV lines: append accepted rows and quarantined lines, skipping lines a
    previous run already loaded. Returns the claims table's rows of the incoming files."""
    buckets = [r[0] for r in _bucketed(lines.select("file_name")).select(FILE_BUCKET).distinct().collect()]
    classified = classify_lines(lines)
    accepted = typed_claims(classified)
    _append_new(spark, accepted, claims_path, buckets)
    _append_new(spark, rejected_lines(classified), quarantine_path, buckets)
    loaded = spark.read.schema(_bucketed(accepted).schema).parquet(claims_path)
    files = _bucketed(lines.select("file_name").distinct())
    return loaded.where(F.col(FILE_BUCKET).isin(buckets)).join(
        files, [FILE_BUCKET, "file_name"], "left_semi"
    ).select(*accepted.columns)


def merge_claim_feed(
    spark: SparkSession, book: DataFrame, arrivals: DataFrame, claims_path: str, quarantine_path: str
) -> DataFrame:
    """Write the claims book brought up to date from ``arrivals``, and return it.

    For every claim ID of the feed its newest row, by arrival, file name and line number, takes
    the place of all rows that the book has under that ID. Rejected files and lines, and rows
    without a claim ID, go to the quarantine with a reason.
    """
    classified = classify_lines(arrivals, keep=["arrived_at"])
    rows = typed_claims(classified, keep=["arrived_at"])
    newest = (
        rows.where("claim_id is not null").groupBy("claim_id")
        .agg(F.max(F.struct("arrived_at", "file_name", "line_number", *CLAIMS_COLUMNS)).alias("row"))
    )
    kept = book.select(*CLAIMS_COLUMNS).join(newest.select("claim_id"), "claim_id", "left_anti")
    merged = kept.select(*CLAIMS_COLUMNS).union(newest.select(*(f"row.{c}" for c in CLAIMS_COLUMNS)))
    merged.write.parquet(claims_path)
    nameless = rows.where("claim_id is null").select("file_name", "line_number").join(
        arrivals.select("file_name", "line_number", "line"), ["file_name", "line_number"]
    ).select("file_name", "line_number", F.lit(REASON_NO_CLAIM_ID).alias("reason"), "line")
    rejected_lines(classified).union(nameless).write.parquet(quarantine_path)
    return spark.read.schema(CLAIMS_SCHEMA).parquet(claims_path)


def write_claim_history(spark: SparkSession, book: DataFrame, arrivals: DataFrame, folder: str) -> DataFrame:
    """Take ``arrivals`` into the feed kept in ``folder``, then write and return the history of all claims.

    The feed's accepted rows and its quarantine only grow, by lines that they do not hold yet, so taking in
    the same lines again changes nothing. The history holds each row of ``book`` and of the feed with
    ``valid_from`` and ``valid_to``: a version holds until the next one of its claim arrives, and the book's
    rows hold from the start. It goes to a new table in ``folder`` each time.
    """
    buckets = [r[0] for r in _bucketed(arrivals.select("file_name")).select(FILE_BUCKET).distinct().collect()]
    classified = classify_lines(arrivals, keep=["arrived_at"])
    rows = typed_claims(classified, keep=["arrived_at", "line"])
    accepted = rows.where("claim_id is not null").drop("line")
    nameless = rows.where("claim_id is null").select("file_name", "line_number", F.lit(REASON_NO_CLAIM_ID).alias("reason"), "line")
    _append_new(spark, accepted, f"{folder}/feed", buckets)
    _append_new(spark, rejected_lines(classified).union(nameless), f"{folder}/quarantine", buckets)

    feed = spark.read.schema(_bucketed(accepted).schema).parquet(f"{folder}/feed").drop(FILE_BUCKET)
    latest_first = in_order(feed, ["claim_id", F.desc("arrived_at"), F.desc("file_name"), F.desc("line_number")])
    versions = previous_row(latest_first, ["claim_id"], F.struct("arrived_at"), "next")
    first = feed.groupBy("claim_id").agg(F.min("arrived_at").alias("valid_to"))
    original = book.select(*CLAIMS_COLUMNS).join(first, "claim_id", "left").withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    history = original.select(*CLAIMS_COLUMNS, "valid_from", "valid_to").union(
        versions.select(*CLAIMS_COLUMNS, F.col("arrived_at").alias("valid_from"), F.col("next.arrived_at").alias("valid_to"))
    )
    path = f"{folder}/history-{uuid.uuid4().hex}"
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)
