"""Structured Streaming jobs over claims files as they arrive in a landing folder.

Every job keeps its progress (source offsets and operator state) in a checkpoint folder, so a
stopped job restarts where it left off and counts every row exactly once:

* Stateless jobs (violation alerts, predicted labels) append to a Parquet file sink, whose
  commit log makes the output exactly-once.
* Running aggregates (quality summary, monthly trend, KPI cards) keep their groups in the
  state store and write the complete result of each micro-batch as a snapshot
  (:func:`write_snapshot`). Snapshots alternate between two slots, so a batch that fails
  mid-write never hides the previous complete result, and a replayed batch rewrites its own
  slot with the same rows. The state is one row per month, or one row in all.
* Exact distinct members are kept by a streaming de-duplication on ``member_id`` whose first
  sightings go to a file sink; the state is distributed over the state store partitions.
* Repeat-submission detection keeps a running count per (member, drug code, dispensing date,
  claim ID) in a state store on disk, as there are nearly as many as claims; each batch's changed counts are written under the batch ID,
  and the numbering is computed from the latest counts, late and out-of-order rows included.
* CSV ingest keeps a registry of each file's header verdict and parks lines whose header has
  not arrived yet, so a header always decides before any of its file's lines is accepted.

No watermark is used: a claim may arrive any time after it is dispensed and must still count.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from rxclaims.functions import measures as M
from rxclaims.functions.rules import is_labelled_error, row_check_predicates
from rxclaims.operators.analytics import with_totals
from rxclaims.operators.checks import duplicate_claim_detection
from rxclaims.operators.label_model import CONFIDENCE, PREDICTED, predict_labels
from rxclaims.operators.numbering import number_within_groups
from rxclaims.schema import CLAIMS_SCHEMA, CSV_LINES_SCHEMA, DUPLICATE_KEY, MONEY_SUM
from rxclaims.sources.csv_lines import classify_lines, rejected_lines, typed_claims

BATCH = "_batch"

_STORE = "spark.sql.streaming.stateStore."
#: State that grows with the stream is kept on the executors' disks; only changes are saved per batch.
STATE_ON_DISK = {
    _STORE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _STORE + "rocksdb.changelogCheckpointing.enabled": "true",
    _STORE + "rocksdb.boundedMemoryUsage": "true",
    _STORE + "rocksdb.trackTotalNumberOfRows": "false",
}


# --- sources ------------------------------------------------------------------------------

def claims_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Claims Parquet files arriving in ``folder``, read with the declared schema."""
    reader = spark.readStream.schema(CLAIMS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def csv_lines_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Raw claim CSV lines (file_name, line_number, line) arriving as Parquet in ``folder``."""
    reader = spark.readStream.schema(CSV_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(
    writer_df: DataFrame, checkpoint: str, mode: str,
    batch_fn: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    w = writer_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").start(path)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk; the session's own settings come back after."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# --- snapshots of running aggregates ---------------------------------------------------------

def write_snapshot(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's complete result to the slot for its batch ID."""
    slot = os.path.join(path, f"slot={batch_id % 2}")
    batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(slot)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete snapshot written by :func:`write_snapshot`."""
    both = spark.read.parquet(path)
    latest = both.agg(F.max(BATCH).alias("_latest"))
    return both.join(F.broadcast(latest), both[BATCH] == latest["_latest"]).drop(
        BATCH, "_latest", "slot"
    )


def _snapshot_query(agg: DataFrame, output: str, checkpoint: str, available_now: bool):
    return _start(agg, checkpoint, "complete",
                  batch_fn=lambda b, i: write_snapshot(b, i, output), available_now=available_now)


def start_quality_summary(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Live executive summary: records, labelled errors, error percentage and grade."""
    counts = stream.agg(
        F.count("claim_id").alias("total_records"),
        F.count_if(is_labelled_error()).alias("total_errors"),
    )
    pct = M.ratio_half_up("total_errors", "total_records", 2)
    summary = counts.select(
        "total_records", "total_errors", pct.alias("error_rate_pct"),
        M.quality_grade(pct).alias("data_quality_grade"),
    )
    return _snapshot_query(summary, output, checkpoint, available_now)


def start_monthly_trend(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Live claim count and paid total per dispensing year and month, late claims included."""
    trend = stream.groupBy(
        F.year("dispensing_date").alias("claim_year"), F.month("dispensing_date").alias("claim_month")
    ).agg(F.count("claim_id").alias("claim_count"),
          F.sum("paid_amount").cast(MONEY_SUM).alias("total_paid"))
    return _snapshot_query(trend, output, checkpoint, available_now)


def start_kpi_cards(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Live KPI cards: a running aggregate plus a distinct-member sink (two queries)."""
    totals = stream.agg(
        M.total_claims().alias("total_claims"),
        M.total_paid().alias("total_paid"),
        M.total_plan_paid().alias("total_plan_paid"),
        M.flagged_claims_count().alias("flagged_claims"),
    )
    members = stream.where(F.col("member_id").isNotNull()).select("member_id").dropDuplicates(
        ["member_id"]
    )
    return [
        _snapshot_query(totals, os.path.join(output, "totals"),
                        os.path.join(checkpoint, "totals"), available_now),
        _start(members, os.path.join(checkpoint, "members"), "append",
               path=os.path.join(output, "members"), available_now=available_now),
    ]


def read_kpi_cards(spark: SparkSession, output: str) -> DataFrame:
    """The KPI cards from the latest totals snapshot and the distinct-member sink."""
    totals = read_snapshot(spark, os.path.join(output, "totals"))
    try:
        members = spark.read.parquet(os.path.join(output, "members")).agg(
            F.count("member_id").alias("total_members")
        )
    except AnalysisException:
        members = spark.createDataFrame([(0,)], "total_members long")
    rate = F.coalesce(
        F.try_divide(F.col("flagged_claims").cast("double"), F.col("total_claims").cast("double")),
        F.lit(0.0),
    )
    cards = with_totals(totals, members)
    return cards.select(
        "total_claims", "total_members", "total_paid", "total_plan_paid",
        rate.alias("error_rate"), M.error_rate_band(rate).alias("error_rate_band"),
    )


# --- alerts --------------------------------------------------------------------------------

def violation_alerts(rows: DataFrame) -> DataFrame:
    """One alert per row and row-level check it fails (works on a stream or a table)."""
    preds = row_check_predicates()
    failed = F.filter(
        F.array(*[F.when(p, F.lit(name)) for name, p in preds.items()]), lambda x: x.isNotNull()
    )
    return rows.select(
        "claim_id", "member_id", "pharmacy_id", F.explode(failed).alias("check_name"),
        "data_quality_flag",
    )


def start_violation_alerts(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append an alert row for every arriving row that fails a row-level check."""
    return _start(violation_alerts(stream), checkpoint, "append", path=output,
                  available_now=available_now)


# --- predicted labels ---------------------------------------------------------------------

def start_label_predictions(
    stream: DataFrame, model: PipelineModel, output: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every arriving claim row with the defect label the fitted model predicts for
    it (see :mod:`rxclaims.operators.label_model`); the features are row-level, so no state
    is kept between micro-batches."""
    scored = predict_labels(model, stream).select(
        "claim_id", "member_id", "data_quality_flag", PREDICTED, CONFIDENCE
    )
    return _start(scored, checkpoint, "append", path=output, available_now=available_now)


# --- repeat submissions --------------------------------------------------------------------

def start_duplicate_counts(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a running row count per repeat group and claim ID; write each batch's changes."""
    counts = stream.groupBy(*DUPLICATE_KEY, "claim_id").agg(F.count(F.lit(1)).alias("rows"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(output, f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(path)

    with _state_on_disk(stream.sparkSession):
        return _start(counts, checkpoint, "update", batch_fn=write_changes, available_now=available_now)


def read_duplicates(spark: SparkSession, output: str, chunk: int = 100_000) -> DataFrame:
    """Repeat submissions from the latest counts: rows numbered 2 or higher per group.

    A (group, claim ID) seen ``k`` times stands for ``k`` rows. Only groups holding two or
    more rows are kept; their rows are re-expanded in chunks of at most ``chunk`` rows spread
    over tasks, then numbered with the skew-safe operator.
    """
    counts = spark.read.parquet(output).groupBy(*DUPLICATE_KEY, "claim_id").agg(
        F.max("rows").alias("rows")
    )
    key_alias = [(k, f"_grp_{k}") for k in DUPLICATE_KEY]
    repeated = (
        counts.groupBy(*[F.col(k).alias(a) for k, a in key_alias])
        .agg(F.sum("rows").alias("_group_rows"))
        .where(F.col("_group_rows") >= 2)
    )
    on = None
    for k, a in key_alias:
        term = counts[k].eqNullSafe(repeated[a])
        on = term if on is None else on & term
    latest = counts.join(repeated, on, "left_semi")
    starts = latest.select(
        *DUPLICATE_KEY, "claim_id", "rows",
        F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(chunk))).alias("_start"),
    ).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    expanded = starts.select(
        *DUPLICATE_KEY, "claim_id",
        F.explode(F.sequence(F.col("_start"), F.least(F.col("_start") + chunk, F.col("rows")) - 1))
        .alias("_copy"),
    ).drop("_copy")
    numbered = number_within_groups(expanded, DUPLICATE_KEY, ["claim_id"], name="occurrence_number")
    return numbered.where(F.col("occurrence_number") > 1).select(
        "claim_id", "member_id", "ndc_code", "dispensing_date", "occurrence_number"
    )


def batch_duplicates(claims: DataFrame) -> DataFrame:
    """The same result over a whole table, for comparison with the streaming job."""
    return duplicate_claim_detection(claims, ordered=False).drop("paid_amount")


# --- CSV ingest ----------------------------------------------------------------------------

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_batch(spark: SparkSession, lines: DataFrame, batch_id: int, output: str) -> None:
    """Process one micro-batch of CSV lines; rewriting the same batch gives the same files.

    Line 1 of each arriving file goes to ``registry``. Lines of files whose line 1 has arrived
    (now or earlier) are typed into ``claims`` or sent to ``quarantine`` with a reason; lines
    of files whose line 1 has not arrived are written to ``pending`` once, and read again in
    the batch that brings it.
    """
    batch_dir = f"batch={batch_id}"
    registry_path, pending_path = (os.path.join(output, name) for name in ("registry", "pending"))
    arrived = lines.where(F.col("line_number") == 1).select("file_name", "line")
    earlier = _read_or_none(spark, registry_path)
    headers = new = arrived
    if earlier is not None:
        earlier = earlier.where(F.col("batch") < batch_id).select("file_name", "line")
        headers, new = arrived.unionByName(earlier), arrived.join(earlier, "file_name", "left_anti")
    ready = lines.join(headers, "file_name", "left_semi")
    waiting = lines.join(headers, "file_name", "left_anti")
    pending = _read_or_none(spark, pending_path)
    if pending is not None:
        released = pending.where(F.col("batch") < batch_id).join(new, "file_name", "left_semi")
        ready = ready.unionByName(released.select(*lines.columns))
    classified = classify_lines(ready, headers)
    arrived.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
        os.path.join(registry_path, batch_dir)
    )
    typed_claims(classified).write.mode("overwrite").parquet(
        os.path.join(output, "claims", batch_dir)
    )
    rejected_lines(classified).write.mode("overwrite").parquet(
        os.path.join(output, "quarantine", batch_dir)
    )
    waiting.write.mode("overwrite").parquet(os.path.join(pending_path, batch_dir))


def start_csv_ingest(
    spark: SparkSession, stream: DataFrame, output: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuously load arriving claim CSV lines into typed claims and a quarantine."""
    return _start(stream, checkpoint, "append",
                  batch_fn=lambda b, i: ingest_batch(spark, b, i, output),
                  available_now=available_now)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Every claims row the ingest job has accepted so far."""
    return spark.read.parquet(os.path.join(output, "claims")).drop("batch")


def read_ingest_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Every line the ingest job has rejected so far, with its reason."""
    return spark.read.parquet(os.path.join(output, "quarantine")).drop("batch")
