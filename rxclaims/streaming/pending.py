"""Lines of claim files that wait for their header line.

The stream appends arriving lines to a table; Spark's file sink records which files a restart has
already written, so no line is lost or repeated. The waiting lines are a view over that table, so
a file drops out of it as soon as its header arrives, in whatever order lines come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxclaims.schema import ARRIVALS_SCHEMA


def start_arrivals(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream's lines to the table at ``output``; stop when all present files are
    read, or go on with new files."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(output)


def pending_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines of files without a line 1: ``file_name, line_number, line, age_seconds``, the age
    counted up to the latest arrival of any line."""
    lines = spark.read.schema(ARRIVALS_SCHEMA).parquet(output)
    complete = lines.where("line_number = 1").select("file_name").distinct()
    latest = lines.agg(F.max("arrived_at").alias("latest"))
    age = F.floor(F.expr("timestampdiff(MICROSECOND, arrived_at, latest)") / 1_000_000)
    return (
        lines.join(complete, "file_name", "left_anti").join(latest, F.lit(True))
        .select("file_name", "line_number", "line", age.cast("long").alias("age_seconds"))
    )
