"""Alarms for incoming claim files whose header line stays away.

Time is the arrival time of the lines, so a replayed or delayed stream raises the same alarms. Each
file keeps a small state: when its first line came, and the lines that came so far. A timer
raises the alarm as soon as the lines of other files show that the file's time is over.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

HOUR = 3_600_000_000  # microseconds
ALARMS = "file_name string, first_arrived_at timestamp_ntz, overdue_at timestamp_ntz, waiting_lines long"


def _time(micros: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=micros)


def missing_header_alarms(lines: DataFrame, hours: int = 24) -> DataFrame:
    """A stream of alarms, one per file that had no header ``hours`` after its first line.

    ``lines`` is a stream of ``file_name, line_number, arrived_at``. A file whose header came in time
    stays known, so that its later lines raise no alarm; so does one whose alarm was raised.
    ``waiting_lines`` counts what had arrived by then. Times are compared to the millisecond.
    """
    allowed = hours * HOUR

    def watch(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, waiting, done = state.get if state.exists else (None, 0, False)
        if state.hasTimedOut:
            state.update((first, waiting, True))
            yield pd.DataFrame({"file_name": [key[0]], "first_arrived_at": [_time(first)], "overdue_at": [_time(first + allowed)], "waiting_lines": [waiting]})
            return
        arrived = pd.concat([c[["micros", "line_number"]] for c in chunks])
        if done:
            return
        first = int(arrived["micros"].min()) if first is None else min(first, int(arrived["micros"].min()))
        timely = arrived[arrived["micros"] <= first + allowed]
        waiting += len(timely)
        done = bool((timely["line_number"] == 1).any())
        state.update((first, waiting, done))
        if not done:
            # The first millisecond behind the file's time. It may have passed already: then at once.
            due = (first + allowed) // 1000 + 1
            state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))

    micros = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', arrived_at)")
    timed = lines.select("file_name", "line_number", micros.alias("micros")).withColumn("seen_at", F.timestamp_micros("micros"))
    return timed.withWatermark("seen_at", "0 seconds").groupBy("file_name").applyInPandasWithState(
        watch, ALARMS, "first long, waiting long, done boolean", "append", GroupStateTimeout.EventTimeTimeout
    )


def start_header_alarms(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True, hours: int = 24) -> StreamingQuery:
    """Append alarms to the table at ``output``. Its log of finished batches and the state in
    ``checkpoint`` keep a restart from losing or repeating any."""
    writer = missing_header_alarms(lines, hours).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(output)


def read_alarms(spark: SparkSession, output: str) -> DataFrame:
    """Every alarm raised so far."""
    return spark.read.schema(ALARMS).parquet(output)
