"""Months in which a pharmacy's error rate moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.functions.rules import is_flagged
from rxclaims.operators.analytics import month_start

EQUAL = 1e-9
PRICE = 2.0  # of a cut, times the logarithm of the pharmacy's rows


def _score(rows: int, flagged: int) -> float:
    return sum(k * log(k / rows) for k in (flagged, rows - flagged) if k)


def best_cuts(counts: list[tuple[int, int]]) -> list[int]:
    """Where to cut a row of months, given as (rows, flagged), so that each run has a rate of its own.

    The cuts with the greatest likelihood less the price of each cut; among equals the fewest, then
    the earliest. Each month's best cuts build on those of earlier months, with running totals for
    the counts of a run.
    """
    totals = [(0, 0)]
    for rows, flagged in counts:
        totals.append((totals[-1][0] + rows, totals[-1][1] + flagged))
    price = PRICE * log(totals[-1][0])
    best: list[tuple[float, list[int]]] = [(price, [])]  # the first run needs no cut
    for end in range(1, len(totals)):
        chosen = None
        for start in range(end):
            score, cuts = best[start]
            score += _score(totals[end][0] - totals[start][0], totals[end][1] - totals[start][1]) - price
            cuts = [*cuts, start] if start else cuts
            if chosen is None or score > chosen[0] + EQUAL or (score >= chosen[0] - EQUAL and (len(cuts), cuts) < (len(chosen[1]), chosen[1])):
                chosen = score, cuts
        best.append(chosen)
    return best[-1][1]


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for pharmacy, months in zip(batch["pharmacy_id"].to_pylist(), batch["months"].to_pylist()):
            cuts = best_cuts([(m["rows"], m["flagged"]) for m in months])
            runs = [months[a:b] for a, b in zip([0, *cuts], [*cuts, len(months)])]
            rates = [sum(m["flagged"] for m in run) / sum(m["rows"] for m in run) for run in runs]
            out += [(pharmacy, months[cut]["month"], *rates[k : k + 2]) for k, cut in enumerate(cuts)]
        kinds = [pa.string(), pa.date32(), pa.float64(), pa.float64()]
        names = ["pharmacy_id", "month_start", "rate_before", "rate_after"]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)


def pharmacy_error_shifts(claims: DataFrame) -> DataFrame:
    """One row per pharmacy and month from which on its share of flagged claims was another.

    Claims are counted by pharmacy and month first, so that even the largest pharmacy is a short
    list of months when its cuts are searched.
    """
    rows = claims.where("pharmacy_id is not null and dispensing_date is not null")
    monthly = rows.groupBy("pharmacy_id", month_start().alias("month")).agg(F.count("*").alias("rows"), F.count_if(is_flagged()).alias("flagged"))
    months = monthly.groupBy("pharmacy_id").agg(F.sort_array(F.collect_list(F.struct("month", "rows", "flagged"))).alias("months"))
    return months.mapInArrow(_shifts, "pharmacy_id string, month_start date, rate_before double, rate_after double")
