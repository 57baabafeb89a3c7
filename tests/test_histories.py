"""Quantile summaries, error-rate shifts, header alarms and claim versions, with expected values."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations
from math import log

from rows import claim, claims, day

from rxclaims.operators import error_shifts
from rxclaims.operators.paid_quantiles import paid_quantiles_by_drug, write_monthly_summaries
from rxclaims.plans import csv_exchange
from rxclaims.schema import ARRIVALS_SCHEMA, CLAIMS_COLUMNS
from rxclaims.streaming import header_alarms


def test_quantiles_of_every_span(spark, tmp_path):
    rng, rows, amounts = random.Random(11), [], defaultdict(list)
    for drug, count in (("A", 3000), ("B", 7), (None, 200)):
        for _ in range(count):
            when = rng.choice([1, 1, 1, 40, 70, 130])
            paid = Decimal(rng.choice([5, 5, rng.randint(1, 900), rng.randint(-3, 3), 400 + when]))
            rows.append(claim("x", when, drug_name=drug, paid_amount=paid))
            amounts[drug, day(when).replace(day=1)].append(paid)
    rows += [claim("y", drug_name="A"), claim("z", drug_name="C", paid_amount=Decimal(1)) | {"dispensing_date": None}]
    write_monthly_summaries(claims(spark, *rows), str(tmp_path / "summaries"))
    got = paid_quantiles_by_drug(spark, str(tmp_path / "summaries")).collect()
    months = defaultdict(list)
    for drug, month in amounts:
        months[drug].append(month)
    assert len(got) == sum(len(m) * (len(m) + 1) // 2 for m in months.values())
    for r in got:
        own = [a for (drug, month), v in amounts.items() if drug == r.drug_name and r.first_month <= month <= r.last_month for a in v]
        assert r.claim_count == len(own)
        for value, share in ((r.median_paid, 0.5), (r.p95_paid, 0.95)):
            assert sum(a < value for a in own) <= (share + 0.01) * len(own) and sum(a <= value for a in own) >= (share - 0.01) * len(own)


def test_cuts_are_the_likeliest():
    assert error_shifts.best_cuts([(100, 5), (100, 6), (100, 60), (100, 55), (100, 4)]) == [2, 4]
    assert error_shifts.best_cuts([(9, 0)]) == error_shifts.best_cuts([(9, 0), (2, 0), (5, 0)]) == []
    rng = random.Random(12)
    for _ in range(150):
        counts = [(n, rng.choice([0, n, rng.randint(0, n)])) for n in (rng.choice([1, 4, 4, 30]) for _ in range(rng.randint(1, 7)))]

        def total(cuts):
            score = -2 * log(sum(n for n, _ in counts)) * len(cuts)
            for a, b in zip((0, *cuts), (*cuts, len(counts))):
                n, e = (sum(c[k] for c in counts[a:b]) for k in (0, 1))
                score += sum(k * log(k / n) for k in (e, n - e) if k)
            return score

        every = [c for k in range(len(counts)) for c in combinations(range(1, len(counts)), k)]
        best = max(map(total, every))
        assert error_shifts.best_cuts(counts) == list(min((len(c), c) for c in every if total(c) >= best - 1e-9)[1])


def test_shifts_of_pharmacies(spark):
    rows = [claim(f"{m}{i}", 1 + 31 * m, pharmacy_id="P1", data_quality_flag="CLEAN" if i % 10 or m < 2 else None) for m in range(4) for i in range(400)]
    rows += [claim("x", 1, pharmacy_id="P2", data_quality_flag="CLEAN"), claim("y", 1)]
    assert [tuple(r) for r in error_shifts.pharmacy_error_shifts(claims(spark, *rows)).collect()] == [("P1", date(2024, 3, 1), 0.0, 0.1)]
    assert error_shifts.pharmacy_error_shifts(claims(spark)).count() == 0


def test_alarms_while_the_stream_runs(spark, tmp_path):
    source, out, progress = (str(tmp_path / n) for n in ("source", "alarms", "progress"))
    start = datetime(2026, 3, 29, 1, 30)

    def arrive(*rows):
        lines = [(name, number, "x", start + timedelta(hours=hours)) for name, number, hours in rows]
        spark.createDataFrame(lines, ARRIVALS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(ARRIVALS_SCHEMA).parquet(source)
        header_alarms.start_header_alarms(stream, out, progress).awaitTermination()
        return sorted((r.file_name, (r.overdue_at - start) / timedelta(hours=1), r.waiting_lines) for r in header_alarms.read_alarms(spark, out).collect())

    assert arrive(("late", 2, 0), ("late", 3, 1), ("good", 2, 0), ("good", 1, 24)) == []
    assert arrive(("other", 5, 24.5), ("late", 4, 24.5), ("late", 1, 25)) == [("late", 24, 2)]
    assert arrive(("late", 6, 60), ("good", 9, 60), ("new", 2, 60)) == [("late", 24, 2), ("other", 48.5, 1)]


def feed(spark, *lines):
    """Feed lines (made up for the test): file, line number, claim ID, status and hour of arrival."""
    fields = {c: i for i, c in enumerate(CLAIMS_COLUMNS)}
    rows = []
    for name, number, claim_id, status, hour in lines:
        values = [""] * len(fields)
        values[fields["claim_id"]], values[fields["claim_status"]] = claim_id, status
        rows.append((name, number, ",".join(CLAIMS_COLUMNS) if number == 1 else ",".join(values), datetime(2026, 1, 1, hour)))
    return spark.createDataFrame(rows, ARRIVALS_SCHEMA)


def test_versions_of_claims(spark, tmp_path):
    book = claims(spark, claim("a"), claim("a"), claim("b"), claim(None))
    lines = feed(
        spark, ("f", 1, "", "", 1), ("f", 2, "a", "Rejected", 2), ("f", 3, "a", "Reversed", 2), ("f", 4, "c", "Paid", 3), ("f", 5, "", "Paid", 3),
        ("g", 1, "", "", 1), ("g", 2, "a", "Paid", 9), ("no header", 2, "b", "Paid", 9),
    )
    hour = lambda t: t and t.hour
    for _ in range(2):
        got = csv_exchange.write_claim_history(spark, book, lines, str(tmp_path)).collect()
        assert sorted((r.claim_id or "", r.claim_status, hour(r.valid_from) or 0, hour(r.valid_to)) for r in got if r.claim_id != "a" or r.valid_from) == [
            ("", "Paid", 0, None), ("a", "Paid", 9, None), ("a", "Rejected", 2, 2), ("a", "Reversed", 2, 9), ("b", "Paid", 0, None), ("c", "Paid", 3, None),
        ]
        assert [hour(r.valid_to) for r in got if r.claim_id == "a" and not r.valid_from] == [2, 2]
        refused = spark.read.parquet(str(tmp_path / "quarantine")).collect()
        assert sorted((r.file_name, r.line_number, r.reason) for r in refused) == [("f", 5, "missing_claim_id"), ("no header", 2, "missing_header")]


def test_merged_book_holds_the_latest_rows(spark, tmp_path):
    book = claims(spark, claim("a"), claim("a"), claim("b"), claim(None), claim("d", status="Rejected"))
    lines = feed(
        spark, ("f", 1, "", "", 1), ("f", 2, "a", "Rejected", 2), ("f", 3, "a", "Reversed", 2), ("f", 4, "c", "Paid", 3), ("f", 5, "", "Paid", 3),
        ("e", 1, "", "", 1), ("e", 9, "a", "Paid", 2), ("no header", 2, "b", "Rejected", 9),
    )
    once = csv_exchange.merge_claim_feed(spark, book, lines, str(tmp_path / "1"), str(tmp_path / "q1"))
    again = csv_exchange.merge_claim_feed(spark, once, lines, str(tmp_path / "2"), str(tmp_path / "q2"))
    for merged in (once, again):
        assert sorted((r.claim_id or "", r.claim_status) for r in merged.collect()) == [
            ("", "Paid"), ("a", "Reversed"), ("b", "Paid"), ("c", "Paid"), ("d", "Rejected"),
        ]
    refused = spark.read.parquet(str(tmp_path / "q1")).collect()
    assert sorted((r.file_name, r.line_number, r.reason) for r in refused) == [("f", 5, "missing_claim_id"), ("no header", 2, "missing_header")]
