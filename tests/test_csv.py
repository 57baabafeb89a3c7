"""CSV paths: line loading against a plain-Python loader, export layout, round trip."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from rxclaims.plans.csv_exchange import claims_csv_round_trip, export_claims_csv, ingest_claim_lines
from rxclaims.schema import CLAIMS_COLUMNS, CLAIMS_SCHEMA, CSV_LINES_SCHEMA
from rxclaims.sources.csv_files import claims_csv_lines
from rxclaims.sources.csv_lines import HEADER, classify_lines, load_claim_lines, rejected_lines
from rxclaims.sources.tables import read_claims, read_csv_lines

TYPES = {f.name: f.dataType.simpleString() for f in CLAIMS_SCHEMA.fields}


def _value(text: str, kind: str):
    if text == "":
        return None
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    if kind == "int":
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        v = int(text)
        return v if -(2**31) <= v < 2**31 else None
    if kind.startswith("decimal"):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text):
            return None
        try:
            v = Decimal(text).quantize(Decimal("0.01"))
        except InvalidOperation:
            return None
        return v if abs(v) < Decimal(10) ** 10 else None
    return text


def brute_force_load(rows):
    """The loading rules written plainly in Python, one file at a time."""
    files = defaultdict(dict)
    for f, n, line in rows:
        text = line[1:] if line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        files[f][n] = text
    out = []
    for f, lines in files.items():
        if lines.get(1) != HEADER:
            continue
        for n, text in lines.items():
            if n == 1 or text == "":
                continue
            try:
                fields = next(csv.reader([text], strict=True))
            except csv.Error:
                continue
            if len(fields) != len(CLAIMS_COLUMNS) or not _well_formed(text):
                continue
            out.append((f, n, *[_value(v, TYPES[c]) for v, c in zip(fields, CLAIMS_COLUMNS)]))
    return out


def _well_formed(text: str) -> bool:
    quoted = r'"(?:[^"]|"")*"'
    unquoted = r'(?:[^,"][^,]*)?'
    return re.fullmatch(f"(?:{quoted}|{unquoted})(?:,(?:{quoted}|{unquoted}))*", text,
                        re.S) is not None


def _multiset(rows):
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_plain_python(spark, data_root, folder):
    lines = read_csv_lines(spark, os.path.join(data_root, folder))
    expected = brute_force_load([tuple(r) for r in lines.collect()])
    got = [tuple(r) for r in load_claim_lines(lines).collect()]
    assert _multiset(got) == _multiset(expected)


def _row(**over):
    base = {c: "" for c in CLAIMS_COLUMNS}
    base.update(claim_id="CLM1", member_id="M1", paid_amount="12.50")
    base.update(over)
    return ",".join(base[c] for c in CLAIMS_COLUMNS)


def test_made_up_lines(spark):
    # Lines invented for the test: a BOM and CR on the header, quoting, blanks, bad values.
    rows = [
        ("a.csv", 1, "﻿" + HEADER + "\r"),
        ("a.csv", 2, _row(drug_name='"Pen, 3 mL ""prefilled"""')),
        ("a.csv", 3, ""),
        ("a.csv", 4, _row(dispensing_date="2025-02-30", days_supply="thirty",
                          paid_amount='"$12.50"', copay_amount="12.50.00")),
        ("a.csv", 5, _row() + ",extra"),
        ("a.csv", 6, _row(member_dob="2024/02/23", quantity_dispensed="+90")),
        ("b.csv", 1, HEADER.upper()),
        ("b.csv", 2, _row()),
        ("c.csv", 2, _row()),
    ]
    lines = spark.createDataFrame(rows, CSV_LINES_SCHEMA)
    loaded = {r.line_number: r for r in load_claim_lines(lines).collect()}
    assert set(loaded) == {2, 4, 6}
    assert loaded[2].drug_name == 'Pen, 3 mL "prefilled"'
    assert loaded[4].dispensing_date is None and loaded[4].days_supply is None
    assert loaded[4].paid_amount is None and loaded[4].copay_amount is None
    assert loaded[6].member_dob is None and loaded[6].quantity_dispensed == 90
    assert loaded[6].paid_amount == Decimal("12.50") and loaded[6].ndc_code is None
    reasons = {(r.file_name, r.line_number): r.reason
               for r in rejected_lines(classify_lines(lines)).collect()}
    assert reasons == {("a.csv", 5): "field_count", ("b.csv", 1): "bad_header",
                       ("b.csv", 2): "bad_header", ("c.csv", 2): "missing_header"}


def test_ingest_is_idempotent(spark, data_root, tmp_path):
    lines = read_csv_lines(spark, os.path.join(data_root, "sf0.001"))
    claims, quarantine = str(tmp_path / "claims"), str(tmp_path / "quarantine")
    first = ingest_claim_lines(spark, lines, claims, quarantine).count()
    ingest_claim_lines(spark, lines, claims, quarantine)
    assert spark.read.parquet(claims).count() == first
    assert spark.read.parquet(quarantine).count() == rejected_lines(classify_lines(lines)).count()


def _records(text: str) -> list[str]:
    """Split CSV text into records at line feeds outside double quotes."""
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "\n" and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    assert not cur
    return out


def test_export_lines_are_the_written_text(spark, data_root, tmp_path):
    claims = read_claims(spark, os.path.join(data_root, "odd"))
    path = str(tmp_path / "export")
    lines = [r.line for r in export_claims_csv(claims, path).collect()]
    written = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".csv"):
            records = _records(open(os.path.join(path, name), newline="", encoding="utf-8").read())
            assert records[0] == HEADER
            written += records[1:]
    assert Counter(written) == Counter(lines)
    assert len(lines) == claims.count()


def test_round_trip_keeps_rows(spark, data_root):
    claims = read_claims(spark, os.path.join(data_root, "odd"))
    back = claims_csv_round_trip(spark, claims)
    blanked = claims.select(*[
        (F.col(c) if TYPES[c] != "string" else F.nullif(F.col(c), F.lit(""))).alias(c)
        for c in CLAIMS_COLUMNS
    ])
    assert back.schema == CLAIMS_SCHEMA
    assert back.exceptAll(blanked).count() == 0 and blanked.exceptAll(back).count() == 0


def test_line_text_of_made_up_rows(spark):
    # Values invented for the test: spaces, quotes, commas, CR/LF, '#', negative amounts.
    rows = [tuple({
        "claim_id": " CLM7 ", "member_id": "", "drug_name": 'a,"b"', "ndc_code": "x\r\ny",
        "pharmacy_id": "#1", "paid_amount": Decimal("-0.50"), "days_supply": 30,
        "dispensing_date": dt.date(2025, 1, 2),
    }.get(c) for c in CLAIMS_COLUMNS)]
    line = claims_csv_lines(spark.createDataFrame(rows, CLAIMS_SCHEMA)).first().line
    fields = dict(zip(CLAIMS_COLUMNS, next(csv.reader([line]))))
    assert line.startswith(' CLM7 ,,,,,"a,""b""","x\r\ny",,30,,,#1,2025-01-02,,-0.50,')
    assert fields["drug_name"] == 'a,"b"'
