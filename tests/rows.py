"""Small claims tables that tests write out by hand."""

from __future__ import annotations

import random
from datetime import date, timedelta

from rxclaims.schema import CLAIMS_SCHEMA

NDC = "12345678901"
OTHER_NDC = "12345678902"


def claims(spark, *rows):
    names = CLAIMS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CLAIMS_SCHEMA)


def day(number: int) -> date:
    """The given day of 2024, counted from 1."""
    return date(2023, 12, 31) + timedelta(number)


def claim(claim_id, dispensed=1, sent=None, status="Paid", **more):
    return {
        "claim_id": claim_id, "member_id": "M1", "ndc_code": NDC, "dispensing_date": day(dispensed),
        "claim_submission_date": day(sent or dispensed), "claim_status": status, "days_supply": 30, **more,
    }


def random_claims(seed: int, count: int) -> list[dict]:
    """Claims of a few members and drugs, so that they meet often, with repeated and broken rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        if rows and rng.random() < 0.1:
            rows.append(dict(rng.choice(rows)))
            continue
        dispensed = rng.randint(1, 60)
        row = claim(f"C{rng.randint(0, count):05}", dispensed, dispensed + rng.randint(0, 20), rng.choice(["Paid"] * 3 + ["Reversed", "Rejected"]))
        row |= {"member_id": rng.choice(["M1", "M1", "M2", "M3"]), "ndc_code": rng.choice([NDC, OTHER_NDC, "12345678903"]), "days_supply": rng.choice([1, 5, 12, 30])}
        if rng.random() < 0.1:
            row[rng.choice(list(row))] = None
        if rng.random() < 0.05:
            row["claim_submission_date"] = date(2099, 12, 31)
        rows.append(row)
    return rows
