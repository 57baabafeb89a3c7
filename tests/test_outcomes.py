"""Reversals, rejections, recovery, adherence and concurrent therapy: values written by hand, and
the same results found row by row in Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from rows import NDC, OTHER_NDC, claim, claims, day, random_claims

from rxclaims.operators import outcomes, therapy

PLACEHOLDER = date(2099, 12, 31)


def key_of(row):
    return row["member_id"], row["ndc_code"], row["dispensing_date"]


def is_ndc(code):
    return code is not None and len(code) == 11 and code.isascii() and code.isdigit()


def test_each_reversal_cancels_the_last_open_payment(spark):
    got = outcomes.reversal_matching(claims(
        spark, claim("p1", 1, 1), claim("p2", 1, 3), claim("r1", 1, 3, "Reversed"), claim("r2", 1, 9, "Reversed"),
        claim("r3", 1, 9, "Reversed"), claim("p3", 1, 10), claim("r4", 1, 12, "Reversed"), claim("r4", 1, 11, "Reversed"),
        claim("other day", 2, 2), claim("early", 3, 1, "Reversed"), claim("late payment", 3, 4), claim("x", 1, 1, "Rejected"),
        claim("no date", 1, 1, "Reversed", claim_submission_date=PLACEHOLDER), claim(None, 1, 20, "Reversed"),
    )).collect()
    assert {r.claim_id: (r.paid_claim_id, r.days_to_reversal) for r in got} == {
        "r1": ("p2", 0), "r2": ("p1", 8), "r3": (None, None), "r4": ("p3", 1), "early": (None, None),
    }
    assert outcomes.reversal_matching(claims(spark)).count() == 0


def expected_reversals(rows):
    first = {}
    for r in rows:
        sent = r["claim_submission_date"]
        if r["claim_status"] in ("Paid", "Reversed") and r["claim_id"] and None not in key_of(r) and sent not in (None, PLACEHOLDER):
            k = (key_of(r), r["claim_status"], r["claim_id"])
            first[k] = min(sent, first.get(k, sent))
    out, open_claims = set(), defaultdict(list)
    for (fill, status, claim_id), sent in sorted(first.items(), key=lambda i: (i[0][0], i[1], i[0][1], i[0][2])):
        if status == "Paid":
            open_claims[fill].append((claim_id, sent))
        else:
            paid, paid_on = open_claims[fill].pop() if open_claims[fill] else (None, None)
            out.add((claim_id, *fill, paid, paid and (sent - paid_on).days))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_reversals_in_fills_of_many_claims(spark, seed):
    rows = [r | {"dispensing_date": day(1 + (r["days_supply"] or 0) % 2)} for r in random_claims(seed, 400)]
    got = outcomes.reversal_matching(claims(spark, *rows)).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == expected_reversals(rows)


def test_the_next_payment_after_a_rejection(spark):
    rejected = {"status": "Rejected", "rejection_code": "PA_REQUIRED"}
    got = outcomes.rejection_outcomes(claims(
        spark, claim("r1", 1, 5, **rejected), claim("r1", 1, 5, **rejected), claim("r2", 1, 9, **rejected), claim("r3", 1, 10, **rejected),
        claim("before", 1, 4), claim("b", 1, 9), claim("a", 2, 9), claim(None, 2, 9), claim("later", 2, 10, ndc_code=OTHER_NDC),
        claim("bad code", 1, 1, ndc_code="123", **rejected), claim("no member", 1, 1, member_id=None, **rejected),
        claim("no date", 1, 1, claim_submission_date=PLACEHOLDER, **rejected), claim(None, 1, 1, ndc_code=OTHER_NDC, **rejected),
    )).collect()
    assert sorted(((r.claim_id, r.paid_claim_id, r.paid_submission_date, r.days_to_payment) for r in got), key=str) == sorted([
        ("r1", "a", day(9), 4), ("r1", "a", day(9), 4), ("r2", "a", day(9), 0), ("r3", None, None, None), ("bad code", None, None, None),
        ("no member", None, None, None), ("no date", None, None, None), (None, "later", day(10), 9),
    ], key=str)
    assert {r.rejection_code for r in got} == {"PA_REQUIRED"}


def test_rejections_of_random_claims(spark):
    rows = random_claims(3, 400)
    expected = []
    for r in rows:
        if r["claim_status"] == "Rejected":
            sent, found = r["claim_submission_date"], []
            if r["member_id"] and is_ndc(r["ndc_code"]) and sent not in (None, PLACEHOLDER):
                found = [
                    (p["claim_submission_date"], p["claim_id"] or "~") for p in rows
                    if p["claim_status"] == "Paid" and (p["member_id"], p["ndc_code"]) == (r["member_id"], r["ndc_code"])
                    and p["claim_submission_date"] not in (None, PLACEHOLDER) and p["claim_submission_date"] >= sent
                ]
            paid_on, paid = min(found, default=(None, None))
            expected.append((r["claim_id"], r["member_id"], r["ndc_code"], None, None if paid == "~" else paid, paid_on, paid_on and (paid_on - sent).days))
    assert sorted(map(tuple, outcomes.rejection_outcomes(claims(spark, *rows)).collect()), key=str) == sorted(expected, key=str)


def test_payments_to_recover(spark):
    conflict = {"formulary_status": "Off-Formulary", "prior_auth_flag": "N"}
    got = outcomes.improper_payment_recovery(claims(
        spark, claim("a", 1, 1), claim("b", 1, 2, plan_paid_amount=Decimal(9), pharmacy_id="P2"), claim("b", 1, 2, plan_paid_amount=Decimal(7), pharmacy_id="P1"),
        claim("c", 1, 3, **conflict), claim("d", 5, 5, **conflict), claim("e", 6, 6, **conflict), claim("f", 6, 7, "Reversed"), claim("g", 7, 7, **conflict, member_id=None),
        claim("h", 8, 8), claim("i", 8, 9), claim("j", 8, 10, "Reversed"), claim("k", 9, 9, prior_auth_flag="N"), claim(None, 10, 10, **conflict),
    )).collect()
    assert {r.claim_id: (r.formulary_conflict, r.paid_again, r.pharmacy_id, r.recover_amount) for r in got} == {
        "b": (False, True, "P1", Decimal(7)), "c": (True, True, None, None), "d": (True, False, None, None), "g": (True, False, None, None),
    }


def test_supply_is_carried_forward(spark):
    got = therapy.days_covered(claims(
        spark, claim("a", 1, days_supply=10), claim("again", 1, days_supply=5), claim("early", 6, days_supply=10), claim("late", 31, days_supply=10),
        claim("cut", 36, days_supply=90, ndc_code=OTHER_NDC), claim("x", 40, days_supply=0), claim("y", 40, status="Rejected"),
    )).collect()
    assert {r.ndc_code: tuple(r)[2:] for r in got} == {
        NDC: (day(1), 36, 26, Decimal("72.22")), OTHER_NDC: (day(36), 1, 1, Decimal("100.00")),
    }
    assert therapy.days_covered(claims(spark)).count() == 0


def usable_fills(rows):
    return [r for r in rows if r["claim_status"] == "Paid" and r["member_id"] and r["dispensing_date"] and is_ndc(r["ndc_code"]) and (r["days_supply"] or 0) >= 1]


def test_covered_days_of_random_claims(spark):
    rows = random_claims(4, 300)
    fills = defaultdict(dict)
    for r in usable_fills(rows):
        own = fills[r["member_id"], r["ndc_code"]]
        own[r["dispensing_date"]] = max(r["days_supply"], own.get(r["dispensing_date"], 0))
    last = max(max(own) for own in fills.values())
    expected = set()
    for drug, own in fills.items():
        covered, free = set(), date.min
        for begin, supply in sorted(own.items()):
            start = max(begin, free)
            free = start + timedelta(supply)
            covered |= {start + timedelta(i) for i in range(supply)}
        days, period = sum(d <= last for d in covered), (last - min(own)).days + 1
        expected.add((*drug, min(own), period, days, (Decimal(100 * days) / period).quantize(Decimal("0.01"), ROUND_HALF_UP)))
    assert set(map(tuple, therapy.days_covered(claims(spark, *rows)).collect())) == expected


def test_two_drugs_at_the_same_time(spark):
    got = therapy.concurrent_therapy(claims(
        spark, claim("a", 1, days_supply=10), claim("b", 5, days_supply=10), claim("c", 10, days_supply=30, ndc_code=OTHER_NDC), claim("c", 10, days_supply=30, ndc_code=OTHER_NDC),
        claim("d", 39, days_supply=400), claim("not yet", 15, ndc_code="00000000000", days_supply=1, member_id="M2"),
    )).collect()
    assert list(map(tuple, got)) == [("M1", NDC, OTHER_NDC, 6, day(10), day(39))]


def test_shared_days_of_random_claims(spark):
    rows = random_claims(5, 60)
    days = defaultdict(set)
    for r in usable_fills(rows):
        days[r["member_id"], r["ndc_code"]] |= {r["dispensing_date"] + timedelta(i) for i in range(r["days_supply"])}
    expected = {
        (m, a, b, len(days[m, a] & days[n, b]), min(days[m, a] & days[n, b]), max(days[m, a] & days[n, b]))
        for m, a in days for n, b in days if m == n and a < b and days[m, a] & days[n, b]
    }
    assert set(map(tuple, therapy.concurrent_therapy(claims(spark, *rows)).collect())) == expected
