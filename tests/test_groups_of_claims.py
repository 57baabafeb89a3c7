"""Likely repeats, billing rings and member counts against the same results found in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

from rows import NDC, OTHER_NDC, claim, claims, day
from rxclaims.operators.likely_repeats import likely_repeat_claims
from rxclaims.operators.member_counts import AXES, count_members, member_count_cube, write_member_bitmaps


def groups(nodes, linked):
    """The smallest node that each linked one reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    touched = set()
    for a, b in linked:
        if a != b:
            touched |= {a, b}
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {n: find(n) for n in touched}


def one_slip(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_likely_repeats(spark):
    rng = random.Random(8)
    members = ["M12", "M21", "M112", "M1", "M2", "1M2", "M122", "", "M123", "W123", "M132", None]
    rows = []
    for i in range(300):
        more = {"member_id": rng.choice(members), "ndc_code": rng.choice([NDC, NDC, NDC, "bad", None]), "pharmacy_id": rng.choice(["P1"] * 9 + [None])}
        more |= {"drug_name": rng.choice("ABCDEFGHIJ"), "paid_amount": Decimal(rng.randint(1, 4))}
        rows.append(claim(None if i % 50 == 0 else f"C{rng.randint(0, 250):03}", rng.choice([1, 2, 4, 7, 9]), **more))

    def alike(a, b):
        if any(a[c] is None or a[c] != b[c] for c in ("pharmacy_id", "drug_name", "paid_amount")):
            return False
        same = {c: a[c] is not None and a[c] == b[c] for c in ("member_id", "ndc_code", "dispensing_date")}
        slips = {
            "member_id": None not in (a["member_id"], b["member_id"]) and one_slip(a["member_id"] or "", b["member_id"] or ""),
            "ndc_code": a["ndc_code"] != b["ndc_code"], "dispensing_date": abs(a["dispensing_date"] - b["dispensing_date"]) == timedelta(1),
        }
        return any(slips[c] and all(same[o] for o in same if o != c) for c in slips)

    named = [r for r in rows if r["claim_id"]]
    expected = groups({r["claim_id"] for r in named}, [(a["claim_id"], b["claim_id"]) for a, b in combinations(named, 2) if alike(a, b)])
    assert {tuple(r) for r in likely_repeat_claims(claims(spark, *rows)).collect()} == set(expected.items())
    assert len(set(expected.values())) > 5 and likely_repeat_claims(claims(spark)).count() == 0


def visits(pairs):
    """Two members with claims for each prescriber and pharmacy."""
    return [claim(f"{d}{p}{m}", member_id=m, prescriber_npi=d, pharmacy_id=p) for d, p in pairs for m in ("M1", "M2")]


def test_members_of_any_selection(spark, tmp_path):
    rng, rows = random.Random(10), []
    for i in range(500):
        rows.append(claim(f"C{i}", rng.choice([1, 40, 80]), member_id=rng.choice([None, *(f"M{k}" for k in range(60))]), plan_type=rng.choice(["A", "B", None])))
        rows[-1] |= {"drug_tier": rng.choice(["T1", "T2"]), "member_state": rng.choice(["CA", "TX"])}
    rows.append(claim("nobody", None or 1, member_id=None, plan_type="C") | {"dispensing_date": None})
    write_member_bitmaps(claims(spark, *rows), str(tmp_path / "bitmaps"))
    members = defaultdict(set)
    for r in rows:
        values = {**r, "month_start": r["dispensing_date"] and r["dispensing_date"].replace(day=1)}
        for size in range(5):
            for by in combinations(AXES, size):
                members[",".join(by), *(values.get(a) if a in by else None for a in AXES)] |= {r["member_id"]} - {None}
    got = member_count_cube(spark, str(tmp_path / "bitmaps")).collect()
    assert {tuple(r)[:-1]: r.member_count for r in got} == {k: len(v) for k, v in members.items()} and len(got) == len(members)
    chosen = spark.read.parquet(str(tmp_path / "bitmaps")).where("plan_type in ('A', 'B') and member_state = 'CA'")
    assert count_members(chosen).first()[0] == len({r["member_id"] for r in rows if r.get("plan_type") in ("A", "B") and r.get("member_state") == "CA"} - {None})
    write_member_bitmaps(claims(spark), str(tmp_path / "none"))
    assert [tuple(r) for r in member_count_cube(spark, str(tmp_path / "none")).collect()] == [("", None, None, None, None, 0)]


def test_other_codes_are_no_slip_of_a_date(spark):
    rows = [claim("a", 1), claim("b", 2, ndc_code=OTHER_NDC)]
    assert day(1) != day(2) and likely_repeat_claims(claims(spark, *(r | {"pharmacy_id": "P", "drug_name": "D", "paid_amount": Decimal(1)} for r in rows))).count() == 0
