"""The skew-safe numbering agrees with a brute-force count on skewed, repeated input."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from rxclaims.operators.numbering import (
    flag_repeats, number_within_groups, rows_alone_in_group, rows_in_repeated_groups,
)

SCHEMA = "g string, k int, claim_id string, v int"


def skewed_rows(seed: int = 7):
    """One hot group holding about a third of the rows, exact copies, NULL keys and ids."""
    rnd = random.Random(seed)
    rows = []
    for i in range(900):
        if i % 3 == 0:
            g, k = "hot", 1
        else:
            g, k = rnd.choice(["a", "b", None]), rnd.choice([1, 2, None])
        cid = None if rnd.random() < 0.05 else f"C{rnd.randrange(300):04d}"
        rows.append((g, k, cid, rnd.randrange(3)))
    rows += [("hot", 1, "C0001", 0)] * 40 + [(None, None, None, None)] * 5
    return rows


def brute_force(rows):
    """Per group, the multiset of (claim_id, v, position) in (claim_id, v) order."""
    groups = defaultdict(list)
    for r in rows:
        groups[(r[0], r[1])].append(r)
    out = Counter()
    for members in groups.values():
        members.sort(key=lambda r: ((r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or 0)))
        for pos, r in enumerate(members, start=1):
            out[(r[0], r[1], r[2], r[3], pos)] += 1
    return out


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_within_groups_matches_brute_force(spark, partitions):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    numbered = number_within_groups(df, ["g", "k"], ["claim_id", "v"], name="n",
                                    partitions=partitions + 2)
    got = Counter((r.g, r.k, r.claim_id, r.v, r.n) for r in numbered.collect())
    assert got == brute_force(rows)


@pytest.mark.parametrize("partitions", [1, 5])
def test_flag_repeats_keeps_exactly_the_first(spark, partitions):
    rows = skewed_rows(11)
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    flagged = flag_repeats(df, ["g", "k"], ["claim_id", "v"]).collect()
    firsts = Counter((r.g, r.k, r.claim_id, r.v) for r in flagged if not r.is_repeat)
    expected = Counter(k[:4] for k, n in brute_force(rows).items() if k[4] == 1 for _ in range(n))
    assert firsts == expected
    assert len(flagged) == len(rows)


def test_rows_in_repeated_groups_keeps_groups_of_two_or_more(spark):
    rows = skewed_rows(5) + [("solo", 9, "C9999", 1), (None, 9, "C9998", 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = Counter(tuple(r) for r in rows_in_repeated_groups(df, ["g", "k"]).collect())
    alone = Counter(tuple(r) for r in rows_alone_in_group(df, ["g", "k"]).collect())
    sizes = Counter((r[0], r[1]) for r in rows)
    assert got == Counter(r for r in rows if sizes[(r[0], r[1])] >= 2)
    assert alone == Counter(r for r in rows if sizes[(r[0], r[1])] == 1)
    assert ("solo", 9, "C9999", 1) not in got and (None, 9, "C9998", 1) not in got
