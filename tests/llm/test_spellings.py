"""Spelling groups against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from helpers import TEXTS, documents

from rxclaims.llm.spellings import count_words, group_spellings, near_words


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``b`` of ``a``."""
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    at = next((i for i in range(len(b)) if a[i] != b[i]), len(b))
    return a[at + 1 :] == b[at + (len(a) == len(b)) :]


def test_words_and_their_slips(spark):
    texts = [*TEXTS, "Straße ÀÉ×÷x À-la été's W0rd_word " * 3]
    docs = documents(spark, texts).union(documents(spark, texts))
    expected, plain = Counter(), Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{doc_id}:{run}".encode())
            expected[run if code % 3 else run[: code % len(run)] + run[code % len(run) + 1 :]] += 2
            plain[run] += 2
    assert dict(map(tuple, count_words(docs, every=3).collect())) == expected
    assert dict(map(tuple, count_words(docs).collect())) == plain and count_words(docs.where("false")).count() == 0


def test_groups_equal_brute_force(spark):
    rng = random.Random(13)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(500)}
    words |= {"x" * n for n in range(5, 30)} | {"y" * 20_000, "y" * 19_999, "y" * 10_000 + "z" + "y" * 9_999, "zebra crossing", "zebra crossings"}
    counts = {w: rng.choice([4, 5, 6, 30, 31, 160, 900]) for w in sorted(words)}
    own = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    by_size = {}
    for w in own:
        by_size.setdefault(len(w), []).append(w)
    found = {w: [v for size in (len(w) - 1, len(w), len(w) + 1) for v in by_size.get(size, []) if near(w, v)] for w in own}
    forms = {}
    for w, others in found.items():
        n, form = min(((-own[v], v) for v in others), default=(0, None))
        forms[w] = form if form and -n >= 5 * own[w] else None
    expected = set()
    for w in own:
        root = w
        while forms[root]:
            root = forms[root]
        expected.add((w, forms[w], root, own[w], len(found[w]), forms[w] and own[forms[w]]))
    df = spark.createDataFrame([*counts.items(), (None, 9), ("nothing", None)], "word string, n long")
    assert set(map(tuple, group_spellings(df).collect())) == expected
    assert any(forms[forms[w]] for w in forms if forms[w])


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert group_spellings(none).count() == near_words(none).count() == 0
