"""Token alignment against the libraries and a comparison of all tokens of a text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from helpers import TEXTS, documents, tokenizer_file
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxclaims.llm import token_alignment
from rxclaims.llm.token_fragments import Tokens, Vocabularies

MIXED = [
    *TEXTS, "a  b\n c \t\n  d ", " lead", "trail ", "x\n" * 40 + "y z " * 40, "naïve café, 漢字かな交じり文 🙂 " * 20, "one two three", "one two three", "tab\tand line\nends only\n" * 9,
    "İ  x \x1c y z", "<s> </s> <0x41> <|endoftext|>",
]


def spans(sizes):
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


@pytest.mark.parametrize("long", [1 << 17, 24])
def test_alignment_equals_brute_force(spark, monkeypatch, long):
    monkeypatch.setattr(token_alignment, "LONG", long)
    monkeypatch.setattr(token_alignment, "FAN", 3)
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 20)
    spec, model = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8"), tokenizer_file("piece_bpe_32k.model").read_bytes()
    first, second = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    # The shortest ranges make a long text many rows.
    texts = [t if long > 24 or not t or len(t) < 2_000 else t[:500] for t in MIXED]
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_sizes = [len(first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            found.append(([], [], "", Counter(), 0))
            continue
        ends = sorted({e for _, e in spans(a_sizes)} & {e for _, e in spans(list(map(len, b_bytes)))})
        groups = [([], []) for _ in ends]
        for side, ids, sizes in ((0, a, a_sizes), (1, b, list(map(len, b_bytes)))):
            for i, (_, e) in zip(ids, spans(sizes)):
                groups[int(np.searchsorted(ends, e))][side].append(i)
        links, start = Counter(), 0
        b_spans = list(zip(b, spans(list(map(len, b_bytes)))))
        for i, (s, e) in zip(a, spans(a_sizes)):
            while start < len(b_spans) and b_spans[start][1][1] <= s:
                start += 1
            for j, (t, _) in b_spans[start:]:
                if t >= e:
                    break
                links[i, j] += 1
        found.append((a, b, ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), links, len(groups)))
    docs = Counter(pair for *_, links, _ in found for pair in links)
    most = defaultdict(int)
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    rows = {r.doc_id: r for r in token_alignment.score_alignment(documents(spark, texts), spec, model).collect()}
    assert len(rows) == len(texts)
    for k, (a, b, groups, links, n_groups) in enumerate(found):
        best = sum(n for (i, j), n in links.items() if docs[i, j] == most[i])
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(rows[k]) == (k, len(a), len(b), n_groups, links.total(), best, sum(n * docs[p] for p, n in links.items()), digest), texts[k]
    assert sum(not f[0] for f in found) == 3


def test_fragments_combine_in_any_order():
    rng, both = random.Random(14), Vocabularies(50, 50)
    for _ in range(300):
        length = rng.randint(1, 60)
        sides = []
        for density in (rng.choice([0.2, 0.6]), rng.choice([0.1, 0.6])):
            ends = np.array([i for i in range(1, length) if rng.random() < density] + [length])
            sides.append(Tokens(np.array([rng.randrange(50) for _ in ends]), ends))
        cuts = [sorted(rng.randint(0, len(t.ids)) for _ in range(5)) for t in sides]
        bounds = [[0, *c, len(t.ids)] for c, t in zip(cuts, sides)]
            # Each tokenizer is cut at places of its own.
        parts = [both.fragment(*(t[b[k] : b[k + 1]] for t, b in zip(sides, bounds))) for k in range(6)]
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at : at + 2] = [both.combine(parts[at], parts[at + 1])]
        got, expected = both.whole(parts[0]), both.whole(both.fragment(*sides))
        assert (got.text, got.n_a, got.n_b, got.n_groups) == (expected.text, expected.n_a, expected.n_b, expected.n_groups)
        assert got.pairs.tolist() == expected.pairs.tolist() and got.times.tolist() == expected.times.tolist()


def test_no_documents(spark):
    spec, model = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8"), tokenizer_file("piece_bpe_32k.model").read_bytes()
    docs = documents(spark, ["one two"])
    assert token_alignment.score_alignment(docs.where("false"), spec, model).count() == 0
    twice = token_alignment.align_tokens(docs.union(docs), spec, model).collect()
    assert [r.n_groups for r in twice] == [2, 2] and twice[0].row != twice[1].row and twice[0].groups.count(";") == 1
