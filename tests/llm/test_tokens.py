"""Token ids, counts and packing against the tokenizer libraries, on whole texts."""

from __future__ import annotations

import hashlib
import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from helpers import TEXTS, documents, tokenizer_file
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxclaims.llm import sequence_packing
from rxclaims.llm.piece_codec import PieceCodec, encode_pieces
from rxclaims.llm.sequence_packing import best_fit_decreasing, pack_sequences
from rxclaims.llm.token_counts import count_tokens
from rxclaims.llm.window_packing import best_cuts, pack_windows


def ids_of(name: str, texts) -> list[list[int]]:
    library = Tokenizer.from_file(str(tokenizer_file(name)))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_counts_equal_the_library(spark):
    spec = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    docs = documents(spark)
    rows = {r.doc_id: r for r in count_tokens(docs, spec, limit=100).collect()}
    for k, (text, ids) in enumerate(zip(TEXTS, ids_of("byte_bpe_50k.json", TEXTS))):
        assert (rows[k].n_bytes, rows[k].n_tokens, rows[k].over_limit) == (len((text or "").encode()), len(ids), len(ids) > 100), text
    assert count_tokens(docs.where("false"), spec).count() == 0
    assert count_tokens(docs.union(docs), spec).count() == 2 * len(TEXTS)


def test_pieces_equal_the_library(spark):
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=model)
    rows = {r.doc_id: r for r in encode_pieces(documents(spark), model).collect()}
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        expected = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), library.decode(ids))]
        assert [rows[k].n_tokens, rows[k].ids_sha256, rows[k].decoded_sha256] == [len(ids), *expected], text


def test_pieces_of_random_texts_equal_the_library():
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    library, codec, rng = SentencePieceProcessor(model_proto=model), PieceCodec(model), random.Random(5)
    pieces = list(codec.ids)
    for _ in range(3_000):
        text = "".join(rng.choice([rng.choice(pieces), rng.choice(" ▁ab.\n\t\0éß漢🙂²_"), " " * rng.randint(0, 40)]) for _ in range(rng.randint(0, 9)))
        ids = library.encode(text)
        assert codec.encode(text) == ids and codec.decode(ids) == library.decode(ids), repr(text)


def test_windows_hold_every_token_once(spark):
    spec = tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    rows = pack_windows(documents(spark).coalesce(1), spec, end_id=2, width=256).collect()
    for k, ids in enumerate(ids_of("word_bpe_49k.json", TEXTS)):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert [i for r in own for i in r.ids] == [*ids, 2]
        assert all(r.doc_tokens == len(ids) + 1 and r.length == len(r.ids) for r in own)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        sequences.setdefault(r.sequence_id, []).append(r)
    assert all(s[0].offset == 0 and all(a.offset + a.length == b.offset for a, b in pairwise(s)) for s in sequences.values())
    sizes = [s[-1].offset + s[-1].length for s in sequences.values()]
    padding = sum(256 - n for n in sizes if n & (n - 1))
    assert max(sizes) <= 256 and padding < 0.1 * sum(sizes)


@pytest.mark.parametrize("finish", [False, True])
def test_cuts_are_the_cheapest(finish):
    rng, width = random.Random(3), 16
    for _ in range(60):
        n = rng.randint(1, 70)
        price = np.full(n + 1, np.inf)
        price[::4] = 32
        price[[rng.randint(1, n) for _ in range(n // 4)]] = rng.choice([0, 4])
        cuts = best_cuts(price, width, finish)  # also fills in the prices of the last places
        tail = max(0, n - width) if finish else n + 1

        def cost(i, j):
            free = j >= tail and (j - i) & (j - i - 1) == 0
            return price[j] + (0 if free else width - (j - i))

        best = [0.0]
        for j in range(1, n + 1):
            best.append(min(best[i] + cost(i, j) for i in range(max(0, j - width), j)))
        assert sum(cost(i, j) for i, j in pairwise([0, *cuts])) == pytest.approx(best[n])


def test_rows_hold_whole_documents(spark):
    spec = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    parts: dict[int, dict[int, list[int]]] = {}
    for r in pack_sequences(documents(spark), spec, end_id=50256, width=128).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == 128 and r.cu_seqlens[-1] == r.n_tokens <= 128 and r.position_resets == r.cu_seqlens[:-1]
        for doc, start, (a, b) in zip(r.doc_ids, r.doc_starts, pairwise(r.cu_seqlens)):
            parts.setdefault(doc, {})[start] = ids[a:b]
    for k, ids in enumerate(ids_of("byte_bpe_50k.json", TEXTS)):
        assert [i for _, part in sorted(parts[k].items()) for i in part] == [*ids, 50256]
        assert len(parts[k]) == -(-(len(ids) + 1) // 128)


def test_best_fit_takes_the_fullest_row_with_room():
    assert best_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    assert best_fit_decreasing([], 10) == []


def test_best_fit_equals_a_plain_search():
    rng = random.Random(4)
    for _ in range(200):
        width = rng.choice([1, 7, 16, 33])
        lengths = [rng.randint(1, width) for _ in range(rng.randint(0, 60))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= length]
            rooms.remove(min(fits)) if fits else None
            rooms.append((min(fits) if fits else width) - length)
        rows = best_fit_decreasing(lengths, width)
        assert sorted(i for r in rows for i in r) == list(range(len(lengths)))
        assert sorted(width - sum(lengths[i] for i in r) for r in rows) == sorted(rooms)


def test_half_filled_rows_do_not_pile_up(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "TOKENS_AT_ONCE", 3_000)
    monkeypatch.setattr(sequence_packing, "TOKENS_WAITING", 1_000)
    packed, inner = [], sequence_packing.best_fit_decreasing
    monkeypatch.setattr(sequence_packing, "best_fit_decreasing", lambda lengths, width: packed.append(sum(lengths)) or inner(lengths, width))
    monkeypatch.setattr(sequence_packing, "TaskContext", type("Context", (), {"get": staticmethod(lambda: type("Task", (), {"partitionId": lambda self: 0})())}))
    spec = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    table = pa.table({"doc_id": range(20_000), "text": ["a b c d e f g h i j"] * 20_000}).to_batches(500)
    rows = 0

    class Docs:
        """Runs the packing of one task here."""

        sparkSession = spark

        def select(self, *_):
            return self

        def mapInArrow(self, task, _):
            return [b for b in task(iter(table))]

    for batch in sequence_packing.pack_sequences(Docs(), spec, end_id=50256, width=20):
        rows += batch.num_rows
    assert rows == 20_000 and max(packed) <= 3_000 + 500 * 11


def test_letters_that_leave_latin_when_lower_cased(spark):
    texts = ["\u023aé", "É\u023eä x", "ǅé \u023a\u023e", "no end " * 40]
    spec = tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    for width in (8, 256):
        rows = pack_windows(documents(spark, texts).coalesce(1), spec, end_id=2, width=width).collect()
        for k, ids in enumerate(ids_of("word_bpe_49k.json", texts)):
            own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
            assert [i for r in own for i in r.ids] == [*ids, 2] and max(r.length for r in own) <= width
