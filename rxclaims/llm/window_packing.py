"""Order-preserving packing of documents into training sequences.

The tokens of a partition's documents form one stream, and dynamic programming chooses where to
cut it into windows of at most ``width`` tokens. A window costs its padding plus a penalty for
the kind of place where it ends: nothing at the end of a document, little behind a sentence,
more inside one. The best window ending at a place starts at the smallest (cost + position)
within reach, which a monotone queue keeps at its front, so every place costs constant time.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rxclaims.llm.pretokens import TokenIds, per_process
from rxclaims.llm.texts import texts_of

SENTENCE_ENDS = tuple(".!?…。！？")
SENTENCE_PENALTY = 4.0
INSIDE_PENALTY = 32.0
INSIDE_STEP = 64  # places inside sentences are considered this far apart
TOKENS_AT_ONCE = 2_000_000
SEQUENCES_OF_A_TASK = 1 << 33


def best_cuts(penalties: np.ndarray, width: int, finish: bool) -> list[int]:
    """Window ends for a stream of ``len(penalties) - 1`` tokens, in order.

    ``penalties[p]`` is the price of a cut before token p, infinite where none may be. With
    ``finish``, any place in the last ``width`` tokens may be cut, and a window there whose
    length is a power of two needs no padding; the rest of a stream then fills shorter windows.
    """
    end = len(penalties) - 1
    tail = max(0, end - width) if finish else end + 1
    penalties[end] = 0.0
    if finish:
        penalties[tail:end] = np.minimum(penalties[tail:end], INSIDE_PENALTY)
    places = np.flatnonzero(np.isfinite(penalties)).tolist()
    prices = penalties[places].tolist()
    powers = [1 << k for k in range(width.bit_length()) if 1 << k <= width]
    cost: dict[int, float] = {0: 0.0}
    came: dict[int, int] = {}
    queue = deque([(0.0, 0)])
    for place, price in zip(places, prices):
        if place == 0:
            continue
        while queue[0][1] < place - width:
            queue.popleft()
        least, start = queue[0]
        total = least + width - place
        if place >= tail:
            for size in powers:
                before = cost.get(place - size)
                if before is not None and before < total:
                    total, start = before, place - size
        total += price
        cost[place], came[place] = total, start
        key = total + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place))
    cuts, place = [], end
    while place > 0:
        cuts.append(place)
        place = came[place]
    return cuts[::-1]


class WindowPacker:
    """Packs a stream of documents, holding a bounded number of tokens at a time."""

    def __init__(self, width: int, sentence_end: np.ndarray, first_sequence: int):
        self.width, self.sentence_end, self.sequence = width, sentence_end, first_sequence
        self.waiting: list[tuple[int, np.ndarray, int, int]] = []  # doc_id, ids, ids before, all ids
        self.held = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        self.waiting.append((doc_id, ids, 0, len(ids)))
        self.held += len(ids)
        if self.held >= TOKENS_AT_ONCE:
            yield from self.windows(finish=False)

    def windows(self, finish: bool) -> Iterator[tuple]:
        """Pieces (doc_id, start, ids, doc_tokens, sequence_id, offset) of the chosen windows.
        Unless the stream is finished, its last window waits for more tokens."""
        if not self.waiting:
            return
        ids = np.concatenate([w[1] for w in self.waiting])
        penalties = np.full(len(ids) + 1, np.inf)
        penalties[:: min(INSIDE_STEP, self.width)] = INSIDE_PENALTY
        penalties[1:][self.sentence_end[ids]] = SENTENCE_PENALTY
        penalties[np.cumsum([len(w[1]) for w in self.waiting])] = 0.0
        cuts = best_cuts(penalties, self.width, finish)
        if not finish:
            cuts.pop()
        rest, at, begun, k = [], 0, 0, 0
        for doc_id, own, before, total in self.waiting:
            done = 0
            while done < len(own) and k < len(cuts):
                size = min(len(own) - done, cuts[k] - at)
                yield doc_id, before + done, own[done : done + size], total, self.sequence, at - begun
                done, at = done + size, at + size
                if at == cuts[k]:
                    begun, k, self.sequence = at, k + 1, self.sequence + 1
            if done < len(own):
                rest.append((doc_id, own[done:], before + done, total))
        self.waiting, self.held = rest, sum(len(w[1]) for w in rest)


class WindowTokens(TokenIds):
    """Token ids, with a table that says which ids end a sentence."""

    def __init__(self, spec: str, end_id: int):
        super().__init__(spec)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        suffix = json.loads(spec)["model"]["end_of_word_suffix"] or ""
        self.sentence_end = np.zeros(max([end_id, *vocabulary.values()]) + 1, bool)
        self.sentence_end[[i for t, i in vocabulary.items() if t.removesuffix(suffix).endswith(SENTENCE_ENDS)]] = True


def pack_windows(
    docs: DataFrame, tokenizer_json: str, end_id: int, width: int = 4096, with_ids: bool = True
) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, unless switched off, ``ids``.

    A document is its token ids without special tokens, then ``end_id``; a null or empty text is
    ``end_id`` alone. Every id lies in exactly one piece. The pieces of a sequence follow each
    other from offset 0, in the order of the documents. A sequence is to be padded to ``width``
    unless its length is a power of two. Repeated rows are packed each; other columns are
    ignored. Documents are packed where they are read: nothing is shuffled, and a task that is
    run again gives the same rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [[r[k] for r in rows] for k in range(len(kinds))]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[: len(kinds)])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = per_process(WindowTokens, shared.value, end_id)
        packer = WindowPacker(width, coder.sentence_end, TaskContext.get().partitionId() * SEQUENCES_OF_A_TASK)
        end = end_id.to_bytes(4, "little")

        def pieces():
            for doc_ids, texts in texts_of(batches):
                for doc_id, text in zip(doc_ids.to_pylist(), texts):
                    yield from packer.add(doc_id, np.frombuffer(coder.encode(text) + end, "<u4"))
            yield from packer.windows(finish=True)

        rows = []
        for doc_id, start, ids, total, sequence, offset in pieces():
            rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset, ids if with_ids else None))
            if len(rows) == 2000:
                yield batch(rows)
                rows = []
        if rows:
            yield batch(rows)

    schema = ", ".join(f"{n} long" for n in names[:7]) + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(packed, schema)
