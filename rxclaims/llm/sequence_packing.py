"""Best-fit-decreasing packing of whole documents into fixed rows of token ids.

Documents are placed from the longest to the shortest, each into the row with the least free
room that still holds it. A segment tree over the possible amounts of free room finds that row
in a logarithmic number of steps. Only documents longer than a row are split, into full rows
and a rest, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rxclaims.llm.pretokens import TokenIds, per_process
from rxclaims.llm.texts import texts_of

TOKENS_AT_ONCE = 3_000_000
WELL_FILLED = 0.95
TOKENS_WAITING = 1_000_000  # of poorly filled rows that may wait for more documents
ROWS_OF_A_TASK = 1 << 33


class FreeRoom:
    """Rows by their free room; finds the fullest row that still holds a length."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def put(self, room: int, row: int, change: int = 1) -> None:
        if change > 0:
            self.rows.setdefault(room, []).append(row)
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (free room, row) of the best row, or None if no row has room."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        self.put(room, row, -1)
        return room, row


def best_fit_decreasing(lengths: list[int], width: int) -> list[list[int]]:
    """Rows of item numbers; every item is in one row, and no row is longer than ``width``."""
    rooms, rows = FreeRoom(width), []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = rooms.take(lengths[item])
        if found is None:
            found = width, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(item)
        rooms.put(room - lengths[item], row)
    return rows


def pack_sequences(docs: DataFrame, tokenizer_json: str, end_id: int, width: int = 2048) -> DataFrame:
    """One row per packed sequence: ``sequence_id, n_tokens, ids, cu_seqlens, position_resets,
    doc_ids, doc_starts``.

    ``ids`` holds ``width`` little-endian unsigned 32-bit ids, so that the values of several rows,
    joined, are an id matrix; behind ``n_tokens`` it is padded with ``end_id``. Segment k is a part
    of document ``doc_ids[k]`` that begins at its token ``doc_starts[k]`` and fills the places from
    ``cu_seqlens[k]`` to ``cu_seqlens[k + 1]``; position numbers restart at ``position_resets``.
    A document is its ids without special tokens, then ``end_id``; a null or empty text is
    ``end_id`` alone. Repeated rows are packed each; other columns are ignored. Each task packs the
    documents that it reads, a bounded number of tokens at a time, and poorly filled rows are
    packed again with the next documents, up to a bounded number of tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kinds = {
        "sequence_id": pa.int64(), "n_tokens": pa.int32(), "ids": pa.binary(), "cu_seqlens": pa.list_(pa.int32()),
        "position_resets": pa.list_(pa.int32()), "doc_ids": pa.list_(pa.int64()), "doc_starts": pa.list_(pa.int64()),
    }

    def row(number: int, parts: list[tuple]) -> tuple:
        ends = np.cumsum([0, *(len(p[2]) for p in parts)])
        ids = np.full(width, end_id, "<u4")
        ids[: ends[-1]] = np.concatenate([p[2] for p in parts])
        return number, ends[-1], ids.tobytes(), ends, ends[:-1], [p[0] for p in parts], [p[1] for p in parts]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = per_process(TokenIds, shared.value)
        end = end_id.to_bytes(4, "little")
        number = TaskContext.get().partitionId() * ROWS_OF_A_TASK
        parts: list[tuple[int, int, np.ndarray]] = []
        held = 0

        def rows(finish: bool) -> Iterator[tuple]:
            nonlocal parts, held, number
            chosen = [[parts[i] for i in items] for items in best_fit_decreasing([len(p[2]) for p in parts], width)]
            filled = [(sum(len(p[2]) for p in own), own) for own in chosen]
            waiting, rest = sum(n for n, _ in filled if n < WELL_FILLED * width), []
            # The fullest rows first: of the others, only so many tokens wait.
            for n, own in sorted(filled, key=lambda f: -f[0]):
                if finish or n >= WELL_FILLED * width or waiting > TOKENS_WAITING:
                    yield row(number, own)
                    number += 1
                    waiting -= n if n < WELL_FILLED * width else 0
                else:
                    rest += own
            parts, held = rest, sum(len(p[2]) for p in rest)

        def batched(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            some = []
            for one in found:
                some.append(one)
                if len(some) == 500:
                    yield as_batch(some)
                    some = []
            if some:
                yield as_batch(some)

        def as_batch(some: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds.values())], list(kinds))

        for doc_ids, texts in texts_of(batches):
            for doc_id, text in zip(doc_ids.to_pylist(), texts):
                ids = np.frombuffer(coder.encode(text) + end, "<u4")
                parts += [(doc_id, at, ids[at : at + width]) for at in range(0, len(ids), width)]
                held += len(ids)
            if held >= TOKENS_AT_ONCE:
                yield from batched(rows(finish=False))  # leaves less than half of that
        yield from batched(rows(finish=True))

    return docs.select("doc_id", "text").mapInArrow(
        packed,
        "sequence_id long, n_tokens int, ids binary, cu_seqlens array<int>, position_resets array<int>, "
        "doc_ids array<long>, doc_starts array<long>",
    )
