"""SimHash near-duplicates with covering locality-sensitive hashing.

Two documents are linked if their 64-bit fingerprints differ in few bits. Each bit position gets
a non-zero code of ``radius + 1`` binary digits, and there is one table for every non-zero code
v: its mask keeps the positions whose code has an odd number of digits in common with v. The
codes of up to ``radius`` differing positions can't span all digits, so some v has nothing odd in
common with any of them: in that table the two fingerprints fall into the same bucket. Unlike
tables of random bits, these miss no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from rxclaims.llm.components import connected_components, local_roots
from rxclaims.llm.texts import texts_of
from rxclaims.session import checkpoint_root

SEED = 42
BITS = 64
LARGEST_BUCKET = 4096
LINKS_AT_ONCE = 2_000_000
# For each value of each of the 8 bytes, its bits from the highest on.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, shingle: int) -> bytes:
    """The 8 bytes, highest first, of the majority of each hash bit over all shingles."""
    words = text.encode().lower().split()
    if not words:
        return bytes(8)
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    counts = np.bincount((hashes + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
    return np.packbits((counts @ BYTE_BITS).ravel() * 2 > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in texts_of(batches):
            bits = np.frombuffer(b"".join(fingerprint(t, shingle) for t in texts), ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(bits)], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, bits long")


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """One mask of the given bit positions for each table, as signed 64-bit numbers."""
    codes = (1 << radius + 1) - 1
    masks = []
    for v in range(1, codes + 1):
        mask = sum(1 << p for k, p in enumerate(positions) if (k % codes + 1 & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _linked(radius: int):
    """Links the rows ``bucket, bits, id``, sorted by bucket, that differ in few enough bits.
    Rows that are connected within a bucket all get one link, to the first of them."""

    def stars(bits: np.ndarray, ids: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        root = np.arange(len(ids))
        live, step = np.arange(len(ids) - 1), 1
        found: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0
        while True:
            live = live[live + step < len(ids)]
            live = live[(bucket[live] == bucket[live + step]).all(axis=1)]
            if not len(live):
                break
            near = live[np.bitwise_count(bits[live] ^ bits[live + step]) <= radius]
            near = near[root[near] != root[near + step]]
            found.append((near, near + step))
            held += len(near)
            if held > LINKS_AT_ONCE:
                found.append((np.arange(len(ids)), root))
                root = local_roots(len(ids), *map(np.concatenate, zip(*found)))
                found, held = [], 0
            step += 1
        if found:
            found.append((np.arange(len(ids)), root))
            root = local_roots(len(ids), *map(np.concatenate, zip(*found)))
        moved = root != np.arange(len(ids))
        return ids[moved], ids[root[moved]]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.column_stack([c.to_numpy() for c in batch.columns])])
            if not len(rows):
                continue
            # The last bucket may go on in the next batch.
            cut = int(np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))[-1:].sum()) + 1
            if (rows[0, :2] == rows[-1, :2]).all():
                cut = 0
            rest = rows[cut:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in stars(rows[:cut, 2].view(np.uint64), rows[:cut, 3], rows[:cut, :2])], ["a", "b"]
            )
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in stars(rest[:, 2].copy().view(np.uint64), rest[:, 3], rest[:, :2])], ["a", "b"]
        )

    return linked


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect the rows ``bits, id`` exactly as all pairs within ``radius``
    would. ``bits`` must not repeat.

    A bucket of over ``LARGEST_BUCKET`` rows is never compared in one task: its rows go to
    tables of their own, whose masks cover the bits that the bucket leaves open. After three
    such levels at most a few bits are open, so that no bucket can be large.
    """
    everything = [(0, list(range(BITS)))]
    rows = distinct.select(F.lit(0).alias("path"), F.lit(0).cast("long").alias("kept"), "bits", "id")
    links = None
    for level in range(3):
        tables = [
            (path * 16 + k + 1, path, mask, [p for p in positions if not mask >> p & 1])
            for path, positions in everything
            for k, mask in enumerate(covering_masks(positions, radius))
        ]
        everything = [(path, positions) for path, _, _, positions in tables]
        masks = F.create_map(*[
            x for above, _ in {t[1]: None for t in tables}.items()
            for x in (F.lit(above), F.array(*[F.struct(F.lit(t[0]).alias("path"), F.lit(t[2]).alias("mask")) for t in tables if t[1] == above]))
        ])
        rows = rows.select("kept", "bits", "id", F.explode(masks[F.col("path")]).alias("t")).select(
            F.col("t.path").cast("long").alias("path"), F.xxhash64("kept", F.col("bits").bitwiseAND(F.col("t.mask"))).alias("kept"), "bits", "id"
        )
        small = rows
        if level < 2:
            large = rows.groupBy("path", "kept").count().where(F.col("count") > LARGEST_BUCKET).select("path", "kept")
            small = rows.join(large, ["path", "kept"], "left_anti")
        found = small.repartition("path", "kept").sortWithinPartitions("path", "kept").mapInArrow(_linked(radius), "a long, b long")
        links = found if links is None else links.union(found)
        if level < 2:
            rows = rows.join(large, ["path", "kept"], "left_semi").withColumn("path", F.col("path").cast("int")).checkpoint()
            if rows.isEmpty():
                break
    return links


def simhash_components(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Words are separated by white space, with A-Z in lower case; a text of fewer words than a
    shingle is one shingle, and a null text or one without words has the fingerprint zero, which
    is linked like any other. ``component_id`` is the smallest ``doc_id`` reachable over links.
    Equal fingerprints are one node, so any number of copies costs no more than one. Repeated
    rows give a row each; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    hashed = fingerprints(docs, shingle).checkpoint()
    distinct = hashed.groupBy("bits").agg(F.min("doc_id").alias("id")).checkpoint()
    found = connected_components(near_links(distinct, radius))
    classes = distinct.join(found, distinct.id == found.node, "left").select(
        "bits", F.coalesce("component", "id").alias("component_id")
    )
    return hashed.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents, all columns, without those linked to a smaller ``doc_id``, directly or over
    others. Rows that share a ``doc_id`` stay or go together; rows without one stay."""
    copies = simhash_components(docs.where("doc_id is not null"), shingle, radius).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
