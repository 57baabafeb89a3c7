"""Near-duplicates, components and inner products against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest
import xxhash
from helpers import documents
from pyspark.sql import functions as F

from rxclaims.llm import cover_tree, embedding_dedup, simhash, topk_search
from rxclaims.llm.components import connected_components


def reached(ids: list[int], linked: np.ndarray) -> dict[int, int]:
    """The smallest id that each id reaches, by repeated minimum over all links."""
    label = np.array(ids)
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], 1 << 60).min(axis=1))
        if (new == label).all():
            return dict(zip(ids, label.tolist()))
        label = new


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 60)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in range(5, 60)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("largest", [4096, 6])
def test_covering_tables_miss_no_pair(spark, monkeypatch, largest):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest)
    rng, values = random.Random(3), {0}
    for _ in range(15):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 20)):
            value ^= sum(1 << k for k in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value - (value >> 63 << 64))
    rows = [(v, i) for i, v in enumerate(sorted(values))]
    simhash.checkpoint_root(spark)
    got = connected_components(simhash.near_links(spark.createDataFrame(rows, "bits long, id long"), 3)).collect()
    bits = np.array([v for v, _ in rows]).view(np.uint64)
    expected = reached([i for _, i in rows], np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3)
    found = {r.node: r.component for r in got}
    assert {i: found.get(i, i) for i in expected} == expected


def test_fingerprints_follow_their_definition(spark):
    texts = [None, "", "\t\n", "one", "ONE two", "É a b", "a b c a b c", "the same text here", "THE  same\ttext here ", "the same text here!"]
    rows = {r.doc_id: r for r in simhash.simhash_components(documents(spark, texts, first=10)).collect()}
    for k, text in enumerate(texts):
        words = [w.encode().lower().decode() for w in re.findall("[^\x20\x09-\x0d]+", text or "")]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[10 + k].fingerprint == f"{value:016x}", text
    assert [rows[10 + k].component_id for k in (0, 1, 2, 7, 8)] == [10, 10, 10, 17, 17]
    kept = simhash.without_near_copies(documents(spark, texts))
    assert {0, 3, 7} <= {r.doc_id for r in kept.collect()} and not {1, 2, 8} & {r.doc_id for r in kept.collect()}
    assert kept.columns == documents(spark, texts).columns


def vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8))
    x = centres[rng.integers(0, 40, 300)] + rng.choice([0, 0.05, 0.3], 300)[:, None] * rng.normal(size=(300, 8))
    rows = [(int(i), [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    return x, spark.createDataFrame([*rows, *((300 + i, v) for i, v in enumerate(odd))], "vec_id long, embedding array<double>").withColumn("id", F.lit("x"))


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_BYTES", 6400)
    monkeypatch.setattr(cover_tree, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(cover_tree, "LINKS_HELD", 100)
    x, df = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = reached(list(range(300)), linked)
    rows = {r.vec_id: r for r in embedding_dedup.embedding_components(df).collect()}
    assert all((rows[i].n_links, rows[i].component_id, rows[i].kept) == (linked[i].sum(), root[i], root[i] == i) for i in range(300))
    assert all((rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True) for i in range(300, 306))
    assert embedding_dedup.embedding_components(df.where("false")).count() == 0


def test_top_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK", 64)
    x, df = vectors(spark)
    x = np.vstack([np.floor(x * 1024), np.zeros((3, 8))])  # an empty and a zero vector score nothing
    ids = [*range(300), 301, 302]
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-int(x[k] @ x[q]), i) for k, i in enumerate(ids) if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    got = topk_search.top_inner_products(df, F.col("vec_id") % 50 == 0).where("query_id < 300").collect()
    assert sorted(map(tuple, got)) == expected
    assert topk_search.top_inner_products(df.where("false"), F.lit(True)).count() == 0
    assert topk_search.top_inner_products(df.where("vec_id < 4"), F.col("vec_id") == 0).count() == 3


def test_vectors_of_different_lengths(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_BYTES", 64)
    rows = [(1, [3.0, 4.0]), (2, [3.0, 4.0, 0.0, 0.1]), (3, [0.0, 0.0, 1.0]), (4, [0.0, 0.0, 2.0, 0.0]), (5, [1.0]), (6, [3.0, 4.0])]
    got = embedding_dedup.embedding_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (2, 1), 2: (2, 1), 6: (2, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_dense_groups_near_the_threshold_take_bounded_memory():
    rng, cosine = np.random.default_rng(5), 0.95
    groups = []
    for angle in (0.0, float(np.arccos(cosine))):
        x = 0.002 * rng.normal(size=(1500, 16))
        x[:, 0] += np.cos(angle)
        x[:, 1] += np.sin(angle)
        groups.append(x / np.linalg.norm(x, axis=1)[:, None])
    trees = [cover_tree.CoverTree(x, 0.04) for x in groups]
    tracemalloc.start()
    links, root = cover_tree.close_pairs(*trees, np.ones(1500), np.ones(1500), cosine)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = (trees[0].x @ trees[1].x.T >= cosine).sum()
    assert abs(links[:1500].sum() - expected) <= 1 and expected > 500_000 and (root == 0).mean() > 0.9
    assert peak < 300e6


def test_large_scores_are_exact(spark):
    rng = random.Random(15)
    rows = [(i, [rng.uniform(30_000, 90_000) for _ in range(16)]) for i in range(300)]
    whole = [[int(np.floor(c * 1024)) for c in v] for _, v in rows]
    expected = []
    for q in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in range(300) if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, topk_search.top_inner_products(df, F.col("vec_id") % 100 == 0).collect())) == expected and -expected[0][3] < -(2**53)
