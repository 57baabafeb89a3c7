"""Distributed top-n with ties against the plain rank window, on rows with many ties and NULLs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxclaims.operators.ranking import top_n_with_ties


def _window_answer(df, value, n, by):
    w = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last()) if by else \
        Window.orderBy(F.col(value).desc_nulls_last())
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)


def _rows(df):
    rows = [tuple(r) for r in df.select(*sorted(df.columns)).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, "" if v is None else str(v)) for v in r))


@pytest.fixture(scope="module")
def tied(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        # One hot group holds most rows; values repeat a lot and some are NULL.
        grp = "hot" if i % 5 else rng.choice(["a", "b", None])
        val = None if rng.random() < 0.05 else rng.randint(0, 40)
        rows.append((i, grp, val))
    return spark.createDataFrame(rows, "id int, grp string, val int")


@pytest.mark.parametrize("n", [1, 3, 10, 100])
@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_grouped_matches_rank_window(tied, n, buckets):
    got = top_n_with_ties(tied, "val", n, by=("grp",), buckets=buckets)
    assert _rows(got) == _rows(_window_answer(tied, "val", n, ["grp"]))


@pytest.mark.parametrize("n", [1, 5, 10, 1000])
def test_global_matches_rank_window(tied, n):
    got = top_n_with_ties(tied, "val", n)
    assert _rows(got) == _rows(_window_answer(tied, "val", n, []))


def test_nulls_rank_last_and_zero_n(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, None)], "id int, val int")
    got = {r.id: r.rank for r in top_n_with_ties(df, "val", 3).collect()}
    assert got == {2: 1, 1: 2, 3: 2}
    assert top_n_with_ties(df, "val", 0).count() == 0
    assert top_n_with_ties(df.where("false"), "val", 3).count() == 0
