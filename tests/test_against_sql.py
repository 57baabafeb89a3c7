"""Every query with a SQL statement of its result agrees with DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import compare, duck
from rxclaims.plans import queries as Q
from rxclaims.sql_statements import all_statements

STATEMENTS = all_statements()
QUERIES = {name: getattr(Q, name) for name in STATEMENTS if hasattr(Q, name)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    ok, msg = compare(QUERIES[name](spark, base), duck(base), STATEMENTS[name])
    assert ok, msg


def test_every_statement_has_a_query():
    missing = [n for n in STATEMENTS if n not in QUERIES]
    assert not missing, missing
