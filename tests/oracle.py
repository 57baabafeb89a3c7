"""Compare a Spark result with the same result stated as DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ["pharmacy_claims", "claim_csv_lines", "drug_catalog"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """(equal, message): equal when column names and the multisets of rows agree."""
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = normalized_rows(rel.fetchall())
    spark_rows = normalized_rows(tuple(r) for r in df.collect())
    if list(df.columns) != duck_cols:
        return False, f"columns differ: spark {df.columns} vs sql {duck_cols}"
    if spark_rows == duck_rows:
        return True, f"{len(spark_rows)} rows agree"
    only_spark = [r for r in spark_rows if r not in duck_rows][:5]
    only_duck = [r for r in duck_rows if r not in spark_rows][:5]
    return False, (
        f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows; "
        f"only in spark {only_spark}; only in sql {only_duck}"
    )
