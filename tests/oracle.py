"""Run a DuckDB statement over the Parquet tables and compare it with a Spark result."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("fact_sales", "dim_customer", "budget_revenue", "budget_opex", "actual_opex",
          "dim_region", "dim_channel", "dim_department", "dim_product", "budget_channel", "budget_product", "budget_revision")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(root, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in got_rows]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
