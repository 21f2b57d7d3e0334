"""Calendar keys, label cleaning and the salted top-k against brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import key_date, key_month, key_year, period, quarter_of, year_month_label
from ledgerlens.functions.labels import clean_name, clean_segment
from ledgerlens.operators.ranking import top_k_per_group


def test_date_keys(spark):
    df = spark.createDataFrame([(20240229,), (20250229,), (20251301,), (2025011,), (20251231,)], "date_key int")
    got = {r.date_key: (r.y, r.m, r.d) for r in df.select(
        "date_key", key_year().alias("y"), key_month().alias("m"), key_date().alias("d")).collect()}
    assert got[20240229] == (2024, 2, dt.date(2024, 2, 29))
    assert got[20250229][2] is None and got[20251301][2] is None and got[2025011][2] is None
    assert got[20251231] == (2025, 12, dt.date(2025, 12, 31))


def test_periods_quarters_and_labels(spark):
    row = spark.createDataFrame([(2024, 12), (2025, 1)], "year int, month int").select(
        period().alias("p"), quarter_of().alias("q"), year_month_label().alias("l")).collect()
    assert [r.p for r in row] == [2024 * 12 + 12, 2025 * 12 + 1]
    assert [r.q for r in row] == [4, 1] and [r.l for r in row] == ["2024-12", "2025-01"]


def test_label_cleaning(spark):
    # Made-up names and segment labels with stray white space and case.
    rows = [("  Ødú  Norßa  Partners ", " smb "), ("ACME", "ENTERPRISE"), ("x", None), ("y", "Gov")]
    df = spark.createDataFrame(rows, "name string, segment string")
    got = [(r.n, r.s) for r in df.select(clean_name(F.col("name")).alias("n"),
                                         clean_segment(F.col("segment"), F.lit("Unknown")).alias("s")).collect()]
    assert got == [("Ødú Norßa Partners", "SMB"), ("ACME", "Enterprise"), ("x", "Unknown"), ("y", "Unknown")]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 40), st.integers(-5, 5)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_salted_top_k_equals_brute_force(spark, rows, k):
    # One group is made hot on purpose: many members share group 1.
    rows = rows + [(1, 100 + i, i % 3) for i in range(30)]
    df = spark.createDataFrame(rows, "g int, member int, value int").dropDuplicates(["g", "member"])
    order = [F.col("value").desc(), F.col("member")]
    got = sorted((r.g, r.rank, r.member) for r in top_k_per_group(df, ["g"], order, k, "member", buckets=4).collect())
    expected = []
    by_group = {}
    for r in df.collect():
        by_group.setdefault(r.g, []).append((r.value, r.member))
    for g, members in by_group.items():
        ranked = sorted(members, key=lambda t: (-t[0], t[1]))[:k]
        expected += [(g, i + 1, m) for i, (_, m) in enumerate(ranked)]
    assert got == sorted(expected)
