"""Repeated lines against edit distances computed pair by pair."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm.line_dedup import remove_repeated_lines, within_one_edit


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a == b or len(b) - len(a) <= 1 and any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b)))


def edited(draw, text):
    i, kind = draw.randrange(len(text)), draw.choice("ide")
    return text[:i] + {"i": "ñ" + text[i], "d": "", "e": "#"}[kind] + text[i + 1 :]


def test_one_edit(spark):
    draw = random.Random(1)
    words = ["", "a", "b", "ab", "ba", "aa", "abc"] + ["".join(draw.choices("ab", k=draw.randint(0, 7))) for _ in range(40)]
    pairs = [(a, b) for a in words for b in words]
    out = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_one_edit(F.col("a"), F.col("b")).alias("near")).collect()
    assert [r for r in out if r.near != near(r.a, r.b)] == []


def test_against_all_pairs(spark):
    draw = random.Random(2)
    pool = ["".join(draw.choices("abcde é", k=draw.choice([9, 10, 11, 30, 80]))) + "." for _ in range(40)]
    rows = []
    for i in range(60):
        lines = [draw.choice(pool) for _ in range(draw.randint(0, 6))]
        rows.append((i, "\n".join(edited(draw, x) if draw.random() < 0.4 else edited(draw, edited(draw, x)) if draw.random() < 0.2 else x for x in lines)))
    rows += [(i, "a frequent line stands here") for i in range(100, 260)]
    seen, want = [], []
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            clean = line.strip(" ")
            if not clean or not any(clean == s or len(clean) >= 10 and len(s) >= 10 and near(clean, s) for s in seen):
                kept.append(line)
            seen.append(clean)
        want.append((i, text.count("\n") + 1, text.count("\n") + 1 - len(kept), "\n".join(kept)))
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out)) == want


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "the same line\nthe same line"), (3, "the same line"), (3, "the same line"), (4, " the same line \n\nx"), (5, "z" * 100_000), (6, "z" * 99_999 + "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS hash", "2 AS lines")
    out = sorted(((r.doc_id or 0, r.n_lines, r.n_removed, (r.text or "")[:20]) for r in remove_repeated_lines(docs).collect()))
    assert out == [(0, 2, 0, "the same line\nthe sa"), (1, 0, 0, ""), (2, 1, 0, ""), (3, 1, 0, "the same line"), (3, 1, 0, "the same line"), (4, 3, 1, "\nx"), (5, 1, 0, "z" * 20), (6, 1, 1, "")]
    assert remove_repeated_lines(docs.where("false")).collect() == []


def test_short_lines_that_are_equal_go(spark):
    docs = spark.createDataFrame([(1, "Les.\n\nx"), (2, "Les.\n\nLes,\nx\nx")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed, r.text) for r in remove_repeated_lines(docs).collect()) == [(1, 0, "Les.\n\nx"), (2, 3, "\nLes,")]
