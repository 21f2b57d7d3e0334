"""Periodic runs against a search over all starts and periods."""

import hashlib
import random
import re

from ledgerlens.llm.periodic_runs import collapse_runs, run_report


def expected(text, least):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period) and (start, end) not in runs:
                runs[start, end] = period
            start = max(end - period + 1, start + 1)
    found = sorted((s, e - s, p) for (s, e), p in runs.items())
    found.sort(key=lambda r: (r[0], r[2]))
    gone = {i for s, length, p in found for i in range(s + p, s + length)}
    return n, found, " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, rows, least=12):
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs int, n_words string").repartition(3)
    out = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(frame, least).collect()]
    assert sorted(out, key=repr) == sorted(((r[0], *expected(r[1], least)) for r in rows), key=repr)


def test_random_and_planted_runs(spark):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        letters = ["a", "b", "ß", "dd"][: draw.randint(1, 4)]
        words = draw.choices(letters, k=draw.randint(0, 90))
        for _ in range(draw.randint(0, 3)):
            turn = draw.choices(letters + ["x", "y", "z"], k=draw.randint(1, 20))
            at = draw.randint(0, len(words))
            words[at:at] = (turn * 6)[: draw.randint(1, 6 * len(turn))]
        rows.append((i, draw.choice([" ", "\n", "\t "]).join(words), 1, "x"))
    check(spark, rows)
    check(spark, rows[:150], least=5)
    check(spark, rows[:150], least=2)


def test_words_of_fibonacci_and_thue_morse(spark):
    """Sequences with very many runs, and with none longer than twice a period."""
    one, two, morse = "a", "ab", "a"
    for _ in range(11):
        one, two = two, two + one
        morse += morse.translate(str.maketrans("ab", "ba"))
    check(spark, [(1, " ".join(two), 0, ""), (2, " ".join(morse[:600]), 0, "")], least=4)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "a " * 11), (5, "a " * 12), (5, "a " * 12), (None, "a b " * 9), (6, "a " * 3000), (7, "A a " * 6)]
    check(spark, [(*r, 0, None) for r in rows])
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_very_long_text(spark):
    turn = " ".join(f"w{i}" for i in range(9_000))
    row = run_report(spark.createDataFrame([(1, f"{turn} {turn} {turn} end")], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 27_000, 9_000, 3_000)


def test_report(spark):
    rows = [(1, "x " + "a b c " * 5 + "y " + "d " * 15), (2, "no run here"), (3, None)]
    out = {r.doc_id: r for r in run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(out[1][1:8]) == (2, 1, 15, 3, 5000, digest("1,15,3\n17,15,1\n"), digest("x a b c y d"))
    assert tuple(out[2][1:8]) == (0, None, None, None, None, digest(""), digest("no run here"))
    assert tuple(out[3][1:8]) == (0, None, None, None, None, digest(""), digest(""))
