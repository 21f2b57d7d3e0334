"""Repeated passages against a brute-force reading of the definition."""

import random
import re

from ledgerlens.llm.repeated_passages import remove_repeated_passages


def expected(rows, length):
    seen = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - length + 1 if i is not None else 0):
            key = tuple(words[k : k + length])
            seen[key] = min(seen.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - length + 1 if i is not None else 0):
            if seen[tuple(words[k : k + length])] < i:
                gone.update(range(k, k + length))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=repr)


def check(spark, rows, length=13, parts=3):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    out = remove_repeated_passages(frame, length).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in out], key=repr) == expected(rows, length)
    assert all(sum(s["count"] for s in r.removed) == r.n_removed for r in out)


def test_random_texts_with_shared_passages(spark):
    draw = random.Random(5)
    words = ["the", "of", "ß", "a", "né", "THE", "x1", " ", "end."]
    passages = [" ".join(draw.choices(words, k=draw.randint(8, 40))) for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [draw.choice(passages) if draw.random() < 0.5 else "\t".join(draw.choices(words, k=draw.randint(0, 30))) for _ in range(draw.randint(0, 5))]
        rows.append((i, draw.choice([" ", "\n", " \r\n "]).join(parts)))
    check(spark, rows)
    check(spark, rows, length=6, parts=7)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    long = " ".join(f"v{i % 7000}" for i in range(20_000))
    rows = [
        (3, passage), (3, passage), (3, passage + " more"), (1, None), (2, ""), (4, " \n "), (None, passage), (None, None),
        (7, passage), (8, "w0 " * 40), (9, "w0 " * 5000), (10, long), (11, long), (-5, "tail " + passage),
    ]
    check(spark, rows)


def test_no_rows_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, anchor string")
    assert remove_repeated_passages(empty).collect() == []
    one = spark.createDataFrame([(1, "a b", "x", 5)], "doc_id long, text string, runs string, n_words int")
    assert remove_repeated_passages(one).first().kept_text == "a b"
