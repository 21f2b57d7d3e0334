"""Held-out accuracy of the quality classifier on made-up texts, and odd rows."""

import random

from ledgerlens.llm.quality import fit_quality, score_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_held_out_accuracy(spark):
    draw = random.Random(6)
    vocabulary = [f"word{i}" for i in range(3000)]
    rows, labels = [], []
    for i in range(1500):
        words = draw.choices(vocabulary, k=draw.randint(8, 400))
        kind = draw.choice(["good", "good", "good", "junk", "toxic"])
        if kind == "junk":
            words = draw.choice([[w.upper() + "!!" for w in words], words[:3] * (len(words) // 3)])
        if kind == "toxic":  # an invented insult in two forms
            words[draw.randrange(len(words))] = draw.choice(["grobnik", "grobnika"])
        rows.append((i, " ".join(words), "en", f"s{i % 7}", len(words)))
        labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    docs = spark.createDataFrame(rows, SCHEMA)
    models = fit_quality(docs, spark.createDataFrame(labels[:1000], "doc_id long, quality int, toxic int"))
    kept = {r.doc_id for r in score_quality(docs, models).where("keep").collect()}
    held = labels[1000:]
    right = sum((i in kept) == bool(q and not t) for i, q, t in held)
    assert right / len(held) > 0.95
    assert sum(i in kept for i, q, t in held if q and not t) / sum(q and not t for _, q, t in held) > 0.98


def test_odd_rows(spark):
    rows = [(1, "some words", "en", "s", 10), (1, "some words", None, None, None), (None, "x " * 60_000, "en", "s", -5), (2, None, "en", "s", 0), (3, " \n", "en", "s", 3)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS keep", "'x' AS metadata")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1), (2, 1, 0)], "doc_id long, quality int, toxic int")
    assert fit_quality(docs, labels) == [] and fit_quality(docs.where("false"), labels) == []
    out = score_quality(docs, []).collect()
    assert sorted((str(r.doc_id), r.keep, r.quality_score) for r in out) == [("1", True, 1.0), ("1", True, 1.0), ("2", False, 0.0), ("3", False, 0.0), ("None", True, 1.0)]
    both = spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int")
    assert score_quality(docs, fit_quality(docs, both)).count() == 5
