"""Toxicity scores: counts against a plain reading, and accuracy on documents held out. All texts are made up."""

import random

import numpy as np
import pyarrow as pa

from ledgerlens.llm.toxicity import discounted, fit_classes, score_toxicity
from ledgerlens.llm.words import words_of

ABUSE = ["blorp", "snig", "vrek", "dolt"]  # invented insults


def made_up(count, seed=2):
    draw = random.Random(seed)
    common, rare = [f"c{i}" for i in range(60)], [f"r{i}" for i in range(4000)]
    rows = []
    for i in range(count):
        words = draw.choices(common, k=draw.randint(5, 120)) + draw.choices(rare, k=draw.randint(0, 40))
        toxic = draw.random() < 0.3
        if toxic:
            for _ in range(1 + len(words) // 15):
                words.insert(draw.randint(0, len(words)), draw.choice(ABUSE).upper() + draw.choice(["", "!", ","]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(1500)
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, t, "x") for i, _, t in rows if i % 3], "doc_id long, toxic int, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(documents, labels).collect()}
    held = [(scores[i] >= 0.5, bool(t)) for i, _, t in rows if i % 3 == 0]
    assert len(scores) == 1500 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([a == b for a, b in held]) > 0.97


def test_counts_of_documents_and_contexts(spark):
    """A word counts once for each document and context; what doesn't tell the classes apart is left out."""
    draw = random.Random(7)
    other = [f"w{i}" for i in range(50)]
    rows = [(i, f"bad {draw.choice(other)} bad the {draw.choice(other)}", True) for i in range(60)]
    rows += [(100 + i, f"{draw.choice(other)} the good", False) for i in range(60)]
    rows += [(200 + i, "copied text", True) for i in range(60)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    models = fit_classes(documents, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic boolean"))
    keys = words_of(pa.array(["bad", "good", "copied", "the"])).hash
    found = {int(k): tuple(c) for k, c in zip(models.keys, models.counts.T)}
    assert found[int(keys[0])] == (60, 0)
    assert found[int(keys[1])][0] == 0 and found[int(keys[1])][1] <= 60
    assert found[int(keys[2])] == (1, 0)
    assert int(keys[3]) not in found


def test_discount_stops_at_the_expected_count():
    counts, expected = np.array([100.0, 0, 12, 8]), np.array([10.0, 90, 10, 10])
    out = discounted(counts, expected)
    assert 10 < out[0] < 100 and 0 < out[1] < 90 and (out[2:] == 10).all()


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, "x"), (3, "x"), (None, "x y"), (4, "blorp " * 30_000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = "doc_id long, toxic int"
    for rows, score in (([], 0.0), ([(1, 1), (2, None), (None, 1)], 1.0), ([(2, 0), (3, 0)], 0.0)):
        out = score_toxicity(documents, spark.createDataFrame(rows, labels)).collect()
        assert [r.score for r in out] == [score] * 6
    out = score_toxicity(documents, spark.createDataFrame([(1, 0), (2, 0), (3, 0), (3, 1), (4, 1), (77, 1)], labels)).collect()
    assert len(out) == 6 and all(0 <= r.score <= 1 for r in out)
    assert score_toxicity(documents.limit(0), spark.createDataFrame([(1, 1)], labels)).collect() == []
