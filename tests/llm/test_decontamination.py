"""Leaks against brute-force search, and odd rows. All texts are made up."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerlens.llm.decontamination import SCORE, BenchmarkIndex, find_leaks, question_and_answer
from ledgerlens.llm.words import words_of


def test_planted_items_are_found_and_nothing_else(spark):
    draw = random.Random(2)
    vocabulary = ["the", "of", "and"] * 30 + [f"w{i}" for i in range(500)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(12, 90))) + ". " + " ".join(draw.choices(vocabulary, k=draw.randint(1, 12)))) for i in range(60)]
    rows, truth = [], set()
    for i in range(200):
        words = draw.choices(vocabulary, k=draw.choice([3, 60, 700]))
        for item in draw.sample(range(60), k=draw.choice([0, 0, 1, 2])):
            at = draw.randint(0, len(words))
            words[at:at] = [items[item][1].upper() + "!!"]
            truth.add((i, item))
        rows.append((i, "\n".join(words)))
    # an inserted item may cut another one in two, so that only the inserted one is whole
    whole = {(i, k) for i, k in truth if items[k][1].upper() in rows[i][1]}
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), question_and_answer(spark.createDataFrame(items, "item_id long, text string")))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == whole


def test_same_candidates_as_an_exhaustive_scan():
    """Near the threshold too: parts of items, mixed with other words."""
    draw = random.Random(4)
    vocabulary = ["the", "of", "and"] * 40 + [f"w{i}" for i in range(300)]
    items = [draw.choices(vocabulary, k=draw.randint(1, 60)) for _ in range(150)]
    index = BenchmarkIndex(list(range(150)), [" ".join(i) for i in items], [None] * 150)
    passages = [draw.sample(i, k=max(1, int(len(i) * draw.uniform(0.3, 1)))) + draw.choices(vocabulary, k=draw.randint(0, 60)) for i in items * 2]
    terms = [sorted({int(index.number[np.searchsorted(index.terms, h)]) for h in words_of(pa.array([" ".join(p)])).hash if h in index.terms}) for p in passages]
    pairs = np.array([(i, t) for i, own in enumerate(terms) for t in own])
    passage, item, score = index._candidates(pairs[:, 0], pairs[:, 1])
    share = np.zeros((len(index.terms), 150))
    for entry, key in enumerate(index.block):
        at = slice(index.first[entry], index.first[entry + 1])
        share[key // index.blocks, index.item[at]] = index.share[at]
    want = np.array([share[own].sum(axis=0) for own in terms])
    assert {(int(a), int(b)) for a, b in zip(passage, item)} == {(int(a), int(b)) for a, b in np.argwhere(want >= SCORE - 1e-9)}
    assert np.allclose(score, want[passage, item]) and len(score) > 150


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30)) + ". The answer has more than five words."
    items = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (4, "too short"), (None, text)], "item_id long, text string")
    docs = spark.createDataFrame([(5, text), (5, text), (6, None), (7, ""), (None, text), (8, "too short"), (9, "x " * 90_000 + text), (10, text[:60])], "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS item_id")
    out = find_leaks(docs, question_and_answer(items)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, round(r.score, 3), r.overlap) for r in out] == [(5, 1, 1.0, 1.0), (8, 4, 1.0, 1.0), (9, 1, 1.0, 1.0)]
    assert out[2].first_word <= 90_000 < out[2].first_word + 128
    assert find_leaks(docs, question_and_answer(items.where("false"))).collect() == []
    assert find_leaks(docs.where("false"), question_and_answer(items)).collect() == []


def test_items_are_held_to_their_whole_text(spark):
    long = " ".join(f"w{i}" for i in range(40)) + "."
    items = question_and_answer(spark.createDataFrame([(1, f"{long} Five words end this item."), (2, "Four words ask this? Three words answer.")], "item_id long, text string"))
    docs = spark.createDataFrame([(5, f"{long} Five words close this item."), (6, "So: four words ask this? Three words answer.")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(5, 1), (6, 2)}


def test_questions_and_answers_of_their_own(spark):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, long, "These five words answer it."), (2, "Who asks this here?", "Four words say it.")]
    items = question_and_answer(spark.createDataFrame(rows, "item_id long, question string, answer string"))
    docs = spark.createDataFrame([(5, f"{long} these five words answer it"), (6, f"{long} but nobody knows it"), (7, "Who asks this here? Four words say it.")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(5, 1), (7, 2)}


def test_memory_of_a_search_does_not_follow_the_size_of_a_batch():
    draw = random.Random(6)
    words = [f"w{i}" for i in range(2000)]
    item = " ".join(draw.choices(words, k=30))
    texts = [" ".join(draw.choices(words, k=500)) for _ in range(2500)]
    texts[7] += " " + item
    index = BenchmarkIndex([1], [item], [None])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    found = [r["doc_id"] for b in index.leaks(iter([batch])) for r in b.to_pylist()]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [7]
    assert most < 100e6
