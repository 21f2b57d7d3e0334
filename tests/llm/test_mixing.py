"""Budgets against a direct reading of the rule, and the prefixes that they take."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlens.llm.mixing import LEVELS, mix_sources, source_budgets


def shared(children, budget):
    """Give shares by weight; who is full leaves the rest to the others."""
    given, open_ = {}, dict(children)
    while open_:
        unit = budget / sum(w for w, _ in open_.values())
        full = {k: room for k, (w, room) in open_.items() if room <= unit * w + 1e-9}
        if not full:
            return given | {k: unit * w for k, (w, _) in open_.items()}
        given |= full
        budget -= sum(full.values())
        open_ = {k: v for k, v in open_.items() if k not in full}
    return given


def expected(leaves, budget, weights, level=0):
    if level == len(LEVELS):
        return {(): budget}
    groups = defaultdict(dict)
    for path, room in leaves.items():
        groups[path[0]][path[1:]] = room
    given = shared({k: (weights.get(LEVELS[level], {}).get(k, 1.0), sum(v.values())) for k, v in groups.items()}, budget)
    return {(k, *rest): b for k, v in groups.items() for rest, b in expected(v, given[k], weights, level + 1).items()}


def test_budgets_fall_to_siblings_before_ancestors(spark):
    draw = random.Random(4)
    weights = {"domain": {"a": 3.0}, "lang": {"en": 2.0, "de": 0.5}, "source": {"s1": 4.0}}
    leaves = {(d, lang, s): draw.choice([5, 50, 500, 5000]) for d in ["a", "b", None] for lang in ["en", "de", None] for s in ["s1", "s2", "s3"]}
    sizes = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, source string, room long")
    for budget in (0, 700, 9_000, 10**9):
        out = {tuple(r[c] for c in LEVELS): r.budget for r in source_budgets(sizes, F.lit(budget), weights).collect()}
        want = expected(leaves, budget, weights)
        assert out.keys() == want.keys() and all(abs(out[k] - want[k]) < 1e-3 for k in want)


def test_prefixes_of_epochs(spark):
    draw = random.Random(5)
    rows = [(i, "x" * draw.choice([0, 4, 40, 400]), draw.choice("ab"), draw.choice(["en", None]), draw.choice(["s1", "s1", "s2"]), "extra") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, mix_extra string")
    weights = {"domain": {"a": 5.0}, "source": {"s2": 3.0}}
    taken = mix_sources(docs, weights, share=0.8, epochs=3)
    got, tokens = defaultdict(lambda: defaultdict(int)), {r[0]: len(r[1]) // 4 for r in rows}
    for r in taken.collect():
        got[r.domain, r.lang, r.source][r.doc_id] += 1
    room = defaultdict(int)
    for r in rows:
        room[r[2:5]] += 3 * tokens[r[0]]
    want = expected(dict(room), 0.8 * sum(tokens.values()), weights)
    for leaf, budget in want.items():
        used = sum(tokens[d] * n for d, n in got[leaf].items())
        assert budget - 100 <= used <= budget + 1e-3
        counts = {n for d, n in got[leaf].items() if tokens[d]}
        assert not counts or max(counts) - min(counts) <= 1
    assert sum(n for leaf in got.values() for d, n in leaf.items() if not tokens[d]) == sum(not t for t in tokens.values())


def test_odd_rows(spark):
    schema = "doc_id long, text string, domain string, lang string, source string"
    rows = [(None, "abcd", "a", "en", None), (1, None, None, None, None), (2, "abcd" * 9, "a", "en", "s"), (2, "abcd" * 9, "a", "en", "s")]
    out = mix_sources(spark.createDataFrame(rows, schema), {}, epochs=1).collect()
    assert sorted((str(r.doc_id), r.epoch) for r in out) == [("1", 0), ("2", 0), ("2", 0), ("None", 0)]
    assert mix_sources(spark.createDataFrame([], schema), {}).collect() == []
