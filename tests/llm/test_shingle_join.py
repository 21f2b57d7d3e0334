"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

import pytest

from ledgerlens.llm.shingle_join import near_duplicate_groups


def shingles(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, numerator, denominator):
    sets = [(i, shingles(t, size)) for i, t in rows]
    parent = {i: i for i, _ in rows if i is not None}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if i is not None and j is not None and a and b and denominator * len(a & b) >= numerator * len(a | b):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return sorted([(i, len(s), None if i is None else find(i)) for i, s in sets], key=repr)


def check(spark, rows, size, numerator, denominator):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = near_duplicate_groups(frame, size, numerator, denominator).collect()
    assert sorted([tuple(r) for r in out], key=repr) == expected(rows, size, numerator, denominator)


@pytest.mark.parametrize("size,numerator,denominator", [(3, 90, 100), (5, 80, 100), (1, 60, 100)])
def test_families_of_edited_copies(spark, size, numerator, denominator):
    """Copies of copies, around the threshold, so that many link only through others."""
    draw = random.Random(size)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        family = [draw.choices(vocabulary, k=draw.choice([3, 8, 14, 25, 60, 150, 400]))]
        for _ in range(draw.choice([1, 5, 40])):
            text = list(draw.choice(family))
            for _ in range(draw.randint(0, 1 + len(text) // 40)):
                text[draw.randrange(len(text))] = draw.choice(vocabulary).upper()
            family.append(text + draw.choices(vocabulary, k=draw.choice([0, 0, 1, 3])))
        rows += [" ".join(t) for t in family]
    draw.shuffle(rows)
    check(spark, list(enumerate(rows)), size, numerator, denominator)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    long = " ".join(f"v{i}" for i in range(20_000))
    rows = [
        (5, text), (5, text), (5, "another text"), (2, None), (3, ""), (4, " \n\t"), (None, text), (9, text + " end"), (1, "ANOTHER text"),
        (11, "one"), (12, "One"), (13, "two"), (20, long), (21, long + " end"), (-3, text.upper()),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    out = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(frame, 3, 90, 100).collect()}
    assert out == {
        (5, 48, -3), (5, 1, -3), (2, 0, 2), (3, 0, 3), (4, 0, 4), (None, 48, None), (9, 49, -3), (1, 1, -3), (11, 1, 11), (12, 1, 11), (13, 1, 13),
        (20, 19998, 20), (21, 19999, 20), (-3, 48, -3),
    }


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string, class int")).collect() == []


def test_linked_sets_of_distant_sizes(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(1, " ".join(words[:12])), (2, " ".join(words[:22])), (3, " ".join(words[100:142])), (4, " ".join(words[100:262]))]
    check(spark, rows, 3, 50, 100)
    check(spark, rows, 3, 25, 100)
