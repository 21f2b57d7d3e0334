"""Top-k by inner product against all scores sorted."""

import random

from ledgerlens.llm.nearest_vectors import nearest_vectors, top_by_inner_product


def expected(rows, k, every):
    out = []
    for q, a in rows:
        if q is not None and a is not None and q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if b is not None and i is not None and i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_random_vectors_with_ties(spark):
    draw = random.Random(1)
    rows = [(i, [draw.randint(-2, 2) for _ in range(8)]) for i in range(900)] + [(i, [1] * 8) for i in range(900, 1000)]
    rows += [(2000, None), (None, [1] * 8), (2020, [10**9, 10**9]), (2021, [10**9 + 1])]
    out = top_by_inner_product(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 20 = 0", 7)
    assert sorted(map(tuple, out.collect())) == expected(rows, 7, 20)


def test_few_and_no_vectors(spark, tmp_path):
    frame = spark.createDataFrame([(0, [1]), (20, [2]), (3, [3])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_by_inner_product(frame, "vec_id % 20 = 0").collect())) == [(0, 1, 3, 3), (0, 2, 20, 2), (20, 1, 3, 6), (20, 2, 0, 2)]
    assert top_by_inner_product(frame.where("false"), "true").collect() == []
    odd = [(0, [0.5, -0.01], 1), (1, [float("nan"), 1.0], 1), (2, [float("inf"), 1.0], 1), (3, [None, 1.0], 1), (4, None, 1), (5, [1.0, 1.0], None)]
    spark.createDataFrame(odd, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert list(map(tuple, nearest_vectors(spark, str(tmp_path)).collect())) == [(0, 1, 5, 32 * 64 - 64)]
