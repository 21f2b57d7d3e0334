"""Stages of the corpus pipeline on rows with missing and repeated ids. All texts are made up."""

from corpus_pipeline import one_of_each_group, without_benchmark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def rows(spark, pairs):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in pairs], SCHEMA)


def test_only_near_copies_go(spark):
    a, b, c, d = map(text, "abcd")
    docs = rows(spark, [(None, a), (None, a), (None, d), (1, a), (2, a + " end"), (5, a), (5, b), (5, c), (5, c), (7, c + " end"), (8, None), (9, "")])
    out = one_of_each_group(spark, docs, "").collect()
    want = [(None, a), (None, a), (None, d), (1, a), (5, b), (5, c), (8, None), (9, "")]
    assert sorted(((r.doc_id, r.text) for r in out), key=repr) == sorted(want, key=repr)


def test_leaks_are_dropped_by_text(spark, tmp_path):
    item, a, b = text("q", 30), text("a"), text("b")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = rows(spark, [(None, a), (None, f"{a} {item}"), (5, f"{item} {b}"), (5, b), (6, None)])
    out = without_benchmark(spark, docs, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text) for r in out), key=repr) == sorted([(None, a), (5, b), (6, None)], key=repr)
