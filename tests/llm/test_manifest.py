"""Manifest and proofs against a plain reading of the definition."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import build_manifest, folded_root, leaf_digest, proof_digest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, rank int, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fanout):
    """The last node, and each first node's siblings on its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            run = nodes[i - i % fanout : i - i % fanout + fanout]
            proof.append("".join(run[: i % fanout] + run[i % fanout + 1 :]))
        at = [i // fanout for i in at]
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def expected(rows, fanout):
    leaves = {}
    for row in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
        leaves.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf, row[0]))
    order = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    grown = {g: climb([r[2] for r in sorted(leaves[g], key=lambda r: r[:3])], fanout) for g in order}
    root, above = climb([grown[g][0] for g in order], fanout)
    return sorted(
        ((r[3], r[2], grown[g][0], root, sha("".join(p + q))) for g, q in zip(order, above) for r, p in zip(sorted(leaves[g], key=lambda r: r[:3]), grown[g][1])),
        key=repr,
    )


def made_up(count, seed=1):
    draw = random.Random(seed)
    return [
        (i, draw.choice(["web", None, "wörld"]), draw.choices(["en", "de", None, "é"], [20, 2, 1, 1])[0], draw.choice([None, 5, 12345]), draw.choice([None, "", "a:b", "ß\n" * 9]), "x", 3, "y")
        for i in draw.sample(range(-count, count), count)
    ]


@pytest.mark.parametrize("count,fanout,span", [(150, 2, 3), (150, 3, 2), (40, 2, 10), (1, 2, 3), (9, 2, 3), (8, 2, 3)])
def test_every_proof(spark, count, fanout, span):
    rows = made_up(count)
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), COLUMNS, "doc_id", "lang", ["n_chars"], fanout, span)
    proofs = manifest.proofs()
    out = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((tuple(r[:5]) for r in out), key=repr) == expected(rows, fanout)
    assert {r[5] for r in out} == {manifest.root}


def test_a_changed_value_is_found(spark):
    frame = spark.createDataFrame(made_up(60), SCHEMA)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("changed")).otherwise(F.col("source"))
    now = leaf_digest([changed if c == "source" else F.col(c) for c in COLUMNS])
    proofs = build_manifest(frame.withColumn("now", now), COLUMNS, "doc_id", "lang", ["now"]).proofs()
    out = proofs.select("doc_id", (folded_root(F.col("now"), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert len(out) == 60 and all(r.same == (r.doc_id % 5 != 0) for r in out)


def test_odd_rows(spark):
    long = "word " * 50_000
    rows = [(1, None, None, None, None), (1, None, None, None, None), (1, None, None, None, "other"), (None, "s", "en", 1, long), (None, None, "en", 1, ""), (7, "s", "", 0, "t")]
    rows = [(*r, None, None, None) for r in rows]
    out = build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, "doc_id", "lang", span=2).proofs()
    found = out.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected(rows, 2)


def test_no_rows(spark):
    manifest = build_manifest(spark.createDataFrame([], SCHEMA), COLUMNS, "doc_id", "lang")
    assert manifest.root is None and manifest.proofs().collect() == []
