"""A manifest of a dataset: one digest that proves every row.

Each row is a leaf of a hash tree, and each group of rows (a language, say) has a
subtree. Whoever knows the root can check a single row against it with a short
proof, without the rest of the dataset.

The tree is content-addressed. Its store maps a digest to what lies below it, SPAN
levels at a time, and equal subtrees are stored once. Proofs come from a descent:
requests start at the root, and the digits of a row's rank choose the child at each
node. The children that aren't chosen are the proof, read from the bottom up.
Requests for neighbouring rows travel as one until their ways part, so that no
digest near the root is asked for by every row.

Everything is DataFrame work: ranks come from a range partitioning, so that a
group with most of the rows is spread over all tasks, and a task holds the digests
of one stored piece at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.operators.ranking import placed

#: Levels of the tree in one record of the store: 1,024 leaves at two children a node.
SPAN = 10


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Hex SHA-256 of a row: each value as its UTF-8 length, a colon and itself, or `-` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One hex SHA-256 over all siblings of a proof, bottom up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _pieces(nodes: DataFrame, fanout: int, span: int) -> DataFrame:
    """Group each tree's nodes, by their `place`, into pieces of `span` levels: every level's digests, and the digest on top.

    A tree that fits into one piece ends where one node is left.
    """
    width = fanout**span

    def grown(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / fanout).cast("int"))
        above = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(below, i * fanout + 1, F.lit(fanout)), ""), 256))
        return F.when((F.col("n") <= width) & (F.size(below) <= 1), levels).otherwise(F.concat(levels, F.array(above)))

    members = F.sort_array(F.collect_list(F.struct("place", "digest", "row")))
    pieces = nodes.groupBy("tree", "n", F.floor(F.col("place") / width).alias("piece")).agg(members.alias("members"))
    pieces = pieces.withColumn("levels", F.aggregate(F.sequence(F.lit(1), F.lit(span)), F.array("members.digest"), grown))
    digest = F.element_at(F.element_at("levels", -1), 1)
    return pieces.select("tree", F.ceil(F.col("n") / width).alias("n"), "piece", "levels", digest.alias("digest"), F.col("members.row").alias("rows"))


def _grow(nodes: DataFrame, fanout: int, span: int) -> list[DataFrame]:
    """The pieces of all trees, from the leaves up to one piece for each tree."""
    tiers = []
    while True:
        tiers.append(stored(_pieces(nodes, fanout, span), "manifest_pieces"))
        if (tiers[-1].agg(F.max("n")).first()[0] or 0) <= 1:
            return tiers
        nodes = tiers[-1].select("tree", "n", F.col("piece").alias("place"), "digest", F.lit(None).cast("boolean").alias("row"))


def _descend(requests: DataFrame, pieces: DataFrame, fanout: int, span: int) -> DataFrame:
    """Follow requests for whole pieces (`tree`, `piece`, `digest`, `subtree`, `proof`) to the nodes at their lowest level."""
    store = pieces.groupBy("digest").agg(F.first("levels").alias("levels"))
    known = pieces.select(F.col("tree").alias("of_tree"), F.col("piece").alias("of_piece"), "rows")
    found = requests.join(known, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("piece") == F.col("of_piece")))

    def siblings(at: Column) -> Column:
        def step(level: Column) -> Column:
            digests, place = F.get("levels", level), F.floor(at / F.pow(F.lit(fanout), level)).cast("int")
            nth = place % fanout
            return F.struct(
                F.array_join(F.slice(digests, place - nth + 1, nth), "").alias("before"),
                F.array_join(F.slice(digests, place + 2, fanout - 1 - nth), "").alias("after"),
            )

        inner = F.size("levels") - 1
        return F.transform(F.slice(F.sequence(F.lit(0), F.greatest(inner, F.lit(1)) - 1), F.lit(1), inner), step)

    nodes = F.transform(F.get("levels", F.lit(0)), lambda digest, at: F.struct(
        (F.col("piece") * fanout**span + at).alias("place"), digest.alias("digest"),
        F.concat(siblings(at), "proof").alias("proof"), F.get("rows", at).alias("row"),
    ))
    return found.join(store, "digest").select("tree", "subtree", F.inline(nodes))


@dataclass
class Manifest:
    """The tree of a dataset: the pieces of its groups of rows and of the tree above them, each from the leaves up."""

    root: str | None
    rows: list[DataFrame]
    groups: list[DataFrame]
    fanout: int
    span: int

    def _follow(self, requests: DataFrame, tiers: list[DataFrame]) -> DataFrame:
        for pieces in reversed(tiers[1:]):
            found = _descend(requests, pieces, self.fanout, self.span)
            requests = found.select("tree", "subtree", F.col("place").alias("piece"), "digest", "proof")
        return _descend(requests, tiers[0], self.fanout, self.span)

    def proofs(self) -> DataFrame:
        """Each row's kept columns with `leaf`, `subroot` (its group's digest), `root` and `proof`.

        A proof has a step for each level up to the root: the digests to put `before` and `after` one's own.
        """
        none = F.array().cast("array<struct<before:string,after:string>>")
        top = self.groups[-1].select("tree", "piece", "digest", F.lit("").alias("subtree"), none.alias("proof"))
        groups = self._follow(top, self.groups)
        requests = groups.select("row.tree", F.lit(0).cast("long").alias("piece"), "digest", F.col("digest").alias("subtree"), "proof")
        rows = self._follow(requests, self.rows)
        return rows.select("row.*", F.col("digest").alias("leaf"), F.col("subtree").alias("subroot"), F.lit(self.root).cast("string").alias("root"), "proof")


def build_manifest(
    documents: DataFrame, columns: Sequence[str], key: str, group: str, keep: Sequence[str] = (), fanout: int = 2, span: int = SPAN
) -> Manifest:
    """Build the tree over all rows: leaves ascend by `key` within a `group`, groups ascend too, nulls come first.

    A leaf is the digest of `columns`. Every `fanout` consecutive nodes become the digest
    of their digests, the last ones of a level also if they are fewer, until one is left.
    Each row is a leaf, also a repeated one; rows with equal keys ascend by digest.
    `keep` names sortable columns that come back with each proof. Without rows, the root is None.
    """
    row = F.struct(*(F.col(c) for c in dict.fromkeys([key, *keep])))
    leaves = documents.select(F.col(group).alias("tree"), F.col(key).alias("key"), leaf_digest([F.col(c) for c in columns]).alias("digest"), row.alias("row"))
    rows = _grow(placed(stored(leaves, "manifest_leaves"), "tree", ["key", "digest"]), fanout, span)
    tops = rows[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row"))
    groups = _grow(placed(tops, "tree", ["key"]), fanout, span)
    top = groups[-1].first()
    return Manifest(top and top.digest, rows, groups, fanout, span)
