"""Find documents whose sets of word shingles are nearly equal, and the groups that they form.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact and partitions the sets vertically:

1. *Fragments.* All shingles have one global order, that of their hashes. It is
   cut into more fragments than two linked sets can differ in shingles, so linked
   sets agree in at least one whole fragment. Documents meet on equal fragments.
2. *Families.* Those that meet on a fragment join the family of the smallest id
   among them: one row for each document and family, never all pairs of a group.
3. *Partial overlaps.* In a family, each fragment of the order gives every pair its
   partial overlap in one matrix product; the products add up to the whole
   overlaps. A large family is cut into blocks, and each pair of blocks is a task's
   work of its own. Only the links that connect a block leave it.

Equal sets are one class from the start. Links join into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import components, stored, with_ids
from ledgerlens.llm.words import mix, sequence_hashes, slices, words_of

#: Bits kept of a shingle's hash, which is its place in the global order.
ORDER_BITS = 48
_BYTES = ORDER_BITS // 8
#: Documents of like size share their cuts: a size class reaches up to this ratio.
SIZE_RATIO = 1.5
#: Orders that a set is cut in, one after the other, while too many of its fragments are empty.
ORDERS = 8
#: A fragment that more documents hold is common: mostly part of a passage that they share.
COMMON = 32
#: A block of a family holds about so many documents and shingles; two blocks meet at a time.
BLOCK_DOCS, BLOCK_SHINGLES = 256, 1_000_000
#: Cells of the matrix of documents and shingles that is multiplied at a time.
CELLS = 1 << 21


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order, text after text, and where each text's begin.

    A shingle is `size` consecutive words, A-Z in lower case; a shorter text is one shingle.
    """
    words = words_of(texts, lower=True)
    hashes, text = sequence_hashes(words.hash, size), words.text_of_word()
    keep = text[: len(hashes)] == text[size - 1 :] if len(hashes) else np.zeros(0, bool)
    text, hashes = text[: len(hashes)][keep], hashes[keep]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            whole = mix(sequence_hashes(words.hash, n)[words.first[short]] + np.uint64(n))
            text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
    keys = np.unique((text.astype(np.uint64) << np.uint64(ORDER_BITS)) | (hashes >> np.uint64(64 - ORDER_BITS)))
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(ORDER_BITS))
    return keys & np.uint64((1 << ORDER_BITS) - 1), first


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def _profiles(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(batch.column("text"), size)
            one, two = (_sums(mix(shingles + np.uint64(salt)), first).view(np.int64) for salt in (1, 1 << 60))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first).astype(np.int64)), pa.array(one), pa.array(two)],
                names=["doc_id", "n_shingles", "one", "two"],
            )

    return task


class _Cuts:
    """How many fragments the sets of a size class have, given the threshold."""

    def __init__(self, threshold: float) -> None:
        self.threshold = threshold
        self.apart = (1 - threshold) / (1 + threshold)  # linked sets differ in this share of their summed sizes at most

    def level(self, n: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(n, 1)) / math.log(SIZE_RATIO) + 1e-9).astype(np.int64)

    def differences(self, level: np.ndarray) -> np.ndarray:
        return np.floor(2 * np.ceil(SIZE_RATIO ** (level + 1.0) + 1e-6) * self.apart).astype(np.int64)

    def fragments(self, level: np.ndarray) -> np.ndarray:
        most = self.differences(level)
        return most + 3 + most // 6


def _fragments(size: int, threshold: float):
    cuts = _Cuts(threshold)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(batch.column("text"), size)
            n = np.diff(first)
            ids = batch.column("doc_id").to_numpy()
            own = cuts.level(n)
            most = 2 * n / threshold * cuts.apart  # below one difference, only equal sets link
            highest = np.maximum(cuts.level(np.floor(n / threshold + 1e-6)), own)
            for up in range(int((highest - own).max(initial=0)) + 1):  # the larger of two linked sets may be in a higher size class
                take = (n > 0) & (most >= 1) & (own + up <= highest)
                docs, level = np.flatnonzero(take), own[take] + up
                for order in range(ORDERS):
                    if not len(docs):
                        break
                    parts = cuts.fragments(level)
                    base = np.concatenate([[0], np.cumsum(parts)])
                    sizes = n[docs]
                    at = np.repeat(np.arange(len(docs)), sizes)
                    of = shingles[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first[docs], sizes)]
                    place = of if order == 0 else mix(of + np.uint64(order)) >> np.uint64(64 - ORDER_BITS)
                    fragment = base[at] + ((place >> np.uint64(16)) * parts[at].astype(np.uint64) >> np.uint64(ORDER_BITS - 16)).astype(np.int64)
                    if order:
                        sort = np.argsort(fragment, kind="stable")
                        fragment, of = fragment[sort], of[sort]
                    edges = np.searchsorted(fragment, np.arange(base[-1] + 1))
                    content = _sums(mix(of), edges)
                    doc = np.repeat(np.arange(len(docs)), parts)
                    empty = edges[1:] == edges[:-1]
                    # linked sets may agree in empty fragments alone only if both have this many: both then try the next order
                    few = np.bincount(doc[empty], minlength=len(docs)) >= parts - cuts.differences(level)
                    sent = ~empty | (few[doc] if order == ORDERS - 1 else False)
                    nth = np.arange(base[-1]) - base[doc]
                    keys = mix(content + mix((order << 56 | level[doc] << 32 | nth).astype(np.uint64)))
                    # of the fragments that a linked set is sure to share, so many are sent
                    sure = parts - cuts.differences(level) - np.where(few & (order == ORDERS - 1), 0, np.bincount(doc[empty], minlength=len(docs)))
                    cut = (order << 8 | level) << 32 | np.maximum(sure, 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[sent].view(np.int64)), pa.array(ids[docs][doc[sent]]), pa.array(cut[doc[sent]])], names=["meet", "doc_id", "cut"]
                    )
                    docs, level = docs[few], level[few]

    return task


def _packed_sets(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(batch.column("text"), size)
            data = np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, :_BYTES])
            offsets = pa.py_buffer((first * _BYTES).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, pa.py_buffer(data)])], names=["doc_id", "shingles"]
            )

    return task


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of packed sets and the row of each."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(-1, _BYTES)
    wide = np.zeros((len(data), 8), np.uint8)
    wide[:, :_BYTES] = data
    return wide.view(np.uint64).ravel(), np.repeat(np.arange(len(column)), np.diff(offsets) // _BYTES)


def _overlaps(shingles: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Shingles that each pair of rows has in common, counted in each fragment of the order and summed."""
    order = np.argsort(shingles, kind="stable")
    shingles, row = shingles[order], row[order]
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1 if len(column) else new
    row, new = row[shared], new[shared]
    column = np.cumsum(new) - 1
    total, width = np.zeros((rows, rows)), max(1, CELLS // rows)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        part = np.zeros((rows, int(column[hi - 1]) - start + 1), np.float32)
        part[row[lo:hi], column[lo:hi] - start] = 1
        total += part @ part.T
    return total.astype(np.int64)


def _links(numerator: int, denominator: int):
    def linked(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        """Each document with the first one that it reaches through links among these rows."""
        table = pa.Table.from_batches(rows).combine_chunks()
        docs = table.column("doc_id").to_numpy()
        shingles, row = _unpacked(table.column("shingles").chunk(0))
        common, n = _overlaps(shingles, row, len(docs)), np.bincount(row, minlength=len(docs))
        link = denominator * common >= numerator * (n[:, None] + n - common)
        np.fill_diagonal(link, True)
        reach = np.arange(len(docs))
        while True:
            least = np.where(link, reach, len(docs)).min(axis=1)
            if (least == reach).all():
                return docs, docs[reach]
            reach = least

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last, found = None, []

        def told() -> pa.RecordBatch:
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("pivot", "one", "two")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)] if len(keys) else []
            for start, stop in zip(cuts, cuts[1:], strict=False):
                key = tuple(keys[start])
                if held and key != last:
                    found.append(linked(held))
                    held = []
                held.append(batch.slice(start, stop - start))
                last = key
            if found:
                yield told()
        if held:
            found.append(linked(held))
            yield told()

    return task


def shingle_links(texts: DataFrame, size: int, numerator: int, denominator: int, classes: DataFrame) -> DataFrame:
    """Links `(a, b)` that connect all linked documents; `classes` names one document for each set, and the set's size."""
    meets = texts.mapInArrow(_fragments(size, numerator / denominator), "meet long, doc_id long, cut long")
    pivots = meets.groupBy("meet").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"), (F.count("*") > COMMON).alias("common"))
    found = meets.join(pivots.where("pivot < last").drop("last"), "meet").groupBy("doc_id", "cut", "pivot").agg(
        F.count_if("common").alias("common"), F.count_if(~F.col("common")).alias("own"))
    found = stored(found, "shingle-meetings")
    # a text that is sure to share a fragment besides its common ones needs none of those
    bound = found.groupBy("doc_id", "cut").agg(F.sum("common").alias("n")).where("n > 0 AND n >= cut & 4294967295").select("doc_id", "cut")
    common = found.where("own = 0").join(bound, ["doc_id", "cut"], "left_semi")
    found = found.where("own > 0").union(common).select("pivot", "doc_id").distinct()
    named = found.join(classes, "doc_id").select("pivot", F.col("class").alias("doc_id"), "n_shingles")
    named = named.join(classes.select(F.col("doc_id").alias("pivot"), "class"), "pivot").select(F.col("class").alias("pivot"), "doc_id", "n_shingles")
    families = stored(named.distinct(), "shingle-families")
    sizes = families.groupBy("pivot").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles")).where("docs > 1")
    blocks = F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES))
    placed = families.join(sizes.select("pivot", blocks.alias("blocks")), "pivot").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
    placed = placed.select("pivot", "doc_id", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("pivot", "doc_id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    sets = with_ids(texts, families.select("doc_id").distinct(), "doc_id").mapInArrow(_packed_sets(size), "doc_id long, shingles binary")
    met = placed.join(sets, "doc_id").repartition("pivot", "one", "two").sortWithinPartitions("pivot", "one", "two")
    return met.mapInArrow(_links(numerator, denominator), "a long, b long")


def near_duplicate_groups(documents: DataFrame, size: int = 5, numerator: int = 80, denominator: int = 100) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles` (size of its set) and `component_id`.

    Texts link when `denominator * intersection >= numerator * union`. The component
    is named by the smallest `doc_id` in it. Null and wordless texts have empty sets
    and stand alone. Rows under one `doc_id` are one document, linked if any of its
    texts is. Rows without `doc_id` link with nothing and have no component.
    """
    if not 0 < numerator <= denominator:
        raise ValueError("the similarity must be over 0 and 1 at most")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stored(texts.mapInArrow(_profiles(size), "doc_id long, n_shingles long, one long, two long"), "shingle-profiles")
    real = profiles.where("doc_id IS NOT NULL AND n_shingles > 0")
    named = real.groupBy("n_shingles", "one", "two").agg(F.min("doc_id").alias("class"))
    classes = stored(real.join(named, ["n_shingles", "one", "two"]).select("doc_id", "class", "n_shingles").distinct(), "shingle-classes")
    links = shingle_links(texts.where("doc_id IS NOT NULL AND text IS NOT NULL"), size, numerator, denominator, classes)
    joined = components(links.union(classes.select("doc_id", "class")), "shingle-components")
    return profiles.join(joined, profiles.doc_id == joined.node, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), size=3, numerator=90, denominator=100)
