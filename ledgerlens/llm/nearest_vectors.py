"""Exact top-k search by inner product: a Voronoi join of queries with all vectors.

1. Some vectors are pivots; each query and each vector belongs to its nearest one.
2. A summary of each group of queries (its pivot, its radius and the least k-th
   score that its queries have with the pivots themselves) bounds what a vector
   must reach: q.x <= p.x + |q - p| |x|.
3. A vector goes only to the groups whose bound it can reach; groups are solved
   in chunks, and each query keeps its best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

#: Pivots to be drawn, and the groups of queries at most.
PIVOTS, GROUPS = 256, 32
#: Vectors and queries that one task solves at a time.
CHUNK, QUERIES = 16_384, 4_096


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers; a short vector ends in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also beyond the 53 bits of a double."""
    if len(a) and len(b) and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0**53:
        return a.astype(np.int64) @ b.T.astype(np.int64)
    return (a @ b.T).astype(np.int64)


def _nearest(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots**2).sum(1) - 2 * rows @ pivots.T, axis=1)


def top_by_inner_product(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """For each query its `k` highest scores: `query_id`, `rank`, `vec_id`, `score`; ties go to the smaller `vec_id`.

    `vectors` has `vec_id` and `vector`, an array of whole numbers; `is_query` is a
    SQL condition on `vec_id`. A query is compared with every row of another id. Rows
    with a null id or vector take no part; a vector shorter than others ends in
    zeros. Rows that repeat an id keep one place each.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    schema = "query_id long, rank int, vec_id long, score long"
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    drawn = vectors.orderBy(F.xxhash64("vec_id", F.lit(7)), "vec_id").limit(PIVOTS).toArrow()
    pivots, pivot_ids = _matrix(drawn.column("vector").combine_chunks(), width), drawn.column("vec_id").to_numpy()
    homes = pivots[:GROUPS]

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = _matrix(batch.column("vector"), width), batch.column("vec_id").to_numpy()
            own = _nearest(rows, homes)
            scores = np.where(ids[:, None] == pivot_ids, -np.inf, _scores(rows, pivots).astype(float))
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(pivots) >= k else np.full(len(ids), -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.sqrt(((rows - homes[own]) ** 2).sum(1))), pa.array(floor)], names=["home", "distance", "floor"])

    queries = vectors.where(is_query)
    summary = queries.mapInArrow(grouped, "home long, distance double, floor double").groupBy("home")
    summary = {r.home: r for r in summary.agg(F.max("distance").alias("radius"), F.min("floor").alias("floor"), F.count("*").alias("n")).collect()}
    total = vectors.count()
    chunks = -(-total // CHUNK)

    def replicated(asks: bool):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, ids = _matrix(batch.column("vector"), width), batch.column("vec_id").to_numpy()
                own, length = _nearest(rows, homes), np.sqrt((rows**2).sum(1))
                for home, s in summary.items():
                    blocks = -(-s.n // QUERIES)
                    near = own == home if asks else rows @ homes[home] + s.radius * length + 1e-6 * (1 + length) >= s.floor
                    at = np.flatnonzero(near)
                    spread = ids[at] // 20
                    for other in range(chunks if asks else blocks):
                        block, chunk = (spread % blocks, np.full(len(at), other)) if asks else (np.full(len(at), other), ids[at] % chunks)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), home)), pa.array(block), pa.array(chunk), pa.array(np.full(len(at), asks)), batch.column("vec_id").take(pa.array(at)), batch.column("vector").take(pa.array(at))],
                            names=["home", "block", "chunk", "asks", "vec_id", "vector"],
                        )

        return task

    def solved(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        rows, ids = _matrix(group.column("vector").combine_chunks(), width), group.column("vec_id").to_numpy()
        asked, data = np.flatnonzero(asks), np.flatnonzero(~asks)
        data = data[np.argsort(ids[data], kind="stable")]
        found = []
        for part in np.array_split(asked, -(-len(asked) // 256)) if len(asked) else []:
            scores = _scores(rows[part], rows[data])
            for query, score in zip(ids[part], scores, strict=True):
                others = np.flatnonzero(ids[data] != query)
                score = score[others]
                if len(score) > k:
                    least = np.partition(score, -k)[-k]
                    others, score = others[score >= least], score[score >= least]
                best = np.argsort(-score, kind="stable")[:k]
                found.append((np.full(len(best), query), ids[data][others[best]], score[best]))
        columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found, strict=True) if found else ((),) * 3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    fields = "home long, block long, chunk long, asks boolean, vec_id long, vector array<long>"
    placed = queries.mapInArrow(replicated(True), fields).union(vectors.mapInArrow(replicated(False), fields))
    best = placed.groupBy("home", "block", "chunk").applyInArrow(solved, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector by the inner product of their whole-numbered components."""
    real = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) <> double('infinity'))"
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").where(real)
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.expr("transform(embedding, x -> floor(64 * double(x)))").alias("vector"))
    return top_by_inner_product(stored(whole, "whole-vectors"), "vec_id % 20 = 0")
