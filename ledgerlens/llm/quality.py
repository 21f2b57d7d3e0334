"""Co-trained classifier that tells documents worth training on from junk and abuse.

Two views of a document are classified apart: its content (which words and word
beginnings occur, and how repetitive, loud and full of signs the text is) and its
metadata (language, source, length). Over some rounds, each view labels the
documents that it is surest of for the other. Both scores are then calibrated and
combined on labelled documents that neither view was fitted on.

Only the fitting runs on a bounded sample. Every document is scored on its whole
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix, slices, words_of

#: Labelled and unlabelled documents that the classifier is fitted on, at most.
LABELLED, UNLABELLED = 8_000, 4_000
#: Weights of the content view, and rounds in which the views teach each other.
BUCKETS, ROUNDS = 1 << 18, 3
#: How sure a view must be to label a document for the other.
SURE = 0.97
#: Steps that shares of a text are told apart by.
STEPS = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.97])

_U = np.uint64
_BYTE_KINDS = np.zeros((3, 256), np.int8)
_BYTE_KINDS[0, ord("A") : ord("Z") + 1] = 1
_BYTE_KINDS[1, [*b"!#$%&*|<>{}[]=+~^\\/_@"]] = 1
_BYTE_KINDS[2, [*b"0123456789"]] = 1


def content_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the features that each text has, text after text, and where each text's begin."""
    words, rows = words_of(texts, lower=True), len(texts)
    text, padded = words.text_of_word(), np.concatenate([words.data, np.zeros(8, np.uint8)])
    begin = np.zeros(len(words.start), _U)
    found = [mix(words.hash) >> _U(46)]
    for i in range(5):
        begin = begin << _U(8) | np.where(words.start + i < words.end, padded[words.start + i], 0).astype(_U)
        if i >= 3:
            found.append(mix(begin + _U(i)) >> _U(46))
    raw = words_of(texts)
    counts = np.maximum(words.counts, 1)
    size = np.bincount(text, weights=words.end - words.start, minlength=rows)
    kinds = []
    for kind in _BYTE_KINDS:
        upto = np.concatenate([[0], np.cumsum(kind[raw.data], dtype=np.int64)])
        kinds.append(np.bincount(text, weights=upto[raw.end] - upto[raw.start], minlength=rows) / np.maximum(size, 1))
    same = np.zeros(len(text), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
    distinct = np.unique(text.astype(_U) << _U(44) | words.hash >> _U(20)) >> _U(44)
    # short texts repeat fewer words, so the share of distinct words is read against the length
    fresh = np.bincount(distinct.astype(np.int64), minlength=rows) / counts ** 0.9
    shares = [*kinds, np.bincount(text, weights=same, minlength=rows) / counts, np.minimum(fresh, 1), np.minimum(size / counts / 20, 1)]
    keys = [text.astype(_U) << _U(18) | f for f in found]
    for i, share in enumerate(shares):
        step = mix((np.searchsorted(STEPS, share) + 100 * (i + 1)).astype(_U)) >> _U(46)
        keys.append(np.arange(rows, dtype=_U) << _U(18) | step)
    keys = np.unique(np.concatenate(keys))
    return (keys & _U(BUCKETS - 1)).astype(np.int32), np.searchsorted(keys, np.arange(rows + 1, dtype=_U) << _U(18))


#: Metadata features of a document as hashes; the length counts in powers of two.
METADATA = "array(pmod(xxhash64('lang', lang), 4096), pmod(xxhash64('source', source), 4096), pmod(xxhash64('length', int(log2(1 + greatest(coalesce(n_chars, 0), 0)))), 4096))"


def _sums(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    upto = np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])
    return upto[first[1:]] - upto[first[:-1]]


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_linear(features: np.ndarray, first: np.ndarray, good: np.ndarray, size: int, steps: int = 100) -> np.ndarray:
    """Logistic regression over features that a row has or lacks; the last weight is the constant.

    A feature enters with its log odds between good and bad rows as its value, so
    that a few telling words outweigh the thousands of common ones in a long text.
    """
    row = np.repeat(np.arange(len(good), dtype=np.int32), np.diff(first))
    yes = np.bincount(features[good[row] > 0], minlength=size)
    no = np.bincount(features, minlength=size) - yes
    rows = np.array([max(good.sum(), 1), max((1 - good).sum(), 1)])
    odds = np.log((yes + 0.5) / (rows[0] + 1)) - np.log((no + 0.5) / (rows[1] + 1))
    spread = np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5))
    odds[(np.abs(odds) < 1) | (np.abs(odds) < 2.8 * spread)] = 0  # chance, or too weak to matter in a long text
    used = odds[features] != 0
    row, features = row[used], features[used]
    weights, constant, speed, pace = np.full(size, 0.05), 0.0, np.full(size, 1e-6), 1e-6
    balance = np.where(good > 0, 0.5 / rows[0], 0.5 / rows[1])
    for _ in range(steps):
        score = np.bincount(row, weights=(weights * odds)[features], minlength=len(good)) + constant
        error = (_chance(score) - good) * balance
        slope = odds * np.bincount(features, weights=error[row], minlength=size) + 1e-5 * weights
        speed += slope**2
        pace += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(speed)
        constant -= 0.1 * error.sum() / np.sqrt(pace)
    return np.append(weights * odds, constant)


@dataclass
class QualityModel:
    content: np.ndarray
    metadata: np.ndarray
    mixing: np.ndarray  #: weights of both views' scores, and a constant

    def combine(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return _chance(self.mixing[0] * content + self.mixing[1] * metadata + self.mixing[2])


def _rows(features: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = (first[1:] - first[:-1])[rows]
    upto = np.concatenate([[0], np.cumsum(sizes)])
    return features[np.arange(upto[-1]) + np.repeat(first[rows] - upto[:-1], sizes)], upto


def co_train(views: list[tuple[np.ndarray, np.ndarray, int]], good: np.ndarray) -> QualityModel:
    """Fit both views; `good` is 1, 0, or -1 for rows without a label."""
    known = np.flatnonzero(good >= 0)
    held, fitted = known[::4], np.setdiff1d(known, known[::4])
    labels = [good.astype(float).copy(), good.astype(float).copy()]
    use = [fitted, fitted]
    models: list[np.ndarray] = []
    for turn in range(ROUNDS):
        models = [fit_linear(*_rows(f, first, use[i]), labels[i][use[i]], size) for i, (f, first, size) in enumerate(views)]
        scores = [_sums(m, f, first) + m[-1] for m, (f, first, _) in zip(models, views, strict=True)]
        if turn + 1 < ROUNDS:
            for i in (0, 1):  # what view i is sure of becomes a label for the other
                chance, other = _chance(scores[i]), 1 - i
                sure = np.flatnonzero((good < 0) & ((chance > SURE) | (chance < 1 - SURE)))
                labels[other][sure] = (chance > 0.5)[sure]
                use[other] = np.union1d(fitted, sure)
    a, b = (s[held] for s in scores)
    scale = [deviation if (deviation := float(np.std(x))) > 1e-6 else np.inf for x in (a, b)]  # a view without a say gets none
    mixing = np.array([1.0, 0.0, 0.0])
    inputs, truth = np.stack([a / scale[0], b / scale[1], np.ones(len(held))], axis=1), good[held]
    for _ in range(30):  # Newton's steps
        chance = _chance(inputs @ mixing)
        slope = inputs.T @ (chance - truth) + 0.5 * mixing
        bend = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 0.5 * np.eye(3)
        mixing = mixing - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return QualityModel(models[0], models[1], np.array([mixing[0] / scale[0], mixing[1] / scale[1], mixing[2]]))


def _texts(documents: DataFrame) -> DataFrame:
    kinds = {"doc_id": "long", "text": "string", "lang": "string", "source": "string", "n_chars": "long"}
    return documents.select(*(F.col(c).cast(kind).alias(c) for c, kind in kinds.items()))


def fit_quality(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED, unlabelled: int = UNLABELLED) -> list[QualityModel]:
    """Fit on `labelled` documents at most, and as many `unlabelled` ones that the views label for each other: a model of `quality` 1 against 0, and one of `toxic` 0 against 1.

    A model is left out if its labels are all alike. Of labels that contradict each
    other, the worse one counts.
    """
    told = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("sound"), (1 - F.max("toxic")).alias("civil"))
    known = told.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled).select("doc_id", *(F.coalesce(F.col(c).cast("int"), F.lit(-1)).alias(c) for c in ("sound", "civil")))
    texts = _texts(documents)
    other = texts.select("doc_id").where("doc_id IS NOT NULL").join(told, "doc_id", "left_anti").orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled)
    sample = texts.join(F.broadcast(known.union(other.select("doc_id", F.lit(-1), F.lit(-1)))), "doc_id").select("text", F.expr(METADATA).alias("metadata"), "sound", "civil")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, first = content_features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(features))
            yield pa.RecordBatch.from_arrays([lists, *(batch.column(c) for c in ("metadata", "sound", "civil"))], names=["content", "metadata", "sound", "civil"])

    found = sample.mapInArrow(task, "content array<int>, metadata array<long>, sound int, civil int").toArrow().combine_chunks()
    views = []
    for name, size in (("content", BUCKETS), ("metadata", 4096)):
        column = found.column(name).combine_chunks()
        first = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
        views.append((column.flatten().to_numpy(), first, size))
    goods = [found.column(c).to_numpy() for c in ("sound", "civil")]
    return [co_train(views, good) for good in goods if (good == 0).any() and (good == 1).any()]


def score_quality(documents: DataFrame, models: list[QualityModel]) -> DataFrame:
    """`documents` with the chance `quality_score` that a document is good, and `keep` from one half on.

    Columns `doc_id`, `text`, `lang`, `source` and `n_chars` come back, others do
    not. Any may be null; documents without words are not kept. The score is the
    lowest that a model gives; without a model, it is 1.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, first = content_features(batch.column("text"))
            filled = words_of(batch.column("text")).counts > 0
            chance = filled * 1.0
            metadata = batch.column("metadata").flatten().to_numpy().reshape(-1, 3)
            for model in models:
                chance = np.minimum(chance, filled * model.combine(_sums(model.content, features, first) + model.content[-1], model.metadata[metadata].sum(axis=1) + model.metadata[-1]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names[:5]), pa.array(chance), pa.array(chance >= 0.5)], names=[*batch.schema.names[:5], "quality_score", "keep"])

    return _texts(documents).withColumn("metadata", F.expr(METADATA)).mapInArrow(task, "doc_id long, text string, lang string, source string, n_chars long, quality_score double, keep boolean")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether to keep it."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    models = fit_quality(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(documents, models).select("doc_id", "quality_score", "keep")
