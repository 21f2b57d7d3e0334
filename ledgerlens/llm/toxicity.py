"""Score documents for abuse by two language models, one of toxic and one of ordinary texts.

Both models are smoothed as Kneser and Ney propose:

* *Continuation counts.* A word counts once for each document that holds it, and at
  most once for each context, its two neighbours. A text that shouts one word a
  thousand times adds one, and so do a thousand copies of a text.
* *Absolute discount.* A class's count moves towards what both classes together let
  expect, by as much as chance may have moved it away. A rare word thus moves all
  the way; it is equally likely in both classes and speaks for neither.
* *Shared back-off.* Both classes keep some likelihood for every word in proportion
  to its count over all documents, labelled or not.

Only the few words that outlast the discount matter. A text's score is the
difference of its two log-likelihoods over its distinct words, divided by the root of
their number. Labelled documents that no class count has seen turn it into a chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.words import mix, slices, words_of

#: Labelled documents that the class counts are learned from, at most.
LABELLED = 20_000
#: The discount of a count in standard deviations: chance rarely moves a count further.
DISCOUNT = 3.0
#: How far counts stray besides chance, as a part of what is expected: copies, topics and languages come in clusters.
STRAY = 0.2
#: Part of the shared likelihood that a word keeps in a class that never uses it.
FLOOR = 0.05
#: Words that every text has besides its own, so that a few words can't score high by chance.
LEAST = 10
#: One labelled document in so many is left for calibration.
HELD = 5

_U = np.uint64


def _distinct(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct keys, by key and then by text; `text` must ascend."""
    order = np.argsort(keys, kind="stable")
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], text[new]


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word, the toxic and ordinary documents of a batch that hold it."""
    for batch in slices(batches):
        words = words_of(batch.column("text"), lower=True, letters=True)
        keys, text = _distinct(words.hash, words.text_of_word())
        if len(keys):
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            toxic = np.add.reduceat(batch.column("toxic").to_numpy(zero_copy_only=False)[text].astype(np.int64), starts)
            size = np.diff(np.append(starts, len(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[starts].view(np.int64)), pa.array(toxic), pa.array(size - toxic)], names=["word", "toxic", "civil"])


def discounted(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Counts moved towards the expected ones by the discount, but not beyond them."""
    away = counts - expected
    return expected + np.sign(away) * np.maximum(np.abs(away) - DISCOUNT * np.sqrt(expected + 1 + (STRAY * expected) ** 2), 0)


@dataclass
class ClassModels:
    """What both classes know of the words that outlast the discount."""

    keys: np.ndarray  #: sorted hashes
    counts: np.ndarray  #: toxic and ordinary documents that hold the word
    totals: np.ndarray  #: sums of both over all words

    def weights(self, documents: np.ndarray, words: float) -> np.ndarray:
        """Log-likelihood ratio of each word, given how many documents of the corpus hold it and the sum over all words."""
        expected = self.totals[:, None] * (self.counts.sum(axis=0) / self.totals.sum())
        own = discounted(self.counts, expected) / self.totals[:, None]
        toxic, civil = np.log(own + FLOOR * np.maximum(documents, 1) / max(words, 1))
        return toxic - civil


def _contexts(keys: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The neighbours of each occurrence of the words `keys`."""
        for batch in slices(batches):
            words = words_of(batch.column("text"), lower=True, letters=True)
            at = np.searchsorted(keys, words.hash)
            here = np.flatnonzero(np.append(keys, 0)[at] == words.hash)
            text = words.text_of_word()
            around, own = np.concatenate([[_U(0)], words.hash, [_U(0)]]), np.concatenate([[-1], text, [-1]])
            before, after = (np.where(own[i] == text[here], around[i], 0) for i in (here, here + 2))
            context = mix(before + mix(after))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[text[here]]
            yield pa.RecordBatch.from_arrays([pa.array(at[here]), pa.array(context.view(np.int64)), pa.array(toxic)], names=["at", "context", "toxic"])

    return task


def fit_classes(documents: DataFrame, known: DataFrame) -> ClassModels | None:
    """Count the words of labelled documents; None unless both classes have some."""
    texts = documents.join(F.broadcast(known), "doc_id").select("text", "toxic")
    counts = stored(
        texts.mapInArrow(_class_counts, "word long, toxic long, civil long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("civil").alias("civil")),
        "word_counts",
    )
    totals = np.array([n or 0 for n in counts.agg(F.sum("toxic"), F.sum("civil")).first()], float)
    if not totals.all():
        return None
    away = F.lit(False)
    for name, share in zip(("toxic", "civil"), totals / totals.sum(), strict=True):
        expected = (F.col("toxic") + F.col("civil")) * float(share)
        away |= F.abs(F.col(name) - expected) > DISCOUNT * F.sqrt(expected + 1 + (STRAY * expected) ** 2)
    found = counts.where(away).toArrow()
    keys = found.column("word").to_numpy().view(_U)
    order = np.argsort(keys)
    keys, own = keys[order], np.stack([found.column(c).to_numpy()[order] for c in ("toxic", "civil")]).astype(float)
    seen = texts.mapInArrow(_contexts(keys), "at long, context long, toxic boolean").distinct().groupBy("at", "toxic").count().toArrow()
    contexts = np.zeros_like(own)
    contexts[1 - seen.column("toxic").to_numpy(zero_copy_only=False).astype(int), seen.column("at").to_numpy()] = seen.column("count").to_numpy()
    return ClassModels(keys, np.minimum(own, contexts), totals)


def _known_words(keys: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, rows = words_of(batch.column("text"), lower=True, letters=True), batch.num_rows
            found, text = _distinct(words.hash, words.text_of_word())
            size = np.bincount(text, minlength=rows)
            at = np.searchsorted(keys, found)
            known = np.append(keys, 0)[at] == found if len(keys) else np.zeros(len(found), bool)
            text, at = text[known], at[known]
            order = np.argsort(text, kind="stable")
            first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=rows))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(first), pa.array(at[order].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size.astype(np.int64)), lists], names=["doc_id", "n_distinct", "known"])

    return task


def _strengths(weights: np.ndarray):
    """Length-normalised difference of the log-likelihoods."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("known")
            upto = np.concatenate([[0.0], np.cumsum(weights[known.flatten().to_numpy(zero_copy_only=False)])])
            last = np.cumsum(known.value_lengths().to_numpy(zero_copy_only=False))
            sums = upto[last] - np.concatenate([[0.0], upto[last[:-1]]]) if len(last) else np.zeros(0)
            size = batch.column("n_distinct").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_distinct"), pa.array(sums / np.sqrt(size + LEAST))], names=["doc_id", "n_distinct", "strength"])

    return task


def calibrate(strength: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and constant that turn a strength into the chance of the label toxic; the slope is never negative."""
    spread = float(np.std(strength)) or 1.0
    inputs, mixing = np.stack([strength / spread, np.ones(len(strength))], axis=1), np.zeros(2)
    for _ in range(60):  # Newton's steps
        chance = 1 / (1 + np.exp(-np.clip(inputs @ mixing, -30, 30)))
        slope = inputs.T @ (chance - toxic) + 0.1 * mixing
        bend = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(2)
        mixing = mixing - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return max(float(mixing[0]), 0.0) / spread, float(mixing[1])


def score_toxicity(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """One row per document: `doc_id`, `n_distinct`, `strength` and `score`, the chance that it is toxic.

    `documents` needs `doc_id` and `text`, `labels` needs `doc_id` and `toxic`; other
    columns are ignored. The classes are learned from `labelled` documents at most,
    the shared counts from all. A null text has no words; it and other texts
    without words get the score of a text that says nothing. Labels without `doc_id` or
    `toxic` don't count; of labels that contradict each other, 1 counts. Rows under
    one `doc_id` are scored each by itself. If the labels don't show both classes,
    every score is the share of toxic ones, or 0 without labels.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    told = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") > 0).alias("toxic"))
    told = stored(told.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled), "toxicity_labels")
    held = F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(HELD)) == 0
    models = fit_classes(texts, told.where(~held)) or ClassModels(np.zeros(0, _U), np.zeros((2, 0)), np.ones(2))
    found = stored(texts.mapInArrow(_known_words(models.keys), "doc_id long, n_distinct long, known array<int>"), "known_words")
    total = found.agg(F.sum("n_distinct")).first()[0] or 0
    shared = found.select(F.explode("known").alias("at")).groupBy("at").agg(F.count("*").alias("documents")).toArrow()
    holders = np.zeros(len(models.keys))
    holders[shared.column("at").to_numpy()] = shared.column("documents").to_numpy()
    scored = found.mapInArrow(_strengths(models.weights(holders, total)), "doc_id long, n_distinct long, strength double")
    sample = scored.join(F.broadcast(told.where(held)), "doc_id").select("strength", F.col("toxic").cast("int").alias("toxic")).toArrow()
    toxic = sample.column("toxic").to_numpy()
    if len(models.keys) and len(toxic):
        slope, constant = calibrate(sample.column("strength").to_numpy(), toxic)
        score = 1 / (1 + F.exp(-(F.col("strength") * slope + constant)))
    else:
        score = F.lit(told.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0)
    return scored.withColumn("score", score.cast("double"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "strength", "n_distinct")
