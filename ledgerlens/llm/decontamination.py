"""Find training documents that hold items of a benchmark.

The items form an inverted BM25 index: for each word, a posting for every item that
has it, with the share of the item's own score that the word gives. Every training
passage is a query against the index, answered by block-max WAND for thousands of
passages at a time:

1. A passage's words are taken from the weakest on. Those that can't reach the
   threshold together are left aside: an item needs one of the others.
2. The others lead to blocks of items. A block's bounds, with what the words left
   aside can add at most, rule most blocks out.
3. The items of the remaining blocks get their full score. Each hit is then verified
   by the word shingles that the passage shares with the question and the answer.

The index takes room for its postings only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import sequence_hashes, slices, words_of

#: BM25's saturation and length weights, and items in a block of the index.
K1, B, ITEMS = 1.2, 0.75, 64
#: Items in one index at most, so that every task can hold it; a larger benchmark is searched in parts.
INDEXED = 200_000
#: Bounds of passages and blocks that are summed at a time.
CELLS = 1 << 22
#: Share of an item's own BM25 score that a passage must reach.
SCORE = 0.6
#: Words of a shingle, and the share of an item's shingles that a passage must hold.
SHINGLE, OVERLAP = 5, 0.8
#: Words of a passage at least; passages overlap by half, so no item of up to half a passage is split.
PASSAGE = 128
#: Bytes of text searched at a time. A search needs about 150 times that, in each Python worker.
SEARCHED_BYTES = 1 << 19


class BenchmarkIndex:
    """BM25 over benchmark items, in blocks with upper bounds."""

    def __init__(self, ids: list[int], questions: list[str], answers: list[str]) -> None:
        self.ids = np.array(ids, np.int64)
        words = words_of(pa.array([f"{q or ''} {a or ''}" for q, a in zip(questions, answers, strict=True)], pa.string()), lower=True, letters=True)
        item, n = words.text_of_word(), len(ids)
        self.sizes = words.counts
        self.reach = max(PASSAGE, 2 * int(self.sizes.max(initial=0)))
        self.terms, term = np.unique(words.hash, return_inverse=True)
        pairs, count = np.unique(item * max(len(self.terms), 1) + term, return_counts=True)
        item, term = pairs // max(len(self.terms), 1), pairs % max(len(self.terms), 1)
        held = np.bincount(term, minlength=len(self.terms))
        rarity = np.log(1 + (n - held + 0.5) / (held + 0.5))
        part = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * self.sizes[item] / max(self.sizes.mean() if n else 1, 1)))
        own = np.bincount(item, weights=part, minlength=n)
        share, strongest = part / own[item], np.zeros(len(self.terms))
        np.maximum.at(strongest, term, share)
        #: words are numbered from the weakest on, so that a passage's sorted words begin with those to leave aside
        self.number = np.empty(len(self.terms), np.int64)
        self.number[np.argsort(strongest, kind="stable")] = np.arange(len(self.terms))
        term = self.number[term]
        order = np.lexsort((item, term))
        item, term, share = item[order], term[order], share[order]
        self.blocks = -(-n // ITEMS)
        block = term * max(self.blocks, 1) + item // ITEMS
        new = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])) if len(block) else np.zeros(0, np.int64)
        #: one entry for each word and block of items: its highest share there, and its postings
        self.block, self.bound = block[new], np.maximum.reduceat(share, new) if len(new) else share
        self.first, self.item, self.share = np.append(new, len(item)), item, share
        self.in_block = self.block % max(self.blocks, 1)
        self.lists = np.searchsorted(self.block, np.arange(len(self.terms) + 1) * max(self.blocks, 1))
        self.most = np.sort(strongest)
        self.parts = [[self._shingles(t or "") for t in texts] for texts in (questions, answers)]
        for i, (question, answer) in enumerate(zip(*self.parts, strict=True)):
            if not len(question) and not len(answer):  # both are short: the item is verified as a whole
                self.parts[0][i] = self._shingles(f"{questions[i] or ''} {answers[i] or ''}", least=1)

    @staticmethod
    def _shingles(text: str, least: int = SHINGLE) -> np.ndarray:
        """Distinct shingles; a text of fewer words, but `least`, is one."""
        hashes = words_of(pa.array([text], pa.string()), lower=True, letters=True).hash
        return np.unique(sequence_hashes(hashes, min(SHINGLE, len(hashes)))) if len(hashes) >= least else np.zeros(0, np.uint64)

    def _candidates(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages (counted from 0), items and scores from the threshold on; the pairs of passage and term ascend."""
        starts = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]]))
        size, blocks = np.diff(np.append(starts, len(passage))), max(self.blocks, 1)
        nth, most = np.repeat(np.arange(len(starts)), size), self.most[term]
        upto = np.cumsum(most)
        led = np.flatnonzero(upto - np.repeat(upto[starts] - most[starts], size) >= SCORE)
        rest = np.bincount(nth, weights=most, minlength=len(starts)) - np.bincount(nth[led], weights=most[led], minlength=len(starts))
        pairs, some = [np.zeros(0, np.int64)], max(1, CELLS // blocks)
        for begin in range(0, len(starts), some):  # so many passages that a number for each block of each fits
            own = led[np.searchsorted(nth[led], begin) : np.searchsorted(nth[led], begin + some)]
            row, entry = _runs(self.lists[term[own]], self.lists[term[own] + 1])
            cell = (nth[own][row] - begin) * blocks + self.in_block[entry]
            reach = np.bincount(cell, weights=self.bound[entry], minlength=min(some, len(starts) - begin) * blocks)
            reach = reach + np.repeat(rest[begin : begin + some], blocks) - SCORE + 1e-9
            pairs.append(np.flatnonzero(reach >= 0) + begin * blocks)
        pair = np.concatenate(pairs)
        # every word of such a passage in such a block
        size = np.diff(np.append(starts, len(passage)))
        row, at = _runs(starts[pair // blocks], starts[pair // blocks] + size[pair // blocks])
        key = term[at] * blocks + pair[row] % blocks
        entry = np.minimum(np.searchsorted(self.block, key), max(len(self.block) - 1, 0))
        held = self.block[entry] == key
        row, entry = row[held], entry[held]
        posting_row, posting = _runs(self.first[entry], self.first[entry + 1])
        found, which = np.unique((pair[row] // blocks)[posting_row] * len(self.ids) + self.item[posting], return_inverse=True)
        score = np.bincount(which, weights=self.share[posting], minlength=len(found))
        found, score = found[score >= SCORE - 1e-9], score[score >= SCORE - 1e-9]
        return found // len(self.ids), found % len(self.ids), score

    def search(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Text, item, first word of the passage, score and verified overlap of each hit."""
        words = words_of(texts, lower=True, letters=True)
        text, step, total = words.text_of_word(), self.reach // 2, len(words.hash)
        at = np.minimum(np.searchsorted(self.terms, words.hash), max(len(self.terms) - 1, 0))
        term = np.where(self.terms[at] == words.hash, self.number[at], len(self.terms)) if len(self.terms) else np.zeros(total, np.int64)
        # each text is cut into steps; two neighbouring steps are a passage
        nth = np.arange(total) - words.first[text]
        steps = np.maximum(-(-words.counts // step), 1)
        base = np.concatenate([[0], np.cumsum(steps)])
        piece = base[text] + nth // step
        known = np.flatnonzero(term < len(self.terms))
        size = np.int64(len(self.terms) + 1)
        keys = np.concatenate([piece[known] * size + term[known], (piece[known] - 1)[nth[known] >= step] * size + term[known][nth[known] >= step]])
        keys.sort()
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        passage, term = keys // size, keys % size
        hits: list[tuple[int, int, int, float, float]] = []
        if len(keys):
            passages, shingles, last_read = np.unique(passage), {}, -1
            for nth, item, score in zip(*self._candidates(passage, term), strict=True):
                k = int(passages[nth])
                owner = int(np.searchsorted(base, k, side="right")) - 1
                first = int(words.first[owner]) + (k - int(base[owner])) * step
                last = min(first + 2 * step, int(words.first[owner + 1]))
                if k != last_read:
                    shingles, last_read = {}, k
                length = min(SHINGLE, int(self.sizes[item]))
                if length not in shingles:
                    shingles[length] = np.unique(sequence_hashes(words.hash[first:last], length))
                overlaps = [np.isin(p[item], shingles[length]).mean() for p in self.parts if len(p[item])]
                if overlaps and min(overlaps) >= OVERLAP:
                    hits.append((owner, int(item), first - int(words.first[owner]), float(score), float(min(overlaps))))
        return tuple(np.array(c) for c in zip(*hits, strict=True)) if hits else ()

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hits in batches of `doc_id` and `text`, searched in small slices so that memory stays low."""
        for batch in slices(batches, size=SEARCHED_BYTES):
            if hits := self.search(batch.column("text")):
                text, item, first, score, overlap = hits
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(self.ids[item]), pa.array(score), pa.array(overlap), pa.array(first)], names=["doc_id", "item_id", "score", "overlap", "first_word"])


def _runs(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start to its stop, one run after another, with the number of the run."""
    size = stop - start
    run = np.repeat(np.arange(len(start)), size)
    return run, np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - start, size)


def find_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs `doc_id`, `item_id` with the best `score`, its `overlap` and the passage's `first_word`.

    `items` has `item_id`, `question` and `answer`; either text may be null. Both are
    verified, but for one of under five words; if both are that short, they are
    verified as one text. Of an item of under five words in all, a passage must hold
    the whole sequence. Case and punctuation do not count. Null texts hold nothing; rows without an id take no part.
    """
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "question", "answer")
    parts, found = max(1, -(-items.count() // INDEXED)), None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "question", "answer").collect()
        sent = documents.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.question for r in rows], [r.answer for r in rows]))

        def task(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            yield from BenchmarkIndex(*sent.value).leaks(batches)

        hits = texts.mapInArrow(task, "doc_id long, item_id long, score double, overlap double, first_word long")
        found = hits if found is None else found.union(hits)
    best = F.max(F.struct("score", "overlap", (-F.col("first_word")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.score", "best.overlap", (-F.col("best.before")).alias("first_word"))


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items with both columns, `question` and `answer`, as they are; an item of one `text` is a question as a whole."""
    if {"question", "answer"} <= set(benchmark.columns):
        return benchmark.select("item_id", F.col("question").cast("string").alias("question"), F.col("answer").cast("string").alias("answer"))
    return benchmark.select("item_id", F.col("text").cast("string").alias("question"), F.lit(None).cast("string").alias("answer"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), question_and_answer(spark.read.parquet(f"{root}/benchmark.parquet")))
