"""Find stretches of a text that repeat with a period, and cut them down to one turn.

A run is a stretch of words in which each word equals the one `period` words before
it, that is at least twice as long as its smallest period, and that no neighbouring
word extends. Menus, tables and generated filler are full of them.

Runs come from the suffixes of a text, taken together by how many words they share:

1. *Suffix order.* The suffixes of all texts of a batch are sorted by doubling. Only
   those that still share their beginning take part in the next step.
2. *Descending shared length.* Neighbours in that order are united from the longest
   shared beginning down, as Kruskal's algorithm unites the nodes of a graph. Each
   class keeps its positions in order.
3. *Seeds.* Positions that become neighbours in a class when they share L words are a
   repetition if they lie at most L words apart: their distance is its smallest
   period, and it ends L words after the later one. The first such position starts
   the run.

Suffixes that share less than half of the least length can't start a run and are left
out. A text is one task's work, however long; nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import Words, mix, slices, words_of

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _suffix_ranks(keys: np.ndarray, least: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of the suffixes, and each suffix's rank by its first 1, 2, 4, ... words.

    Equal ranks mean equal beginnings. The last key must be one of a kind. Beginnings
    are only told apart up to the first power of two from `least` on if none is shared.
    """
    order = np.argsort(keys, kind="stable")
    place = np.arange(len(keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    ranks, words = [rank], 1
    while True:
        alone = new & np.append(new[1:], True)
        place, new = place[~alone], new[~alone]
        if not len(place):
            return order, ranks
        own = order[place]
        pairs = rank[own] * len(keys) + rank[own + words]
        sort = np.argsort(pairs, kind="stable")
        pairs, own = pairs[sort], own[sort]
        order[place] = own
        new = np.ones(len(place), bool)
        new[1:] = pairs[1:] != pairs[:-1]
        rank = rank.copy()
        rank[own] = place[np.maximum.accumulate(np.where(new, np.arange(len(place)), 0))]
        ranks.append(rank)
        words *= 2


def _shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at `a` and `b` have in common."""
    shared = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        shared += (ranks[level][a + shared] == ranks[level][b + shared]).astype(np.int64) << level
    return shared


def _seeds(a: list[int], b: list[int], shared: list[int]) -> list[tuple[int, int, int]]:
    """Unite the classes of `a` and `b`, pair by pair; period, end and start of each repetition that this shows."""
    classes: dict[int, list[int]] = {}
    found = []
    for one, two, words in zip(a, b, shared, strict=True):
        large, small = classes.get(one) or [one], classes.get(two) or [two]
        if len(large) < len(small):
            large, small = small, large
        places = [bisect_left(large, x) for x in small]
        for i, (x, at) in enumerate(zip(small, places, strict=True)):
            if at and (i == 0 or places[i - 1] != at) and x - large[at - 1] <= words:
                found.append((x - large[at - 1], x + words, large[at - 1]))
            if at < len(large) and (i + 1 == len(small) or places[i + 1] != at) and large[at] - x <= words:
                found.append((large[at] - x, large[at] + words, x))
        if len(small) * 8 < len(large):
            for x, at in zip(reversed(small), reversed(places), strict=True):
                large.insert(at, x)
        else:
            large += small
            large.sort()
        for x in small:
            classes[x] = large
        classes[one] = classes[two] = large
    return found


def find_runs(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of `least` words or more, by start and then period."""
    text, n = words.text_of_word(), len(words.hash)
    # a word ends with its text: each text is closed by a key of its own
    texts = len(words.first) - 1
    at = np.arange(n) + text
    keys = np.empty(n + texts, np.uint64)
    keys[at] = mix(words.hash + mix(text.astype(np.uint64)))
    keys[words.first[1:] + np.arange(texts)] = mix(~np.arange(texts, dtype=np.uint64))
    order, ranks = _suffix_ranks(keys, least)
    half = (least + 1) // 2
    near = ranks[min(half.bit_length() - 1, len(ranks) - 1)][order]
    next_ = np.flatnonzero(near[1:] == near[:-1])
    a, b = order[next_], order[next_ + 1]
    shared = _shared(ranks, a, b)
    enough = np.flatnonzero(shared >= half)
    enough = enough[np.argsort(-shared[enough], kind="stable")]
    seeds = np.array(_seeds(a[enough].tolist(), b[enough].tolist(), shared[enough].tolist()), np.int64).reshape(-1, 3)
    seeds = seeds[np.lexsort((seeds[:, 2], seeds[:, 1], seeds[:, 0]))]
    first = np.ones(len(seeds), bool)
    first[1:] = (seeds[1:, :2] != seeds[:-1, :2]).any(axis=1)
    period, end, start = seeds[first].T
    long = end - start >= np.maximum(least, 2 * period)
    period, end, start = period[long], end[long], start[long]
    sort = np.lexsort((period, start))
    back = np.repeat(np.arange(texts), words.counts + 1)  # text of each key
    return (start - back[start])[sort], (end - start)[sort], period[sort]


def _collapse(least: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, rows = words_of(batch.column("text")), batch.num_rows
            start, length, period = find_runs(words, least)
            text, n = words.text_of_word(), len(words.hash)
            depth = np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
            kept = np.flatnonzero(np.cumsum(depth)[:n] == 0)
            data, offsets = joined_words(words, kept, rows)
            of_text = text[start] if len(start) else start
            per_text = np.concatenate([[0], np.cumsum(np.bincount(of_text, minlength=rows))]).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(start - words.first[of_text]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(per_text), runs),
                    pa.Array.from_buffers(pa.string(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    return task


def joined_words(words: Words, kept: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of each text's `kept` words, joined by one space."""
    text = words.text_of_word()[kept]
    last = np.ones(len(kept), bool)
    last[:-1] = text[1:] != text[:-1]
    size = words.end[kept] - words.start[kept] + ~last
    to = np.cumsum(size)
    data = np.full(int(size.sum()), 0x20, np.uint8)
    source = np.arange(len(data)) + np.repeat(words.start[kept] - (to - size), size)
    gap = np.zeros(len(data), bool)
    gap[to[~last] - 1] = True
    data[~gap] = words.data[source[~gap]]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, weights=size, minlength=texts))]).astype(np.int32)
    return data, offsets


def collapse_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """One row per document: its words, its periodic runs of `least` words or more, and the text without their repeats.

    Of each run, the first period stays; a word goes if any run repeats it. The other
    words are joined by one space. `runs` is ordered by start and then period, both
    counted in words from 0. `documents` needs `doc_id` and `text`; other columns are
    ignored and rows under one `doc_id` are treated each by itself. A null text has no
    words, no runs and an empty collapsed text.
    """
    if least < 2:
        raise ValueError("a run has two words at least")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_collapse(least), RUNS)


def run_report(documents: DataFrame, least: int = 12) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs, the first counts, then the one with the smaller period. A document without runs has nulls there.
    """
    found = collapse_runs(documents, least)
    best = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    found = found.withColumn("best", F.when(F.size("runs") > 0, best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("best.less")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), length.alias("length"), F.col("best.period").alias("period"),
        F.floor(1000 * length / F.col("best.period")).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )
