"""Remove passages that an earlier document already holds.

A window is `length` consecutive words of one document. A word goes when a
window that covers it also starts in a document with a smaller `doc_id`;
windows are judged on the texts as given, not on what is left of them.

Seed and extend, with one shuffle of the seeds:

1. *Seed.* Every window holds `length - SEED_WORDS + 1` word runs of SEED_WORDS
   words. The run with the least hash is its anchor, so equal windows have equal
   anchors wherever they stand, and neighbouring windows mostly share one.
   Neighbours with one anchor travel as one row.
2. *Extend.* Rows meet on their anchors. The windows around an anchor that reach
   as far to both sides in two documents have equal fingerprints; all but those
   of the smallest `doc_id` are repeats.
3. *Maximal repeats.* Touching repeated windows of a document join into spans.

Before the shuffle, each task settles the repeats among the texts that it reads
and sends only the first copy of a window on. A passage that a third of all
documents share thus sends one row for each slice of input, not one for each
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix, sequence_hashes, slices, words_of

#: Words of a seed; shorter seeds send fewer rows but meet more often by chance.
SEED_WORDS = 5
#: Bytes kept of a window's hash. It only tells windows with one anchor apart.
PRINT_BYTES = 5
#: A run of windows is packed as first word, count and the low bits of the text's hash.
COUNT_BITS, TEXT_BITS = 11, 24
_MOST = (1 << COUNT_BITS) - 1

SEEDS = "anchor long, doc_id long, run long, prints binary"
SPANS = "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<first:long,count:long>>"


def _runs(first: np.ndarray, new: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut rows of windows where `new` says so and after _MOST windows; start and count of each run, and its packed form."""
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(new)))
    parts = -(-counts // _MOST)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + nth * _MOST
    counts = np.diff(np.append(starts, len(new)))
    packed = (first[starts].astype(np.int64) << (COUNT_BITS + TEXT_BITS)) | (counts << TEXT_BITS) | text[starts]
    return starts, counts, packed


def _earliest(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row, the smallest document among the rows with its key."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    least = np.minimum.reduceat(docs[order], np.flatnonzero(new)) if len(keys) else docs
    out = np.empty_like(docs)
    out[order] = least[np.cumsum(new) - 1]
    return out


def _text_tag(words) -> np.ndarray:
    """A few bits that tell texts under one repeated `doc_id` apart."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hash * (2 * np.arange(len(words.hash), dtype=np.uint64) + np.uint64(1)))])
    base = np.concatenate([[np.uint64(0)], np.cumsum(words.hash)])
    lo, hi = words.first[:-1], words.first[1:]
    tag = (sums[hi] - sums[lo]) - np.uint64(2) * lo.astype(np.uint64) * (base[hi] - base[lo])
    return (mix(tag) >> np.uint64(64 - TEXT_BITS)).astype(np.int64)


def _seeds(length: int):
    reach = length - SEED_WORDS + 1

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            windows = sequence_hashes(words.hash, length)
            text = words.text_of_word()
            at = np.flatnonzero(text[: len(windows)] == text[length - 1 :]) if len(windows) else np.zeros(0, np.int64)
            if not len(at):
                continue
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            anchors, step = sequence_hashes(words.hash, SEED_WORDS), 1
            while step < reach:  # least hash of the next `reach` seeds, by doubling
                more = min(step, reach - step)
                anchors = np.minimum(anchors[:-more], anchors[more:])
                step += more
            text, windows, anchors = text[at], windows[at], anchors[at]
            first, docs, tags = at - words.first[text], ids[text], _text_tag(words)[text]
            repeat = docs > _earliest(windows, docs)
            gap = np.ones(len(at), bool)
            gap[1:] = (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1]) | (repeat[1:] != repeat[:-1])
            change = gap.copy()
            change[1:] |= ~repeat[1:] & (anchors[1:] != anchors[:-1])
            starts, counts, packed = _runs(first, change, tags)
            known = repeat[starts]
            keys = np.where(known, mix(packed.astype(np.uint64)), anchors[starts]).view(np.int64)
            sent = np.repeat(~known, counts)
            prints = np.ascontiguousarray(windows[sent]).view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES]
            sizes = np.concatenate([[0], np.cumsum(np.where(known, 0, counts * PRINT_BYTES))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys), pa.array(docs[starts]), pa.array(packed),
                    pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(sizes), pa.py_buffer(np.ascontiguousarray(prints))]),
                ],
                names=["anchor", "doc_id", "run", "prints"],
            )

    return task


def _extend(rows: pa.Table) -> pa.RecordBatch:
    """The repeated windows among rows that hold every row of each of their anchors."""
    anchors, docs, packed = (rows.column(c).to_numpy() for c in ("anchor", "doc_id", "run"))
    prints = rows.column("prints").combine_chunks()
    prints = prints.chunk(0) if isinstance(prints, pa.ChunkedArray) else prints
    sizes = np.diff(np.frombuffer(prints.buffers()[1], np.int32)[prints.offset : prints.offset + len(prints) + 1])
    met = np.zeros(len(anchors), bool)
    same = anchors[1:] == anchors[:-1]
    met[1:] |= same
    met[:-1] |= same
    met &= sizes > 0
    known = sizes == 0
    kept = prints.filter(pa.array(met))
    offsets = np.frombuffer(kept.buffers()[1], np.int32)[kept.offset : kept.offset + len(kept) + 1] if len(kept) else np.zeros(1, np.int32)
    counts = np.diff(offsets) // PRINT_BYTES
    wide = np.zeros((counts.sum(), 8), np.uint8)
    if len(wide):
        wide[:, :PRINT_BYTES] = np.frombuffer(kept.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(-1, PRINT_BYTES)
    row = np.repeat(np.flatnonzero(met), counts)
    keys = mix(wide.view(np.uint64).ravel() + mix(anchors[row].view(np.uint64)))
    repeat = docs[row] > _earliest(keys, docs[row])
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = (packed[row] >> (COUNT_BITS + TEXT_BITS)) + nth
    row, first = row[repeat], first[repeat]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (first[1:] != first[:-1] + 1)
    starts, _, found = _runs(first, new, packed[row] & ((1 << TEXT_BITS) - 1))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([docs[known], docs[row[starts]]])), pa.array(np.concatenate([packed[known], found]))],
        names=["doc_id", "run"],
    )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor; the last anchor of a batch waits for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut or (held and held[-1].column("anchor")[-1].as_py() != anchors[0]):
            ready = [*held, batch.slice(0, cut)] if cut else held
            yield _extend(pa.Table.from_batches(ready))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _extend(pa.Table.from_batches(held))


def _cut(length: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            runs = batch.column("runs")
            tags, total = _text_tag(words), len(words.hash)
            packed = runs.flatten().to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            own = (packed & ((1 << TEXT_BITS) - 1)) == tags[text] if len(packed) else np.zeros(0, bool)
            packed, text = packed[own], text[own]
            first = words.first[text] + (packed >> (COUNT_BITS + TEXT_BITS))
            depth = np.bincount(first, minlength=total + 1) - np.bincount(
                first + ((packed >> TEXT_BITS) & _MOST) + length - 1, minlength=total + 1
            ) if len(packed) else np.zeros(total + 1, np.int64)
            gone = np.cumsum(depth)[:total] > 0
            yield _without(batch.column("doc_id"), words, gone)

    return task


def _without(ids: pa.Array, words, gone: np.ndarray) -> pa.RecordBatch:
    """Each text's other words joined by one space, and the spans of words that go."""
    texts, n, text = len(ids), len(words.data), words.text_of_word()
    kept = np.flatnonzero(~gone)
    last = np.ones(len(kept), bool)
    last[:-1] = text[kept][1:] != text[kept][:-1]
    stop = words.end[kept] + ~last
    depth = np.zeros(n + 1, np.int8)
    depth[words.start[kept]] += 1
    depth[stop] -= 1
    data = words.data.copy()
    data[words.end[kept[~last]]] = 0x20
    data = data[np.cumsum(depth[:n], dtype=np.int8) > 0]
    sizes = np.bincount(text[kept], weights=stop - words.start[kept], minlength=texts).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    removed = np.bincount(text[gone], minlength=texts)
    at = np.flatnonzero(gone)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (text[at][1:] != text[at][:-1])
    starts = np.flatnonzero(new)
    spans = pa.StructArray.from_arrays(
        [pa.array((at - words.first[text[at]])[starts]), pa.array(np.diff(np.append(starts, len(at))))], names=["first", "count"]
    )
    per_text = np.concatenate([[0], np.cumsum(np.bincount(text[at[starts]], minlength=texts))]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            ids, pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64)),
            pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
            pa.ListArray.from_arrays(pa.array(offsets * 0 + per_text), spans),
        ],
        names=["doc_id", "n_words", "n_removed", "kept_text", "removed"],
    )


def remove_repeated_passages(documents: DataFrame, length: int = 13) -> DataFrame:
    """One row per document: words, words removed, the text of the others, and the removed spans.

    `documents` needs `doc_id` and `text`; other columns are ignored. A null text
    has no words. Rows under one `doc_id` count as one document and are cut each
    by itself. A row without `doc_id` has no place in the order: it is returned
    whole and removes nothing elsewhere. Words are joined by one space.
    """
    if length < SEED_WORDS:
        raise ValueError(f"length must be {SEED_WORDS} words at least")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    seeds = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_seeds(length), SEEDS)
    repeats = seeds.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats, "doc_id long, run long")
    runs = repeats.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    return texts.join(runs, "doc_id", "left").mapInArrow(_cut(length), SPANS)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 13 words that an earlier one holds are gone."""
    cut = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
