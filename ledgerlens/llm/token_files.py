"""Encode a corpus to token ids, store them compressed in document order, and read them back.

A row of the stored table holds some whole neighbouring documents: their ids and
lengths, and their tokens as independently coded blocks (see `range_coder`). The
table is written by Spark, so it can live in any store and survives lost tasks.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.range_coder import BLOCK, decode, encode
from ledgerlens.llm.tables import stored
from ledgerlens.llm.words import slices, words_of

#: Blocks held and decoded at a time, texts given to the tokenizer at a time, words in such a text, and words whose tokens a worker remembers.
BLOCKS, WORDS, LINE, REMEMBERED = 1024, 20_000, 100, 1_000_000
#: Bytes of text whose words are found at a time, and blocks coded at a time: their arrays stay in memory that the worker uses again.
TEXT_BYTES, CODED = 1 << 19, 512
ROWS = "part int, nth long, n_tokens long, docs array<long>, lengths array<long>, blocks array<binary>"


@functools.lru_cache(maxsize=1)
def _tokenizer(model: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(model)


class WordTokens:
    """Tokens of texts by way of their distinct words.

    Right for tokenizers that never join or change characters across white space
    and drop it, which `splits_at_space` tests on the tokenizer's own description.
    """

    #: Parts words that go to the tokenizer as one text; words that hold it go alone.
    PARTING = "0"

    def __init__(self, model: str) -> None:
        self.tokenizer = _tokenizer(model)
        self.parting = self.tokenizer.encode(self.PARTING, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        """`known` is sorted; `place` has the number of each known word, by which `first` has its first token."""
        self.known, self.place, self.first, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All tokens, each text followed by `end`, and the number of tokens of each text."""
        words = words_of(texts)
        distinct, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        near = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[near] != distinct
        new |= near == len(self.known)
        data = words.data.tobytes()
        strings = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.start[at[new]].tolist(), words.end[at[new]].tolist(), strict=True)]
        fresh, sizes = self.tokens_of(strings)
        self.known = np.insert(self.known, near[new], distinct[new])
        self.place = np.insert(self.place, near[new], np.arange(len(sizes)) + len(self.first) - 1)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        self.tokens = np.concatenate([self.tokens, fresh])
        entry = self.place[np.searchsorted(self.known, distinct)]
        start, size = self.first[entry][which], (self.first[entry + 1] - self.first[entry])[which]
        total = np.concatenate([[0], np.cumsum(size)])[words.first]
        tokens = _gather(self.tokens, start, size)
        return np.insert(tokens, total[1:], np.uint32(end)), np.diff(total) + 1

    def tokens_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, one after another, and how many each has."""
        alone = np.fromiter((self.PARTING in w for w in words), bool, len(words))
        together = [w for w in words if self.PARTING not in w]
        lines = [f" {self.PARTING} ".join([*together[i : i + LINE], ""]) for i in range(0, len(together), LINE)]
        found = self._found(lines) if len(self.parting) == 1 else []
        flat = np.concatenate([np.zeros(0, np.uint32), *(np.array(ids, np.uint32) for ids in found)])
        parts = np.flatnonzero(flat == self.parting[0]) if found else np.zeros(0, np.int64)
        if len(parts) != len(together):  # the tokenizer finds the parting word elsewhere too, or has several tokens for it
            alone[:], flat, parts = True, flat[:0], parts[:0]
        found = self._found([w for w, a in zip(words, alone.tolist(), strict=True) if a])
        sizes, start = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        sizes[~alone], start[~alone] = np.diff(parts, prepend=-1) - 1, np.concatenate([[0], parts + 1])[: len(parts)]
        sizes[alone] = [len(ids) for ids in found]
        start[alone] = len(flat) + np.cumsum(sizes[alone]) - sizes[alone]
        return _gather(np.concatenate([flat, np.array([t for ids in found for t in ids], np.uint32)]), start, sizes), sizes

    def _found(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for i in range(0, len(texts), WORDS) for e in self.tokenizer.encode_batch_fast(texts[i : i + WORDS], add_special_tokens=False)]


def _gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Runs of `values`, one after another."""
    return values[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]


class TextTokens:
    """Tokens of texts as wholes, for any tokenizer."""

    def __init__(self, model: str) -> None:
        self.tokenizer = _tokenizer(model)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        found = [[*e.ids, end] for e in self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
        return np.array([t for ids in found for t in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)


@functools.lru_cache(maxsize=1)
def text_encoder(model: str) -> WordTokens | TextTokens:
    """One for each Python worker, so that words are remembered from task to task."""
    return (WordTokens if splits_at_space(model) else TextTokens)(model)


def splits_at_space(model: str) -> bool:
    """Whether the tokenizer drops white space before it looks for tokens, and has no added token with white space."""
    import json

    described = json.loads(model)
    if any(len(t["content"].split()) != 1 or t["content"].strip() != t["content"] for t in described.get("added_tokens") or []):
        return False
    steps = described.get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert")) and r"[^\s" in pattern and r"|\s" not in pattern and " ?" not in pattern


def write_token_files(documents: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Store the tokens of `documents` (`doc_id`, `text`) by ascending `doc_id`, and return the stored table.

    `tokenizer` is the path of a tokenizer file on the driver. Each text ends with
    the id `end`; a null text has no other. Rows without `doc_id` come first; rows
    that repeat one are ordered by their text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def rows(part: int, nth: int, docs: list, lengths: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        """Whole documents up to some blocks make a row; a longer document is a row of its own."""
        upto, cuts = np.cumsum(lengths), [0]
        while cuts[-1] < len(docs):
            done = upto[cuts[-1] - 1] if cuts[-1] else 0
            cuts.append(max(cuts[-1] + 1, int(np.searchsorted(upto, done + 32 * BLOCK, side="right"))))
        parts = [tokens[upto[a - 1] if a else 0 : upto[b - 1]] for a, b in zip(cuts, cuts[1:], strict=False)]
        split = [[p[i : i + BLOCK] for i in range(0, len(p), BLOCK)] for p in parts]
        flat = [b for s in split for b in s]
        coded = iter([c for i in range(0, len(flat), CODED) for c in encode(flat[i : i + CODED])])
        found = [
            {"part": part, "nth": nth + i, "n_tokens": len(p), "docs": docs[a:b], "lengths": lengths[a:b].tolist(), "blocks": [next(coded) for _ in s]}
            for i, (a, b, p, s) in enumerate(zip(cuts, cuts[1:], parts, split, strict=False))
        ]
        return pa.RecordBatch.from_pylist(found, schema=_ROWS)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, nth = text_encoder(sent.value), TaskContext.get().partitionId(), 0  # partitions are in order of doc_id
        docs, lengths, tokens = [], [], []
        for batch in slices(batches, size=TEXT_BYTES):
            found, sizes = encoder.encode(batch.column("text"), end)
            docs += batch.column("doc_id").to_pylist()
            lengths.append(sizes)
            tokens.append(found)
            if sum(map(len, tokens)) >= 0.9 * BLOCKS * BLOCK:
                yield (out := rows(part, nth, docs, np.concatenate(lengths), np.concatenate(tokens)))
                docs, lengths, tokens, nth = [], [], [], nth + out.num_rows
        if docs:
            yield rows(part, nth, docs, np.concatenate(lengths), np.concatenate(tokens))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(task, ROWS), "tokens")


_ROWS = pa.schema([("part", pa.int32()), ("nth", pa.int64()), ("n_tokens", pa.int64()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def told(rows: list[dict]) -> pa.RecordBatch:
        flat = [b for r in rows for b in r["blocks"]]
        ids = [np.zeros(0, np.uint32), *(d for i in range(0, len(flat), BLOCKS) for d in decode(flat[i : i + BLOCKS]))]
        tokens, lengths = np.concatenate(ids), np.concatenate([r["lengths"] for r in rows]).astype(np.int64)
        upto = np.concatenate([[0], np.cumsum(lengths)])
        data = memoryview(tokens.astype("<u4").tobytes())
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True)]
        start = np.concatenate([r["start"] + np.cumsum(r["lengths"]) - r["lengths"] for r in rows]).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array([d for r in rows for d in r["docs"]], pa.int64()), pa.array(start), pa.array(lengths), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            held.append(row)
            if sum(len(r["blocks"]) for r in held) >= 0.9 * BLOCKS:
                yield told(held)
                held = []
    if held:
        yield told(held)


def read_token_files(files: DataFrame) -> DataFrame:
    """Decode a stored table: each document's place in the stream of all ids, its length and the checksum of its ids."""
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row for each partition written
    parts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"))
    inner = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("nth")) - F.col("n_tokens")
    rows = files.select("part", "nth", inner.alias("within")).join(parts, "part").select("part", "nth", (F.col("base") + F.col("within")).alias("start"))
    placed = files.join(rows, ["part", "nth"]).select("start", "docs", "lengths", "blocks")
    return placed.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every document and read them back. The tokenizer file defaults to one in TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(spark.read.parquet(f"{root}/documents.parquet"), tokenizer, end=2))
