"""Exact round trips of token ids, and tokens against those of whole texts."""

import os
import random
import zlib

import numpy as np
import pytest

from ledgerlens.llm.range_coder import BLOCK, decode, encode
from ledgerlens.llm.token_files import read_token_files, write_token_files


def test_blocks_come_back():
    draw = np.random.default_rng(0)
    blocks = [np.zeros(0, int), np.array([2]), np.full(BLOCK, 131071), draw.integers(0, 131072, BLOCK), np.tile([5, 6, 7], 500), draw.integers(0, 4, 777), np.zeros(999, int)]
    coded = encode(blocks)
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(decode(coded), blocks))
    assert len(coded[4]) < 400 and encode([]) == decode([]) == []
    assert all((decode([c])[0] == b).all() for c, b in zip(coded, blocks))
    damaged = bytearray(coded[3])
    damaged[500] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        decode([bytes(damaged)])
    with pytest.raises(ValueError):
        encode([[1 << 17]])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_come_back(spark, name):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no such file")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    draw = random.Random(3)
    pieces = ["The", "don't", "é", "é", "́x", "ΑΣ", "42,5", "<|endoftext|>", " ", " a", "!!", "\n", "\t", " ", "日本", "İ", "🙂", "a" * 300]
    rows = [(i, draw.choice(["", " "]).join(draw.choices(pieces, k=draw.randint(0, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "word and more " * 60_000), (7, "again"), (7, "again"), (None, "no id")]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "'x' AS docs")
    out = read_token_files(write_token_files(frame, path, end=2)).collect()
    at, want = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, out), key=lambda r: r[1]) == want


def test_no_documents(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if os.path.exists(path):
        assert read_token_files(write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, 2)).collect() == []


def test_words_are_told_apart_in_one_text():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no such file")
    from tokenizers import Tokenizer

    from ledgerlens.llm.token_files import WordTokens

    with open(path, encoding="utf-8") as file:
        words = WordTokens(file.read())
    given: list[int] = []
    found = words._found
    words._found = lambda texts: given.append(len(texts)) or found(texts)
    made_up = ["0", "a0b", "́x", "don't", "​", "\xa0", "<|endoftext|>", "０", "00", *(f"w{i}x" for i in range(999))]
    tokens, sizes = words.tokens_of(made_up)
    tokenizer = Tokenizer.from_file(path)
    alone = [tokenizer.encode(w, add_special_tokens=False).ids for w in made_up]
    assert tokens.tolist() == [t for ids in alone for t in ids] and sizes.tolist() == [len(ids) for ids in alone]
    assert sum(given) < len(made_up) / 3  # most words share a text with others
