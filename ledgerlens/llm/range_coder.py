"""Adaptive range coder for token ids that mixes predictions of three orders.

Ids are coded in blocks. Each block starts from an empty model and carries its
own checksum, so any block can be read alone and damage stays in its block.

For each id, the ids that last followed the same two ids (order 2) and the same
id (order 1) are predictions. One symbol says which prediction holds or, if none
does, the bit length of the id, whose other bits follow as they are. The
frequency of a symbol is the sum of two adaptive counts: one over the whole block
(order 0) and one for the present agreement of the predictions. Predictions follow
every id; frequencies follow at fixed places of a block, so that between two of them
a symbol takes a look into a table. A block is filled up with zeros to the next place.
A range coder turns symbols into 32-bit words; carries are added when a block is done.

All blocks of a batch advance together, one id of each at a time, so that one
array operation serves thousands of blocks.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a block; ids are below 2**17.
BLOCK = 4096
#: Slots for predictions of each order in a block's model.
SLOTS = 1024
_U = np.uint64
_SYMBOLS = 2 + 18  # order 2, order 1, then bit lengths 0 to 17
_STATES = 5  # agreements of the predictions
_WIDE = 24  # bounds of a state in the table, filled up so that a row is three 64-bit numbers of flags
#: Frequencies add up to 2**_BITS. An interval has _KEPT bits at least before a symbol: enough for _BITS and 16 others.
_BITS, _KEPT, _WORD = 14, _U(31), _U(32)
_LEAST, _REST, _FULL, _ALL = _U(1 << 31), _U((1 << 31) - 1), _U((1 << 63) - 1), ~_U(0)
#: A count grows by _STEP; counts of a model are halved beyond _MOST.
_STEP, _MOST = 24, 1 << 14
_LENGTHS = np.ceil(np.log2(np.arange(1 << 17) + 1)).astype(np.int64)  # bits of each id
#: Where frequencies follow the counts.
_PLACES = [0, 16, 32, *range(64, BLOCK + 1, 64)]


def _spans(sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """From place to place: the first id, the one after the last, and how many blocks (by falling size) go on."""
    return [(a, b, int(np.searchsorted(-sizes, -a))) for a, b in zip(_PLACES, _PLACES[1:], strict=False) if len(sizes) and a < sizes[0]]


def _slots(before: np.ndarray, last: np.ndarray, lane: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the predictions of order 2 and order 1 are kept."""
    return ((before * 60493 + last * 30011 >> 3) & (SLOTS - 1)) + lane, ((last * 40503 >> 4) & (SLOTS - 1)) + lane


def _state(two: np.ndarray, one: np.ndarray, hit: np.ndarray) -> np.ndarray:
    """How far the predictions (id + 1; 0: none) agree: 0 for none, 3 if they are the same, 4 if the last id was predicted too."""
    same = (two == one) & (two > 0)
    return (one > 0).astype(np.int64) + (two > 0) + same + (same & hit)


class _Counts:
    """How often each symbol came in each block, by agreement of the predictions."""

    def __init__(self, lanes: int) -> None:
        self.seen = np.ones((lanes, _STATES, _SYMBOLS), np.int32)

    def bounds(self, lanes: int) -> np.ndarray:
        """For the first `lanes` blocks, a row for each state: where the part of each symbol ends."""
        self.seen = self.seen[:lanes]
        upto = np.cumsum(self.seen + self.seen.sum(axis=1, keepdims=True, dtype=np.int32), axis=2, dtype=np.int32)
        table = np.full((lanes, _STATES, _WIDE), 1 << _BITS, np.int32)
        table[:, :, :_SYMBOLS] = upto * ((1 << _BITS) - _SYMBOLS) // upto[:, :, -1:] + np.arange(1, _SYMBOLS + 1, dtype=np.int32)
        return table.reshape(-1, _WIDE)

    def add(self, row: np.ndarray, symbol: np.ndarray) -> None:
        found = np.bincount((row * _SYMBOLS + symbol).reshape(-1), minlength=self.seen.size)
        self.seen += (found * _STEP).astype(np.int32).reshape(self.seen.shape)
        large = self.seen.sum(axis=2) > _MOST
        if large.any():
            self.seen[large] = (self.seen[large] + 1) >> 1


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of ids: count, checksum of the ids, then the coded words."""
    if any(len(b) > BLOCK or len(b) and int(np.max(b)) >= 1 << 17 for b in blocks):
        raise ValueError(f"a block has {BLOCK} ids at most, each below {1 << 17}")
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    sizes, lanes = np.array([len(blocks[i]) for i in order], np.int64), len(order)
    spans = _spans(sizes)
    steps = spans[-1][1] if spans else 0
    ids = np.zeros((lanes, steps + 2), np.int32)  # two zeros come before each block
    for lane, i in enumerate(order):
        ids[lane, 2 : sizes[lane] + 2] = blocks[i]
    counts, follows, hit = _Counts(lanes), np.zeros((2, lanes * SLOTS), np.int32), np.zeros(lanes, bool)
    low, width = np.zeros(lanes, _U), np.full(lanes, _FULL)
    words, full = np.zeros((lanes, steps + 1), np.uint32), np.zeros((lanes, steps + 1), np.uint8)  # full: 1, or 2 with a carry
    for a, b, live in spans:
        if live < len(low):
            word = (low[live:] + _REST) >> _KEPT
            words[live : len(low), a], full[live : len(low), a] = word, 1 + (word >> _WORD)
        low, width, lane = low[:live], width[:live], np.arange(live)
        here = ids[:live, a : b + 2].T.astype(np.int64, order="C")
        now, places = here[2:], _slots(here[:-2], here[1:-1], lane * SLOTS)
        told = np.empty((2, b - a, live), np.int32)
        after = (now + 1).astype(np.int32)
        for follow, place, out in zip(follows, places, told, strict=True):
            for t in range(b - a):
                follow.take(place[t], out=out[t], mode="clip")
                follow[place[t]] = after[t]
        bits = _LENGTHS.take(now)
        symbol = np.where(told[0] == after, 0, np.where(told[1] == after, 1, bits + 2))
        hits = np.concatenate([hit[None, :live], symbol < 2])
        hit = hits[-1]
        row = _state(told[0], told[1], hits[:-1]) + lane * _STATES
        bounds = counts.bounds(live).reshape(-1)
        at = row * _WIDE + symbol
        start = np.where(symbol > 0, bounds.take(at - 1, mode="clip"), 0)
        part, start = (bounds.take(at) - start).astype(_U), start.astype(_U)
        raw = np.where(symbol > 1, np.maximum(bits - 1, 0), 0)
        rest, raw = (now & ((1 << raw) - 1)).astype(_U), raw.astype(_U)
        word, over = np.empty((b - a, live), _U), np.empty((b - a, live), bool)
        for t in range(b - a):
            width >>= _U(_BITS)
            low += width * start[t]
            width *= part[t]
            width >>= raw[t]
            low += width * rest[t]
            short = np.less(width, _LEAST, out=over[t])
            np.right_shift(low, _KEPT, out=word[t])
            shift = short * _WORD
            low &= _ALL >> (short * _U(33))
            low <<= shift
            width <<= shift
        words[:live, a:b], full[:live, a:b] = word.T, (over * (1 + (word >> _WORD))).T
        counts.add(row, symbol)
    word = (low + _REST) >> _KEPT
    words[: len(low), steps], full[: len(low), steps] = word, 1 + (word >> _WORD)
    return _joined(blocks, order, words, full)


def _joined(blocks: list[np.ndarray], order: list[int], words: np.ndarray, full: np.ndarray) -> list[bytes]:
    """The words that were full, block after block, with their carries."""
    kept = full > 0
    flat, upto = words[kept] | (full[kept] - 1).astype(_U) << _WORD, np.cumsum(kept.sum(axis=1))
    while (carry := flat >> _WORD).any():
        flat &= _U(0xFFFFFFFF)
        flat[:-1] += carry[1:]
    data, done = flat.astype("<u4").tobytes(), [b""] * len(order)
    for i, a, b in zip(order, [0, *upto.tolist()], upto.tolist(), strict=False):
        done[i] = np.array([len(blocks[i]), zlib.crc32(np.asarray(blocks[i]).astype("<u4").tobytes())], "<u4").tobytes() + data[4 * a : 4 * b]
    return done


def decode(coded: list[bytes]) -> list[np.ndarray]:
    """The ids of each block; raises ValueError where a checksum does not match."""
    heads = np.array([np.frombuffer(c[:8], "<u4") for c in coded], np.int64).reshape(-1, 2)
    order = np.argsort(-heads[:, 0], kind="stable")
    sizes, lanes = heads[order, 0], len(order)
    if lanes and sizes[0] > BLOCK:
        raise ValueError("a block names more ids than a block has")
    spans = _spans(sizes)
    most = max([0, *(len(c) for c in coded)]) // 4 + 2
    words = np.zeros((lanes, most), _U)
    for lane, i in enumerate(order):
        own = np.frombuffer(coded[i], "<u4", offset=8)
        words[lane, : len(own)] = own
    value = words[:, 0] << _KEPT | words[:, 1] >> _U(1)
    words[:, :-2] = (words[:, 1:-1] & _U(1)) << _KEPT | words[:, 2:] >> _U(1)  # an interval has 63 bits, so later words start a bit earlier
    words[:, -2:] = 0
    words, at = words.reshape(-1), np.arange(lanes) * most
    counts, follows, hit = _Counts(lanes), np.zeros((2, lanes * SLOTS), np.int32), np.zeros(lanes, bool)
    width, before, last = np.full(lanes, _FULL), np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    ids = np.zeros((lanes, (spans[-1][1] if spans else 0) + 2), "<u4")
    for a, b, live in spans:
        value, width, before, last, hit, at, lane = value[:live], width[:live], before[:live], last[:live], hit[:live], at[:live], np.arange(live)
        bounds, slot, base = counts.bounds(live), lane * SLOTS, lane * _STATES
        flat = bounds.reshape(-1)
        rows, symbols, found = np.empty((3, b - a, live), np.int64)
        for t in range(b - a):
            place = _slots(before, last, slot)
            two, one = follows[0].take(place[0]), follows[1].take(place[1])
            row = np.add(_state(two, one, hit), base, out=rows[t])
            width >>= _U(_BITS)
            target = np.minimum(value // width, _U((1 << _BITS) - 1)).astype(np.int32)
            below = (bounds.take(row, axis=0) <= target[:, None]).view(_U)
            symbol = symbols[t]
            symbol[:] = np.bitwise_count(below[:, 0]) + np.bitwise_count(below[:, 1]) + np.bitwise_count(below[:, 2])
            place_of = row * _WIDE + symbol
            start = flat.take(place_of - 1, mode="clip") * (symbol > 0)
            value -= width * start.astype(_U)
            width *= (flat.take(place_of) - start).astype(_U)
            raw = np.maximum(symbol - 3, 0)
            width >>= raw.astype(_U)
            top = 1 << raw
            rest = np.minimum(value // width, (top - 1).astype(_U))
            value -= width * rest
            last, before = np.where(symbol > 1, rest.astype(np.int64) + top * (symbol > 2), np.where(symbol == 0, two, one) - 1) & 0x1FFFF, last
            hit = symbol < 2
            follows[0][place[0]] = follows[1][place[1]] = last + 1
            found[t] = last
            more = np.flatnonzero(width < _LEAST)
            value[more] = value[more] << _WORD | words.take(at[more], mode="clip")
            width[more] <<= _WORD
            at[more] += 1
        ids[:live, a:b] = found.T
        counts.add(rows, symbols)
    done = [np.zeros(0, np.uint32)] * lanes
    for lane, i in enumerate(order):
        own = ids[lane, : sizes[lane]]
        if zlib.crc32(own) != heads[i, 1]:
            raise ValueError("a block of token ids is damaged: its checksum does not match")
        done[i] = own
    return done
