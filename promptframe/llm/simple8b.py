"""Simple-8b coding of unsigned integers into 64-bit words, vectorised with numpy.

The top four bits of a word select how many values it holds and how wide they
are; the first value has the lowest bits:

    selector   0   1   2   3   4   5   6   7   8   9  10  11  12  13  14  15
    values   120  60  30  20  15  12  10   8   7   6   5   4   3   2   1   1
    bits       0   1   2   3   4   5   6   7   8  10  12  15  20  30  60  (64)

Selector 15 is an escape: the word after it is the value itself. Values are coded
in blocks of 1,024, each on its own, so that the blocks' word offsets let a
reader decode all blocks at once or any one alone.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
ESCAPE = 15
BLOCK = 1024


_LIMITS = np.uint64(1) << BITS
_SMALL = np.searchsorted(_LIMITS, np.arange(1 << 16), side="right").astype(np.uint8)


def _narrowest(values: np.ndarray) -> np.ndarray:
    """For each value the first selector that is wide enough for it."""
    if values.max() < len(_SMALL):
        return _SMALL[values]
    return np.searchsorted(_LIMITS, values, side="right").astype(np.uint8)


def _selectors(narrowest: np.ndarray) -> np.ndarray:
    """For each place, the selector that holds most values from there on. Padding after a block fits everywhere."""
    spans = {1: narrowest}
    for p in (2, 4, 8, 16, 32, 64):
        half = spans[p // 2]
        spans[p] = np.maximum(half[:, :-(p // 2)], half[:, p // 2:])
    best = np.full((len(narrowest), BLOCK), ESCAPE, np.uint8)
    for selector in range(14, -1, -1):
        count = int(COUNTS[selector])
        p = 1 << (count.bit_length() - 1)
        widest = np.maximum(spans[p][:, :BLOCK], spans[p][:, count - p:count - p + BLOCK])
        best[widest <= selector] = selector
    return best


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words, offsets)``: the coded values and the word at which each block starts."""
    values = np.asarray(values, np.uint64)
    n_blocks = -(-len(values) // BLOCK)
    if not n_blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    padded = np.zeros((n_blocks, BLOCK + COUNTS[0]), np.uint64)
    full = np.zeros(n_blocks * BLOCK, np.uint64)
    full[:len(values)] = values
    padded[:, :BLOCK] = full.reshape(n_blocks, BLOCK)
    narrowest = _narrowest(padded)
    best = _selectors(narrowest)
    starts = np.zeros((n_blocks, BLOCK), bool)
    blocks, at = np.arange(n_blocks), np.zeros(n_blocks, np.int64)
    ends = np.minimum(len(values) - blocks * BLOCK, BLOCK)
    while len(blocks):
        starts[blocks, at] = True
        at = at + COUNTS[best[blocks, at]]
        open_ = at < ends[blocks]
        blocks, at = blocks[open_], at[open_]
    block, place = np.nonzero(starts)
    selector = best[block, place]
    size = np.where(selector == ESCAPE, 2, 1)
    word = np.cumsum(size) - size
    words = np.zeros(size.sum(), np.uint64)
    for s in np.unique(selector):
        own = selector == s
        words[word[own]] = np.uint64(s) << np.uint64(60)
        if s == ESCAPE:
            words[word[own] + 1] = padded[block[own], place[own]]
        elif BITS[s]:
            i = np.arange(COUNTS[s])
            held = padded[block[own, None], place[own, None] + i] << (i.astype(np.uint64) * BITS[s])
            words[word[own]] |= np.bitwise_or.reduce(held, axis=1)
    return words, word[np.searchsorted(block, np.arange(n_blocks))].astype(np.int32)


def unpack(words: np.ndarray, offsets: np.ndarray, n_values: int) -> np.ndarray:
    """The ``n_values`` values that ``pack`` coded."""
    values = np.zeros(len(offsets) * BLOCK, np.uint64)
    if not len(words):
        return values
    selector = (words >> np.uint64(60)).astype(np.int64)
    # After an escape comes a bare value. In a run of words that look like escapes, every other one is bare.
    looks = selector == ESCAPE
    index = np.arange(len(words))
    run = index - np.maximum.accumulate(np.where(looks, -1, index))
    bare = np.r_[False, (looks & (run % 2 == 1))[:-1]]
    heads = index[~bare]
    selector = selector[~bare]
    block = np.searchsorted(offsets, heads, side="right") - 1
    total = np.cumsum(COUNTS[selector])
    place = total - COUNTS[selector]
    place -= place[np.searchsorted(heads, offsets)][block]
    for s in np.unique(selector):
        own = selector == s
        if s == ESCAPE:
            values[block[own] * BLOCK + place[own]] = words[heads[own] + 1]
        elif BITS[s]:
            i = np.arange(COUNTS[s])
            to = place[own, None] + i
            held = (words[heads[own], None] >> (i.astype(np.uint64) * BITS[s])) & ((np.uint64(1) << BITS[s]) - np.uint64(1))
            inside = to < BLOCK
            values[(block[own, None] * BLOCK + to)[inside]] = held[inside]
    return values[:n_values]
