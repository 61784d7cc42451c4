"""Simple-8b word-aligned coding of ids, vectorised over blocks.

A 64-bit word holds a selector in its top four bits and as many equally wide ids as fit in the other 60. Ids of more
than 60 bits follow an escape word as they are. Every block of BLOCK ids starts a new word, whose offset is kept, so
blocks are packed and unpacked side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Ids per word by selector; the width is 60 bits divided by it.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = len(COUNTS)
_ADVANCE = np.append(COUNTS, 1)
_MOST = int(COUNTS[0])


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each place in each block, the selector that packs the most ids from there on."""
    width = np.zeros((len(ids), BLOCK + _MOST), dtype=np.uint8)
    width[:, :BLOCK] = np.frexp(ids.astype(np.float64))[1]
    widest, best = {1: width}, np.full(ids.shape, ESCAPE, dtype=np.uint8)
    for selector in reversed(range(len(COUNTS))):
        n = int(COUNTS[selector])
        if n > 1:
            # The widest of n neighbours is the wider of two overlapping, shorter stretches.
            m = min(k for k in widest if 2 * k >= n)
            wide = widest[m].copy()
            np.maximum(wide[:, :m - n], widest[m][:, n - m:], out=wide[:, :m - n])
            widest[n] = wide
        best[widest[n][:, :BLOCK] <= 60 // n] = selector
    return best


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, offset of each block's first word) of unsigned ids."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK + _MOST, dtype=np.uint64)
    padded[:len(ids)] = ids
    selector = _selectors(padded[:blocks * BLOCK].reshape(blocks, BLOCK))
    starts = np.zeros((blocks, BLOCK), dtype=bool)
    end = np.minimum(len(ids) - np.arange(blocks) * BLOCK, BLOCK)
    row, at = np.arange(blocks), np.zeros(blocks, dtype=np.int64)
    while len(row):
        starts[row, at] = True
        at = at + _ADVANCE[selector[row, at]]
        going = at < end[row]
        row, at = row[going], at[going]
    first = np.flatnonzero(starts)
    chosen = selector.ravel()[first]
    place = np.cumsum(1 + (chosen == ESCAPE)) - 1 - (chosen == ESCAPE)
    words = np.zeros(len(first) + int((chosen == ESCAPE).sum()), dtype=np.uint64)
    # A word may reach past its block; those ids count as padding there and stand in the next block again.
    for s in np.unique(chosen):
        which = chosen == s
        begin, word = first[which], np.full(which.sum(), int(s) << 60, dtype=np.uint64)
        if s == ESCAPE:
            words[place[which] + 1] = padded[begin]
        else:
            n = int(COUNTS[s])
            left = BLOCK - begin % BLOCK
            for k in range(n):
                word |= np.where(k < left, padded[begin + k], 0) << np.uint64(k * (60 // n))
        words[place[which]] = word
    return words, place[np.searchsorted(first, np.arange(blocks) * BLOCK)].astype(np.int64)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of blocks whose words start at ``offsets``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    plain = np.ones(len(words), dtype=bool)
    for i in np.flatnonzero(selector == ESCAPE):
        if plain[i]:
            plain[i + 1] = False
    count = np.where(plain, _ADVANCE[np.minimum(selector, ESCAPE)], 0)
    before = np.cumsum(count) - count
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    out = np.zeros((len(offsets), BLOCK + _MOST), dtype=np.uint64)
    place = block * out.shape[1] + before - before[offsets][block]
    flat = out.reshape(-1)
    for s in np.unique(selector[plain]):
        which = np.flatnonzero(plain & (selector == s))
        if s == ESCAPE:
            flat[place[which]] = words[which + 1]
            continue
        width = 60 // int(COUNTS[s])
        for k in range(int(COUNTS[s])):
            flat[place[which] + k] = words[which] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    return out[:, :BLOCK].reshape(-1)[:n]
