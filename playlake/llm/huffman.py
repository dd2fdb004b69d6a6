"""Canonical, length-limited Huffman codes over whole numbers, coded and decoded with numpy.

A stream is cut into blocks of ``BLOCK`` ids. The bit offset of each block is
kept, so every block can be decoded on its own; the decoder reads one id from
all blocks at a time.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
MAX_BITS = 18
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits per id for the least total length with no code over ``max_bits``; 0 for ids that never occur.

    This is the package-merge method: each level holds the ids beside pairs of
    the level before, lightest first, and an id's code is as long as the number
    of levels from which it is taken.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids don't fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, pairs = [], np.empty(0)
    for _ in range(max_bits):
        both = np.concatenate((weights, pairs))
        order = np.argsort(both, kind="stable")
        levels.append(order < len(weights))
        both = both[order]
        pairs = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for single in reversed(levels):
        ids = int(single[:taken].sum())
        lengths[used[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


class Code:
    """The canonical code for given lengths: shorter codes first, equal lengths by id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = np.asarray(lengths, dtype=np.uint8)
        self.bits = int(self.lengths.max(initial=1))
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        # Each code owns a run of the numbers of ``bits`` bits that start with it.
        shares = np.left_shift(1, self.bits - self.lengths[used].astype(np.int64))
        starts = np.cumsum(shares) - shares
        self.codes = np.zeros(len(self.lengths), dtype=np.uint64)
        self.codes[used] = starts >> (self.bits - self.lengths[used].astype(np.int64))
        self.table = np.zeros(1 << self.bits, dtype=np.uint32)
        entries = np.repeat((used << _LENGTH_BITS | self.lengths[used]).astype(np.uint32), shares)
        self.table[: len(entries)] = entries

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream as 64-bit words, and the bit offset of every block."""
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        out = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, dtype=np.uint64)
        if len(ids):
            codes, word = self.codes[ids], starts >> 6
            room = 64 - (starts & 63) - sizes
            fits = room >= 0
            here = np.where(fits, codes << np.maximum(room, 0).astype(np.uint64),
                            codes >> np.maximum(-room, 0).astype(np.uint64))
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] = np.bitwise_or.reduceat(here, first)
            over = np.flatnonzero(~fits)  # codes that run on into the next word
            out[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return out.astype("<u8").tobytes(), starts[::BLOCK]

    def decode(self, stream: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a stream."""
        words = np.concatenate((np.frombuffer(stream, dtype="<u8"), np.zeros(2, dtype=np.uint64)))
        at, last = np.array(offsets, dtype=np.int64), len(words) - 2
        out = np.empty((min(BLOCK, count), len(at)), dtype=np.uint32)
        shift = np.uint64(64 - self.bits)
        for row in out:
            # Past its end, the last block reads on without harm; what it reads is cut off below.
            word, bit = np.minimum(at >> 6, last), (at & 63).astype(np.uint64)
            seen = words[word] << bit | (words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - bit)
            entry = self.table[seen >> shift]
            row[:] = entry >> _LENGTH_BITS
            at += entry & ((1 << _LENGTH_BITS) - 1)
        return out.T.reshape(-1)[:count]
