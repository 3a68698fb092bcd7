"""Canonical Huffman codes of limited length, written and read for millions of ids at once in numpy."""

from __future__ import annotations

import numpy as np

LONGEST = 20
EVERY = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of an optimal prefix code of at most `longest` bits; 0 where the count is 0.

    Package-merge: pairs of the cheapest items of one level become items of the next; each time that an id is
    among the chosen items, its code grows by a bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.int64)
    level, singles = coins, []
    for _ in range(longest):
        both = np.concatenate([coins, level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)]) if singles else coins
        by_cost = np.argsort(both, kind="stable")
        singles.append(np.cumsum(by_cost < len(coins)))
        level = both[by_cost]
    chosen = 2 * len(coins) - 2
    for own in reversed(singles):
        if not chosen:
            break
        alone = own[chosen - 1]
        lengths[order[:alone]] += 1
        chosen = 2 * (chosen - alone)
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: counted up by length, then by id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    starts = np.cumsum(1 << (LONGEST - lengths[order])) - (1 << (LONGEST - lengths[order]))
    out = np.zeros(len(lengths), np.uint64)
    out[order] = starts >> (LONGEST - lengths[order])
    return out


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length by the next `LONGEST` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (LONGEST - lengths[order])
    ids, sizes = np.zeros(1 << LONGEST, np.uint32), np.ones(1 << LONGEST, np.int64)
    ids[: spans.sum()] = np.repeat(order, spans)
    sizes[: spans.sum()] = np.repeat(lengths[order], spans)
    return ids, sizes


def encode(ids: np.ndarray, code: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes end to end, and the bit at which every `EVERY`th id starts."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    size = lengths[ids]
    ends = np.cumsum(size)
    starts = ends - size
    bits = code[ids] << (64 - size - (starts & 31)).astype(np.uint64)  # a code touches two 32-bit words at most
    word = starts >> 5
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sums = np.add.reduceat(bits, first)
    out = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
    out[word[first]] += sums >> np.uint64(32)
    out[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes()[: int(ends[-1] + 7) >> 3], starts[::EVERY]


def decode(payload: bytes, marks: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """All ids of a block: from every mark on, one id at a time, at all marks together."""
    ids, sizes = table
    data = np.frombuffer(payload + bytes(EVERY * LONGEST // 8 + 8), np.uint8).astype(np.uint32)
    windows = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    at, out = marks.astype(np.int64), np.empty((min(EVERY, count), len(marks)), np.uint32)
    for step in range(len(out)):
        key = windows[at >> 3] >> (32 - LONGEST - (at & 7)).astype(np.uint32) & np.uint32((1 << LONGEST) - 1)
        out[step] = ids[key]
        at = at + sizes[key]
    return out.T.ravel()[:count]
