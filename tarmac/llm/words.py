"""Hashes of words and shingles for whole batches of texts at once, in numpy.

A text's words are found on its UTF-8 bytes after lower-casing A-Z. Every word becomes a 64-bit hash, the
same in every process, and a run of words becomes a hash of its word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space and the control characters 9 to 13.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Everything in ASCII but letters and digits, for texts compared without punctuation.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

CHUNK_BYTES = 1 << 20
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(position of the first, texts as bytes) for groups of about `most` bytes; null texts are empty."""
    first, group, size = 0, [], 0
    for i, x in enumerate(texts.cast(pa.large_binary())):
        x = x.as_py() or b""
        if group and size + len(x) > most:
            yield first, group
            first, group, size = i, [], 0
        group.append(x)
        size += len(x) + 1
    if group:
        yield first, group


def word_hashes(group: list[bytes], ends_word: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words of a group of texts: hash, first byte, end byte (in its text), and per text the index of its first word, closed by the total."""
    data = np.frombuffer(b" ".join([*group, b""]).lower(), np.uint8)
    text_starts = np.cumsum([0, *(len(x) + 1 for x in group)])
    inside = ~ends_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, bounds
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _STEP | np.uint64(1)), dtype=np.uint64)
    hashes = mix(np.add.reduceat(_BYTE[data[inside]] * powers[place], firsts))
    shift = np.repeat(text_starts[:-1], np.diff(bounds))
    return hashes, starts - shift, ends - shift, bounds


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words; of all words as one run if there are fewer; none without words."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i : len(words) - width + 1 + i] * _PLACES[i]
    return mix(total)
