"""Sets of word shingles as arrays of 64-bit hashes, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_RANDOM = np.random.default_rng(20)
_ODD = lambda size: _RANDOM.integers(0, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
#: A random number per byte, the same for A-Z as for a-z.
_BYTE = _ODD(256)
_BYTE[65:91] = _BYTE[97:123]
_BASE = int(_ODD(1)[0])
_INVERSE = pow(_BASE, -1, 2**64)
#: Texts are hashed together up to this many bytes.
CHUNK_BYTES = 1 << 20


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers in which every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


@lru_cache(2)
def _long_powers(base: int, bits: int) -> np.ndarray:
    return _powers(base, 1 << bits)


def word_hashes(data: bytes, is_blank: np.ndarray = _IS_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word; ``data`` begins and ends with a blank.

    ``is_blank`` says for each byte value whether it lies between words. With the
    running total of byte * base ** position, a word is the difference of two
    totals divided by the power at its start.
    """
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(is_blank[codes]))
    starts, ends = edges[::2], edges[1::2]
    bits = len(codes).bit_length()
    totals = np.cumsum(_BYTE[codes] * _long_powers(_BASE, bits)[: len(codes)], dtype=np.uint64)
    return starts + 1, ends + 1, scramble((totals[ends] - totals[starts]) * _long_powers(_INVERSE, bits)[starts])


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words.

    A-Z count as a-z. A text with fewer words is one shingle; one without words
    has none.
    """
    factors = [np.uint64(f) for f in _powers(0x9E3779B97F4A7C15, words + 1)[1:]]
    chunk: list[bytes] = []
    size = 0
    for k, text in enumerate(texts):
        chunk.append((text or "").encode("utf-8", "replace"))
        size += len(chunk[-1])
        if size < CHUNK_BYTES and k < len(texts) - 1:
            continue
        starts, _, hashes = word_hashes(b" " + b" ".join(chunk) + b" ")
        limits = np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in chunk]]))
        n = max(len(hashes) - words + 1, 0)
        joined = scramble(sum((hashes[j : j + n] * factors[j] for j in range(words)), np.zeros(n, np.uint64)))
        for first, last in zip(limits[:-1].tolist(), limits[1:].tolist()):
            if last - first >= words:
                yield np.unique(joined[first : last - words + 1])
            else:
                few = sum((hashes[first + j : first + j + 1] * factors[j] for j in range(last - first)), np.zeros(int(last > first), np.uint64))
                yield scramble(few + np.uint64(last - first))
        chunk, size = [], 0
