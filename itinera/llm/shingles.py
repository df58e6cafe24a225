"""Sets of hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from itinera.llm.batches import pieces

MIX = np.uint64(0x9E3779B97F4A7C15)
PRIME = 2**31 - 1
BITS, LOW = np.uint64(31), np.uint64(PRIME)
BASES = (1_000_003_919, 1_731_642_103)  # of the two polynomials that make up a word's hash
BYTE_CODES = np.random.default_rng(11).integers(1, PRIME, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z
IS_BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

PIECE_BYTES = 1_000_000  # text hashed at once: working arrays take about 60 times as much

_powers: dict[int, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo the prime, kept for the next call."""
    known = _powers.get(base, np.ones(1, dtype=np.uint32))
    while len(known) < count:
        more = known[:count - len(known)] * np.uint64(pow(base, len(known), PRIME)) % LOW
        known = np.concatenate([known, more.astype(np.uint32)])
    _powers[base] = known
    return known[:count]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word ``data[start:end]``.

    A running sum of byte codes times powers of a base gives each word's
    polynomial as a difference of two sums.  It counts modulo a prime: modulo
    a power of two, long regular words would collide whatever the base.
    """
    codes = BYTE_CODES[data]
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for base in BASES:
        terms = codes * powers(base, len(data))
        np.add(terms & LOW, terms >> BITS, out=terms)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(terms, out=sums[1:])
        own = (sums[ends] - sums[starts]) % LOW * powers(pow(base, -1, PRIME), len(data) + 1)[starts] % LOW
        hashes = (hashes << BITS) | own
    return mixed(hashes)


def shingle_sets(texts: list[bytes], words: int = 2) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of so many ``words``, as signed integers.

    A text with fewer words is one shingle; one without words has none.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    limits = np.cumsum([0] + [len(t) + 1 for t in texts])
    edge = np.flatnonzero(np.diff(np.concatenate([[True], IS_BLANK[data]]).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    hashes = word_hashes(data, starts, ends)
    first = np.searchsorted(starts, limits)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        own = hashes[a:b]
        size = min(words, len(own))
        joined = np.full(max(len(own) - size + 1, 0) if size else 0, size, dtype=np.uint64)
        for i in range(size):
            joined = mixed(joined * MIX + own[i:len(own) - size + 1 + i])
        out.append(np.unique(joined.view(np.int64)))
    return out


def column_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Shingle set of each text of a column; a null text has none."""
    for a, b in pieces(texts, PIECE_BYTES):
        yield from shingle_sets([t or b"" for t in texts[a:b].cast(pa.binary()).to_pylist()], words)
