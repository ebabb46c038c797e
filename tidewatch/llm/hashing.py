"""Hashes of words and word shingles for whole texts, in numpy, inside Spark tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A-Z lower-cased.  Its hash is a polynomial in
an odd base modulo 2**64 over random byte values, mixed at the end, so all
words of a text are hashed with a few array operations.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_BREAK = _IS_SPACE.copy()
_IS_BREAK[[c for c in range(128) if not chr(c).isalnum()]] = True
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        size = max(size, 2 * len(_powers[0]), 4096)
        both = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = tuple(both)
    return _powers


def word_spans(text: str | None, plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes of a text, and the start and end offsets of its words.

    With ``plain``, ASCII punctuation separates words too.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)
    inside = np.concatenate(([False], ~(_IS_BREAK if plain else _IS_SPACE)[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return data, edges[0::2], edges[1::2]


def word_hashes(text: str | None, plain: bool = False) -> np.ndarray:
    """One 64-bit hash for each word of a text, in order."""
    data, starts, ends = word_spans(text, plain)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    powers, inverses = _powers_up_to(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct shingle hashes of a text.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    hashes = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        hashes = hashes * _STEP + words[k: k + len(hashes)]
    return np.unique(mix(hashes))
