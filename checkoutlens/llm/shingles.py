"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import re
from functools import cache

import numpy as np

# Bytes hashed at once, which bounds the memory for a long text.
PART = 1 << 18
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_MIX, _STEP = np.uint64(0xFF51AFD7ED558CCD), 0x9E3779B97F4A7C15


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A value per byte (0 for white space), and the powers of an odd number and of its inverse."""
    size = 2 * PART
    values = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    values[[32, *range(9, 14)]] = 0
    odd = _STEP | 1
    powers = [np.cumprod(np.full(size, x, np.uint64), dtype=np.uint64) for x in (odd, pow(odd, -1, 1 << 64))]
    return values, powers[0], powers[1]


def _hashed(part: bytes) -> np.ndarray:
    data = np.frombuffer(part, np.uint8)
    values, powers, inverse = _tables()
    each = values[data]
    word = each != 0
    starts = np.flatnonzero(word & np.concatenate(([True], ~word[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    return _mixed(np.add.reduceat(each * powers[: len(data)], starts) * inverse[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash per word of a text; words are runs without ASCII white space."""
    found, at = [], 0
    while at < len(text):
        cut = _SPACE.search(text, at + PART)
        end = cut.start() if cut and len(text) > at + PART else len(text)
        if end - at > 2 * PART:
            # A single word longer than a part: its own hash is built from its pieces.
            words = text[at:end].split()
            found.append(np.array([hash_long(w) for w in words], np.uint64))
        else:
            found.append(_hashed(text[at:end]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def hash_long(word: bytes) -> int:
    """The hash of a word of any length; that of a short one is as in ``word_hashes``."""
    if len(word) <= PART:
        return int(_hashed(word)[0])
    pieces = np.concatenate([_hashed(word[i : i + PART]) for i in range(0, len(word), PART)])
    return int(_mixed(_joined(pieces)[None])[0])


def _joined(hashes: np.ndarray) -> np.uint64:
    return np.add.reduce(hashes * _tables()[1][: len(hashes)])


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct hashes, sorted, of all runs of ``words`` words.  A text with
    fewer words has its whole sequence as one shingle; one without any, none."""
    h = word_hashes(text)
    if not len(h):
        return h
    if len(h) < words:
        return _mixed(_joined(h)[None] + np.uint64(len(h)))
    powers = _tables()[1]
    return np.unique(_mixed(sum(h[i : len(h) - words + 1 + i] * powers[i] for i in range(words))))
