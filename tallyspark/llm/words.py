"""Words and shingles of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of ASCII letters and digits and of any characters outside
ASCII; ASCII letters are compared in lower case. Hashes depend on nothing but
the words, so every executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SPACE = 32
#: Maps every byte of a UTF-8 text to itself, to its lower case, or to a space between words.
WORD_BYTES = bytes(
    b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else SPACE for b in range(256)
)
#: Bytes of text that are turned into arrays together; a longer text goes alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """All words of a list of texts, in order."""

    hashes: np.ndarray
    text: np.ndarray  # index of the text that holds the word
    start: np.ndarray  # code points before the word in its text
    end: np.ndarray


def split_words(text: str | None) -> list[bytes]:
    """The words of one text as lower-cased UTF-8 bytes; none for null."""
    return (text or "").encode().translate(WORD_BYTES).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: Iterable[str | None], most: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts in UTF-8, null as empty, in lists of about ``most`` bytes."""
    part: list[bytes] = []
    size = 0
    for t in texts:
        b = t.encode() if t else b""
        if part and size + len(b) > most:
            yield part
            part, size = [], 0
        part.append(b)
        size += len(b)
    if part:
        yield part


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, b, np.uint64))]) for b in (_BASE, inverse)
        )
    return _powers


def hash_words(texts: list[bytes]) -> Words:
    """Hash every word of the UTF-8 texts without a Python step per word."""
    raw = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    data = np.frombuffer(raw.tobytes().translate(WORD_BYTES), np.uint8)
    inside = np.concatenate([[False], data != SPACE])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if len(edges) % 2:
        edges = np.append(edges, len(data))
    start, end = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * up[: len(data)], dtype=np.uint64)])
    hashes = mix((sums[end] - sums[start]) * down[start])
    first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    text = np.searchsorted(first, start, "right") - 1
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    base = chars[first[text]]
    return Words(hashes, text, chars[start] - base, chars[end] - base)


def shingles(words: Words, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, with their text and their first word.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    h, text = words.hashes, words.text
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(h) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += h[k : k + n] * weights[k]
    whole = np.flatnonzero(text[:n] == text[size - 1 : size - 1 + n]) if n else np.zeros(0, np.int64)
    counts = np.bincount(text, minlength=n_texts)
    firsts = np.concatenate([[0], np.cumsum(counts)])[:-1]
    short = np.flatnonzero((counts > 0) & (counts < size))
    values = [np.sum(h[firsts[i] : firsts[i] + counts[i]] * weights[: counts[i]], dtype=np.uint64) for i in short]
    at = np.concatenate([whole, firsts[short]]).astype(np.int64)
    order = np.argsort(at, kind="stable")
    return mix(np.concatenate([out[whole], np.array(values, np.uint64)])[order]), text[at[order]], at[order]
