"""Word shingles of a text as sets of 64-bit hashes, computed with numpy.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased; all other characters count as they are.  White space is ASCII, so
words are found on the UTF-8 bytes.  A word's hash comes from prefix sums of a
polynomial over the bytes, so the cost per text is a few vector operations and
no loop over words.  Two different shingles of one text share a hash with a
probability of about 1 in 10^11 for a text of 20,000 words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: byte -> value in the polynomial; 0 marks ASCII white space (tab to carriage return, and space)
_EXACT = np.arange(1, 257, dtype=np.uint64)
_EXACT[[*range(9, 14), 32]] = 0
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]

EMPTY = np.empty(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, modulo 2^64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """The hash of each word, in order; ``fold_case`` takes A-Z as a-z."""
    if not text:
        return EMPTY
    values = (_FOLDED if fold_case else _EXACT)[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    edges = np.flatnonzero(np.diff((values != 0).astype(np.int8), prepend=0, append=0))
    if not len(edges):
        return EMPTY
    start, end = edges[::2], edges[1::2]
    up, down = _powers(1 << (len(values) - 1).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``words``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return EMPTY
    width = min(words, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : len(hashes) - width + 1 + i])
    out.sort()
    return out[np.concatenate(([True], out[1:] != out[:-1]))]
