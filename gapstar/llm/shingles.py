"""Sets of word shingles, as hashes."""

from __future__ import annotations

import numpy as np

from gapstar.llm.hashing import StretchHasher, mix

_LOWER = np.arange(256, dtype="uint8")
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(texts: list[str], hasher: StretchHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and length in bytes of every word, text after text, and how many words each text has.

    Words are what stands between spaces, tabs and line breaks, with A-Z in lower case.
    """
    raw = [text.encode() for text in texts]
    codes = _LOWER[np.frombuffer(b" ".join([*raw, b""]), "uint8")]
    edges = np.diff(_SPACE[codes].view("int8"), prepend=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in raw)])
    counts = np.diff(np.searchsorted(starts, text_starts))
    return hasher(codes, starts, ends), ends - starts, counts


def shingle_sets(texts: list[str], width: int, hasher: StretchHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``width``-word shingles of each text, sorted, and how many each text has.

    A text with fewer words has its whole sequence as one shingle, a text without words has none.
    """
    words, _, counts = word_hashes(texts, hasher)
    first = np.cumsum(counts) - counts
    factors = mix(np.arange(1, width + 1, dtype="uint64")) | np.uint64(1)
    hashes = np.zeros(len(words), "uint64")
    for offset in range(min(width, len(words))):
        hashes[:len(words) - offset] += words[offset:] * factors[offset]
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    own = np.repeat(np.arange(len(texts)), shingles)
    at = np.arange(len(own)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[own]
    hashes = hashes[at]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        whole = words[first[i]:first[i] + counts[i]]
        hashes[np.searchsorted(own, i)] = (whole * factors[:len(whole)]).sum(dtype="uint64") + np.uint64(len(whole))
    hashes = mix(hashes)
    order = np.lexsort((hashes, own))
    hashes, own = hashes[order], own[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1]))[:len(hashes)]
    return hashes[new], np.bincount(own[new], minlength=len(texts))
