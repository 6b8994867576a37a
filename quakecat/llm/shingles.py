"""Word shingles of whole texts as sets of 64-bit hashes, and their minima under many hash functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quakecat.llm.words import split_words

#: Shingles hashed at a time when taking minima: the working array stays inside the processor's cache.
_AT_ONCE = 512


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct `size`-word shingles, as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer words
    than `size` is one shingle; one without words, or a null one, has none.
    """
    for found in split_words(pc.ascii_lower(texts)):
        own = np.fromiter(map(xxh3_64_intdigest, found.words), np.uint64, len(found.words))
        hashes = own[found.codes]
        for start, end in zip(found.ends, found.ends[1:], strict=False):
            width = min(size, end - start)
            mixed = np.full(end - start - width + 1 if width else 0, width, np.uint64)
            for k in range(start, start + width):
                mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            yield np.unique(mixed)


class MinHasher:
    """Minima of a set under `bands * rows` universal hash functions x -> a * x + b modulo 2^64."""

    def __init__(self, bands: int, rows: int, seed: int = 20_011):
        draw = np.random.default_rng(seed)
        self.bands, self.rows, n = bands, rows, bands * rows
        self._a = draw.integers(0, 2**63, n, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self._b = draw.integers(0, 2**63, n, dtype=np.uint64)[:, None]

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self._a), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(hashes), _AT_ONCE):
            product = self._a * hashes[None, at : at + _AT_ONCE]
            product += self._b
            np.minimum(lowest, product.min(axis=1), out=lowest)
        return lowest

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One 64-bit key per band: equal keys mean that all minima of the band agree."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for column in minima.reshape(self.bands, self.rows).T:
            keys = (keys ^ column) * np.uint64(0xD6E8FEB86659FD93)
            keys ^= keys >> np.uint64(32)
        return keys
