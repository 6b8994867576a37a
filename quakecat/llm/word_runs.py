"""Words of texts as byte runs, found for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A-Z become a-z; other bytes stay.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that belong to a word: digits, a-z, and every byte of a character beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


@dataclass
class ByteWords:
    """The words of some texts in a row: text t has words `ends[t]` to `ends[t + 1]`, word i is `words[codes[i]]`."""

    ends: np.ndarray
    codes: np.ndarray
    words: pa.LargeBinaryArray


def letter_words(texts: pa.Array, at_once: int = 4 << 20) -> Iterator[ByteWords]:
    """Runs of letters and digits, A-Z in lower case, for about `at_once` bytes of texts at a time.

    ASCII signs, controls and white space part words; all other characters are letters. Null texts have
    no words. Every text lies whole in one portion.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    whole = texts.buffers()[2]
    portion = np.diff(bounds).cumsum() // at_once
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(texts)] if len(texts) else []
    for first, last in zip(cuts, cuts[1:], strict=False):
        start, size = int(bounds[first]), int(bounds[last] - bounds[first])
        data = _LOWER[np.frombuffer(whole, np.uint8, size, start)] if size else np.empty(0, np.uint8)
        inside = np.concatenate([_IN_WORD[data], [False]])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = bounds[first : last + 1] - start
        begins[edges] = inside[edges]  # the next text starts a word of its own
        kept = np.concatenate([[0], np.cumsum(inside)])  # word bytes before each byte
        starts = np.flatnonzero(begins)
        offsets = np.append(kept[starts], kept[-1])
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside[:-1]])]
        ).dictionary_encode()
        yield ByteWords(np.searchsorted(starts, edges), words.indices.to_numpy(), words.dictionary)
        pa.default_memory_pool().release_unused()
