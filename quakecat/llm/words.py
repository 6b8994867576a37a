"""Words of whole texts as numbers, so that work on a word is done once for all of its places."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """The words of some texts in a row: `words[codes[i]]` is word i, text t has ends[t] to ends[t + 1]."""

    ends: np.ndarray
    codes: np.ndarray
    words: list[str]


def split_words(
    texts: pa.Array, split: Callable[[pa.Array], pa.ListArray] = pc.ascii_split_whitespace, keep_empty: bool = False, at_once: int = 8 << 20
) -> Iterator[Words]:
    """Words between ASCII white space, or as `split` gives them, for about `at_once` bytes of texts at a time.

    Null texts have no words. Every text lies in exactly one portion, in order and whole.
    """
    texts = pc.fill_null(texts, "")
    portion = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // at_once
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(texts)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if start == end:
            continue
        lists = split(texts.slice(start, end - start))
        ends = lists.offsets.to_numpy().astype(np.int64)
        found = lists.flatten().dictionary_encode()
        codes, words = found.indices.to_numpy(zero_copy_only=False), found.dictionary.to_numpy(zero_copy_only=False).tolist()
        ends -= ends[0]
        if not keep_empty and "" in words:
            real = codes != words.index("")
            ends = np.concatenate([[0], np.cumsum(real)])[ends]
            codes = codes[real]
        yield Words(ends, codes, words)
        del lists, found, codes, words, ends
        pa.default_memory_pool().release_unused()


def text_portions(texts: Iterator[pa.Array], at_once: int = 8 << 20) -> Iterator[pa.Array]:
    """The texts of all batches in order, for about `at_once` bytes at a time.

    A worker that handles a batch of long texts in portions needs less memory, and what a portion took goes back to
    the system before the next one.
    """
    for batch in texts:
        size = pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
        cuts = [0, *(np.flatnonzero(np.diff(size // at_once)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


class WordMemory[T]:
    """What is known of words, for the `most` words that came up last in more than one portion of text.

    Most different words occur once. A word is first kept among the new ones, which make room soon, and
    stays for long only when it comes up again. Words of more than `longest` characters are never kept, so the
    memory has a bound in bytes too.
    """

    def __init__(self, learn: Callable[[list[str]], list[T]], most: int = 150_000, longest: int = 64):
        self._learn, self._most, self._longest = learn, most, longest
        self._old: dict[str, T] = {}
        self._new: dict[str, T] = {}

    def of(self, words: list[str]) -> list[T]:
        """The value of each of the different `words`; unknown ones are learned together."""
        old, new = self._old, self._new
        missing = set(words).difference(old)
        again = missing & new.keys()
        old.update({w: new.pop(w) for w in again})
        long: dict[str, T] = {}
        if unknown := list(missing - again):
            for word, value in zip(unknown, self._learn(unknown), strict=True):
                (new if len(word) <= self._longest else long)[word] = value
        values = [old[w] if w in old else new[w] if w in new else long[w] for w in words]
        if len(old) > self._most:
            self._old, self._new = {}, old
        elif len(new) > self._most:
            self._new = {}
        return values


class WordTable:
    """What is known of the `most` words that came up last, in two Arrow arrays instead of an object for each word.

    `learn` gives the values of an array of different words. Words of more than `longest` bytes are never kept, so
    the table has a bound in bytes too.
    """

    def __init__(self, learn: Callable[[pa.Array], pa.Array], most: int = 150_000, longest: int = 64):
        self._learn, self._most, self._longest = learn, most, longest
        self._words: pa.Array | None = None
        self._values: pa.Array | None = None

    def of(self, words: pa.Array) -> pa.Array:
        """The value of each of the different `words`; unknown ones are learned together."""
        if self._words is None:
            self._words, self._values = words.slice(0, 0), self._learn(words.slice(0, 0))
        at = pc.fill_null(pc.index_in(words, value_set=self._words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        unknown = at < 0
        at[unknown] = len(self._words) + np.arange(unknown.sum())
        new = words.filter(pa.array(unknown))
        known = pa.concat_arrays([self._words, new])
        values = pa.concat_arrays([self._values, self._learn(new)])
        rest = np.ones(len(known), bool)
        rest[at] = False
        short = pc.less_equal(pc.binary_length(words), self._longest).to_numpy(zero_copy_only=False)
        kept = pa.array(np.concatenate([at[short], np.flatnonzero(rest)])[: self._most])
        self._words, self._values = known.take(kept), values.take(kept)
        return values.take(pa.array(at))


def joined_values(found: Words, values: list[bytes] | pa.Array) -> Iterator[bytes]:
    """For each text the values of its words in a row; `values` has one for each of `found.words`."""
    values = values.cast(pa.large_binary()) if isinstance(values, pa.Array) else pa.array(values, pa.large_binary())
    sizes = pc.binary_length(values).to_numpy(zero_copy_only=False)[found.codes]
    at = np.concatenate([[0], np.cumsum(sizes)])[found.ends]
    whole = values.take(pa.array(found.codes))
    data = whole.buffers()[2]
    view = memoryview(data) if data is not None else memoryview(b"")
    for start, end in zip(at, at[1:], strict=False):
        yield bytes(view[start:end])
