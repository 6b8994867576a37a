"""Encoding whole texts with a tokenizer that drops white space, one distinct word at a time.

A text's ids are the ids of its words in a row, so each worker encodes a word once and remembers the
result. Natural text repeats words so often that most of the work becomes dictionary lookups.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quakecat.llm.words import WordTable, joined_values, split_words

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Latin letters, then ASCII punctuation: the tokenizer always splits between the two.
_LETTERS_THEN_SIGNS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!-/:-@\[-`{-~]*)$"
#: Each of those letters in lower case.
_LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÿ"


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes.

    `path` names a `tokenizers` JSON file. The tokenizer has to drop white space and never join what
    white space separates; others are refused. At most `max_words` words are remembered at a time.
    """

    def __init__(self, path: str, max_words: int = 150_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._letters = WordTable(self._encode_letters, max_words)
        self._others = WordTable(lambda words: self._encode_all(words.to_pylist()), max_words)
        vocabulary = self._tokenizer.get_vocab()
        self._closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._closes_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        apart = self._encode_all(["one", "two,"]).to_pylist()
        if self._encode_all(["one\n  two,"]).to_pylist() != [b"".join(apart)]:
            raise ValueError(f"{path}: its ids depend on the white space between words")
        # Words of small letters need no normalizing and no search for signs, which take a third of the time.
        self._plain = Tokenizer(self._tokenizer.model)
        self._plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        samples = [*_LETTERS, _LETTERS, _LETTERS[::-1], "one two"]
        if not self._encode_all(samples).equals(self._encode_all(samples, self._plain)):
            self._plain = self._tokenizer

    def _encode_all(self, texts: list[str], tokenizer: Tokenizer | None = None) -> pa.Array:
        found = (tokenizer or self._tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([np.array(x.ids, dtype="<u4").tobytes() for x in found], pa.binary())

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        """As _encode_all() for words of small letters alone, hundreds to a text: an id that closes a word ends each."""
        given = words.to_numpy(zero_copy_only=False).tolist()
        lines = [" ".join(given[k : k + 256]) for k in range(0, len(given), 256)]
        data = b"".join(self._encode_all(lines, self._plain).to_pylist())
        ends = np.flatnonzero(self._closes_word[np.frombuffer(data, "<u4")]) + 1
        if len(ends) != len(given):
            return self._encode_all(given, self._plain)  # this vocabulary doesn't mark where words end
        offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(given), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words share their letters and the signs behind them with many others, so each is encoded once."""
        split = pc.extract_regex(words, _LETTERS_THEN_SIGNS)
        letters = pc.utf8_lower(pc.struct_field(split, "letters")).dictionary_encode()
        others = pc.coalesce(pc.struct_field(split, "signs"), words).dictionary_encode()
        first = pc.fill_null(self._letters.of(letters.dictionary).take(letters.indices), b"")
        then = self._others.of(others.dictionary).take(others.indices)
        return pc.binary_join_element_wise(first, then, b"")

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        for found in split_words(texts):
            yield from joined_values(found, self._encode_words(pa.array(found.words, pa.string())))


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for `path`, kept between tasks so that its words stay known."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
