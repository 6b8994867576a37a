"""Encoders against the libraries that define their ids, the length histogram and the packing."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quakecat.llm import packing, piece_codec, token_lengths
from quakecat.llm.word_tokens import WordEncoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    draw = random.Random(11)
    fixed = [
        "", " ", "a", " a", "a ", "a  b", "\n\t x\r\n", "Don't! (it's) we'll", "aaaa" * 200, "ab" * 300, " " * 150 + "b", "1234567890" * 9, "日本語", "🙂🙂 x",
        "<|endoftext|> x<s>", "é é", "a\x1cb\x85c", "İstanbul ΣΑΣ", "word***,&&& X_y",
    ]
    return fixed + ["".join(draw.choices("abcdethino n s,.AZ  \n-_/é0", k=draw.randint(1, 300))) for _ in range(300)]


def test_word_ids_are_the_tokenizers():
    library, texts = Tokenizer.from_file(WORDS), odd_texts()
    found = [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(WORDS, max_words=50).encode(pa.array([*texts, None]))]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts] + [[]]


def test_words_stay_known_after_a_text_with_more_than_are_remembered(monkeypatch):
    given, encode_all = [], WordEncoder._encode_all

    def counted(self, texts, *more):
        given.extend(w for t in texts for w in t.split())
        return encode_all(self, texts, *more)

    monkeypatch.setattr(WordEncoder, "_encode_all", counted)
    encoder = WordEncoder(WORDS, max_words=50)
    text = pa.array([" ".join(a + b for a in "abcdefgh" for b in "abcdefghij")])
    first = list(encoder.encode(text))
    given.clear()
    assert list(encoder.encode(text)) == first
    assert len(given) == 30


def test_piece_ids_are_the_models_and_decode_to_the_text(spark):
    library, texts = SentencePieceProcessor(model_file=PIECES), odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "doc_id long, text string, ids string")
    encoded = piece_codec.encode_pieces(docs, PIECES)
    found = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert found == {i: library.encode(t or "") for i, t in enumerate([*texts, None])}
    decoded = piece_codec.decode_pieces(encoded, PIECES)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {i: t or "" for i, t in enumerate([*texts, None])}


def test_new_words_take_the_walk_together(monkeypatch):
    library, codec, draw = SentencePieceProcessor(model_file=PIECES), piece_codec.PieceEncoder(PIECES, max_words=50), random.Random(3)
    alone = []
    monkeypatch.setattr(codec, "stream", lambda text, walk=codec.stream: alone.append(text) or walk(text))
    words = ["".join(draw.choices("abcdehinorstuABC.,-_/é日🙂", k=draw.randint(1, 40))) for _ in range(3000)]
    texts = [" ".join(words[:1500]), "  ".join(words[1500:]), "".join(words), "日本語の文章です。" * 300]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode_all(pa.array(texts))] == library.encode(texts)
    assert not alone
    # Every neighbour could join here, so this one can't be cut.
    assert np.frombuffer(codec.encode("a" * 3000), "<u4").tolist() == library.encode("a" * 3000)
    assert len(alone) == 1


def test_pieces_leave_the_window_before_the_text_ends():
    codec = piece_codec.piece_encoder(PIECES)
    read = 0

    class Text(str):
        def __getitem__(self, at):
            nonlocal read
            read = max(read, at.stop)
            return str.__getitem__(self, at)

    next(codec.stream(Text("thequickbrownfox" * 1000)))
    assert read < 200


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 7, 5000, 9000, 9000, 12]
    rows = {r["n_tokens"]: r for r in token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()}
    assert sorted(rows) == sorted(set(lengths))
    for limit, row in rows.items():
        assert row["n_docs"] == lengths.count(limit)
        assert row["docs_longer"] == sum(n > limit for n in lengths)
        assert row["tokens_longer"] == sum(n for n in lengths if n > limit)
        assert row["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert row["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
        assert row["tokens_total"] == sum(lengths)


def test_plan_uses_every_piece_once_with_little_padding():
    draw = np.random.default_rng(3)
    lengths, counts = np.unique(np.minimum(draw.lognormal(6, 1, 20_000).astype(int) + 1, 2048), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    used, sequences = dict.fromkeys(histogram, 0), 0
    for pattern, times in packing.packing_plan(histogram, 2048):
        assert sum(pattern) <= 2048
        sequences += times
        for n in pattern:
            used[n] += times
    assert used == histogram
    assert sum(n * k for n, k in histogram.items()) / (sequences * 2048) > 0.99


def test_every_id_of_every_document_lies_in_one_place(spark):
    texts = [None, "", "one", "two words", "long " * 5000, *odd_texts()]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, offset int")
    packed = packing.pack_pieces(packing.token_pieces(docs.limit(len(rows) + 5), WORDS, window=256), window=256).collect()
    library = Tokenizer.from_file(WORDS)
    for i, text in enumerate(texts):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r["start"], r["ids"]) for r in packed if r["doc_id"] == i)
        copies = 2 if i < 5 else 1
        assert np.frombuffer(b"".join(ids for _, ids in pieces[::copies]), "<u4").tolist() == expected
    filled = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256 and sorted(filled) == list(range(len(filled)))
    none = packing.token_pieces(docs.where("false"), WORDS)
    assert packing.pack_pieces(none).count() == 0
