"""Encoding texts to the pieces of a SentencePiece model and back, in one pass with a bounded window.

The encoder walks over a text once, like the Viterbi algorithm. For every position it keeps the piece that
ends there on the surviving path, with a pointer back to where that piece starts. Pieces have a
longest length, so only that many positions can still be extended; as soon as all their paths run
through one boundary, the ids before it are final and leave the window.

For a model trained by merging pairs, a path survives when merging would produce each of its neighbouring
pieces as they are. One path per position does, and it holds the ids the merges give for the text so far.

New words take this walk side by side (see piece_walk), and stretches too long for that take it alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.llm.piece_walk import PieceWalk
from quakecat.llm.words import WordMemory, joined_values, split_words, text_portions

_SPACE = "▁"
#: White space before a word belongs to it.
_SPACED_WORDS = re.compile(" +[^ ]*")
#: Characters of a word that are walked over side by side with others, and of all words in one batch.
_PART, _AT_ONCE = 512, 1 << 16


class PieceEncoder:
    """Ids of texts under a SentencePiece model of type BPE.

    Words between which no piece can reach are encoded once and remembered: `max_words` at most, and no long ones.
    """

    def __init__(self, path: str, max_words: int = 100_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in range(size)]
        self._score = {model.id_to_piece(i): model.get_score(i) for i in range(size) if not special[i]}
        self._id = {model.id_to_piece(i): i for i in range(size) if not special[i]}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._longest = max(map(len, self._id))
        #: Neighbouring characters inside some piece; between any others every path has a boundary.
        self._inside = {p[k : k + 2] for p in self._id for k in range(len(p) - 1)}
        if any(_SPACE in p.lstrip(_SPACE) for p in self._id) or len(set(self._bytes)) < 256:
            raise ValueError(f"{path}: pieces have to end before white space, with a piece for each byte")
        self._words = WordMemory(self._encode_words, max_words)
        self._edges = lru_cache(2 * size)(self._edge_parts)
        self._stays_apart = lru_cache(100_000)(self._never_joined)
        self._walk = PieceWalk(self._id, self._score, self._edge_parts, self._bytes)
        if model.encode(" a  b") != np.frombuffer(self.encode(" a  b"), "<u4").tolist():
            raise ValueError(f"{path}: its normalisation isn't plain text with one space before it")

    def _edge_parts(self, piece: str) -> tuple[bool, list[tuple[str, float]], list[tuple[str, float]]]:
        """How merging builds `piece` from characters: whether it does, and what stands at its left and its right end.

        Neighbours join by best score, and then leftmost first. Each part has the lowest score of the merges that it
        waits for until a longer one takes its place: that is how long others have time to join it.
        """
        parts, left, right = list(piece), [], []
        since = [np.inf, np.inf]
        while len(parts) > 1:
            score, k = max((self._score.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -np.inf:
                break
            k = -k
            since = [min(s, score) for s in since]
            if k == 0:
                left.append((parts[0], since[0]))
                since[0] = np.inf
            if k == len(parts) - 2:
                right.append((parts[-1], since[1]))
                since[1] = np.inf
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        last = -np.inf  # the ends stay as they are
        return len(parts) == 1, [*left, (parts[0], last)], [*right, (parts[-1], last)]

    def _never_joined(self, a: str, b: str) -> bool:
        """Whether merging the characters of a + b gives the pieces a and b: nothing ever joins across their boundary."""
        (whole_a, _, ends), (whole_b, starts, _) = self._edges(a), self._edges(b)
        if not whole_a or not whole_b:
            return False
        i = j = 0
        while True:
            (end, until_a), (start, until_b) = ends[i], starts[j]
            across = self._score.get(end + start, -np.inf)
            if across > until_a and across >= until_b:
                return False
            if until_a == until_b == -np.inf:
                return True
            if until_a >= until_b:
                i += 1
            else:
                j += 1

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of `text` (with spaces as the model writes them), each as soon as it is final."""
        path: dict[int, tuple[int, str]] = {0: (0, "")}  # position: start and text of the piece that ends there
        done, known, edges, stays_apart = 0, self._id, self._edges, self._stays_apart
        for end in range(1, len(text) + 1):
            for start in range(max(done, end - self._longest), end):
                piece = text[start:end]
                if piece not in known and end - start > 1:
                    continue
                if (start == 0 and edges(piece)[0]) or (start and stays_apart(path[start][1], piece)):
                    path[end] = (start, piece)
                    break
            if end < len(text) and end - done < 4 * self._longest:
                continue
            # Positions within a piece's reach can still be extended. Follow the furthest path back until
            # all of them stand on one boundary; at the end of the text only the last path counts.
            alive = {end} if end == len(text) else set(range(max(done, end - self._longest + 1), end + 1))
            while len(alive) > 1:
                alive.add(path[furthest := max(alive)][0])
                alive.remove(furthest)
            boundary = at = alive.pop()
            final = []
            while at > done:
                at, piece = path[at]
                final.append(piece)
            yield from reversed(final)
            path = {p: x for p, x in path.items() if p >= boundary}
            done = boundary

    def _encode_segment(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.stream(text):
            ids += [self._id[piece]] if piece in self._id else [self._bytes[b] for b in piece.encode("utf-8", "replace")]
        return np.array(ids, "<u4").tobytes()

    def _parts(self, text: str) -> Iterator[str]:
        """`text` in parts of `_PART` characters and a few more, cut only where no piece can reach across."""
        start = 0
        for k in range(1, len(text)):
            if k - start >= _PART and text[k - 1 : k + 1] not in self._inside:
                yield text[start:k]
                start = k
        yield text[start:]

    def _side_by_side(self, texts: list[str]) -> list[bytes]:
        batch = np.cumsum([len(t) for t in texts]) // _AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(texts)]
        return [ids for a, b in zip(cuts, cuts[1:], strict=False) for ids in self._walk.encode(texts[a:b])]

    def _encode_long(self, text: str) -> bytes:
        """As _encode_words() for one text. Only parts that can't be cut for long are walked over alone."""
        parts = list(self._parts(text))
        short = iter(self._side_by_side([p for p in parts if len(p) <= 2 * _PART]))
        return b"".join(next(short) if len(p) <= 2 * _PART else self._encode_segment(p) for p in parts)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        texts = [_SPACE + w if w[:1] != " " else w.replace(" ", _SPACE) for w in words]
        short = iter(self._side_by_side([t for t in texts if len(t) <= _PART]))
        return [next(short) if len(t) <= _PART else self._encode_long(t) for t in texts]

    def _split(self, text: str) -> list[str]:
        """The words of a text that isn't empty; those after more than one space, or none, keep their spaces."""
        text = text.replace(_SPACE, " ")  # the model can't tell the two apart
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [w if w.startswith("  ") or w == " " else w[1:] for w in _SPACED_WORDS.findall(" " + text)]
        return text.split(" ")

    def _join(self, texts: list[list[str]]) -> Iterator[bytes]:
        different = list(dict.fromkeys(chain.from_iterable(texts)))
        ids = dict(zip(different, self._words.of(different), strict=True))
        return (b"".join(map(ids.__getitem__, words)) for words in texts)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers; none for a null or empty text."""
        return next(self._join([self._split(text)])) if text else b""

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """encode() of each text; every distinct word of texts without runs of spaces is looked up once."""
        spaced = pc.fill_null(pc.match_substring_regex(texts, f"^ |  | $|{_SPACE}"), False).to_numpy(zero_copy_only=False)
        plain, row = pc.if_else(pa.array(spaced), pa.scalar("", pa.string()), texts), 0
        portions = text_portions(iter([texts.filter(pa.array(spaced))]), at_once=1 << 20)
        others = (ids for part in portions for ids in self._join([self._split(t) for t in part.to_pylist()]))
        for found in split_words(plain, lambda t: pc.split_pattern(t, " "), keep_empty=True):
            ids = self._words.of([w or " " for w in found.words])
            if "" in found.words:  # the place of a text with runs of spaces, which is encoded apart
                ids[found.words.index("")] = b""
            for whole in joined_values(found, ids):
                yield next(others) if spaced[row] else whole
                row += 1


@lru_cache(4)
def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder for the model at `path`, kept between tasks so that its words stay known."""
    return PieceEncoder(path)


@lru_cache(4)
def piece_texts(path: str) -> list[bytes]:
    """What each id of the model at `path` stands for, which is all that decoding needs."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def text(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:5], 16)])
        return b"" if model.is_control(i) else model.id_to_piece(i).replace(_SPACE, " ").encode()

    return [text(i) for i in range(model.get_piece_size())]


def decode_ids(ids: np.ndarray, texts: list[bytes]) -> str:
    """The text of ids; bytes that aren't UTF-8 become replacement characters."""
    text = b"".join(map(texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if text[:1] == " " else text


def encode_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`docs` without its text, and with the array of piece ids in the column `ids` in place of any of that name.

    A null or empty text has no ids. Repeated rows stay repeated. Only texts go to Python workers.
    """

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(model)
        for batch in text_portions(batches, at_once=1 << 20):
            found = list(encoder.encode_all(batch))
            ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))

    kept = [c for c in docs.columns if c not in (text, ids)]
    return docs.select(*kept, F.arrow_udf(encoded, "array<int>")(F.col(text).cast("string")).alias(ids))


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """`encoded` without its ids, and with their text in the column `text` in place of any of that name.

    Null or empty ids give an empty text.
    """

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = piece_texts(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                flat, ends = part.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *(len(x) if x.is_valid else 0 for x in part)])
                yield pa.array([decode_ids(flat[s:e], texts) for s, e in zip(ends, ends[1:], strict=False)], pa.string())
            pa.default_memory_pool().release_unused()

    kept = [c for c in encoded.columns if c not in (text, ids)]
    return encoded.select(*kept, F.arrow_udf(decoded, "string")(F.col(ids)).alias(text))
