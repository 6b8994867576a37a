"""The encoder's walk over texts, taken for many short texts side by side.

All texts of a batch stand in a row. First every piece that occurs in them is found. Then the walk goes from the
first character of each text to its last, one position of all texts at a time, and keeps for every position the piece
that ends there on the surviving path and where it starts. Between neighbours that no found piece spans, paths always
have a boundary, so the walk starts afresh there, and the longest such stretch bounds its steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: What stands at one end of a piece while it is built, and the lowest score of the merges that each part waits for.
Parts = list[tuple[str, float]]


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.int64) << 32) | second


class PairTable:
    """A number for each of some pairs of numbers, looked up for whole arrays; `missing` for any other pair."""

    def __init__(self, pairs: dict[tuple[int, int], float], dtype: type, missing: float):
        first, second = np.array(list(pairs), np.int64).reshape(-1, 2).T
        keys, values = _keys(first, second), np.array(list(pairs.values()), dtype)
        self._bits = (4 * len(keys) + 4).bit_length()
        self._pairs = np.full(1 << self._bits, -1, np.int64)
        self._values = np.full(1 << self._bits, missing, dtype)
        slots = _slots(keys, self._bits)
        while len(keys):
            free = self._pairs[slots] < 0
            self._pairs[slots[free]] = keys[free]  # one of those that want the same slot gets it
            placed = self._pairs[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], self._next(slots[~placed])

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self._bits) - 1)

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = _keys(first, second)
        slots = _slots(keys, self._bits)
        pairs, found = self._pairs[slots], self._values[slots]
        others = np.flatnonzero((pairs != keys) & (pairs >= 0))
        while len(others):
            slots[others] = at = self._next(slots[others])
            found[others] = self._values[at]
            others = others[(self._pairs[at] != keys[others]) & (self._pairs[at] >= 0)]
        return found


class PieceWalk:
    """Ids of many texts under a model whose pieces have the given ids and scores.

    `edges` tells of a piece whether merging builds it from characters, and its parts at the left and right end.
    `bytes_from` has the ids of the 256 bytes, which stand for characters without a piece.
    """

    def __init__(
        self, ids: dict[str, int], scores: dict[str, float], edges: Callable[[str], tuple[bool, Parts, Parts]], bytes_from: list[int], known_bits: int = 19
    ):
        # Characters that occur in pieces but are none get numbers behind all ids.
        self._size = size = max(ids.values()) + 1
        number = ids | {c: size + k for k, c in enumerate(sorted(set("".join(ids)) - ids.keys()))}
        self._bytes = np.array(bytes_from, np.uint32)
        merges = {(number[p[:k]], number[p[k:]]): scores[p] for p in ids for k in range(1, len(p)) if p[:k] in number and p[k:] in number}
        self._merges = PairTable(merges, np.float64, -np.inf)

        node = {"": 0}
        for piece in number:
            for k in range(1, len(piece) + 1):
                node.setdefault(piece[:k], len(node))
        self._longer = PairTable({(node[p[:-1]], ord(p[-1])): n for p, n in node.items() if p}, np.int32, -1)
        self._piece_at = np.array([number.get(p, -1) for p in node], np.int32)

        self._whole = np.zeros(size + len(number) - len(ids), bool)
        self._left_at, self._right_at = (np.zeros(len(self._whole), np.int64) for _ in range(2))
        left: list[tuple[int, float]] = []
        right: list[tuple[int, float]] = []
        for piece, n in number.items():
            self._whole[n], starts, ends = edges(piece)
            self._left_at[n], self._right_at[n] = len(left), len(right)
            left += [(number[p], until) for p, until in starts]
            right += [(number[p], until) for p, until in ends]
        self._left, self._right = (np.array([p for p, _ in parts], np.int32) for parts in (left, right))
        self._left_until, self._right_until = (np.array([u for _, u in parts]) for parts in (left, right))

        # The pairs that came up last, each in the one slot that it may take.
        self._known_bits = known_bits
        self._known = np.full(1 << known_bits, -1, np.int64)
        self._known_apart = np.zeros(1 << known_bits, bool)

    def _never_joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of a + b gives the pieces a and b, for each pair."""
        apart = self._whole[a] & self._whole[b]
        left = np.flatnonzero(apart)
        i, j = self._right_at[a[left]], self._left_at[b[left]]
        while len(left):
            until_a, until_b = self._right_until[i], self._left_until[j]
            across = self._merges.find(self._right[i], self._left[j])
            joined = (across > until_a) & (across >= until_b)
            apart[left[joined]] = False
            going = ~joined & (np.maximum(until_a, until_b) > -np.inf)
            first = until_a >= until_b
            i, j, left = (i + first)[going], (j + ~first)[going], left[going]
        return apart

    def _stays_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = _keys(a, b)
        slots = _slots(keys, self._known_bits)
        apart = self._known_apart[slots]
        new = np.flatnonzero(self._known[slots] != keys)
        if len(new):
            apart[new] = found = self._never_joined(a[new], b[new])
            # Of pairs that want the same slot one stays, with its own answer.
            self._known[slots[new]] = keys[new]
            stored = self._known[slots[new]] == keys[new]
            self._known_apart[slots[new[stored]]] = found[stored]
        return apart

    def _occurrences(self, codes: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every piece in the texts; `stop` is where the text of each character ends."""
        start, node, length = np.arange(len(codes), dtype=np.int32), np.zeros(len(codes), np.int32), 0
        found = []
        while len(start):
            node = self._longer.find(node, codes[start + length])
            length += 1
            start, node = start[node >= 0], node[node >= 0]
            piece = self._piece_at[node]
            found.append((start[piece >= 0], start[piece >= 0] + length, piece[piece >= 0]))
            more = start + length < stop[start]
            start, node = start[more], node[more]
        starts, ends, pieces = (np.concatenate(x) for x in zip(*found, strict=True))
        return starts, ends, pieces

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, none of them empty, as little-endian unsigned 32-bit numbers."""
        if not texts:
            return []
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        lengths = np.array([len(t) for t in texts])
        stops, size = np.cumsum(lengths), len(codes)
        starts, ends, pieces = self._occurrences(codes, np.repeat(stops, lengths).astype(np.int32))

        spanned = np.cumsum(np.bincount(starts + 1, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[: size + 1] > 0
        fresh = np.maximum.accumulate(np.where(spanned[:size], 0, np.arange(size)))  # where each character's stretch starts

        # The piece that ends at each position on its path, and where it starts. Characters without a piece stand alone.
        last, back = np.full(size + 1, -1, np.int32), np.arange(-1, size)
        reached = np.zeros(size + 1, bool)
        opening = starts == fresh[starts]
        whole = opening & self._whole[pieces]
        last[ends[whole]], back[ends[whole]], reached[ends[whole]] = pieces[whole], starts[whole], True
        later = np.flatnonzero(~opening & ~reached[ends])
        steps = ends[later] - fresh[starts[later]]
        # The piece that starts first wins, so it is written last.
        order = later[np.lexsort((-starts[later], steps))]
        cuts = np.cumsum(np.bincount(steps)) if len(steps) else []
        for a, b in zip(cuts, cuts[1:], strict=False):
            start, end, piece = (x[order[a:b]] for x in (starts, ends, pieces))
            apart = self._stays_apart(last[start], piece)
            last[end[apart]], back[end[apart]] = piece[apart], start[apart]

        # From the end of each stretch back to its start, all at once.
        chosen = np.zeros(size + 1, bool)
        at = np.flatnonzero(~spanned)[1:]
        while len(at):
            chosen[at] = True
            at = back[at]
            at = at[spanned[at]]
        at = np.flatnonzero(chosen)
        return self._as_bytes(last[at], codes[at - 1], np.searchsorted(at, stops, "right"))

    def _as_bytes(self, pieces: np.ndarray, codes: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The ids of `pieces`, or of the bytes of their character where it has no id, cut before each of `ends`."""
        bare = np.flatnonzero((pieces < 0) | (pieces >= self._size))
        codes = np.where((codes[bare] >= 0xD800) & (codes[bare] < 0xE000), ord("?"), codes[bare])
        counts = np.ones(len(pieces), np.int64)
        counts[bare] += (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        ids = np.repeat(pieces, counts).astype("<u4")
        text = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        is_bare = np.zeros(len(pieces), bool)
        is_bare[bare] = True
        ids[np.repeat(is_bare, counts)] = self._bytes[np.frombuffer(text, np.uint8)]
        data, at = ids.tobytes(), (4 * np.concatenate([[0], np.cumsum(counts)])[ends]).tolist()
        return [data[a:b] for a, b in zip([0, *at], at, strict=False)]
