"""Nested nets over a block of unit vectors, and the links between two blocks found by walking both.

A block's tree has levels of halving radius. Every node is one of the block's vectors and covers the
vectors below it; its measured covering radius bounds how far they lie from it. Two nodes further apart
than the link distance plus both radii hold no link, and two nodes closer than the link distance less
both radii link all their vectors with each other. Only the pairs in between go down a level.
"""

from __future__ import annotations

import numpy as np

#: Radii of the levels, halving; vectors of length one are at most 2 apart.
RADII = (0.8, 0.4, 0.2)
#: Single-precision distances may be off by this much; closer decisions are made in double precision.
SLACK = 1e-4
_TILE = 1024
_PAIRS_AT_ONCE = 200_000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _net(units: np.ndarray, radius: float) -> np.ndarray:
    """For each row the row that covers it: centres are over `radius` apart, others within it of theirs."""
    owner = np.full(len(units), -1, np.int64)
    for start in range(0, len(units), _TILE):
        rows = units[start : start + _TILE]
        own = owner[start : start + len(rows)]
        centres = np.flatnonzero(owner[:start] == np.arange(start))
        least = 1 - radius * radius / 2
        if len(centres):
            near = rows @ units[centres].T
            best = near.argmax(axis=1)
            covered = near[np.arange(len(rows)), best] >= least
            own[covered] = centres[best[covered]]
        near = rows @ rows.T >= least
        for i in np.flatnonzero(own < 0):
            if own[i] < 0:
                own[near[i] & (own < 0)] = start + i
    return owner


class CoverTree:
    """Levels of nodes over unit vectors; the last level has every vector as a node of its own."""

    def __init__(self, units: np.ndarray):
        self.units, n = units, len(units)
        single, rows = units.astype(np.float32), np.arange(n)
        #: Per level: the vector at each node, its covering radius, its size, and its slice of children.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        nodes, below = [rows], []
        for radius in reversed(RADII):
            owner = _net(single[nodes[0]], radius)
            centres, parent = np.unique(owner, return_inverse=True)
            if len(centres) > 0.9 * len(nodes[0]):
                continue  # a level that joins next to nothing costs more than it saves
            below.insert(0, parent)
            nodes.insert(0, nodes[0][centres])
        # Put each level in the order of its parents, so that a node's children are one slice.
        order = np.arange(len(nodes[0]))
        sizes_below: list[np.ndarray] = []
        placed = [nodes[0][order]]
        for parent, own in zip(below, nodes[1:], strict=True):
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            order = np.argsort(rank[parent], kind="stable")
            sizes_below.append(np.bincount(rank[parent], minlength=len(rank)))
            placed.append(own[order])
        self.rows = placed[-1]
        leaves = np.ones(n, np.int64)
        spans = [np.arange(n + 1)]
        for sizes in reversed(sizes_below):
            ends = np.concatenate([[0], np.cumsum(sizes)])
            spans.insert(0, spans[0][ends])
        for k, at in enumerate(placed):
            ends = spans[k]
            if k == len(placed) - 1:
                radius, count, children = np.zeros(n), leaves, np.arange(n + 1)
            else:
                count = np.diff(ends)
                owner = np.repeat(np.arange(len(at)), count)
                apart = 1 - np.einsum("ij,ij->i", single[self.rows], single[at[owner]])
                radius = np.sqrt(np.maximum(2 * np.maximum.reduceat(apart, ends[:-1]), 0)) + SLACK * 10
                radius[count == 1] = 0
                children = np.concatenate([[0], np.cumsum(sizes_below[k])])
            self.levels.append((at, radius, ends, children))
        self.single = single


class Links:
    """Link counts of two blocks' vectors, and the sets that links join, as smallest members."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.degree = ids, np.zeros(len(ids), np.int64)
        self.root = np.arange(len(ids))

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Unite the sets of a[i] and b[i] for every i."""
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            low, high = np.minimum(ra[apart], rb[apart]), np.maximum(ra[apart], rb[apart])
            np.minimum.at(self.root, high, low)
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[i], start[i] + 1, ... for `size[i]` numbers each, one range after another."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def link_blocks(a: CoverTree, b: CoverTree | None, ids: np.ndarray, cosine: float) -> Links:
    """All links of at least `cosine` between two blocks, or inside one when `b` is None.

    `ids` number the vectors of `a` and then those of `b`.
    """
    inside, b = b is None, b or a
    offset, reach, links = 0 if inside else len(a.units), np.sqrt(2 - 2 * cosine), Links(ids)

    def descend(level_a: int, level_b: int, i: np.ndarray, j: np.ndarray, dot: np.ndarray) -> None:
        (at_a, rad_a, end_a, kids_a), (at_b, rad_b, end_b, kids_b) = a.levels[level_a], b.levels[level_b]
        apart = np.sqrt(np.maximum(2 - 2 * dot, 0))
        radii = rad_a[i] + rad_b[j]
        open_ = apart <= reach + radii + SLACK * 10
        i, j, dot, apart, radii = (x[open_] for x in (i, j, dot, apart, radii))
        leaf = (level_a == len(a.levels) - 1) and (level_b == len(b.levels) - 1)
        if leaf:
            close = np.abs(dot - cosine) < SLACK
            whole = dot >= cosine
            x, y = at_a[i[close]], at_b[j[close]]
            whole[close] = np.einsum("ij,ij->i", a.units[x], b.units[y]) >= cosine
        else:
            whole = apart + radii <= reach - SLACK * 10
        if whole.any():
            link_all(end_a, end_b, i[whole], j[whole])
        if leaf or whole.all():
            return
        i, j = i[~whole], j[~whole]
        # The side with the larger radius is opened; a block's own nodes are opened on both sides in turn.
        if level_b == len(b.levels) - 1 or level_a < len(a.levels) - 1 and level_a <= level_b:
            sizes = kids_a[i + 1] - kids_a[i]
            step, next_a, next_b = 0, level_a + 1, level_b
        else:
            sizes = kids_b[j + 1] - kids_b[j]
            step, next_a, next_b = 1, level_a, level_b + 1
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(_PAIRS_AT_ONCE, sizes.sum() + _PAIRS_AT_ONCE, _PAIRS_AT_ONCE))
        start = 0
        for cut in np.unique(np.minimum(cuts + 1, len(i))):
            s, m, n = sizes[start:cut], i[start:cut], j[start:cut]
            start = cut
            m, n = (_ranges(kids_a[m], s), np.repeat(n, s)) if step == 0 else (np.repeat(m, s), _ranges(kids_b[n], s))
            x, y = a.levels[next_a][0][m], b.levels[next_b][0][n]
            descend(next_a, next_b, m, n, np.einsum("ij,ij->i", a.single[x], b.single[y]))

    def link_all(end_a: np.ndarray, end_b: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
        """Every vector under node i[k] is linked with every one under node j[k]."""
        size_a, size_b = end_a[i + 1] - end_a[i], end_b[j + 1] - end_b[j]
        for ends, nodes, tree, shift, others in ((end_a, i, a, 0, size_b), (end_b, j, b, offset, size_a)):
            gained = np.bincount(nodes, others, len(ends) - 1).astype(np.int64)
            touched = np.flatnonzero(gained)
            sizes = ends[touched + 1] - ends[touched]
            members = tree.rows[_ranges(ends[touched], sizes)] + shift
            if nodes is i or not inside:
                # Inside a block each two vectors meet in both orders, and the first one counts.
                links.degree[members] += np.repeat(gained[touched], sizes)
            links.join(members, np.repeat(tree.rows[ends[touched]] + shift, sizes))
        links.join(a.rows[end_a[i]], b.rows[end_b[j]] + offset)

    at_a, at_b = a.levels[0][0], b.levels[0][0]
    rad_a, rad_b = a.levels[0][1], b.levels[0][1]
    for s in range(0, len(at_a), _TILE):
        for t in range(0, len(at_b), _TILE * 4):
            dots = a.single[at_a[s : s + _TILE]] @ b.single[at_b[t : t + _TILE * 4]].T
            # dot >= 1 - (reach + radii)^2 / 2, the same bound as in descend()
            radii = rad_a[s : s + _TILE, None].astype(np.float32) + rad_b[None, t : t + _TILE * 4].astype(np.float32)
            if radii.any():
                radii += np.float32(reach + SLACK * 20)
                i, j = np.nonzero(dots >= 1 - radii * radii / 2)
            else:
                i, j = np.nonzero(dots >= np.float32(cosine - SLACK * 2))
            if len(i):
                descend(0, 0, i + s, j + t, dots[i, j])
    if inside:
        links.degree -= 1  # a vector isn't its own link
    return links
