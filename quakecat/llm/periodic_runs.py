"""Passages that repeat themselves over and over: runs of words with a period.

A run with period q is a stretch in which words q apart are identical. Periods are searched octave by octave
(2^k to 2^(k+1) - 1). A document is cut into tiles for each octave, longer ones for longer periods, which
overlap so far that every run is seen piece by piece. Tiles are solved apart from each other:

* In a long enough run, some boundary at a multiple of 2^k starts a block of 2^(k+1) words that recurs q
  words later. Blocks have a hash, so one comparison for each word finds all such boundaries of an octave.
* From there the Z-function at the boundary, to both sides, says how far the words go on agreeing. Its
  values come from the hashes of ever shorter blocks, for all boundaries at once.

What tiles saw of a run is stitched together by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakecat.llm.words import split_words

#: Words of a tile for all octaves whose periods are short enough; later octaves have longer ones.
TILE_WORDS = 1 << 15
#: A tile is as long as so many times the octave's shortest period, and shares so many with the next one.
TILE_PERIODS, SHARED_PERIODS = 16, 6
#: A run has at least so many words and so many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Of the hashes of blocks of 2^k words, those of every third k stay at hand.
_KEPT_LEVELS = 3


@dataclass
class Tile:
    """Words `start` to `start + size` of a document, searched for periods of the octaves `lowest` to `highest`."""

    start: int
    size: int
    lowest: int
    highest: int


def tiles(n: int, tile_words: int = TILE_WORDS) -> list[Tile]:
    """The tiles of a document of n words; one if it is no longer than a tile."""
    last = (n // LEAST_TIMES).bit_length() - 1  # octave of the longest period that fits
    if last < 0:
        return []
    if n <= tile_words:
        return [Tile(0, n, 0, last)]
    found, lowest = [], 0
    highest = (tile_words // TILE_PERIODS).bit_length() - 1
    while lowest <= last:
        size = max(tile_words, TILE_PERIODS << highest)
        step = size - (SHARED_PERIODS << highest)
        starts = range(0, max(n - size, 0) + step, step)
        found += [Tile(s, min(size, n - s), lowest, min(highest, last)) for s in starts]
        lowest = highest = highest + 1
    return found


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x7F4A7C159E3779B9))
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _agreement(levels: dict[int, np.ndarray], at: np.ndarray, period: np.ndarray, way: int) -> np.ndarray:
    """How many words from `at` on (way 1) or before it (way -1) equal those `period` words later."""
    reach = np.zeros(len(at), np.int64)
    for level in sorted(levels, reverse=True):
        hashes, size, open_ = levels[level], 1 << level, np.arange(len(at))
        while len(open_):
            here = at[open_] + way * reach[open_] - (size if way < 0 else 0)
            inside = (here >= 0) & (here + period[open_] < len(hashes))
            open_, here = open_[inside], here[inside]
            open_ = open_[hashes[here] == hashes[here + period[open_]]]
            reach[open_] += size
    return reach


def stretches(codes: np.ndarray, ends: np.ndarray, lowest: int, highest: int) -> np.ndarray:
    """Stretches of tiles in which words a period apart agree, for the periods of some octaves.

    `codes` has the words of all tiles in a row, tile t those from ends[t] to ends[t + 1]. Each row found is
    (tile, start, stop, period), with the stop of the last word. All stretches that hold three periods
    more than one are found, and some shorter ones. Of stretches with one start and stop, the shortest period counts.
    """
    sizes = np.diff(ends)
    gaps = np.arange(len(sizes))
    row = np.full(len(codes) + len(sizes), -1, np.int64)
    row[np.arange(len(codes)) + np.repeat(gaps, sizes)] = codes
    row[row < 0] = -1 - gaps  # a word of its own after each tile
    level, hashes = 0, _mixed(row.astype(np.uint64), np.uint64(1))
    kept, found = {0: hashes}, []
    for octave in range(highest + 1):
        size = 1 << octave
        if len(hashes) <= size:
            break
        hashes, level = _mixed(hashes[:-size], hashes[size:]), octave + 1  # of blocks of 2 * size words
        if octave >= lowest:
            boundary, period = _recurring(hashes, size)
            if len(boundary):
                new = np.concatenate([[True], (np.diff(period) != 0) | (np.diff(boundary) != size)])
                first, last = boundary[new], boundary[np.append(np.flatnonzero(new)[1:] - 1, len(boundary) - 1)] + 2 * size
                period = period[new]
                start = first - _agreement(kept, first, period, -1)
                stop = last + _agreement(kept, last, period, 1) + period
                found.append(np.stack([start, stop, period], 1))
        if level % _KEPT_LEVELS == 0:
            kept[level] = hashes
    if not found:
        return np.empty((0, 4), np.int64)
    start, stop, period = np.concatenate(found).T
    opens = ends[:-1] + gaps
    tile = np.searchsorted(opens, start, "right") - 1
    whole = stop <= (ends[1:] + gaps)[tile]  # else it compares two tiles
    rows = np.stack([tile, start - opens[tile], stop - opens[tile], period], 1)[whole]
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.concatenate([[True], (np.diff(rows[:, :3], axis=0) != 0).any(1)])] if len(rows) else rows


def _recurring(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiples of `size` whose hash recurs `size` to 2 * `size` - 1 later, with that distance; ordered by distance."""
    n = -(-len(hashes) // size)
    padded = np.concatenate([hashes, np.zeros((n + 2) * size - len(hashes), np.uint64)])
    firsts = padded[: n * size : size]
    if size <= 16:
        at = [np.flatnonzero(firsts == padded[q : q + n * size : size]) for q in range(size, 2 * size)]
        return np.concatenate(at) * size, np.repeat(np.arange(size, 2 * size), [len(a) for a in at])
    at, later = np.nonzero(padded[size : (n + 1) * size].reshape(n, size) == firsts[:, None])
    order = np.lexsort((at, later))
    return at[order] * size, later[order] + size


@dataclass
class _Cut:
    """A tile of row `row`, whose document has `words` words."""

    row: int
    words: int
    tile: Tile
    codes: np.ndarray


def _solved(cuts: list[_Cut]) -> np.ndarray:
    """What is seen of runs in some tiles, as (row, start, agree_end, period) in words of the document.

    Stretches that end inside their tile and are too short for a run are left out.
    """
    kinds: dict[tuple[int, int], list[_Cut]] = {}
    for cut in cuts:
        kinds.setdefault((cut.tile.lowest, cut.tile.highest), []).append(cut)
    found = [np.empty((0, 4), np.int64)]
    for (lowest, highest), alike in kinds.items():
        ends = np.cumsum([0, *(len(c.codes) for c in alike)])
        which, start, stop, period = stretches(np.concatenate([c.codes for c in alike]), ends, lowest, highest).T
        row, words, shift, size = np.array([(c.row, c.words, c.tile.start, c.tile.size) for c in alike]).T[:, which]
        cut_off = (start == 0) & (shift > 0) | (stop == size) & (shift + size < words)
        run = cut_off | (stop - start >= np.maximum(LEAST_WORDS, LEAST_TIMES * period))
        found.append(np.stack([row, shift + start, shift + stop - period, period], 1)[run])
    return np.concatenate(found)


def _cuts(texts: pa.Array, tile_words: int) -> Iterator[list[_Cut]]:
    row = 0
    for found in split_words(texts):
        portion = []
        for start, end in zip(found.ends.tolist(), found.ends[1:].tolist(), strict=False):
            for tile in tiles(end - start, tile_words):
                at = start + tile.start
                portion.append(_Cut(row, end - start, tile, found.codes[at : at + tile.size]))
            row += 1
        yield portion


def _seen(key: list[str], columns: list[pa.Array], found: np.ndarray) -> pa.RecordBatch:
    rows, *places = found.T
    names = [*key, "start", "agree_end", "period"]
    return pa.RecordBatch.from_arrays([*(c.take(pa.array(rows)) for c in columns), *map(pa.array, places)], names)


def seen_stretches(docs: DataFrame, key: list[str], text: str, tile_words: int = TILE_WORDS) -> DataFrame:
    """What each tile of each document shows of runs: the columns `key`, start, agree_end and period.

    Words from start to agree_end equal those one period later. A document that makes one tile is solved
    where it lies. The tiles of longer ones go to tasks of their own.
    """
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*key).dtypes)
    seen = f"{kinds}, start long, agree_end long, period long"
    tile = "start long, words long, size long, lowest int, highest int, codes binary"

    def solved_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in _cuts(batch.column(len(key)), tile_words):
                yield _seen(key, batch.columns[: len(key)], _solved(portion))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in _cuts(batch.column(len(key)), tile_words):
                for c in portion:
                    own = [x.slice(c.row, 1) for x in batch.columns[: len(key)]]
                    t = c.tile
                    made = [[t.start], [c.words], [t.size], [t.lowest], [t.highest], [c.codes.astype("<i4").tobytes()]]
                    kinds_ = [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.binary()]
                    values = [pa.array(v, k) for v, k in zip(made, kinds_, strict=True)]
                    yield pa.RecordBatch.from_arrays([*own, *values], [*key, "start", "words", "size", "lowest", "highest", "codes"])

    def solved_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, t in enumerate(batch.select(["start", "words", "size", "lowest", "highest", "codes"]).to_pylist()):
                tile = Tile(t["start"], t["size"], t["lowest"], t["highest"])
                yield _seen(key, batch.columns[: len(key)], _solved([_Cut(n, t["words"], tile, np.frombuffer(t["codes"], "<i4"))]))

    rows = docs.select(*key, text)
    is_long = F.coalesce(F.length(text) > tile_words, F.lit(False))
    apart = rows.where(is_long).mapInArrow(cut, f"{kinds}, {tile}").repartition(*key, "lowest", "start")
    return rows.where(~is_long).mapInArrow(solved_here, seen).unionByName(apart.mapInArrow(solved_apart, seen))


def stitched_runs(seen: DataFrame, key: list[str]) -> DataFrame:
    """One row for each run: the columns `key`, start, length and period.

    Views of one run overlap in the words that agree, while between two runs of one period some word doesn't.
    """
    before = Window.partitionBy(*key, "period").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    earlier = seen.withColumn("_new", (F.col("start") > F.coalesce(F.max("agree_end").over(before), F.lit(-1))).cast("int"))
    so_far = Window.partitionBy(*key, "period").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        earlier.withColumn("_run", F.sum("_new").over(so_far))
        .groupBy(*key, "period", "_run")
        .agg(F.min("start").alias("start"), (F.max("agree_end") + F.col("period") - F.min("start")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_TIMES * F.col("period")))
    )
    # A stretch that repeats q words also repeats 2q words; the smallest period is its own.
    return runs.groupBy(*key, "start", "length").agg(F.min("period").alias("period"))


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", runs: str = "runs", collapsed: str = "collapsed", tile_words: int = TILE_WORDS
) -> DataFrame:
    """`docs` without its text, with all runs of each document and its text without their repeats.

    The column `runs` holds an array of (start, length, period), counted in words, ordered by start and then
    period. `collapsed` has the words joined by single spaces, less those that lie in a run behind its first
    period. Words are what ASCII white space parts. A null or empty text has no runs and an empty
    text. Repeated rows stay repeated, and rows with one id but different texts are told apart. Columns
    named like the new ones are replaced.
    """
    key = ["_key", "_digest"]
    whole = F.col(text).cast("string")
    keyed = docs.select(F.col(id_col).alias("_key"), F.xxhash64(whole).alias("_digest"), whole.alias("_text"))
    found = stitched_runs(seen_stretches(keyed, key, "_text", tile_words), key)
    listed = found.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("_runs"))
    listed = listed.select(F.col("_key").alias("_id"), F.col("_digest").alias("_of"), "_runs")
    kept = [c for c in docs.columns if c not in (text, runs, collapsed)]
    rows = docs.withColumns({"_text": whole, "_digest": F.xxhash64(whole)})
    joined = rows.join(listed, rows[id_col].eqNullSafe(listed["_id"]) & (rows["_digest"] == listed["_of"]), "left")
    spans = F.coalesce(F.transform("_runs", _reordered), F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, spans in zip(batch.column("_text"), batch.column(runs), strict=True):
                words = (source.as_py() or "").encode().split()
                dropped = np.zeros(len(words), bool)
                for run in spans.as_py():
                    dropped[run["start"] + run["period"] : run["start"] + run["length"]] = True
                texts.append(b" ".join([w for w, d in zip(words, dropped.tolist(), strict=True) if not d] if dropped.any() else words))
            values = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], [*kept, runs, collapsed])

    given = joined.select(*[rows[c] for c in kept], spans.alias(runs), "_text")
    schema = given.withColumnRenamed("_text", collapsed).schema
    for field in schema.fields:
        field.nullable = True
    return given.mapInArrow(collapse, schema)


def _reordered(run: Column) -> Column:
    return F.struct(run["start"].alias("start"), run["length"].alias("length"), run["period"].alias("period"))


def run_summary(runs: str = "runs") -> list[Column]:
    """Columns that sum up an array of runs: n_runs, and start, length, period and exponent_milli of the longest.

    Ties go to the smallest start, then period. exponent_milli is 1000 times length over period, floored.
    """
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("falling"), r["start"].alias("start"), r["period"].alias("period")))
    best = F.array_min(ranked)
    length = -best["falling"]
    return [
        F.size(runs).cast("long").alias("n_runs"),
        best["start"].alias("start"),
        length.alias("length"),
        best["period"].alias("period"),
        F.floor(1000 * length / best["period"]).cast("long").alias("exponent_milli"),
    ]
