"""Packing documents into training sequences of one window with little padding.

Documents are cut into pieces of at most one window. How many pieces there are of each length is all
that the plan depends on, so it is solved from a histogram with one row per length: short combinations
of lengths that fill a window are enumerated, non-negative least squares says how often to repeat
each, and what rounding leaves is packed greedily. Pieces then find their place by their rank among
the pieces of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.llm.word_tokens import word_encoder
from quakecat.operators.sequence import with_global_position
from quakecat.session import reliable_checkpoint

#: Ids that a task holds before it passes their rows on.
_BYTES_AT_ONCE = 4 << 20
#: One combination of piece lengths that share a sequence, and the number of such sequences.
Pattern = tuple[tuple[int, ...], int]


def _combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows of up to three of the given lengths that fill the window exactly; zeros where fewer do."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    shares = [window // 2, window // 3, window // 4, window // 8]
    rows = {(int(n), 0, 0) for n in lengths if n == window}
    for a in map(int, lengths):
        if a < window and there[window - a]:
            rows.add(tuple(sorted((a, window - a), reverse=True)) + (0,))
        rest = window - a
        for share in shares:
            # The partner closest to some share of the window whose complement also occurs.
            partners = lengths[(lengths < rest)]
            partners = partners[there[rest - partners]]
            if len(partners):
                b = int(partners[np.abs(partners - share).argmin()])
                rows.add(tuple(sorted((a, b, rest - b), reverse=True)))
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)


def _non_negative_repeats(combos: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that minimises |A x - histogram|^2, by accelerated projected gradient steps.

    Column k of A counts the lengths in combination k; there are three at most, so A is never formed.
    """
    window = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(combos.ravel(), np.repeat(x, combos.shape[1]), window)
        total[0] = 0
        return total

    ones = used(np.ones(len(combos)))
    rate = 1 / max(1.0, 3 * ones.max())  # |A|^2 is at most its largest row sum times its largest column sum
    x = ahead = np.zeros(len(combos))
    pace = 1.0
    for _ in range(steps):
        gap = used(ahead) - histogram
        gap[0] = 0
        new = np.maximum(ahead - rate * gap[combos].sum(axis=1), 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def packing_plan(histogram: dict[int, int], window: int) -> list[Pattern]:
    """Patterns that use every piece of the histogram {length: number of pieces} exactly once."""
    left = np.zeros(window + 1, np.int64)
    for length, count in histogram.items():
        if not 0 < length <= window:
            raise ValueError(f"a piece of {length} tokens in a window of {window}")
        left[length] += count
    plan: list[Pattern] = []

    def take(lengths: tuple[int, ...], most: int | None = None) -> None:
        needs = Counter(lengths)
        times = int(min(left[n] // k for n, k in needs.items()))
        times = times if most is None else min(times, most)
        if times > 0:
            for n, k in needs.items():
                left[n] -= k * times
            plan.append((lengths, times))

    combos = _combinations(np.flatnonzero(left), window)
    if len(combos):
        repeats = np.floor(_non_negative_repeats(combos, left.astype(float)) + 1e-6).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k]:
                take(tuple(int(n) for n in combos[k] if n), int(repeats[k]))
    while left.any():
        # Best fit: the longest piece left, then again and again the longest that fits beside it.
        lengths, room, spare = [], window, left.copy()
        while len(fitting := np.flatnonzero(spare[: room + 1])):
            lengths.append(int(fitting[-1]))
            spare[fitting[-1]] -= 1
            room -= int(fitting[-1])
        take(tuple(lengths))
    return plan


def _piece_rows(ids: pa.Array, found: list[tuple[int, int, bytes, int]], id_col: str) -> pa.RecordBatch:
    """Rows for pieces given as (row of the document, start, ids, tokens of the document)."""
    rows, starts, pieces, totals = ([piece[k] for piece in found] for k in range(4))
    start, length, total = (pa.array(x, pa.int64()) for x in (starts, [len(p) // 4 for p in pieces], totals))
    columns = [ids.take(pa.array(rows, pa.int64())), start, length, pa.array(pieces, pa.binary()), total]
    return pa.RecordBatch.from_arrays(columns, [id_col, "start", "length", "ids", "doc_tokens"])


def token_pieces(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int | None = 1, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's ids, cut into pieces of at most `window` ids.

    Columns: `id_col`, start (ids before the piece), length, ids (little-endian unsigned 32-bit), doc_tokens.
    `end_id` closes each document; a null text is empty, so it gives that id alone, or no piece
    when `end_id` is null.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            ids, found, held = batch.column(0), [], 0

            for row, data in enumerate(encoder.encode(batch.column(1))):
                data += end
                found += [(row, k // 4, data[k : k + 4 * window], len(data) // 4) for k in range(0, len(data), 4 * window)]
                held += len(data)
                if held >= _BYTES_AT_ONCE or row == batch.num_rows - 1:
                    yield _piece_rows(ids, found, id_col)
                    found, held = [], 0

    kind = dict(docs.dtypes)[id_col]
    schema = f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long"
    return docs.select(F.col(id_col), F.col(text).cast("string").alias("_text")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """`pieces` with a sequence_id and the offset at which each starts in that sequence.

    Needs the column length (1 to `window`); the others pass through. Sequence ids count from 0, offsets
    leave no gap, and no sequence is longer than the window. An empty table gives no rows. Columns
    of these two names are replaced.
    """
    # The rows stay where they are until their places are known; only their numbers and lengths are sorted.
    pieces = pieces.drop("sequence_id", "offset", "_row")
    kept = reliable_checkpoint(pieces.withColumn("_row", F.monotonically_increasing_id()))
    histogram = {r["length"]: r["count"] for r in kept.groupBy("length").count().collect()}  # `window` rows at most
    before, total = {}, 0
    for length in sorted(histogram):
        before[length], total = total, total + histogram[length]
    slots, placed, sequences = [], Counter(), 0
    for lengths, times in packing_plan(histogram, window):
        offset = 0
        for n in lengths:
            first = before[n] + placed[n]
            slots.append((n, first, first + times, sequences - first, offset))
            placed[n] += times
            offset += n
        sequences += times
    spark = pieces.sparkSession
    # A few rows for each length, whatever the size of the corpus.
    plan = spark.createDataFrame(slots, "length long, _from long, _to long, _shift long, offset long")
    ordered = with_global_position(kept.select("length", "_row"), ["length", "_row"], "_pos")
    in_slot = (F.col("_pos") >= F.col("_from")) & (F.col("_pos") < F.col("_to"))
    placed_rows = ordered.join(F.broadcast(plan), "length").where(in_slot)
    placed_rows = placed_rows.select("_row", (F.col("_pos") + F.col("_shift")).alias("sequence_id"), "offset")
    return kept.join(placed_rows, "_row").select(*pieces.columns, "sequence_id", "offset")
