"""Drawing documents in proportion to how much they resemble a target collection.

Documents and target texts are bags of hashed one- and two-word features. A bucket's gain is the logarithm of
how much more common it is in the target than in the documents; a document's weight is the mean gain of its
features. Adding Gumbel noise to the weights and taking the highest sums draws without replacement, in
proportion to the exponential of the weight. (The method is known as importance resampling over hashed n-grams.)

Features are hashed by CRC-32. Distinct features of equal length form one matrix of bytes, whose checksums
are all updated column by column; the buckets then go back to wherever the features occur.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakecat.llm.word_runs import letter_words
from quakecat.operators.sequence import with_global_position
from quakecat.session import reliable_checkpoint

#: Features longer than this many bytes are so rare that a matrix of them has about one row each.
LONG_FEATURE = 512


def _crc_steps() -> np.ndarray:
    """What one byte does to a CRC-32: the reflected polynomial 0xEDB88320, applied to all 256 bytes."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ (steps & np.uint32(1)) * np.uint32(0xEDB88320)
    return steps


_STEPS = _crc_steps()


def crc32_all(values: pa.LargeBinaryArray) -> np.ndarray:
    """The unsigned CRC-32 of every value."""
    found = np.zeros(len(values), np.uint32)
    if not len(values):
        return found
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, values.offset * 8)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    cuts = [0, *(np.flatnonzero(np.diff(sizes[order])) + 1), len(order)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        rows = order[a:b]
        size = int(sizes[rows[0]])
        if size > LONG_FEATURE:
            found[rows] = [zlib.crc32(data[offsets[r] : offsets[r + 1]]) for r in rows]
            continue
        columns = data[offsets[rows] + np.arange(size)[:, None]]  # one row for each byte position
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = _STEPS[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        found[rows] = ~crc
    return found


@dataclass
class HashedFeatures:
    """Buckets of the features of some texts: text t has features `ends[t]` to `ends[t + 1]`."""

    ends: np.ndarray
    buckets: np.ndarray


def hashed_features(texts: pa.Array, buckets: int) -> Iterator[HashedFeatures]:
    """All words and all pairs of neighbouring words of each text, repeats included, as bucket numbers."""
    for found in letter_words(texts):
        codes, ends = found.codes.astype(np.int64), found.ends
        after = np.ones(len(codes), bool)  # whether a word follows another one of its text
        after[ends[:-1][ends[:-1] < len(codes)]] = False
        second = np.flatnonzero(after)
        pairs = pa.array(codes[second - 1] << 32 | codes[second]).dictionary_encode()
        distinct = pairs.dictionary.to_numpy()
        joined = pc.binary_join_element_wise(
            found.words.take(pa.array(distinct >> 32)), found.words.take(pa.array(distinct & 0xFFFFFFFF)), pa.scalar(b" ", pa.large_binary())
        )
        # A word is followed by the pair that it closes, so a text's features lie together.
        at = np.arange(len(codes)) + np.cumsum(after) - after
        placed = np.empty(len(codes) + len(second), np.uint32)
        placed[at] = (crc32_all(found.words) % buckets)[codes]
        placed[at[second] + 1] = (crc32_all(joined) % buckets)[pairs.indices.to_numpy()]
        yield HashedFeatures(np.append(at, len(placed))[ends], placed)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = 10_000) -> DataFrame:
    """How many features of all texts fall into each bucket that has any: columns bucket and n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in hashed_features(batch.column(0), buckets):
                total += np.bincount(found.buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    each = texts.select(F.col(text).cast("string").alias("_text")).mapInArrow(counted, "bucket long, n long")
    return each.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", buckets: int = 10_000) -> np.ndarray:
    """For each bucket 1000 times the logarithm of its share of the target over its share of the documents, floored.

    Every bucket counts one feature more than it has, so none has a share of zero. The driver gets two
    numbers for each bucket.
    """
    counts = []
    for texts in (docs, target):
        n = np.zeros(buckets)
        for row in bucket_counts(texts, text, buckets).collect():
            n[row["bucket"]] = row["n"]
        counts.append(n)
    source, wanted = counts
    ratio = ((wanted + 1) * (source.sum() + buckets)) / ((source + 1) * (wanted.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns `id_col`, n_words, n_features and weight, the floored mean gain of a document's features.

    A text that is null, empty or without words has no features and weighs 0. Repeated rows stay repeated.
    """
    spread = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = spread.value
        for batch in batches:
            sizes, sums = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for found in hashed_features(batch.column(1), len(own)):
                before = np.concatenate([[0], np.cumsum(own[found.buckets])])
                sizes.append(np.diff(found.ends))
                sums.append(np.diff(before[found.ends]))
            n, total = np.concatenate(sizes), np.concatenate(sums)
            columns = [batch.column(0), pa.array((n + 1) // 2), pa.array(n), pa.array(total // np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text).cast("string").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    found = rows.mapInArrow(weighed, f"id {kind}, n_words long, n_features long, weight long")
    return found.withColumnRenamed("id", id_col)


def gumbel_noise(id_col: str = "doc_id", seed: int = 7) -> Column:
    """1000 times a draw from the Gumbel distribution, floored; the same for an id on every run."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    percent: int = 25,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Draw `percent` of the documents that have at least `least_words` words, by likeness to the `target` texts.

    Columns: `id_col`, n_words, n_features, weight, score and rank. Drawn documents are ranked from 1 by
    falling score, ties by smaller id; the rank of all others is null. Documents repeated with one id are
    drawn each for itself. Other columns of `docs` are ignored; an empty table gives no rows, and an
    empty target draws by how rare a document's features are.
    """
    weights = importance_weights(docs, bucket_gains(docs, target, text, buckets), id_col, text)
    scored = reliable_checkpoint(weights.withColumn("score", F.col("weight") + gumbel_noise(id_col, seed)))
    to_draw = scored.where(F.col("n_words") >= least_words).count() * percent // 100
    # Documents that are long enough come first, the highest scores at their head.
    keys = {"_short": F.col("n_words") < least_words, "_falling": -F.col("score"), "_id": F.col(id_col)}
    placed = with_global_position(scored.withColumns(keys), list(keys), "_place")
    return placed.withColumn("rank", F.when(F.col("_place") < to_draw, F.col("_place") + 1)).drop(*keys, "_place")
