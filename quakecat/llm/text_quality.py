"""A document classifier over learned word and subword vectors, averaged per document.

Words and the character n-grams inside them are hashed into a fixed number of buckets, each with a
learned vector. A document is the average of its vectors, and a softmax over two classes scores it. The
model is trained by stochastic gradient descent in numpy on a bounded number of labelled
documents. Scoring reads whole texts of all documents where they lie.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.llm.words import Words, WordTable, split_words, text_portions

#: Hash buckets, length of a vector, lengths of character n-grams.
BUCKETS, DIMS, GRAMS = 1 << 17, 16, (2, 3, 4)
#: Labelled documents that a model is fitted on at most, half of them from each class where there are enough.
MAX_TRAINING_DOCS = 4000
#: Characters of words whose n-grams are held at once: each takes over 100 bytes until its word is scored.
_CHARS_AT_ONCE = 1 << 17


#: Two marks count as words: one that opens every document, as so many words, so that a few words alone don't
#: decide; and one for each word that repeats the word before it. White space never occurs in other words.
OPENING, OPENING_WORDS, AGAIN = " opening", 5, " again"


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and of the byte n-grams of each `<word>`, and the word that each belongs to.

    Long words keep all their n-grams. The words are hashed together, position by position.
    """
    marked = [f"<{w}>".encode("utf-8", "surrogatepass") for w in words]
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))  # bytes from here to the word's end
    buckets, owners = [np.fromiter(map(zlib.crc32, marked), np.uint32, len(marked)) % BUCKETS], [np.arange(len(words))]
    mixed = np.zeros(len(data), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        mixed = mixed[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(n)
        if n in GRAMS:
            inside = left[: len(mixed)] >= n
            hashed = mixed[inside] * np.uint32(0x9E3779B1)
            buckets.append((hashed ^ (hashed >> np.uint32(15))) % BUCKETS)
            owners.append(owner[: len(mixed)][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


_SPACE = re.compile("[\\x20\\x09-\\x0D]+")


def _document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a document and their weights, which sum to one; each word weighs the same."""
    given = [w for w in _SPACE.split(text or "") if w]
    given += [OPENING] * OPENING_WORDS + [AGAIN] * sum(map(eq, given, given[1:]))
    words, counts = np.unique(np.array(given, dtype=object), return_counts=True)
    buckets, owner = word_features(words.tolist())
    share = counts / counts.sum() / np.bincount(owner, minlength=len(words))
    weights = np.bincount(buckets, share[owner], BUCKETS)
    used = np.flatnonzero(weights)
    return used.astype(np.int32), weights[used].astype(np.float32)


@dataclass
class QualityModel:
    """`evidence` per bucket adds up, weighted, to the log-odds of class 1, less `bias`."""

    evidence: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The mean evidence of each word's buckets."""
        portion = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // _CHARS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(words)]
        scores = np.empty(len(words))
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start < end:
                buckets, owner = word_features(words[start:end])
                scores[start:end] = np.bincount(owner, self.evidence[buckets], end - start) / np.bincount(owner, minlength=end - start)
        return scores

    def log_odds(self, found: Words, scores: np.ndarray) -> np.ndarray:
        """Of class 1 against class 0 for each text of `found`; `scores` has those of its words."""
        before = np.concatenate([[0.0], np.cumsum(scores[found.codes])])
        repeats = np.concatenate([[0, 0], np.cumsum(found.codes[1:] == found.codes[:-1])])[: len(found.codes) + 1]
        start, end = found.ends[:-1], found.ends[1:]
        again = np.where(end > start, repeats[end] - repeats[np.minimum(start + 1, end)], 0)
        opening, repeated = self.word_scores([OPENING, AGAIN])
        total = before[end] - before[start] + OPENING_WORDS * opening + again * repeated
        return self.bias + total / (end - start + OPENING_WORDS + again)


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 8, rate: float = 20.0, seed: int = 7) -> QualityModel:
    """Learn bucket vectors and softmax weights; classes count equally however many examples each has.

    Without examples of both classes the model knows nothing and scores every document 0.5.
    """
    labels = np.array([y for *_, y in examples], dtype=int)
    sizes = np.bincount(labels, minlength=2)
    if not sizes.all():
        return QualityModel(np.zeros(BUCKETS), 0.0)
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMS, 1 / DIMS, (BUCKETS, DIMS)).astype(np.float32)
    output, bias = np.zeros((2, DIMS), np.float32), np.zeros(2, np.float32)
    output[1], output[0] = (sign * draw.uniform(0, 0.5, DIMS) for sign in (1, -1))
    balance = len(labels) / (2 * sizes)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for n in draw.permutation(len(examples)):
            used, weights, label = examples[n]
            average = weights @ vectors[used]
            scores = output @ average + bias
            chances = np.exp(scores - scores.max())
            gap = chances / chances.sum()
            gap[label] -= 1
            gap *= balance[label]
            back = gap @ output
            output -= 0.005 * step * np.outer(gap, average)
            bias -= 0.0005 * step * gap
            vectors[used] -= step * weights[:, None] * back
    way = output[1] - output[0]
    return QualityModel((vectors @ way).astype(np.float64), float(bias[1] - bias[0]))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality", max_docs: int = MAX_TRAINING_DOCS
) -> QualityModel:
    """Fit a model on at most `max_docs` labelled documents, chosen by a hash of their id.

    Features are taken where the documents lie, so the driver gets at most BUCKETS numbers for each.
    Rows without an id or with a label other than 0 and 1 teach nothing.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label")).where("_label in (0, 1)").distinct()
    parts = [known.where(F.col("_label") == y).orderBy(F.xxhash64("_id"), "_id").limit(max_docs // 2) for y in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # max_docs rows
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text).cast("string").alias("_text")).join(chosen, "_id")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_document_features(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([x[k].tobytes() for x in found], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(2)], ["id", "used", "weights", "label"])

    kind = dict(rows.dtypes)["_id"]
    made = rows.select("_id", "_text", "_label").mapInArrow(featured, f"id {kind}, used binary, weights binary, label int")
    got = made.toArrow()  # passed on task by task, where collect() would first gather all rows in the JVM
    order = pc.sort_indices(got, [(key, "ascending") for key in ("id", "label", "used")]).to_pylist()
    used, weights = ([np.frombuffer(x.as_buffer(), kind) for x in got[name]] for name, kind in (("used", np.int32), ("weights", np.float32)))
    classes = got["label"].to_pylist()
    return fit([(used[n], weights[n], classes[n]) for n in order])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with the probability of class 1 in the column `score`, which replaces one of that name.

    Only the text counts, and only it goes to Python workers. A text that is null or without words is scored as
    an opening without words.
    """
    spread = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers, a megabyte

    def chances(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = spread.value
        known = WordTable(lambda words: pa.array(own.word_scores(words.to_numpy(zero_copy_only=False).tolist())))
        for batch in text_portions(texts):
            odds = [own.log_odds(found, known.of(pa.array(found.words, pa.string())).to_numpy()) for found in split_words(batch)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([[], *odds]), -500, 500))), pa.float64())

    return docs.withColumn(score, F.arrow_udf(chances, "double")(F.col(text).cast("string")))
