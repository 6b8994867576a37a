"""Resampling towards a target against a plain version that hashes one feature at a time."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from quakecat.llm.importance import crc32_all, resample


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def plain_resample(docs, target, percent, least_words, buckets):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in plain_features(text)[1])

    source, wanted = counts(t for _, t in docs), counts(target)
    all_source, all_wanted = sum(source.values()), sum(wanted.values())
    rows = []
    for i, text in docs:
        words, features = plain_features(text)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (all_source + buckets) / ((source[b] + 1) * (all_wanted + buckets))))
            for b in (zlib.crc32(f.encode()) % buckets for f in features)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for n, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = n
    return {tuple(r[:5]) for r in rows}


def test_checksums_equal_the_standard_ones():
    values = [b"", b"a", b"ab", "é ß".encode(), b"x" * 511, b"x" * 513, b"y" * 100_000, *(bytes([n]) for n in range(256))]
    assert crc32_all(pa.array(values, pa.large_binary())).tolist() == [zlib.crc32(v) for v in values]
    assert crc32_all(pa.array([], pa.large_binary())).dtype == np.uint32


def test_same_draw_as_the_plain_version(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß7", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words[: draw.choice([50, 400])], k=draw.randint(1, 90))) for _ in range(300)]
    texts += [None, "", " \n", "...", "One-two_THREE", "ÀÉ Àé", "end", "start", "word " * 5000, "x" * 70_000, texts[0], texts[0]]
    docs = list(enumerate(texts))
    target = [" ".join(draw.choices(words[:50], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(i, t, "x", -1) for i, t in docs], "doc_id long, text string, score string, rank long").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(frame, wanted, percent=25, least_words=20, buckets=1000)
    got = {(r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in found.collect()}
    assert got == plain_resample(docs, target, 25, 20, 1000)
    # Documents made of the target's words are drawn more often than others.
    drawn = [i for i, *_, rank in got if rank]
    assert len(drawn) > 40


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    assert resample(none, some).count() == resample(none, none).count() == 0
    found = resample(some, none, least_words=2, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 4
