"""Periodic runs against a version that compares all words for every period."""

import random

import numpy as np
import pytest

from quakecat.llm.periodic_runs import collapse_runs, run_summary, tiles


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q if i > start else 0
            if length >= max(6, 4 * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts(draw):
    yield from [None, "", " \n\t", "one", "a " * 5, "a " * 6, "a b " * 3 + "a", "a b " * 4, "a\x0bb\x0ca\rb a b a b", "A a A a A a A a"]
    for _ in range(150):
        words = draw.choices(["a", "b", "c", "dé"][: draw.randint(1, 4)], k=draw.randint(1, 60))
        for _ in range(draw.randint(0, 3)):
            at, period, times = draw.randrange(len(words)), draw.randint(1, 40), draw.randint(2, 9)
            words[at:at] = (words[at : at + period] * times)[: draw.randint(1, 300)]
        yield " ".join(words[:400])
    block = [str(n) for n in range(150)]
    yield " ".join(["x", *block * 5, "y", *block[:70] * 6, "z"])


@pytest.mark.parametrize("tile_words", [32, 256, 1 << 15])
def test_same_runs_as_the_plain_version(spark, tile_words):
    rows = list(enumerate(texts(random.Random(tile_words))))
    rows += [rows[-1], (7, "b " * 9), (None, "c " * 9)]  # a repeated row, a repeated id and none
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, runs string, start long")
    found = collapse_runs(docs.repartition(3), tile_words=tile_words).collect()
    got = sorted((str(r["doc_id"]), tuple(map(tuple, r["runs"])), r["collapsed"], r["start"]) for r in found)
    expected = []
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        expected.append((str(i), tuple(runs), plain_collapsed(words, runs), 5))
    assert got == sorted(expected)


def test_tiles_share_enough_words():
    for n in (3, 4, 63, 64, 65, 1000, 5000):
        for tile in tiles(n, 64):
            assert 0 <= tile.start and tile.start + tile.size <= n
        for octave in range((n // 4).bit_length()):
            own = sorted((t.start, t.start + t.size) for t in tiles(n, 64) if t.lowest <= octave <= t.highest)
            assert own[0][0] == 0 and own[-1][1] == n
            assert all(b[0] + (5 << octave) < a[1] for a, b in zip(own, own[1:], strict=False))


def test_summary_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c d"), (2, "e")], "doc_id long, text string")
    rows = collapse_runs(docs).select("doc_id", *run_summary()).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 0, 6, 1, 6000), (2, 0, None, None, None, None)]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_a_long_text_of_one_word_takes_few_steps():
    from quakecat.llm.periodic_runs import stretches

    n = 200_000
    found = stretches(np.zeros(n, np.int64), np.array([0, n]), 0, (n // 4).bit_length() - 1)
    assert found.tolist() == [[0, 0, n, 1]]
