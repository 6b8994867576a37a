"""Exact and near duplicates of documents and vectors against brute force, with odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from quakecat.llm import near_duplicates as near
from quakecat.llm.close_vectors import close_vectors
from quakecat.llm.exact_dedup import exact_duplicates
from quakecat.llm.near_duplicates import near_duplicates

DOCS = "doc_id long, text string, kept string, component_id string"


def frame(spark, rows):
    """Documents beside columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], DOCS)


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(spark, keep, best):
    texts = ["a b", "a b", "a  b", "A b", "", None, "é", "é", "x" * 300_000, "x" * 300_000] + ["hot"] * 200
    rows = [(i * 7 % 997, t) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in exact_duplicates(frame(spark, rows + rows[:3]), keep=keep, runs=8, fan_in=3).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        same = [j for j, other in rows if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        row = found[i]
        assert (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) == (best(same), len(same), i == best(same), digest)


def test_empty_tables(spark):
    none = frame(spark, [])
    assert exact_duplicates(none).count() == near_duplicates(none).count() == 0
    assert close_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, block", [(2, None), (2, 900), (5, None)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, size, block):
    if block:  # so small that a family of copies takes several blocks
        monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
        monkeypatch.setattr(near, "BLOCK_BYTES", block)
    draw = random.Random(size)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one two", "One  two"]
    for _ in range(25):  # families of copies that drift apart step by step, so that some are linked only in a chain
        text = draw.choices(vocabulary, k=draw.choice([6, 40, 120]))
        for _ in range(8):
            text = text.copy()
            for _ in range(draw.randint(0, max(1, len(text) // 25))):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
            texts.append(" ".join(text))
    origin = draw.choices(vocabulary, k=200)
    for n in range(60):  # copies of one text around the limit: some are linked with it or each other, others with none
        text = origin.copy()
        for k in draw.sample(range(200), 8 + n // 5 if size == 2 else 3 + n // 12):
            text[k] = draw.choice(vocabulary)
        texts.append(" ".join(text))
    rows = list(enumerate(texts, 10))
    draw.shuffle(rows)
    sets = {i: shingles(t, size) for i, t in rows}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = components(sets, links)
    found = near_duplicates(frame(spark, [*rows, rows[0], (None, "one")]), shingle_words=size).collect()
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found if r["doc_id"] is not None} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] is not None and r["doc_id"] == r["component_id"]) for r in found)


def test_close_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    rows = np.concatenate([draw.normal(size=(150, 16)), *(c + draw.normal(size=(n, 16)) * s for c, n, s in zip(centres, range(5, 65, 5), np.linspace(0.01, 0.5, 12), strict=True))])
    rows = rows.astype(np.float32)
    draw.shuffle(rows)
    whole = rows.astype(float)
    cosines = whole @ whole.T / np.outer(*[np.sqrt((whole**2).sum(axis=1))] * 2)
    ids = [int(i) for i in draw.permutation(len(rows))]
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(cosines >= 0.9), strict=True) if a < b]
    expected = components(ids, links)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0] * 3]
    given = [*zip(ids, rows.tolist(), strict=True), *((5000 + k, v) for k, v in enumerate(odd)), (None, [1.0] * 16)]
    found = {r["vec_id"]: r for r in close_vectors(spark.createDataFrame(given, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(given)
    for n, i in enumerate(ids):
        assert (found[i]["n_links"], found[i]["component_id"]) == ((cosines[n] >= 0.9).sum() - 1, expected[i])
    for k in range(len(odd)):
        assert tuple(found[5000 + k]) == (5000 + k, 0, 5000 + k, True)
    assert tuple(found[None]) == (None, 0, None, False)


def test_near_copies_of_every_text_that_an_id_has(spark):
    texts = {name: " ".join(f"{name}{n}" for n in range(60)) for name in "abc"}
    rows = [(1, texts[name]) for name in "abc"] + [(2 + n, f"{texts[name]} more") for n, name in enumerate("abc")] + [(9, "alone here")]
    for order in (rows, rows[::-1]):
        found = near_duplicates(spark.createDataFrame(order, "doc_id long, text string")).collect()
        assert len(found) == len(rows) and {(r["doc_id"], r["component_id"]) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 1), (9, 9)}
