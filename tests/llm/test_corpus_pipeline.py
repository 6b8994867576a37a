"""The stages of the corpus pipeline, one after the other and each on odd rows. The credentials are made up."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, length long, kept string"


@pytest.fixture
def tables(spark, scratch):
    """Good documents of known words, junk, copies, near copies and documents with secrets."""
    draw = random.Random(8)
    words = ["".join(draw.choices("aeinrstlmo", k=draw.randint(2, 8))) for _ in range(3000)]
    junk = ["".join(draw.choices("xqzwk#", k=draw.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(draw.choices(words, k=200)) for _ in range(150)]
    rows = list(enumerate(texts + [" ".join(draw.choices(junk, k=80)) for _ in range(60)]))
    rows += [(300 + i, texts[0]) for i in range(20)] + [(400 + i, texts[1] + f" {words[i]}") for i in range(20)]
    rows += [(500, texts[2] + " password=hunter2222"), (501, None), (502, ""), (300, texts[0])]
    docs = spark.createDataFrame([(i, t, None, "src", len(t or ""), 5, "x") for i, t in rows], COLUMNS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 150)) for i in range(210)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, spark.read.parquet(f"{scratch}/documents.parquet")


def test_stages_keep_what_they_should(spark, tables):
    folder, docs = tables
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        folder_of_stage = f"{folder}/{len(left)}"
        found.write.parquet(folder_of_stage)
        docs = spark.read.parquet(folder_of_stage)
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
        assert docs.count() == len(left[-1]) or len(left) == 1
    good, once, apart, clean = left
    assert not good.keys() & set(range(150, 210)) and good.keys() >= set(range(150))
    assert {i for i in once if once[i] == once[319]} == {319} and good.keys() - once.keys() == {0, *range(300, 319)}
    assert once.keys() - apart.keys() == {*range(400, 420), 500} & once.keys()
    assert clean.keys() == apart.keys()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == clean.keys()


def test_secrets_are_masked_and_empty_tables_stay_empty(spark, tables):
    folder, docs = tables
    masked = corpus_pipeline.without_secrets(spark, docs.where("doc_id = 500"), folder).first()
    assert masked["text"].endswith(" [secret]") and "hunter" not in masked["text"]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).count() > 100
