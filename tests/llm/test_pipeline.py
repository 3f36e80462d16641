"""Every stage of the corpus pipeline on made-up documents, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = ["house", "river", "green", "walking", "morning", "bread", "window", "quiet", "stone", "letter", "garden", "winter"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    texts = {i: prose(rng, 60) for i in range(200)}
    # Invented insults, so that some texts are toxic.
    toxic = {i: f"{prose(rng, 20)} grobnik snarfle wuzzock {prose(rng, 20)}" for i in range(200, 260)}
    return [*(texts | toxic).items(), (300, None), (301, ""), (302, texts[5]), (303, texts[6]), (303, texts[6])]


@pytest.fixture()
def folder(spark, scratch, rows):
    labels = [(i, 1, int(200 <= i < 260)) for i, _ in rows if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").distinct().write.parquet(f"{scratch}/labels.parquet")
    return scratch


def ids(frame):
    return sorted(r.doc_id for r in frame.select("doc_id").collect())


def test_stages_keep_clean_documents(spark, documents, rows, folder):
    docs = documents(rows).withColumn("_text", F.lit("kept"))
    clean = pipeline.drop_toxic(spark, docs, folder)
    assert ids(clean) == [i for i, _ in rows if not 200 <= i < 260]
    known = pipeline.drop_unknown_languages(spark, clean, folder)
    assert ids(known) == [*range(200), 302, 303, 303]
    lines = pipeline.drop_repeated_lines(spark, known, folder)
    assert ids(lines)[:200] == [*range(200)]
    single = pipeline.drop_near_duplicates(spark, known, folder)
    assert ids(single) == [*range(200)]
    for stage in (clean, known, lines, single):
        assert stage.columns == docs.columns and stage.where("_text <> 'kept'").isEmpty()
    packed = pipeline.pack_sequences(spark, single, folder)
    assert set(ids(packed)) == set(range(200))


def test_repeated_lines_leave_the_earliest(spark, documents, folder):
    notice = "this made-up notice stands at the foot of every page of the site"
    docs = documents([(i, f"page {i} has its own words of text number {i * 7919}\n{notice}") for i in range(4)] + [(9, notice)])
    got = {r.doc_id: r for r in pipeline.drop_repeated_lines(spark, docs, folder).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert [notice in got[i].text for i in range(4)] == [True, False, False, False]
    assert all(r.n_chars == len(r.text) for r in got.values())


@pytest.mark.parametrize("stage", [f for _, f in pipeline.STAGES])
def test_stages_take_an_empty_table(spark, documents, folder, stage):
    assert stage(spark, documents([]), folder).collect() == []


def test_the_whole_run_packs_what_is_left(spark, documents, rows, folder):
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    assert set(ids(pipeline.run(spark, folder))) == set(range(200))
