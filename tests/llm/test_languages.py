import random

import numpy as np
from pyspark.sql import functions as F

from tallyhub.llm import languages
from tallyhub.llm.languages import LanguageFilter, in_known_languages, learn_languages, language_of, predict_languages, trigrams


def test_filter_returns_every_language_of_a_trigram():
    both, one, none = (trigrams([t])[0] for t in ("abc", "xyz", "qqq"))
    model = LanguageFilter.build({"aa": np.concatenate([both, one]), "bb": both})
    assert model.predict(["abc xyz", "xyz"]) [0] == ["aa", "aa"]
    assert model.predict(["abc"])[1][0] > 0.9
    assert model.predict(["qqq"])[1][0] < 0.5


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98


def test_texts_without_letters_are_undetermined(documents):
    docs = documents([(i, "the cat and the hat") for i in range(20)] + [(50, None), (51, ""), (52, "12 %% 🙂"), (None, "the hat")])
    got = {r.doc_id: r for r in predict_languages(docs).collect()}
    assert [got[i].lang_pred for i in (50, 51, 52, None, 3)] == ["und", "und", "und", "en", "en"]
    assert got[50].score == 0 and got[None].held_out


def test_empty_tables_and_clashing_columns(documents):
    assert predict_languages(documents([])).collect() == []
    docs = documents(["some words here"]).withColumn("lang", F.lit(None).cast("string")).withColumn("score", F.lit(1))
    assert [r.lang_pred for r in predict_languages(docs).collect()] == ["und"]


def test_only_texts_in_known_languages_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(4)
    # Made up for the test: random letters, and short texts as people write them.
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n)) for n in (12, 40, 300)]
    short = ["Thank you very much.", "See you there", "Das ist gut.", "Merci", "¿Dónde está la casa?", "ok"]
    finnish = "Tänään on kaunis päivä ja lähdemme yhdessä järvelle uimaan, koska vesi on jo lämmintä ja aurinko paistaa."
    extra = [*noise, finnish, "12 + 30", *short]
    given = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(extra)], docs.schema)
    english = docs.where("lang = 'en'")
    unnamed = english.orderBy("doc_id").limit(20).withColumn("lang", F.lit(None).cast("string"))
    stay = {r.text for r in in_known_languages(docs.union(given)).where("doc_id < 0").collect()}
    assert stay == set(short)
    assert in_known_languages(docs).count() >= 0.995 * docs.count()
    assert in_known_languages(docs.where("lang <> 'en'").union(unnamed)).where("lang IS NULL").count() <= 1


def test_long_texts_are_counted_in_parts(monkeypatch):
    known = languages.LanguageFilter.build({"a": languages.trigrams(["some words here"])[0], "b": languages.trigrams(["autres mots"])[0]})
    text = "some autres words, here mots " * 500
    whole = known.predict([text])
    monkeypatch.setattr(languages, "PART", 100)
    parts = known.predict([text])
    assert whole[0] == parts[0] and whole[1] == parts[1] and whole[2] == parts[2]
