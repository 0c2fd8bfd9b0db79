"""The stages of the corpus pipeline on texts made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

ENGLISH = "the river and stone are quiet while birds sing over green paper lamps between seven open doors".split()
GERMAN = "der fluss und die steine sind still und vögel singen über dem grünen papier zwischen sieben türen".split()


def test_language_stage_drops_texts_in_other_languages(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(GERMAN if i % 2 else ENGLISH, 30)), "de" if i % 2 else "en") for i in range(200)]
    rows.append((300, " ".join(ENGLISH + GERMAN), None))
    others = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах",
        "มนุษย์ทั้งหลายเกิดมามีอิสระและเสมอภาคกัน",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw",
        "1 2 3",
        None,
    ]
    rows += [(400 + i, text, None) for i, text in enumerate(others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(200), 300]
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0


def test_language_stage_identifies_the_language_of_each_text(spark, monkeypatch):
    rows = [(i, " ".join(GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    identify = corpus_pipeline.languages.language_of

    def german_unnamed(text, model):
        found = identify(text, model)
        return found.withField("lang", F.when(found["lang"] != "de", found["lang"]).otherwise("und"))

    monkeypatch.setattr(corpus_pipeline.languages, "language_of", german_unnamed)
    assert {r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {"en"}


def test_language_stage_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, "any text", None), (2, "1 2 3", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 2


def test_near_duplicate_stage_tells_repeated_ids_apart(spark):
    a, b = " ".join(ENGLISH), " ".join(GERMAN)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, " ".join(reversed(ENGLISH))), (3, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.filter("text IS NULL OR text = ''").collect() + [
        r for i, r in enumerate(docs.collect()) if i in (0, 3, 5)
    ]))
