"""Quality and language models: accuracy on texts they were not fitted on, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hearth.llm import language_id, quality_gam, queries
from hearth.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables():
    return str(data_root() / "sf0.1")


def test_held_out_quality(spark, tables):
    rows = queries.quality_scores(spark, tables).where("held_out").join(read_table(spark, tables, "labels"), "doc_id")
    right, total = rows.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert total > 300 and right / total > 0.98


def test_held_out_language(spark, tables):
    rows = queries.document_languages(spark, tables).where("held_out").join(
        read_table(spark, tables, "documents").select("doc_id", "lang"), "doc_id")
    right, total = rows.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 1000 and right / total > 0.98


def test_unknown_language_is_rejected(spark):
    english = [(i, "the cat and the dog went to the other house with them " * 3, "en") for i in range(40)]
    spanish = [(i + 40, "el perro y los gatos fueron a la casa de los otros con ellos " * 3, "es") for i in range(40)]
    labelled = spark.createDataFrame(english + spanish, "doc_id long, text string, lang string")
    models = language_id.train_language_models(labelled)
    limits = language_id.rejection_limits(labelled, models)
    asked = spark.createDataFrame([(1, "the dogs and cats"), (2, "los perros y la casa"), (3, "zażółć gęślą jaźń wszystkich"), (4, "12 !")], "doc_id long, text string")
    rows = {r.doc_id: r for r in language_id.predict_language(asked, models, limits).collect()}
    assert (rows[1].lang_pred, rows[2].lang_pred, rows[4].lang_pred) == ("en", "es", "und")
    assert rows[3].rejected and rows[4].rejected and rows[4].score == 0


def test_rare_language_keeps_its_own_texts(spark):
    rng = random.Random(4)
    english = [(i, "the cat and the dog went to the other house", "en") for i in range(20_000)]
    spanish = [(20_000 + i, " ".join(rng.choices("el perro y los gatos fueron a la casa de otros con ellos".split(), k=8)), "es") for i in range(40)]
    labelled = spark.createDataFrame(english + spanish, "doc_id long, text string, lang string")
    models = language_id.train_language_models(labelled)
    own = language_id.predict_language(labelled.where("lang = 'es'"), models, language_id.rejection_limits(labelled, models))
    assert own.where("lang_pred = 'es'").count() == 40 and own.where("rejected").count() == 0


def test_odd_rows(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        models = language_id.train_language_models(docs)
        rows = language_id.predict_language(docs.select("doc_id", "text"), models, language_id.rejection_limits(docs, models)).collect()
        assert len(rows) == docs.count()
        assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3, 7)} <= {"und"}
        labels = docs.select("doc_id", F.lit(1).alias("quality"))
        features = quality_gam.with_features(docs)
        model = quality_gam.train(features, labels)
        scores = quality_gam.score_features(features, model).collect()
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
        assert quality_gam.keep_quality(docs, model).columns == docs.columns
    assert quality_gam.keep_quality(odd_docs, quality_gam.QualityModel()).count() == odd_docs.count()


def test_interactions_are_learned():
    import numpy as np

    rng = np.random.default_rng(0)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)  # no single feature tells
    model = quality_gam.fit(x[:4000], y[:4000])
    assert (((model.score(x[4000:]) > 0.5) == y[4000:]).mean()) > 0.9


def test_marks_are_no_letters_and_own_columns_are_replaced(spark):
    labelled = spark.createDataFrame([("the cat sat on the mat", "en"), ("le chat est sur le tapis", "fr")] * 20, "text string, lang string")
    asked = spark.createDataFrame([(1, "\u0301 12", "mine"), (2, "the mat", "mine")], "doc_id long, text string, score string")
    rows = {r.doc_id: r for r in language_id.predict_language(asked, language_id.train_language_models(labelled)).collect()}
    assert (rows[1].lang_pred, rows[1].score, rows[2].lang_pred) == ("und", 0.0, "en") and 0 < rows[2].score <= 1


def test_no_text_is_shuffled_to_find_the_training_documents(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (4, 0), (4, 0), (5, 1), (6, None), (7, 3), (99, 1), (None, 1)], "doc_id long, quality int")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the labels were too many to be sent by default
    try:
        chosen = quality_gam.training_documents(odd_docs, labels)
        plan = chosen._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.doc_id for r in chosen.collect()) == [1, 4, 5, 5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
