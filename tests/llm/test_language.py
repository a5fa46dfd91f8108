import numpy as np
from pyspark.sql import functions as F

from quayside.llm import language, queries


def test_held_out_documents_get_their_language(spark, sf_dir):
    found = queries.document_languages(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] >= 0.97


def test_odd_rows(spark, odd_docs, no_docs):
    labelled = spark.createDataFrame([("the cat and the dog " * 3, "en"), ("der Hund und die Katze " * 3, "de"), ("x", None), (None, "en")],
                                     "text string, lang string")
    model = language.fit_language_model(labelled)
    rows = odd_docs.select("text", language.predicted_language(model, F.col("text")).alias("p")).collect()
    for row in rows:
        has_letter = any(c.isalpha() for c in row.text or "")
        assert (row.p.language == "und") == (not has_letter) and 0 <= row.p.score <= 1
    empty = language.fit_language_model(no_docs)
    assert odd_docs.select(language.predicted_language(empty, F.col("text")).language.alias("l")).distinct().collect()[0].l == "und"


def test_penalty_leaves_most_weights_at_zero_and_temperature_fits():
    draw = np.random.default_rng(1)
    labels = draw.integers(0, 2, 400)
    values = [(np.unique(np.append(draw.integers(10, language.FEATURES, 30), label)), None) for label in labels]
    values = [(present, np.full(len(present), len(present) ** -0.5)) for present, _ in values]
    weights, biases = language.train(values, labels, 2)
    assert (weights == 0).mean() > 0.5 and len(biases) == 2
    assert all((v @ weights[p]).argmax() == label for (p, v), label in zip(values, labels))
    odds = np.array([[4.0, 0.0]] * 100)
    assert language.best_temperature(odds, np.array([0] * 75 + [1] * 25)) > 2
