import numpy as np
from pyspark.sql import functions as F

from quayside.llm import queries, text_models
from quayside.llm.factorization import FactorizationMachine, FeatureSets, fit_machine
from tests.llm.conftest import prose


def test_the_machine_learns_pairs_that_no_sum_of_weights_can():
    # Two pairs of features count together but not alone; the best sum of weights is right in 88 of 100 cases.
    present = np.random.default_rng(2).integers(0, 2, (6000, 12))
    labels = (present[:, 0] & present[:, 1]) | (present[:, 2] & present[:, 3])
    rows, codes = np.nonzero(present)
    sets = FeatureSets.distinct(codes + 7, rows, len(present))
    model = fit_machine(sets, labels.astype(float), features=12, epochs=60)
    assert ((model.probabilities(sets) > 0.5) == labels).mean() > 0.99


def test_probabilities_equal_the_sum_over_pairs():
    draw = np.random.default_rng(5)
    model = FactorizationMachine(np.arange(6, dtype=np.uint32), draw.normal(size=6), draw.normal(size=(6, 3)), 0.3)
    sets = FeatureSets.distinct(np.array([0, 2, 5, 9, 1]), np.array([0, 0, 0, 0, 2]), 3)
    chosen = [0, 2, 5]
    odds = 0.3 + model.weights[chosen].sum() + sum(model.vectors[a] @ model.vectors[b] for a in chosen for b in chosen if a < b)
    assert np.allclose(model.probabilities(sets), 1 / (1 + np.exp(-np.array([odds, 0.3, 0.3 + model.weights[1]]))))


def held_out_rates(scores, labels, label):
    held = scores.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id")
    return {row[label]: row["rate"] for row in held.groupBy(label).agg(F.avg("predicted").alias("rate")).collect()}


def test_held_out_documents_are_scored_well(spark, bench_dir):
    labels = spark.read.parquet(f"{bench_dir}/labels.parquet")
    toxic = held_out_rates(queries.toxicity_scores(spark, bench_dir), labels, "toxic")
    assert toxic[0] <= 0.01 and toxic[1] >= 0.7
    quality = held_out_rates(queries.quality_scores(spark, bench_dir), labels, "quality")
    assert quality[0] <= 0.05 and quality[1] >= 0.97


def test_odd_rows_get_a_score_even_without_labels(spark, odd_docs, no_docs):
    nothing = spark.createDataFrame([], "text string, n_chars bigint, toxic int, quality int")
    some = spark.createDataFrame([(prose(k, 20) + (" awful" if k % 2 else ""), k, k % 2, None) for k in range(40)],
                                 "text string, n_chars bigint, toxic int, quality int")
    for labelled in (nothing, some):
        scores = [r.score for r in text_models.score_toxicity(odd_docs, labelled).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
        scores = [r.id for r in text_models.score_quality(odd_docs, labelled, result="id").collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert text_models.score_toxicity(no_docs, some).count() == 0
