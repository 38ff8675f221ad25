import math

import pytest
from pyspark.sql import functions as F

from sitescope.operators import sentiment as sm
from sitescope.plans import sentiment as q


@pytest.fixture(scope="module")
def data(sf0001):
    return sf0001


def test_weights_reproduce_scores(spark, data):
    weights = q.fit_sentiment_classifier(spark, data).collect()
    intercept = [w.weight for w in weights if w.feature == -1]
    assert len(intercept) == 1
    nonzero = {w.feature: w.weight for w in weights if w.feature >= 0}
    assert 0 < len(nonzero)
    model = q.trained_model(spark, data)
    scored = model.transform(q.labelled_split(spark, data).where("split = 'test'"))
    rows = scored.select("features", sm.positive_probability().alias("p")).collect()
    for r in rows[:50]:
        margin = intercept[0] + sum(v * nonzero.get(int(i), 0.0) for i, v in zip(r.features.indices, r.features.values))
        assert r.p == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-9)


def test_scores_positive_direction_and_metrics(spark, data):
    scored = q.score_reviews(spark, data)
    rows = scored.collect()
    assert all(0.0 <= r.probability_positive <= 1.0 for r in rows)
    assert all(r.prediction == int(r.probability_positive > 0.5) for r in rows)
    acc = q.sentiment_accuracy(spark, data).collect()[0]
    assert acc.test_rows == len(rows)
    assert acc.accuracy == pytest.approx(sum(r.prediction == r.target for r in rows) / len(rows))
    auc = q.sentiment_roc_auc(spark, data).collect()[0]
    pos = [r.probability_positive for r in rows if r.target == 1]
    neg = [r.probability_positive for r in rows if r.target == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert (auc.positives, auc.negatives) == (len(pos), len(neg))
    assert auc.roc_auc == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-9)
    assert auc.roc_auc > 0.5


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "probability_positive double, target int")
    assert sm.roc_auc(df) == pytest.approx(0.875)


def test_model_round_trip_is_exact(spark, data):
    rows = q.model_round_trip(spark, data).collect()
    assert rows and all(r.equal for r in rows)


def test_scoring_looks_terms_up_without_ngram_columns(spark, data):
    model = q.trained_model(spark, data)
    # Made-up texts for the test: empty ones, separators alone, repeated words and capitals.
    odd = spark.createDataFrame([("a", None), ("b", ""), ("c", " \t "), ("d", "\x0b"), ("e", "GREAT, great  great place! "), ("f", "\u0130 \u03a3\u03a3 worst")], "review_id string, text string")
    texts = odd.unionByName(q.labelled_split(spark, data).select("review_id", "text"))
    scored = sm.score(model, texts, "review_id")
    assert "grams_" not in scored._jdf.queryExecution().optimizedPlan().toString()
    expected = dict(model.transform(texts).select("review_id", sm.positive_probability()).collect())
    assert dict(scored.collect()) == pytest.approx(expected, abs=1e-14)


def test_label_is_target_even_when_positives_dominate(spark):
    # Made-up reviews for the test: mostly positive, with clearly separable words.
    pos = [(f"p{i}", "great tasty lovely place", 1) for i in range(30)]
    neg = [(f"n{i}", "awful cold rude service", 0) for i in range(6)]
    train = spark.createDataFrame(pos + neg, "review_id string, text string, target int")
    model = sm.fit_sentiment_model(train, vocabulary_size=20)
    probe = spark.createDataFrame([("a", "great tasty"), ("b", "awful rude"), ("c", None)], "review_id string, text string")
    got = {r.review_id: r.probability_positive for r in sm.score(model, probe, "review_id").collect()}
    assert got["a"] > 0.5 > got["b"]
    assert got["c"] is not None


def test_training_with_approximate_vocabulary(spark, data):
    train = q.labelled_split(spark, data).where("split = 'train'").drop("split")
    model = sm.fit_sentiment_model(train, vocabulary_size=200, vocabulary_error=0.001)
    scored = sm.score(model, q.labelled_split(spark, data).where("split = 'test'"), "review_id")
    rows = scored.collect()
    assert rows and all(0.0 <= r.probability_positive <= 1.0 for r in rows)


def test_business_rollup_matches_brute_force(spark, data):
    scores = {}
    for r in q.review_scores(spark, data).collect():
        scores[r.review_id] = r
    want = {}
    for r in scores.values():
        n, total = want.get(r.business_id, (0, 0.0))
        want[r.business_id] = (n + 1, total + r.probability_positive)
    got = {r.business_id: r for r in q.business_sentiment_rollup(spark, data).collect()}
    assert got.keys() == want.keys()
    for b, (n, total) in want.items():
        assert got[b].review_count == n
        assert got[b].sum_probability == pytest.approx(total)
        assert got[b].sentiment == pytest.approx(total / n)


def test_refit_gives_same_sparse_weights(spark, data):
    first = sm.classifier_weights(q.train_model(spark, data))
    second = sm.classifier_weights(q.train_model(spark, data))
    assert first == second
    model = q.trained_model(spark, data)
    features = sum(len(cv.vocabulary) for cv in model.stages if hasattr(cv, "vocabulary"))
    assert len(first) - 1 < features


def test_training_counts_terms_as_the_model_does(spark, monkeypatch):
    # Made-up texts with repeated, empty and unknown words.
    texts = spark.createDataFrame([("1", "good good food", 1.0), ("2", "bad  food, good food", 0.0), ("3", None, 0.0), ("4", "other", 1.0)], "review_id string, text string, label double")
    terms = {1: ["food", "good", ""], 2: ["good food", " food"], 3: ["good good food", "bad  food"]}
    counters = [sm.CountVectorizerModel.from_vocabulary(terms[n], inputCol=f"grams_{n}", outputCol=f"tf_{n}") for n in terms]
    want = sm._transformed(texts, sm.text_stages() + counters).select("label", "tf_1", "tf_2", "tf_3").collect()
    monkeypatch.setattr(sm, "NGram", None)  # no n-gram column is built
    assert sm._counted(texts, counters).collect() == want
