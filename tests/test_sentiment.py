"""Tone classifier: vocabulary, TF-IDF, weights against NumPy, scoring and the index."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import write_table
from stresspanel.functions.text import with_terms
from stresspanel.operators.sentiment import clean_phrases, fit_sentiment, phrase_terms, term_vocabulary
from stresspanel.plans import corpus, news
from stresspanel.streaming import headlines as feed

# Made-up labelled phrases for the tests.
PHRASES = [
    (1, " Positive ", "bank profit rises strongly"),
    (2, "negative", "bank loss widens sharply"),
    (3, "NEUTRAL", "bank holds rates steady"),
    (4, "positive", "profit rises at regional bank"),
    (5, "negative", "loss at regional bank widens"),
    (6, "neutral", "rates steady says bank"),
    (7, None, "no label here"),
    (8, "mixed", "profit and loss steady"),
    (9, "positive", None),
]


@pytest.fixture()
def corpus_dir(spark, tmp_dir):
    return write_table(spark, PHRASES, "phrase_id bigint, label string, text string", tmp_dir, "labelled_phrases")


def test_min_df_vocabulary_and_idf(spark):
    df = spark.createDataFrame([(1, "l", "bank loss"), (2, "l", "bank gain")], "phrase_id bigint, label string, text string")
    vocab = term_vocabulary(phrase_terms(df), 2).collect()
    assert [(r["term"], r["df"], r["idf"], r["rank"]) for r in vocab] == [("bank", 2, 1.0, 1)]


def test_the_cap_keeps_the_most_frequent_terms(spark):
    chance = random.Random(3)
    terms = sorted({"".join(chance.choice("abc\u00e9") for _ in range(chance.randrange(1, 7))) for _ in range(300)})
    rows = [(doc, term, chance.choice([1, 1, 1, 2, 5])) for term in terms for doc in range(2)]
    table = spark.createDataFrame(rows, "phrase_id long, term string, tf long")
    totals = {term: sum(tf for _, t, tf in rows if t == term) for term in terms}
    order = sorted(terms, key=lambda t: (-totals[t], t.encode()))
    for most in (1, 7, 100, len(terms) - 1, len(terms), 1000):
        found = term_vocabulary(table, 2, max_features=most).orderBy("rank").collect()
        assert [x["term"] for x in found] == order[:most]


def test_cleaning_keeps_other_classes(spark, corpus_dir):
    labels = sorted(r["label"] for r in news.clean_labelled_phrases(spark, corpus_dir).collect())
    assert labels == ["mixed", "negative", "negative", "neutral", "neutral", "positive", "positive"]


def test_tfidf_rows_have_unit_norm(spark, corpus_dir):
    weights = corpus.phrase_tfidf(spark, corpus_dir)
    norms = weights.groupBy("phrase_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert norms and all(abs(r["s"] - 1.0) < 1e-12 for r in norms)


def _newton_multinomial(model, clean):
    """Exact optimum of summed cross-entropy + half the squared weights (free, centred intercepts)."""
    feats = PipelineModel(model.pipeline.stages[:3]).transform(with_terms(clean, "text", "_terms", model.stop_words))
    rows = feats.select("features", "label").collect()
    x = np.array([r[0].toArray() for r in rows])
    y = np.eye(len(model.classes))[[model.classes.index(r[1]) for r in rows]]
    n, v = x.shape
    k = y.shape[1]
    xa = np.hstack([x, np.ones((n, 1))])
    pen = np.r_[np.ones(v), 0.0]
    w = np.zeros((v + 1, k))
    for _ in range(60):
        z = xa @ w
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        g = (xa.T @ (p - y) + pen[:, None] * w).T.reshape(-1)
        if np.abs(g).max() < 1e-11:
            break
        h = np.zeros((k * (v + 1), k * (v + 1)))
        for a in range(k):
            for b in range(k):
                d = p[:, a] * ((a == b) - p[:, b])
                h[a * (v + 1):(a + 1) * (v + 1), b * (v + 1):(b + 1) * (v + 1)] = (xa * d[:, None]).T @ xa
        h += np.diag(np.tile(pen, k)) + 1e-12 * np.eye(h.shape[0])
        w -= np.linalg.lstsq(h, g, rcond=None)[0].reshape(k, v + 1).T
    w[-1] -= w[-1].mean()
    return w


def test_weights_match_newton_and_probabilities_sum_to_one(spark, corpus_dir):
    clean = clean_phrases(spark.read.parquet(f"{corpus_dir}/labelled_phrases.parquet"))
    model = fit_sentiment(clean)
    w = _newton_multinomial(model, clean)
    assert np.abs(model.logistic.coefficientMatrix.toArray() - w[:-1].T).max() < 1e-4
    assert np.abs(model.logistic.interceptVector.toArray() - w[-1]).max() < 1e-4
    scored = model.class_probabilities(clean, "text").collect()
    for r in scored:
        assert sum(r[f"p_{c}"] for c in model.classes) == pytest.approx(1.0)


def test_weights_on_the_corpus_match_newton(spark, sf001):
    clean = news.clean_labelled_phrases(spark, sf001)
    model = news.train_classifier(spark, sf001)
    w = _newton_multinomial(model, clean)
    assert np.abs(model.logistic.coefficientMatrix.toArray() - w[:-1].T).max() < 1e-5
    assert np.abs(model.logistic.interceptVector.toArray() - w[-1]).max() < 1e-5


def test_absent_class_counts_zero(spark, tmp_dir):
    rows = [(i, "negative" if i % 2 else "neutral", f"bank {'loss' if i % 2 else 'calm'} today") for i in range(8)]
    folder = write_table(spark, rows, "phrase_id bigint, label string, text string", tmp_dir, "labelled_phrases")
    model = news.train_classifier(spark, folder)
    out = model.polarity(spark.createDataFrame([("bank loss",)], "t string"), "t").first()
    assert out["p_positive"] == 0.0 and out["sent_score"] == pytest.approx(-out["p_negative"])


def test_streamed_index_equals_batch_index(spark, sf0001, tmp_dir):
    model = news.train_classifier(spark, sf0001)
    batch = {r["YEAR"]: r for r in news.headline_sentiment_index(spark, sf0001, model).collect()}
    streamed = {r["YEAR"]: r for r in feed.stream_sentiment_index(spark, sf0001, f"{tmp_dir}/tone").collect()}
    assert set(batch) == set(streamed)
    for y, r in batch.items():
        assert streamed[y]["news_count"] == r["news_count"]
        assert math.isclose(streamed[y]["sent_mean"], r["sent_mean"], abs_tol=1e-9)
        assert math.isclose(streamed[y]["sent_neg_share"], r["sent_neg_share"], abs_tol=1e-9)


def test_saved_model_scores_the_same(spark, corpus_dir, tmp_dir):
    from stresspanel.operators.sentiment import SentimentModel
    model = news.train_classifier(spark, corpus_dir)
    back = SentimentModel.load(spark, model.save(f"{tmp_dir}/model"))
    texts = spark.createDataFrame([("bank profit rises",), ("loss widens",), ("",)], "t string")
    a = [r["sent_score"] for r in model.polarity(texts, "t").collect()]
    b = [r["sent_score"] for r in back.polarity(texts, "t").collect()]
    assert back.classes == model.classes and a == pytest.approx(b, abs=1e-15)
