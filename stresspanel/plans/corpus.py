"""Training-corpus jobs: terms, vocabulary, TF-IDF weights and label balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresspanel.operators.sentiment import MAX_FEATURES, MIN_DF, phrase_terms as terms_of
from stresspanel.operators.sentiment import term_vocabulary as vocabulary_of
from stresspanel.operators.sentiment import tfidf_long
from stresspanel.plans.news import clean_labelled_phrases


def phrase_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram counts per cleaned phrase after stop-word removal."""
    return terms_of(clean_labelled_phrases(spark, data_dir))


def term_vocabulary(spark: SparkSession, data_dir: str, min_df: int = MIN_DF,
                    max_features: int = MAX_FEATURES) -> DataFrame:
    """Model vocabulary: terms in at least ``min_df`` phrases, capped by corpus frequency, with IDF."""
    clean = clean_labelled_phrases(spark, data_dir)
    n = clean.count()
    return vocabulary_of(terms_of(clean), n, min_df=min_df, max_features=max_features)


def phrase_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weight of each vocabulary term in each phrase."""
    clean = clean_labelled_phrases(spark, data_dir).persist()
    n = clean.count()
    terms = terms_of(clean).persist()
    return tfidf_long(terms, vocabulary_of(terms, n))


def corpus_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: rows, distinct texts, texts also labelled otherwise, and share of rows."""
    clean = clean_labelled_phrases(spark, data_dir).persist()
    pairs = clean.select("label", "text").distinct()
    per_text = pairs.groupBy("text").agg(F.count(F.lit(1)).alias("_labels"))
    texts = pairs.join(per_text, "text").groupBy("label").agg(
        F.count(F.lit(1)).alias("distinct_texts"),
        F.sum(F.when(F.col("_labels") > 1, 1).otherwise(0)).cast("bigint").alias("conflicted"))
    rows = clean.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = clean.count()
    return rows.join(texts, "label").select(
        "label", "rows", "distinct_texts", "conflicted", (F.col("rows") / F.lit(float(total))).alias("share"))
