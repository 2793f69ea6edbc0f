"""Tone classifier: phrase terms, vocabulary, TF-IDF and multinomial logistic regression.

Terms are built with JVM array expressions, the vocabulary with one
aggregation and a top-k, and the vectors with MLlib transformers
(``CountVectorizerModel`` under a frozen vocabulary, an element-wise IDF
product and an L2 ``Normalizer``).  The fit is MLlib's distributed
``LogisticRegression``; only the fitted parameters reach the driver, and their
size is bounded by the vocabulary cap times the number of classes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresspanel.functions.cleaning import strip_to_null
from stresspanel.functions.text import english_stop_words, with_terms
from stresspanel.operators.models import fit_partitions

MIN_DF = 2
MAX_FEATURES = 50_000


def clean_phrases(raw: DataFrame) -> DataFrame:
    """Labels stripped and lower-cased; rows without a label or text removed."""
    label = F.lower(strip_to_null("label"))
    return raw.select("phrase_id", label.alias("label"), "text").filter(
        F.col("label").isNotNull() & F.col("text").isNotNull())


def phrase_terms(phrases: DataFrame, id_col: str = "phrase_id", text_col: str = "text",
                 stop_words: Sequence[str] | None = None) -> DataFrame:
    """One row per (document, term) with the term's occurrence count ``tf``."""
    with_t = with_terms(phrases.select(id_col, text_col), text_col, "terms", stop_words)
    exploded = with_t.select(id_col, F.explode("terms").alias("term"))
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def frequent_terms(terms: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Terms in at least ``min_df`` documents: ``df`` documents and ``total`` occurrences of each."""
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total")).filter(F.col("df") >= min_df)


def term_vocabulary(terms: DataFrame, n_docs: int, id_col: str = "phrase_id", min_df: int = MIN_DF,
                    max_features: int = MAX_FEATURES) -> DataFrame:
    """Terms in at least ``min_df`` documents, the ``max_features`` most frequent, with smoothed IDF.

    Ties at the cap go to the smaller term.  The last term that fits is found first,
    so the cap is a filter and no task gathers the candidates.
    """
    kept = frequent_terms(terms, min_df)
    counted = kept.select("term", "total").persist()
    last = last_frequent_term(counted, max_features)
    counted.unpersist()
    if last:
        kept = kept.where((F.col("total") > last[0]) | (F.col("total") == last[0]) & (F.col("term") <= last[1]))
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    ranked = kept.withColumn("idf", idf)
    # The ranking window runs over at most max_features rows.
    rank = F.row_number().over(_global_order()).cast("int")
    return ranked.withColumn("rank", rank).select("term", "df", "total", "idf", "rank")


def last_frequent_term(counted: DataFrame, most: int) -> tuple[int, str] | None:
    """Total and name of the term in place ``most`` by falling total, then name; None if there are no more terms.

    A histogram of the totals shows at which one the cap falls.  Of the terms with that
    total, counts by longer and longer beginnings lead to the one in question.
    """
    totals = counted.groupBy("total").agg(F.count(F.lit(1)).alias("n"))  # few: most terms share a small total
    reached = totals.withColumn("upto", F.sum("n").over(Window.orderBy(F.desc("total"))))
    at = reached.where(F.col("upto") >= most).orderBy(F.desc("total")).first()
    if at is None:
        return None
    place, terms, start = most - (at["upto"] - at["n"]), counted.where(F.col("total") == at["total"]), ""
    while True:
        beginning = F.substring("term", 1, len(start) + 2)
        for row in terms.groupBy(beginning.alias("start")).count().orderBy("start").collect():
            if place <= row["count"]:
                break
            place -= row["count"]
        if row["count"] == 1 or len(row["start"]) < len(start) + 2:
            return at["total"], terms.where(beginning == row["start"]).first()["term"]
        start = row["start"]
        terms = terms.where(F.startswith("term", F.lit(start)))


def _global_order():
    return Window.orderBy(F.desc("total"), F.asc("term"))


def tfidf_long(terms: DataFrame, vocabulary: DataFrame, id_col: str = "phrase_id") -> DataFrame:
    """L2-normalised TF-IDF weights in long form (document, term, weight).

    The vocabulary side is bounded by the vocabulary cap and is broadcast.
    """
    joined = terms.join(F.broadcast(vocabulary.select("term", "idf")), "term", "inner")
    raw = joined.withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("raw") / norm).alias("weight"))


@dataclass
class SentimentModel:
    """A fitted tone classifier: vocabulary, IDF weights, classes and the MLlib pipeline."""

    vocabulary: list[str]
    idf: list[float]
    df: list[int]
    classes: list[str]
    n_docs: int
    stop_words: tuple[str, ...]
    pipeline: PipelineModel

    @property
    def logistic(self):
        return self.pipeline.stages[-1]

    def class_probabilities(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``p_<class>`` columns for every class; the text is used as stored."""
        staged = with_terms(df, text_col, "_terms", self.stop_words)
        scored = self.pipeline.transform(staged)
        probs = vector_to_array(F.col("probability"))
        cols = [probs[i].alias(f"p_{c}") for i, c in enumerate(self.classes)]
        keep = [c for c in df.columns]
        return scored.select(*keep, *cols)

    def polarity(self, df: DataFrame, text_col: str, positive: str = "positive",
                 negative: str = "negative") -> DataFrame:
        """Add p_negative, p_positive and sent_score = P(positive) - P(negative).

        An absent class counts as probability 0.
        """
        scored = self.class_probabilities(df, text_col)
        pneg = F.col(f"p_{negative}") if negative in self.classes else F.lit(0.0)
        ppos = F.col(f"p_{positive}") if positive in self.classes else F.lit(0.0)
        keep = [c for c in df.columns]
        return scored.select(*keep, pneg.alias("p_negative"), ppos.alias("p_positive"),
                             (ppos - pneg).alias("sent_score"))

    def save(self, path: str) -> str:
        """Store the fitted pipeline and its metadata under ``path`` (replacing earlier output)."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark = _active_session()
        meta = [(json.dumps({"vocabulary": self.vocabulary, "idf": self.idf, "df": self.df, "classes": self.classes,
                             "n_docs": self.n_docs, "stop_words": list(self.stop_words)}),)]
        spark.createDataFrame(meta, "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark, path: str) -> "SentimentModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return cls(meta["vocabulary"], meta["idf"], meta["df"], meta["classes"], meta["n_docs"],
                   tuple(meta["stop_words"]), PipelineModel.load(f"{path}/pipeline"))

    def weights(self, spark) -> DataFrame:
        """One row per (term, class) with df, idf and weight, plus an intercept row per class."""
        lr = self.logistic
        coef = lr.coefficientMatrix.toArray()
        intercepts = lr.interceptVector.toArray()
        rows = []
        for k, cls in enumerate(self.classes):
            row_k = coef[k] if len(self.classes) > 1 else coef[0]
            for j, term in enumerate(self.vocabulary):
                rows.append((term, cls, int(self.df[j]), float(self.idf[j]), float(row_k[j])))
            # A single class needs no intercept; the optimiser leaves it infinite.
            rows.append(("(intercept)", cls, 0, None, float(intercepts[k]) if len(self.classes) > 1 else 0.0))
        return spark.createDataFrame(rows, "term string, class string, df bigint, idf double, weight double")


def fit_sentiment(clean: DataFrame, stop_words: Sequence[str] | None = None, min_df: int = MIN_DF,
                  max_features: int = MAX_FEATURES, max_iter: int = 2000, tol: float = 1e-14) -> SentimentModel:
    """Fit the tone classifier on cleaned (phrase_id, label, text) rows.

    Objective: summed cross-entropy plus half the summed squared weights, with
    free intercepts.  MLlib minimises the mean loss plus ``regParam/2 * |w|^2``,
    so ``regParam = 1/n``; ``standardization=False`` keeps the penalty on the
    weights of the TF-IDF features themselves.  The tight default tolerance
    keeps the weights within about 1e-6 of the optimum (a looser 1e-8 leaves
    errors near 1e-3 on a corpus of a few thousand phrases).
    """
    stop = tuple(english_stop_words() if stop_words is None else stop_words)
    clean = clean.select("phrase_id", "label", "text").persist()
    n_docs = clean.count()
    if n_docs == 0:
        raise ValueError("the labelled corpus has no usable rows")
    classes = [r[0] for r in clean.select("label").distinct().orderBy("label").collect()]
    terms = phrase_terms(clean, stop_words=stop)
    # The vocabulary takes several passes over the counted terms; stored, they are counted once.
    counted = frequent_terms(terms, min_df).persist()
    vocab_rows = term_vocabulary(terms, n_docs, min_df=min_df, max_features=max_features).collect()
    counted.unpersist()
    if not vocab_rows:
        raise ValueError("no term reaches the minimum document frequency")
    vocabulary = [r["term"] for r in vocab_rows]
    idf = [float(r["idf"]) for r in vocab_rows]
    dfs = [int(r["df"]) for r in vocab_rows]
    cv = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_terms", outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol="features")
    featurize = PipelineModel([cv, scale, norm])
    labelled = with_terms(clean, "text", "_terms", stop)
    labelled = labelled.withColumn("label_idx", (F.array_position(F.lit(classes), F.col("label")) - 1).cast("double"))
    features = featurize.transform(labelled).select("features", "label_idx").persist()
    train = fit_partitions(features, n_docs)
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                            regParam=1.0 / n_docs, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol)
    model = lr.fit(train)
    features.unpersist()
    clean.unpersist()
    pipeline = PipelineModel([cv, scale, norm, model])
    return SentimentModel(vocabulary, idf, dfs, classes, n_docs, stop, pipeline)


def _active_session():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()
