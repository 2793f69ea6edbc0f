"""Pipeline from raw documents to packed training sequences.

Stages run in order; each takes what its predecessor kept and is written as
Parquet before the next one reads it.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresspanel.llm import jobs, near_duplicates, packing, personal_data
from stresspanel.session import scratch_path


def with_document(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, as ``document``, each whole row: results carry it along, so no id has to lead back to the row."""
    return docs.select("doc_id", F.struct("*").alias("document"))


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose expected grade is too low: bad or toxic text."""
    return jobs.grade_labelled(spark, with_document(docs), sf_dir, key_column="document").where("kept").select("document.*")


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return jobs.rule_documents(spark, with_document(docs), sf_dir, key_column="document").where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id; a null id comes last.

    Ids may be null or repeated, so rows are compared by numbers of their own,
    which are written because they could differ each time they are computed.
    """
    path = scratch_path(spark, "rows")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(path)
    rows = spark.read.parquet(path)
    linked = near_duplicates.link_documents(rows.select("row", "document.text"), percent=80, id_column="row").select("row", "component_id")
    order = F.struct(F.col("document.doc_id").isNull().alias("unknown"), F.col("document.doc_id").alias("id"), "row")
    first = linked.join(rows.select("row", order.alias("first")), "row").groupBy("component_id").agg(F.min("first").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("document.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(with_document(docs), id_column="document", text_column="document.text")
    changed = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return found.select(*(changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 1024 tokens, as pieces of documents with their ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), length=1024, with_ids=True)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; intermediate results go to the shared scratch folder."""
    folder = scratch_path(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
