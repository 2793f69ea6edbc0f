"""The operations of this package applied to whole tables.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the tables as
``<name>.parquet``.  The folder of tokenizer files is ``TOKENIZER_DIR`` unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresspanel.llm import bpe, embedding_duplicates, fingerprints, grading, main_text, near_duplicates, packing, personal_data, quality_rules, token_counts, warc
from stresspanel.session import scratch_path


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    return packing.pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file(tokenizer_dir), length=1024)


def encode_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return bpe.round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file(tokenizer_dir))


def count_corpus_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file(tokenizer_dir), limit=512)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules; documents labelled good are the trusted ones."""
    return rule_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)


def text_of(key_column: str) -> str:
    """The text of a document: a column beside its id, or a field of the whole row that stands for the id."""
    return "text" if key_column == "doc_id" else f"{key_column}.text"


def rule_documents(spark: SparkSession, documents: DataFrame, data_dir: str, key_column: str = "doc_id") -> DataFrame:
    """As :func:`apply_quality_rules`, for part of the documents; results have ``key_column`` in place of the id."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_rules.apply_rules(documents, labels.where("quality = 1").select("doc_id"), key_column=key_column, text_column=text_of(key_column))


def grade_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is kept."""
    return grade_labelled(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)


def grade_labelled(spark: SparkSession, documents: DataFrame, data_dir: str, key_column: str = "doc_id") -> DataFrame:
    """As :func:`grade_corpus`, for part of the documents; results have ``key_column`` in place of the id.

    Grades follow from the labels: 0 for bad text, 1 for good but toxic text, 2 for good text.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.expr(
        "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 AND toxic = 1 THEN 1 WHEN quality = 1 AND toxic = 0 THEN 2 END AS grade"))
    model = grading.train_grader(documents, labels, levels=3, text_column=text_of(key_column))
    return grading.grade_documents(documents, model, id_column=key_column, text_column=text_of(key_column))


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write all pages as web archives (under ``folder`` or the shared scratch folder) and read them back."""
    index = warc.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder or scratch_path(spark, "archive"))
    return warc.read_archive(index).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def fingerprint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.fingerprint_versions(spark.read.parquet(f"{data_dir}/documents.parquet"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def find_corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; places are written as ``kind:start:end``."""
    found = personal_data.find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    written = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(written.format("base")), 256).alias("base_sha256"), F.expr(written.format("found")).alias("spans"))


def link_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of nearly equal texts of every document; one document of each group is kept."""
    return near_duplicates.link_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of nearly equal vectors of every embedding with the same label; one vector of each group is kept."""
    return embedding_duplicates.link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.93)
