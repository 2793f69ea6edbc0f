"""The stages of the corpus pipeline on rows whose ids don't tell them apart.  All texts are made up for the test."""

import random

import corpus_pipeline
import pytest
from conftest import write_table


def made_up_text(chance):
    return " ".join(chance.choice(["river", "stone", "bridge", "walks", "under", "green", "light", "slow"]) + chance.choice("aeiou") + chance.choice("lmnrst") for _ in range(80))


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(8)
    return [made_up_text(chance) for _ in range(12)]


@pytest.fixture()
def documents(spark, texts):
    # Ids 0 to 5, three copies under id 6, one id with two unlike texts, and three rows without an id, one of them a copy.
    ids = [*range(6), 6, 6, 6, 7, 7, None, None, None]
    own = [*texts[:6], *[texts[6]] * 3, texts[7], texts[8], texts[9], texts[10], texts[0]]
    return spark.createDataFrame([(k, x, len(x), "as before", "x") for k, x in zip(ids, own, strict=True)], "doc_id long, text string, n_chars long, redacted string, `a.b c` string").repartition(3)


@pytest.fixture()
def labels(spark, tmp_dir):
    return write_table(spark, [(k, 1, 0) for k in range(6)], "doc_id long, quality int, toxic int", tmp_dir, "labels")


def rows_of(table):
    return sorted(map(tuple, table.collect()), key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.classify, corpus_pipeline.apply_rules, corpus_pipeline.redact])
def test_clean_rows_pass_once_each(spark, documents, labels, stage):
    found = stage(spark, documents, labels)
    assert found.columns == documents.columns
    assert rows_of(found) == rows_of(documents)


def test_one_row_of_each_group_of_copies_stays(spark, documents, labels, texts):
    found = corpus_pipeline.drop_near_duplicates(spark, documents, labels)
    assert found.columns == documents.columns
    assert sorted(((x.doc_id, x.text) for x in found.collect()), key=str) == sorted(zip([*range(7), 7, 7, None, None], texts[:11], strict=True), key=str)


def test_redacted_text_and_its_length(spark, labels):
    documents = spark.createDataFrame([(None, "Write to ann@mail.example.com", 29), (None, None, 0)], "doc_id long, text string, n_chars long")
    assert rows_of(corpus_pipeline.redact(spark, documents, labels)) == [(None, "Write to [EMAIL]", 16), (None, None, None)]


def test_all_stages_of_a_small_and_an_empty_table(spark, tmp_dir, documents, labels):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = documents.selectExpr("doc_id", "text", "'en' AS lang", "'x' AS source", "n_chars")
    for name, table in (("full", rows), ("empty", spark.createDataFrame([], columns))):
        table.write.parquet(f"{tmp_dir}/{name}/documents.parquet")
        spark.read.parquet(f"{labels}/labels.parquet").write.parquet(f"{tmp_dir}/{name}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_dir}/full").collect()
    assert {x.doc_id for x in packed} == {*range(8), None}
    assert all(sum(y.length for y in packed if y.sequence_id == x.sequence_id) <= 1024 for x in packed)
    assert corpus_pipeline.run(spark, f"{tmp_dir}/empty").collect() == []
