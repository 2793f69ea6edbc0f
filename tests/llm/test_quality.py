"""Quality rules against a plain count of words, and grading on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stresspanel.llm import grading, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " ", "\n\n", "one", "a b c a b c", "a\na\n\n\na b\na", "é#é  $ x\n" * 40, "x " * 300, "漢字 🙂|<>\r\n" * 3]


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def made_up_text(chance, symbols=False, insult=None):
    words = [chance.choice(["river", "stone", "bridge", "walks", "under", "green", "light", "slow", "north", "paper"]) + chance.choice("aeiou")
             for _ in range(chance.randint(55, 90))]
    if symbols:
        words = [x + "$$%" for x in words]
    if insult:
        words[chance.randrange(len(words))] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    return [*ODD, *(made_up_text(chance, symbols=k % 4 == 0) for k in range(200)), "ab cd ef\n" * 2 + made_up_text(chance)]


def test_rules_match_plain_counts(spark, texts):
    documents = spark.createDataFrame([(k, x, "other") for k, x in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    trusted = spark.createDataFrame([(k,) for k in range(11, 111) if (k - 10) % 4] + [(11,), (None,), (9999,)], "doc_id long")
    found = {x.doc_id: x for x in quality_rules.apply_rules(documents, trusted).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == plain_counts(text), text
        if k >= len(ODD):
            assert row.kept == ((k - len(ODD)) % 4 != 0 or k == len(texts) - 1)
        else:
            assert not (row.kept and row.base_failed)


def test_scores_match_plain_sums(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    good = set(range(11, 60))
    found = quality_rules.apply_rules(documents, spark.createDataFrame([(k,) for k in good], "doc_id long")).collect()
    grams = [quality_rules.gram_buckets(np.frombuffer((text or "").encode(), np.uint8)).tolist() for text in texts]
    raw, target = Counter(x for own in grams for x in own), Counter(x for k in good for x in grams[k])
    share = target.total() / raw.total()
    for row in found:
        own = grams[row.doc_id]
        ratios = [math.log((target[x] + quality_rules.PRIOR_COUNT * share) / ((raw[x] + quality_rules.PRIOR_COUNT) * share)) for x in own]
        assert row.score == pytest.approx(sum(ratios) / (len(own) + quality_rules.PRIOR_GRAMS), abs=1e-4)


def test_a_sample_of_trusted_ids(spark):
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    assert quality_rules.choose_trusted(ids.union(ids), "doc_id").count() == 5000
    assert quality_rules.choose_trusted(spark.range(150_000).withColumnRenamed("id", "doc_id"), "doc_id").count() == 150_000


def test_every_trusted_text_counts(spark):
    # More ids than the 100,000 or so that one might choose from; each text has one n-gram.
    documents = spark.range(150_000).selectExpr("id AS doc_id", "'abcd' AS text")
    counts = quality_rules.count_grams(documents, quality_rules.choose_trusted(documents, "doc_id"), "doc_id", "text").collect()
    assert [(x.raw, x.target) for x in counts] == [(150_000, 150_000)]


def test_without_trusted_texts_the_base_rules_decide(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long")
    assert all(x.kept == (not x.base_failed) and x.score == 0 for x in quality_rules.apply_rules(documents, none).collect())
    assert quality_rules.apply_rules(documents.limit(0), none).count() == 0


def test_grades_of_held_out_texts(spark):
    chance = random.Random(5)
    # The insult is an invented word.
    rows = [(k, made_up_text(chance, k % 5 == 0, "vorgrumo" if k % 5 == 1 else None), min(k % 5, 2)) for k in range(1500)]
    documents = spark.createDataFrame([(k, x) for k, x, _ in rows] + [(-1, None), (-2, "")], "doc_id long, text string").repartition(4)
    ratings = spark.createDataFrame([(k, g) for k, _, g in rows if k < 900] + [(3, None), (None, 1), (4, 2)], "doc_id long, grade int")
    found = {x.doc_id: x for x in grading.grade_documents(documents, grading.train_grader(documents, ratings, levels=3)).collect()}
    assert len(found) == 1502
    held = [(found[k].kept, found[k].expected_grade, g) for k, _, g in rows if k >= 900]
    assert sum(kept == (g == 2) for kept, _, g in held) >= 0.97 * len(held)
    means = [sum(e for _, e, g in held if g == level) / sum(g == level for *_, g in held) for level in range(3)]
    assert means[0] < means[1] < means[2]


@pytest.mark.parametrize("size", [150, 400, 1500])
def test_rare_insults_are_learned_from_tables_of_any_size(size):
    # The insults are invented words; each stands in one of 50 texts.
    chance, insults = random.Random(size), ["vorgrumo", "plendask", "quibzarn", "drelfnik", "smorvath"]
    grades = np.array([1 if k % 10 == 1 else 0 if k % 10 == 5 else 2 for k in range(size + 500)])
    texts = [made_up_text(chance, g == 0, insults[k // 10 % 5] if g == 1 else None) for k, g in enumerate(grades)]
    text, feature = grading.text_features(pa.array(texts))
    features = np.split(feature, np.searchsorted(text, np.arange(1, len(texts))))
    model = grading.fit_ordinal(features[:size], grades[:size], levels=3)
    top = np.array([1 - grading.sigmoid(model.thresholds[-1] - model.weights[x].sum()) for x in features[size:]])
    held = grades[size:]
    assert (top[held == 1] < 0.6).mean() >= 0.9
    assert (top[held == 2] >= 0.6).mean() >= 0.95


def test_without_ratings_every_text_is_kept(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert grading.train_grader(documents, none, levels=3) is None
    assert [(x.kept, x.expected_grade) for x in grading.grade_documents(documents, None).collect()] == [(True, None)] * 2
