"""Fingerprints and the pairing of each document with the next."""

import hashlib
import random

import pytest

from stresspanel.llm import fingerprints


def made_up_text(chance):
    return "\n".join(". ".join(" ".join(chance.choice("abcdefgh") * chance.randint(1, 4) for _ in range(8)) for _ in range(3)) for _ in range(chance.randint(1, 12)))


def test_edits_are_located():
    text = "\n".join(f"First {k}. Second {k}. Third {k}" for k in range(40))
    edited = text.replace("Second 17", "Other 17")
    one, other = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
    assert fingerprints.changed_leaves(one, other) == [17 * 3 + 1]
    assert fingerprints.changed_leaves(one, one) == []
    assert fingerprints.likeness(one, other) == pytest.approx(119 / 120)
    assert fingerprints.fingerprint(text + " ") != one
    assert fingerprints.likeness(one, fingerprints.fingerprint("")) == 0


@pytest.mark.parametrize("kind", ["words", "one word", "no spaces"])
def test_edits_in_long_sentences_are_located(kind):
    chance = random.Random(6)
    text = {"words": " ".join("".join(chance.choice("abcdefgh") for _ in range(chance.randint(2, 9))) for _ in range(700)),
            "one word": "WORD!! " * 600, "no spaces": "".join(chr(chance.randint(0x4E00, 0x9000)) for _ in range(4000))}[kind]
    mark, size = fingerprints.fingerprint(text), len(text)
    leaves = sum(len(x) for _, x in fingerprints.sections(mark))
    assert leaves >= size / fingerprints.MOST_PART
    other = "".join(chance.choice("xyz ") for _ in range(size // 4))
    assert 0.65 <= fingerprints.likeness(mark, fingerprints.fingerprint(text[:size - size // 4] + other)) <= 0.85
    # What follows an insertion keeps its leaves.
    changed = fingerprints.changed_leaves(mark, fingerprints.fingerprint(text[:size // 2] + "?new?" + text[size // 2:]))
    assert 1 <= len(changed) <= 12 or kind == "one word"
    assert fingerprints.likeness(mark, fingerprints.fingerprint(other)) < 0.1


def test_parts_of_a_sentence_are_no_sentences():
    text = "word " * 60
    split = ". ".join(x.rstrip("\n") for x in fingerprints.sentence_parts(text))
    assert "".join(x.rstrip("\n") for x in fingerprints.sentence_parts(text)) == text
    assert fingerprints.fingerprint(text) != fingerprints.fingerprint(split)


@pytest.mark.parametrize("partitions", [1, 8])
def test_versions(spark, partitions):
    chance = random.Random(2)
    texts = {k * k - 50: made_up_text(chance) for k in range(200) if k != 7}
    texts |= {-1: None, 5: "", 10**15: "é漢🙂" * 9}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        documents = spark.createDataFrame([(k, x, 1) for k, x in texts.items()], "doc_id long, text string, part int").repartition(5)
        found = {x.doc_id: x for x in fingerprints.fingerprint_versions(documents).collect()}
        single = fingerprints.fingerprint_versions(documents.where("doc_id = 5")).collect()
        assert [(x.near_next, x.n_chars) for x in single] == [(1.0, 0)]
        assert fingerprints.fingerprint_versions(documents.limit(0)).count() == 0
        repeated = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (1, "c")], "doc_id long, text string")
        assert sorted(x.edited_fingerprint for x in fingerprints.fingerprint_versions(repeated).collect()) == sorted(map(fingerprints.fingerprint, "aabc"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    ids = sorted(texts)
    assert sorted(found) == ids
    for key, following in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, after = texts[key] or "", texts[following] or ""
        size = len(text) // 4
        edited = text[:len(text) - size] + after[:size]
        row = found[key]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprints.fingerprint(text), fingerprints.fingerprint(edited))
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
